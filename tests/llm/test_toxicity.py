"""Toxicity scoring tests, using "zorg" and the stem "blix" as synthetic toxic terms."""

import random
import zlib

import numpy as np
import pytest

from ridelake.llm import queries
from ridelake.llm.toxicity import fit_toxicity_model, score_toxicity
from tests.builders import collect_sorted
from tests.llm.corpus import (
    create_data_dir,
    create_documents_df,
    generate_text,
    read_stored_rows,
    create_df,
    with_conflicting_columns,
)

RNG = random.Random(1)


def make_synthetic_text(toxic: bool) -> str:
    sentences = [generate_text(RNG, 6) for _ in range(8)]
    if toxic:
        sentences[RNG.randrange(8)] += RNG.choice(
            [" zorg", f" blix{generate_text(RNG, 1)}"]
        )
    return ". ".join(sentences)


LABELS = [(n, None, int(n % 5 == 0)) for n in range(300)]
TEXTS = [(doc_id, make_synthetic_text(toxic)) for doc_id, _, toxic in LABELS]


@pytest.fixture(scope="module")
def model(spark):
    near_duplicates = [(1000 + n, f"{TEXTS[0][1]} pebble. {n}") for n in range(40)]
    labels = [
        *LABELS,
        *LABELS[:9],
        (None, 1, 1),
        (1, 1, None),
        (777, 1, 1),
        (500, 1, 0),
    ]
    labels += [(doc_id, 1, 1) for doc_id, _ in near_duplicates]
    corpus_df = with_conflicting_columns(
        create_documents_df(
            spark, [*TEXTS, *TEXTS[:9], *near_duplicates, (500, None), (None, "zorg")]
        )
    )
    return fit_toxicity_model(
        corpus_df, with_conflicting_columns(create_df(spark, "labels", labels))
    )


def test_held_out_predictions_have_high_recall_and_precision(spark, large_data):
    true_labels = {
        doc_id: toxic for doc_id, _, toxic in read_stored_rows(large_data, "labels")
    }
    held_out = queries.toxicity_scores(spark, large_data).filter("held_out").collect()
    y_true, y_pred = np.array(
        [
            (true_labels[r.doc_id], r.predicted)
            for r in held_out
            if r.doc_id in true_labels
        ],
        bool,
    ).T
    assert y_pred[y_true].mean() > 0.9 and y_true[y_pred].mean() > 0.9


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    labels = [
        (doc_id, None, toxic * (zlib.crc32(b"%d" % doc_id) % 4 == 2))
        for doc_id, _, toxic in LABELS
    ]
    scores_df = queries.toxicity_scores(
        spark, create_data_dir(tmp_path, documents=TEXTS, labels=labels)
    )
    assert max(collect_sorted(scores_df, "score")) < (0.01,)


def test_locates_toxic_sentences_using_only_document_level_labels(spark, model):
    text = "Ñá «ska» 😀 dro. Mel ZORG tur! Gan 3.5 bri\nos blixnew eld"
    (row,) = score_toxicity(create_documents_df(spark, [(1, text)]), model).collect()
    assert [text[start:end] for start, end, _ in row.sentences] == [
        "Mel ZORG tur",
        "os blixnew eld",
    ]
    assert row.score == pytest.approx(
        1 - np.prod([1 - score for *_, score in row.sentences]), abs=0.001
    )


def test_handles_edge_case_rows(spark, model):
    long_text = ". ".join(generate_text(RNG, 20) for _ in range(6000))
    texts = [None, "", "?!", "pebble", long_text, f"{long_text}. zorg"]
    df = with_conflicting_columns(
        create_documents_df(spark, [(None, "zorg"), (None, "zorg"), *enumerate(texts)])
    )
    predictions = collect_sorted(
        score_toxicity(df, model), "doc_id", "predicted", "score"
    )
    assert [predicted for _, predicted, _ in predictions] == [1, 1, 0, 0, 0, 0, 0, 1]
    assert (
        0
        < predictions[2][2]
        == predictions[3][2]
        == min(score for *_, score in predictions)
    )


def test_model_without_labels_flags_no_documents(spark):
    df = create_documents_df(spark, TEXTS[:5])
    empty_model = fit_toxicity_model(df, create_df(spark, "labels", []))
    assert set(collect_sorted(score_toxicity(df, empty_model), "predicted")) == {(0,)}
