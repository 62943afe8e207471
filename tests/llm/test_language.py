import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from ridelake.llm import queries
from ridelake.llm.language import (
    TrainingConfig,
    fit_language_model,
    identify_languages,
    filter_by_language_score,
)
from tests.builders import collect_sorted
from tests.llm.corpus import (
    SYLLABLES,
    create_data_dir,
    create_documents_df,
    generate_text,
    read_stored_rows,
    with_conflicting_columns,
)

RNG = random.Random(1)
LABELLED_ROWS = [
    (n, generate_text(RNG, 40, language), language)
    for n, language in enumerate(list(SYLLABLES) * 30)
]
UNUSABLE_ROWS = [
    (None, None, "north"),
    (90, "123", "digits"),
    (91, generate_text(RNG, 9), None),
]


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(
        with_conflicting_columns(
            create_documents_df(
                spark, LABELLED_ROWS + UNUSABLE_ROWS + LABELLED_ROWS[:5]
            )
        )
    )


def test_held_out_predictions_are_accurate_and_calibrated(spark, medium_data):
    true_labels = {row[0]: row[2] for row in read_stored_rows(medium_data, "documents")}
    held_out = (
        queries.document_languages(spark, medium_data).filter("held_out").collect()
    )
    accuracy = np.mean([row.lang_pred == true_labels[row.doc_id] for row in held_out])
    assert len(held_out) > 300 and accuracy > 0.99
    assert np.mean([row.score for row in held_out]) == pytest.approx(accuracy, abs=0.01)


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    rows = [
        (doc_id, text, "leak" if zlib.crc32(b"%d" % doc_id) % 3 == 1 else lang)
        for doc_id, text, lang in LABELLED_ROWS
    ]
    predictions_df = queries.document_languages(
        spark, create_data_dir(tmp_path, documents=rows)
    )
    assert collect_sorted(predictions_df, "doc_id", "lang_pred") == [
        (doc_id, lang) for doc_id, _, lang in LABELLED_ROWS
    ]


def test_handles_edge_case_rows(spark, model):
    mostly_south = f"{generate_text(RNG, 3)} {generate_text(RNG, 200_000, 'south')}"
    texts = [None, "", "12 + 3 !\0", "ЖАРОМИ 😀", mostly_south, "skavin"]
    df = with_conflicting_columns(
        create_documents_df(spark, [(None, "skavin"), *enumerate(texts), (5, "skavin")])
    )
    predictions = collect_sorted(
        identify_languages(df, model), "doc_id", "lang_pred", "score"
    )
    assert [lang for _, lang, _ in predictions] == [
        "north",
        "und",
        "und",
        "und",
        "east",
        "south",
        "north",
        "north",
    ]
    assert all(
        score == 0 if lang == "und" else 0.5 < score <= 1
        for _, lang, score in predictions
    )

    filtered_df = filter_by_language_score(df, model)
    assert filtered_df.dtypes == df.dtypes and collect_sorted(
        filtered_df, "doc_id"
    ) == [(None,), (3,), (4,), (5,), (5,)]


def test_filter_drops_text_in_unknown_language(spark, model):
    assert collect_sorted(
        filter_by_language_score(
            create_documents_df(spark, [(1, "霧の中の灯台"), (2, "melturgan")]), model
        ),
        "doc_id",
    ) == [(2,)]


def test_invalid_utf8_does_not_fail_task(spark, model):
    # Synthetic invalid UTF-8.
    invalid_utf8_col = F.concat("text", F.unhex(F.lit("FF")).cast("string"))
    assert (
        identify_languages(
            create_documents_df(spark, [(1, "skavin")]).withColumn(
                "text", invalid_utf8_col
            ),
            model,
        )
        .first()
        .score
        > 0.5
    )


def test_model_without_labels_predicts_und_and_drops_only_texts_without_letters(spark):
    df = create_documents_df(spark, [(1, "skavin"), (2, "42"), (3, None)])
    empty_model = fit_language_model(df)
    assert set(
        collect_sorted(identify_languages(df, empty_model), "lang_pred", "score")
    ) == {("und", 0.0)}
    assert collect_sorted(filter_by_language_score(df, empty_model), "doc_id") == [(1,)]


def test_model_is_independent_of_partitioning_and_sparser_with_l1_penalty(spark, model):
    df = create_documents_df(
        spark, (LABELLED_ROWS + UNUSABLE_ROWS + LABELLED_ROWS[:5])[::-1]
    ).repartition(3)
    assert np.array_equal(fit_language_model(df).weights, model.weights)
    assert (
        0
        < len(fit_language_model(df, TrainingConfig(l1=0.5)).buckets)
        < len(model.buckets) / 2
    )
