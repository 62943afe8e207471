import math
import random
import zlib
from collections import Counter
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from ridelake.llm import queries
from ridelake.llm.pitman_yor import SamplerConfig, score_texts
from ridelake.llm.seating import TableCountSampler
from tests.builders import collect_sorted
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    create_documents_df,
    split,
    read_stored_rows,
    with_conflicting_columns,
)

COUNT_COLUMNS = (
    "doc_id",
    "held_out",
    "n_tokens",
    "n_known",
    "train_tokens",
    "base_score",
)


def compute_expected_counts(rows: list[tuple]) -> list[tuple]:
    tokenized_docs = [
        (doc_id, [*split(text), None], bool(is_train))
        for doc_id, text, is_train in rows
    ]
    counts = Counter(
        token for _, tokens, is_train in tokenized_docs if is_train for token in tokens
    )
    total = counts.total()
    smoothed_total = total + 0.5 * (len(counts) + 1)
    return [
        (doc_id, not is_train, len(tokens), sum(t in counts for t in tokens), total)
        + (sum(math.log10((counts[t] + 0.5) / smoothed_total) for t in tokens),)
        for doc_id, tokens, is_train in tokenized_docs
    ]


def sample_table_counts(
    discount: float, customers: int, new_table_weight: float, parent_prob: float
) -> np.ndarray:
    arguments = (
        np.full(4000, value) for value in (customers, new_table_weight, parent_prob)
    )
    return TableCountSampler(discount).draw(
        *arguments, np.arange(4000, dtype=np.uint64)
    )


def test_block_sampled_table_counts_match_sequential_gibbs_sampling():
    rng = random.Random(1)
    assignments = [0] * 9
    sequential_freqs = Counter()
    for step in range(1, 60_001):
        table_sizes = Counter(assignments[1:])
        weights = [
            *(size - 0.6 for size in table_sizes.values()),
            (4.0 + 0.6 * len(table_sizes)) * 0.3,
        ]
        assignments = assignments[1:] + rng.choices([*table_sizes, step], weights)
        sequential_freqs[len(set(assignments))] += 1 / 60_000
    block_freqs = (
        np.bincount(sample_table_counts(0.6, 9, 4.0, 0.3), minlength=10) / 4000
    )
    assert block_freqs == pytest.approx(
        [sequential_freqs[table_count] for table_count in range(10)], abs=0.025
    )


@pytest.mark.parametrize("discount", [0.3, 0.8])
@pytest.mark.parametrize(
    ("openness", "parent"), [(5.0, 1e-4), (3e5, 1e-4), (1e4, 0.02), (1e6, 0.01)]
)
def test_asymptotic_sampler_matches_exact_sampler_at_cutoff(discount, openness, parent):
    exact, asymptotic = (
        sample_table_counts(discount, customers, openness, parent)
        for customers in (512, 513)
    )
    assert asymptotic.mean() == pytest.approx(exact.mean(), rel=0.03, abs=1)
    assert asymptotic.std() == pytest.approx(exact.std(), rel=0.1, abs=0.3)


def test_model_outperforms_unigram_baseline_on_held_out_documents(spark, medium_data):
    rows = [
        (doc_id, text, zlib.crc32(b"%d" % doc_id) % 5 != 1)
        for doc_id, text, *_ in read_stored_rows(medium_data, "documents")
    ]
    scores_df = queries.language_model_scores(spark, medium_data)
    assert_same_rows(
        scores_df.select(*COUNT_COLUMNS).collect(), compute_expected_counts(rows)
    )
    held_out = scores_df.where("held_out").toPandas()
    assert (held_out.score - held_out.base_score).sum() / held_out.n_tokens.sum() > 0.1


EDGE_CASE_ROWS = [
    (1, "the cat sat " * 100_000, "yes"),
    (2, "The dog\tsat", "yes"),
    (2, "The dog\tsat", "yes"),
    (3, None, "yes"),
    (None, "", None),
    (4, "the cat sat", None),
    (5, "sat cat the", None),
    (6, "É never seen", None),
]


def test_edge_case_scores_are_independent_of_row_order_and_block_size(spark):
    def score_documents(df, **options):
        return score_texts(
            df, F.col("lang") == "yes", SamplerConfig(sweeps=2), **options
        )

    scores_df = score_documents(
        with_conflicting_columns(create_documents_df(spark, EDGE_CASE_ROWS))
    )
    assert_same_rows(
        scores_df.select(*COUNT_COLUMNS).collect(),
        compute_expected_counts(EDGE_CASE_ROWS),
    )
    assert_same_rows(
        score_documents(
            create_documents_df(spark, EDGE_CASE_ROWS[::-1]), block_bytes=1
        ).collect(),
        scores_df.collect(),
    )
    perplexity = dict(collect_sorted(scores_df, "doc_id", "perplexity"))
    assert 1 < perplexity[1] < perplexity[4] < perplexity[5] and all(
        map(math.isfinite, perplexity.values())
    )


def test_scores_match_closed_form_without_repeated_training_tokens(spark):
    df = create_documents_df(spark, [(1, "a b"), (2, "b z")])
    scores = dict(
        collect_sorted(
            score_texts(df, F.col("doc_id") == 1, SamplerConfig(1, 1, 1.0, 0.5)),
            "doc_id",
            "score",
        )
    )
    unknown_prob = (1 + 0.5 * 3) / 4 / 4
    known_prob = 0.5 / 4 + unknown_prob
    assert 10 ** scores[1] == pytest.approx((0.5 / 2 + 0.75 * known_prob) ** 3)
    assert 10 ** scores[2] == pytest.approx(
        0.75 * known_prob * 0.75 * unknown_prob * known_prob
    )


def test_probabilities_of_all_texts_sum_to_one(spark):
    training_rows = [(0, text) for text in ["", "", "", "a", "", "a a", ""] * 30]
    enumerated_rows = [
        (1, " ".join(words))
        for length in range(11)
        for words in product("az", repeat=length)
    ]
    scores_df = score_texts(
        create_documents_df(spark, training_rows + enumerated_rows),
        F.col("doc_id") == 0,
        SamplerConfig(sweeps=1),
    )
    assert sum(
        10**score for (score,) in collect_sorted(scores_df.where("held_out"), "score")
    ) == pytest.approx(1, abs=1e-4)


def test_all_tokens_are_unknown_without_training_rows(spark):
    scores_df = score_texts(
        create_documents_df(spark, [(1, "a b")]), F.lit(False), SamplerConfig(sweeps=1)
    )
    assert collect_sorted(scores_df) == [(1, True, 3, 0, 0, 0.0, 0.0, 1.0)]
