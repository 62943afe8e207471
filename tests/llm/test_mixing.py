import random
from collections import Counter, defaultdict

import pytest

from ridelake.llm.mixing import (
    assign_round_robin_weights,
    golden_stride,
    mix_sources,
    build_mixed_texts,
)
from tests.builders import collect_sorted
from tests.llm.corpus import (
    create_arrow_table,
    create_documents_df,
    generate_text,
    split,
    with_conflicting_columns,
)

RNG = random.Random(1)
# 3,000 words in "B", 2,900 in the null source, 100 in "a" and none in "é".
ROWS = [
    *((n, generate_text(RNG, 30), None, "B") for n in range(100)),
    (100, f"  {generate_text(RNG, 60)}\n\n{generate_text(RNG, 40)}\t", None, "a"),
    (101, None, None, "é"),
    (102, " ", None, "é"),
    (103, generate_text(RNG, 2870), None, None),
    (None, generate_text(RNG, 10), None, None),
    *[(104, generate_text(RNG, 10), None, None)] * 2,
]
TARGETS = {"B": 2850, "a": 300, "é": 0, None: 2850}
SEGMENT_COLUMNS = ("slot", "offset", "source", "doc_id", "epoch", "first_word", "words")


@pytest.fixture(scope="module")
def corpus(spark):
    return with_conflicting_columns(create_documents_df(spark, ROWS))


@pytest.fixture(scope="module")
def weights(corpus):
    return assign_round_robin_weights(corpus, (1, 2, 3))


@pytest.fixture(scope="module")
def mix(corpus, weights):
    return mix_sources(corpus, weights, block_words=20)


def test_weights_are_assigned_round_robin_in_code_point_order_with_nulls_last(weights):
    assert dict(collect_sorted(weights)) == {"B": 1, "a": 2, "é": 3, None: 1}


def test_redistributes_excess_from_capped_sources_and_meets_targets(mix):
    usage = mix.usage().collect()
    words_by_source = Counter()
    assert Counter((row.doc_id, row.size) for row in usage) == Counter(
        (doc_id, len(split(text))) for doc_id, text, *_ in ROWS
    )
    for row in usage:
        assert (
            row.target == pytest.approx(TARGETS[row.source])
            and row.taken <= 3 * row.size
        )
        words_by_source[row.source] += row.taken
    assert dict(words_by_source) == TARGETS


def test_blocks_are_full_and_every_schedule_prefix_matches_target_proportions(mix):
    words_by_slot, source_by_slot = Counter(), {}
    for slot, offset, source, *_, word_count in collect_sorted(
        mix.pieces, *SEGMENT_COLUMNS
    ):
        assert (
            offset == words_by_slot[slot]
            and source_by_slot.setdefault(slot, source) == source
        )
        words_by_slot[slot] += word_count
    assert list(words_by_slot) == list(range(301)) and Counter(
        words_by_slot.values()
    ) == {20: 299, 10: 2}
    slot_counts = Counter()
    for slot, source in source_by_slot.items():
        slot_counts[source] += 1
        assert all(
            abs(slot_counts[name] - (slot + 1) * target / 6000) < 3
            for name, target in TARGETS.items()
        )


def test_segments_reconstruct_original_text(mix, corpus):
    reconstructed = defaultdict(str)
    segments = collect_sorted(build_mixed_texts(mix, corpus), *SEGMENT_COLUMNS, "text")
    for *_, doc_id, epoch, _, word_count, text in segments:
        assert len(split(text)) == word_count
        reconstructed[doc_id, epoch] += text
    assert [segment[:-1] for segment in segments] == collect_sorted(
        mix.pieces, *SEGMENT_COLUMNS
    )
    assert [reconstructed[100, epoch] for epoch in range(3)] == [ROWS[100][1]] * 3
    assert ROWS[103][1].startswith(reconstructed[103, 0])


def test_mix_depends_on_seed_not_partitioning_and_uses_no_python_udfs(
    spark, weights, mix, stored_plans
):
    def collect_segments(seed):
        df = create_documents_df(spark, ROWS[::-1]).repartition(3)
        return collect_sorted(
            mix_sources(df, weights, block_words=20, seed=seed).pieces, *SEGMENT_COLUMNS
        )

    assert (
        collect_segments(0)
        == collect_sorted(mix.pieces, *SEGMENT_COLUMNS)
        != collect_segments(1)
    )
    assert not any(
        marker in plan for plan in stored_plans for marker in ("Python", "InArrow")
    )


def test_mix_excludes_unweighted_sources_and_is_capped_by_available_words(
    spark, corpus
):
    weight_rows = [
        ("a", 1.0),
        ("a", 2.0),
        ("B", float("nan")),
        (None, None),
        ("absent", 5.0),
    ]
    weights = spark.createDataFrame(
        create_arrow_table(weight_rows, "source string, weight double")
    )
    usage_df = mix_sources(corpus, weights, max_epochs=2).usage()
    assert collect_sorted(
        usage_df.filter("taken > 0 OR target > 0"), "doc_id", "target", "taken"
    ) == [(100, 200.0, 200)]


@pytest.mark.parametrize("slots", [1, 2, 6, 144, 1000, 30030])
def test_golden_stride_visits_every_slot_once(slots):
    stride = golden_stride(slots)
    assert {slot * stride % slots for slot in range(slots)} == set(range(slots))
