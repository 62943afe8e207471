import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from ridelake.llm import queries
from ridelake.llm.chosen_path import ForestConfig, compute_minhashes
from ridelake.llm.near_duplicates import drop_near_duplicates, mark_near_duplicates
from tests.builders import collect_sorted
from tests.llm.corpus import (
    create_documents_df,
    generate_text,
    split,
    read_stored_rows,
    with_conflicting_columns,
)


def brute_force_clusters(texts: dict[int, str], width: int) -> list[tuple]:
    shingle_sets = {}
    inverted_index = defaultdict(list)
    for doc_id, text in texts.items():
        words = split(text)
        shingle_sets[doc_id] = {
            tuple(words[n : n + width])
            for n in range(max(len(words) - width + 1, bool(words)))
        }
        for shingle in shingle_sets[doc_id]:
            inverted_index[shingle].append(doc_id)
    clusters = {doc_id: {doc_id} for doc_id in texts}
    for left_id, shingles in shingle_sets.items():
        for right_id, overlap in Counter(
            right_id for shingle in shingles for right_id in inverted_index[shingle]
        ).items():
            if right_id not in clusters[left_id] and 5 * overlap >= 4 * (
                len(shingles) + len(shingle_sets[right_id]) - overlap
            ):
                merged = clusters[left_id] | clusters[right_id]
                clusters.update(dict.fromkeys(merged, merged))
    return [
        (n, len(shingle_sets[n]), min(clusters[n]), n == min(clusters[n]))
        for n in sorted(texts)
    ]


def make_word_sequence(prefix: object, start: int, count: int) -> str:
    return " ".join(f"{prefix}x{n}" for n in range(start, start + count))


def test_corpus_clusters_match_brute_force_join(spark, medium_data):
    texts = {row[0]: row[1] for row in read_stored_rows(medium_data, "documents")}
    assert collect_sorted(
        queries.near_duplicates(spark, medium_data)
    ) == brute_force_clusters(texts, 4)


def test_clusters_pairs_at_jaccard_threshold_but_not_below(spark):
    texts = {}
    for pair in range(1000):
        texts[2 * pair] = make_word_sequence(pair, 0, 104)
        texts[2 * pair + 1] = make_word_sequence(pair, 0, 84 - pair % 2)
    marked_rows = collect_sorted(
        mark_near_duplicates(create_documents_df(spark, texts.items()))
    )
    assert (
        marked_rows == brute_force_clusters(texts, 5)
        and sum(is_kept for *_, is_kept in marked_rows) == 1500
    )


def test_oversized_nodes_and_multi_block_regions_miss_no_duplicates(spark):
    rng = random.Random(1)
    page = generate_text(rng, 80)
    passage = generate_text(rng, 40)
    clique = [f"{page} {generate_text(rng, 1)}" for _ in range(40)]
    borderline = [f"{page} {generate_text(rng, rng.randint(8, 24))}" for _ in range(40)]
    dissimilar = [f"{passage} {generate_text(rng, 25)}" for _ in range(150)]
    near_duplicates = [f"{text} {generate_text(rng, 9)}" for text in dissimilar[:20]]
    chain = [make_word_sequence("chain", 5 * step, 60) for step in range(12)]
    texts = dict(
        zip(
            rng.sample(range(1000), 262),
            [*clique, *borderline, *dissimilar, *near_duplicates, *chain],
        )
    )
    marked_df = mark_near_duplicates(
        create_documents_df(spark, texts.items()),
        forest=ForestConfig(leaf_size=8, descents=3),
        block_size=8,
    )
    assert collect_sorted(marked_df) == brute_force_clusters(texts, 5)


LONG_TEXT = make_word_sequence("long", 0, 150_000)
# Each case is an input row followed by its expected shingle count, component ID and kept flag.
EDGE_CASES = [
    ((None, "one two"), 1, None, True),
    ((1, None), 0, 1, True),
    ((2, ""), 0, 2, True),
    ((3, " \t\n"), 0, 3, True),
    ((4, "One\ttwo"), 1, 4, True),
    ((5, "one two "), 1, 4, False),
    ((6, "two one"), 1, 6, True),
    ((7, "É"), 1, 7, True),
    ((8, "é"), 1, 8, True),
    ((8, "é"), 1, 8, True),
    ((9, "a " * 50), 1, 9, True),
    ((10, "a " * 5), 1, 9, False),
    ((11, "a " * 4), 1, 11, True),
    ((12, LONG_TEXT), 149_996, 12, True),
    ((13, f"{LONG_TEXT} more"), 149_997, 12, False),
]


@pytest.fixture
def odd_corpus(spark):
    return with_conflicting_columns(
        create_documents_df(spark, [row for row, *_ in EDGE_CASES])
    )


def test_handles_edge_case_rows(odd_corpus):
    assert collect_sorted(mark_near_duplicates(odd_corpus)) == [
        (row[0], *expected) for row, *expected in EDGE_CASES
    ]


def test_deduplication_keeps_one_unchanged_row_per_cluster(odd_corpus):
    deduplicated_df = drop_near_duplicates(odd_corpus)
    assert deduplicated_df.dtypes == odd_corpus.dtypes
    assert collect_sorted(deduplicated_df, "doc_id", "text") == list(
        dict.fromkeys(row for row, *_, is_kept in EDGE_CASES if is_kept)
    )


def test_minhash_collision_rate_and_variance_match_recall_assumptions():
    elements = np.random.default_rng(0).integers(0, 2**64, (400, 50), np.uint64)
    collision_rates = (
        compute_minhashes(list(elements[:, :45]))
        == compute_minhashes(list(elements[:, 5:]))
    ).mean(axis=1)
    assert collision_rates.mean() == pytest.approx(
        0.8, abs=0.005
    ) and collision_rates.std() == pytest.approx(0.025, abs=0.004)


def test_higher_recall_or_lower_threshold_requires_more_trees():
    assert (
        ForestConfig(recall=0.9).trees()
        < ForestConfig().trees()
        < ForestConfig(threshold=0.7).trees()
    )
    with pytest.raises(ValueError, match="recall"):
        ForestConfig(threshold=0.1).trees()
