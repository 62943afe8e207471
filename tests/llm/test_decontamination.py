import random
import re
from collections import defaultdict
from itertools import combinations

from ridelake.llm import queries
from ridelake.llm.decontamination import (
    LEAST_MATCHES,
    SEED_MASKS,
    WINDOW,
    drop_contaminated,
    mark_contaminated,
)
from tests.builders import collect_sorted
from tests.llm.corpus import (
    create_documents_df,
    generate_text,
    read_stored_rows,
    create_df,
    with_conflicting_columns,
    words,
)


def brute_force_overlaps(
    documents: list[tuple], items: list[tuple]
) -> dict[int, dict[int, int]]:
    """Map each document to its overlapping benchmark items and their maximum match count over all alignments."""
    inverted_index = defaultdict(list)
    for item_id, text in items:
        for item_pos, word in enumerate(re.findall(r"[^\W_]+", text.lower())):
            inverted_index[word].append((item_id, item_pos))
    overlaps = {}
    for doc_id, text, *_ in documents:
        positions_by_alignment, overlaps[doc_id] = defaultdict(list), {}
        for doc_pos, word in enumerate(re.findall(r"[^\W_]+", text.lower())):
            for item_id, item_pos in inverted_index[word]:
                positions_by_alignment[item_id, doc_pos - item_pos].append(doc_pos)
        for (item_id, _), positions in positions_by_alignment.items():
            max_matches = max(
                sum(start <= pos < start + WINDOW for pos in positions)
                for start in positions
            )
            if max_matches >= overlaps[doc_id].get(item_id, LEAST_MATCHES):
                overlaps[doc_id][item_id] = max_matches
    return overlaps


def matches(marked_df) -> dict[int, dict[int, int]]:
    return {
        row.doc_id: {overlap.item_id: overlap.matches for overlap in row.overlaps}
        for row in marked_df.collect()
    }


def test_seed_masks_tolerate_any_three_substitutions():
    mask_placements = [
        {start + offset for offset, bit in enumerate(mask) if bit == "1"}
        for mask in SEED_MASKS
        for start in range(WINDOW - len(mask) + 1)
    ]
    for substituted in combinations(range(WINDOW), WINDOW - LEAST_MATCHES):
        assert any(
            required_positions.isdisjoint(substituted)
            for required_positions in mask_placements
        )


def test_corpus_overlaps_match_brute_force_search(spark, small_data):
    expected = brute_force_overlaps(
        read_stored_rows(small_data, "documents"),
        read_stored_rows(small_data, "benchmark"),
    )
    assert (
        any(expected.values())
        and matches(queries.benchmark_overlaps(spark, small_data)) == expected
    )


def test_edited_passage_overlaps_match_brute_force_search(spark):
    rng = random.Random(1)
    items = [(n, generate_text(rng, 20)) for n in range(20)]
    documents = []
    for n in range(600):
        passage = rng.choice(items)[1].split()[rng.randrange(6) :]
        edited = [word if rng.random() < 0.68 else "other" for word in passage]
        documents.append(
            (
                n,
                " ".join(
                    [
                        *words(rng, rng.randrange(3)),
                        *edited,
                        *words(rng, rng.randrange(3)),
                    ]
                ),
            )
        )
    expected = brute_force_overlaps(documents, items)
    assert 200 < sum(map(bool, expected.values())) < 400
    assert (
        matches(
            mark_contaminated(
                create_documents_df(spark, documents),
                create_df(spark, "benchmark", items),
            )
        )
        == expected
    )


def test_handles_edge_case_rows(spark):
    rng = random.Random(2)
    long_item = words(rng, 14, "south")
    short_item = words(rng, 7)
    items = [(1, " ".join(long_item))] * 2 + [
        (None, " ".join(short_item)),
        (3, None),
        (4, "far too short"),
    ]
    contaminated_rows = [
        (None, "«" + "»,\n".join(long_item).upper()),
        (1, f"{generate_text(rng, 200_000)} {' '.join(long_item)}"),
        *[(2, " ".join(short_item))] * 2,
    ]
    clean_rows = [
        (None, None),
        (2, " ".join(short_item[1:])),
        (3, ""),
        *[(4, "far too short")] * 2,
    ]
    clean_rows += [(5, " ".join(long_item[:7])), (6, " ".join(long_item[7:]))]
    corpus_df = with_conflicting_columns(
        create_documents_df(spark, contaminated_rows + clean_rows).coalesce(1)
    )
    benchmark_df = with_conflicting_columns(create_df(spark, "benchmark", items))

    marked_df = mark_contaminated(corpus_df, benchmark_df)
    assert marked_df.count() == len(contaminated_rows + clean_rows)
    assert collect_sorted(
        marked_df.filter("contaminated").selectExpr("doc_id", "inline(overlaps)")
    ) == [
        (None, 1, 0, 13, 13),
        (1, 1, 200_000, 200_013, 13),
        *[(2, None, 0, 6, 7)] * 2,
    ]
    clean_df = drop_contaminated(corpus_df, benchmark_df)
    assert (
        clean_df.dtypes == corpus_df.dtypes
        and collect_sorted(clean_df, "doc_id", "text") == clean_rows
    )


def test_empty_benchmark_flags_no_documents(spark):
    marked_df = mark_contaminated(
        create_documents_df(spark, [(1, "a b c d e f g")]),
        create_df(spark, "benchmark", []),
    )
    assert collect_sorted(marked_df) == [(1, False, [])]
