import pytest
from pyspark.sql import functions as F

from ridelake.llm.exact_duplicates import drop_exact_duplicates, mark_exact_duplicates
from tests.builders import collect_sorted
from tests.llm.corpus import create_documents_df, with_conflicting_columns

LONG_TEXT = "long " * 400_000
# Each case is an input row followed by its expected keep_id, group_size and kept values.
CASES = [
    ((None, "orphan"), None, 2, False),
    ((None, "orphan"), None, 2, True),
    ((None, "same"), 2, 3, False),
    ((-1, "same"), 2, 3, False),
    ((2, "same"), 2, 3, True),
    ((3, "Same"), 3, 1, True),
    ((4, "same "), 4, 1, True),
    ((5, None), 6, 2, False),
    ((6, ""), 6, 2, True),
    ((7, LONG_TEXT + "a"), 9, 2, False),
    ((8, LONG_TEXT + "b"), 8, 1, True),
    ((9, LONG_TEXT + "a"), 9, 2, True),
    ((10, "twice the row"), 10, 2, False),
    ((10, "twice the row"), 10, 2, True),
    ((11, "caf\u00e9"), 11, 1, True),
    ((11, "cafe\u0301"), 12, 2, False),
    ((12, "cafe\u0301"), 12, 2, True),
]


@pytest.fixture
def corpus(spark):
    return with_conflicting_columns(
        create_documents_df(spark, [row for row, *_ in CASES])
    )


@pytest.mark.parametrize("prefix_bytes", [1, 256])
def test_groups_only_identical_texts_and_keeps_largest_id(corpus, prefix_bytes):
    marked_df = mark_exact_duplicates(corpus, prefix_bytes)
    assert collect_sorted(marked_df, "doc_id", "keep_id", "group_size", "kept") == [
        (row[0], *expected) for row, *expected in CASES
    ]
    assert set(collect_sorted(marked_df, "row", "length")) == {("extra", "extra")}


def test_deduplication_keeps_one_unchanged_row_per_text(corpus):
    deduplicated_df = drop_exact_duplicates(corpus)
    assert deduplicated_df.dtypes == corpus.dtypes
    assert collect_sorted(deduplicated_df, "doc_id", "text") == [
        row for row, *_, is_kept in CASES if is_kept
    ]


def test_texts_differing_only_in_invalid_utf8_are_not_duplicates(spark):
    # Synthetic invalid UTF-8.
    invalid_utf8_df = create_documents_df(spark, [(1, "61FF"), (2, "61FE")]).withColumn(
        "text", F.unhex("text").cast("string")
    )
    assert collect_sorted(mark_exact_duplicates(invalid_utf8_df), "kept") == [
        (True,),
        (True,),
    ]


def test_deduplication_uses_no_python_udfs(corpus, stored_plans):
    drop_exact_duplicates(corpus)
    assert stored_plans and not any(
        marker in plan for plan in stored_plans for marker in ("Python", "InArrow")
    )
