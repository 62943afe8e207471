"""Shared column expressions and row filters for document operators.

Ids may be null or duplicated, so rows are identified by the composite key of ``doc_id`` and ``text_hash``.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridelake.operators.groups import flag_bloom_matches
from ridelake.scratch import materialize

ROW_KEY_COLUMNS = ("doc_id", "text_hash")


def doc_id() -> Column:
    """Return ``doc_id`` cast to a 64-bit integer."""
    return F.col("doc_id").cast("bigint").alias("doc_id")


def text(column: str = "text") -> Column:
    """Return ``column`` as decodable ``text``: null becomes empty and invalid UTF-8 becomes U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit("")).alias(
        "text"
    )


def text_hash() -> Column:
    """Return a hash of ``text`` to distinguish rows that share an id."""
    return F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_hash")


def row_key_join_condition(left: str, right: str) -> list[Column]:
    """Build a null-safe join condition on the row key for two aliased DataFrames."""
    return [
        F.col(f"{left}.{name}").eqNullSafe(F.col(f"{right}.{name}"))
        for name in ROW_KEY_COLUMNS
    ]


def drop_by_row_key(docs: DataFrame, drop_keys: DataFrame) -> DataFrame:
    """Drop documents whose row key is in ``drop_keys``. Only Bloom filter matches are shuffled."""
    drop_keys = materialize(drop_keys.select(*ROW_KEY_COLUMNS).distinct())
    unmatched, candidates = _split_by_bloom_filter(docs, drop_keys)
    return _union_retained_rows(unmatched, candidates, drop_keys)


def filter_and_deduplicate(docs: DataFrame, keep_flags: DataFrame) -> DataFrame:
    """Return the documents flagged as ``kept``, deduplicated by id and text."""
    key_stats = keep_flags.groupBy(*ROW_KEY_COLUMNS).agg(
        F.max("kept").alias("kept"), F.count("*").alias("rows")
    )
    affected_keys = materialize(key_stats.filter("rows > 1 OR NOT kept"))
    unmatched, candidates = _split_by_bloom_filter(docs, affected_keys)
    dedup_window = Window.partitionBy(*ROW_KEY_COLUMNS).orderBy(
        F.xxhash64(F.col("doc").cast("string"))
    )
    deduplicated = candidates.withColumn(
        "repeat", F.row_number().over(dedup_window)
    ).filter("repeat = 1")
    return _union_retained_rows(
        unmatched, deduplicated, affected_keys.filter("NOT kept")
    )


def _split_by_bloom_filter(
    docs: DataFrame, keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    keyed = docs.select(F.struct("*").alias("doc"), doc_id(), text_hash())
    flagged = flag_bloom_matches(keyed, keys.select(*ROW_KEY_COLUMNS))
    return flagged.filter("NOT maybe_listed"), flagged.filter("maybe_listed")


def _union_retained_rows(
    unmatched: DataFrame, candidates: DataFrame, drop_keys: DataFrame
) -> DataFrame:
    retained = candidates.alias("suspect").join(
        drop_keys.alias("gone"), row_key_join_condition("suspect", "gone"), "left_anti"
    )
    return unmatched.select("doc.*").union(retained.select("doc.*"))
