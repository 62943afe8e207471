"""Exact deduplication by progressive refinement, in pure Spark SQL.

Candidates are narrowed by text length and then by prefix hash, and only the remaining candidates are
hashed in full. Duplicates are detected without shuffling any text.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.llm import documents
from ridelake.operators.groups import SaltedGroups, flag_bloom_matches
from ridelake.scratch import IntermediateTables, materialize


def mark_exact_duplicates(docs: DataFrame, prefix_bytes: int = 256) -> DataFrame:
    """Return every row with ``text`` dropped and ``keep_id``, ``group_size`` and ``kept`` added.

    Texts are compared byte for byte, with null treated as empty. The row with the largest id in each
    duplicate group is kept. Null ids rank lowest, and exactly one row is kept in a tie. Existing columns
    named like the three output columns are overwritten. Empty input returns no rows.
    """
    payload_cols = docs.drop("text", "keep_id", "group_size", "kept").columns
    return _detect_exact_duplicates(docs, payload_cols, prefix_bytes).select(
        "carried.*", "keep_id", "group_size", "kept"
    )


def drop_exact_duplicates(docs: DataFrame, prefix_bytes: int = 256) -> DataFrame:
    """Keep one row per distinct text, as chosen by ``mark_exact_duplicates``, leaving all columns unchanged."""
    return documents.filter_and_deduplicate(
        docs, _detect_exact_duplicates(docs, ["doc_id"], prefix_bytes)
    )


def _detect_exact_duplicates(
    docs: DataFrame, payload_cols: list[str], prefix_bytes: int
) -> DataFrame:
    content = F.coalesce("text", F.lit("")).cast("binary")
    keyed = docs.select(
        F.struct(*("`" + name.replace("`", "``") + "`" for name in payload_cols)).alias(
            "carried"
        ),
        documents.doc_id(),
        "text",
        F.length(content).alias("length"),
        F.xxhash64(F.substring(content, 1, prefix_bytes)).alias("prefix_hash"),
    )
    with IntermediateTables() as scratch:
        prefix_counts = scratch.store(
            keyed.groupBy("length", "prefix_hash").agg(F.count("*").alias("rows"))
        )
        by_length = SaltedGroups(prefix_counts, "length", spread="prefix_hash")
        same_length = by_length.attach(
            by_length.totals(peers=F.sum("rows")).filter("peers > 1")
        )
        same_prefix = same_length.filter("rows > 1").select("length", "prefix_hash")
        is_candidate = F.col("maybe_listed")
        hashed = materialize(
            flag_bloom_matches(keyed, same_prefix).select(
                "carried",
                "doc_id",
                F.monotonically_increasing_id().alias("row"),
                F.when(is_candidate, F.unhex(F.sha2(content, 256))).alias("full_hash"),
                F.when(is_candidate, documents.text_hash()).alias("text_hash"),
            )
        )

    by_content = SaltedGroups(
        hashed.filter("full_hash IS NOT NULL"), "full_hash", spread="row"
    )
    sort_key = F.struct("doc_id", "row")
    candidates = by_content.attach(
        by_content.totals(winner=F.max(sort_key), group_size=F.count("*"))
    )
    singletons = hashed.filter("full_hash IS NULL").withColumns(
        {"winner": sort_key, "group_size": F.lit(1)}
    )
    result_cols = {
        "keep_id": F.col("winner.doc_id"),
        "kept": F.col("winner.row") == F.col("row"),
    }
    return candidates.unionByName(singletons).withColumns(result_cols)
