"""Bounded, deterministic stratified sampling of labelled rows for classifier training."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridelake.errors import RidelakeError

MAX_LABELS = 500


def sample_per_label(
    df: DataFrame, max_rows: int, max_bytes: int | None = None
) -> DataFrame:
    """Sample at most ``max_rows`` distinct rows by hash, with an equal quota for each non-null ``label``.

    ``max_bytes`` limits the total ``text`` size in the same way, although each label's last text may exceed
    its budget. The added ``weight`` column is the number of input rows that each sampled row represents.
    Raises ``RidelakeError`` if there are more than ``MAX_LABELS`` labels.
    """
    df = df.filter("label IS NOT NULL")
    label_counts = df.groupBy("label").count().limit(MAX_LABELS + 1).collect()
    if len(label_counts) > MAX_LABELS:
        raise RidelakeError(f"a classifier takes at most {MAX_LABELS} different labels")
    if not label_counts:
        return df.withColumn("weight", F.lit(1.0))

    quota = max(max_rows // len(label_counts), 1)
    weights = F.create_map(
        *(
            F.lit(item)
            for label, count in label_counts
            for item in (label, max(count / quota, 1.0))
        )
    )
    row_hash = F.xxhash64(*df.columns)
    weighted = df.withColumn("weight", weights[F.col("label")])
    sampled = weighted.filter(
        F.shiftrightunsigned(row_hash, 11) * F.col("weight") < 2**53
    ).distinct()

    # Sampling leaves roughly `quota` rows per label, so the window partitions are small.
    window = Window.partitionBy("label").orderBy(row_hash)
    within_limits = F.row_number().over(window) <= quota
    if max_bytes is not None:
        preceding_bytes = F.sum(F.octet_length("text")).over(window) - F.octet_length(
            "text"
        )
        within_limits &= preceding_bytes < max_bytes / len(label_counts)
    return sampled.withColumn("fits", within_limits).filter("fits").drop("fits")
