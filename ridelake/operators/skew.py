"""Running totals, exact quantiles and row replication that stay parallel on skewed data.

Spark's built-in window and ``percentile`` functions process each group in a single task. These operators
give the same results without that bottleneck when one route, month or duplicated row dominates the table.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ridelake.scratch import materialize
from ridelake.session import get_shuffle_partitions


class Quantile(NamedTuple):
    """A quantile spec: the value at zero-based position ``fraction * (n - 1)`` of a column's n sorted values.

    Fractional positions are interpolated linearly, or use the lower value if ``interpolate`` is false.
    """

    column: str
    fraction: float
    interpolate: bool = True


def running_totals(
    df: DataFrame, keys: Sequence[str], order: Column, weights: Sequence[str]
) -> DataFrame:
    """For each weight ``w``, add ``w_before`` (sum of the group's preceding rows) and ``w_total`` (group total).

    Rows must be unique on ``keys`` and ``order``, so aggregate first. They are range-partitioned about evenly,
    each partition is summed independently, and groups that span partitions are adjusted by prefix-sum offsets.
    """
    partitioned = df.repartitionByRange(*keys, order).withColumn(
        "_range", F.spark_partition_id()
    )
    # Range boundaries are sampled. Materialize so that both branches below see the same boundaries.
    partitioned = materialize(partitioned)

    partition_window = Window.partitionBy(*keys, "_range").orderBy(order)
    local_sums = partitioned.withColumns(
        _preceding_and_total_sums(weights, partition_window)
    ).alias("local")

    group_window = Window.partitionBy(*keys).orderBy("_range")
    offsets = (
        partitioned.groupBy(*keys, "_range")
        .agg(*(F.sum(weight).alias(weight) for weight in weights))
        .withColumns(_preceding_and_total_sums(weights, group_window))
        .withColumn("_pieces", F.count("*").over(Window.partitionBy(*keys)))
        .filter(F.col("_pieces") > 1)
        .alias("carried")
    )

    # Only a partition's first and last groups can span partitions, so at most two rows per partition are broadcast.
    join_condition = [
        F.col(f"local.{key}").eqNullSafe(F.col(f"carried.{key}"))
        for key in (*keys, "_range")
    ]
    sums = []
    for weight in weights:
        before = f"{weight}_before"
        total = f"{weight}_total"
        sums.append(
            (F.col(f"local.{before}") + F.zeroifnull(f"carried.{before}")).alias(before)
        )
        sums.append(F.coalesce(f"carried.{total}", f"local.{total}").alias(total))
    joined = local_sums.join(F.broadcast(offsets), join_condition, "left")
    return joined.select(*(f"local.{name}" for name in df.columns), *sums)


def exact_quantiles(
    df: DataFrame, keys: Sequence[str], wanted: Mapping[str, Quantile]
) -> DataFrame:
    """Return one row per group with its row count (``rows``) and the requested quantiles of non-null columns.

    Values are pre-aggregated into counts before the shuffle, so only a group's distinct values are sorted.
    """
    columns = sorted({quantile.column for quantile in wanted.values()})
    values = df.select(
        *keys, F.posexplode(F.array(*columns)).alias("_column", "_value")
    )
    histogram = values.groupBy(*keys, "_column", "_value").agg(
        F.count("*").alias("rows")
    )
    cumulative_counts = running_totals(
        histogram, [*keys, "_column"], F.col("_value"), ["rows"]
    )

    def build_quantile_expr(quantile: Quantile) -> Column:
        is_target_column = F.col("_column") == columns.index(quantile.column)
        position = quantile.fraction * (F.col("rows_total") - 1)
        low, high = (
            F.max(
                F.when(
                    is_target_column & (F.col("rows_before") <= index), F.col("_value")
                )
            )
            for index in (F.floor(position), F.ceil(position))
        )
        if not quantile.interpolate:
            return low
        return F.when(low == high, low).otherwise(
            low + (high - low) * F.max(position - F.floor(position))
        )

    quantile_exprs = [
        build_quantile_expr(quantile).alias(name) for name, quantile in wanted.items()
    ]
    return cumulative_counts.groupBy(*keys).agg(
        F.max("rows_total").alias("rows"), *quantile_exprs
    )


def repeat_rows(
    df: DataFrame, count_column: str, block_size: int = 1_000_000
) -> DataFrame:
    """Replicate each row by the value in ``count_column``, numbering the copies from 1 in ``copy``.

    The first ``block_size`` copies are generated without a shuffle; further blocks are spread across tasks.
    The input is scanned twice, so it should be materialized.
    """
    one = F.lit(1).cast("bigint")
    block = F.lit(block_size).cast("bigint")
    first_blocks = df.filter(F.col(count_column) > 0).withColumn("_first", one)
    block_starts = F.explode(F.sequence(block + one, count_column, block))
    extra_blocks = df.filter(F.col(count_column) > block).withColumn(
        "_first", block_starts
    )
    repartitioned = extra_blocks.repartition(
        get_shuffle_partitions(df.sparkSession), *extra_blocks.columns
    )
    block_end = F.least(F.col("_first") + block - one, F.col(count_column))
    copies = first_blocks.union(repartitioned).withColumn(
        "copy", F.explode(F.sequence("_first", block_end))
    )
    return copies.drop("_first", count_column)


def _preceding_and_total_sums(
    weights: Sequence[str], window: WindowSpec
) -> dict[str, Column]:
    preceding_frame = window.rowsBetween(Window.unboundedPreceding, -1)
    full_frame = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    prefix_sums = {
        f"{weight}_before": F.coalesce(F.sum(weight).over(preceding_frame), F.lit(0))
        for weight in weights
    }
    return prefix_sums | {
        f"{weight}_total": F.sum(weight).over(full_frame) for weight in weights
    }
