"""General-purpose DataFrame operators."""

from collections.abc import Collection

from pyspark.sql import DataFrame

from ridelake.period import Period
from ridelake.schemas import PERIOD_COLUMNS
from ridelake.session import get_shuffle_partitions


def union_by_name(df: DataFrame, *others: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    for other in others:
        df = df.unionByName(other, allowMissingColumns=True)
    return df


def count_by_month(df: DataFrame) -> dict[Period, int]:
    """Return the row count of each non-empty month, in chronological order."""
    counts = df.groupBy(*PERIOD_COLUMNS).count().collect()
    return {Period(year, month): count for year, month, count in sorted(counts)}


def rebalance_by_month(df: DataFrame, periods: Collection[Period]) -> DataFrame:
    """Rebalance by month before writing ``periods``, so that tasks do not write a small file to every month.

    Adaptive query execution splits large months across tasks. A single month needs no shuffle.
    """
    return df.hint("rebalance", *PERIOD_COLUMNS) if len(periods) > 1 else df


def repartition_by_month(summary: DataFrame) -> DataFrame:
    """Repartition a summary so that months are written in parallel. Not for data that scales with trip volume."""
    return summary.repartition(
        get_shuffle_partitions(summary.sparkSession), *PERIOD_COLUMNS
    )
