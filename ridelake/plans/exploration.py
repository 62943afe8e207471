"""Exploratory analysis of one month of raw data, using a reproducible sample."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.operators import exploration
from ridelake.operators.tables import union_by_name
from ridelake.period import Period
from ridelake.schemas import EXPLORATION_COLUMNS
from ridelake.scratch import materialize
from ridelake.sources.trips import scan_trips

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ExplorationResult:
    """A month's row count, column types and chart data (columns ``chart``, ``bucket`` and ``trips``)."""

    rows: int
    column_types: dict[str, str]
    charts: DataFrame


def explore_month(
    spark: SparkSession,
    raw_path: str,
    zones: DataFrame,
    period: Period,
    sample_size: int = 50_000,
    seed: int = 42,
) -> ExplorationResult:
    """Profile a month and build chart data for platform mix, fares, hours and top pickup zones from one sample."""
    trips = scan_trips(spark, raw_path, EXPLORATION_COLUMNS, [period])
    row_count, column_types = exploration.table_profile(trips)
    log.info("%s has %d raw rows with columns %s", period, row_count, column_types)

    sample = materialize(exploration.sample_exact(trips, sample_size, seed))
    charts = union_by_name(
        _to_chart_rows("platform", exploration.platform_mix(sample), "platform"),
        _to_chart_rows("fare", exploration.fare_histogram(sample), "bucket"),
        _to_chart_rows("hour", exploration.hour_histogram(sample), "hour"),
        _to_chart_rows(
            "zone", exploration.top_pickup_zones(sample, zones), "pickup_zone"
        ),
    )
    return ExplorationResult(row_count, column_types, charts)


def _to_chart_rows(chart_name: str, counts: DataFrame, bucket_column: str) -> DataFrame:
    return counts.select(
        F.lit(chart_name).alias("chart"),
        F.col(bucket_column).cast("string").alias("bucket"),
        "trips",
    )
