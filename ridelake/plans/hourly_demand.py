"""Incrementally maintain trip counts and revenue by hourly window and pickup borough.

A monthly file's earliest and latest pickups can fall in adjacent months, so one hour can span two files.
Partial aggregates are stored separately for each source month and summed to build the hourly table.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake import schemas
from ridelake.functions.clock import hour_start
from ridelake.functions.periods import in_periods, near_period
from ridelake.operators.marts import trip_totals
from ridelake.operators.tables import repartition_by_month
from ridelake.period import Period
from ridelake.plans.changes import AppendedTrips, ChangeSet, process_pending_changes
from ridelake.sources.lake import Lake
from ridelake.sources.monthly import scan_months, write_months

STAGE = "hourly_demand"

# Tolerance for pickups before the start and after the end of their source file's month.
HOURS_BEFORE = 72
HOURS_AFTER = 24

_KEY = (*schemas.PERIOD_COLUMNS, "window_start", "pickup_borough")
_SUMS = ("trips", "revenue")
# ``year`` and ``month`` refer to the source file in the partial aggregates and ``window_start`` in the hourly table.
_STORED = schemas.struct(
    schemas.PERIOD,
    window_start=schemas.TIMESTAMP_NTZ,
    pickup_borough=schemas.STRING,
    trips=schemas.BIGINT,
    revenue=schemas.DOUBLE,
)


def update_hourly_demand(
    lake: Lake, appended: AppendedTrips | None = None
) -> list[Period]:
    """Aggregate changed or ``appended`` trips, quarantining those outside the pickup time tolerance."""
    return process_pending_changes(lake, STAGE, _update_hourly_counts, appended)


def read_hourly_demand(lake: Lake) -> DataFrame:
    """Read the current hourly aggregates, including the most recent hours."""
    return scan_months(lake.spark, lake.hourly_demand, _STORED).drop(
        *schemas.PERIOD_COLUMNS
    )


def read_quarantined_trips(lake: Lake) -> DataFrame:
    """Read the clean trips that were quarantined for falling outside the pickup time tolerance."""
    return scan_months(lake.spark, lake.untimely_trips, schemas.CURATED_TRIPS)


def _update_hourly_counts(changes: ChangeSet) -> None:
    lake = changes.lake
    pickup_time = F.col("pickup_datetime")
    within_tolerance = near_period(pickup_time, HOURS_BEFORE, HOURS_AFTER)

    def aggregate_by_hour(trips: DataFrame) -> DataFrame:
        windowed = trips.filter(within_tolerance).withColumn(
            "window_start", hour_start(pickup_time)
        )
        return trip_totals(windowed, *_KEY).select(_STORED.names)

    changes.apply(lambda trips: trips.filter(~within_tolerance), lake.untimely_trips)
    changes.apply(aggregate_by_hour, lake.hourly_contributions, _SUMS)

    affected_periods = _with_adjacent_months(changes.periods)
    partial_totals = scan_months(
        lake.spark,
        lake.hourly_contributions,
        _STORED,
        _with_adjacent_months(affected_periods),
    )
    hourly_totals = (
        partial_totals.withColumns(
            {"year": F.year("window_start"), "month": F.month("window_start")}
        )
        .filter(in_periods(affected_periods))
        .groupBy(*_KEY)
        .agg(*(F.sum(name).alias(name) for name in _SUMS))
    )
    write_months(
        repartition_by_month(hourly_totals), lake.hourly_demand, affected_periods
    )


def _with_adjacent_months(periods: Collection[Period]) -> set[Period]:
    return {period.shifted(offset) for period in periods for offset in (-1, 0, 1)}
