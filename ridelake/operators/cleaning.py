"""Validation, deduplication and enrichment rules that turn raw rows into curated trips."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelake.functions.trips import (
    day_of_week,
    is_positive,
    nan_to_null,
    pickup_hour,
    pickup_timestamp,
    platform_name,
    total_fare,
)
from ridelake.operators.zones import join_pickup_zone
from ridelake.schemas import TRIP_COLUMNS

KEY_COLUMNS = ("pickup_datetime", "pulocationid", "dolocationid")

MISSING_KEY = "MISSING_KEY"
BAD_FARE = "BAD_FARE"
BAD_MILES = "BAD_MILES"
DUPLICATE = "DUPLICATE"

ADDED = "ADDED"
REMOVED = "REMOVED"


def drop_null_keys(raw: DataFrame, columns: Sequence[str] = KEY_COLUMNS) -> DataFrame:
    """Drop rows with a null in any key column (by default, the pickup time and both locations)."""
    for name in columns:
        raw = raw.filter(F.col(name).isNotNull())
    return raw


def filter_positive_fare(raw: DataFrame) -> DataFrame:
    """Keep rows with a positive base fare."""
    return raw.filter(is_positive(F.col("base_passenger_fare")))


def filter_positive_miles(raw: DataFrame) -> DataFrame:
    """Keep rows with a positive trip distance."""
    return raw.filter(is_positive(F.col("trip_miles")))


def rejection_reason() -> Column:
    """Return the code of the first validation rule a raw row fails, or null if the row is valid."""
    key_missing = F.greatest(*(F.col(name).isNull() for name in KEY_COLUMNS))
    return (
        F.when(key_missing, MISSING_KEY)
        .when(~is_positive(F.col("base_passenger_fare")), BAD_FARE)
        .when(~is_positive(F.col("trip_miles")), BAD_MILES)
    )


def valid_rows(raw: DataFrame) -> DataFrame:
    """Return the rows that pass validation, keeping all columns and replacing NaN tips with null."""
    valid = (
        raw.transform(drop_null_keys)
        .transform(filter_positive_fare)
        .transform(filter_positive_miles)
    )
    return valid.withColumn("tips", nan_to_null(F.col("tips")))


def valid_trips(raw: DataFrame) -> DataFrame:
    """Select the trip columns of valid rows. Duplicates are kept, so no shuffle is needed."""
    return valid_rows(raw).select(*TRIP_COLUMNS)


def dedup_trips(trips: DataFrame) -> DataFrame:
    """Deduplicate on all trip columns, including the source file's month.

    Map-side aggregation removes duplicates before the shuffle, so heavily duplicated rows cause no skew.
    """
    return trips.dropDuplicates(list(TRIP_COLUMNS))


def clean_trips(raw: DataFrame) -> DataFrame:
    """Return valid trips, deduplicated within each monthly file."""
    return dedup_trips(valid_trips(raw))


def with_derived_columns(trips: DataFrame) -> DataFrame:
    """Add ``platform``, ``hour``, ``day_of_week`` and ``total_fare``."""
    pickup_ts = pickup_timestamp(F.col("pickup_datetime"))
    return trips.withColumns(
        {
            "pickup_datetime": pickup_ts,
            "platform": platform_name(F.col("hvfhs_license_num")),
            "hour": pickup_hour(pickup_ts),
            "day_of_week": day_of_week(pickup_ts),
            "total_fare": total_fare(F.col("base_passenger_fare"), F.col("tips")),
        }
    )


def enrich_trips(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Add the curated table's derived and pickup zone columns to cleaned trips."""
    return join_pickup_zone(with_derived_columns(trips), zones)


def curate_trips(raw: DataFrame, zones: DataFrame) -> DataFrame:
    """Clean raw rows and add platform, time, fare and pickup zone columns."""
    return enrich_trips(clean_trips(raw), zones)


def compare_trips(old_trips: DataFrame, new_trips: DataFrame) -> DataFrame:
    """Return the distinct trips found in only one input, with ``change`` set to ``ADDED`` or ``REMOVED``.

    A single aggregation both deduplicates and diffs the inputs, so only one shuffle is needed.
    """
    combined = old_trips.select(*TRIP_COLUMNS, F.lit(False).alias("is_new")).union(
        new_trips.select(*TRIP_COLUMNS, F.lit(True).alias("is_new"))
    )
    change = F.when(F.bool_and("is_new"), ADDED).when(~F.bool_or("is_new"), REMOVED)
    return (
        combined.groupBy(*TRIP_COLUMNS)
        .agg(change.alias("change"))
        .filter(F.col("change").isNotNull())
    )
