"""Derived column expressions for individual trips."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Maps licence codes to platform names.
PLATFORMS = {"HV0003": "Uber", "HV0005": "Lyft"}
OTHER_PLATFORM = "Other"
NAMED_PLATFORMS = tuple(PLATFORMS.values())


def nan_to_null(amount: Column) -> Column:
    """Replace NaN with null, since Spark sorts NaN above every number and propagates it through sums."""
    return F.when(~F.isnan(amount), amount)


def is_positive(amount: Column) -> Column:
    """Check whether the amount is positive; false for null and NaN. Supports Parquet predicate pushdown."""
    return amount.isNotNull() & (amount > 0) & ~F.isnan(amount)


def platform_name_or_null(licence: Column) -> Column:
    """Map a licence code to its platform name, or null if there is no exact match."""
    return F.coalesce(
        *(F.when(licence == code, name) for code, name in PLATFORMS.items())
    )


def platform_name(licence: Column) -> Column:
    """Map a licence code to its platform name, or ``Other`` if there is no exact match."""
    return F.coalesce(platform_name_or_null(licence), F.lit(OTHER_PLATFORM))


def pickup_timestamp(pickup: Column) -> Column:
    """Cast the pickup time to ``timestamp_ntz`` so the session time zone cannot shift it."""
    return pickup.cast("timestamp_ntz")


def pickup_hour(pickup: Column) -> Column:
    """Return the wall-clock pickup hour, from 0 to 23."""
    return F.hour(pickup)


def day_of_week(day: Column) -> Column:
    """Return the day of the week, from 0 (Monday) to 6 (Sunday)."""
    return F.weekday(day)


def total_fare(base_fare: Column, tips: Column) -> Column:
    """Return the base fare plus tips. Null and NaN tips count as zero; negative tips are included as is."""
    return base_fare + F.coalesce(nan_to_null(tips), F.lit(0.0))


def is_shared(flag: Column) -> Column:
    """Check whether a shared ride was requested (the flag is exactly ``Y``). Never null."""
    return flag.eqNullSafe("Y")
