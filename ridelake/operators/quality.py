"""Data quality reports on rejected rows and on anomalies in the cleaned trips."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelake.functions.periods import (
    ordinal_label,
    ordinal_to_period,
    period_ordinal,
    within_period,
)
from ridelake.functions.trips import nan_to_null, total_fare
from ridelake.operators.cleaning import (
    BAD_FARE,
    BAD_MILES,
    DUPLICATE,
    MISSING_KEY,
    clean_trips,
    rejection_reason,
    valid_trips,
)
from ridelake.operators.marts import trip_totals
from ridelake.operators.skew import repeat_rows, running_totals
from ridelake.operators.tables import count_by_month
from ridelake.operators.zones import normalize_zones
from ridelake.schemas import IDENTITY_COLUMNS, PERIOD_COLUMNS, TRIP_COLUMNS


def cleaning_funnel(raw: DataFrame) -> DataFrame:
    """Count the rows read, rejected (by first failing rule), dropped as duplicates and kept in each month."""
    reason = rejection_reason()
    validation_counts = raw.groupBy(*PERIOD_COLUMNS).agg(
        F.count("*").alias("rows_read"),
        *(
            F.count_if(reason == rule).alias(rule.lower())
            for rule in (MISSING_KEY, BAD_FARE, BAD_MILES)
        ),
        F.count_if(reason.isNull()).alias("valid"),
    )
    clean_counts = (
        clean_trips(raw).groupBy(*PERIOD_COLUMNS).agg(F.count("*").alias("kept"))
    )
    rows_kept = F.zeroifnull("kept")
    funnel = validation_counts.join(
        clean_counts, list(PERIOD_COLUMNS), "left"
    ).withColumns({"duplicates": F.col("valid") - rows_kept, "rows_kept": rows_kept})
    return funnel.drop("valid", "kept")


def count_trip_copies(raw: DataFrame) -> DataFrame:
    """Return the clean trips, each with its number of occurrences in the source file as ``copies``."""
    return valid_trips(raw).groupBy(*TRIP_COLUMNS).agg(F.count("*").alias("copies"))


def rejected_rows(raw: DataFrame, copy_counts: DataFrame) -> DataFrame:
    """Return every raw row that cleaning drops, with its ``reason``. ``copy_counts`` is ``count_trip_copies(raw)``."""
    flagged = _replace_nan_with_null(raw).select(
        *TRIP_COLUMNS, rejection_reason().alias("reason")
    )
    duplicate_counts = copy_counts.filter(F.col("copies") > 1).withColumn(
        "surplus", F.col("copies") - 1
    )
    duplicates = repeat_rows(duplicate_counts, "surplus").select(
        *TRIP_COLUMNS, F.lit(DUPLICATE).alias("reason")
    )
    return flagged.filter(F.col("reason").isNotNull()).union(duplicates)


def duplicate_trip_groups(raw: DataFrame) -> DataFrame:
    """Find groups of raw rows that match on all trip columns, and count their ``copies`` and ``variants``.

    More than one variant means that the rows differ in a column that cleaning ignores, and so were
    probably different trips.
    """
    variants = _replace_nan_with_null(raw).groupBy(*raw.columns).count()
    groups = variants.groupBy(*TRIP_COLUMNS).agg(
        F.sum("count").alias("copies"), F.count("*").alias("variants")
    )
    return groups.filter(F.col("copies") > 1)


def cross_month_duplicates(raw: DataFrame) -> DataFrame:
    """Find clean trips that appear in multiple monthly files, and the revenue they overcount in the marts.

    Each trip's months are recorded in bitmasks, one per 64 months, during deduplication. This needs only
    one shuffle and keeps the aggregation buffer at a fixed size.
    """
    ordinal = period_ordinal()
    month_bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), ordinal % 64)
    mask_indices = {period.ordinal // 64 for period in count_by_month(raw)}
    masks = (
        F.bit_or(F.when(F.floor(ordinal / 64) == index, month_bit).otherwise(0))
        for index in mask_indices
    )
    month_count = sum(map(F.bit_count, masks), F.lit(0).cast("bigint"))
    by_trip = valid_trips(raw).groupBy(*IDENTITY_COLUMNS)
    trip_months = by_trip.agg(
        month_count.alias("months"),
        F.min(ordinal).alias("first"),
        F.max(ordinal).alias("last"),
    )
    fare = total_fare(F.col("base_passenger_fare"), F.col("tips"))
    return trip_months.filter(F.col("months") > 1).select(
        *IDENTITY_COLUMNS,
        "months",
        ordinal_label(F.col("first")).alias("first_period"),
        ordinal_label(F.col("last")).alias("last_period"),
        (fare * (F.col("months") - 1)).alias("excess_revenue"),
    )


def out_of_period_trips(trips: DataFrame) -> DataFrame:
    """Summarize trips and revenue reported outside their pickup month, with the offset in months."""
    pickup = F.col("pickup_datetime")
    out_of_period_totals = trip_totals(
        trips.filter(~within_period(pickup)),
        *PERIOD_COLUMNS,
        F.year(pickup).alias("pickup_year"),
        F.month(pickup).alias("pickup_month"),
    )
    months_late = (
        (F.col("year") - F.col("pickup_year")) * 12
        + F.col("month")
        - F.col("pickup_month")
    )
    return out_of_period_totals.select(
        *PERIOD_COLUMNS,
        "pickup_year",
        "pickup_month",
        months_late.alias("months_late"),
        "trips",
        "revenue",
    )


def unmatched_location_ids(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Count trips for each pickup or drop-off id that is ``NOT_LISTED`` or has ``NO_NAME`` in the zone lookup."""
    roles = F.stack(
        F.lit(2), F.lit("pickup"), "pulocationid", F.lit("dropoff"), "dolocationid"
    )
    endpoints = trips.select(
        roles.alias("role", "locationid"), period_ordinal().alias("ordinal")
    )
    location_counts = endpoints.groupBy("role", "locationid").agg(
        F.count("*").alias("trips"),
        ordinal_label(F.min("ordinal")).alias("first_period"),
        ordinal_label(F.max("ordinal")).alias("last_period"),
    )
    zone_lookup = normalize_zones(zones).select(
        "locationid", F.col("zone").isNotNull().alias("named")
    )
    problem = F.when(F.col("named").isNull(), "NOT_LISTED").when(
        ~F.col("named"), "NO_NAME"
    )
    unmatched = location_counts.join(zone_lookup, "locationid", "left").filter(
        problem.isNotNull()
    )
    return unmatched.select(
        "role",
        "locationid",
        problem.alias("problem"),
        "trips",
        "first_period",
        "last_period",
    )


def monthly_fare_drift(trips: DataFrame) -> DataFrame:
    """Measure the drift in each platform's base fare distribution from the previous calendar month.

    ``drift`` is the exact Kolmogorov-Smirnov distance: the maximum absolute difference between the two
    months' empirical CDFs.
    """
    fare = F.col("base_passenger_fare")
    histogram = trips.groupBy(
        "platform", period_ordinal().alias("ordinal"), fare
    ).count()
    # Emit each month's counts twice: as the current month and as the baseline for the next month.
    count = F.col("count")
    zero = F.lit(0).cast("bigint")
    stacked_counts = F.stack(
        F.lit(2), "ordinal", count, zero, F.col("ordinal") + 1, zero, count
    )
    paired_counts = (
        histogram.select(
            "platform", fare, stacked_counts.alias("ordinal", "now", "previous")
        )
        .groupBy("platform", "ordinal", fare)
        .agg(F.sum("now").alias("now"), F.sum("previous").alias("previous"))
    )
    cumulative_counts = running_totals(
        paired_counts, ["platform", "ordinal"], fare, ["now", "previous"]
    )
    comparable = cumulative_counts.filter(
        (F.col("now_total") > 0) & (F.col("previous_total") > 0)
    )
    by_month = comparable.withColumns(ordinal_to_period(F.col("ordinal"))).groupBy(
        "platform", *PERIOD_COLUMNS
    )
    return by_month.agg(
        F.max("now_total").alias("trips"),
        F.max("previous_total").alias("previous_trips"),
        F.max(F.abs(_cumulative_share("now") - _cumulative_share("previous"))).alias(
            "drift"
        ),
    )


def _cumulative_share(weight: str) -> Column:
    return (F.col(f"{weight}_before") + F.col(weight)) / F.col(f"{weight}_total")


def _replace_nan_with_null(df: DataFrame) -> DataFrame:
    double_columns = [name for name, data_type in df.dtypes if data_type == "double"]
    return df.withColumns({name: nan_to_null(F.col(name)) for name in double_columns})
