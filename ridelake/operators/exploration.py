"""Exploratory analysis of raw trips: data profiling, deterministic sampling and chart aggregations."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, NumericType, StructField

from ridelake.functions.display import percent
from ridelake.functions.trips import nan_to_null, pickup_hour, platform_name_or_null
from ridelake.operators.dashboard import with_display_order
from ridelake.operators.skew import repeat_rows
from ridelake.operators.zones import join_zone_attributes
from ridelake.schemas import PERIOD_COLUMNS
from ridelake.scratch import materialize


def table_profile(df: DataFrame) -> tuple[int, dict[str, str]]:
    """Return the row count and the data type of each column."""
    return df.count(), dict(df.dtypes)


def column_profile(raw: DataFrame) -> DataFrame:
    """Profile each column per month in a single pass: type, row, null and NaN counts, and numeric range."""
    profiles = (
        _profile_column(field)
        for field in raw.schema
        if field.name not in PERIOD_COLUMNS
    )
    monthly_profiles = raw.groupBy(*PERIOD_COLUMNS).agg(
        F.array(*profiles).alias("profiles")
    )
    return monthly_profiles.select(*PERIOD_COLUMNS, F.inline("profiles"))


def sample_exact(df: DataFrame, n: int = 50_000, seed: int = 42) -> DataFrame:
    """Sample exactly ``n`` rows uniformly without replacement, or return all rows if there are fewer.

    Each row is scored by hashing its values, its index among duplicates and the seed, and the ``n`` lowest
    scores are selected. The sample is therefore independent of row order and file partitioning.
    """
    row_count = df.count()
    if row_count <= n:
        return df

    def hash_score(copy_index: Column) -> Column:
        # xxhash64 skips nulls, so hash a null flag for each column as well.
        null_flags = (F.col(name).isNull() for name in df.columns)
        return (
            F.xxhash64(F.lit(seed), copy_index.cast("bigint"), *df.columns, *null_flags)
            / 2.0**64
            + 0.5
        )

    # Prefilter by score to keep the final sort small. The cutoff starts ten standard deviations above the
    # expected n-th lowest score and doubles in the extremely unlikely case that too few rows pass.
    cutoff = (n + 10 * math.sqrt(n) + 100) / row_count
    counts = df.groupBy(*df.columns).agg(F.count("*").alias("_copies"))
    while True:
        candidates = materialize(
            counts.filter((F.col("_copies") > 1) | (hash_score(F.lit(1)) <= cutoff))
        )
        scored = repeat_rows(candidates, "_copies").withColumn(
            "_number", hash_score(F.col("copy"))
        )
        eligible = scored.filter(F.col("_number") <= cutoff)
        if cutoff >= 1 or eligible.count() >= n:
            return eligible.orderBy("_number", *df.columns).limit(n).select(*df.columns)
        cutoff *= 2


def platform_mix(raw: DataFrame) -> DataFrame:
    """Return the row count and percentage per platform. Unknown licence codes are grouped under null."""
    platform = platform_name_or_null(F.col("hvfhs_license_num")).alias("platform")
    counts = raw.groupBy(platform).agg(F.count("*").alias("trips"))
    return counts.withColumn(
        "share_pct", percent(F.col("trips"), F.sum("trips").over(Window.partitionBy()))
    )


def filter_fare_cap(raw: DataFrame, cap: float = 100.0) -> DataFrame:
    """Keep rows whose base fare is below the cap, including negative fares."""
    return raw.filter(F.col("base_passenger_fare") < cap)


def fare_histogram(raw: DataFrame, bins: int = 40, cap: float = 100.0) -> DataFrame:
    """Count base fares below the cap in equal-width, left-closed bins from zero. Bucket 0 holds negatives."""
    bin_width = cap / bins
    fare = F.col("base_passenger_fare")
    bucket = F.col("bucket")
    fare_bucket = (
        F.when(fare < 0, 0).otherwise(F.floor(fare / bin_width) + 1).cast("int")
    )
    counts = filter_fare_cap(raw, cap).groupBy(fare_bucket.alias("bucket")).count()
    return counts.select(
        bucket,
        F.when(bucket > 0, (bucket - 1) * bin_width).alias("fare_from"),
        (bucket * bin_width).alias("fare_to"),
        F.col("count").alias("trips"),
    )


def hour_histogram(raw: DataFrame) -> DataFrame:
    """Count rows per pickup hour, excluding null pickup times."""
    pickup_ts = F.col("pickup_datetime")
    timestamped = raw.filter(pickup_ts.isNotNull())
    return timestamped.groupBy(pickup_hour(pickup_ts).alias("hour")).agg(
        F.count("*").alias("trips")
    )


def top_pickup_zones(raw: DataFrame, zones: DataFrame, k: int = 15) -> DataFrame:
    """Return the ``k`` most frequent pickup zone names, breaking ties by name."""
    joined = join_zone_attributes(raw.groupBy("pulocationid").count(), zones).dropna(
        subset="pickup_zone"
    )
    counts = joined.groupBy("pickup_zone").agg(F.sum("count").alias("trips"))
    order = (F.desc("trips"), "pickup_zone")
    return with_display_order(counts.orderBy(*order).limit(k), *order)


def _profile_column(field: StructField) -> Column:
    value = F.col(field.name)
    is_nan = (
        F.isnan(value)
        if isinstance(field.dataType, (DoubleType, FloatType))
        else F.lit(False)
    )
    numeric_value = (
        nan_to_null(value) if isinstance(field.dataType, NumericType) else F.lit(None)
    )
    return F.struct(
        F.lit(field.name).alias("column_name"),
        F.lit(field.dataType.simpleString()).alias("data_type"),
        F.count("*").alias("row_count"),
        (F.count("*") - F.count(value)).alias("null_count"),
        F.count_if(is_nan).alias("nan_count"),
        F.min(numeric_value.cast("double")).alias("min_value"),
        F.max(numeric_value.cast("double")).alias("max_value"),
    )
