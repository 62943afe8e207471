"""Demand and market metrics by time and location that the marts do not cover.

Inputs are clean trips with the columns added by ``with_derived_columns``. Each function aggregates the
trips first, so zone joins and window functions run only on the aggregated rows.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridelake.functions.display import percent
from ridelake.functions.periods import (
    calendar_days,
    ordinal_to_period,
    period_ordinal,
    within_period,
)
from ridelake.functions.trips import day_of_week, is_shared
from ridelake.operators.marts import avg_fare, trip_totals, with_month_rank
from ridelake.operators.zones import join_pickup_zone
from ridelake.schemas import PERIOD_COLUMNS
from ridelake.scratch import materialize


def monthly_platform_growth(trips: DataFrame) -> DataFrame:
    """Compute monthly market share, MoM and YoY growth ratios, and year-to-date revenue per platform.

    Growth is offset by calendar month, so it is null when the comparison month has no trips.
    """
    trip_count = F.col("trips")
    platform_window = Window.partitionBy("platform").orderBy(period_ordinal())
    ytd_window = Window.partitionBy("platform", "year").orderBy("month")
    return trip_totals(trips, "platform", *PERIOD_COLUMNS).select(
        "platform",
        *PERIOD_COLUMNS,
        "trips",
        "revenue",
        avg_fare(),
        percent(
            trip_count, F.sum(trip_count).over(Window.partitionBy(*PERIOD_COLUMNS))
        ).alias("share_pct"),
        (
            trip_count / F.sum(trip_count).over(platform_window.rangeBetween(-1, -1))
        ).alias("month_ratio"),
        (
            trip_count / F.sum(trip_count).over(platform_window.rangeBetween(-12, -12))
        ).alias("year_ratio"),
        F.sum("revenue").over(ytd_window).alias("ytd_revenue"),
    )


def weekday_hour_demand(trips: DataFrame) -> DataFrame:
    """Aggregate demand and fares by year, platform, day of week and hour."""
    keys = ("year", "platform", "day_of_week", "hour")
    platform_year_trips = F.sum("trips").over(Window.partitionBy("year", "platform"))
    return trip_totals(trips, *keys).select(
        *keys,
        "trips",
        avg_fare(),
        (F.col("revenue") / F.col("miles")).alias("fare_per_mile"),
        percent(F.col("trips"), platform_year_trips).alias("share_pct"),
    )


def kpi_cube(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute KPIs for every combination of the year, platform and borough dimensions.

    ``pooled`` is the grouping ID, with bit values 4, 2 and 1 set when year, platform and borough are rolled
    up. It distinguishes the total over all boroughs from trips with a null borough.
    """
    location_totals = join_pickup_zone(
        trip_totals(trips, "year", "platform", "pulocationid"), zones
    )
    dimensions = ("year", "platform", "pickup_borough")
    cube = location_totals.cube(*dimensions).agg(
        F.grouping_id().cast("int").alias("pooled"),
        *(
            F.sum(measure).alias(measure)
            for measure in ("trips", "revenue", "shared_trips")
        ),
        F.count_distinct("pulocationid").alias("pickup_locations"),
    )
    return cube.select(
        "pooled",
        *dimensions,
        "trips",
        "revenue",
        avg_fare(),
        "shared_trips",
        "pickup_locations",
    )


def zone_tipping_and_sharing(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute market share, tip frequency, tip percentage and shared-ride rate per pickup zone and platform."""
    measures = {
        "trips": F.count("*"),
        "tipped": F.count_if(F.col("tips") > 0),
        "tips": F.sum(F.zeroifnull("tips")),
        "fares": F.sum("base_passenger_fare"),
        "shared": F.count_if(is_shared(F.col("shared_request_flag"))),
    }
    location_totals = trips.groupBy("pulocationid", "platform").agg(
        *(measures[name].alias(name) for name in measures)
    )
    grouped = join_pickup_zone(location_totals, zones).groupBy(
        "pickup_zone", "platform"
    )
    trip_count = F.col("trips")
    return grouped.agg(*(F.sum(name).alias(name) for name in measures)).select(
        "pickup_zone",
        "platform",
        "trips",
        percent(
            trip_count, F.sum(trip_count).over(Window.partitionBy("pickup_zone"))
        ).alias("market_pct"),
        percent(F.col("tipped"), trip_count).alias("tipped_pct"),
        percent(F.col("tips"), F.col("fares")).alias("tip_pct"),
        percent(F.col("shared"), trip_count).alias("shared_pct"),
    )


def zone_rank_movement(zone_counts: DataFrame, k: int = 10) -> DataFrame:
    """Return the named zones that ``ENTERED``, ``STAYED`` in or ``LEFT`` the top ``k`` of ``zone_month_counts``.

    A month is compared only if both it and the previous calendar month have trips.
    """
    rank = F.col("rank")
    previous_rank = F.col("previous_rank")
    null_rank = F.lit(None).cast("int")
    stacked_ranks = F.stack(
        F.lit(2),
        period_ordinal(),
        rank,
        null_rank,
        period_ordinal() + 1,
        null_rank,
        rank,
    )
    rank_pairs = (
        with_month_rank(zone_counts)
        .select("pickup_zone", stacked_ranks.alias("ordinal", "rank", "previous_rank"))
        .groupBy("ordinal", "pickup_zone")
        .agg(F.max(rank).alias("rank"), F.max(previous_rank).alias("previous_rank"))
    )
    month_window = Window.partitionBy("ordinal")
    comparable = (F.count(rank).over(month_window) > 0) & (
        F.count(previous_rank).over(month_window) > 0
    )
    is_top_k = rank <= k
    was_top_k = previous_rank <= k
    movement = (
        F.when(is_top_k & was_top_k, "STAYED")
        .when(is_top_k, "ENTERED")
        .when(was_top_k, "LEFT")
    )
    labeled = rank_pairs.withColumns(
        {
            "movement": F.when(comparable, movement),
            **ordinal_to_period(F.col("ordinal")),
        }
    )
    return labeled.dropna(subset=["pickup_zone", "movement"]).select(
        *PERIOD_COLUMNS, "pickup_zone", "rank", "previous_rank", "movement"
    )


def daily_counts(trips: DataFrame, *keys: Column | str) -> DataFrame:
    """Count trips by month, ``keys`` and ``pickup_date``, excluding pickups outside the source file's month."""
    pickup_time = F.col("pickup_datetime")
    in_month_trips = trips.filter(within_period(pickup_time))
    grouped = in_month_trips.groupBy(
        *PERIOD_COLUMNS, *keys, pickup_time.cast("date").alias("pickup_date")
    )
    return grouped.agg(F.count("*").alias("trips"))


def daily_demand_anomalies(
    trips: DataFrame, high_ratio: float = 1.5, low_ratio: float = 0.5
) -> DataFrame:
    """Flag each platform's trip count as ``HIGH``, ``LOW`` or ``NORMAL`` for every day of the months with data.

    ``baseline`` is the median for the same weekday over the previous four weeks. The baseline and flag are
    null unless all four of those days fall in months with data.
    """
    counts = materialize(daily_counts(trips, "platform"))
    platforms_by_month = counts.groupBy(*PERIOD_COLUMNS).agg(
        F.collect_set("platform").alias("platforms")
    )
    all_platforms = F.array_distinct(
        F.flatten(F.collect_set("platforms").over(Window.partitionBy()))
    )
    date_spine = (
        platforms_by_month.withColumn("platforms", all_platforms)
        .withColumn("platform", F.explode("platforms"))
        .select("platform", F.explode(calendar_days()).alias("pickup_date"))
    )
    series = date_spine.join(counts, ["platform", "pickup_date"], "left").fillna(
        {"trips": 0}
    )

    count = F.col("trips")
    baseline = F.col("baseline")
    weekday_window = Window.partitionBy("platform", day_of_week(F.col("pickup_date")))
    lookback = weekday_window.orderBy(F.unix_date("pickup_date")).rangeBetween(-28, -7)
    middle_two_sum = (
        F.sum(count).over(lookback)
        - F.min(count).over(lookback)
        - F.max(count).over(lookback)
    )
    flag = (
        F.when(count > high_ratio * baseline, "HIGH")
        .when(count < low_ratio * baseline, "LOW")
        .when(baseline.isNotNull(), "NORMAL")
    )
    with_baseline = series.withColumn(
        "baseline", F.when(F.count(count).over(lookback) == 4, middle_two_sum / 2)
    )
    return with_baseline.select(
        "platform", "pickup_date", "trips", "baseline", flag.alias("flag")
    )
