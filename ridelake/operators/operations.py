"""Payout, speed and fleet size metrics, which need two raw columns not in the curated table, plus price gaps."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridelake.functions.clock import hour_start
from ridelake.functions.display import percent
from ridelake.functions.trips import NAMED_PLATFORMS, nan_to_null
from ridelake.operators.cleaning import with_derived_columns, valid_rows
from ridelake.operators.marts import trip_totals
from ridelake.operators.skew import running_totals
from ridelake.operators.zones import join_pickup_zone
from ridelake.schemas import PERIOD_COLUMNS, ROUTE_COLUMNS, TRIP_COLUMNS

MAX_SPEED_MPH = 80
MAX_DURATION_HOURS = 6
_SECONDS_PER_HOUR = 3600


def detailed_trips(raw: DataFrame) -> DataFrame:
    """Return clean trips with ``seconds``, ``hours`` and ``payout``, taking the maximum across duplicates."""
    by_trip = valid_rows(raw).groupBy(*TRIP_COLUMNS)
    deduped = by_trip.agg(
        F.max("trip_time").alias("seconds"),
        F.max(nan_to_null(F.col("driver_pay"))).alias("payout"),
    )
    return with_derived_columns(
        deduped.withColumn("hours", F.col("seconds") / _SECONDS_PER_HOUR)
    )


def invalid_duration_reason() -> Column:
    """Return the reason a ``detailed_trips`` row has an invalid duration, or null if it is valid."""
    hours = F.col("hours")
    return (
        F.when(hours.isNull() | (hours <= 0), "NO_DURATION")
        .when(hours > MAX_DURATION_HOURS, "TOO_LONG")
        .when(F.col("trip_miles") > MAX_SPEED_MPH * hours, "TOO_FAST")
    )


def implausible_durations(trips: DataFrame) -> DataFrame:
    """Summarize trips that pass cleaning but have an invalid duration, by month and ``problem``."""
    totals = trip_totals(
        trips, *PERIOD_COLUMNS, invalid_duration_reason().alias("problem")
    )
    share = percent(
        F.col("trips"), F.sum("trips").over(Window.partitionBy(*PERIOD_COLUMNS))
    )
    shares = totals.select(
        *PERIOD_COLUMNS, "problem", "trips", "revenue", share.alias("share_pct")
    )
    return shares.filter(F.col("problem").isNotNull())


def platform_take_rate(trips: DataFrame) -> DataFrame:
    """Compute the share of base fares not paid to drivers and the payout per trip hour, by platform and month.

    Trips with a null or negative payout are excluded. The hourly rate only includes trips with a valid
    duration.
    """
    payout = F.col("payout")
    valid_duration = invalid_duration_reason().isNull()
    fares = F.sum("base_passenger_fare")
    payouts = F.sum(payout)
    by_month = trips.filter(payout >= 0).groupBy("platform", *PERIOD_COLUMNS)
    return by_month.agg(
        F.count("*").alias("trips"),
        fares.alias("fares"),
        payouts.alias("payouts"),
        percent(fares - payouts, fares).alias("take_pct"),
        (
            F.sum(F.when(valid_duration, payout))
            / F.sum(F.when(valid_duration, F.col("hours")))
        ).alias("payout_per_hour"),
    )


def borough_speed_by_hour(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Compare hourly speed in each pickup borough to its all-day average, for trips with a valid duration."""
    sums = [F.sum(name).alias(name) for name in ("trips", "trip_miles", "hours")]
    valid = trips.filter(invalid_duration_reason().isNull()).withColumn(
        "trips", F.lit(1)
    )
    location_totals = join_pickup_zone(
        valid.groupBy("pulocationid", "hour").agg(*sums), zones
    )
    borough_window = Window.partitionBy("pickup_borough")
    mph = F.col("trip_miles") / F.col("hours")
    baseline_mph = F.sum("trip_miles").over(borough_window) / F.sum("hours").over(
        borough_window
    )
    hourly_totals = location_totals.groupBy("pickup_borough", "hour").agg(*sums)
    return hourly_totals.select(
        "pickup_borough",
        "hour",
        "trips",
        mph.alias("mph"),
        percent(mph, baseline_mph).alias("of_usual_pct"),
    )


def peak_concurrent_trips(trips: DataFrame) -> DataFrame:
    """Compute peak and average concurrent trips, and the time of the first peak, by platform and clock hour.

    Trips with a valid duration are split at hour boundaries so that a sweep line can run on each hour separately.
    """
    seconds = F.col("seconds")
    pickup = F.col("pickup_datetime")
    min_seconds = _SECONDS_PER_HOUR / MAX_SPEED_MPH * F.col("trip_miles")
    valid = trips.filter(
        seconds.between(min_seconds, MAX_DURATION_HOURS * _SECONDS_PER_HOUR)
    )

    # Times are exact offsets in seconds from the start of an hour.
    pickup_offset = F.minute(pickup) * 60 + F.extract(F.lit("SECONDS"), pickup)
    hour_index = F.explode(
        F.sequence(
            F.lit(0),
            F.ceil((pickup_offset + seconds) / _SECONDS_PER_HOUR).cast("int") - 1,
        )
    )
    start_offset = pickup_offset - F.col("later") * _SECONDS_PER_HOUR
    start = F.greatest(start_offset, F.lit(0))
    end = F.least(start_offset + seconds, F.lit(_SECONDS_PER_HOUR))
    events = valid.withColumn("later", hour_index).select(
        "platform",
        (hour_start(pickup) + F.make_dt_interval(hours="later")).alias("hour_start"),
        F.posexplode(F.array(start, end)).alias("is_end", "second"),
    )
    keys = ["platform", "hour_start"]
    second = F.col("second").cast("decimal(10,6)")
    change = F.col("change")
    net_changes = events.groupBy(*keys, second.alias("second")).agg(
        F.sum(1 - 2 * F.col("is_end")).alias("change")
    )

    active_trips = F.col("change_before") + change
    first_peak = F.min_by(second, F.struct(-active_trips, second))
    by_hour = running_totals(net_changes, keys, F.col("second"), ["change"]).groupBy(
        *keys
    )
    return by_hour.agg(
        F.max(active_trips).alias("peak_trips"),
        (F.col("hour_start") + F.make_dt_interval(secs=first_peak)).alias("peak_at"),
        (F.sum(-change * second).cast("double") / _SECONDS_PER_HOUR).alias("avg_trips"),
    )


def platform_price_gap(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Compare mean Uber and Lyft base fares on the routes and hours both serve, by month and pickup borough.

    Each (route, hour) pair has the same weight for both platforms, which controls for differences in trip mix.
    """
    fare_filters = {
        f"{platform.lower()}_fare": F.col("platform") == platform
        for platform in NAMED_PLATFORMS
    }
    means = (
        F.avg(F.when(cond, F.col("base_passenger_fare"))).alias(name)
        for name, cond in fare_filters.items()
    )
    platform_trips = trips.filter(F.col("platform").isin(*NAMED_PLATFORMS))
    fares = platform_trips.groupBy(*PERIOD_COLUMNS, *ROUTE_COLUMNS, "hour").agg(
        F.count("*").alias("trips"), *means
    )

    matched_trips = F.when(
        F.isnotnull("uber_fare") & F.isnotnull("lyft_fare"), F.col("trips")
    )
    by_borough = join_pickup_zone(fares, zones).groupBy(
        *PERIOD_COLUMNS, "pickup_borough"
    )
    prices = by_borough.agg(
        F.sum("trips").alias("trips"),
        F.zeroifnull(F.sum(matched_trips)).alias("matched_trips"),
        *(
            (F.sum(matched_trips * F.col(name)) / F.sum(matched_trips)).alias(name)
            for name in fare_filters
        ),
    )
    return prices.withColumn("price_ratio", F.try_divide("lyft_fare", "uber_fare"))
