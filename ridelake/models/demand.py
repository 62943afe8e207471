"""Forecast demand for the latest month from the preceding months.

A location's forecast is its recent level times its day-of-week seasonality and, for hourly forecasts, its
hour-of-day seasonality. Low-volume locations have too few trips for reliable estimates, so seasonality is
shrunk towards the citywide profile. Fitting only sums daily counts, so one query plan covers all locations.
"""

import calendar
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelake.functions.clock import timestamp_at_hour
from ridelake.functions.periods import in_periods
from ridelake.functions.trips import day_of_week
from ridelake.operators.tables import count_by_month
from ridelake.operators.trends import daily_counts
from ridelake.operators.zones import join_pickup_zone
from ridelake.period import Period
from ridelake.schemas import PERIOD_COLUMNS
from ridelake.scratch import materialize

# Half-life of the exponential decay that weights each day when estimating the level.
_HALF_LIFE_DAYS = 28
# Strength of the citywide prior, as a pseudo-count of trips. Weekday profiles vary little between
# locations, while hourly profiles vary widely.
_WEEKDAY_PRIOR_TRIPS = 2000
_HOUR_PRIOR_TRIPS = 30


def daily_demand_forecast(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Return ``actual_trips`` and ``forecast_trips`` per non-null borough and day of the latest month."""
    with_borough = join_pickup_zone(daily_counts(trips, "pulocationid"), zones).dropna(
        subset="pickup_borough"
    )
    keys = ["pickup_borough", "pickup_date"]
    counts = materialize(
        with_borough.groupBy(*PERIOD_COLUMNS, *keys).agg(F.sum("trips").alias("trips"))
    )
    months = list(count_by_month(counts))
    train_periods = months[:-1]
    forecast_periods = months[-1:]
    forecast = forecast_days(counts, "pickup_borough", train_periods, forecast_periods)
    return _join_actuals(forecast, counts.filter(in_periods(forecast_periods)), keys)


def zone_hour_demand_forecast(trips: DataFrame) -> DataFrame:
    """Return ``actual_trips`` and ``forecast_trips`` per pickup location and hour of the latest month."""
    location_col = "pulocationid"
    counts = materialize(daily_counts(trips, location_col, "hour"))
    months = list(count_by_month(counts))
    train_periods = months[:-1]
    forecast_periods = months[-1:]

    history = counts.filter(in_periods(train_periods))
    shares = _smoothed_shares(history, F.col("hour"), 24, _HOUR_PRIOR_TRIPS)
    profiles = history.groupBy(location_col).agg(F.array(*shares).alias("shares"))
    forecast = (
        forecast_days(counts, location_col, train_periods, forecast_periods)
        .join(profiles, location_col)
        .select("*", F.posexplode("shares").alias("hour", "share"))
        .withColumn("forecast_trips", F.col("forecast_trips") * F.col("share"))
    )
    with_actuals = _join_actuals(
        forecast,
        counts.filter(in_periods(forecast_periods)),
        [location_col, "pickup_date", "hour"],
    )
    hour_start = timestamp_at_hour(F.col("pickup_date"), F.col("hour"))
    return with_actuals.select(
        location_col, hour_start.alias("hour_start"), "actual_trips", "forecast_trips"
    )


def forecast_days(
    counts: DataFrame,
    location_col: str,
    train_periods: list[Period],
    forecast_periods: list[Period],
) -> DataFrame:
    """Return daily ``forecast_trips`` for ``forecast_periods``, fitted on ``daily_counts`` in ``train_periods``.

    Months absent from ``train_periods`` are treated as missing data rather than as days with zero trips.
    """
    history = counts.filter(in_periods(train_periods))
    train_dates = _dates_in_periods(train_periods)
    last_day = max(train_dates, default=date.min)
    weekday = day_of_week(F.col("pickup_date"))
    ages_by_weekday = [
        [(last_day - day).days for day in train_dates if day.weekday() == n]
        for n in range(7)
    ]

    # Some weekdays occur more often than others, so normalise each share by that weekday's number of dates.
    shares = _smoothed_shares(history, weekday, 7, _WEEKDAY_PRIOR_TRIPS)
    rates = [share / max(len(ages), 1) for share, ages in zip(shares, ages_by_weekday)]
    recency_weight = F.pow(
        0.5, F.datediff(F.lit(last_day.isoformat()), "pickup_date") / _HALF_LIFE_DAYS
    )
    location_stats = history.groupBy(location_col).agg(
        F.array(*rates).alias("rates"),
        F.sum(recency_weight * F.col("trips")).alias("recent_trips"),
    )

    weekday_weights = [
        sum(0.5 ** (age / _HALF_LIFE_DAYS) for age in ages) for ages in ages_by_weekday
    ]
    level = F.col("recent_trips") / sum(
        F.col("rates")[n] * weight for n, weight in enumerate(weekday_weights)
    )
    forecast_dates = F.lit(
        [day.isoformat() for day in _dates_in_periods(forecast_periods)]
    ).cast("array<date>")
    location_days = location_stats.withColumn("pickup_date", F.explode(forecast_dates))
    return location_days.select(
        location_col,
        "pickup_date",
        (level * F.col("rates")[weekday]).alias("forecast_trips"),
    )


def _smoothed_shares(
    history: DataFrame, bucket: Column, n_buckets: int, prior_trips: int
) -> list[Column]:
    """Build aggregate expressions for a location's trip share per time bucket, shrunk towards the citywide share."""
    bucket_counts = [
        F.sum(F.when(bucket == n, F.col("trips")).otherwise(0))
        for n in range(n_buckets)
    ]
    citywide_shares = history.agg(
        *(F.zeroifnull(trips / F.sum("trips")) for trips in bucket_counts)
    ).first()
    return [
        (count + prior_trips * share) / (F.sum("trips") + prior_trips)
        for count, share in zip(bucket_counts, citywide_shares)
    ]


def _join_actuals(
    forecast: DataFrame, actuals: DataFrame, keys: list[str]
) -> DataFrame:
    joined = forecast.join(actuals, keys, "left")
    return joined.select(
        *keys, F.zeroifnull("trips").alias("actual_trips"), "forecast_trips"
    )


def _dates_in_periods(periods: list[Period]) -> list[date]:
    return [
        date(*period, day + 1)
        for period in periods
        for day in range(calendar.monthrange(*period)[1])
    ]
