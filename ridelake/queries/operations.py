"""Operational metrics: platform pricing, take rates, trip speeds and concurrent trips."""

from pyspark.sql import DataFrame, SparkSession

from ridelake.operators import operations
from ridelake.queries import inputs
from ridelake.queries.inputs import (
    CURATED_SQL,
    IS_VALID_SQL,
    NAMES_SQL,
    PLATFORM_SQL,
    TRIP_VALUES_SQL,
)
from ridelake.sources.tables import read_table_for_grouping

_DETAILED_SQL = f"""detailed AS (
    SELECT *,
        CASE WHEN (hours > 0) IS NOT TRUE THEN 'NO_DURATION' WHEN hours > 6 THEN 'TOO_LONG'
            WHEN trip_miles > 80 * hours THEN 'TOO_FAST' END AS problem
    FROM (
        SELECT {TRIP_VALUES_SQL}, max(trip_time) AS seconds, max(trip_time) / 3600 AS hours,
            max(driver_pay) FILTER (NOT isnan(driver_pay)) AS payout
        FROM trips_raw WHERE {IS_VALID_SQL} GROUP BY ALL))"""


def _read_detailed_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return operations.detailed_trips(
        read_table_for_grouping(spark, data_dir, "trips_raw")
    )


def platform_take_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the take rate on base fares and driver pay per trip hour for each platform and month."""
    return operations.platform_take_rate(_read_detailed_trips(spark, data_dir))


PLATFORM_TAKE_RATE_SQL = f"""
WITH {_DETAILED_SQL}
SELECT {PLATFORM_SQL} AS platform, year, month, count(*) AS trips, sum(base_passenger_fare) AS fares,
    sum(payout) AS payouts, 100 * (1 - payouts / fares) AS take_pct,
    sum(payout) FILTER (problem IS NULL) / sum(hours) FILTER (problem IS NULL) AS payout_per_hour
FROM detailed WHERE payout >= 0 GROUP BY 1, 2, 3"""


def borough_speed_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return average speed per pickup borough and hour of day as a measure of congestion."""
    return operations.borough_speed_by_hour(
        _read_detailed_trips(spark, data_dir), inputs.zones(spark, data_dir)
    )


BOROUGH_SPEED_BY_HOUR_SQL = f"""
WITH {_DETAILED_SQL}, {NAMES_SQL}
SELECT borough AS pickup_borough, hour(pickup_datetime)::INT AS hour, count(*) AS trips,
    sum(trip_miles) / sum(hours) AS mph,
    100 * mph * sum(sum(hours)) OVER whole_day / sum(sum(trip_miles)) OVER whole_day AS of_usual_pct
FROM detailed LEFT JOIN names ON locationid = pulocationid WHERE problem IS NULL GROUP BY 1, 2
WINDOW whole_day AS (PARTITION BY borough)"""


def implausible_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count clean trips per month with no positive duration, a duration over six hours or a speed over 80 mph."""
    return operations.implausible_durations(_read_detailed_trips(spark, data_dir))


IMPLAUSIBLE_DURATIONS_SQL = f"""
WITH {_DETAILED_SQL}
SELECT year, month, problem, count(*) AS trips, sum(base_passenger_fare + coalesce(tips, 0)) AS revenue,
    100 * count(*) / sum(count(*)) OVER (PARTITION BY year, month) AS share_pct
FROM detailed GROUP BY year, month, problem QUALIFY problem IS NOT NULL"""


def peak_concurrent_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return peak concurrent trips per platform and hour as a measure of required fleet size."""
    return operations.peak_concurrent_trips(_read_detailed_trips(spark, data_dir))


PEAK_CONCURRENT_TRIPS_SQL = f"""
WITH {_DETAILED_SQL},
rides AS (
    SELECT {PLATFORM_SQL} AS platform, pickup_datetime AS begins, pickup_datetime + to_seconds(seconds) AS ends
    FROM detailed WHERE seconds BETWEEN 45 * trip_miles AND 21600),
legs AS (
    SELECT platform, hour_start, greatest(begins, hour_start) AS opens,
        least(ends, hour_start + INTERVAL 1 HOUR) AS closes
    FROM rides, unnest(range(date_trunc('hour', begins), ends, INTERVAL 1 HOUR)) AS hours(hour_start)),
levels AS (
    SELECT *, (
        SELECT count(*) FROM legs other
        WHERE other.platform = legs.platform AND other.hour_start = legs.hour_start
            AND other.opens <= legs.opens AND legs.opens < other.closes) AS under_way
    FROM legs)
SELECT platform, hour_start, max(under_way) AS peak_trips, first(opens ORDER BY under_way DESC, opens) AS peak_at,
    sum(epoch(closes - opens)) / 3600 AS avg_trips
FROM levels GROUP BY ALL"""


def platform_price_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare Uber and Lyft base fares on trips matched by route and hour of day."""
    return operations.platform_price_gap(
        inputs.trips(spark, data_dir), inputs.zones(spark, data_dir)
    )


PLATFORM_PRICE_GAP_SQL = f"""
WITH {CURATED_SQL},
cells AS (
    SELECT year, month, pickup_borough, count(*) AS n, if(count(DISTINCT platform) = 2, n, NULL) AS matched,
        avg(base_passenger_fare) FILTER (platform = 'Uber') AS uber,
        avg(base_passenger_fare) FILTER (platform = 'Lyft') AS lyft
    FROM curated WHERE platform <> 'Other' GROUP BY year, month, pickup_borough, pulocationid, dolocationid, hour)
SELECT year, month, pickup_borough, sum(n)::BIGINT AS trips, coalesce(sum(matched), 0)::BIGINT AS matched_trips,
    sum(matched * uber) / sum(matched) AS uber_fare, sum(matched * lyft) / sum(matched) AS lyft_fare,
    lyft_fare / uber_fare AS price_ratio
FROM cells GROUP BY year, month, pickup_borough"""
