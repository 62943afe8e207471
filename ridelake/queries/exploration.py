"""Exploratory queries on the raw trips before cleaning."""

from pyspark.sql import DataFrame, SparkSession

from ridelake.operators import exploration
from ridelake.operators.zones import join_zone_attributes
from ridelake.period import Period
from ridelake.plans.exploration import explore_month
from ridelake.queries import inputs
from ridelake.queries.inputs import NAMES_SQL
from ridelake.schemas import EXPLORATION_COLUMNS
from ridelake.sources.tables import table_path

EXPLORED_MONTH = Period(2023, 1)


def explore_month_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return data for four charts from one reproducible sample of 50,000 raw rows from January 2023."""
    raw_path = table_path(data_dir, "trips_raw")
    return explore_month(
        spark, raw_path, inputs.zones(spark, data_dir), EXPLORED_MONTH
    ).charts


def sample_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible uniform sample of exactly 50,000 raw rows."""
    return exploration.sample_exact(
        inputs.raw(spark, data_dir).select(*EXPLORATION_COLUMNS)
    )


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the data type, missing values and range of each column in each monthly file."""
    return exploration.column_profile(inputs.raw(spark, data_dir))


RAW_COLUMN_PROFILE_SQL = """
WITH cells AS (
    UNPIVOT (
        SELECT year, month, {
            'kind': typeof(COLUMNS(* EXCLUDE (year, month))),
            'text': COLUMNS(* EXCLUDE (year, month))::VARCHAR} AS "\\0"
        FROM trips_raw)
    ON COLUMNS(* EXCLUDE (year, month)) INTO NAME column_name VALUE cell),
typed AS (
    SELECT *,
        CASE cell.kind WHEN 'VARCHAR' THEN 'string' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
            ELSE lower(cell.kind) END AS data_type,
        CASE WHEN cell.kind IN ('BIGINT', 'DOUBLE') THEN try_cast(cell.text AS DOUBLE) END AS number
    FROM cells)
SELECT year, month, column_name, data_type, count(*) AS row_count, count(*) - count(cell.text) AS null_count,
    count(*) FILTER (isnan(number)) AS nan_count,
    min(number) FILTER (NOT isnan(number)) AS min_value, max(number) FILTER (NOT isnan(number)) AS max_value
FROM typed GROUP BY ALL"""


def raw_platform_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each platform's share of the raw rows, with unknown licence codes in a separate group."""
    return exploration.platform_mix(inputs.raw(spark, data_dir))


RAW_PLATFORM_MIX_SQL = """
SELECT CASE hvfhs_license_num WHEN 'HV0003' THEN 'Uber' WHEN 'HV0005' THEN 'Lyft' END AS platform,
    count(*) AS trips, 100 * count(*) / (SELECT count(*) FROM trips_raw) AS share_pct
FROM trips_raw GROUP BY 1"""


def fare_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of raw base fares under $100, with 40 bins plus one for negative fares."""
    return exploration.fare_histogram(inputs.raw(spark, data_dir))


FARE_HISTOGRAM_SQL = """
WITH bins AS (
    SELECT n::INT AS bucket, if(n > 0, (n - 1) * 2.5, NULL)::DOUBLE AS fare_from, (n * 2.5)::DOUBLE AS fare_to
    FROM range(41) AS numbers(n))
SELECT bins.*, count(*) AS trips
FROM trips_raw JOIN bins
    ON base_passenger_fare >= coalesce(fare_from, '-inf') AND base_passenger_fare < fare_to
GROUP BY ALL"""


def hour_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw rows by pickup hour."""
    return exploration.hour_histogram(inputs.raw(spark, data_dir))


HOUR_HISTOGRAM_SQL = """
SELECT hour(pickup_datetime)::INT AS hour, count(*) AS trips
FROM trips_raw WHERE pickup_datetime IS NOT NULL GROUP BY ALL"""


def raw_trips_with_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every raw row with the zone name, borough and service zone of its pickup location."""
    raw_trips = inputs.raw(spark, data_dir).select(*EXPLORATION_COLUMNS)
    return join_zone_attributes(raw_trips, inputs.zones(spark, data_dir))


RAW_TRIPS_WITH_ZONES_SQL = f"""
WITH {NAMES_SQL}
SELECT hvfhs_license_num, pickup_datetime, pulocationid, trip_miles, base_passenger_fare, tips,
    shared_request_flag, year, month, zone AS pickup_zone, borough, service_zone
FROM trips_raw LEFT JOIN names ON locationid = pulocationid"""


def top_pickup_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 pickup zone names by raw row count."""
    return exploration.top_pickup_zones(
        inputs.raw(spark, data_dir), inputs.zones(spark, data_dir)
    )


TOP_PICKUP_ZONES_SQL = f"""
SELECT pickup_zone, count(*) AS trips,
    (row_number() OVER (ORDER BY count(*) DESC, pickup_zone))::INT AS display_order
FROM ({RAW_TRIPS_WITH_ZONES_SQL}) WHERE pickup_zone IS NOT NULL
GROUP BY pickup_zone QUALIFY display_order <= 15"""
