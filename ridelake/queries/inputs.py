"""Shared inputs and SQL fragments for the named queries."""

from pyspark.sql import DataFrame, SparkSession

from ridelake.operators.cleaning import clean_trips, with_derived_columns
from ridelake.operators.marts import trip_totals
from ridelake.operators.zones import join_pickup_zone
from ridelake.plans.curation import backfill, require_curated
from ridelake.sources.lake import Lake
from ridelake.sources.tables import read_table, table_path


def raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the unmodified raw trips."""
    return read_table(spark, data_dir, "trips_raw")


def zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the current zone lookup table."""
    return read_table(spark, data_dir, "zones")


def trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clean trips with derived platform, time and fare columns."""
    return with_derived_columns(clean_trips(raw(spark, data_dir)))


def totals(spark: SparkSession, data_dir: str, *keys: str) -> DataFrame:
    """Aggregate the clean trips by ``keys``."""
    return trip_totals(trips(spark, data_dir), *keys)


def totals_with_zone_names(spark: SparkSession, data_dir: str, *keys: str) -> DataFrame:
    """Aggregate by ``keys`` and pickup location, adding zone names afterwards to avoid joining every trip."""
    return join_pickup_zone(
        totals(spark, data_dir, *keys, "pulocationid"), zones(spark, data_dir)
    )


def create_lake(spark: SparkSession, data_dir: str) -> Lake:
    """Create a lake with the zone lookup from ``data_dir``, using its raw trips as the raw layer."""
    lake = Lake.fresh(spark, raw=table_path(data_dir, "trips_raw"))
    lake.store_zones(zones(spark, data_dir))
    return lake


def create_curated_lake(spark: SparkSession, data_dir: str) -> Lake:
    """Create a lake and curate all of its raw months."""
    lake = create_lake(spark, data_dir)
    require_curated(backfill(lake))
    return lake


IDENTITY_SQL = """hvfhs_license_num, pickup_datetime, pulocationid, dolocationid, trip_miles,
    base_passenger_fare, tips, shared_request_flag"""
TRIP_COLUMNS_SQL = f"{IDENTITY_SQL}, year, month"

TRIP_VALUES_SQL = """hvfhs_license_num, pickup_datetime, pulocationid, dolocationid,
    if(isnan(trip_miles), NULL, trip_miles) AS trip_miles,
    if(isnan(base_passenger_fare), NULL, base_passenger_fare) AS base_passenger_fare,
    if(isnan(tips), NULL, tips) AS tips, shared_request_flag, year, month"""

IS_VALID_SQL = """pickup_datetime IS NOT NULL AND pulocationid IS NOT NULL AND dolocationid IS NOT NULL
    AND base_passenger_fare > 0 AND NOT isnan(base_passenger_fare)
    AND trip_miles > 0 AND NOT isnan(trip_miles)"""

PLATFORM_SQL = "CASE hvfhs_license_num WHEN 'HV0003' THEN 'Uber' WHEN 'HV0005' THEN 'Lyft' ELSE 'Other' END"

MISSING_TEXTS_SQL = "('', 'N/A', 'NA', 'NULL', 'NaN')"

# Common table expressions for use in a WITH clause.
CLEAN_SQL = (
    f"clean AS (SELECT DISTINCT {TRIP_VALUES_SQL} FROM trips_raw WHERE {IS_VALID_SQL})"
)

TRIPS_SQL = f"""{CLEAN_SQL},
trips AS (
    SELECT *,
        {PLATFORM_SQL} AS platform,
        hour(pickup_datetime)::INT AS hour,
        (isodow(pickup_datetime) - 1)::INT AS day_of_week,
        base_passenger_fare + coalesce(tips, 0) AS total_fare
    FROM clean)"""

NAMES_SQL = f"""names AS (
    SELECT locationid,
        CASE WHEN borough NOT IN {MISSING_TEXTS_SQL} THEN borough END AS borough,
        CASE WHEN zone NOT IN {MISSING_TEXTS_SQL} THEN zone END AS zone,
        CASE WHEN service_zone NOT IN {MISSING_TEXTS_SQL} THEN service_zone END AS service_zone
    FROM zones)"""

CURATED_SQL = f"""{TRIPS_SQL}, {NAMES_SQL},
curated AS (
    SELECT trips.*, zone AS pickup_zone, borough AS pickup_borough
    FROM trips LEFT JOIN names ON locationid = pulocationid)"""

ENRICHED_SQL = f"""{CURATED_SQL},
enriched AS (
    SELECT curated.*, zone AS dropoff_zone, borough AS dropoff_borough
    FROM curated LEFT JOIN names ON locationid = dolocationid)"""

RAW_MONTHS_SQL = f"""{TRIPS_SQL},
raw_months AS (
    SELECT year, month, rows_read, coalesce(rows_kept, 0) AS rows_kept, coalesce(revenue, 0) AS revenue
    FROM (SELECT year, month, count(*) AS rows_read FROM trips_raw GROUP BY ALL)
    LEFT JOIN (SELECT year, month, count(*) AS rows_kept, sum(total_fare) AS revenue FROM trips GROUP BY ALL)
        USING (year, month))"""
