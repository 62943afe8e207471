"""Queries that audit and repair the marts of lakes built by a legacy loader."""

from pyspark.sql import DataFrame, SparkSession

from ridelake.operators.takeover import audit_marts
from ridelake.plans.takeover import repair_lakes
from ridelake.sources.lake import Lake
from ridelake.sources.tables import read_table

_STORED_TRIPS_SQL = """trips AS (
    SELECT * EXCLUDE (chunk) REPLACE (
        nullif(trip_miles, 'nan') AS trip_miles, nullif(base_passenger_fare, 'nan') AS base_passenger_fare,
        nullif(tips, 'nan') AS tips, nullif(total_fare, 'nan') AS total_fare)
    FROM stored_curated)"""


def _read_stored_tables(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "stored_curated"), read_table(
        spark, data_dir, "stored_marts"
    )


def audit_stored_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each lake's marts against its curated trips and report stale, duplicate, orphaned or missing rows."""
    return audit_marts(*_read_stored_tables(spark, data_dir))


def _approx_equal_sql(column: str) -> str:
    return f"(s.{column} IS NOT DISTINCT FROM e.{column} OR abs(s.{column} - e.{column}) <= 1e-9 * abs(e.{column}))"


_GROUP_SQL = "struct_pack(lake_id, mart, platform, year, month, hour, pickup_borough, pickup_zone) AS g"

AUDIT_STORED_MARTS_SQL = f"""
WITH {_STORED_TRIPS_SQL},
expected AS (SELECT *, {_GROUP_SQL} FROM (
    SELECT lake_id, 'platform_by_year' AS mart, platform, year, count(*) AS trips, sum(total_fare) AS revenue,
        avg(total_fare) AS avg_fare, avg(trip_miles) AS avg_miles,
        count(*) FILTER (shared_request_flag = 'Y') AS shared_trips
    FROM trips GROUP BY ALL
    UNION ALL BY NAME
    SELECT lake_id, 'demand_by_hour' AS mart, platform, hour, count(*) AS trips, avg(total_fare) AS avg_fare
    FROM trips GROUP BY ALL
    UNION ALL BY NAME
    SELECT lake_id, 'borough_stats' AS mart, pickup_borough, year, count(*) AS trips, sum(total_fare) AS revenue
    FROM trips GROUP BY ALL
    UNION ALL BY NAME
    SELECT lake_id, 'top_zones_by_month' AS mart, year, month, pickup_zone, count(*) AS trips,
        rank() OVER (PARTITION BY lake_id, year, month ORDER BY count(*) DESC) AS rank
    FROM trips GROUP BY lake_id, year, month, pickup_zone QUALIFY rank <= 10)),
files AS (
    SELECT * REPLACE (
        nullif(revenue, 'nan') AS revenue, nullif(avg_fare, 'nan') AS avg_fare,
        nullif(avg_miles, 'nan') AS avg_miles)
    FROM stored_marts),
stored AS (SELECT *, {_GROUP_SQL} FROM (
    SELECT * EXCLUDE (month, hour, pickup_borough, pickup_zone, rank) FROM files WHERE mart = 'platform_by_year'
    UNION ALL BY NAME
    SELECT lake_id, object_key, last_modified, mart, platform, hour, trips, avg_fare
    FROM files WHERE mart = 'demand_by_hour'
    UNION ALL BY NAME
    SELECT lake_id, object_key, last_modified, mart, pickup_borough, year, trips, revenue
    FROM files WHERE mart = 'borough_stats'
    UNION ALL BY NAME
    SELECT lake_id, object_key, last_modified, mart, year, month, pickup_zone, trips, rank
    FROM files WHERE mart = 'top_zones_by_month')),
judged AS (
    SELECT coalesce(s.g, e.g) AS g, object_key, last_modified, s.trips AS stored_trips, e.trips AS expected_trips,
        CASE WHEN s.mart IS NULL THEN 'MISSING' WHEN e.mart IS NULL THEN 'ORPHAN'
            WHEN (s.trips, s.shared_trips, s.rank) IS NOT DISTINCT FROM (e.trips, e.shared_trips, e.rank)
                AND {_approx_equal_sql("revenue")} AND {_approx_equal_sql("avg_fare")} AND {_approx_equal_sql("avg_miles")}
            THEN 'DOUBLED' ELSE 'STALE' END AS finding
    FROM stored s FULL JOIN expected e ON s.g IS NOT DISTINCT FROM e.g)
SELECT g.*, object_key, finding, stored_trips, expected_trips FROM judged
QUALIFY finding <> 'DOUBLED'
    OR row_number() OVER (PARTITION BY g, finding ORDER BY last_modified DESC, object_key DESC) > 1"""


def repair_stored_lakes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each lake with deduplicated trips and rebuilt marts, and return its totals before and after."""
    return repair_lakes(*_read_stored_tables(spark, data_dir), Lake.fresh(spark).root)


REPAIR_STORED_LAKES_SQL = f"""
WITH {_STORED_TRIPS_SQL},
parts AS (
    SELECT lake_id, platform, year, trips AS shown, nullif(revenue, 'nan') AS revenue
    FROM stored_marts WHERE mart = 'platform_by_year'
    UNION ALL BY NAME
    SELECT *, count(*) AS copies FROM trips GROUP BY ALL)
SELECT lake_id, platform, year, coalesce(sum(shown), 0)::BIGINT AS shown_trips,
    coalesce(sum(revenue), 0) AS shown_revenue, coalesce(sum(copies - 1), 0)::BIGINT AS removed_rows,
    count(copies) AS total_trips, coalesce(sum(total_fare), 0) AS total_revenue
FROM parts GROUP BY ALL"""
