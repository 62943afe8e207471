"""Queries that build the four data marts, individually or together."""

from pyspark.sql import DataFrame, SparkSession

from ridelake.operators import marts
from ridelake.operators.cleaning import valid_trips
from ridelake.operators.tables import count_by_month
from ridelake.plans import marts as mart_jobs
from ridelake.plans.curation import backfill, require_curated
from ridelake.queries import inputs
from ridelake.queries.inputs import CURATED_SQL, TRIPS_SQL
from ridelake.schemas import MARTS
from ridelake.sources.lake import Lake
from ridelake.sources.marts import write_mart
from ridelake.sources.monthly import list_stored_months


def _write_and_read_mart(name: str, totals: DataFrame) -> DataFrame:
    lake = Lake.fresh(totals.sparkSession)
    write_mart(marts.MART_BUILDERS[name](totals), lake.marts, name)
    return lake.read_mart(name)


def platform_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return trip count, revenue, mean fare, mean distance and shared rides per platform and year."""
    return _write_and_read_mart(
        "platform_by_year", inputs.totals(spark, data_dir, "platform", "year")
    )


PLATFORM_BY_YEAR_SQL = f"""
WITH {TRIPS_SQL}
SELECT platform, year, count(*) AS total_trips, sum(total_fare) AS total_revenue, avg(total_fare) AS avg_fare,
    avg(trip_miles) AS avg_miles, count(*) FILTER (shared_request_flag = 'Y') AS shared_trips
FROM trips GROUP BY ALL"""


def demand_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return trip count and mean fare per platform and hour of day."""
    return _write_and_read_mart(
        "demand_by_hour", inputs.totals(spark, data_dir, "platform", "hour")
    )


DEMAND_BY_HOUR_SQL = f"""
WITH {TRIPS_SQL}
SELECT platform, hour, count(*) AS trips, avg(total_fare) AS avg_fare FROM trips GROUP BY ALL"""


def borough_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return trip count and revenue per pickup borough and year."""
    return _write_and_read_mart(
        "borough_stats", inputs.totals_with_zone_names(spark, data_dir, "year")
    )


BOROUGH_STATS_SQL = f"""
WITH {CURATED_SQL}
SELECT pickup_borough, year, count(*) AS trips, sum(total_fare) AS revenue FROM curated GROUP BY ALL"""


def zone_month_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips per pickup zone name and month."""
    return marts.zone_month_counts(
        inputs.totals_with_zone_names(spark, data_dir, "year", "month")
    )


ZONE_MONTH_COUNTS_SQL = f"""
WITH {CURATED_SQL}
SELECT year, month, pickup_zone, count(*) AS trips FROM curated GROUP BY ALL"""


def top_zones_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each month's top ten pickup zones by trip count, including ties."""
    return _write_and_read_mart(
        "top_zones_by_month",
        inputs.totals_with_zone_names(spark, data_dir, "year", "month"),
    )


TOP_ZONES_BY_MONTH_SQL = f"""
SELECT *, (rank() OVER (PARTITION BY year, month ORDER BY trips DESC))::INT AS rank
FROM ({ZONE_MONTH_COUNTS_SQL}) QUALIFY rank <= 10"""


def _build_stacked_marts(
    lake: Lake, year: int | None = None, month: int | None = None
) -> DataFrame:
    if not list_stored_months(lake.spark, lake.curated):
        return marts.stack_marts({name: lake.read_mart(name) for name in MARTS})
    return marts.stack_marts(mart_jobs.build_marts(lake, year, month).marts)


_STACKED_MARTS_SQL = """
SELECT mart, platform, year, month, hour, pickup_borough, pickup_zone, trips, revenue, avg_fare, avg_miles,
    shared_trips, rank
FROM (
    SELECT 'platform_by_year' AS mart, platform, year, count(*) AS trips, sum(total_fare) AS revenue,
        avg(total_fare) AS avg_fare, avg(trip_miles) AS avg_miles,
        count(*) FILTER (shared_request_flag = 'Y') AS shared_trips
    FROM chosen GROUP BY ALL
    UNION ALL BY NAME
    SELECT 'demand_by_hour' AS mart, platform, hour, count(*) AS trips, avg(total_fare) AS avg_fare
    FROM chosen GROUP BY ALL
    UNION ALL BY NAME
    SELECT 'borough_stats' AS mart, pickup_borough, year, count(*) AS trips, sum(total_fare) AS revenue
    FROM chosen GROUP BY ALL
    UNION ALL BY NAME
    SELECT 'top_zones_by_month' AS mart, year, month, pickup_zone, count(*) AS trips,
        (rank() OVER (PARTITION BY year, month ORDER BY count(*) DESC))::INT AS rank
    FROM chosen GROUP BY year, month, pickup_zone QUALIFY rank <= 10)"""


def build_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curate all months, build the four marts from the curated table and return their union."""
    return _build_stacked_marts(inputs.create_curated_lake(spark, data_dir))


BUILD_MARTS_SQL = f"WITH {CURATED_SQL}, chosen AS (FROM curated) {_STACKED_MARTS_SQL}"


def build_marts_for_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curate the latest month with valid trips, build its four marts and return their union."""
    lake = inputs.create_lake(spark, data_dir)
    latest_period = max(
        count_by_month(valid_trips(inputs.raw(spark, data_dir))), default=None
    )
    if latest_period is None:
        return _build_stacked_marts(lake)
    require_curated(backfill(lake, [latest_period]))
    return _build_stacked_marts(lake, *latest_period)


BUILD_MARTS_FOR_MONTH_SQL = f"""
WITH {CURATED_SQL},
chosen AS (FROM curated WHERE year * 12 + month = (SELECT max(year * 12 + month) FROM clean))
{_STACKED_MARTS_SQL}"""
