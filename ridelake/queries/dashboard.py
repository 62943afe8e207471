"""Queries that build each dashboard panel from its source mart."""

from pyspark.sql import DataFrame, SparkSession

from ridelake.functions.trips import NAMED_PLATFORMS
from ridelake.operators import dashboard, marts
from ridelake.operators.cleaning import curate_trips, valid_trips
from ridelake.plans.dashboard import publish_dashboard
from ridelake.plans.marts import write_marts
from ridelake.queries import inputs
from ridelake.queries.inputs import CLEAN_SQL
from ridelake.queries.loads import INGEST_KPIS_SQL
from ridelake.queries.marts import (
    BOROUGH_STATS_SQL,
    DEMAND_BY_HOUR_SQL,
    PLATFORM_BY_YEAR_SQL,
    TOP_ZONES_BY_MONTH_SQL,
)
from ridelake.scratch import materialize
from ridelake.sources.ingest_log import append_ingest_log
from ridelake.sources.lake import Lake
from ridelake.sources.tables import read_table

_CHOSEN_PLATFORMS_SQL = "platform IN ('Uber', 'Lyft')"


def _build_platform_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.platform_by_year(inputs.totals(spark, data_dir, "platform", "year"))


def _build_borough_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.borough_stats(inputs.totals_with_zone_names(spark, data_dir, "year"))


def overview_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total trips, total revenue, average fares and the number of years as a single row."""
    return dashboard.overview_kpis(_build_platform_mart(spark, data_dir))


_HEADLINE_SQL = """sum(m.total_trips)::BIGINT AS total_trips, sum(m.total_revenue) AS total_revenue,
    avg(m.avg_fare) AS avg_fare, sum(m.total_revenue) / sum(m.total_trips) AS weighted_avg_fare"""

OVERVIEW_KPIS_SQL = f"""
SELECT {_HEADLINE_SQL}, count(DISTINCT year) AS years FROM ({PLATFORM_BY_YEAR_SQL}) m HAVING count(*) > 0"""


def year_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return combined Uber and Lyft KPIs for each year."""
    return dashboard.year_kpis(_build_platform_mart(spark, data_dir))


YEAR_KPIS_SQL = f"""
SELECT year, {_HEADLINE_SQL}, sum(m.shared_trips)::BIGINT AS shared_trips
FROM ({PLATFORM_BY_YEAR_SQL}) m WHERE {_CHOSEN_PLATFORMS_SQL} GROUP BY year"""


def yearly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trip count and average fare by platform and year."""
    return dashboard.yearly_trend(_build_platform_mart(spark, data_dir))


YEARLY_TREND_SQL = f"""
SELECT year, platform, total_trips, avg_fare,
    (row_number() OVER (ORDER BY year, platform))::INT AS display_order
FROM ({PLATFORM_BY_YEAR_SQL})"""


def platform_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each platform's percentage of all clean trips."""
    return dashboard.platform_share(_build_platform_mart(spark, data_dir))


PLATFORM_SHARE_SQL = f"""
SELECT platform, sum(m.total_trips)::BIGINT AS total_trips,
    100 * sum(m.total_trips) / sum(sum(m.total_trips)) OVER () AS share_pct
FROM ({PLATFORM_BY_YEAR_SQL}) m GROUP BY platform"""


def platform_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return metrics by platform and year, formatted for display."""
    return dashboard.platform_report(_build_platform_mart(spark, data_dir))


PLATFORM_REPORT_SQL = f"""
SELECT platform AS plataforma, year AS ano, printf('%,d', total_trips) AS viajes,
    printf('$%,d', round(total_revenue)::BIGINT) AS revenue, printf('$%.2f', avg_fare) AS tarifa_prom,
    printf('%.2f mi', avg_miles) AS millas_prom, shared_trips AS compartidos
FROM ({PLATFORM_BY_YEAR_SQL})"""


def year_detail_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Uber and Lyft metrics for the latest year, formatted for display."""
    return dashboard.platform_report(
        dashboard.slice_year_platform(_build_platform_mart(spark, data_dir))
    )


YEAR_DETAIL_REPORT_SQL = f"""
FROM ({PLATFORM_REPORT_SQL}) QUALIFY ano = max(ano) OVER () AND plataforma IN ('Uber', 'Lyft')"""


def borough_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trip counts per non-null pickup borough across all years, ranked in ascending order."""
    return dashboard.borough_totals(_build_borough_mart(spark, data_dir))


BOROUGH_TOTALS_SQL = f"""
SELECT pickup_borough, sum(m.trips)::BIGINT AS trips,
    (row_number() OVER (ORDER BY sum(m.trips), pickup_borough))::INT AS display_order
FROM ({BOROUGH_STATS_SQL}) m WHERE pickup_borough IS NOT NULL GROUP BY pickup_borough"""


def borough_year_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly trip counts per non-null pickup borough, ranked in ascending order within each year."""
    return dashboard.borough_year_totals(_build_borough_mart(spark, data_dir))


BOROUGH_YEAR_TOTALS_SQL = f"""
SELECT year, pickup_borough, trips,
    (row_number() OVER (PARTITION BY year ORDER BY trips, pickup_borough))::INT AS display_order
FROM ({BOROUGH_STATS_SQL}) WHERE pickup_borough IS NOT NULL"""


def hourly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Uber and Lyft trip counts by hour of day."""
    hourly_mart = marts.demand_by_hour(
        inputs.totals(spark, data_dir, "platform", "hour")
    )
    return dashboard.hourly_profile(hourly_mart, NAMED_PLATFORMS)


HOURLY_PROFILE_SQL = f"""
SELECT hour, platform, trips, (row_number() OVER (ORDER BY hour, platform))::INT AS display_order
FROM ({DEMAND_BY_HOUR_SQL}) WHERE {_CHOSEN_PLATFORMS_SQL}"""


def top_zones_for_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bar chart data for each month's top ten non-null pickup zones by trip count."""
    zones_mart = marts.top_zones_by_month(
        inputs.totals_with_zone_names(spark, data_dir, "year", "month")
    )
    return dashboard.top_zones_for_period(zones_mart)


TOP_ZONES_FOR_PERIOD_SQL = f"""
SELECT year, month, pickup_zone, trips,
    (row_number() OVER (PARTITION BY year, month ORDER BY trips, pickup_zone))::INT AS display_order
FROM (
    FROM ({TOP_ZONES_BY_MONTH_SQL}) WHERE pickup_zone IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY year, month ORDER BY trips DESC, pickup_zone) <= 10)"""


def period_selector_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the period tab's selectable months, with month names and a default flag."""
    # The marts cover exactly the months with a valid trip, so those months can replace both mart inputs.
    months = materialize(
        valid_trips(inputs.raw(spark, data_dir)).select("year", "month").distinct()
    )
    return dashboard.period_selector_options(months, months)


PERIOD_SELECTOR_OPTIONS_SQL = f"""
WITH {CLEAN_SQL}
SELECT year, month,
    ['Enero', 'Febrero', 'Marzo', 'Abril', 'Mayo', 'Junio', 'Julio', 'Agosto', 'Septiembre', 'Octubre',
        'Noviembre', 'Diciembre'][month] AS month_name,
    row_number() OVER (ORDER BY year DESC, month) = 1 AS is_default
FROM (SELECT DISTINCT year, month FROM clean)"""


def publish_dashboard_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the marts and the ingest log, publish all dashboard tables from them and return the tiles."""
    lake = Lake.fresh(spark)
    curated = curate_trips(inputs.raw(spark, data_dir), inputs.zones(spark, data_dir))
    write_marts(marts.monthly_totals(curated), lake.marts)
    append_ingest_log(read_table(spark, data_dir, "ingest_log"), lake.log)
    return publish_dashboard(lake)["tiles"].select("tab", "tile", "value")


PUBLISH_DASHBOARD_TABLES_SQL = f"""
WITH overview AS ({OVERVIEW_KPIS_SQL})
SELECT 'overview' AS tab, unnest(['trips', 'revenue', 'avg_fare', 'years']) AS tile,
    unnest([total_trips, total_revenue, avg_fare, years]) AS value
FROM overview
UNION ALL
SELECT 'period', unnest(['trips', 'revenue', 'avg_fare', 'shared_trips']),
    unnest([total_trips, total_revenue, avg_fare, shared_trips])
FROM ({YEAR_KPIS_SQL}) WHERE year = (WITH {CLEAN_SQL} SELECT max(year) FROM clean)
UNION ALL
SELECT 'loads', unnest(['files', 'successes', 'errors', 'gb']), unnest([entries, successes, errors, total_gb])
FROM ({INGEST_KPIS_SQL}) WHERE EXISTS (FROM overview)"""
