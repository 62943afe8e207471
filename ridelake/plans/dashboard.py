"""Publish a precomputed table for each chart and report on the dashboard's three tabs."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake import schemas
from ridelake.functions.trips import NAMED_PLATFORMS
from ridelake.operators import dashboard, load_log
from ridelake.operators.marts import order_mart
from ridelake.operators.tables import union_by_name
from ridelake.scratch import materialize
from ridelake.session import run_concurrently
from ridelake.sources.lake import Lake
from ridelake.sources.records import create_empty_df

log = logging.getLogger(__name__)


def publish_dashboard(
    lake: Lake,
    year: int | None = None,
    month: int | None = None,
    platforms: Sequence[str] = NAMED_PLATFORMS,
) -> dict[str, DataFrame]:
    """Write each table from ``build_dashboard_tables`` to ``DASHBOARD/NAME`` and return the stored tables."""
    tables = build_dashboard_tables(lake, year, month, platforms)

    def publish_table(name: str) -> DataFrame:
        path = f"{lake.dashboard}/{name}"
        tables[name].write.mode("overwrite").parquet(path)
        return lake.spark.read.schema(tables[name].schema).parquet(path)

    return dict(zip(tables, run_concurrently(lake.spark, publish_table, tables)))


def build_dashboard_tables(
    lake: Lake,
    year: int | None = None,
    month: int | None = None,
    platforms: Sequence[str] = NAMED_PLATFORMS,
) -> dict[str, DataFrame]:
    """Build the tile, chart and report tables from the stored marts and load log, without scanning trips.

    ``year``, ``month`` and ``platforms`` are the period tab's filters. They default to the latest year, its
    earliest month and the named platforms. All tables are empty if the lake has no trips.
    """
    # Each mart is one small file. Coalescing to a single partition lets Spark avoid shuffles in every panel.
    marts = (lake.read_mart(name).coalesce(1) for name in schemas.MARTS)
    platform_mart, hourly_mart, borough_mart, zones_mart = marts
    latest_year = dashboard.available_years(platform_mart).agg(F.max("year")).first()[0]
    if latest_year is None:
        log.warning("the marts in %s hold no trips; load a month first", lake.marts)
        ingest_log = create_empty_df(lake.spark, schemas.INGEST_LOG)
    else:
        ingest_log = materialize(lake.read_log())

    period_options = dashboard.period_selector_options(platform_mart, zones_mart)
    if year is None:
        year = latest_year
    if month is None:
        month = (
            dashboard.slice_period(period_options, year).agg(F.min("month")).first()[0]
        )

    trend = dashboard.yearly_trend(platform_mart)
    filtered_platform_mart = dashboard.slice_year_platform(
        platform_mart, year, platforms
    )
    return {
        "tiles": union_by_name(
            dashboard.tiles("overview", dashboard.overview_kpis(platform_mart)),
            dashboard.tiles(
                "period", dashboard.period_kpis(platform_mart, year, platforms)
            ),
            dashboard.tiles("loads", load_log.ingest_kpis(ingest_log)),
        ),
        "overview_trips_by_year": trend.drop("avg_fare"),
        "overview_fare_by_year": trend.drop("total_trips"),
        "overview_hours": dashboard.hourly_profile(hourly_mart),
        "overview_boroughs": dashboard.borough_totals(borough_mart),
        "overview_platform_share": dashboard.platform_share(platform_mart),
        "overview_report": dashboard.platform_report(
            order_mart(platform_mart, "platform_by_year")
        ),
        "period_options": period_options,
        "period_top_zones": dashboard.top_zones_for_period(
            dashboard.slice_period(zones_mart, year, month)
        ),
        "period_boroughs": dashboard.borough_year_totals(
            dashboard.slice_period(borough_mart, year)
        ),
        "period_hours": dashboard.hourly_profile(hourly_mart, platforms),
        "period_report": dashboard.platform_report(
            order_mart(filtered_platform_mart, "platform_by_year")
        ),
        "loads_report": load_log.ingest_report(ingest_log),
        "loads_size_by_period": load_log.ingest_size_by_period(ingest_log),
    }
