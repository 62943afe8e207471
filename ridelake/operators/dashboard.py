"""Dashboard tiles, charts and tables, built only from the marts.

Unpartitioned windows are safe here because they run over marts, whose row counts depend on the number of
years, platforms, hours and zone names rather than on trip volume.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridelake.functions.display import format_measure, month_name, percent
from ridelake.functions.trips import NAMED_PLATFORMS
from ridelake.schemas import PERIOD_COLUMNS

# Tile definitions per tab: tile name -> (KPI column, measure type).
TILES: dict[str, Mapping[str, tuple[str, str]]] = {
    "overview": {
        "trips": ("total_trips", "count"),
        "revenue": ("total_revenue", "revenue"),
        "avg_fare": ("avg_fare", "fare"),
        "years": ("years", "count"),
    },
    "period": {
        "trips": ("total_trips", "count"),
        "revenue": ("total_revenue", "revenue"),
        "avg_fare": ("avg_fare", "fare"),
        "shared_trips": ("shared_trips", "count"),
    },
    "loads": {
        "files": ("entries", "count"),
        "successes": ("successes", "count"),
        "errors": ("errors", "count"),
        "gb": ("total_gb", "gigabytes"),
    },
}


def with_display_order(
    df: DataFrame, *order: Column | str, within: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based ``display_order`` column, since stored tables do not preserve row order."""
    return df.withColumn(
        "display_order",
        F.row_number().over(Window.partitionBy(*within).orderBy(*order)),
    )


def slice_platforms(
    mart: DataFrame, platforms: Sequence[str] = NAMED_PLATFORMS
) -> DataFrame:
    """Filter to the given platforms. An empty selection returns no rows."""
    return mart.filter(F.col("platform").isin(list(platforms)))


def slice_period(
    mart: DataFrame, year: int | None, month: int | None = None
) -> DataFrame:
    """Filter to the given year and, optionally, month."""
    year_rows = mart.filter(F.col("year") == F.lit(year))
    return year_rows if month is None else year_rows.filter(F.col("month") == month)


def slice_year_platform(
    platform_mart: DataFrame,
    year: int | None = None,
    platforms: Sequence[str] = NAMED_PLATFORMS,
) -> DataFrame:
    """Filter to the given platforms and year, defaulting to the latest year across all platforms."""
    target_year = (
        F.max("year").over(Window.partitionBy()) if year is None else F.lit(year)
    )
    year_rows = platform_mart.withColumn("chosen", target_year).filter(
        F.col("year") == F.col("chosen")
    )
    return slice_platforms(year_rows.drop("chosen"), platforms)


def overview_kpis(platform_mart: DataFrame) -> DataFrame:
    """Return the headline KPIs and distinct year count as one row, or no rows if the mart is empty.

    ``avg_fare``, shown on the tile, is the unweighted mean of the mart's averages. ``weighted_avg_fare`` is
    weighted by trip count.
    """
    kpis = platform_mart.agg(
        *_headline_measures(), F.count_distinct("year").alias("years")
    )
    return kpis.filter(F.col("total_trips") > 0)


def year_kpis(
    platform_mart: DataFrame, platforms: Sequence[str] = NAMED_PLATFORMS
) -> DataFrame:
    """Aggregate headline KPIs and shared trips by year for the given platforms."""
    by_year = slice_platforms(platform_mart, platforms).groupBy("year")
    return by_year.agg(
        *_headline_measures(), F.sum("shared_trips").alias("shared_trips")
    )


def period_kpis(
    platform_mart: DataFrame,
    year: int | None = None,
    platforms: Sequence[str] = NAMED_PLATFORMS,
) -> DataFrame:
    """Return ``year_kpis`` for one year (the latest by default), or no rows if no trips match."""
    return year_kpis(slice_year_platform(platform_mart, year, platforms), platforms)


def tiles(tab: str, kpis: DataFrame) -> DataFrame:
    """Unpivot a tab's KPI row into one row per tile, with an unrounded ``value`` and formatted ``text``."""
    tile_structs = (
        F.struct(
            F.lit(tile).alias("tile"),
            F.col(column).cast("double").alias("value"),
            format_measure(F.col(column), measure_type).alias("text"),
        )
        for tile, (column, measure_type) in TILES[tab].items()
    )
    return kpis.select(F.lit(tab).alias("tab"), F.inline(F.array(*tile_structs)))


def yearly_trend(platform_mart: DataFrame) -> DataFrame:
    """Return trip count and average fare per platform and year, displayed in year order."""
    trend = platform_mart.select("year", "platform", "total_trips", "avg_fare")
    return with_display_order(trend, "year", "platform")


def hourly_profile(
    hourly_mart: DataFrame, platforms: Sequence[str] | None = None
) -> DataFrame:
    """Return trips per hour of day across all years, in hour order, optionally filtered by platform."""
    filtered = (
        hourly_mart if platforms is None else slice_platforms(hourly_mart, platforms)
    )
    return with_display_order(
        filtered.select("hour", "platform", "trips"), "hour", "platform"
    )


def platform_share(platform_mart: DataFrame) -> DataFrame:
    """Return each platform's trip count and percentage of all trips."""
    counts = platform_mart.groupBy("platform").agg(
        F.sum("total_trips").alias("total_trips")
    )
    grand_total = F.sum("total_trips").over(Window.partitionBy())
    return counts.withColumn("share_pct", percent(F.col("total_trips"), grand_total))


def borough_totals(borough_mart: DataFrame) -> DataFrame:
    """Sum trips per non-null pickup borough across all years, displayed in ascending order."""
    return with_display_order(
        _trips_by_name(borough_mart, "pickup_borough"), "trips", "pickup_borough"
    )


def borough_year_totals(borough_mart: DataFrame) -> DataFrame:
    """Sum trips per year and non-null pickup borough, displayed in ascending order within each year."""
    totals = _trips_by_name(borough_mart, "pickup_borough", within=["year"])
    return with_display_order(totals, "trips", "pickup_borough", within=["year"])


def top_zones_for_period(zones_mart: DataFrame, k: int = 10) -> DataFrame:
    """Return each month's top ``k`` non-null zones, ties broken by name, displayed by ascending trip count."""
    zone_counts = _trips_by_name(zones_mart, "pickup_zone", within=PERIOD_COLUMNS)
    ranked = with_display_order(
        zone_counts, F.desc("trips"), "pickup_zone", within=PERIOD_COLUMNS
    )
    top_zones = ranked.filter(F.col("display_order") <= k)
    return with_display_order(top_zones, "trips", "pickup_zone", within=PERIOD_COLUMNS)


def platform_report(platform_mart: DataFrame) -> DataFrame:
    """Format the platform mart's values and column headers for display."""
    return platform_mart.select(
        F.col("platform").alias("plataforma"),
        F.col("year").alias("ano"),
        format_measure(F.col("total_trips"), "count").alias("viajes"),
        format_measure(F.col("total_revenue"), "revenue").alias("revenue"),
        format_measure(F.col("avg_fare"), "fare").alias("tarifa_prom"),
        format_measure(F.col("avg_miles"), "miles").alias("millas_prom"),
        F.col("shared_trips").alias("compartidos"),
    )


def available_years(platform_mart: DataFrame) -> DataFrame:
    """Return the distinct years that have trips."""
    return platform_mart.select("year").distinct()


def available_months(years: DataFrame, zones_mart: DataFrame) -> DataFrame:
    """Return each year's months in the zone mart, falling back to all twelve if the mart is empty."""
    if zones_mart.isEmpty():
        return years.withColumn("month", F.explode(F.sequence(F.lit(1), F.lit(12))))
    return (
        zones_mart.select(*PERIOD_COLUMNS).distinct().join(years, "year", "left_semi")
    )


def period_selector_options(
    platform_mart: DataFrame, zones_mart: DataFrame
) -> DataFrame:
    """Return selectable months and their names. The default is the latest year's first available month."""
    row_num = F.row_number().over(Window.orderBy(F.desc("year"), "month"))
    return available_months(available_years(platform_mart), zones_mart).select(
        *PERIOD_COLUMNS,
        month_name(F.col("month")).alias("month_name"),
        (row_num == 1).alias("is_default")
    )


def _headline_measures() -> list[Column]:
    return [
        F.sum("total_trips").alias("total_trips"),
        F.sum("total_revenue").alias("total_revenue"),
        F.avg("avg_fare").alias("avg_fare"),
        (F.sum("total_revenue") / F.sum("total_trips")).alias("weighted_avg_fare"),
    ]


def _trips_by_name(
    mart: DataFrame, column: str, within: Sequence[str] = ()
) -> DataFrame:
    return (
        mart.filter(F.col(column).isNotNull())
        .groupBy(*within, column)
        .agg(F.sum("trips").alias("trips"))
    )
