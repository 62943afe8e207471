"""The four data marts that back the dashboard.

Trips are first pre-aggregated into *totals*: additive counts and sums that can be rolled up to any coarser
grain. Every mart is derived from these totals, so one scan of the trips feeds all four, and a new month can
be merged incrementally without rereading earlier months' trips.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridelake.functions.trips import is_shared
from ridelake.operators.tables import union_by_name
from ridelake.schemas import MARTS, PERIOD_COLUMNS

MEASURES = ("trips", "revenue", "miles", "shared_trips")

_STACKED_COLUMNS = (
    "mart",
    "platform",
    "year",
    "month",
    "hour",
    "pickup_borough",
    "pickup_zone",
    "trips",
    "revenue",
    "avg_fare",
    "avg_miles",
    "shared_trips",
    "rank",
)


def trip_totals(trips: DataFrame, *keys: Column | str) -> DataFrame:
    """Aggregate ``trips``, ``revenue``, ``miles`` and ``shared_trips`` by key. Requires ``total_fare``."""
    return trips.groupBy(*keys).agg(*_measures())


def monthly_totals(curated: DataFrame) -> DataFrame:
    """Aggregate by platform and hour, and ``by_zone``. A few hundred rows per month feed all four marts."""
    by_hour = [*PERIOD_COLUMNS, "platform", "hour"]
    by_zone = [*PERIOD_COLUMNS, "pickup_borough", "pickup_zone"]
    grouped = curated.groupingSets(
        [by_hour, by_zone], *dict.fromkeys(by_hour + by_zone)
    )
    return grouped.agg((F.grouping("hour") == 1).alias("by_zone"), *_measures())


def roll_up(totals: DataFrame, *keys: str) -> DataFrame:
    """Roll up totals to the coarser grain defined by ``keys``."""
    return totals.groupBy(*keys).agg(
        *(F.sum(measure).alias(measure) for measure in MEASURES)
    )


def avg_fare() -> Column:
    """Compute the average total fare per trip from pre-aggregated totals."""
    return (F.col("revenue") / F.col("trips")).alias("avg_fare")


def avg_miles() -> Column:
    """Compute the average trip distance from pre-aggregated totals."""
    return (F.col("miles") / F.col("trips")).alias("avg_miles")


def with_month_rank(counts: DataFrame) -> DataFrame:
    """Add ``rank`` by descending ``trips`` within each month. Ties share a rank and leave gaps."""
    rank_window = Window.partitionBy(*PERIOD_COLUMNS).orderBy(F.desc("trips"))
    return counts.withColumn("rank", F.rank().over(rank_window))


def platform_by_year(totals: DataFrame) -> DataFrame:
    """Aggregate trips, revenue, average fare, average distance and shared trips by platform and year."""
    return roll_up(totals, "platform", "year").select(
        "platform",
        "year",
        F.col("trips").alias("total_trips"),
        F.col("revenue").alias("total_revenue"),
        avg_fare(),
        avg_miles(),
        "shared_trips",
    )


def demand_by_hour(totals: DataFrame) -> DataFrame:
    """Aggregate trips and average fare by platform and hour of day across all months."""
    return roll_up(totals, "platform", "hour").select(
        "platform", "hour", "trips", avg_fare()
    )


def borough_stats(totals: DataFrame) -> DataFrame:
    """Aggregate trips and revenue by pickup borough and year. Null boroughs form their own group."""
    return roll_up(totals, "pickup_borough", "year").select(
        "pickup_borough", "year", "trips", "revenue"
    )


def zone_month_counts(totals: DataFrame) -> DataFrame:
    """Sum trips by month and pickup zone name. IDs sharing a name are combined; nulls form their own group."""
    return roll_up(totals, *PERIOD_COLUMNS, "pickup_zone").select(
        *PERIOD_COLUMNS, "pickup_zone", "trips"
    )


def top_zones_by_month(totals: DataFrame, k: int = 10) -> DataFrame:
    """Return each month's top ``k`` pickup zones by trip count. Ties can produce more than ``k`` rows."""
    return with_month_rank(zone_month_counts(totals)).filter(F.col("rank") <= k)


MART_BUILDERS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "platform_by_year": platform_by_year,
    "demand_by_hour": demand_by_hour,
    "borough_stats": borough_stats,
    "top_zones_by_month": top_zones_by_month,
}


def derive_mart(totals: DataFrame, name: str) -> DataFrame:
    """Build the named mart from the ``monthly_totals`` grouping set that contains its keys."""
    return MART_BUILDERS[name](
        totals.filter(F.col("by_zone") == ("platform" not in MARTS[name].names))
    )


def mart_order(name: str) -> list[Column]:
    """Return the sort order used to store and display a mart."""
    return {
        "platform_by_year": [F.asc("year"), F.asc("platform")],
        "demand_by_hour": [F.asc("platform"), F.asc("hour")],
        "borough_stats": [F.desc("trips"), F.asc("year"), F.asc("pickup_borough")],
        "top_zones_by_month": [
            F.asc("year"),
            F.asc("month"),
            F.asc("rank"),
            F.asc("pickup_zone"),
        ],
    }[name]


def order_mart(mart: DataFrame, name: str) -> DataFrame:
    """Sort the mart by its ``mart_order``."""
    return mart.orderBy(*mart_order(name))


def preview(mart: DataFrame, name: str, n: int = 20) -> DataFrame:
    """Return the first ``n`` rows of the sorted mart."""
    return order_mart(mart, name).limit(n)


def stack_marts(marts: Mapping[str, DataFrame]) -> DataFrame:
    """Union the four marts, tagging each row with its ``mart`` name and filling missing columns with null."""
    renames = {"total_trips": "trips", "total_revenue": "revenue"}
    tagged_marts = (df.withColumn("mart", F.lit(name)) for name, df in marts.items())
    return union_by_name(
        *(df.withColumnsRenamed(renames) for df in tagged_marts)
    ).select(*_STACKED_COLUMNS)


def _measures() -> list[Column]:
    return [
        F.count("*").alias("trips"),
        F.sum("total_fare").alias("revenue"),
        F.sum("trip_miles").alias("miles"),
        F.count_if(is_shared(F.col("shared_request_flag"))).alias("shared_trips"),
    ]
