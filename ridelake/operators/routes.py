"""Traffic and fare metrics by route. A route is an ordered pair of pickup and drop-off location ids."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridelake.functions.display import percent
from ridelake.operators.cleaning import clean_trips, valid_trips
from ridelake.operators.marts import (
    avg_fare,
    avg_miles,
    roll_up,
    trip_totals,
    with_month_rank,
)
from ridelake.operators.skew import Quantile, exact_quantiles
from ridelake.operators.zones import join_dropoff_zone, join_pickup_zone, join_zones
from ridelake.schemas import PERIOD_COLUMNS, ROUTE_COLUMNS, TRIP_COLUMNS
from ridelake.scratch import materialize


def borough_flow_matrix(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Aggregate yearly trips and revenue by borough pair, with each pair's share of its origin's trips."""
    keys = ("year", "pickup_borough", "dropoff_borough")
    outflow = F.sum("trips").over(Window.partitionBy("year", "pickup_borough"))
    return roll_up(_route_totals_with_zones(trips, zones, "year"), *keys).select(
        *keys,
        "trips",
        "revenue",
        avg_miles(),
        percent(F.col("trips"), outflow).alias("outflow_pct")
    )


def top_routes_by_month(trips: DataFrame, zones: DataFrame, k: int = 10) -> DataFrame:
    """Return each month's top ``k`` routes between named zones by trip count, including ties."""
    keys = (*PERIOD_COLUMNS, "pickup_zone", "dropoff_zone")
    totals = _route_totals_with_zones(trips, zones, *PERIOD_COLUMNS).dropna(
        subset=["pickup_zone", "dropoff_zone"]
    )
    routes = roll_up(totals, *keys).select(*keys, "trips", avg_fare())
    return with_month_rank(routes).filter(F.col("rank") <= k)


def location_traffic(routes: DataFrame, *keys: str) -> DataFrame:
    """Aggregate per-route ``trips`` into ``departures`` and ``arrivals`` by ``locationid`` and ``keys``."""
    zero = F.lit(0).cast("bigint")
    endpoints = F.stack(
        F.lit(2), "pulocationid", "trips", zero, "dolocationid", zero, "trips"
    )
    return (
        routes.select(*keys, endpoints.alias("locationid", "departures", "arrivals"))
        .groupBy("locationid", *keys)
        .agg(
            F.sum("departures").alias("departures"), F.sum("arrivals").alias("arrivals")
        )
    )


def zone_net_flow_by_hour(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute arrivals minus departures by location and hour of day. Both are attributed to the pickup hour."""
    traffic = location_traffic(
        trips.withColumn("trips", F.lit(1).cast("bigint")), "hour"
    )
    net_inflow = F.col("arrivals") - F.col("departures")
    return join_zones(traffic, zones, "locationid", zone="zone").select(
        "locationid",
        "hour",
        "zone",
        "departures",
        "arrivals",
        net_inflow.alias("net_inflow"),
    )


def route_fare_percentiles(trips: DataFrame) -> DataFrame:
    """Compute each route's exact median and 90th percentile total fare, and its median distance."""
    quantiles = {
        "median_fare": Quantile("total_fare", 0.5),
        "p90_fare": Quantile("total_fare", 0.9),
        "median_miles": Quantile("trip_miles", 0.5),
    }
    return exact_quantiles(trips, ROUTE_COLUMNS, quantiles).withColumnRenamed(
        "rows", "trips"
    )


def route_fare_outliers(
    raw: DataFrame, min_trips: int = 5, factor: float = 4.0
) -> DataFrame:
    """Find clean trips whose base fare exceeds ``factor`` times their route's lower median.

    Routes with fewer than ``min_trips`` trips are skipped. The second scan of the raw rows filters
    first, so only the few outliers need to be deduplicated.
    """
    lower_median = {
        "route_median": Quantile("base_passenger_fare", 0.5, interpolate=False)
    }
    medians = exact_quantiles(clean_trips(raw), ROUTE_COLUMNS, lower_median)
    baselines = materialize(
        medians.filter(F.col("rows") >= min_trips).withColumnRenamed(
            "rows", "route_trips"
        )
    )
    trips_with_median = valid_trips(raw).join(baselines, list(ROUTE_COLUMNS))
    outliers = trips_with_median.filter(
        F.col("base_passenger_fare") > factor * F.col("route_median")
    )
    # Deduplicate on a struct. Grouping on the individual columns would reuse the join's partitioning, which
    # prevents AQE from splitting a skewed route when the join is too large to broadcast.
    row_struct = F.struct(*TRIP_COLUMNS, "route_trips", "route_median").alias("outlier")
    return outliers.select(row_struct).distinct().select("outlier.*")


def _route_totals_with_zones(
    trips: DataFrame, zones: DataFrame, *keys: str
) -> DataFrame:
    return join_dropoff_zone(
        join_pickup_zone(trip_totals(trips, *keys, *ROUTE_COLUMNS), zones), zones
    )
