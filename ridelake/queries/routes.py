"""Route traffic, fare and network analysis queries."""

from pyspark.sql import DataFrame, SparkSession

from ridelake.operators import network, routes
from ridelake.queries import inputs
from ridelake.queries.inputs import CLEAN_SQL, ENRICHED_SQL, NAMES_SQL, TRIPS_SQL


def borough_flow_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly trip count and revenue for each origin-destination borough pair."""
    return routes.borough_flow_matrix(
        inputs.trips(spark, data_dir), inputs.zones(spark, data_dir)
    )


BOROUGH_FLOW_MATRIX_SQL = f"""
WITH {ENRICHED_SQL}
SELECT year, pickup_borough, dropoff_borough, count(*) AS trips, sum(total_fare) AS revenue,
    avg(trip_miles) AS avg_miles,
    100 * count(*) / sum(count(*)) OVER (PARTITION BY year, pickup_borough) AS outflow_pct
FROM enriched GROUP BY year, pickup_borough, dropoff_borough"""


def top_routes_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's top ten routes between named zones by trip count, including ties."""
    return routes.top_routes_by_month(
        inputs.trips(spark, data_dir), inputs.zones(spark, data_dir)
    )


TOP_ROUTES_BY_MONTH_SQL = f"""
WITH {ENRICHED_SQL}
SELECT year, month, pickup_zone, dropoff_zone, count(*) AS trips, avg(total_fare) AS avg_fare,
    (rank() OVER (PARTITION BY year, month ORDER BY count(*) DESC))::INT AS rank
FROM enriched WHERE pickup_zone IS NOT NULL AND dropoff_zone IS NOT NULL
GROUP BY year, month, pickup_zone, dropoff_zone QUALIFY rank <= 10"""


def zone_net_flow_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count departures and arrivals per location and hour of day to show where vehicles accumulate."""
    return routes.zone_net_flow_by_hour(
        inputs.trips(spark, data_dir), inputs.zones(spark, data_dir)
    )


ZONE_NET_FLOW_BY_HOUR_SQL = f"""
WITH {TRIPS_SQL}, {NAMES_SQL}
SELECT locationid, hour, zone, count(*) FILTER (flow < 0) AS departures,
    count(*) FILTER (flow > 0) AS arrivals, sum(flow)::BIGINT AS net_inflow
FROM (SELECT hour, unnest([pulocationid, dolocationid]) AS locationid, unnest([-1, 1]) AS flow FROM trips)
LEFT JOIN names USING (locationid) GROUP BY ALL"""


def route_fare_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact median fare, 90th percentile fare and median distance per route."""
    return routes.route_fare_percentiles(inputs.trips(spark, data_dir))


ROUTE_FARE_PERCENTILES_SQL = f"""
WITH {TRIPS_SQL}
SELECT pulocationid, dolocationid, count(*) AS trips, quantile_cont(total_fare, 0.5) AS median_fare,
    quantile_cont(total_fare, 0.9) AS p90_fare, quantile_cont(trip_miles, 0.5) AS median_miles
FROM trips GROUP BY ALL"""


def route_fare_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips whose base fare exceeds four times the route median, on routes with at least five trips."""
    return routes.route_fare_outliers(inputs.raw(spark, data_dir))


ROUTE_FARE_OUTLIERS_SQL = f"""
WITH {CLEAN_SQL},
usual AS (
    SELECT pulocationid, dolocationid, count(*) AS route_trips,
        list(base_passenger_fare ORDER BY base_passenger_fare)[(count(*) + 1) // 2] AS route_median
    FROM clean GROUP BY ALL)
FROM clean JOIN usual USING (pulocationid, dolocationid)
WHERE route_trips >= 5 AND base_passenger_fare > 4 * route_median"""


def zone_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each location's PageRank in the trip graph."""
    return network.zone_flow_rank(inputs.trips(spark, data_dir))


def zone_shortest_miles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute shortest-path distances over observed routes for all reachable location pairs."""
    return network.zone_shortest_miles(inputs.trips(spark, data_dir))


def zone_travel_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components in the graph linking each location to its most frequent destination."""
    return network.zone_travel_communities(inputs.trips(spark, data_dir))


ZONE_TRAVEL_COMMUNITIES_SQL = f"""
WITH RECURSIVE {CLEAN_SQL},
favourites AS (
    SELECT pulocationid AS locationid, dolocationid AS main_destination
    FROM clean WHERE pulocationid <> dolocationid GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY pulocationid ORDER BY count(*) DESC, dolocationid) = 1),
links(a, b) AS (FROM (FROM favourites UNION SELECT main_destination, locationid FROM favourites)),
reached(locationid, other) AS (
    SELECT id, id FROM (SELECT unnest([pulocationid, dolocationid]) AS id FROM clean)
    UNION
    SELECT locationid, b FROM reached JOIN links ON a = other)
SELECT locationid, main_destination, min(other) AS community_id, count(*) AS community_size
FROM reached LEFT JOIN favourites USING (locationid) GROUP BY ALL"""
