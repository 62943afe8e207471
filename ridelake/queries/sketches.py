"""Approximate aggregations that trade a small, known error for bounded state."""

from pyspark.sql import DataFrame, SparkSession

from ridelake.operators import sketches
from ridelake.plans.sketches import distinct_routes, store_route_sketches
from ridelake.queries import inputs
from ridelake.queries.inputs import CLEAN_SQL
from ridelake.sources.lake import Lake


def approx_fare_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile fares per platform and month."""
    return sketches.approx_fare_quantiles(inputs.trips(spark, data_dir))


def approx_distinct_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a route sketch per platform and month, and estimate distinct route counts from the sketches alone."""
    lake = Lake.fresh(spark)
    store_route_sketches(lake, inputs.trips(spark, data_dir))
    return distinct_routes(lake)


def approx_heavy_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return heavy-hitter routes that account for at least 0.1% of a year's trips."""
    return sketches.heavy_routes(inputs.trips(spark, data_dir))


APPROX_HEAVY_ROUTES_SQL = f"""
WITH {CLEAN_SQL}
SELECT year, pulocationid, dolocationid, count(*) AS est_trips
FROM clean GROUP BY year, pulocationid, dolocationid
QUALIFY 1000 * count(*) >= sum(count(*)) OVER (PARTITION BY year)"""
