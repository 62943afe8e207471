"""Fare, tip and demand models. Predictive models are evaluated on the latest month."""

from pyspark.sql import DataFrame, SparkSession

from ridelake.models import clusters, demand, fares, tips
from ridelake.queries import inputs
from ridelake.queries.inputs import TRIPS_SQL
from ridelake.sources.lake import Lake


def fare_rate_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the fixed charge and per-mile rate for each platform and year using linear regression."""
    return fares.fare_rates(inputs.trips(spark, data_dir))


FARE_RATE_MODEL_SQL = f"""
WITH {TRIPS_SQL}
SELECT platform, year, count(*) AS trips,
    if(count(DISTINCT trip_miles) > 1, regr_intercept(base_passenger_fare, trip_miles), NULL) AS intercept,
    if(count(DISTINCT trip_miles) > 1, regr_slope(base_passenger_fare, trip_miles), NULL) AS per_mile,
    if(count(DISTINCT trip_miles) > 1 AND count(DISTINCT base_passenger_fare) > 1,
        regr_r2(base_passenger_fare, trip_miles), NULL) AS r2
FROM trips GROUP BY ALL"""


def fare_estimate_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a fare model, and return the latest month's trips with predicted fares."""
    model_path = f"{Lake.fresh(spark).models}/fares"
    return fares.evaluate_fare_model(
        inputs.raw(spark, data_dir), inputs.zones(spark, data_dir), model_path
    ).scored


def tip_propensity_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a tip model, and return the latest month's trips with tip probabilities."""
    model_path = f"{Lake.fresh(spark).models}/tips"
    return tips.evaluate_tip_model(
        inputs.raw(spark, data_dir), inputs.zones(spark, data_dir), model_path
    ).scored


def daily_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual daily trip counts per borough for the latest month."""
    return demand.daily_demand_forecast(
        inputs.trips(spark, data_dir), inputs.zones(spark, data_dir)
    )


def zone_hour_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual hourly pickup counts per location for the latest month."""
    return demand.zone_hour_demand_forecast(inputs.trips(spark, data_dir))


def zone_demand_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group pickup locations into four clusters by hourly demand profile."""
    return clusters.zone_demand_clusters(inputs.trips(spark, data_dir))
