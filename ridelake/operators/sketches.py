"""Low-cost summaries of clean trips that use fixed-size aggregation state per group."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.schemas import PERIOD_COLUMNS, ROUTE_COLUMNS
from ridelake.scratch import materialize

_FARE_QUANTILES = {"p50_fare": 0.5, "p90_fare": 0.9, "p99_fare": 0.99}


def approx_fare_quantiles(trips: DataFrame, accuracy: int = 2000) -> DataFrame:
    """Estimate p50, p90 and p99 total fares by platform and month, with relative rank error up to ``1 / accuracy``."""
    estimates = F.percentile_approx(
        "total_fare", list(_FARE_QUANTILES.values()), accuracy
    )
    return trips.groupBy("platform", *PERIOD_COLUMNS).agg(
        F.count("*").alias("trips"),
        *(estimates[i].alias(name) for i, name in enumerate(_FARE_QUANTILES))
    )


def route_sketches(trips: DataFrame, precision: int = 14) -> DataFrame:
    """Compute the trip count and a HyperLogLog ``sketch`` of the routes served, by platform and month.

    A sketch has ``2 ** precision`` registers; the default gives a standard error of 0.8 percent.
    """
    return trips.groupBy("platform", *PERIOD_COLUMNS).agg(
        F.count("*").alias("trips"),
        F.hll_sketch_agg(F.xxhash64(*ROUTE_COLUMNS), precision).alias("sketch"),
    )


def distinct_routes(sketches: DataFrame) -> DataFrame:
    """Estimate each platform's distinct routes per month, per year (null month) and overall (null year and month)."""
    grouping_sets = [("platform", "year", "month"), ("platform", "year"), ("platform",)]
    return sketches.groupingSets(grouping_sets, *grouping_sets[0]).agg(
        F.sum("trips").alias("trips"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("routes"),
    )


def heavy_routes(trips: DataFrame, one_in: int = 1000) -> DataFrame:
    """Find the heavy hitters: routes that account for at least ``1 / one_in`` of a year's trips.

    The counts in ``est_trips`` are exact: partial aggregation already reduces each task to one count per
    route, and a frequency sketch would need a second scan of the trips to identify the frequent keys.
    """
    route_counts = materialize(
        trips.groupBy("year", *ROUTE_COLUMNS).agg(F.count("*").alias("est_trips"))
    )
    yearly_totals = route_counts.groupBy("year").agg(
        F.sum("est_trips").alias("year_trips")
    )
    heavy_hitters = route_counts.join(yearly_totals, "year").filter(
        F.col("est_trips") * one_in >= F.col("year_trips")
    )
    return heavy_hitters.drop("year_trips")
