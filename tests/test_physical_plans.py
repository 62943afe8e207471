"""Tests for the physical plan properties that the library relies on to scale."""

import re

import pytest

from ridelake.operators import cleaning, load_log, marts, routes
from ridelake.operators.zones import join_pickup_zone
from ridelake.plans.curation import backfill
from ridelake.queries import inputs, quality
from ridelake.queries.exploration import hour_histogram
from tests.builders import JANUARY, MARCH, log_entry, collect_sorted, create_df


def get_final_plan(df) -> str:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def count_trip_shuffles(plan: str) -> int:
    return len(re.findall(r"Exchange hashpartitioning\(.*pickup_datetime", plan))


@pytest.fixture(autouse=True)
def untruncated_plans(configure):
    configure("spark.sql.maxMetadataStringLength", 2000)


@pytest.fixture
def nothing_is_small(configure):
    """Lower Spark's size thresholds so that a few thousand rows behave like a large table."""
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.coalescePartitions.initialPartitionNum", 32)
    configure("spark.sql.files.maxPartitionBytes", "128k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k")
    configure("spark.sql.adaptive.skewJoin.skewedPartitionFactor", 2)
    configure("spark.sql.adaptive.forceOptimizeSkewedJoin", False)


def test_curation_pushes_down_filters_shuffles_once_and_broadcasts_small_zone_lookup(
    spark, small_data
):
    plan = get_final_plan(
        cleaning.curate_trips(
            inputs.raw(spark, small_data), inputs.zones(spark, small_data)
        )
    )
    for pushed_filter in (
        "IsNotNull(pickup_datetime)",
        "GreaterThan(base_passenger_fare",
        "GreaterThan(trip_miles",
    ):
        assert pushed_filter in plan
    assert "dispatching_base_num" not in plan
    assert plan.count("Exchange hashpartitioning") == 1 and "BroadcastHashJoin" in plan
    assert "Python" not in plan


def test_deduplication_uses_partial_aggregation_before_shuffle(spark, small_data):
    plan = get_final_plan(cleaning.clean_trips(inputs.raw(spark, small_data)))
    assert "HashAggregate" in plan.partition("Exchange hashpartitioning")[2]


def test_large_zone_lookup_uses_skew_join(spark, small_data, request):
    def join_zones():
        trips_df = inputs.raw(spark, small_data).select(
            "pulocationid", "pickup_datetime"
        )
        return join_pickup_zone(trips_df, inputs.zones(spark, small_data))

    broadcast_join_rows = collect_sorted(join_zones())
    request.getfixturevalue("nothing_is_small")
    assert (
        "skew=true" in get_final_plan(join_zones())
        and collect_sorted(join_zones()) == broadcast_join_rows
    )


def test_ingest_report_uses_skew_join_for_skewed_load_times(spark, nothing_is_small):
    times = [None] * 3000 + [f"2024-01-01T00:00:{second:02d}" for second in range(60)]
    log_df = create_df(
        spark,
        "ingest_log",
        [log_entry("ERROR", time, duration_s=n / 7) for n, time in enumerate(times)],
    )
    assert "skew=true" in get_final_plan(load_log.ingest_report(log_df))


def test_outlier_detection_uses_skew_join_for_skewed_routes(
    spark, medium_data, nothing_is_small
):
    raw_df = inputs.raw(spark, medium_data)
    skewed_df = raw_df.withColumn("dolocationid", raw_df.pulocationid)
    assert "skew=true" in get_final_plan(routes.route_fare_outliers(skewed_df))


def test_zone_ranking_uses_window_group_limit(spark, small_data):
    mart_df = marts.top_zones_by_month(
        inputs.totals_with_zone_names(spark, small_data, "year", "month")
    )
    assert "WindowGroupLimit" in get_final_plan(mart_df)


def test_histogram_prunes_scan_to_one_column(spark, small_data):
    plan = get_final_plan(hour_histogram(spark, small_data))
    assert "ReadSchema: struct<pickup_datetime:timestamp_ntz>" in plan


def test_cross_month_duplicates_uses_one_shuffle_and_fixed_size_aggregation_buffers(
    spark, small_data
):
    plan = get_final_plan(quality.cross_month_duplicates(spark, small_data))
    assert count_trip_shuffles(plan) == 1 and "ObjectHashAggregate" not in plan


def test_multi_month_backfill_shuffles_each_trip_once(
    spark, small_data, stored_plans, work_of
):
    lake = inputs.create_lake(spark, small_data)
    _, rows_shuffled = work_of(lambda: backfill(lake, JANUARY.through(MARCH)))
    assert [plan.count("Exchange hashpartitioning") for plan in stored_plans] == [
        1,
        1,
        1,
    ]
    assert rows_shuffled == pytest.approx(lake.read_curated().count(), abs=10)
