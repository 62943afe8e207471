"""Test that a larger trips table increases the task count rather than the task size."""

import pytest
from pyspark.sql import functions as F

from ridelake.queries.operations import platform_take_rate
from ridelake.sources import tables
from tests.builders import create_data_dir, distinct_trips, raw, collect_sorted, trip

MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"
ADVISORY_PARTITION_SIZE_KEY = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
INITIAL_PARTITION_NUM_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


def test_task_memory_does_not_grow_with_trip_count(
    spark, tmp_path, configure, stages_of
):
    configure(MAX_PARTITION_BYTES_KEY, "1g")
    configure("spark.sql.files.minPartitionNum", 1)
    configure(INITIAL_PARTITION_NUM_KEY, 1)

    def measure_memory_per_task(trip_count: int) -> float:
        data_dir = str(tmp_path / str(trip_count))
        random_columns = (
            "trip_miles",
            "base_passenger_fare",
            "tips",
            "tolls",
            "driver_pay",
        )
        base_df = spark.range(trip_count, numPartitions=trip_count // 50_000).crossJoin(
            F.broadcast(raw(spark, [trip()]))
        )
        trips_df = base_df.withColumns(
            {name: 1 + F.rand(1000 * n) for n, name in enumerate(random_columns)}
        )
        trips_df.drop("id").write.parquet(tables.table_path(data_dir, "trips_raw"))
        monthly_rows = []
        stages = stages_of(
            lambda: monthly_rows.extend(platform_take_rate(spark, data_dir).collect())
        )
        assert [row.trips for row in monthly_rows] == [trip_count]
        return max(stage.peakExecutionMemory() / stage.numTasks() for stage in stages)

    assert measure_memory_per_task(1_400_000) < 1.5 * measure_memory_per_task(350_000)


@pytest.mark.parametrize("own_tasks_are_smaller", [False, True])
def test_sizing_never_increases_task_size_or_modifies_caller_session(
    spark, tmp_path, configure, own_tasks_are_smaller
):
    data_dir = create_data_dir(tmp_path, trips_raw=distinct_trips(500))
    task_bytes = (tmp_path / "trips_raw.parquet").stat().st_size // 4 + 1
    partition_size, num_partitions = (
        ("512", "9") if own_tasks_are_smaller else ("1g", "2")
    )
    caller_conf = {
        MAX_PARTITION_BYTES_KEY: partition_size,
        ADVISORY_PARTITION_SIZE_KEY: partition_size,
        SHUFFLE_PARTITIONS_KEY: num_partitions,
        INITIAL_PARTITION_NUM_KEY: num_partitions,
    }
    tuned_conf = {
        MAX_PARTITION_BYTES_KEY: str(task_bytes),
        ADVISORY_PARTITION_SIZE_KEY: str(task_bytes),
        SHUFFLE_PARTITIONS_KEY: "4",
        INITIAL_PARTITION_NUM_KEY: "4",
    }
    for key, value in caller_conf.items():
        configure(key, value)

    trips_df = tables.read_table_for_grouping(
        spark, data_dir, "trips_raw", task_bytes=task_bytes
    )
    assert {key: trips_df.sparkSession.conf.get(key) for key in caller_conf} == (
        caller_conf if own_tasks_are_smaller else tuned_conf
    )
    assert {key: spark.conf.get(key) for key in caller_conf} == caller_conf
    assert collect_sorted(trips_df) == collect_sorted(
        tables.read_table(spark, data_dir, "trips_raw")
    )
