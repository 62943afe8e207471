from datetime import datetime, timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from ridelake import Lake, Period, schemas
from ridelake.plans import changes, hourly_demand, marts
from ridelake.plans.curation import backfill
from ridelake.sources.ingest_log import append_ingest_log
from ridelake.streaming import curation, load_status
from ridelake.streaming.runner import FileStreamSource
from tests.builders import (
    FEBRUARY,
    JANUARY,
    MARCH,
    NAN,
    list_data_files,
    distinct_trips,
    log_entry,
    write_raw_month,
    collect_sorted,
    create_df,
    trip,
    write_parquet,
    zone,
)


@pytest.fixture
def inbox(tmp_path) -> FileStreamSource:
    (tmp_path / "inbox").mkdir()
    return FileStreamSource(str(tmp_path / "inbox"))


def write_to_inbox(inbox: FileStreamSource, rows: list[dict]) -> None:
    inbox_dir = Path(inbox.path)
    write_parquet(
        inbox_dir / f"{len(list(inbox_dir.iterdir()))}.parquet", rows, schemas.TRIPS
    )


def run_with_crash_after(monkeypatch, module, function_name, run_stream):
    """Run a stream and inject a failure right after the named write, before Spark commits the micro-batch."""
    original_write = getattr(module, function_name)

    def write_then_fail(*args):
        original_write(*args)
        raise OSError("the process was killed")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(module, function_name, write_then_fail)
        run_stream()


def test_trips_are_appended_exactly_once_across_batches_and_restart(
    lake, inbox, monkeypatch
):
    def run_stream():
        curation.stream_trips(lake, inbox).awaitTermination()

    write_to_inbox(inbox, [trip(tips=None), trip(tips=0.0), trip(trip_miles=0.0)])
    run_stream()
    late_trip = trip(pickup_datetime=datetime(2002, 1, 1))
    write_to_inbox(
        inbox, [trip(tips=NAN), trip(tips=-0.0), late_trip, trip() | FEBRUARY._asdict()]
    )
    run_with_crash_after(monkeypatch, curation, "append_months", run_stream)
    run_stream()
    assert collect_sorted(lake.read_curated(), "month", "tips") == [
        (1, None),
        (1, 0.0),
        (1, 0.0),
        (2, 0.0),
    ]
    assert collect_sorted(
        lake.read_mart("platform_by_year"), "total_trips", "total_revenue"
    ) == [(4, 40.0)]


def test_stream_includes_backfilled_months_in_marts(lake, inbox):
    write_raw_month(lake, JANUARY, distinct_trips(2))
    backfill(lake)
    write_to_inbox(inbox, [trip(FEBRUARY)])
    curation.stream_trips(lake, inbox).awaitTermination()
    assert collect_sorted(lake.read_mart("platform_by_year"), "total_trips") == [(3,)]


def test_streams_raw_layer_one_file_per_batch(lake):
    write_raw_month(lake, JANUARY, [trip(), trip()])
    write_raw_month(lake, FEBRUARY, [trip()])
    query = curation.stream_trips(
        lake, FileStreamSource(lake.raw, files_per_batch=1), updates=[]
    )
    query.awaitTermination()
    assert len(query.recentProgress) == 2
    assert collect_sorted(lake.read_curated(), "month", "pickup_zone") == [
        (1, "Harbour"),
        (2, "Harbour"),
    ]


def test_removes_zone_that_drops_out_of_top_ten(spark, lake, inbox):
    lake.store_zones(
        create_df(spark, "zones", [zone(n, "North", f"Z{n}") for n in range(11)])
    )
    rankings = []
    busier_zone_trips = [
        row for n in range(1, 11) for row in distinct_trips(2, pulocationid=n)
    ]
    for rows in ([trip(pulocationid=0)], busier_zone_trips):
        write_to_inbox(inbox, rows)
        curation.stream_trips(lake, inbox).awaitTermination()
        rankings.append(
            {
                name
                for (name,) in collect_sorted(
                    lake.read_mart("top_zones_by_month"), "pickup_zone"
                )
            }
        )
    assert rankings == [{"Z0"}, {f"Z{n}" for n in range(1, 11)}]


def test_hourly_demand_counts_in_range_trips_and_quarantines_others(
    lake, inbox, monkeypatch
):
    def run_stream():
        curation.stream_trips(
            lake, inbox, [hourly_demand.update_hourly_demand]
        ).awaitTermination()

    def make_trip(period, *datetime_parts, **overrides):
        return trip(period, pickup_datetime=datetime(*datetime_parts), **overrides)

    latest_valid = make_trip(MARCH, 2024, 4, 1, 23, 59, 59)
    too_late = make_trip(MARCH, 2024, 4, 2)
    earliest_valid = make_trip(MARCH, 2024, 2, 27)
    too_early = make_trip(MARCH, 2024, 2, 26, 23, 59, 59)
    dst_gap_trip = make_trip(MARCH, 2024, 3, 10, 2, 30, pulocationid=99)
    future_trip = make_trip(MARCH, 2037, 1, 1)
    write_to_inbox(
        inbox,
        [
            earliest_valid | FEBRUARY._asdict(),
            latest_valid,
            too_late,
            future_trip,
            dst_gap_trip,
        ],
    )
    run_stream()
    write_to_inbox(
        inbox,
        [
            earliest_valid,
            too_early,
            too_late,
            *(dst_gap_trip | {"tips": tip} for tip in (-0.0, 1)),
        ],
    )
    run_with_crash_after(monkeypatch, hourly_demand, "write_months", run_stream)
    run_stream()

    assert collect_sorted(hourly_demand.read_hourly_demand(lake)) == [
        (datetime(2024, 2, 27), "North", 2, 20.0),
        (datetime(2024, 3, 10, 2), None, 2, 21.0),
        (datetime(2024, 4, 1, 23), "North", 1, 10.0),
    ]
    quarantined_times = [
        ts
        for (ts,) in collect_sorted(
            hourly_demand.read_quarantined_trips(lake), "pickup_datetime"
        )
    ]
    assert quarantined_times == [
        too_early["pickup_datetime"],
        too_late["pickup_datetime"],
        datetime(2037, 1, 1),
    ]


def test_hourly_demand_merges_boundary_windows_of_out_of_order_months(lake, inbox):
    new_years_eve = datetime(2023, 12, 31, 23)
    for period in (JANUARY, Period(2023, 11), Period(2023, 12)):
        write_to_inbox(
            inbox, [trip(period), trip(period, pickup_datetime=new_years_eve)]
        )
        curation.stream_trips(
            lake, inbox, [hourly_demand.update_hourly_demand]
        ).awaitTermination()
    trips_by_hour = dict(
        collect_sorted(hourly_demand.read_hourly_demand(lake), "window_start", "trips")
    )
    assert trips_by_hour.pop(new_years_eve) == 2 and list(trips_by_hour.values()) == [
        1,
        1,
        1,
    ]


def test_late_log_entry_does_not_overwrite_newer_status(spark, lake, monkeypatch):
    def run_stream():
        load_status.stream_load_status(
            lake, FileStreamSource(lake.log)
        ).awaitTermination()

    older_ts = "2024-05-01T00:00:00"
    newer_ts = "2024-05-02T00:00:00"
    first_batch = [
        log_entry("ERROR", newer_ts),
        log_entry("ERROR", newer_ts, FEBRUARY),
        log_entry("TIMEOUT", newer_ts, MARCH),
    ]
    append_ingest_log(create_df(spark, "ingest_log", first_batch), lake.log)
    run_stream()
    second_batch = [
        log_entry("SUCCESS", older_ts),
        log_entry("SUCCESS", newer_ts, FEBRUARY),
    ]
    append_ingest_log(create_df(spark, "ingest_log", second_batch), lake.log)
    run_with_crash_after(monkeypatch, load_status, "overwrite_months", run_stream)
    run_stream()

    may_1 = datetime(2024, 5, 1)
    may_2 = datetime(2024, 5, 2)
    assert collect_sorted(load_status.read_load_status(lake)) == [
        (*JANUARY, 2, 1, "ERROR", may_2, may_1),
        (*FEBRUARY, 2, 1, "SUCCESS", may_2, may_2),
        (*MARCH, 1, 0, None, None, None),
    ]


def make_january_trips(count: int) -> list[dict]:
    return [
        trip(pickup_datetime=datetime(2024, 1, 1) + timedelta(days=31) * n / count)
        for n in range(count)
    ]


def test_ten_batches_shuffle_at_most_twice_as_many_rows_as_one_batch(
    spark, zones, inbox, tmp_path, work_of
):
    def count_shuffled_rows(files_per_batch: int) -> int:
        lake = Lake(spark, str(tmp_path / f"lake-{files_per_batch}"))
        lake.store_zones(zones)
        source = FileStreamSource(inbox.path, files_per_batch=files_per_batch)
        _, rows_shuffled = work_of(
            lambda: curation.stream_trips(lake, source).awaitTermination()
        )
        assert collect_sorted(lake.read_mart("platform_by_year"), "total_trips") == [
            (10_000,)
        ]
        return rows_shuffled

    rows = make_january_trips(10_000)
    for file_index in range(10):
        write_to_inbox(inbox, rows[file_index::10] + rows[:20])
    assert count_shuffled_rows(1) <= 2 * count_shuffled_rows(10)


def test_late_row_does_not_trigger_full_partition_scan(lake, inbox, work_of, configure):
    configure("parquet.page.row.count.limit", 100)
    rows = make_january_trips(20_000)
    write_raw_month(lake, JANUARY, rows)
    backfill(lake)
    marts.update_marts(lake)
    write_to_inbox(inbox, [rows[5000], rows[5000] | {"tips": 1.0}])
    rows_read, rows_shuffled = work_of(
        lambda: curation.stream_trips(lake, inbox).awaitTermination()
    )
    assert rows_read < 3000 and rows_shuffled < 100
    assert collect_sorted(lake.read_mart("platform_by_year"), "total_trips") == [
        (20_001,)
    ]


def test_input_files_are_read_once(lake, inbox, work_of):
    rows = make_january_trips(2000)
    write_raw_month(lake, JANUARY, rows[:10])
    backfill(lake)
    write_to_inbox(inbox, rows)
    rows_read, _ = work_of(
        lambda: curation.stream_trips(lake, inbox, updates=[]).awaitTermination()
    )
    assert rows_read < 2100
    assert lake.read_curated().count() == 2000


def test_rows_with_nulls_are_appended_once_to_existing_and_new_partitions(
    spark, lake, inbox, monkeypatch
):
    def run_stream():
        curation.stream_trips(lake, inbox, updates=[]).awaitTermination()

    def get_cached_rdd_ids() -> set[int]:
        return set(spark.sparkContext._jsc.getPersistentRDDs())

    initial_rdd_ids = get_cached_rdd_ids()
    initial_conf = spark.conf.getAll
    trip_with_nulls = trip(
        hvfhs_license_num=None, shared_request_flag=None, tips=None, pulocationid=99
    )
    for rows in (
        [],
        [trip(MARCH, pulocationid=None)],
        [trip_with_nulls, trip_with_nulls],
    ):
        write_to_inbox(inbox, rows)
        run_stream()
    write_to_inbox(
        inbox,
        [trip_with_nulls | {"tips": NAN}, trip(), trip_with_nulls | FEBRUARY._asdict()]
        * 2,
    )
    run_with_crash_after(monkeypatch, curation, "append_months", run_stream)
    run_stream()
    curated_rows = collect_sorted(
        lake.read_curated(), "month", "platform", "tips", "pickup_zone"
    )
    assert curated_rows == [
        (1, "Other", None, None),
        (1, "Uber", 0.0, "Harbour"),
        (2, "Other", None, None),
    ]
    assert get_cached_rdd_ids() <= initial_rdd_ids and spark.conf.getAll == initial_conf


def test_appended_totals_count_once_after_restart_and_are_periodically_compacted(
    lake, inbox, monkeypatch
):
    def run_stream():
        curation.stream_trips(lake, inbox).awaitTermination()

    monkeypatch.setattr(changes, "_CHANGES_PER_FOLD", 5)
    file_counts = []
    for trip_count in range(1, 5):
        write_to_inbox(inbox, distinct_trips(trip_count))
        if trip_count == 2:
            run_with_crash_after(monkeypatch, changes, "append_months", run_stream)
        run_stream()
        assert collect_sorted(lake.read_mart("platform_by_year"), "total_trips") == [
            (trip_count,)
        ]
        file_counts.append(len(list_data_files(lake.totals)))
    assert file_counts == [1, 1, 2, 1]
