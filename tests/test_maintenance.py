import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from ridelake import schemas
from ridelake.operators.cleaning import curate_trips, enrich_trips
from ridelake.plans import curation, maintenance, marts
from ridelake.sources import monthly
from tests.builders import (
    APRIL,
    FEBRUARY,
    JANUARY,
    MARCH,
    list_data_files,
    distinct_trips,
    number_lines,
    write_raw_month,
    raw,
    collect_sorted,
    create_df,
    trip,
)

HEADER = "LocationID,Borough,Zone,service_zone"


class SimulatedCrash(Exception):
    """Raised to simulate the process being killed."""


@pytest.fixture
def loaded(lake):
    """Return a lake with marts built, where only February has pickups at location 2."""
    write_raw_month(lake, JANUARY, distinct_trips(2))
    write_raw_month(
        lake, FEBRUARY, [trip(FEBRUARY), *distinct_trips(2, FEBRUARY, pulocationid=2)]
    )
    write_raw_month(lake, MARCH, [trip(MARCH)])
    curation.backfill(lake)
    marts.update_marts(lake)
    return lake


@pytest.fixture
def fragmented(spark, zones, lake):
    """Return a lake with six files in the curated January partition and one in February."""
    raw_df = raw(spark, [*distinct_trips(300), trip(FEBRUARY)])
    monthly.overwrite_months(curate_trips(raw_df, zones).repartition(6), lake.curated)
    return lake


def test_reissues_overwrite_clear_and_add_partitions_idempotently(spark, loaded):
    rows = [
        *distinct_trips(9, FEBRUARY),
        trip(FEBRUARY, revision=2),
        trip(MARCH, trip_miles=0.0),
        *distinct_trips(4, APRIL),
    ]
    january_files = list_data_files(f"{loaded.curated}/{JANUARY.folder}")
    maintenance.apply_reissues(loaded, create_df(spark, "trips_reissued", rows))
    assert collect_sorted(loaded.read_mart("top_zones_by_month"), "month", "trips") == [
        (1, 2),
        (2, 1),
        (4, 4),
    ]
    assert list_data_files(f"{loaded.curated}/{JANUARY.folder}") == january_files

    files_before = list_data_files(loaded.root)
    for replayed_rows in (rows, rows[:9]):
        months = maintenance.apply_reissues(
            loaded, create_df(spark, "trips_reissued", replayed_rows)
        )
        assert {month.status for month in months} == {"SKIPPED"}
    curation.backfill(loaded)
    assert list_data_files(loaded.root) == files_before


def test_zone_upsert_merges_valid_lines_and_stores_rejected_lines(spark, lake):
    csv_lines = number_lines(
        HEADER, "1,North,Quay,Core", "4,East,Pier", "2,A,B,C", "2,D,E,F", "x,G,H,I"
    )
    lines_df = create_df(spark, "zone_csv_lines", csv_lines)
    changes = collect_sorted(
        maintenance.upsert_zone_list(lake, lines_df), "locationid", "change"
    )
    assert changes == [
        (1, "UPDATED"),
        (2, "UNCHANGED"),
        (3, "UNCHANGED"),
        (4, "INSERTED"),
    ]
    rejected = collect_sorted(
        spark.read.parquet(f"{lake.zones}/refused"), "line_no", "reason"
    )
    assert rejected == [(4, "DUPLICATE_ID"), (5, "DUPLICATE_ID"), (6, "BAD_LINE")]

    assert set(
        collect_sorted(maintenance.upsert_zone_list(lake, lines_df), "change")
    ) == {("UNCHANGED",)}
    zone_names = dict(collect_sorted(lake.read_zones(), "locationid", "zone"))
    assert zone_names == {1: "Quay", 2: "Market", 3: None, 4: "Pier"}


def test_restatement_updates_only_zone_columns_in_affected_partitions(spark, loaded):
    other_columns = schemas.CURATED_TRIPS.names[:-2]
    rows_before = collect_sorted(loaded.read_curated(), *other_columns)
    january_files = list_data_files(f"{loaded.curated}/{JANUARY.folder}")
    maintenance.upsert_zone_list(
        loaded, create_df(spark, "zone_csv_lines", number_lines(HEADER, "2,West,,Core"))
    )

    assert collect_sorted(maintenance.restate_pickup_zones(loaded)) == [
        (2, "Market", "South", None, "West", 2)
    ]
    assert collect_sorted(loaded.read_curated(), *other_columns) == rows_before
    assert list_data_files(f"{loaded.curated}/{JANUARY.folder}") == january_files
    trips_by_borough = dict(
        collect_sorted(loaded.read_mart("borough_stats"), "pickup_borough", "trips")
    )
    assert trips_by_borough == {"North": 4, "West": 2}
    assert (2, None, 2) in collect_sorted(
        loaded.read_mart("top_zones_by_month"), "month", "pickup_zone", "trips"
    )
    assert maintenance.restate_pickup_zones(loaded).isEmpty()


def upsert_renamed_zone(lake) -> None:
    maintenance.upsert_zone_list(
        lake,
        create_df(
            lake.spark, "zone_csv_lines", number_lines(HEADER, "1,North,Quay,Core")
        ),
    )


def test_restatement_does_not_buffer_trips_in_memory(spark, fragmented, stages_of):
    upsert_renamed_zone(fragmented)
    conf_before = spark.conf.getAll
    stages = stages_of(lambda: maintenance.restate_pickup_zones(fragmented))
    swap_stage, recovery_copy_stage = (
        stage for stage in stages if stage.outputRecords() == 301
    )
    assert swap_stage.peakExecutionMemory() == 0
    # The broadcast zone lookup uses 1 MB; a sort would allocate at least 2 MB more.
    assert (
        recovery_copy_stage.peakExecutionMemory() / recovery_copy_stage.numTasks()
        < 2 << 20
    )
    assert spark.conf.getAll == conf_before


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_restatement_preserves_dirty_rows_and_pickup_order(
    spark, zones, lake, configure, broadcast_limit
):
    configure("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    location_ids = [1, 2, 3, 99, None]
    rows = [
        row | {"pulocationid": location_ids[n % 5], "tips": None}
        for n, row in enumerate(distinct_trips(100))
    ]
    trips_df = raw(spark, [*rows, *rows, trip(FEBRUARY), trip(MARCH)]).select(
        *schemas.TRIP_COLUMNS
    )
    monthly.overwrite_months(enrich_trips(trips_df, zones).repartition(9), lake.curated)
    other_columns = [
        name for name in schemas.CURATED_TRIPS.names if name != "pickup_zone"
    ]
    rows_before = collect_sorted(lake.read_curated(), *other_columns)
    upsert_renamed_zone(lake)

    assert collect_sorted(maintenance.restate_pickup_zones(lake)) == [
        (1, "Harbour", "North", "Quay", "North", 42)
    ]
    assert collect_sorted(lake.read_curated(), *other_columns) == rows_before
    zone_names = set(collect_sorted(lake.read_curated(), "pulocationid", "pickup_zone"))
    assert zone_names == {
        (1, "Quay"),
        (2, "Market"),
        (3, None),
        (99, None),
        (None, None),
    }
    for name in list_data_files(lake.curated):
        pickup_times = pq.read_table(Path(lake.curated, name))[
            "pickup_datetime"
        ].to_pylist()
        assert pickup_times == sorted(pickup_times)


def test_compaction_uses_target_file_size_and_preserves_rows(spark, fragmented):
    rows_before = collect_sorted(fragmented.read_curated())
    february_files = list_data_files(f"{fragmented.curated}/{FEBRUARY.folder}")
    january_mb = monthly.get_month_file_stats(spark, fragmented.curated)[
        JANUARY
    ].size_mb
    for target_mb, file_counts in [(january_mb / 2.5, (6, 3)), (256, (3, 1))]:
        report = maintenance.compact(fragmented, target_mb)
        assert [(month.files_before, month.files_after) for month in report] == [
            file_counts,
            (1, 1),
        ]
        assert collect_sorted(fragmented.read_curated()) == rows_before
    assert list_data_files(f"{fragmented.curated}/{FEBRUARY.folder}") == february_files
    assert not list(Path(fragmented.curated, "_rewrites").iterdir())


@pytest.mark.parametrize(
    "moment", ["before the swap", "during the swap", "after the swap"]
)
def test_compaction_crash_does_not_lose_or_duplicate_rows(
    spark, fragmented, monkeypatch, moment
):
    rows_before = collect_sorted(fragmented.read_curated())
    original_overwrite = monthly.overwrite_months

    def simulate_crash(df, root):
        if moment == "during the swap":
            shutil.rmtree(Path(root, JANUARY.folder))
        if moment == "after the swap":
            original_overwrite(df, root)
        raise SimulatedCrash

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(monthly, "overwrite_months", simulate_crash)
        maintenance.compact(fragmented)
    assert collect_sorted(fragmented.read_curated()) == rows_before

    assert [month.files_after for month in maintenance.compact(fragmented)] == [1, 1]
    assert (
        collect_sorted(
            spark.read.parquet(fragmented.curated), *schemas.CURATED_TRIPS.names
        )
        == rows_before
    )


def test_stale_recovery_copy_does_not_overwrite_newer_load(fragmented, monkeypatch):
    def simulate_crash(*_):
        raise SimulatedCrash

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(monthly, "overwrite_months", simulate_crash)
        maintenance.compact(fragmented)
    write_raw_month(fragmented, JANUARY, distinct_trips(2))
    curation.backfill(fragmented)
    fragmented.recover()
    assert fragmented.read_curated([JANUARY]).count() == 2


def test_quarantine_rerun_overwrites_both_outputs(spark, tmp_path):
    output_dir = str(tmp_path)
    dirty_df = raw(spark, [trip(), trip(), trip(), trip(FEBRUARY, pulocationid=None)])
    rejected = collect_sorted(
        maintenance.quarantine(dirty_df, output_dir), "month", "reason"
    )
    assert rejected == [(1, "DUPLICATE"), (1, "DUPLICATE"), (2, "MISSING_KEY")]
    assert collect_sorted(
        spark.read.parquet(f"{output_dir}/kept"), "month", "copies"
    ) == [(1, 3)]

    maintenance.quarantine(
        raw(spark, [trip(trip_miles=0.0), trip(FEBRUARY)]), output_dir
    )
    assert collect_sorted(
        spark.read.parquet(f"{output_dir}/rejected"), "month", "reason"
    ) == [(1, "BAD_MILES")]
    assert collect_sorted(
        spark.read.parquet(f"{output_dir}/kept"), "month", "copies"
    ) == [(2, 1)]


def test_compaction_does_not_trigger_another_mart_merge(fragmented):
    assert marts.update_marts(fragmented) == [JANUARY, FEBRUARY]
    maintenance.compact(fragmented)
    assert marts.update_marts(fragmented) == []
