"""Tests for landing, curation and refresh, including failure recovery and reruns."""

import re
from datetime import datetime
from operator import attrgetter
from pathlib import Path
from threading import Barrier

import pandas as pd
import pyarrow.parquet as pq
import pytest

from ridelake import Lake, Period, schemas, storage
from ridelake.errors import MissingDataError, RidelakeError
from ridelake.operators import inventory
from ridelake.operators.cleaning import curate_trips
from ridelake.plans import audit, curation, landing, marts, refresh
from ridelake.sources.listing import list_objects, list_source_files
from ridelake.sources.trips import scan_trips
from tests.builders import (
    APRIL,
    FEBRUARY,
    JANUARY,
    MARCH,
    NAN,
    list_data_files,
    distinct_trips,
    write_raw_month,
    raw,
    collect_sorted,
    create_df,
    trip,
    write_parquet,
)

# Arbitrary bytes that simulate a corrupt Parquet file.
CORRUPT_BYTES = b"this download broke off"


@pytest.fixture
def source(tmp_path) -> Path:
    """Create a source directory with two valid monthly files and one corrupt file."""
    source_dir = tmp_path / "publisher"
    write_parquet(source_dir / JANUARY.filename, [trip(), trip(), trip(trip_miles=0.0)])
    write_parquet(source_dir / FEBRUARY.filename, distinct_trips(4, FEBRUARY))
    (source_dir / MARCH.filename).write_bytes(CORRUPT_BYTES)
    return source_dir


def get_month_statuses(months):
    return [(month.month, month.status) for month in months]


def test_landing_preserves_source_schema_and_values(lake, tmp_path):
    schema = schemas.struct(
        PULocationID=schemas.INT, tips=schemas.DOUBLE, at=schemas.TIMESTAMP_NTZ
    )
    row = {"PULocationID": 5, "tips": NAN, "at": datetime(2024, 3, 10, 2, 30)}
    write_parquet(tmp_path / JANUARY.filename, [row, row], schema)
    landing.land_periods(lake, str(tmp_path), {JANUARY: None})
    landed_pdf = pq.read_table(
        f"{lake.raw}/year=2024/month=01", partitioning=None
    ).to_pandas()
    assert landed_pdf.equals(pq.read_table(tmp_path / JANUARY.filename).to_pandas())


def test_landing_logs_every_attempt_and_retries_only_failed_months(lake, source):
    write_parquet(source / APRIL.filename, [])
    sizes = dict.fromkeys(JANUARY.through(Period(2024, 5)), 1.5)
    first_run = landing.land_periods(lake, str(source), sizes, files_at_once=3)
    assert [(a.status, a.rows_landed) for a in first_run] == [
        ("SUCCESS", 3),
        ("SUCCESS", 4),
    ] + [("ERROR", 0)] * 3

    january_files = list_data_files(f"{lake.raw}/{JANUARY.folder}")
    write_parquet(source / MARCH.filename, [trip(MARCH)])
    second_run = landing.land_periods(lake, str(source), sizes)
    assert get_month_statuses(second_run) == [
        (3, "SUCCESS"),
        (4, "ERROR"),
        (5, "ERROR"),
    ]
    assert list_data_files(f"{lake.raw}/{JANUARY.folder}") == january_files
    assert collect_sorted(lake.read_log(), "month", "status") == sorted(
        get_month_statuses(first_run + second_run)
    )


def test_landing_skips_month_written_by_another_loader(lake, source):
    write_raw_month(lake, JANUARY, [trip()])
    assert landing.land_periods(lake, str(source), {JANUARY: None}) == []


def test_backfill_continues_after_failures_and_skips_completed_months(lake):
    write_raw_month(lake, JANUARY, [trip(), trip(), trip(tips=1.0)])
    write_raw_month(lake, FEBRUARY, [])
    Path(f"{lake.raw}/{FEBRUARY.folder}/{FEBRUARY.filename}").write_bytes(CORRUPT_BYTES)
    write_raw_month(lake, MARCH, [trip(base_passenger_fare=None)])

    first_run = curation.backfill(lake, JANUARY.through(APRIL))
    assert get_month_statuses(first_run) == [
        (1, "CURATED"),
        (2, "ERROR"),
        (3, "CURATED"),
        (4, "ERROR"),
    ]
    assert [(month.rows_read, month.rows_kept) for month in first_run] == [
        (3, 2),
        (0, 0),
        (1, 0),
        (0, 0),
    ]

    files_before = list_data_files(lake.curated)
    second_run = curation.backfill(lake, JANUARY.through(APRIL))
    assert get_month_statuses(second_run) == [
        (1, "SKIPPED"),
        (2, "ERROR"),
        (3, "SKIPPED"),
        (4, "ERROR"),
    ]
    assert list_data_files(lake.curated) == files_before
    with pytest.raises(RidelakeError, match="2 months failed, first 2024-02"):
        curation.require_curated(second_run)


def test_backfill_does_not_treat_leftover_files_as_completed_months(lake):
    write_raw_month(lake, JANUARY, distinct_trips(3))
    write_raw_month(lake, FEBRUARY, [trip(trip_miles=0.0)])
    write_raw_month(lake, MARCH, [trip(MARCH)])
    for period in (JANUARY, FEBRUARY):
        write_parquet(
            f"{lake.curated}/{period.folder}/chunk_00.parquet", distinct_trips(1)
        )
    months = curation.backfill(lake)
    assert [(month.had_leftovers, month.rows_kept) for month in months] == [
        (True, 3),
        (True, 0),
        (False, 1),
    ]
    assert lake.read_curated().count() == 4


def test_partially_landed_month_is_not_curated(lake):
    write_raw_month(lake, JANUARY, [trip()])
    Path(f"{lake.raw}/{JANUARY.folder}/_temporary").mkdir()
    assert [month.error for month in curation.backfill(lake)] == ["not wholly landed"]


def test_curation_requires_zone_lookup(spark, tmp_path):
    with pytest.raises(MissingDataError, match="no zone list"):
        curation.backfill(Lake(spark, str(tmp_path)))


def test_legacy_month_with_invalid_timestamp_leaves_no_partial_output(spark, lake):
    periods = {
        "2024-01-05 10:00:00": JANUARY,
        "2024-02-05 10:00:00": FEBRUARY,
        "unknown": FEBRUARY,
    }
    legacy_df = create_df(
        spark,
        "trips_legacy",
        [trip(periods[text], pickup_datetime=text) for text in periods],
    )
    assert get_month_statuses(curation.backfill_legacy(lake, legacy_df)) == [
        (1, "CURATED"),
        (2, "ERROR"),
    ]
    curated_rows = collect_sorted(lake.read_curated(), "pickup_datetime", "pickup_zone")
    assert curated_rows == [(datetime(2024, 1, 5, 10), "Harbour")]
    assert not Path(f"{lake.curated}/{FEBRUARY.folder}").exists()


def test_refresh_deduplicates_requests_and_is_idempotent(spark, lake, source):
    user_inputs = [
        ("1", "s"),
        ("01", " S"),
        ("2", "n"),
        ("3", "s"),
        ("4", "s"),
        ("13", "s"),
        ("7", "s"),
    ]
    base = {"request_id": 0, "year_text": "2024", "requested_at": datetime(2024, 6, 1)}
    requests_df = create_df(
        spark,
        "period_requests",
        [base | {"month_text": m, "confirm_text": c} for m, c in user_inputs],
    )

    run = refresh.refresh_requests(lake, str(source), requests_df)
    get_summary = attrgetter(
        "month", "requests", "outcome", "failed_stage", "raw_rows", "curated_rows"
    )
    assert list(map(get_summary, run.months)) == [
        (1, 2, "DONE", None, 3, 1),
        (3, 1, "ERROR", "landing", 0, 0),
        (4, 1, "NOT_PUBLISHED", None, 0, 0),
    ]
    assert not run.succeeded
    assert [(row.layer, row.month) for row in run.files] == [
        ("curated", 1),
        ("log", None),
        ("raw", 1),
    ]

    table_paths = (lake.raw, lake.curated, lake.marts)
    files_before = [list_data_files(path) for path in table_paths]
    assert (
        refresh.refresh_requests(lake, str(source), requests_df).months[0]
        == run.months[0]
    )
    assert [list_data_files(path) for path in table_paths] == files_before


def test_refresh_does_not_read_or_rewrite_older_partitions(lake, source):
    assert refresh.refresh_month(lake, str(source), *JANUARY).succeeded
    # Zero out January's curated file, preserving its size, so that any attempt to read it fails.
    (filename,) = list_data_files(lake.curated)
    january_file = Path(lake.curated) / filename
    zero_bytes = bytes(january_file.stat().st_size)
    january_file.write_bytes(zero_bytes)

    assert refresh.refresh_month(lake, str(source), *FEBRUARY).succeeded
    assert january_file.read_bytes() == zero_bytes
    assert collect_sorted(lake.read_mart("platform_by_year"), "total_trips") == [(5,)]
    assert collect_sorted(lake.read_mart("top_zones_by_month"), "month", "trips") == [
        (1, 1),
        (2, 4),
    ]


def test_refresh_reports_mart_failure_and_recovers_on_retry(lake, source, monkeypatch):
    def fail_write(*_):
        raise RidelakeError("storage is full")

    with monkeypatch.context() as patch:
        patch.setattr(marts, "write_mart", fail_write)
        (month,) = refresh.refresh_month(lake, str(source), *JANUARY).months
    assert (month.outcome, month.failed_stage, month.error) == (
        "ERROR",
        "marts",
        "storage is full",
    )
    assert refresh.refresh_month(lake, str(source), *JANUARY).succeeded
    assert collect_sorted(lake.read_mart("platform_by_year"), "total_trips") == [(1,)]


def test_parse_period_validates_user_input(spark):
    assert refresh.parse_period(spark, " 2024", "02") == FEBRUARY
    with pytest.raises(RidelakeError, match="MONTH_OUT_OF_RANGE"):
        refresh.parse_period(spark, "2024", "13")


def test_out_of_order_and_repeated_merges_match_full_build(
    spark, zones, lake, tmp_path
):
    rows_by_period = {
        JANUARY: [trip()],
        FEBRUARY: distinct_trips(3, FEBRUARY, base_passenger_fare=30.0),
    }
    incremental_lake = Lake(spark, str(tmp_path / "merged"))
    for period in (FEBRUARY, JANUARY, FEBRUARY):
        marts.merge_into_marts(
            incremental_lake,
            curate_trips(raw(spark, rows_by_period[period]), zones),
            [period],
        )
        write_raw_month(lake, period, rows_by_period[period])
    curation.backfill(lake)
    full_build = marts.build_marts(lake)
    assert (full_build.trips, full_build.schema.names) == (
        4,
        schemas.CURATED_TRIPS.names,
    )
    assert collect_sorted(incremental_lake.read_mart("demand_by_hour")) == [
        ("Uber", 8, 4, 25.0)
    ]
    for name, mart_df in full_build.marts.items():
        assert collect_sorted(incremental_lake.read_mart(name)) == collect_sorted(
            mart_df
        )


def test_single_month_build_overwrites_month_marts_but_not_dashboard_marts(lake):
    with pytest.raises(MissingDataError):
        marts.build_marts(lake)
    write_raw_month(lake, JANUARY, [trip()])
    write_raw_month(lake, FEBRUARY, distinct_trips(2, FEBRUARY))
    curation.backfill(lake)
    assert [
        marts.build_marts(lake, *period).trips for period in (JANUARY, FEBRUARY)
    ] == [1, 2]
    assert len(list_data_files(lake.month_marts)) == 4 and not list_data_files(
        lake.marts
    )


def test_builds_marts_from_chunks_written_by_pandas(spark, zones, lake):
    chunk_pdf = (
        curate_trips(raw(spark, distinct_trips(3)), zones).toPandas().iloc[[0, 2]]
    )
    chunk_pdf = chunk_pdf.astype({"year": "int64", "month": "int64"}).rename(
        columns={"pulocationid": "PULocationID"}
    )
    partition_dir = Path(f"{lake.curated}/{JANUARY.folder}")
    partition_dir.mkdir(parents=True)
    chunk_pdf.to_parquet(partition_dir / "chunk_00.parquet", index=True)
    assert marts.build_marts(lake).trips == 2


def test_backfill_curates_months_concurrently(lake, monkeypatch):
    barrier = Barrier(3, timeout=60)
    original_write = curation.write_curated

    def write_after_barrier(*args):
        barrier.wait()
        original_write(*args)

    for period in JANUARY.through(MARCH):
        write_raw_month(lake, period, [trip(period)])
    monkeypatch.setattr(curation, "write_curated", write_after_barrier)
    assert [month.rows_kept for month in curation.backfill(lake)] == [1, 1, 1]


@pytest.mark.parametrize("folder", ["publisher", f"the lake/raw/{MARCH.folder}"])
def test_refresh_loads_parquet_written_by_pandas(spark, lake, tmp_path, folder):
    pdf = pd.DataFrame(
        [trip(MARCH), trip(MARCH, pulocationid=None), trip(MARCH)],
        columns=schemas.IDENTITY_COLUMNS,
    )
    pdf["pickup_datetime"] = pd.to_datetime(
        ["2024-03-10 02:30:00.123456789", None, "1969-12-31 23:59:59.9999995"]
    )
    pdf = pdf.assign(tips=0, shared_request_flag=None).rename(
        columns={"pulocationid": "PULocationID"}
    )
    write_parquet(tmp_path / "publisher" / JANUARY.filename, [trip()])
    write_parquet(tmp_path / "publisher" / MARCH.filename, [])
    (tmp_path / folder).mkdir(parents=True, exist_ok=True)
    pdf.to_parquet(tmp_path / folder / MARCH.filename)

    assert refresh.refresh_periods(
        lake, str(tmp_path / "publisher"), [JANUARY, MARCH]
    ).succeeded
    assert collect_sorted(
        lake.read_curated([MARCH]),
        "pickup_datetime",
        "pickup_zone",
        "tips",
        "shared_request_flag",
    ) == [
        (datetime(1969, 12, 31, 23, 59, 59, 999999), "Harbour", 0.0, None),
        (datetime(2024, 3, 10, 2, 30, 0, 123456), "Harbour", 0.0, None),
    ]
    assert [row[2] for row in collect_sorted(scan_trips(spark, lake.raw))] == [
        None,
        1,
        1,
        1,
    ]
    assert spark.conf.get("spark.sql.legacy.parquet.nanosAsLong") == "false"


def test_backfill_fails_month_with_fractional_location_id(lake):
    schema = schemas.struct(schemas.TRIP_IDENTITY, dolocationid=schemas.DOUBLE)
    write_parquet(
        f"{lake.raw}/{JANUARY.folder}/a.parquet", [trip(dolocationid=2.5)], schema
    )
    assert (
        "dolocationid holds a number that is not whole"
        in curation.backfill(lake)[0].error
    )


def test_file_with_missing_column_fails_until_corrected(lake, source):
    incomplete_schema = schemas.struct(
        **{f.name: f.dataType for f in schemas.TRIP_IDENTITY if f.name != "trip_miles"}
    )
    write_parquet(source / JANUARY.filename, [trip()], incomplete_schema)
    january, february = refresh.refresh_periods(
        lake, str(source), [JANUARY, FEBRUARY]
    ).months
    assert (january.outcome, january.missing_column, february.outcome) == (
        "ERROR",
        "trip_miles",
        "DONE",
    )
    assert (
        JANUARY not in lake.ledger(curation.STAGE).finished
        and lake.read_curated([JANUARY]).isEmpty()
    )

    write_parquet(source / JANUARY.filename, distinct_trips(2))
    months = refresh.refresh_periods(lake, str(source), [JANUARY, FEBRUARY]).months
    assert [(month.curated_rows, month.skipped) for month in months] == [
        (2, False),
        (4, True),
    ]
    assert collect_sorted(lake.read_mart("platform_by_year"), "total_trips") == [(6,)]


def test_completed_month_is_reloaded_only_with_redo(lake, source):
    refresh.refresh_month(lake, str(source), *FEBRUARY)
    write_parquet(source / FEBRUARY.filename, [trip(FEBRUARY)])
    for redo, expected_trips in [(False, 4), (True, 1)]:
        assert refresh.refresh_month(lake, str(source), *FEBRUARY, redo=redo).succeeded
        assert collect_sorted(lake.read_mart("platform_by_year"), "total_trips") == [
            (expected_trips,)
        ]


def test_refresh_counts_rows_without_extra_scans(lake, source, work_of):
    write_parquet(source / JANUARY.filename, distinct_trips(2000))
    months = []
    rows_read, _ = work_of(
        lambda: months.extend(refresh.refresh_month(lake, str(source), *JANUARY).months)
    )
    assert [(month.raw_rows, month.curated_rows) for month in months] == [(2000, 2000)]
    # Landing, curation and aggregation each scan the data once.
    assert rows_read < 3 * 2000 + 100


def test_refresh_row_counts_handle_invalid_rows_and_previously_landed_months(
    lake, source
):
    may = Period(2024, 5)
    write_parquet(
        source / MARCH.filename,
        [dict.fromkeys(schemas.IDENTITY_COLUMNS), trip(MARCH)] * 2,
    )
    write_parquet(source / APRIL.filename, [])
    write_parquet(source / may.filename, [trip(may, trip_miles=None)])
    landing.land_periods(lake, str(source), dict.fromkeys([JANUARY, FEBRUARY]))
    for filename in list_data_files(Path(lake.raw, FEBRUARY.folder)):
        Path(lake.raw, FEBRUARY.folder, filename).unlink()

    months = refresh.refresh_periods(lake, str(source), JANUARY.through(may)).months
    assert [(month.raw_rows, month.curated_rows, month.error) for month in months] == [
        (3, 1, None),
        (0, 0, "no raw rows"),
        (4, 1, None),
        (0, 0, "the file holds no rows"),
        (1, 0, None),
    ]


def test_refresh_does_not_list_files_in_older_partitions(lake, source, monkeypatch):
    def spy_on(owner, name):
        def wrapper(*args, **kwargs):
            recorded_args.append(repr(args))
            return original(*args, **kwargs)

        original = getattr(owner, name)
        monkeypatch.setattr(owner, name, wrapper)

    recorded_args = []
    refresh.refresh_month(lake, str(source), *JANUARY)
    for target in [
        (type(lake.spark.read), "load"),
        (type(lake.spark.read), "parquet"),
        (storage, "any_parquet_file"),
    ]:
        spy_on(*target)
    refresh.refresh_month(lake, str(source), *FEBRUARY)
    assert set(re.findall("/processed[^']*", " ".join(recorded_args))) == {
        f"/processed/{FEBRUARY.folder}"
    }


def test_audits_pass_after_refresh_and_detect_deleted_files(spark, lake, source):
    (source / MARCH.filename).unlink()
    refresh.refresh_periods(lake, str(source), [JANUARY, FEBRUARY])
    objects_df = list_objects(spark, lake.root)
    layout = inventory.Layout.PARTS
    assert all(
        month.raw_present and month.log_mb
        for month in inventory.lake_inventory(objects_df, layout).collect()
    )
    assert (
        collect_sorted(
            inventory.reconcile_log_with_lake(lake.read_log(), objects_df, layout),
            "finding",
        )
        == [("OK",)] * 2
    )
    assert inventory.pending_periods(
        list_source_files(spark, str(source)), objects_df, layout
    ).isEmpty()
    assert (
        collect_sorted(inventory.chunk_gap_audit(objects_df, layout), "suspect")
        == [(False,)] * 2
    )

    files_before = list_data_files(lake.root)
    report = audit.audit_lake(lake, [MARCH])
    assert collect_sorted(report.months.drop("year", "raw_bytes")) == [
        (1, 3, 1, True, "OK"),
        (2, 4, 4, True, "OK"),
        (3, 0, 0, False, "PENDING"),
    ]
    assert report.log_bytes > 0 and list_data_files(lake.root) == files_before

    for dir_to_clear, findings in [
        (f"processed/{JANUARY.folder}", ["INCOMPLETE", "OK"]),
        (f"raw/{FEBRUARY.folder}", ["INCOMPLETE", "LOST"]),
        ("metadata/load_log", ["UNLOGGED", "LOST"]),
    ]:
        for filename in list_data_files(Path(lake.root, dir_to_clear)):
            Path(lake.root, dir_to_clear, filename).unlink()
        assert collect_sorted(
            audit.audit_lake(lake).months, "month", "finding"
        ) == list(enumerate(findings, 1))
