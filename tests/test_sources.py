import json
import os
from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

import pandas as pd
import pyarrow.parquet as pq
import pytest

from ridelake import Lake, schemas, scratch, storage
from ridelake.errors import InvalidZoneListError, MissingDataError, RidelakeError
from ridelake.operators.cleaning import curate_trips
from ridelake.operators.marts import derive_mart, monthly_totals
from ridelake.sources import monthly
from ridelake.sources.ingest_log import (
    append_ingest_log,
    parse_log_files,
    scan_ingest_log,
)
from ridelake.sources.ledger import LedgerEntry
from ridelake.sources.listing import list_objects, list_source_files
from ridelake.sources.marts import scan_mart, write_mart
from ridelake.sources.trips import scan_merged, scan_period, scan_trips, write_curated
from ridelake.sources.zones import parse_zone_lines, scan_lines, scan_zones
from tests.builders import (
    FEBRUARY,
    JANUARY,
    MARCH,
    list_data_files,
    distinct_trips,
    log_entry,
    number_lines,
    raw,
    collect_sorted,
    create_df,
    trip,
    write_parquet,
    zone,
)


def test_scan_trips_handles_mixed_integer_widths_and_column_case(spark, tmp_path):
    int_id_schema = schemas.struct(PULocationID=schemas.INT, extra=schemas.STRING)
    write_parquet(
        tmp_path / JANUARY.folder / "a.parquet",
        [{"PULocationID": 7, "extra": "x"}],
        int_id_schema,
    )
    write_parquet(tmp_path / FEBRUARY.folder / "b.parquet", [trip(pulocationid=2**40)])
    columns = ["month", "pulocationid", "trip_miles"]
    assert collect_sorted(scan_trips(spark, str(tmp_path), columns)) == [
        (1, 7, None),
        (2, 2**40, 2.0),
    ]
    assert len(scan_trips(spark, str(tmp_path), periods=[FEBRUARY]).inputFiles()) == 1


def test_scan_merged_infers_schema_from_parquet_footers(spark, tmp_path):
    write_parquet(
        tmp_path / "old/a.parquet", [trip()], schemas.struct(trip_time=schemas.INT)
    )
    write_parquet(
        tmp_path / "old/b.parquet", [trip()], schemas.struct(tolls=schemas.DOUBLE)
    )
    write_parquet(
        tmp_path / "new.parquet",
        [trip(trip_time=2**40)],
        schemas.struct(trip_time=schemas.BIGINT),
    )
    merged_df = scan_merged(spark, str(tmp_path / "old"), str(tmp_path / "new.parquet"))
    assert collect_sorted(merged_df, "trip_time", "tolls") == [
        (None, 0.0),
        (600, None),
        (2**40, None),
    ]


def test_write_curated_overwrites_or_clears_only_target_partitions(
    spark, zones, tmp_path
):
    root = str(tmp_path)

    def write(rows, periods):
        write_curated(curate_trips(raw(spark, rows), zones), root, periods)

    write([trip(JANUARY), trip(FEBRUARY), trip(MARCH)], [JANUARY, FEBRUARY, MARCH])
    (january_file,) = list_data_files(tmp_path / JANUARY.folder)
    write(distinct_trips(2, FEBRUARY), [FEBRUARY, MARCH])

    assert collect_sorted(scan_period(spark, root), "month") == [(1,), (2,), (2,)]
    assert list_data_files(tmp_path / JANUARY.folder) == {january_file}
    footer = pq.read_metadata(tmp_path / JANUARY.folder / january_file)
    assert footer.row_group(0).column(0).compression == "SNAPPY"


def test_scan_period_filters_only_with_year_and_month_and_raises_on_missing_data(
    spark, zones, tmp_path
):
    root = str(tmp_path)
    with pytest.raises(MissingDataError, match="no curated table"):
        scan_period(spark, root)
    write_curated(
        curate_trips(raw(spark, [trip(), trip(FEBRUARY)]), zones),
        root,
        [JANUARY, FEBRUARY],
    )
    assert scan_period(spark, root, year=2024).count() == 2
    assert len(scan_period(spark, root, *FEBRUARY).inputFiles()) == 1
    with pytest.raises(MissingDataError, match="2024-03"):
        scan_period(spark, root, *MARCH)


def test_table_with_unpadded_month_partitions_is_read_only(spark, tmp_path):
    write_parquet(tmp_path / "year=2024/month=1/a.parquet", [trip()])
    stored_df = monthly.scan_months(spark, str(tmp_path), schemas.TRIPS)
    assert stored_df.count() == 1
    with pytest.raises(RidelakeError, match="two digits"):
        monthly.rewrite_months(stored_df, str(tmp_path))


def test_append_does_not_commit_temporary_files_from_killed_job(spark, tmp_path):
    orphaned_file = (
        tmp_path
        / "_temporary/0/task_202401010000_0001_m_000000"
        / JANUARY.folder
        / "part.parquet"
    )
    write_parquet(orphaned_file, [trip()])
    monthly.append_months(
        raw(spark, [trip()]).select(*schemas.TRIP_COLUMNS), str(tmp_path)
    )
    assert monthly.scan_months(spark, str(tmp_path), schemas.TRIPS).count() == 1


def test_write_mart_is_idempotent_and_produces_one_sorted_file(spark, zones, tmp_path):
    rows = [
        trip(),
        *distinct_trips(3, pulocationid=2),
        *distinct_trips(2, pulocationid=99),
    ]
    mart_df = derive_mart(
        monthly_totals(curate_trips(raw(spark, rows), zones)), "borough_stats"
    )
    for _ in range(2):
        write_mart(mart_df, str(tmp_path), "borough_stats")
    (file,) = list_data_files(tmp_path)
    assert pq.read_table(tmp_path / file)["trips"].to_pylist() == [3, 2, 1]


def test_scan_mart_resolves_columns_by_name_and_returns_empty_if_missing(
    spark, tmp_path
):
    mart_dir = tmp_path / "demand_by_hour"
    mart_dir.mkdir()
    pd.DataFrame({"trips": [5], "platform": ["Lyft"]}).to_parquet(
        mart_dir / "a.parquet"
    )
    pd.DataFrame({"platform": ["Uber"], "avg_fare": [2.5], "trips": [7]}).to_parquet(
        mart_dir / "b.parquet"
    )
    (mart_dir / "notes.txt").write_text("not a table")
    mart_df = scan_mart(spark, str(tmp_path), "demand_by_hour")
    assert collect_sorted(mart_df) == [("Lyft", None, 5, None), ("Uber", None, 7, 2.5)]
    missing_mart_df = scan_mart(spark, str(tmp_path), "borough_stats")
    assert (
        missing_mart_df.schema == schemas.MARTS["borough_stats"]
        and missing_mart_df.isEmpty()
    )


def test_zone_names_round_trip_through_csv(spark, lake):
    names = [
        " padded ",
        'a "b", c',
        "back\\slash\\",
        '""',
        "two\nlines",
        "a\r\nb",
        "霧灯",
        "#1",
        "null",
        "\t",
    ]
    lake.store_zones(
        create_df(spark, "zones", [zone(n, "NA", name) for n, name in enumerate(names)])
    )
    assert collect_sorted(lake.read_zones()) == [
        (n, None, name, "Core") for n, name in enumerate(names)
    ]


def test_zone_columns_are_resolved_by_header_name(spark, tmp_path):
    file = tmp_path / "zones.csv"
    file.write_bytes(
        b'Zone,note,service_zone,"LocationID",Borough\r\nHarbour,x,N/A,1,North\r\n'
    )
    expected = [(1, "North", "Harbour", None)]
    assert collect_sorted(scan_zones(spark, str(file))) == expected
    assert (
        collect_sorted(
            parse_zone_lines(scan_lines(spark, str(file))), *schemas.ZONES.names
        )
        == expected
    )

    file.write_text("LocationID,Zone\n1,Harbour\n")
    with pytest.raises(InvalidZoneListError, match="lacks borough$"):
        scan_zones(spark, str(file))


def test_zone_parser_tolerates_byte_order_mark_and_oversized_line(spark):
    lines = number_lines(
        '\ufeff"LocationID",Borough,Zone,service_zone', "1" + ",x" * 30_000, '2,a "b" c'
    )
    parsed_df = parse_zone_lines(create_df(spark, "zone_csv_lines", lines[::-1]))
    assert collect_sorted(parsed_df, "borough", "verdict") == [
        (None, "BAD_LINE"),
        ('a "b" c', "OK"),
    ]


def test_invalid_or_uncommitted_zone_list_keeps_previous_version_active(spark, lake):
    before = collect_sorted(lake.read_zones())
    with pytest.raises(InvalidZoneListError, match="location id 5"):
        lake.store_zones(
            create_df(
                spark, "zones", [zone(5, "North", "One"), zone(5, "North", "Other")]
            )
        )
    uncommitted_dir = Path(lake.zones) / "edition-000002"
    uncommitted_dir.mkdir()
    (uncommitted_dir / "part.csv").write_text("locationid,borough,zone,service_zone\n")
    assert collect_sorted(lake.read_zones()) == before


def test_read_log_unions_appended_entries_with_external_json_log(spark, tmp_path):
    lake = Lake(spark, str(tmp_path))
    assert (
        lake.read_log().dtypes == create_df(spark, "ingest_log", []).dtypes
        and lake.read_log().isEmpty()
    )
    entries = [
        log_entry("SUCCESS", "2024-02-01T00:00:00"),
        log_entry(None, None, filename="line\nbreak"),
    ]
    for entry in entries:
        append_ingest_log(create_df(spark, "ingest_log", [entry]), lake.log)
    (tmp_path / "metadata/ingesta_log.json").write_text(
        json.dumps(entries[:1], indent=2)
    )
    assert collect_sorted(lake.read_log()) == collect_sorted(
        create_df(spark, "ingest_log", entries + entries[:1])
    )


def test_scan_ingest_log_skips_corrupt_files(spark, tmp_path):
    document = json.dumps([log_entry("ERROR", None)] * 2)
    (tmp_path / "whole.json").write_text(document)
    # Intentionally truncated JSON.
    (tmp_path / "broken.json").write_text(document[:-20])
    assert (
        collect_sorted(scan_ingest_log(spark, str(tmp_path)), "status")
        == [("ERROR",)] * 2
    )


def test_ledger_keeps_latest_entry_per_month(lake):
    lake.ledger("stage").record(
        [LedgerEntry(*JANUARY, 5, 4), LedgerEntry(*FEBRUARY, 1, 0)]
    )
    lake.ledger("stage").record([LedgerEntry(*JANUARY, 9, 8, revision=2)])
    expected = {
        JANUARY: LedgerEntry(*JANUARY, 9, 8, 2),
        FEBRUARY: LedgerEntry(*FEBRUARY, 1, 0),
    }
    assert lake.ledger("stage").finished == expected
    assert lake.ledger("other").finished == {}


def test_listings_return_keys_relative_to_root(spark, tmp_path):
    root = tmp_path / "año 1"
    (root / FEBRUARY.filename).mkdir(parents=True)
    sizes = {
        JANUARY.filename: 3,
        f"{FEBRUARY.filename}/part 0": 4,
        f"{FEBRUARY.filename}/part 1": 5,
    }
    for key, size in sizes.items():
        (root / key).write_bytes(b"x" * size)
        os.utime(root / key, (0, 1_720_000_000))
    modified_at = datetime(2024, 7, 3, 9, 46, 40)
    assert collect_sorted(list_objects(spark, str(root))) == [
        (*item, modified_at) for item in sizes.items()
    ]
    expected = [(JANUARY.filename, 200, 3), (FEBRUARY.filename, 200, 9)]
    assert collect_sorted(list_source_files(spark, str(root))) == expected


def test_intermediate_tables_are_written_to_session_scratch_root(spark):
    (file,) = scratch.materialize(spark.range(3).coalesce(1)).inputFiles()
    assert scratch.get_scratch_root(spark).removeprefix("file:") in file


def test_cluster_session_does_not_fall_back_to_local_scratch_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RidelakeError, match="spark.checkpoint.dir"):
        scratch.get_scratch_root(SimpleNamespace(sparkContext=context, conf={}))


def test_service_zone_column_is_optional(spark, tmp_path):
    file = tmp_path / "zones.csv"
    file.write_text("LocationID,Borough,Zone\n1,North,Harbour\n")
    expected = [(1, "North", "Harbour", None)]
    assert collect_sorted(scan_zones(spark, str(file))) == expected
    assert (
        collect_sorted(
            parse_zone_lines(scan_lines(spark, str(file))), *schemas.ZONES.names
        )
        == expected
    )


def test_only_leading_quote_starts_quoted_csv_field(spark):
    bad_row = (None, None, None, None, "BAD_LINE")
    # Intentionally malformed CSV lines.
    cases = {
        '1,a"b,c"d,e,f': bad_row,
        '2,a"b,c"d,e"': (2, 'a"b', 'c"d', 'e"', "OK"),
        '"3"0,"a,""b"""c""d,"N/"A, "x"': (30, 'a,"b"c""d', None, ' "x"', "OK"),
        '4,"open"",b': bad_row,
        "5,a,b,c,": bad_row,
        '6,"",' + '"' + 'x""' * 50_000 + '"': (6, None, 'x"' * 50_000, None, "OK"),
    }
    lines_df = create_df(
        spark,
        "zone_csv_lines",
        number_lines("LocationID,Borough,Zone,service_zone", *cases),
    )
    assert [
        row[1:] for row in collect_sorted(parse_zone_lines(lines_df).drop("line_text"))
    ] == list(cases.values())


def test_log_parser_keeps_entries_with_duplicate_keys_and_skips_invalid_input(spark):
    # Synthetic edge cases and intentionally malformed JSON.
    files = {
        "repeated.json": '[{"filename":"a","year":2024},{"filename":"b","x":{"k":1,"k":2}},{"filename":"c"}]',
        "repeated.jsonl": '{"filename":"d","filename":"e","year":{"k":1,"k":2}}\n"{}"\n{"year":1} {"year":2}',
        "kinds.json": r'["{}", 1, null, [{}], {"filename":7,"year":"8"}, {"filename":"\"\\","year":9.0}]',
        "junk.json": '[{"filename":"f"}],"end of text"] junk',
        "mark.json": '[{"filename":"g"}],"end"] junk',
        "object.json": '{"filename":"h"}',
        "text.json": '"[{}]"',
    }
    files_df = create_df(
        spark,
        "ingest_log_files",
        [{"log_path": path, "log_text": text} for path, text in files.items()],
    )
    assert collect_sorted(
        parse_log_files(files_df), "log_path", "filename", "year"
    ) == [
        ("kinds.json", None, None),
        ("kinds.json", '"\\', None),
        ("repeated.json", "a", 2024),
        ("repeated.json", "b", None),
        ("repeated.json", "c", None),
        ("repeated.jsonl", "e", None),
    ]


def test_ledger_raises_on_concurrent_write_conflict(lake):
    first_writer = lake.ledger("stage")
    second_writer = lake.ledger("stage")
    first_writer.record([LedgerEntry(*JANUARY)])
    with pytest.raises(RidelakeError, match="another job"):
        second_writer.record([LedgerEntry(*FEBRUARY)])
    assert list(lake.ledger("stage").finished) == [JANUARY]


def test_intermediate_tables_are_deleted_on_replace_or_exit_except_result(spark):
    def files_exist(*dfs):
        return [storage.exists(spark, df.inputFiles()[0]) for df in dfs]

    with scratch.IntermediateTables() as intermediates:
        helper_df = intermediates.store(spark.range(1))
        first_df = intermediates.store(spark.range(3))
        second_df = intermediates.store(first_df.where("id > 0"), replacing=first_df)
        assert files_exist(helper_df, first_df, second_df) == [True, False, True]
        result_df = intermediates.hand_over(second_df)
    assert files_exist(helper_df) == [False] and result_df.count() == 2
