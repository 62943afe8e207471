from ridelake import Lake, Period
from ridelake.operators.cleaning import curate_trips
from ridelake.operators.load_log import ingest_report
from ridelake.operators.marts import monthly_totals
from ridelake.plans.dashboard import build_dashboard_tables, publish_dashboard
from ridelake.plans.marts import write_marts
from ridelake.sources.ingest_log import append_ingest_log
from tests.builders import (
    FEBRUARY,
    MARCH,
    list_data_files,
    distinct_trips,
    log_entry,
    raw,
    collect_sorted,
    create_df,
    trip,
)


def test_period_tab_applies_filters_and_requires_only_marts(spark, zones, tmp_path):
    lake = Lake(spark, str(tmp_path))
    rows = [
        *distinct_trips(
            1200, Period(2023, 5), hvfhs_license_num="HV0005", pulocationid=2
        ),
        trip(Period(2023, 6)),
        trip(FEBRUARY),
        *distinct_trips(2, MARCH),
    ]
    write_marts(monthly_totals(curate_trips(raw(spark, rows), zones)), lake.marts)

    tables = publish_dashboard(lake)
    assert {file.partition("/")[0] for file in list_data_files(lake.dashboard)} == set(
        tables
    )
    assert collect_sorted(tables["period_top_zones"]) == [(*FEBRUARY, "Harbour", 1, 1)]
    tiles = {
        (tab, tile): text
        for tab, tile, text in collect_sorted(tables["tiles"], "tab", "tile", "text")
    }
    assert (tiles["overview", "revenue"], tiles["period", "trips"]) == ("$12,040", "3")
    assert {tab for tab, _ in tiles} == {"overview", "period"}

    tables = publish_dashboard(lake, 2023, 6, ["Lyft"])
    assert collect_sorted(tables["period_report"]) == [
        ("Lyft", 2023, "1,200", "$12,000", "$10.00", "2.00 mi", 0)
    ]
    assert collect_sorted(tables["period_top_zones"], "month", "pickup_zone") == [
        (6, "Harbour")
    ]
    assert collect_sorted(tables["period_boroughs"], "pickup_borough", "trips") == [
        ("North", 1),
        ("South", 1200),
    ]
    assert collect_sorted(tables["period_hours"], "platform") == [("Lyft",)]


def test_dashboard_is_empty_when_lake_has_log_but_no_trips(spark, tmp_path):
    lake = Lake(spark, str(tmp_path))
    append_ingest_log(
        create_df(spark, "ingest_log", [log_entry("ERROR", None)]), lake.log
    )
    assert all(df.isEmpty() for df in build_dashboard_tables(lake).values())


def test_ingest_report_sorts_newest_first_with_invalid_timestamps_last(spark):
    timestamps = [
        "2024-01-01T00:00:00",
        "pending",
        "2024-01-02T00:00:00.000",
        "2024-01-02T00:00:00",
    ]
    report_df = ingest_report(
        create_df(spark, "ingest_log", [log_entry("SUCCESS", ts) for ts in timestamps])
    )
    assert [
        (row.fecha and row.fecha.day, row.recency_rank) for row in report_df.collect()
    ] == [
        (2, 1),
        (2, 1),
        (1, 3),
        (None, 4),
    ]
