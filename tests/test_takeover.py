from datetime import datetime

from ridelake import schemas
from ridelake.operators.takeover import audit_marts
from ridelake.plans.takeover import repair_lakes
from tests.builders import NAN, mart_row, collect_sorted, stored_trip, create_df


def test_audit_reports_first_matching_finding_per_invalid_row(spark):
    trips = [
        stored_trip(),
        stored_trip(chunk=1),
        stored_trip(total_fare=NAN, pickup_borough=None),
    ]
    north_stats = {"pickup_borough": "North", "year": 2024, "trips": 2, "revenue": 20.0}
    mart_rows = [
        mart_row(
            "borough_stats", "z-old", **north_stats, last_modified=datetime(2020, 1, 1)
        ),
        mart_row("borough_stats", "a", **north_stats | {"revenue": 20.0 + 1e-9}),
        *[mart_row("borough_stats", "b", **north_stats, hour=5, rank=9)] * 2,
        mart_row("borough_stats", "c", **north_stats | {"revenue": 20.001}),
        mart_row("borough_stats", "b", year=2024, trips=1, revenue=NAN),
        mart_row("borough_stats", "b", **north_stats, lake_id=2),
        mart_row(
            "demand_by_hour", "b", platform="Uber", hour=8, trips=3, avg_fare=10.0
        ),
        mart_row(
            "top_zones_by_month",
            "b",
            year=2024,
            month=1,
            pickup_zone="Harbour",
            trips=3,
        ),
        mart_row("unknown", "b"),
    ]
    findings_df = audit_marts(
        create_df(spark, "stored_curated", trips),
        create_df(spark, "stored_marts", mart_rows),
    )
    assert collect_sorted(
        findings_df,
        "lake_id",
        "mart",
        "object_key",
        "finding",
        "stored_trips",
        "expected_trips",
    ) == [
        (1, "borough_stats", "a", "DOUBLED", 2, 2),
        (1, "borough_stats", "b", "DOUBLED", 2, 2),
        (1, "borough_stats", "c", "STALE", 2, 2),
        (1, "borough_stats", "z-old", "DOUBLED", 2, 2),
        (1, "platform_by_year", None, "MISSING", None, 3),
        (1, "top_zones_by_month", "b", "STALE", 3, 3),
        (2, "borough_stats", "b", "ORPHAN", 2, None),
    ]


def test_repair_deduplicates_per_lake_and_month_and_is_idempotent(spark, tmp_path):
    trips = [
        stored_trip(tips=None),
        stored_trip(tips=NAN, chunk=3),
        stored_trip(tips=None, month=2),
    ]
    trips.append(stored_trip(tips=None, lake_id=2))
    stored_totals = {"platform": "Uber", "year": 2024, "trips": 3, "revenue": 30.0}
    old_marts_df = create_df(
        spark,
        "stored_marts",
        [
            mart_row("platform_by_year", "a", **stored_totals, lake_id=n)
            for n in (1, 1, 3)
        ],
    )

    def read_table(table_dir: str):
        return spark.read.parquet(str(tmp_path / table_dir))

    assert collect_sorted(
        repair_lakes(
            create_df(spark, "stored_curated", trips), old_marts_df, str(tmp_path)
        )
    ) == [
        (1, "Uber", 2024, 6, 60.0, 1, 2, 20.0),
        (2, "Uber", 2024, 0, 0.0, 0, 1, 10.0),
        (3, "Uber", 2024, 3, 30.0, 0, 0, 0.0),
    ]
    top_zones = collect_sorted(
        read_table("output/top_zones_by_month"), "lake_id", "month", "trips"
    )
    assert top_zones == [(1, 1, 1), (1, 2, 1), (2, 1, 1)]
    assert (
        read_table("output/platform_by_year/lake_id=1").schema
        == schemas.MARTS["platform_by_year"]
    )

    table_dirs = ["processed", *(f"output/{name}" for name in schemas.MARTS)]
    before = [collect_sorted(read_table(table_dir)) for table_dir in table_dirs]
    repair_lakes(read_table("processed"), old_marts_df, str(tmp_path))
    assert [collect_sorted(read_table(table_dir)) for table_dir in table_dirs] == before
