"""Test named queries on a small synthetic dataset against hand-calculated expected results."""

from datetime import date, datetime, timedelta

import pytest

from ridelake.queries.catalog import discover_queries
from tests.builders import (
    APRIL,
    FEBRUARY,
    JANUARY,
    MARCH,
    NAN,
    ZONES,
    create_data_dir,
    distinct_trips,
    log_entry,
    trip,
)
from tests.comparison import assert_same_rows

QUERIES = discover_queries()
MB = 2**20
LYFT = {"hvfhs_license_num": "HV0005"}
LYFT_RETURN_TRIP = LYFT | {
    "pulocationid": 2,
    "dolocationid": 1,
    "trip_miles": 1.0,
    "base_passenger_fare": 8.0,
    "driver_pay": 6.0,
}
LONGER_TRIP = {
    "trip_miles": 4.0,
    "base_passenger_fare": 20.0,
    "trip_time": 1200,
    "driver_pay": 14.0,
}
UNKNOWN_ZONE_TRIP = {
    "pulocationid": 3,
    "dolocationid": 9,
    "trip_miles": 5.0,
    "base_passenger_fare": 30.0,
}
DEFAULT_TRIP_VALUES = (
    "HV0003",
    datetime(2024, 1, 10, 8, 30),
    1,
    2,
    2.0,
    10.0,
    0.0,
    "N",
)
MAY_DATES = [None, *(datetime(2024, 5, day) for day in range(1, 5))]

TRIPS = [
    trip(),
    trip(tolls=1.0),
    trip(tips=2.0, shared_request_flag="Y", **LONGER_TRIP),
    trip(
        pickup_datetime=datetime(2024, 1, 10, 9),
        tips=NAN,
        trip_time=None,
        **LYFT_RETURN_TRIP,
    ),
    trip(pickup_datetime=None, base_passenger_fare=0.0),
    trip(base_passenger_fare=0.0, trip_miles=0.0),
    trip(trip_miles=NAN),
    trip() | FEBRUARY._asdict(),
    trip(FEBRUARY, trip_time=60, driver_pay=13.0, **UNKNOWN_ZONE_TRIP),
    trip(APRIL, **LYFT_RETURN_TRIP),
]
LOG_ENTRIES = [
    log_entry("ERROR", "2024-05-01T00:00:00"),
    log_entry("ERROR", "2024-05-02T00:00:00.000", file_size_mb=NAN),
    log_entry("SUCCESS", "2024-05-02T00:00:00"),
    log_entry("ERROR", "2024-05-03T00:00:00", file_size_mb=None),
    log_entry("SUCCESS", "2024-05-04T00:00:00", MARCH),
    log_entry("success", "soon", APRIL),
]
OBJECT_SIZES = {
    f"raw/{JANUARY.folder}/{JANUARY.filename}": 2 * MB,
    f"raw/{FEBRUARY.folder}/{FEBRUARY.filename}": MB,
    f"raw/{MARCH.folder}/{APRIL.filename}": MB,
    f"processed/{JANUARY.folder}/chunk_00.parquet": MB,
    f"processed/{MARCH.folder}/chunk_00.parquet": 0,
    f"processed/{MARCH.folder}/chunk_03.parquet": MB // 2,
    f"processed/{MARCH.folder}/": 0,
    "metadata/ingesta_log.json": MB // 4,
    "output/borough_stats/a.parquet": 5,
    "output/borough_stats/b.parquet": 6,
}
TABLES = {
    "trips_raw": TRIPS,
    "trips_reissued": [trip(FEBRUARY), trip(FEBRUARY, revision=2, **UNKNOWN_ZONE_TRIP)],
    "zones": ZONES,
    "ingest_log": LOG_ENTRIES,
    "lake_objects": [
        {"object_key": key, "size_bytes": size, "last_modified": MAY_DATES[1]}
        for key, size in OBJECT_SIZES.items()
    ],
    "source_files": [
        {"filename": period.filename, "http_status": 404 if period == APRIL else 200}
        for period in JANUARY.through(APRIL)
    ],
}

_SINGLE_YEAR_CUBE_ROWS = [
    (0, "Uber", "North", 3, 42.0, 14.0, 1, 1),
    (0, "Uber", None, 1, 30.0, 30.0, 0, 1),
    (0, "Lyft", "South", 2, 16.0, 8.0, 0, 1),
    (1, "Uber", None, 4, 72.0, 18.0, 1, 2),
    (1, "Lyft", None, 2, 16.0, 8.0, 0, 1),
    (2, None, "North", 3, 42.0, 14.0, 1, 1),
    (2, None, None, 1, 30.0, 30.0, 0, 1),
    (2, None, "South", 2, 16.0, 8.0, 0, 1),
    (3, None, None, 6, 88.0, 88 / 6, 1, 3),
]
EXPECTED = {
    "platform_by_year": [
        ("Uber", 2024, 4, 72.0, 18.0, 3.25, 1),
        ("Lyft", 2024, 2, 16.0, 8.0, 1.0, 0),
    ],
    "overview_kpis": [(6, 88.0, 13.0, 88 / 6, 1)],
    "year_kpis": [(2024, 6, 88.0, 13.0, 88 / 6, 1)],
    "yearly_trend": [(2024, "Lyft", 2, 8.0, 1), (2024, "Uber", 4, 18.0, 2)],
    "hourly_profile": [(8, "Lyft", 1, 1), (8, "Uber", 4, 2), (9, "Lyft", 1, 3)],
    "platform_share": [("Uber", 4, 200 / 3), ("Lyft", 2, 100 / 3)],
    "borough_totals": [("South", 2, 1), ("North", 3, 2)],
    "monthly_platform_growth": [
        ("Uber", 2024, 1, 2, 32.0, 16.0, 200 / 3, None, None, 32.0),
        ("Uber", 2024, 2, 2, 40.0, 20.0, 100.0, 1.0, None, 72.0),
        ("Lyft", 2024, 1, 1, 8.0, 8.0, 100 / 3, None, None, 8.0),
        ("Lyft", 2024, 4, 1, 8.0, 8.0, 100.0, None, None, 16.0),
    ],
    "weekday_hour_demand": [
        (2024, "Uber", 2, 8, 3, 14.0, 5.25, 75.0),
        (2024, "Uber", 5, 8, 1, 30.0, 6.0, 25.0),
        (2024, "Lyft", 2, 8, 1, 8.0, 8.0, 50.0),
        (2024, "Lyft", 2, 9, 1, 8.0, 8.0, 50.0),
    ],
    "kpi_cube": [
        (grouping_id + year_grouping_bit, year, *rest)
        for year, year_grouping_bit in [(2024, 0), (None, 4)]
        for grouping_id, *rest in _SINGLE_YEAR_CUBE_ROWS
    ],
    "zone_tipping_and_sharing": [
        ("Harbour", "Uber", 3, 100.0, 100 / 3, 5.0, 100 / 3),
        ("Market", "Lyft", 2, 100.0, 0.0, 0.0, 0.0),
        (None, "Uber", 1, 100.0, 0.0, 0.0, 0.0),
    ],
    "zone_rank_movement": [
        (2024, 2, "Harbour", 1, 1, "STAYED"),
        (2024, 2, "Market", None, 2, "LEFT"),
    ],
    "cleaning_funnel": [
        (2024, 1, 7, 1, 1, 1, 1, 3),
        (2024, 2, 2, 0, 0, 0, 0, 2),
        (2024, 4, 1, 0, 0, 0, 0, 1),
    ],
    "duplicate_trip_groups": [(*DEFAULT_TRIP_VALUES, 2024, 1, 2, 2)],
    "cross_month_duplicates": [(*DEFAULT_TRIP_VALUES, 2, "2024-01", "2024-02", 10.0)],
    "reissue_change_report": [(*DEFAULT_TRIP_VALUES, 2024, 2, "REMOVED")],
    "out_of_period_trips": [(2024, 2, 2024, 1, 1, 1, 10.0)],
    "unmatched_location_ids": [
        ("pickup", 3, "NO_NAME", 1, "2024-02", "2024-02"),
        ("dropoff", 9, "NOT_LISTED", 1, "2024-02", "2024-02"),
    ],
    "monthly_fare_drift": [("Uber", 2024, 2, 2, 2, 0.5)],
    "borough_flow_matrix": [
        (2024, "North", "South", 3, 42.0, 8 / 3, 100.0),
        (2024, "South", "North", 2, 16.0, 1.0, 100.0),
        (2024, None, None, 1, 30.0, 5.0, 100.0),
    ],
    "top_routes_by_month": [
        (2024, 1, "Harbour", "Market", 2, 16.0, 1),
        (2024, 1, "Market", "Harbour", 1, 8.0, 2),
        (2024, 2, "Harbour", "Market", 1, 10.0, 1),
        (2024, 4, "Market", "Harbour", 1, 8.0, 1),
    ],
    "zone_net_flow_by_hour": [
        (1, 8, "Harbour", 3, 1, -2),
        (2, 8, "Market", 1, 3, 2),
        (3, 8, None, 1, 0, -1),
        (9, 8, None, 0, 1, 1),
        (1, 9, "Harbour", 0, 1, 1),
        (2, 9, "Market", 1, 0, -1),
    ],
    "route_fare_percentiles": [
        (1, 2, 3, 10.0, 19.6, 2.0),
        (2, 1, 2, 8.0, 8.0, 1.0),
        (3, 9, 1, 30.0, 30.0, 5.0),
    ],
    "platform_take_rate": [
        ("Uber", 2024, 1, 2, 30.0, 21.0, 30.0, 42.0),
        ("Uber", 2024, 2, 2, 40.0, 20.0, 50.0, 42.0),
        ("Lyft", 2024, 1, 1, 8.0, 6.0, 25.0, None),
        ("Lyft", 2024, 4, 1, 8.0, 6.0, 25.0, 36.0),
    ],
    "implausible_durations": [
        (2024, 1, "NO_DURATION", 1, 8.0, 100 / 3),
        (2024, 2, "TOO_FAST", 1, 30.0, 50.0),
    ],
    "borough_speed_by_hour": [
        ("North", 8, 3, 12.0, 100.0),
        ("South", 8, 1, 6.0, 100.0),
    ],
    "raw_platform_mix": [("Uber", 8, 80.0), ("Lyft", 2, 20.0)],
    "hour_histogram": [(8, 8), (9, 1)],
    "top_pickup_zones": [("Harbour", 7, 1), ("Market", 2, 2)],
    "ingest_kpis": [(6, 2, 3, 2.0)],
    "ingest_size_by_period": [
        ("2024-01", "ERROR", 3, 512.0, MAY_DATES[1]),
        ("2024-01", "SUCCESS", 1, 512.0, MAY_DATES[2]),
        ("2024-03", "SUCCESS", 1, 512.0, MAY_DATES[4]),
        ("2024-04", "success", 1, 512.0, None),
    ],
    "load_failure_streaks": [
        (2024, 1, MAY_DATES[1], MAY_DATES[2], 2, MAY_DATES[2]),
        (2024, 1, MAY_DATES[3], MAY_DATES[3], 1, None),
    ],
    "lake_inventory": [
        (2024, 1, True, 2.0, 1, 1.0, 0.25),
        (2024, 2, True, 1.0, 0, 0.0, 0.25),
        (2024, 3, False, None, 3, 0.5, 0.25),
    ],
    "pending_periods": [
        (2024, 2, "raw/year=2024/month=02/fhvhv_tripdata_2024-02.parquet", False, True),
        (2024, 3, "raw/year=2024/month=03/fhvhv_tripdata_2024-03.parquet", True, False),
    ],
    "reconcile_log_with_lake": [
        (2024, 1, 1, 3, True, "OK"),
        (2024, 2, 0, 0, True, "UNLOGGED"),
        (2024, 3, 1, 0, False, "LOST"),
        (2024, 4, 0, 0, False, "NEVER_LOADED"),
    ],
    "chunk_gap_audit": [(2024, 1, 1, 0, 0, 0, False), (2024, 3, 2, 2, 1, 1, True)],
    "superseded_mart_files": [
        (
            "output/borough_stats/a.parquet",
            5,
            MAY_DATES[1],
            "borough_stats",
            "output/borough_stats/b.parquet",
        )
    ],
}


@pytest.fixture
def result(spark, tmp_path):
    def run_query(name: str, **tables: list[dict]) -> list:
        return (
            QUERIES[name]
            .run(spark, create_data_dir(tmp_path, **TABLES | tables))
            .collect()
        )

    return run_query


@pytest.mark.parametrize("name", EXPECTED)
def test_query_returns_expected_rows(result, name):
    assert_same_rows(result(name), EXPECTED[name])


def test_fare_buckets_include_lower_bound_and_exclude_upper_bound(result):
    rows = [
        trip(base_passenger_fare=fare)
        for fare in (-1.0, 0.0, 2.49, 2.5, 99.99, 100.0, NAN, None)
    ]
    expected = [
        (0, None, 0.0, 1),
        (1, 0.0, 2.5, 2),
        (2, 2.5, 5.0, 1),
        (40, 97.5, 100.0, 1),
    ]
    assert_same_rows(result("fare_histogram", trips_raw=rows), expected)


def test_fare_outliers_exceed_four_times_lower_median_with_at_least_five_route_trips(
    result,
):
    rows = [
        trip(base_passenger_fare=fare)
        for fare in (8.0, 9.0, 10.0, 11.0, 40.0, 41.0, 41.0)
    ]
    rows += [
        trip(dolocationid=3, base_passenger_fare=fare) for fare in (1.0, 2.0, 3.0, 99.0)
    ]
    (outlier,) = result("route_fare_outliers", trips_raw=rows)
    assert (outlier.base_passenger_fare, outlier.route_trips, outlier.route_median) == (
        41.0,
        6,
        10.0,
    )


def test_daily_demand_baseline_is_median_of_previous_four_weeks(result):
    mondays = [datetime(2024, 1, 1) + timedelta(weeks=week) for week in range(6)]
    rows = [
        row
        for monday, count in zip(mondays, (1, 4, 6, 20, 8, 3))
        for row in distinct_trips(
            count, JANUARY.shifted(monday.month - 1), pickup_datetime=monday
        )
    ]
    demand_by_date = {
        row.pickup_date: row[2:]
        for row in result("daily_demand_anomalies", trips_raw=rows)
    }
    assert len(demand_by_date) == 60 and demand_by_date[date(2024, 1, 30)] == (
        0,
        0.0,
        "NORMAL",
    )
    assert [demand_by_date[monday.date()] for monday in mondays[3:]] == [
        (20, None, None),
        (8, 5.0, "HIGH"),
        (3, 7.0, "LOW"),
    ]


def test_peak_concurrency_treats_trip_end_as_exclusive(result):
    def make_trip(
        start_minute: float, duration_seconds: int | None, **overrides
    ) -> dict:
        return trip(
            pickup_datetime=timestamp_at(start_minute),
            trip_time=duration_seconds,
            **overrides,
        )

    def timestamp_at(minutes: float) -> datetime:
        """Return the timestamp `minutes` after 01:00 on the day DST starts; wall-clock arithmetic must ignore the shift."""
        return datetime(2024, 3, 10, 1) + timedelta(minutes=minutes)

    rows = [
        make_trip(0, 600),
        make_trip(10, 100),
        make_trip(10, 6600),
        make_trip(50.005, 900),
        make_trip(5, 89),
        make_trip(6, None),
        make_trip(7, 21601),
    ]
    expected = [
        ("Uber", timestamp_at(0), 2, timestamp_at(50.005), 4199.7 / 3600),
        ("Uber", timestamp_at(60), 2, timestamp_at(60), 3900.3 / 3600),
    ]
    assert_same_rows(result("peak_concurrent_trips", trips_raw=rows), expected)


def test_price_gap_compares_only_routes_served_by_both_platforms(result):
    rows = [
        *distinct_trips(2),
        trip(base_passenger_fare=15.0, **LYFT),
        trip(dolocationid=7),
        trip(**LYFT_RETURN_TRIP),
    ]
    rows += [
        trip(dolocationid=3, base_passenger_fare=20.0),
        trip(dolocationid=3, base_passenger_fare=30.0, **LYFT),
    ]
    rows += [trip(hvfhs_license_num="HV0004")]
    expected = [
        (2024, 1, "North", 6, 5, 14.0, 21.0, 1.5),
        (2024, 1, "South", 1, 0, None, None, None),
    ]
    assert_same_rows(result("platform_price_gap", trips_raw=rows), expected)
