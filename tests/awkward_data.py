"""Generate a test dataset in which most rows are edge cases.

All data is synthetic, including the malformed CSV and JSON. Values are sampled from short lists
with a fixed seed, so that duplicates, ties and nulls occur in every combination.
"""

import json
import random
from datetime import datetime, timedelta

from ridelake import Period
from tests.builders import (
    NAN,
    distinct_trips,
    log_entry,
    mart_row,
    number_lines,
    stored_trip,
    trip,
    zone,
)

# Three consecutive months across a year boundary, one after a gap, and one more than 64 months earlier.
_MONTHS = [
    Period(2017, 5),
    Period(2022, 12),
    Period(2023, 1),
    Period(2023, 2),
    Period(2024, 3),
]
_ALL_INVALID_MONTH = Period(2024, 4)
_DST_GAP_TIMESTAMP = datetime(2024, 3, 10, 2, 30)


def tables() -> dict[str, list[dict]]:
    rng = random.Random(7)
    trips = _trips(rng)
    return {
        "trips_raw": trips,
        "trips_reissued": _make_reissued_trips(rng, trips),
        "trips_legacy": _make_legacy_trips(),
        "zones": _make_zones(),
        "zone_csv_lines": _make_zone_csv_lines(),
        "source_files": _make_source_files(),
        "period_requests": _make_period_requests(rng),
        "ingest_log": _make_ingest_log(rng),
        "ingest_log_files": _make_ingest_log_files(),
        "lake_objects": _make_lake_objects(),
        "stored_curated": _make_stored_trips(rng),
        "stored_marts": _make_stored_marts(rng),
    }


def _make_random_trip(rng: random.Random, period: Period) -> dict:
    def sample_value(typical_values: list, edge_cases: list):
        return rng.choice(edge_cases if rng.random() < 0.08 else typical_values)

    offset_hours = sample_value(
        range(0, 28 * 24, 7), [-73, -72, 31 * 24 + 23, 32 * 24, 90_000]
    )
    return trip(
        period,
        hvfhs_license_num=sample_value(
            ["HV0003", "HV0003", "HV0005"], ["hv0003", "HV0005 ", "", None]
        ),
        pickup_datetime=sample_value(
            [datetime(*period, 1) + timedelta(hours=offset_hours)], [None]
        ),
        pulocationid=sample_value([1] * 8 + list(range(2, 17)), [None, -1, 2**40]),
        dolocationid=sample_value(range(1, 5), [None, 15, 99]),
        trip_miles=sample_value([0.3, 1.7, 9.1], [0.0, -1.0, NAN, None]),
        base_passenger_fare=sample_value(
            [2.5, 7.31, 11.07], [0.0, -1.0, NAN, None, 99.99, 100.0, 977.13]
        ),
        tips=rng.choice([0.0, 0.0, 1.13, -1.0, NAN, None]),
        shared_request_flag=rng.choice(["N", "N", "Y", "y", "Y ", None]),
        trip_time=sample_value([300, 1200], [0, -5, None, 10, 90_000]),
        tolls=rng.choice([0.0, NAN, None]),
        driver_pay=sample_value([2.0, 6.5], [NAN, None, -1.0]),
    )


def _trips(rng: random.Random) -> list[dict]:
    trips = [_make_random_trip(rng, period) for period in _MONTHS for _ in range(150)]
    duplicates = [
        row | {"tolls": rng.choice([row["tolls"], 3.0])}
        for row in rng.sample(trips, 60)
    ]
    redelivered = [
        row | rng.choice(_MONTHS)._asdict() for row in rng.sample(trips, 40) * 2
    ]
    return [
        *trips,
        *duplicates,
        *redelivered,
        *(trip(_MONTHS[2], tips=rng.choice([NAN, None])) for _ in range(400)),
        trip(_MONTHS[-1], pickup_datetime=_DST_GAP_TIMESTAMP),
        *distinct_trips(3, _ALL_INVALID_MONTH, base_passenger_fare=None),
    ]


def _make_reissued_trips(rng: random.Random, trips: list[dict]) -> list[dict]:
    twice_reissued_month = _MONTHS[1]
    emptied_month = _MONTHS[3]
    new_month = Period(2023, 7)
    original_trips = [
        row for row in trips if (row["year"], row["month"]) == twice_reissued_month
    ]
    return [
        *distinct_trips(5, twice_reissued_month),
        *(
            row | {"revision": 2}
            for row in [
                *original_trips[20:],
                _make_random_trip(rng, twice_reissued_month),
            ]
        ),
        trip(emptied_month),
        trip(emptied_month, revision=2, trip_miles=0.0),
        *distinct_trips(4, new_month),
    ]


def _make_legacy_trips() -> list[dict]:
    parseable_month, malformed_month, invalid_fare_month = Period(2021, 9).through(
        Period(2021, 11)
    )
    bad_timestamps = [
        "2021-02-30 10:00:00",
        "2021-10-01T10:00:00",
        "2021-10-1 10:00:00",
        "soon",
        "soon",
    ]
    return [
        *(
            trip(parseable_month, pickup_datetime=text)
            for text in ["2021-09-30 23:05:00", "2021-03-14 02:30:00", None]
        ),
        trip(parseable_month, pickup_datetime="never", trip_miles=0.0),
        *(
            trip(malformed_month, pickup_datetime=text)
            for text in ["2021-10-01 10:00:00", *bad_timestamps]
        ),
        trip(
            invalid_fare_month,
            pickup_datetime="2021-11-01 10:00:00",
            base_passenger_fare=NAN,
        ),
    ]


def _make_zones() -> list[dict]:
    return [
        zone(1, "North", "Harbour", "Air"),
        zone(2, "South", "Harbour"),
        zone(3, "South", "harbour "),
        zone(4, "Île", ' The "Old", Quay\\'),
        zone(5, "N/A", "Two\nLines"),
        zone(6, "Unknown", "NULL", ""),
        zone(7, None, None, None),
        *(
            zone(location_id, "North", f"Street {location_id}")
            for location_id in range(8, 15)
        ),
    ]


def _make_zone_csv_lines() -> list[dict]:
    return number_lines(
        '"LocationID",Borough,"Zone",service_zone',
        '1,North,"New Harbour",Air',
        '"002",South,Harbour,Core',
        "3,South",
        "",
        '4,Île," The ""Old"", Quay\\",Core',
        '6,Unknown,"NA",""',
        "8,North,One,Core",
        "08,North,Other,Core",
        '9,North,"Unclosed,Core',
        "9,West,Street 9,Core",
        "10,North,Too,Many,Fields",
        "11,North,Street 11,Core,",
        "15,East,Pier,Core",
        " 16,East,Padded,Core",
        "1234567890123456789,East,Long,Core",
        ",,,",
        " ",
    )


def _make_source_files() -> list[dict]:
    checks = [
        ("fhvhv_tripdata_2022-12.parquet", 200, 3 * 2**20),
        ("fhvhv_tripdata_2023-01.parquet", 200, None),
        ("fhvhv_tripdata_2023-02.parquet", None, 5),
        ("fhvhv_tripdata_2023-03.parquet", 200, 7),
        ("fhvhv_tripdata_2024-03.parquet", 403, 9),
        ("fhvhv_tripdata_2024-04.parquet", 200, 1),
        ("fhvhv_tripdata_2023-13.parquet", 200, 1),
        ("fhvhv_tripdata_2023-04.parquet\n", 200, 1),
        ("FHVHV_TRIPDATA_2023-05.parquet", 200, 1),
    ]
    return [
        dict(zip(("filename", "http_status", "content_length"), check))
        for check in checks
    ]


def _make_period_requests(rng: random.Random) -> list[dict]:
    years = ["2022", "2023", " +2023\t", "0" * 30 + "2024"]
    years += ["2020", "2027", "9" * 30, "2023.0", "2023\n", "", None]
    months = ["1", "02", "3", "+4 ", "12", "0", "13", "-1", "٣", "one", None]
    return [
        {
            "request_id": request_id,
            "year_text": rng.choice(years),
            "month_text": rng.choice(months),
            "confirm_text": rng.choice(["s", " S\t", "s", "si", "", None]),
            "requested_at": rng.choice(
                [datetime(2023, 2, 28, 23, 59, 59), datetime(2024, 4, 1)]
            ),
        }
        for request_id in range(600)
    ]


def _make_ingest_log(rng: random.Random) -> list[dict]:
    timestamps = [
        f"2024-03-10T0{hour}:30:00{fraction}"
        for hour in range(4)
        for fraction in ("", ".000", ".000250")
    ]
    return [
        log_entry(
            rng.choice(
                ["SUCCESS", "ERROR", "ERROR", "ERROR", "success", "ERROR ", None]
            ),
            rng.choice([*timestamps, "2024-02-30T10:00:00", "pending", "", None]),
            rng.choice([*_MONTHS, Period(2023, 13), Period(2023, 0)]),
            file_size_mb=rng.choice([0.25, 0.35, 0.45, 1234.5, NAN, None]),
            duration_s=rng.choice([0.05, 2.675, NAN, None]),
        )
        for _ in range(90)
    ]


def _make_ingest_log_files() -> list[dict]:
    valid = json.dumps(
        log_entry("SUCCESS", "2024-01-02T03:04:05", filename='a "b" é', file_size_mb=3)
    )
    wrong_types = json.dumps(
        {
            "year": "2024",
            "month": 1.0,
            "file_size_mb": "big",
            "status": 7,
            "Status": "x",
        }
    )
    file_contents = {
        "whole.json": f'[\n{valid},\n{wrong_types}, 5, "text", null, [{valid}], {{}}\n]\n',
        "cut_off.json": f"[{valid}, {valid[:40]}",
        "trailing.json": f"[{valid}] and more",
        "object.json": valid,
        "empty.json": "",
        "lines.jsonl": f"{valid}\r\n\n{valid}\n{valid[:40]}\n[{valid}]\n{valid}{valid}\n{wrong_types}",
    }
    return [
        {"log_path": path, "log_text": text} for path, text in file_contents.items()
    ]


def _make_lake_objects() -> list[dict]:
    sizes = {
        "raw/year=2022/month=12/fhvhv_tripdata_2022-12.parquet": 2**20,
        "raw/year=2023/month=01/fhvhv_tripdata_2023-02.parquet": 5,
        "raw/year=2023/month=03/old/fhvhv_tripdata_2023-03.parquet": 5,
        "raw/year=2023/month=13/fhvhv_tripdata_2023-13.parquet": 5,
        "raw/year=2024/month=04/fhvhv_tripdata_2024-04.parquet": 0,
        "processed/year=2022/month=12/chunk_00.parquet": 9,
        "processed/year=2022/month=12/chunk_01.parquet": 9,
        "processed/year=2022/month=12/chunk_001.parquet": 9,
        "processed/year=2023/month=01/": 0,
        "processed/year=2023/month=02/chunk_100.parquet": 0,
        "processed/year=2023/month=02/chunk_1.parquet": 4,
        "processed/year=2023/month=02/deeper/chunk_00.parquet": 4,
        "Processed/year=2023/month=05/chunk_00.parquet": 4,
        "output/borough_stats/a.parquet": 1,
        "output/borough_stats/B.parquet": 1,
        "output/borough_stats/b.parquet.crc": 1,
        "output/demand_by_hour/only.parquet": 1,
        "output/other/a.parquet": 1,
        "output/other/b.parquet": 1,
    }
    modified = datetime(2024, 1, 1)
    return [
        {"object_key": key, "size_bytes": size, "last_modified": modified}
        for key, size in sizes.items()
    ]


def _make_group_key(rng: random.Random) -> dict:
    choices = {
        "lake_id": [1, 2],
        "platform": ["Uber", None],
        "pickup_borough": ["North", "north", None],
    }
    return {name: rng.choice(values) for name, values in choices.items()} | {
        "year": 2024,
        "month": 1,
    }


def _make_stored_trips(rng: random.Random) -> list[dict]:
    return [
        stored_trip(
            chunk=rng.randrange(3),
            hour=rng.randrange(6),
            total_fare=rng.choice([10.0, 10.0, NAN, None]),
            pickup_zone=rng.choice([None] * 8 + [f"Zone {n}" for n in range(14)]),
            **_make_group_key(rng),
        )
        for _ in range(120)
    ]


def _make_stored_marts(rng: random.Random) -> list[dict]:
    return [
        mart_row(
            rng.choice(
                ["demand_by_hour"] * 6
                + ["platform_by_year", "borough_stats", "top_zones_by_month", "x"]
            ),
            rng.choice("aB"),
            last_modified=datetime(2024, 6, rng.randint(1, 2)),
            hour=rng.randrange(7),
            trips=rng.choice([4, 5, None]),
            revenue=rng.choice([10.0, NAN]),
            avg_fare=rng.choice([10.0, 10.0 + 1e-12, 10.1, NAN]),
            **_make_group_key(rng),
        )
        for _ in range(600)
    ]
