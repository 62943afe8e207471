"""Builders for small test inputs. All trips, places and log entries are synthetic."""

from collections.abc import Iterable
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from ridelake import Period, schemas
from ridelake.sources.records import records_to_df
from ridelake.sources.tables import TABLES, table_path

NAN = float("nan")
JANUARY, FEBRUARY, MARCH, APRIL = Period(2024, 1).through(Period(2024, 4))


def zone(
    locationid: int,
    borough: str | None,
    name: str | None,
    service_zone: str | None = "Core",
) -> dict:
    return {
        "locationid": locationid,
        "borough": borough,
        "zone": name,
        "service_zone": service_zone,
    }


ZONES = [
    zone(1, "North", "Harbour"),
    zone(2, "South", "Market"),
    zone(3, "N/A", "NULL", ""),
]


def trip(period: Period = JANUARY, **overrides) -> dict:
    """Build a valid raw trip row for the given month."""
    return {
        "hvfhs_license_num": "HV0003",
        "pickup_datetime": datetime(*period, 10, 8, 30),
        "pulocationid": 1,
        "dolocationid": 2,
        "trip_miles": 2.0,
        "base_passenger_fare": 10.0,
        "tips": 0.0,
        "shared_request_flag": "N",
        "year": period.year,
        "month": period.month,
        "dispatching_base_num": "B1",
        "trip_time": 600,
        "tolls": 0.0,
        "driver_pay": 7.0,
        "revision": 1,
        "congestion_fee": 0.0,
    } | overrides


def distinct_trips(count: int, period: Period = JANUARY, **overrides) -> list[dict]:
    """Build valid trip rows with pickup times one second apart."""
    start = overrides.pop("pickup_datetime", datetime(*period, 10, 8))
    return [
        trip(period, pickup_datetime=start + timedelta(seconds=n), **overrides)
        for n in range(count)
    ]


def stored_trip(**overrides) -> dict:
    """Build a curated trip row as stored by a legacy loader."""
    derived = {"platform": "Uber", "hour": 8, "day_of_week": 2, "total_fare": 10.0}
    return (
        trip(
            lake_id=1, chunk=0, pickup_zone="Harbour", pickup_borough="North", **derived
        )
        | overrides
    )


def mart_row(mart: str, object_key: str, **values) -> dict:
    """Build a mart row as stored by a legacy loader."""
    file_metadata = {
        "lake_id": 1,
        "object_key": object_key,
        "last_modified": datetime(2024, 6, 1),
        "mart": mart,
    }
    return dict.fromkeys(schemas.STORED_MARTS.names) | file_metadata | values


def log_entry(
    status: str | None, ingested_at: str | None, period: Period = JANUARY, **overrides
) -> dict:
    """Build a load log entry."""
    return {
        "filename": period.filename,
        "year": period.year,
        "month": period.month,
        "file_size_mb": 512.0,
        "duration_s": 1.5,
        "status": status,
        "ingested_at": ingested_at,
    } | overrides


def number_lines(*lines: str) -> list[dict]:
    return [
        {"line_no": line_no, "line_text": text} for line_no, text in enumerate(lines, 1)
    ]


def create_df(spark: SparkSession, table_name: str, rows: Iterable[dict]) -> DataFrame:
    return records_to_df(spark, rows, TABLES[table_name])


def raw(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return create_df(spark, "trips_raw", rows)


def write_parquet(
    path: Path | str, rows: list[dict], schema=schemas.TRIP_IDENTITY
) -> None:
    """Write a single Parquet file without Spark, to simulate an external producer."""
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, to_arrow_schema(schema)), path)


def write_raw_month(lake, period: Period, rows: list[dict]) -> None:
    """Write a month's trip file to the lake's raw layer."""
    write_parquet(f"{lake.raw}/{period.folder}/{period.filename}", rows)


def create_data_dir(data_dir: Path, **tables: list[dict]) -> str:
    """Write the given tables to a data directory and return its path. All other tables are written empty."""
    for name, schema in TABLES.items():
        write_parquet(table_path(str(data_dir), name), tables.get(name, []), schema)
    return str(data_dir)


def list_data_files(root: Path | str) -> set[str]:
    """List the files under ``root`` that Spark would read. Spark never reuses a name, so rewrites are detectable."""
    relative_paths = (
        path.relative_to(root) for path in Path(root).rglob("*") if path.is_file()
    )
    return {
        str(path)
        for path in relative_paths
        if not any(part.startswith(("_", ".")) for part in path.parts)
    }


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, nulls first."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )
