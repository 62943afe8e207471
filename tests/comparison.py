"""Helpers for comparing a DataFrame with the result of a reference query in DuckDB."""

import math
from functools import cache

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from ridelake.sources.tables import TABLES, table_path

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def run_sql(sql: str, data_dir: str) -> duckdb.DuckDBPyRelation:
    """Run SQL in an in-process DuckDB database loaded with the tables in ``data_dir``."""
    return _connect_duckdb(data_dir).cursor().sql(sql)


@cache
def _connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    # Load through Arrow. When scanning Parquet directly, DuckDB relies on min/max statistics, which exclude
    # NaN, so some NaN values would incorrectly pass its filters.
    connection = duckdb.connect()
    for name in TABLES:
        connection.from_arrow(pq.read_table(table_path(data_dir, name))).create(name)
    return connection


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the DataFrame has the same columns, types and rows as the query result, ignoring row order."""
    expected = run_sql(sql, data_dir)
    expected_types = [
        _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
    ]
    assert actual.dtypes == list(zip(expected.columns, expected_types))
    assert_same_rows(actual.collect(), expected.fetchall())


def assert_same_rows(actual: list, expected: list) -> None:
    """Assert that the rows match in any order, with a tolerance for floating-point summation order."""
    assert len(actual) == len(expected)
    for got, wanted in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{tuple(got)} != {tuple(wanted)}"


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return (
            math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
            or math.isnan(got)
            and math.isnan(wanted)
        )
    return got == wanted


def _sort_key(row: tuple) -> tuple:
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    rounded_floats = [
        f"{value + 0.0:.6e}" if isinstance(value, float) else "" for value in row
    ]
    return exact_values, rounded_floats
