"""Readers for input tables stored as ``NAME.parquet`` in a data folder."""

from pyspark.sql import DataFrame, SparkSession

from ridelake import schemas
from ridelake.session import clone_session_for_input_size

TABLES = {
    "trips_raw": schemas.RAW_TRIPS,
    "trips_reissued": schemas.REISSUED_TRIPS,
    "trips_legacy": schemas.LEGACY_TRIPS,
    "zones": schemas.ZONES,
    "zone_csv_lines": schemas.TEXT_LINES,
    "source_files": schemas.SOURCE_FILES,
    "period_requests": schemas.PERIOD_REQUESTS,
    "ingest_log": schemas.INGEST_LOG,
    "ingest_log_files": schemas.INGEST_LOG_FILES,
    "lake_objects": schemas.LAKE_OBJECTS,
    "stored_curated": schemas.STORED_CURATED,
    "stored_marts": schemas.STORED_MARTS,
}
# Rows take about ten times as much space in an aggregation's hash table as in Parquet.
_GROUPING_TASK_BYTES = 16 << 20


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path, which may be a single file or a folder of part files."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name))


def read_table_for_grouping(
    spark: SparkSession,
    data_dir: str,
    name: str,
    task_bytes: int = _GROUPING_TASK_BYTES,
) -> DataFrame:
    """Read a table for a high-cardinality aggregation, where nearly every row has a distinct grouping key.

    Each task holds all its input rows in memory, so larger tables need more tasks rather than larger ones.
    A table above ``task_bytes`` is read in a cloned session tuned for its size, which derived DataFrames inherit.
    """
    df = read_table(spark, data_dir, name)
    size_bytes = int(str(df._jdf.queryExecution().analyzed().stats().sizeInBytes()))
    if size_bytes <= task_bytes:
        return df
    return read_table(
        clone_session_for_input_size(spark, size_bytes, task_bytes), data_dir, name
    )
