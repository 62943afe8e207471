"""Data lake audits based on an object listing (``object_key``, ``size_bytes``, ``last_modified``).

Audits that depend on file naming conventions take the lake's ``Layout``.
"""

from enum import Enum

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridelake.functions.display import convert_size
from ridelake.functions.periods import path_period, period_path, source_filename
from ridelake.layout import (
    CURATED_LAYER,
    LOG_DOCUMENT,
    LOG_FOLDER,
    MART_LAYER,
    RAW_LAYER,
)
from ridelake.operators.load_log import outcome_counts
from ridelake.operators.requests import published_files
from ridelake.schemas import MARTS, PERIOD_COLUMNS

_CHUNK = r"^[^/]+/[^/]+/[^/]+/chunk_([0-9]{2,18})\.parquet\z"
_PART = r"^[^/]+/[^/]+/[^/]+/part-[^/]+\.parquet\z"


class Layout(Enum):
    """File naming convention of a lake.

    ``CHUNKS`` is written by external loaders: a raw partition holds the source file under its original name,
    a curated partition holds ``chunk_NN.parquet`` files, and the log is a single file. ``PARTS`` is written
    by this library: partitions hold Spark part files, and the log is a directory.
    """

    CHUNKS = "chunks"
    PARTS = "parts"


def raw_key() -> Column:
    """Build the object key of the month's raw file."""
    return F.concat(period_path(RAW_LAYER), source_filename())


def layer_summary(objects: DataFrame) -> DataFrame:
    """Return file count and size in MB per raw and curated partition, and for the load log (null month)."""
    key = F.col("object_key")
    layer = (
        F.when(_is_under(RAW_LAYER), "raw")
        .when(_is_under(CURATED_LAYER), "curated")
        .when(_is_under(LOG_FOLDER) | (key == LOG_DOCUMENT), "log")
    )
    classified = objects.withColumns({"layer": layer, **path_period(key)}).filter(
        F.col("layer").isNotNull()
    )
    return classified.groupBy("layer", *PERIOD_COLUMNS).agg(
        F.count("*").alias("files"), _megabytes(F.lit(True)).alias("size_mb")
    )


def lake_inventory(objects: DataFrame, layout: Layout = Layout.CHUNKS) -> DataFrame:
    """Summarize raw and curated objects per month, with the load log size repeated on every row."""
    # The log is outside the monthly partitions, so use a window to propagate its size from the null group.
    months = _month_contents(objects, layout).withColumn(
        "log_mb", F.max("log_mb").over(Window.partitionBy())
    )
    return months.filter(F.col("year").isNotNull())


def pending_periods(
    source_files: DataFrame, objects: DataFrame, layout: Layout = Layout.CHUNKS
) -> DataFrame:
    """Return the published months that still need to be landed or curated."""
    months = published_files(source_files).join(
        _month_contents(objects, layout), list(PERIOD_COLUMNS), "left"
    )
    period_status = months.select(
        *PERIOD_COLUMNS,
        raw_key().alias("raw_key"),
        F.col("raw_mb").isNull().alias("needs_landing"),
        (F.zeroifnull("curated_objects") == 0).alias("needs_curation"),
    )
    return period_status.filter(F.col("needs_landing") | F.col("needs_curation"))


def reconcile_log_with_lake(
    log: DataFrame, objects: DataFrame, layout: Layout = Layout.CHUNKS
) -> DataFrame:
    """Reconcile the load log with stored raw files: ``OK``, ``UNLOGGED``, ``LOST`` or ``NEVER_LOADED``."""
    logged = log.groupBy(*PERIOD_COLUMNS).agg(*outcome_counts())
    stored = (
        _month_contents(objects, layout)
        .filter("raw_present")
        .select(*PERIOD_COLUMNS, "raw_present")
    )
    joined = logged.join(stored, list(PERIOD_COLUMNS), "full")
    raw_present = F.col("raw_present")
    has_success = F.col("successes") > 0
    finding = (
        F.when(raw_present & has_success, "OK")
        .when(raw_present, "UNLOGGED")
        .when(has_success, "LOST")
        .otherwise("NEVER_LOADED")
    )
    return joined.fillna(
        {"successes": 0, "errors": 0, "raw_present": False}
    ).withColumn("finding", finding)


def chunk_gap_audit(objects: DataFrame, layout: Layout = Layout.CHUNKS) -> DataFrame:
    """Count present, missing and empty chunks (numbered from 0) and other objects per curated partition.

    Part files have no chunk sequence, so gaps cannot be detected here; ``audit_lake`` uses row counts instead.
    """
    key, chunk = F.col("object_key"), F.col("chunk")
    if layout is Layout.CHUNKS:
        chunk_id = F.regexp_extract(key, _CHUNK, 1).try_cast("bigint")
        missing_count = F.zeroifnull(F.max(chunk) + 1 - F.count_distinct(chunk))
    else:
        chunk_id = F.when(key.rlike(_PART), key)
        missing_count = F.lit(0).cast("bigint")
    curated = objects.filter(_is_under(CURATED_LAYER)).withColumns(
        {"chunk": chunk_id, **path_period(key)}
    )
    by_month = curated.filter(F.col("year").isNotNull()).groupBy(*PERIOD_COLUMNS)
    audit = by_month.agg(
        F.count_distinct(chunk).alias("chunks"),
        missing_count.alias("missing_chunks"),
        F.count_if(chunk.isNotNull() & (F.col("size_bytes") == 0)).alias(
            "empty_chunks"
        ),
        F.count_if(chunk.isNull()).alias("other_objects"),
    )
    is_suspect = (
        (F.col("chunks") == 0)
        | (F.col("missing_chunks") > 0)
        | (F.col("empty_chunks") > 0)
    )
    return audit.withColumn("suspect", is_suspect)


def superseded_mart_files(objects: DataFrame) -> DataFrame:
    """List all but the latest file of each mart. Reading the whole directory would double-count their trips."""
    key = F.col("object_key")
    mart = F.coalesce(
        *(F.when(_is_under(f"{MART_LAYER}/{name}"), name) for name in MARTS)
    )
    files = objects.filter(_is_under(MART_LAYER) & key.endswith(".parquet")).withColumn(
        "mart", mart
    )
    latest_key = F.max(F.struct("last_modified", "object_key"))["object_key"]
    current_files = files.groupBy("mart").agg(latest_key.alias("current_key"))
    # Safe to broadcast: there is one current file for each of the four marts.
    superseded = files.join(F.broadcast(current_files), "mart").filter(
        key != F.col("current_key")
    )
    return superseded.select(
        "object_key", "size_bytes", "last_modified", "mart", "current_key"
    )


def _month_contents(objects: DataFrame, layout: Layout) -> DataFrame:
    key = F.col("object_key")
    in_raw = _is_under(RAW_LAYER)
    is_curated = _is_under(CURATED_LAYER)
    is_log = key == LOG_DOCUMENT
    is_raw_file = in_raw & F.col("year").isNotNull() & (key == raw_key())
    if layout is Layout.PARTS:
        is_raw_file = is_raw_file | in_raw & key.rlike(_PART)
        is_log = is_log | _is_under(LOG_FOLDER)
    objects_with_period = objects.filter(in_raw | is_curated | is_log).withColumns(
        path_period(key)
    )
    return objects_with_period.groupBy(*PERIOD_COLUMNS).agg(
        F.bool_or(is_raw_file).alias("raw_present"),
        _megabytes(is_raw_file).alias("raw_mb"),
        F.count_if(is_curated).alias("curated_objects"),
        F.zeroifnull(_megabytes(is_curated)).alias("curated_mb"),
        _megabytes(is_log).alias("log_mb"),
    )


def _is_under(prefix: str) -> Column:
    return F.col("object_key").startswith(f"{prefix}/")


def _megabytes(condition: Column) -> Column:
    return F.sum(F.when(condition, convert_size(F.col("size_bytes"), "MB")))
