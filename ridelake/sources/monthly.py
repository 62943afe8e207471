"""Readers and writers for Parquet tables partitioned as ``ROOT/year=YYYY/month=MM/``.

Each table assumes a single writer. Month partitions are only replaced through Spark's own overwrite. Each
DataFrame partition writes one file per month it contains, so callers should repartition first. Trips are
sorted by pickup time, which lets queries over a few hours skip most Parquet pages.
"""

import logging
import re
from collections.abc import Callable, Collection
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ridelake import storage
from ridelake.errors import RidelakeError
from ridelake.functions.display import convert_size
from ridelake.period import Period
from ridelake.schemas import PERIOD_COLUMNS
from ridelake.session import clone_session
from ridelake.sources.records import create_empty_df

log = logging.getLogger(__name__)

_YEAR_AND_MONTH = "/year=(-?[0-9]+)/month=(-?[0-9]+)"
_MONTH_FOLDER = re.compile(f"{_YEAR_AND_MONTH}$")
_REWRITES = "_rewrites"


class MonthFileStats(NamedTuple):
    """The count and total size of a month's data files."""

    files: int
    size_mb: float


def list_month_folders(
    spark: SparkSession, root: str, periods: Collection[Period] | None = None
) -> dict[Period, str]:
    """List the existing partition folders for the given months (all by default), including empty ones."""
    pattern = (
        "year=*{}/month=*{}".format(*min(periods))
        if periods and len(periods) == 1
        else "year=*/month=*"
    )
    matches = (
        _MONTH_FOLDER.search(path) for path in storage.glob(spark, f"{root}/{pattern}")
    )
    folders = {
        Period(int(match[1]), int(match[2])): match.string for match in matches if match
    }
    return {
        period: folder
        for period, folder in folders.items()
        if periods is None or period in periods
    }


def list_stored_months(spark: SparkSession, root: str) -> list[Period]:
    """List the months that have at least one data file, in chronological order."""
    base_paths = [*_list_pending_copies(spark, root), root]
    return sorted(
        {
            period
            for base_path in base_paths
            for period in sample_files(spark, base_path)
        }
    )


def is_partitioned_by_month(spark: SparkSession, root: str) -> bool:
    """Return whether year and month are partition columns rather than columns stored in the data files."""
    return storage.glob_last(spark, f"{root}/year=*") is not None


def sample_files(
    spark: SparkSession, root: str, periods: Collection[Period] | None = None
) -> dict[Period, str]:
    """Return one data file path for each given month (all by default), omitting months without files."""
    folders = list_month_folders(spark, root, periods)
    files = {
        period: storage.any_parquet_file(spark, folder)
        for period, folder in folders.items()
    }
    return {period: path for period, path in files.items() if path}


def get_month_file_stats(
    spark: SparkSession, root: str, periods: Collection[Period] | None = None
) -> dict[Period, MonthFileStats]:
    """Return the Parquet file count and size for each given month (all by default) without opening any files."""
    folders = list(list_month_folders(spark, root, periods).values())
    if not folders:
        return {}
    files_df = spark.read.load(
        folders, "binaryFile", pathGlobFilter="*.parquet", recursiveFileLookup=True
    )
    year, month = (
        F.regexp_extract("path", f".*{_YEAR_AND_MONTH}/", group).cast("int")
        for group in (1, 2)
    )
    stats_df = files_df.groupBy(year, month).agg(
        F.count("*"), convert_size(F.sum("length"), "MB")
    )
    return {
        Period(*row[:2]): MonthFileStats(*row[2:]) for row in sorted(stats_df.collect())
    }


def scan_months(
    spark: SparkSession,
    root: str,
    schema: StructType,
    periods: Collection[Period] | None = None,
) -> DataFrame:
    """Read the given months (all by default) without listing other partitions' files. Missing months are skipped.

    A month with a pending rewrite is read from its staging copy, so its data is always complete.
    """
    dfs, seen = [], set()
    for base_path in [*_list_pending_copies(spark, root), root]:
        folders = {
            p: folder
            for p, folder in list_month_folders(spark, base_path, periods).items()
            if p not in seen
        }
        if folders:
            reader = spark.read.schema(schema).options(
                basePath=base_path, pathGlobFilter="*.parquet"
            )
            dfs.append(reader.parquet(*folders.values()))
            seen.update(folders)
    return (
        reduce(DataFrame.union, dfs).selectExpr(*schema.names)
        if dfs
        else create_empty_df(spark, schema)
    )


def clone_session_for_per_file_tasks(spark: SparkSession) -> SparkSession:
    """Clone the session so that each task reads from a single file, and therefore a single month.

    Unless shuffled, the rows keep their sort order and can be written with ``in_order=True``. This avoids a
    sort, which would buffer all of them at about ten times their Parquet size.
    """
    settings = {
        "spark.sql.files.openCostInBytes": spark.conf.get(
            "spark.sql.files.maxPartitionBytes"
        ),
        # Spark adds its own sort on the partition columns unless a task stays below this many open writers.
        "spark.sql.maxConcurrentOutputFileWriters": 2,
    }
    return clone_session(spark, settings)


def overwrite_months(rows: DataFrame, root: str, in_order: bool = False) -> None:
    """Overwrite only the partitions present in ``rows``. For ``in_order``, see ``clone_session_for_per_file_tasks``."""
    _require_padded_folders(rows.sparkSession, root)
    _create_partitioned_writer(rows, in_order).mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    ).parquet(root)


def write_months(rows: DataFrame, root: str, periods: Collection[Period]) -> None:
    """Overwrite the given month partitions with ``rows``, leaving other partitions untouched.

    Dynamic partition overwrite skips months with no new rows, so those partitions are truncated explicitly.
    """
    spark = rows.sparkSession
    recover_pending_rewrites(spark, root, rows.schema)
    old_files = sample_files(spark, root, periods)
    overwrite_months(rows, root)
    for stale_file in (
        path for path in old_files.values() if storage.exists(spark, path)
    ):
        empty_df = create_empty_df(spark, rows.drop(*PERIOD_COLUMNS).schema)
        empty_df.write.mode("overwrite").parquet(storage.parent(stale_file))


def append_months(rows: DataFrame, root: str) -> None:
    """Append rows to their partitions. Call ``recover_pending_rewrites`` first if the table is ever rewritten."""
    _require_padded_folders(rows.sparkSession, root)
    storage.with_isolated_append(_create_partitioned_writer(rows)).parquet(root)


def rewrite_months(
    rows: DataFrame,
    root: str,
    repartition_fn: Callable[[DataFrame], DataFrame] | None = None,
    in_order: bool = False,
) -> None:
    """Overwrite month partitions with rows derived from those same partitions.

    Spark overwrites a partition by deleting its folder and moving the new one into place. A crash in between
    would lose data, so the rows are first written to a staging copy that readers and ``recover_pending_rewrites``
    fall back on. Call ``recover_pending_rewrites`` before reading the rows. ``repartition_fn`` optionally controls
    the output file layout. Set ``in_order`` to skip sorting rows that were read through
    ``clone_session_for_per_file_tasks`` and are still sorted.
    """
    spark = rows.sparkSession
    _require_padded_folders(spark, root)
    staging_folder = storage.ScratchFolder(spark, f"{root}/{_REWRITES}", "copy")
    _create_partitioned_writer(rows, in_order).mode("append").parquet(
        staging_folder.path
    )
    commit_marker = storage.ScratchFolder(spark, staging_folder.path, "_whole")
    staged_df = scan_months(spark, staging_folder.path, rows.schema)
    if repartition_fn:
        overwrite_months(repartition_fn(staged_df), root)
    else:
        overwrite_months(staged_df, root, in_order)
    # Remove the commit marker first so that a partially deleted copy is never treated as complete.
    commit_marker.remove()
    staging_folder.remove()


def recover_pending_rewrites(
    spark: SparkSession, root: str, schema: StructType
) -> None:
    """Complete any rewrites interrupted in a previous run. Staging copies are marked as applied, not deleted."""
    for staging_path in _list_pending_copies(spark, root):
        overwrite_months(scan_months(spark, staging_path, schema), root)
        storage.touch(spark, f"{staging_path}/_spent")
        log.warning(
            "finished an interrupted rewrite of %s; %s is no longer needed",
            root,
            staging_path,
        )


def _create_partitioned_writer(
    rows: DataFrame, in_order: bool = False
) -> DataFrameWriter:
    padded_df = rows.withColumn(
        "month", F.expr("lpad(string(month), greatest(length(string(month)), 2), '0')")
    )
    sort_cols = [*PERIOD_COLUMNS, *{"pickup_datetime"}.intersection(rows.columns)]
    sorted_df = padded_df if in_order else padded_df.sortWithinPartitions(sort_cols)
    return (
        storage.without_success_marker(sorted_df.write)
        .partitionBy(*PERIOD_COLUMNS)
        .option("compression", "snappy")
    )


def _require_padded_folders(spark: SparkSession, root: str) -> None:
    """Reject unpadded folders such as ``month=1``, since a write would create a duplicate partition for the month."""
    if unpadded := storage.glob(spark, f"{root}/year=*/month=[0-9]"):
        raise RidelakeError(f"month folders must have two digits, unlike {unpadded[0]}")


def _list_pending_copies(spark: SparkSession, root: str) -> list[str]:
    committed_paths = map(
        storage.parent, storage.glob(spark, f"{root}/{_REWRITES}/*/_whole-*")
    )
    return [
        path for path in committed_paths if not storage.exists(spark, f"{path}/_spent")
    ]
