"""Readers and writers for raw and curated trip files."""

from collections import defaultdict
from collections.abc import Collection, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ridelake import schemas, storage
from ridelake.errors import MissingDataError
from ridelake.functions.periods import in_periods
from ridelake.operators.tables import count_by_month, union_by_name
from ridelake.period import Period
from ridelake.schemas import PERIOD_COLUMNS
from ridelake.session import clone_session
from ridelake.sources.delivered import FileTypes
from ridelake.sources.monthly import (
    is_partitioned_by_month,
    list_month_folders,
    scan_months,
    list_stored_months,
    write_months,
)


class RawTrips:
    """Reader for the raw trips of the given months (all by default). A missing path yields an empty DataFrame.

    ``year`` and ``month`` may be data columns or partition columns. In a partitioned table, column types may
    differ between the partition ``folders``.
    """

    def __init__(
        self, spark: SparkSession, path: str, periods: Collection[Period] | None = None
    ):
        self._spark = spark
        self._path = path
        self._periods = periods
        self._is_flat = not is_partitioned_by_month(spark, path) and storage.exists(
            spark, path
        )
        self._flat_types = self._types_in(path) if self._is_flat else FileTypes()
        self.folders = {} if self._is_flat else list_month_folders(spark, path, periods)

    def types(self, period: Period) -> FileTypes:
        """Return the Parquet column types of a month's files."""
        return (
            self._types_in(self.folders[period])
            if period in self.folders
            else self._flat_types
        )

    def read(self, columns: Sequence[str] = schemas.TRIP_COLUMNS) -> DataFrame:
        """Read the given columns in their declared types. Columns missing from a file are null."""
        by_types = defaultdict(list)
        for period in self.folders:
            by_types[self.types(period)].append(period)
        session = reduce(
            lambda spark, types: types.session(spark), by_types, self._spark
        )
        dfs = [
            RawTrips(session, self._path, months).read_as(types, columns)
            for types, months in by_types.items()
        ]
        return union_by_name(*dfs) if dfs else self.read_as(self._flat_types, columns)

    def read_as(
        self, file_types: FileTypes, columns: Sequence[str] = schemas.TRIP_COLUMNS
    ) -> DataFrame:
        """Like ``read``, but assumes ``file_types``. The caller must filter to months stored with those types."""
        target_schema = StructType(
            [
                schemas.RAW_TRIPS[name]
                for name in dict.fromkeys([*columns, *PERIOD_COLUMNS])
            ]
        )
        raw_df = self._scan(
            file_types.session(self._spark), file_types.as_stored(target_schema)
        )
        return file_types.converted(raw_df, target_schema).drop(
            *set(PERIOD_COLUMNS).difference(columns)
        )

    def row_counts(self) -> dict[Period, int]:
        """Count rows per non-empty month, in chronological order. Corrupt files in partitions fail on a later read."""
        lenient_session = clone_session(
            self._spark, {"spark.sql.files.ignoreCorruptFiles": not self._is_flat}
        )
        return count_by_month(self._scan(lenient_session, schemas.PERIOD))

    def _scan(self, spark: SparkSession, schema: StructType) -> DataFrame:
        if not self._is_flat:
            return scan_months(spark, self._path, schema, self._periods)
        df = spark.read.schema(schema).parquet(self._path)
        return df if self._periods is None else df.filter(in_periods(self._periods))

    def _types_in(self, folder: str) -> FileTypes:
        return FileTypes.of(self._spark, storage.any_parquet_file(self._spark, folder))


def scan_trips(
    spark: SparkSession,
    path: str,
    columns: Sequence[str] = schemas.TRIP_COLUMNS,
    periods: Collection[Period] | None = None,
) -> DataFrame:
    """Read the selected columns of the ``RawTrips`` at ``path`` for the given months (all by default)."""
    return RawTrips(spark, path, periods).read(columns)


def scan_merged(
    spark: SparkSession, *paths: str, schema: StructType | None = None
) -> DataFrame:
    """Read Parquet files with different schemas into one DataFrame, without rebasing INT96 timestamps.

    Columns are resolved by name, and missing columns are null. Without an explicit ``schema``, the
    schemas in the file footers are merged.
    """
    reader = spark.read.option("int96RebaseMode", "CORRECTED")
    reader = reader.schema(schema) if schema else reader.option("mergeSchema", True)
    return union_by_name(*(reader.parquet(path) for path in paths))


def scan_period(
    spark: SparkSession, root: str, year: int | None = None, month: int | None = None
) -> DataFrame:
    """Read one month of curated trips if both ``year`` and ``month`` are given, otherwise all months.

    Raises ``MissingDataError`` if there are no files to read.
    """
    stored_months = list_stored_months(spark, root)
    if not stored_months:
        raise MissingDataError(f"no curated table in {root}")
    if year is None or month is None:
        return scan_months(spark, root, schemas.CURATED_TRIPS)
    if Period(year, month) not in stored_months:
        raise MissingDataError(f"no curated files for {Period(year, month)} in {root}")
    return scan_months(spark, root, schemas.CURATED_TRIPS, [Period(year, month)])


def write_curated(trips: DataFrame, root: str, periods: Collection[Period]) -> None:
    """Write curated trips as Snappy Parquet partitioned by year and month, overwriting only the given months."""
    write_months(trips.to(schemas.CURATED_TRIPS), root, periods)
