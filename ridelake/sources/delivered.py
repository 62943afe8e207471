"""Type normalization for Parquet files written by other tools.

pandas writes nullable IDs as doubles, timestamps in nanoseconds, and all-null columns without a type.
Spark cannot read these with the declared schema, so the footer is inspected first and such columns are read in
their stored types and then converted. Timestamps keep their wall-clock value at microsecond precision.
"""

import re
from collections.abc import Iterable
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from ridelake import schemas, storage
from ridelake.functions.trips import nan_to_null
from ridelake.schemas import BIGINT, DOUBLE, STRING, TIMESTAMP_NTZ
from ridelake.session import clone_session

# Matches a top-level column in a footer schema, e.g. "optional int64 pickup_datetime (TIMESTAMP(NANOS,false));".
_PARQUET_COLUMN_PATTERN = re.compile(
    r"^  (?:optional|required) (\S+) (.+?)(?: \((\S+)\))?(?: = \d+)?;$", re.MULTILINE
)
_NANOSECONDS, _UNTYPED = "nanoseconds", "untyped"


@dataclass(frozen=True)
class FileTypes:
    """A file's column types, as (lowercase column name, Parquet type) pairs."""

    columns: frozenset[tuple[str, str]] = frozenset()

    @classmethod
    def of(cls, spark: SparkSession, path: str | None) -> Self:
        """Read column types from a Parquet footer. Without a path, the result is empty and converts nothing."""

        def resolve_type(physical: str, logical: str) -> str:
            if logical.startswith("TIMESTAMP(NANOS"):
                return _NANOSECONDS
            return _UNTYPED if logical == "UNKNOWN" else physical

        matches = (
            _PARQUET_COLUMN_PATTERN.findall(storage.read_parquet_schema(spark, path))
            if path
            else ()
        )
        return cls(
            frozenset(
                (name.lower(), resolve_type(physical, logical))
                for physical, name, logical in matches
            )
        )

    def lacking(self, column_names: Iterable[str]) -> list[str]:
        """Return the given columns that are missing from the file. All-null columns count as present."""
        return [name for name in column_names if name not in dict(self.columns)]

    def session(self, spark: SparkSession) -> SparkSession:
        """Return a session that can read the file, enabling ``nanosAsLong`` in a clone if needed."""
        if _NANOSECONDS in dict(self.columns).values():
            return clone_session(spark, {"spark.sql.legacy.parquet.nanosAsLong": True})
        return spark

    def as_stored(self, target_schema: StructType) -> StructType:
        """Return a read schema for the target columns that is compatible with their stored types."""
        return schemas.struct(
            **{f.name: self._stored_type(f.name, f.dataType) for f in target_schema}
        )

    def converted(self, df: DataFrame, target_schema: StructType) -> DataFrame:
        """Convert columns read with the ``as_stored`` schema to their target types."""
        mismatched = (
            f
            for f in target_schema
            if self._stored_type(f.name, f.dataType) != f.dataType
        )
        casts = {
            f.name: _convert_column(
                f.name, f.dataType, dict(self.columns)[f.name.lower()]
            )
            for f in mismatched
        }
        return df.withColumns(casts) if casts else df

    def _stored_type(self, name: str, target_type: DataType) -> DataType:
        parquet_type = dict(self.columns).get(name.lower())
        if parquet_type == _UNTYPED:
            return schemas.INT
        if parquet_type == _NANOSECONDS or (parquet_type, target_type) == (
            "int64",
            DOUBLE,
        ):
            return BIGINT
        return (
            DOUBLE
            if parquet_type in ("float", "double") and target_type == BIGINT
            else target_type
        )


def read_source_file(spark: SparkSession, path: str) -> DataFrame:
    """Read all columns of a Parquet file or folder of part files, converting them to types Spark can write."""
    file_types = FileTypes.of(spark, storage.any_parquet_file(spark, path))
    df = file_types.session(spark).read.parquet(path)
    parquet_types = dict(file_types.columns)
    declared_types = {field.name: field.dataType for field in schemas.RAW_TRIPS}
    target_types = {
        name: (
            TIMESTAMP_NTZ
            if parquet_types[name.lower()] == _NANOSECONDS
            else declared_types.get(name.lower(), STRING)
        )
        for name in df.columns
        if parquet_types.get(name.lower()) in (_NANOSECONDS, _UNTYPED)
    }
    return file_types.converted(df, schemas.struct(**target_types))


def _convert_column(name: str, target_type: DataType, parquet_type: str) -> Column:
    source_col = F.col(f"`{name}`")
    if parquet_type == _UNTYPED:
        return F.lit(None).cast(target_type)
    if parquet_type == _NANOSECONDS:
        micros = F.call_function(
            "div", source_col - F.pmod(source_col, 1000), F.lit(1000)
        )
        return (
            F.expr("TIMESTAMP_NTZ '1970-01-01'")
            + F.expr("INTERVAL 1 MICROSECOND") * micros
        )
    if target_type == BIGINT:
        value = nan_to_null(source_col)
        non_integer_error = F.raise_error(f"{name} holds a number that is not whole")
        return F.when(value != F.rint(value), non_integer_error).otherwise(
            value.cast(BIGINT)
        )
    return source_col.cast(target_type)
