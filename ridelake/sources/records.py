"""Helpers for building small DataFrames from job metadata, with at most one row per month."""

from collections.abc import Iterable, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame with the given schema that the optimizer can prune from the plan."""
    return (
        spark.range(1)
        .select([F.lit(None).cast(f.dataType).alias(f.name) for f in schema])
        .limit(0)
    )


def records_to_df(
    spark: SparkSession, records: Iterable[Mapping], schema: StructType
) -> DataFrame:
    """Build a DataFrame from the ``schema`` fields of each record. Uses Arrow to avoid starting Python workers."""
    records = list(records)
    if not records:
        return create_empty_df(spark, schema)
    columns = {name: [record[name] for record in records] for name in schema.names}
    return spark.createDataFrame(pa.table(columns), schema)
