"""Readers and writers for data marts, each stored as a single Parquet file in its own folder."""

from pyspark.sql import DataFrame, SparkSession

from ridelake import storage
from ridelake.operators.marts import mart_order
from ridelake.schemas import MARTS
from ridelake.sources.records import create_empty_df


def write_mart(mart_df: DataFrame, root: str, name: str) -> None:
    """Overwrite a mart with a single file in the mart's sort order.

    One partition is enough: a mart has one row per platform, hour, borough or top zone, regardless of trip volume.
    """
    sorted_df = (
        mart_df.select(MARTS[name].names)
        .repartition(1)
        .sortWithinPartitions(*mart_order(name))
    )
    sorted_df.write.mode("overwrite").parquet(f"{root}/{name}")


def scan_mart(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read all of a mart's Parquet files, resolving columns by name. A missing mart yields an empty DataFrame."""
    path = f"{root}/{name}"
    if not storage.exists(spark, path):
        return create_empty_df(spark, MARTS[name])
    return spark.read.schema(MARTS[name]).parquet(
        path, pathGlobFilter="*.parquet", recursiveFileLookup=True
    )
