"""File listings as DataFrames."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake import schemas, storage
from ridelake.functions.clock import to_utc_timestamp_ntz
from ridelake.operators.requests import HTTP_OK
from ridelake.sources.records import create_empty_df


def list_objects(
    spark: SparkSession, root: str, subpaths: Iterable[str] = ("",)
) -> DataFrame:
    """List the key (relative to ``root``), size and UTC modification time of each file visible to Spark.

    No files are opened. ``subpaths`` restricts the listing to specific files and folders under the root.
    """
    prefix = storage.qualify_path(spark, root).rstrip("/") + "/"
    paths = [
        prefix + subpath
        for subpath in subpaths
        if storage.exists(spark, prefix + subpath)
    ]
    if not paths:
        return create_empty_df(spark, schemas.LAKE_OBJECTS)
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(paths)
    )
    return files_df.select(
        F.substr("path", F.lit(len(prefix) + 1)).alias("object_key"),
        F.col("length").alias("size_bytes"),
        to_utc_timestamp_ntz(F.col("modificationTime")).alias("last_modified"),
    )


def list_source_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """List monthly source files in the format of a publisher availability check, reporting each as HTTP 200.

    A folder of part files is treated as a single monthly file with the folder's name.
    """
    filename = F.substring_index("object_key", "/", 1).alias("filename")
    sizes_df = (
        list_objects(spark, source_dir)
        .groupBy(filename)
        .agg(F.sum("size_bytes").alias("content_length"))
    )
    return sizes_df.withColumn("http_status", F.lit(HTTP_OK)).select(
        schemas.SOURCE_FILES.names
    )
