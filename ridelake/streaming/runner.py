"""Shared streaming helpers for reading an input directory and passing its micro-batches to a sink."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from ridelake import schemas
from ridelake.sources.ingest_log import parse_log_texts
from ridelake.sources.lake import Lake


@dataclass(frozen=True)
class FileStreamSource:
    """An input directory that a stream monitors for new files.

    With ``poll_every`` (such as ``"5 minutes"``) the stream keeps running at that trigger interval. Without it,
    the stream processes the files added since its last run and stops. ``files_per_batch`` limits the batch size.
    """

    path: str
    poll_every: str | None = None
    files_per_batch: int | None = None

    def trips(self, spark: SparkSession) -> DataFrame:
        """Stream raw trips from Parquet files. ``year`` and ``month`` may be partition or data columns."""
        return (
            self._reader(spark)
            .schema(schemas.TRIPS)
            .parquet(self.path)
            .select(*schemas.TRIP_COLUMNS)
        )

    def log_entries(self, spark: SparkSession) -> DataFrame:
        """Stream load attempts from JSON Lines files, parsed with the load log schema."""
        lines = self._reader(spark).text(self.path)
        return parse_log_texts(lines.select("value", F.lit(False).alias("is_document")))

    def _reader(self, spark: SparkSession) -> DataStreamReader:
        rate_limit_options = (
            {"maxFilesPerTrigger": self.files_per_batch} if self.files_per_batch else {}
        )
        # By default Spark ignores files over a week older than the newest it has seen, which could skip copied files.
        return spark.readStream.options(maxFileAge="36500d", **rate_limit_options)


def start(
    stream_df: DataFrame,
    sink: Callable[[DataFrame], None],
    lake: Lake,
    source: FileStreamSource,
    name: str,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that passes each batch of ``stream_df`` to ``sink``, checkpointing in the lake under ``name``."""
    trigger = (
        {"processingTime": source.poll_every}
        if source.poll_every
        else {"availableNow": True}
    )
    writer = stream_df.writeStream.outputMode(output_mode).trigger(**trigger)
    checkpointed_writer = writer.option(
        "checkpointLocation", f"{lake.root}/metadata/_streams/{name}"
    )
    return checkpointed_writer.foreachBatch(lambda batch, _: sink(batch)).start()
