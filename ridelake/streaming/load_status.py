"""Maintain each month's current load status by streaming the load log."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from ridelake import schemas
from ridelake.operators.load_log import load_status
from ridelake.session import clone_session
from ridelake.sources.lake import Lake
from ridelake.sources.monthly import overwrite_months, scan_months
from ridelake.streaming.runner import FileStreamSource, start

# State is one row per month regardless of log size, and each state store partition costs a commit per batch.
_STATE_PARTITIONS = 8

_STORED = schemas.struct(
    schemas.PERIOD,
    attempts=schemas.BIGINT,
    errors=schemas.BIGINT,
    last_status=schemas.STRING,
    last_attempt_at=schemas.TIMESTAMP_NTZ,
    last_success_at=schemas.TIMESTAMP_NTZ,
)


def stream_load_status(lake: Lake, source: FileStreamSource) -> StreamingQuery:
    """Stream a directory of log files, such as ``lake.log``, and upsert the months that each batch changes.

    The table is partitioned by its key, so overwriting a month's partition acts as an upsert.
    """

    def upsert(batch: DataFrame) -> None:
        overwrite_months(batch, lake.load_status)

    stream_session = clone_session(
        lake.spark, {"spark.sql.shuffle.partitions": _STATE_PARTITIONS}
    )
    return start(
        load_status(source.log_entries(stream_session)),
        upsert,
        lake,
        source,
        "load_status",
        "update",
    )


def read_load_status(lake: Lake) -> DataFrame:
    """Read the current load status table."""
    return scan_months(lake.spark, lake.load_status, _STORED)
