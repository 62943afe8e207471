"""Landing: copy the publisher's monthly files into the raw layer and log every attempt."""

import logging
import time
from collections.abc import Iterable, Mapping
from dataclasses import asdict, dataclass, replace
from datetime import UTC, datetime
from itertools import batched

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from ridelake import schemas, storage
from ridelake.errors import JOB_FAILURES, MissingDataError, describe_error
from ridelake.operators.load_log import ERROR, SUCCESS
from ridelake.operators.requests import published_files
from ridelake.period import Period
from ridelake.session import run_concurrently
from ridelake.sources.delivered import read_source_file
from ridelake.sources.ingest_log import append_ingest_log
from ridelake.sources.lake import Lake
from ridelake.sources.ledger import LedgerEntry, MonthRecord
from ridelake.sources.records import records_to_df

log = logging.getLogger(__name__)

STAGE = "landing"
ATTEMPT_SCHEMA = schemas.struct(
    schemas.PERIOD,
    filename=schemas.STRING,
    status=schemas.STRING,
    rows_landed=schemas.BIGINT,
    file_size_mb=schemas.DOUBLE,
    duration_s=schemas.DOUBLE,
    ingested_at=schemas.STRING,
    error=schemas.STRING,
)


@dataclass(frozen=True)
class LoadAttempt(MonthRecord):
    """One entry in the load log."""

    filename: str
    status: str
    rows_landed: int
    file_size_mb: float | None
    duration_s: float
    ingested_at: str
    error: str | None


def get_published_sizes(source_files: DataFrame) -> dict[Period, float | None]:
    """Return each published month's reported file size in megabytes, in chronological order."""
    files = published_files(source_files).collect()
    return dict(sorted((Period(file.year, file.month), file.size_mb) for file in files))


def land_periods(
    lake: Lake,
    source: str,
    sizes: Mapping[Period, float | None],
    files_at_once: int = 16,
) -> list[LoadAttempt]:
    """Land each month in ``sizes`` from the ``source`` directory and return the load attempts.

    Months that are already landed are skipped. Each file is a separate Spark job, so it keeps its own
    schema, is timed separately and fails independently. Progress is checkpointed after each batch of
    ``files_at_once`` files.
    """
    ledger = lake.ledger(STAGE)
    pending = [
        period
        for period in sizes
        if not _is_landed(lake, period, ledger.finished.get(period))
    ]
    attempts = []
    for batch in batched(pending, files_at_once):
        results = run_concurrently(
            lake.spark,
            lambda p: _copy_to_raw(lake, source, p, sizes[p]),
            batch,
            files_at_once,
        )
        batch_attempts = _validate_row_counts(results)
        append_ingest_log(
            records_to_df(
                lake.spark, map(asdict, batch_attempts), ATTEMPT_SCHEMA
            ).coalesce(1),
            lake.log,
        )
        successful = (
            attempt for attempt in batch_attempts if attempt.status == SUCCESS
        )
        ledger.record(
            LedgerEntry(*attempt.period, rows_kept=attempt.rows_landed)
            for attempt in successful
        )
        attempts += batch_attempts
    return attempts


def mark_for_reload(lake: Lake, periods: Iterable[Period]) -> None:
    """Force the next load to land these months again, even if they already exist in the raw layer."""
    lake.ledger(STAGE).record(
        LedgerEntry(*period, rows_kept=None) for period in periods
    )


def _is_landed(lake: Lake, period: Period, entry: LedgerEntry | None) -> bool:
    """Check the ledger entry or, without one, whether another loader copied the source file into the raw layer."""
    if entry:
        return entry.rows_kept is not None
    return storage.exists(lake.spark, f"{lake.raw}/{period.folder}/{period.filename}")


def _copy_to_raw(
    lake: Lake, source: str, period: Period, size_mb: float | None
) -> LoadAttempt:
    file_path = f"{source}/{period.filename}"
    start_time = time.monotonic()
    error = None
    metrics, row_count = Observation(), 0
    try:
        if not storage.exists(lake.spark, file_path):
            raise MissingDataError(f"{file_path} does not exist")
        source_df = read_source_file(lake.spark, file_path).observe(
            metrics, F.expr("count(*) AS landed")
        )
        storage.without_success_marker(source_df.write).parquet(
            f"{lake.raw}/{period.folder}", "overwrite"
        )
        row_count = metrics.get["landed"]
    except JOB_FAILURES as exc:
        error = describe_error(exc)
    return LoadAttempt(
        *period,
        filename=period.filename,
        status=ERROR if error else SUCCESS,
        rows_landed=row_count,
        file_size_mb=size_mb,
        duration_s=time.monotonic() - start_time,
        ingested_at=datetime.now(UTC).replace(tzinfo=None).isoformat(),
        error=error,
    )


def _validate_row_counts(attempts: list[LoadAttempt]) -> list[LoadAttempt]:
    """Validate each attempt using the row count observed during the write. An empty file is a failed load."""
    results = []
    for attempt in attempts:
        if attempt.rows_landed:
            results.append(attempt)
            log.info("landed %s: %d rows", attempt.period, attempt.rows_landed)
        else:
            results.append(
                replace(
                    attempt,
                    status=ERROR,
                    error=attempt.error or "the file holds no rows",
                )
            )
            log.error("could not land %s: %s", attempt.period, results[-1].error)
    return results
