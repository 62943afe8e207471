"""End-to-end monthly load: validate, check the source, land, curate, update the marts and summarise."""

import logging
from collections.abc import Collection, Iterable
from dataclasses import dataclass, field, replace
from datetime import UTC, datetime

from pyspark.sql import DataFrame, Row, SparkSession

from ridelake import schemas
from ridelake.errors import JOB_FAILURES, RidelakeError, describe_error
from ridelake.layout import CURATED_LAYER, LOG_DOCUMENT, LOG_FOLDER, RAW_LAYER
from ridelake.operators.inventory import layer_summary
from ridelake.operators.requests import OK, requested_periods, validate_periods
from ridelake.period import Period
from ridelake.plans import curation, landing, marts
from ridelake.sources.lake import Lake
from ridelake.sources.ledger import MonthRecord
from ridelake.sources.listing import list_objects, list_source_files
from ridelake.sources.records import records_to_df

log = logging.getLogger(__name__)

DONE = "DONE"
NOT_PUBLISHED = "NOT_PUBLISHED"
ERROR = "ERROR"


@dataclass(frozen=True)
class MonthOutcome(MonthRecord):
    """One month's load result. ``failed_stage`` is set on ``ERROR``; ``skipped`` means already loaded."""

    outcome: str
    raw_rows: int = 0
    curated_rows: int = 0
    requests: int = 1
    skipped: bool = field(default=False, compare=False)
    failed_stage: str | None = None
    missing_column: str | None = None
    error: str | None = None


@dataclass(frozen=True)
class RefreshResult:
    """A run's outcome per month, with a storage summary of their raw and curated files and the ingest log."""

    months: list[MonthOutcome]
    files: list[Row]

    @property
    def succeeded(self) -> bool:
        return all(month.outcome == DONE for month in self.months)


def refresh_requests(
    lake: Lake, source: str, requests: DataFrame, source_files: DataFrame | None = None
) -> RefreshResult:
    """Load each distinct month that has a valid, confirmed operator request."""
    requested = requested_periods(
        validate_periods(requests).filter("confirmed")
    ).collect()
    request_counts = {Period(row.year, row.month): row.requests for row in requested}
    result = refresh_periods(lake, source, request_counts, source_files)
    return replace(
        result,
        months=[
            replace(month, requests=request_counts[month.period])
            for month in result.months
        ],
    )


def refresh_month(
    lake: Lake,
    source: str,
    year: int,
    month: int,
    source_files: DataFrame | None = None,
    redo: bool = False,
) -> RefreshResult:
    """Load one month; ``redo`` forces a reload. No other month's files are listed, read or written."""
    periods = [Period(year, month)]
    return refresh_periods(lake, source, periods, source_files, periods if redo else ())


def parse_period(spark: SparkSession, year_text: str, month_text: str) -> Period:
    """Parse a user-entered year and month. Raises ``RidelakeError`` with the reason if validation fails."""
    request = {
        "request_id": 0,
        "year_text": year_text,
        "month_text": month_text,
        "confirm_text": None,
        "requested_at": datetime.now(UTC).replace(tzinfo=None),
    }
    validated = validate_periods(
        records_to_df(spark, [request], schemas.PERIOD_REQUESTS)
    ).first()
    if validated.verdict != OK:
        raise RidelakeError(
            f"cannot load year {year_text!r}, month {month_text!r}: {validated.verdict}"
        )
    return Period(validated.year, validated.month)


def refresh_periods(
    lake: Lake,
    source: str,
    periods: Iterable[Period],
    source_files: DataFrame | None = None,
    redo: Collection[Period] = (),
) -> RefreshResult:
    """Run the pending stages for each month. Reruns are idempotent.

    ``source`` is the publisher's directory and ``source_files`` is the latest listing of published files;
    if omitted, the directory is listed. A failure in one month does not stop the others. A month that
    fails curation is landed again on the next run, since the publisher may have corrected the file.
    Months that are also in ``redo`` are fully reloaded even if already complete.
    """
    requested = sorted(set(periods))
    listing = (
        list_source_files(lake.spark, source) if source_files is None else source_files
    )
    sizes = {
        period: size
        for period, size in landing.get_published_sizes(listing).items()
        if period in requested
    }
    outcomes = {
        period: MonthOutcome(*period, NOT_PUBLISHED)
        for period in requested
        if period not in sizes
    }

    to_reload = sizes.keys() & redo
    landing.mark_for_reload(lake, to_reload)
    lake.ledger(curation.STAGE).forget(to_reload)

    landed_counts = {}
    for attempt in landing.land_periods(lake, source, sizes):
        if attempt.error:
            outcomes[attempt.period] = _build_error_outcome(
                attempt.period, landing.STAGE, attempt.error
            )
        else:
            landed_counts[attempt.period] = attempt.rows_landed

    curation_results = curation.backfill(
        lake, [period for period in requested if period not in outcomes], landed_counts
    )
    landing.mark_for_reload(
        lake, [result.period for result in curation_results if result.error]
    )
    outcomes |= {
        result.period: _outcome_from_curation(result) for result in curation_results
    }

    if curated := [period for period in requested if outcomes[period].outcome == DONE]:
        try:
            marts.update_marts(lake)
        except JOB_FAILURES as exc:
            log.error("could not update the marts: %s", describe_error(exc))
            outcomes |= {
                period: _build_error_outcome(period, marts.STAGE, describe_error(exc))
                for period in curated
            }

    file_stats = summarise_storage(lake, sizes).collect()
    for layer, year, month, count, size_mb in file_stats:
        log.info(
            "%s: %d files, %.1f MB",
            f"{layer} {Period(year, month)}" if year else layer,
            count,
            size_mb,
        )
    return RefreshResult([outcomes[period] for period in requested], file_stats)


def summarise_storage(lake: Lake, periods: Iterable[Period] | None = None) -> DataFrame:
    """Return file counts and MB for the ingest log and the given raw and curated months (default: all)."""
    folders = [""] if periods is None else [period.folder for period in periods]
    prefixes = [
        f"{layer}/{folder}"
        for layer in (RAW_LAYER, CURATED_LAYER)
        for folder in folders
    ]
    objects = list_objects(lake.spark, lake.root, [*prefixes, LOG_FOLDER, LOG_DOCUMENT])
    return layer_summary(objects).orderBy("layer", *schemas.PERIOD_COLUMNS)


def _outcome_from_curation(result: curation.CurationResult) -> MonthOutcome:
    if result.error:
        return replace(
            _build_error_outcome(result.period, curation.STAGE, result.error),
            missing_column=result.missing_column,
        )
    return MonthOutcome(
        *result.period,
        DONE,
        result.rows_read,
        result.rows_kept,
        skipped=result.status == curation.SKIPPED,
    )


def _build_error_outcome(period: Period, stage: str, error: str) -> MonthOutcome:
    return MonthOutcome(*period, ERROR, failed_stage=stage, error=error)
