"""Curate raw data month by month, skipping completed months and isolating failures.

Each month is a separate Spark job, and several run concurrently. A month's trips are shuffled once, for
deduplication, and written without repartitioning. Each month is recorded in the ledger or fails independently.
"""

import logging
from collections.abc import Collection, Iterable, Mapping
from dataclasses import dataclass
from functools import cache

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from ridelake import storage
from ridelake.errors import (
    JOB_FAILURES,
    MissingColumnsError,
    MissingDataError,
    RidelakeError,
    describe_error,
)
from ridelake.functions.periods import in_periods
from ridelake.functions.text import parse_pickup_text
from ridelake.operators.cleaning import clean_trips, curate_trips
from ridelake.operators.reissues import latest_revisions, select_revisions
from ridelake.operators.tables import count_by_month
from ridelake.period import Period
from ridelake.schemas import IDENTITY_COLUMNS
from ridelake.session import run_concurrently
from ridelake.sources.lake import Lake
from ridelake.sources.ledger import LedgerEntry, MonthRecord
from ridelake.sources.monthly import list_month_folders, sample_files
from ridelake.sources.trips import RawTrips, write_curated

log = logging.getLogger(__name__)

STAGE = "curation"

CURATED = "CURATED"
SKIPPED = "SKIPPED"
ERROR = "ERROR"


@dataclass(frozen=True)
class CurationResult(MonthRecord):
    """The outcome of curating one month. ``had_leftovers`` is true if an earlier run left files in its partition."""

    status: str
    rows_read: int = 0
    rows_kept: int = 0
    bad_times: int = 0
    had_leftovers: bool = False
    missing_column: str | None = None
    error: str | None = None


def raw_months(lake: Lake) -> list[Period]:
    """Return the months in the raw layer in chronological order."""
    raw = RawTrips(lake.spark, lake.raw)
    return sorted(raw.folders or raw.row_counts())


def backfill(
    lake: Lake,
    periods: Iterable[Period] | None = None,
    landed_counts: Mapping[Period, int] | None = None,
) -> list[CurationResult]:
    """Curate the given months of the raw layer (all by default) and return a result for each.

    A month with no raw rows, an unreadable file or a missing column is an ``ERROR``. An unpartitioned raw
    layer should be sorted by month so that each job can skip the other months' rows.
    ``landed_counts`` gives the row counts of months the caller has just written, to avoid recounting them.
    """
    run = _CurationRun(lake)
    requested = set(
        list_month_folders(lake.spark, lake.raw) if periods is None else periods
    )
    full_scan = periods is None and not requested
    raw = RawTrips(
        lake.spark, lake.raw, None if full_scan else requested - run.finished.keys()
    )
    known_counts = {
        period: count
        for period, count in (landed_counts or {}).items()
        if period in raw.folders
    }
    uncounted = (
        RawTrips(lake.spark, lake.raw, raw.folders.keys() - known_counts.keys())
        if known_counts
        else raw
    )
    rows_read = known_counts | uncounted.row_counts()
    requested |= rows_read.keys()
    # Months with the same file schema share a query plan, which is much cheaper than building one per month.
    get_curation_plan = cache(
        lambda column_types: curate_trips(raw.read_as(column_types), run.zones)
    )

    def validate_and_plan(period: Period) -> DataFrame:
        if period in raw.folders and storage.exists(
            lake.spark, f"{raw.folders[period]}/_temporary"
        ):
            raise MissingDataError("not wholly landed")
        column_types = raw.types(period)
        if period not in rows_read:
            raise MissingDataError("no raw rows")
        if missing_columns := column_types.lacking(IDENTITY_COLUMNS):
            raise MissingColumnsError(missing_columns)
        return get_curation_plan(column_types)

    results = run.skip(requested & run.finished.keys())
    trips_by_period = {}
    for period in requested - run.finished.keys():
        try:
            trips_by_period[period] = validate_and_plan(period)
        except JOB_FAILURES as exc:
            results.append(_build_error_result(period, exc))
    return _report_results(results + run.store(trips_by_period, rows_read))


def backfill_legacy(lake: Lake, legacy_trips: DataFrame) -> list[CurationResult]:
    """Curate every month of legacy raw data, where ``pickup_datetime`` is a string.

    If an otherwise valid trip has an unparseable timestamp, its whole month is an ``ERROR`` and is not
    written. Unparseable timestamps are ignored on rows that cleaning would drop anyway.
    """
    run = _CurationRun(lake)
    rows_read = count_by_month(legacy_trips)
    pending = rows_read.keys() - run.finished.keys()
    pickup_time = parse_pickup_text(F.col("pickup_datetime"))
    invalid_counts = count_by_month(
        clean_trips(legacy_trips.filter(in_periods(pending) & pickup_time.isNull()))
    )
    error_results = [
        CurationResult(
            *period,
            ERROR,
            rows_read[period],
            bad_times=count,
            error="unreadable pickup times",
        )
        for period, count in invalid_counts.items()
    ]
    trips = curate_trips(
        legacy_trips.withColumn("pickup_datetime", pickup_time), run.zones
    )
    write_results = run.store(
        dict.fromkeys(pending - invalid_counts.keys(), trips), rows_read
    )
    return _report_results(
        run.skip(rows_read.keys() - pending) + error_results + write_results
    )


def replace_reissued(lake: Lake, reissued_trips: DataFrame) -> list[CurationResult]:
    """Overwrite each reissued month with its latest revision's clean trips, if newer than the applied revision.

    A month whose reissue has no valid rows ends up empty. Other partitions are not modified.
    """
    run = _CurationRun(lake)
    applied = {
        p: entry.revision
        for p, entry in run.finished.items()
        if entry.revision is not None
    }
    latest = latest_revisions(reissued_trips)
    pending = {
        p: revision
        for p, revision in latest.items()
        if p not in applied or revision > applied[p]
    }
    trips = select_revisions(reissued_trips, pending)
    write_results = run.store(
        dict.fromkeys(pending, curate_trips(trips, run.zones)),
        count_by_month(trips),
        pending,
    )
    return _report_results(run.skip(latest.keys() - pending.keys()) + write_results)


def require_curated(months: list[CurationResult]) -> list[CurationResult]:
    """Raise ``RidelakeError`` if any month failed, for callers that need the complete table."""
    if failed := [result for result in months if result.status == ERROR]:
        raise RidelakeError(
            f"{len(failed)} months failed, first {failed[0].period}: {failed[0].error}"
        )
    return months


class _CurationRun:
    """Shared state for one curation run: the lake, its zone lookup table and its ledger."""

    def __init__(self, lake: Lake):
        self.lake = lake
        self.zones = lake.read_zones()
        self._ledger = lake.ledger(STAGE)
        self.finished = dict(self._ledger.finished)

    def skip(self, periods: Collection[Period]) -> list[CurationResult]:
        entries = (self.finished[period] for period in periods)
        return [
            CurationResult(*entry.period, SKIPPED, entry.rows_read, entry.rows_kept)
            for entry in entries
        ]

    def store(
        self,
        trips_by_period: Mapping[Period, DataFrame],
        rows_read: Mapping[Period, int],
        revisions: Mapping[Period, int] | None = None,
    ) -> list[CurationResult]:
        """Write each month's curated partition, marking it finished only after the write succeeds.

        The month predicate is pushed down through deduplication to the scan, so each job reads only its month.
        """
        lake = self.lake
        lake.recover()
        existing = sample_files(lake.spark, lake.curated, trips_by_period)
        lake.announce_change(trips_by_period)

        def write_month(period: Period) -> CurationResult:
            metrics = Observation()
            trips = (
                trips_by_period[period]
                .filter(in_periods([period]))
                .observe(metrics, F.expr("count(*) AS kept"))
            )
            try:
                write_curated(trips, lake.curated, [period])
                entry = LedgerEntry(
                    *period,
                    rows_read[period],
                    metrics.get["kept"],
                    (revisions or {}).get(period),
                )
                self._ledger.record([entry])
            except JOB_FAILURES as exc:
                return _build_error_result(period, exc)
            return CurationResult(
                *period,
                CURATED,
                entry.rows_read,
                entry.rows_kept,
                had_leftovers=period in existing,
            )

        return run_concurrently(lake.spark, write_month, sorted(trips_by_period))


def _build_error_result(period: Period, exc: Exception) -> CurationResult:
    missing_columns = exc.columns if isinstance(exc, MissingColumnsError) else None
    return CurationResult(
        *period, ERROR, missing_column=missing_columns, error=describe_error(exc)
    )


def _report_results(results: Iterable[CurationResult]) -> list[CurationResult]:
    sorted_results = sorted(results, key=lambda result: result.period)
    for result in sorted_results:
        if result.status == CURATED:
            log.info(
                "curated %s: read %d rows, kept %d",
                result.period,
                result.rows_read,
                result.rows_kept,
            )
    for error in dict.fromkeys(
        result.error for result in sorted_results if result.error
    ):
        months = ", ".join(
            str(result.period) for result in sorted_results if result.error == error
        )
        log.error("could not curate %s: %s", months, error)
    return sorted_results
