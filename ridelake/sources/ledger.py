"""Tracks which months each pipeline stage has completed.

Data files alone cannot distinguish a completed month from the partial output of a failed job. A stage records
an entry only after a month is fully written, and months without an entry are reprocessed.
"""

import json
from collections.abc import Collection, Iterable
from dataclasses import asdict, dataclass
from threading import Lock

from pyspark.sql import SparkSession

from ridelake import storage
from ridelake.period import Period


@dataclass(frozen=True)
class MonthRecord:
    """Base class for per-month job metadata."""

    year: int
    month: int

    @property
    def period(self) -> Period:
        return Period(self.year, self.month)


@dataclass(frozen=True)
class LedgerEntry(MonthRecord):
    """A completed month's row counts, active source revision and curated data version."""

    rows_read: int | None = None
    rows_kept: int | None = None
    revision: int | None = None
    version: int | None = None


class Ledger:
    """Completion state for one stage. ``finished`` maps each month to its latest entry.

    Every update writes a full snapshot to a new numbered JSON file, so updates are atomic.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path
        self._lock = Lock()
        latest_path = storage.glob_last(spark, f"{path}/state-*.json")
        state = (
            json.loads(storage.read_text(spark, latest_path))
            if latest_path
            else {"number": 0, "months": []}
        )
        self._number = state["number"]
        entries = (LedgerEntry(**fields) for fields in state["months"])
        self.finished: dict[Period, LedgerEntry] = {
            entry.period: entry for entry in entries
        }

    def record(self, entries: Iterable[LedgerEntry]) -> None:
        """Upsert entries by month."""
        with self._lock:
            self._store(self.finished | {entry.period: entry for entry in entries})

    def forget(self, periods: Collection[Period]) -> None:
        """Remove the entries for the given months so that they are reprocessed."""
        with self._lock:
            self._store(
                {
                    period: entry
                    for period, entry in self.finished.items()
                    if period not in periods
                }
            )

    def _store(self, entries: dict[Period, LedgerEntry]) -> None:
        if entries != self.finished:
            snapshot_id = self._number + 1
            state = {
                "number": snapshot_id,
                "months": [asdict(entries[period]) for period in sorted(entries)],
            }
            storage.write_text_atomic(
                self._spark,
                f"{self._path}/state-{snapshot_id:09d}.json",
                json.dumps(state),
            )
            self._number, self.finished = snapshot_id, entries
