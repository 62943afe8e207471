"""Incrementally update derived tables from the curated table, at a cost proportional to the change.

Writers register the months they modify, which increments those months' versions. Each derived table
records the versions it has processed, so change detection does not need to list data files.
"""

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.functions.periods import in_periods
from ridelake.operators.tables import rebalance_by_month, repartition_by_month
from ridelake.period import Period
from ridelake.scratch import IntermediateTables
from ridelake.sources.lake import Lake
from ridelake.sources.ledger import LedgerEntry
from ridelake.sources.monthly import (
    append_months,
    list_month_folders,
    scan_months,
    list_stored_months,
    write_months,
)

# Number of changes to a month between compactions of its appended partial aggregates.
_CHANGES_PER_FOLD = 32


class AppendedTrips(NamedTuple):
    """All trips added by the latest registered change to ``periods``."""

    trips: DataFrame
    periods: Collection[Period]


@dataclass(frozen=True)
class ChangeSet:
    """The months of a derived table to recompute (``replaced``) or only append to (``extended``)."""

    lake: Lake
    replaced: list[Period]
    extended: list[Period]
    due_for_folding: list[Period]
    appended: AppendedTrips | None

    @property
    def periods(self) -> list[Period]:
        return sorted(self.replaced + self.extended)

    def apply(
        self,
        transform: Callable[[DataFrame], DataFrame],
        root: str,
        measures: Sequence[str] = (),
    ) -> None:
        """Update a month-partitioned table built by applying ``transform`` to trips in any number of batches.

        ``measures`` names the additive columns, which readers sum while grouping by all other columns.
        """

        def partition(df: DataFrame, periods: list[Period]) -> DataFrame:
            return (
                repartition_by_month(df)
                if measures and len(periods) > 1
                else rebalance_by_month(df, periods)
            )

        if self.replaced:
            write_months(
                partition(
                    transform(self.lake.read_curated(self.replaced)), self.replaced
                ),
                root,
                self.replaced,
            )
        if self.extended:
            increment = transform(self.appended.trips.filter(in_periods(self.extended)))
            append_months(partition(increment, self.extended), root)
            if measures and self.due_for_folding:
                self._fold(
                    scan_months(
                        self.lake.spark, root, increment.schema, self.due_for_folding
                    ),
                    root,
                    measures,
                )

    def _fold(self, df: DataFrame, root: str, measures: Sequence[str]) -> None:
        compacted = df.groupBy(df.drop(*measures).columns).agg(
            *(F.sum(name).alias(name) for name in measures)
        )
        with IntermediateTables() as intermediates:
            write_months(intermediates.store(compacted), root, self.due_for_folding)


def process_pending_changes(
    lake: Lake,
    stage: str,
    update: Callable[[ChangeSet], None],
    appended: AppendedTrips | None = None,
    everything: bool = False,
) -> list[Period]:
    """Call ``update`` with the curated months whose current version this stage has not processed.

    A month is appended to if the ``appended`` trips are its only unprocessed change. Versions are recorded
    only after ``update`` returns, so an interrupted update leads to a recompute and nothing is double-counted.
    ``everything`` forces a full refresh, for use after external writes. Returns the changed months.
    """
    ledger = lake.ledger(stage)
    if everything:
        ledger.record(
            LedgerEntry(*period)
            for period in {
                *ledger.finished,
                *list_stored_months(lake.spark, lake.curated),
            }
        )

    processed = {period: entry.version for period, entry in ledger.finished.items()}
    current = (
        dict.fromkeys([*processed, *list_month_folders(lake.spark, lake.curated)], 0)
        | lake.versions()
    )
    changed = sorted(
        period for period in current if processed.get(period) != current[period]
    )
    to_append = [
        p
        for p in changed
        if appended and p in appended.periods and processed.get(p) == current[p] - 1
    ]
    if changed:
        to_replace = [period for period in changed if period not in to_append]
        to_compact = [
            period for period in to_append if current[period] % _CHANGES_PER_FOLD == 0
        ]
        update(ChangeSet(lake, to_replace, to_append, to_compact, appended))
        ledger.record(
            LedgerEntry(*period, version=current[period]) for period in changed
        )
    return changed
