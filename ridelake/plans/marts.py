"""Full and incremental mart builds.

Both maintain the monthly totals table and derive the marts from it. Loading a month overwrites its totals,
so redelivery is idempotent. Only new trips from a stream are added to the existing totals.
"""

import logging
from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ridelake import storage
from ridelake.operators.marts import MEASURES, derive_mart, monthly_totals, preview
from ridelake.operators.tables import repartition_by_month
from ridelake.period import Period
from ridelake.plans.changes import AppendedTrips, ChangeSet, process_pending_changes
from ridelake.schemas import MARTS
from ridelake.session import run_concurrently
from ridelake.sources.lake import Lake
from ridelake.sources.ledger import LedgerEntry
from ridelake.sources.marts import scan_mart, write_mart
from ridelake.sources.monthly import list_month_folders, write_months
from ridelake.sources.trips import scan_period

log = logging.getLogger(__name__)

STAGE = "marts"
_PREVIEWED = ("platform_by_year", "top_zones_by_month")


@dataclass(frozen=True)
class MartBuildResult:
    """The marts written by a build, with the row count and schema of the source trips."""

    marts: dict[str, DataFrame]
    trips: int
    schema: StructType

    def previews(self) -> dict[str, DataFrame]:
        """Return the first 20 rows of the platform and zone marts."""
        return {name: preview(self.marts[name], name) for name in _PREVIEWED}


def build_marts(
    lake: Lake, year: int | None = None, month: int | None = None
) -> MartBuildResult:
    """Rebuild all four marts in a single pass over the curated trips.

    If both ``year`` and ``month`` are given, only that month is read and its marts are written to
    ``lake.month_marts`` to avoid overwriting the dashboard's. Raises ``MissingDataError`` if there are
    no curated files to read.
    """
    trips = scan_period(lake.spark, lake.curated, year, month)
    if year is None or month is None:
        root = lake.marts
        update_marts(lake, everything=True)
    else:
        root = lake.month_marts
        write_marts(monthly_totals(trips), root)

    marts = {name: scan_mart(lake.spark, root, name) for name in MARTS}
    trip_count = (
        marts["platform_by_year"].agg(F.zeroifnull(F.sum("total_trips"))).first()[0]
    )
    result = MartBuildResult(marts, trip_count, trips.schema)
    log.info(
        "built the marts in %s from %d trips with schema\n%s",
        root,
        trip_count,
        trips.schema.treeString(),
    )
    if log.isEnabledFor(logging.INFO):
        for name, df in result.previews().items():
            log.info("%s\n%s", name, df.toPandas().to_string(index=False))
    return result


def update_marts(
    lake: Lake, appended: AppendedTrips | None = None, everything: bool = False
) -> list[Period]:
    """Update the marts incrementally, reading only changed curated months or the trips ``appended`` to them.

    Returns the changed months. Nothing is written if there are no changes and all marts exist.
    """
    if everything:
        # This also clears the totals for months that are missing from the curated table.
        lake.ledger(STAGE).record(
            LedgerEntry(*period)
            for period in list_month_folders(lake.spark, lake.totals)
        )

    def merge_changes(changes: ChangeSet) -> None:
        changes.apply(monthly_totals, lake.totals, MEASURES)
        write_marts(lake.read_totals(), lake.marts)
        log.info("merged %d months into the marts", len(changes.periods))

    changed_periods = process_pending_changes(
        lake, STAGE, merge_changes, appended, everything
    )
    if not all(
        storage.any_parquet_file(lake.spark, f"{lake.marts}/{name}") for name in MARTS
    ):
        write_marts(lake.read_totals(), lake.marts)
    return changed_periods


def merge_into_marts(
    lake: Lake, curated: DataFrame, periods: Collection[Period]
) -> None:
    """Upsert complete months of curated trips into the monthly totals, then refresh the marts."""
    write_months(repartition_by_month(monthly_totals(curated)), lake.totals, periods)
    write_marts(lake.read_totals(), lake.marts)
    log.info("merged %d months into the marts", len(periods))


def write_marts(totals: DataFrame, root: str) -> None:
    """Derive and overwrite all four marts, caching the monthly totals so they are evaluated once."""
    # Totals scale with months and zone names, not trip count. A single partition avoids a shuffle per mart.
    cached_totals = totals.repartition(1).persist()

    def derive_and_write(name: str) -> None:
        write_mart(derive_mart(cached_totals.coalesce(1), name), root, name)

    try:
        cached_totals.count()
        run_concurrently(cached_totals.sparkSession, derive_and_write, MARTS)
    finally:
        cached_totals.unpersist()
