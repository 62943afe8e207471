"""Table paths and accessors for a data lake."""

import logging
from collections.abc import Collection
from dataclasses import replace
from threading import Lock
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from ridelake import schemas, storage
from ridelake.errors import MissingDataError
from ridelake.layout import (
    CURATED_LAYER,
    LOG_DOCUMENT,
    LOG_FOLDER,
    MART_LAYER,
    RAW_LAYER,
)
from ridelake.operators.tables import union_by_name
from ridelake.operators.zones import require_unique_ids
from ridelake.period import Period
from ridelake.scratch import create_scratch_folder
from ridelake.sources.ingest_log import scan_ingest_log
from ridelake.sources.ledger import LedgerEntry, Ledger
from ridelake.sources.marts import scan_mart
from ridelake.sources.monthly import recover_pending_rewrites, scan_months
from ridelake.sources.zones import scan_zones, write_zones

log = logging.getLogger(__name__)

_VERSIONS_FOLDER = "versions"


class Lake:
    """A data lake under a single root folder. ``raw`` overrides the location of the raw trips."""

    def __init__(self, spark: SparkSession, root: str, raw: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.raw = raw or f"{self.root}/{RAW_LAYER}"
        self.curated = f"{self.root}/{CURATED_LAYER}"
        self.totals = f"{self.root}/totals"
        self.marts = f"{self.root}/{MART_LAYER}"
        self.month_marts = f"{self.root}/{MART_LAYER}_month"
        self.dashboard = f"{self.root}/dashboard"
        self.zones = f"{self.root}/zones"
        self.quarantine = f"{self.root}/quarantine"
        self.route_sketches = f"{self.root}/route_sketches"
        self.models = f"{self.root}/models"
        self.log = f"{self.root}/{LOG_FOLDER}"
        self.load_status = f"{self.root}/live/load_status"
        self.hourly_demand = f"{self.root}/live/hourly_demand"
        self.hourly_contributions = f"{self.root}/live/hourly_contributions"
        self.untimely_trips = f"{self.root}/live/untimely_trips"
        self._announcing = Lock()

    @classmethod
    def fresh(cls, spark: SparkSession, raw: str | None = None) -> Self:
        """Create an empty lake in scratch storage that is deleted when the application exits."""
        folder = create_scratch_folder(spark, "lake")
        folder.remove_at_exit()
        lake = cls(spark, folder.path, raw)
        log.info("new lake at %s", lake.root)
        return lake

    def ledger(self, stage: str) -> Ledger:
        """Load a stage's current ledger of completed months from storage."""
        return Ledger(self.spark, f"{self.root}/metadata/finished/{stage}")

    def versions(self) -> dict[Period, int]:
        """Return the version of each curated month, as incremented by ``announce_change``."""
        return {
            period: entry.version
            for period, entry in self.ledger(_VERSIONS_FOLDER).finished.items()
        }

    def announce_change(self, periods: Collection[Period]) -> None:
        """Increment these months' versions to invalidate derived tables. For crash safety, call before writing."""
        with self._announcing:
            ledger = self.ledger(_VERSIONS_FOLDER)
            entries = (
                ledger.finished.get(period, LedgerEntry(*period, version=0))
                for period in periods
            )
            ledger.record(
                replace(entry, version=entry.version + 1) for entry in entries
            )

    def recover(self) -> None:
        """Complete any curated partition rewrites that were interrupted in a previous run."""
        recover_pending_rewrites(self.spark, self.curated, schemas.CURATED_TRIPS)

    def read_curated(self, periods: Collection[Period] | None = None) -> DataFrame:
        """Read curated trips for the given months (all by default)."""
        return scan_months(self.spark, self.curated, schemas.CURATED_TRIPS, periods)

    def read_totals(self) -> DataFrame:
        """Read the monthly totals from which the marts are derived."""
        return scan_months(self.spark, self.totals, schemas.MONTHLY_TOTALS)

    def read_mart(self, name: str) -> DataFrame:
        """Read a mart, or return an empty DataFrame if it has not been built."""
        return scan_mart(self.spark, self.marts, name)

    def read_log(self) -> DataFrame:
        """Read all ingestion attempts from the lake's JSON Lines log and any JSON document from another loader."""
        return union_by_name(
            scan_ingest_log(self.spark, self.log, multiline=False),
            scan_ingest_log(self.spark, f"{self.root}/{LOG_DOCUMENT}"),
        )

    def read_zones(self) -> DataFrame:
        """Read the latest committed version of the zone lookup table."""
        commit_markers = storage.glob(self.spark, f"{self.zones}/edition-*/_whole")
        if not commit_markers:
            raise MissingDataError(f"no zone list in {self.zones}; import one first")
        return scan_zones(self.spark, storage.parent(commit_markers[-1]))

    def store_zones(self, zones_df: DataFrame) -> None:
        """Write a new version of the zone lookup table, rejecting it if it has duplicate IDs.

        The commit marker is written last, so readers still see the previous version after an interrupted write.
        """
        require_unique_ids(zones_df)
        version_paths = storage.glob(self.spark, f"{self.zones}/edition-*")
        next_version = (
            int(version_paths[-1].rpartition("-")[2]) + 1 if version_paths else 1
        )
        folder = f"{self.zones}/edition-{next_version:06d}"
        write_zones(zones_df, folder)
        storage.touch(self.spark, f"{folder}/_whole")
