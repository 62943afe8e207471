"""Curated table maintenance: reissues, zone lookup updates, compaction and quarantine."""

import logging
import math
from dataclasses import dataclass
from itertools import accumulate, chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelake import schemas
from ridelake.functions.periods import period_ordinal
from ridelake.operators.quality import rejected_rows, count_trip_copies
from ridelake.operators.tables import count_by_month, rebalance_by_month
from ridelake.operators.zones import (
    OK,
    join_pickup_zone,
    merge_zone_lists,
    count_stale_pickup_names,
)
from ridelake.period import Period
from ridelake.plans.curation import CurationResult, replace_reissued
from ridelake.plans.marts import update_marts
from ridelake.scratch import materialize
from ridelake.session import fits_broadcast
from ridelake.sources.lake import Lake
from ridelake.sources.ledger import MonthRecord
from ridelake.sources.monthly import (
    clone_session_for_per_file_tasks,
    get_month_file_stats,
    rewrite_months,
    scan_months,
    write_months,
)
from ridelake.sources.zones import parse_zone_lines

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class CompactionResult(MonthRecord):
    """A month's data file count before and after compaction."""

    files_before: int
    files_after: int


def apply_reissues(lake: Lake, reissued: DataFrame) -> list[CurationResult]:
    """Overwrite the reissued months in the curated table, then update the marts."""
    results = replace_reissued(lake, reissued)
    update_marts(lake)
    return results


def upsert_zone_list(lake: Lake, lines: DataFrame) -> DataFrame:
    """Upsert CSV lines into the zone lookup table and return every zone with its ``change``.

    Invalid lines and lines with duplicate IDs are quarantined in ``ZONES/refused`` with a ``reason``.
    """
    parsed = materialize(parse_zone_lines(lines))
    verdict = F.col("verdict")
    rejected = parsed.filter(verdict != OK).select(
        "line_no", "line_text", verdict.alias("reason")
    )
    rejected.write.mode("overwrite").parquet(f"{lake.zones}/refused")
    merged = materialize(
        merge_zone_lists(lake.read_zones(), parsed.filter(verdict == OK))
    )
    lake.store_zones(merged)
    return merged


def restate_pickup_zones(lake: Lake) -> DataFrame:
    """Update pickup zone and borough names on curated trips from the zone lookup, then update the marts.

    Only months with stale names are rewritten, file by file and preserving row order. Returns the old
    and new names and the ``trips_restated`` count for each changed location.
    """
    lake.recover()
    zones = lake.read_zones()
    stale_counts = materialize(count_stale_pickup_names(lake.read_curated(), zones))
    if periods := count_by_month(stale_counts):
        # If the lookup is too large to broadcast, the join shuffles the trips and they must be re-sorted.
        preserves_order = fits_broadcast(zones)
        source_lake = (
            Lake(clone_session_for_per_file_tasks(lake.spark), lake.root)
            if preserves_order
            else lake
        )
        trips = source_lake.read_curated(periods).drop("pickup_zone", "pickup_borough")
        lake.announce_change(periods)
        rewrite_months(
            join_pickup_zone(trips, zones), lake.curated, in_order=preserves_order
        )
    log.info("restated pickup zones in %d months", len(periods))
    update_marts(lake)
    changes = stale_counts.groupBy(
        "pulocationid", "old_zone", "old_borough", "new_zone", "new_borough"
    )
    return changes.agg(F.sum("trips").alias("trips_restated"))


def compact(lake: Lake, target_file_mb: float = 256) -> list[CompactionResult]:
    """Compact curated months that have more files than the target size requires. Rows are unchanged."""
    lake.recover()
    before = get_month_file_stats(lake.spark, lake.curated)
    target_counts = {
        period: math.ceil(stats.size_mb / target_file_mb)
        for period, stats in before.items()
    }
    to_compact = {
        period: count
        for period, count in target_counts.items()
        if count < before[period].files
    }
    if to_compact:
        rewrite_months(
            lake.read_curated(to_compact),
            lake.curated,
            lambda df: _repartition_by_file_count(df, to_compact),
        )
    log.info("compacted %d of %d months", len(to_compact), len(before))
    after = get_month_file_stats(lake.spark, lake.curated)
    return [
        CompactionResult(*period, stats.files, after[period].files)
        for period, stats in before.items()
    ]


def quarantine(raw: DataFrame, output: str) -> DataFrame:
    """Split raw rows into ``OUTPUT/kept`` and ``OUTPUT/rejected`` by month, and return the rejected rows.

    Valid trips get a ``copies`` count and rejected rows get a ``reason``. Every month in ``raw`` is
    overwritten in both tables, even if the resulting partition is empty.
    """
    spark = raw.sparkSession
    periods = count_by_month(raw)

    def write_and_reload(df: DataFrame, name: str) -> DataFrame:
        write_months(df, f"{output}/{name}", periods)
        return scan_months(spark, f"{output}/{name}", df.schema, periods)

    valid_trips = write_and_reload(
        rebalance_by_month(count_trip_copies(raw), periods), "kept"
    )
    # Write rejected rows without a shuffle, which would send all duplicates of a row to one partition.
    return write_and_reload(rejected_rows(raw, valid_trips), "rejected")


def _repartition_by_file_count(
    trips: DataFrame, file_counts: dict[Period, int]
) -> DataFrame:
    """Hash each month's trips evenly into its own range of partitions, one partition per output file."""

    def lookup_by_month(values: list[int]) -> Column:
        pairs = zip((period.ordinal for period in file_counts), values)
        return F.create_map(*map(F.lit, chain.from_iterable(pairs)))[period_ordinal()]

    counts = list(file_counts.values())
    offset = lookup_by_month([0, *accumulate(counts[:-1])])
    return trips.repartitionById(
        sum(counts),
        offset + F.pmod(F.hash(*schemas.TRIP_COLUMNS), lookup_by_month(counts)),
    )
