"""Curate raw trip files as they arrive and incrementally update the derived tables.

A duplicate can arrive arbitrarily late, so no watermark could safely evict the state of a streaming
``dropDuplicates``, which also sends all copies of a row to one task. Instead, each batch is deduplicated
against the curated table and only new trips are appended. Files can therefore arrive in any order, and a
replayed batch appends nothing.

Each batch reads its input files once, and scans only the curated Parquet pages for its months, weekdays and hours.
A Bloom filter built from the batch prunes those existing trips before the shuffle. Derived tables are updated from
the appended trips only.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ridelake.functions.periods import in_periods
from ridelake.operators.cleaning import (
    ADDED,
    compare_trips,
    with_derived_columns,
    enrich_trips,
    valid_trips,
)
from ridelake.operators.groups import flag_bloom_matches
from ridelake.operators.tables import rebalance_by_month
from ridelake.period import Period
from ridelake.plans.changes import AppendedTrips
from ridelake.plans.marts import update_marts
from ridelake.schemas import PERIOD_COLUMNS
from ridelake.sources.lake import Lake
from ridelake.sources.monthly import append_months, list_month_folders
from ridelake.streaming.runner import FileStreamSource, start

type Update = Callable[[Lake, AppendedTrips | None], object]


def stream_trips(
    lake: Lake, source: FileStreamSource, updates: Sequence[Update] = (update_marts,)
) -> StreamingQuery:
    """Stream valid, deduplicated trips into the curated table, and run ``updates`` after each batch.

    Examples of updates are ``update_marts`` and ``update_hourly_demand``. They process only changed data and
    recompute rankings, so a zone that drops out of a top ten is removed.
    """

    def process_batch(batch: DataFrame) -> None:
        with _persist_batch(batch):
            appended = _append_new_trips(lake, batch)
        for update in updates:
            update(lake, appended)

    return start(
        valid_trips(source.trips(lake.spark)), process_batch, lake, source, "trips"
    )


@contextmanager
def _persist_batch(batch: DataFrame) -> Iterator[None]:
    """Persist a batch to executor disk so that Spark does not re-read the source for every pass."""
    # Compression is not worth the cost for such a short-lived cache. This only affects the stream's cloned session.
    batch.sparkSession.conf.set("spark.sql.inMemoryColumnarStorage.compressed", False)
    batch.persist(StorageLevel.DISK_ONLY)
    try:
        yield
    finally:
        batch.unpersist()


def _append_new_trips(lake: Lake, batch: DataFrame) -> AppendedTrips | None:
    lake.recover()
    by_time_slot = with_derived_columns(batch).groupBy(
        *PERIOD_COLUMNS, "day_of_week", "hour"
    )
    slot_counts = by_time_slot.agg(F.count("*").alias("rows")).collect()
    if not slot_counts:
        return None

    periods = sorted({Period(slot.year, slot.month) for slot in slot_counts})
    existing_df = lake.read_curated(periods)
    # Only rows in months that already have a partition can duplicate an existing trip.
    existing_periods = list_month_folders(lake.spark, lake.curated, periods)
    overlapping_slots = [
        slot
        for slot in slot_counts
        if Period(slot.year, slot.month) in existing_periods
    ]
    weekdays = {slot.day_of_week for slot in overlapping_slots}
    hours = {slot.hour for slot in overlapping_slots}
    # Spark pushes integer predicates down to Parquet for page skipping, but not TIMESTAMP_NTZ predicates.
    pruned_df = existing_df.filter(
        F.col("day_of_week").isin(weekdays) & F.col("hour").isin(hours)
    )
    num_rows = sum(slot.rows for slot in overlapping_slots)
    candidates_df = flag_bloom_matches(
        pruned_df, batch.filter(in_periods(existing_periods)), num_rows
    ).filter("maybe_listed")
    new_df = (
        compare_trips(candidates_df, batch)
        .filter(F.col("change") == ADDED)
        .drop("change")
    )

    existing_files = _get_input_file_names(existing_df)
    lake.announce_change(periods)
    append_months(
        enrich_trips(rebalance_by_month(new_df, periods), lake.read_zones()),
        lake.curated,
    )

    updated_df = lake.read_curated(periods)
    new_files = _get_input_file_names(updated_df) - existing_files
    return AppendedTrips(
        updated_df.filter(
            F.col("_metadata.file_name").isin(new_files) if new_files else "false"
        ),
        periods,
    )


def _get_input_file_names(df: DataFrame) -> set[str]:
    return {path.rpartition("/")[2] for path in df.inputFiles()}
