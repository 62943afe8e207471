"""Reissued monthly files. Each ``revision`` is a full snapshot, and the latest one replaces the month's data."""

from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.functions.periods import in_periods
from ridelake.operators.cleaning import compare_trips, valid_trips
from ridelake.period import Period
from ridelake.schemas import PERIOD_COLUMNS


def latest_revisions(reissued: DataFrame) -> dict[Period, int]:
    """Return the highest revision of each reissued month, even if it has no valid rows."""
    latest = reissued.groupBy(*PERIOD_COLUMNS).agg(F.max("revision")).collect()
    return {Period(year, month): revision for year, month, revision in sorted(latest)}


def select_revisions(reissued: DataFrame, revisions: Mapping[Period, int]) -> DataFrame:
    """Filter to the given revisions, using a predicate that lets the scan prune all other files."""
    predicates = (
        (F.col("revision") == revision)
        & in_periods(p for p in revisions if revisions[p] == revision)
        for revision in set(revisions.values())
    )
    return reissued.filter(reduce(or_, predicates, F.lit(False)))


def reissue_changes(raw: DataFrame, reissued: DataFrame) -> DataFrame:
    """Return the clean trips that each month's latest reissue would add or remove.

    Trips have no id, so a corrected trip appears as one ``REMOVED`` row and one ``ADDED`` row.
    """
    revisions = latest_revisions(reissued)
    original = raw.filter(in_periods(revisions))
    return compare_trips(
        valid_trips(original), valid_trips(select_revisions(reissued, revisions))
    )
