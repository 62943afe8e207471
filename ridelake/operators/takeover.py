"""Bulk audit and repair of data lakes built by a legacy loader, keyed by ``lake_id``.

The legacy loader deduplicated only within each chunk file, and appended mart files without deleting old ones.
Its marts are provided as one stacked table: the union of all files, with a ``mart`` column naming each row's mart.
"""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridelake.functions.trips import is_shared, nan_to_null
from ridelake.operators.groups import SaltedGroups
from ridelake.operators.skew import repeat_rows
from ridelake.operators.tables import union_by_name
from ridelake.schemas import DOUBLE, MARTS, PERIOD_COLUMNS
from ridelake.scratch import materialize

_GROUP_COLUMNS = ("platform", "year", "month", "hour", "pickup_borough", "pickup_zone")
_COUNTS = ("trips", "shared_trips", "rank")
_AMOUNTS = ("revenue", "avg_fare", "avg_miles")
# Maps the platform mart's two differently named columns to their names in the stacked table.
_STACKED_NAMES = {"total_trips": "trips", "total_revenue": "revenue"}
_TOP_ZONES = 10


def deduplicate_stored_trips(curated: DataFrame) -> DataFrame:
    """Deduplicate rows across chunks, recording each row's first ``chunk`` and its number of ``copies``."""
    by_trip = _replace_nans_with_null(curated).groupBy(curated.drop("chunk").columns)
    return by_trip.agg(F.min("chunk").alias("chunk"), F.count("*").alias("copies"))


def build_marts_by_lake(curated: DataFrame) -> DataFrame:
    """Build each lake's four marts as a stacked table in one scan, without cleaning. NaN is treated as null."""
    groups = (
        F.struct(
            F.lit(mart).alias("mart"),
            *_mask_unused_columns(F.lit(mart), _GROUP_COLUMNS),
        )
        for mart in MARTS
    )
    input_columns = ("lake_id", "total_fare", "trip_miles", "shared_request_flag")
    exploded = _replace_nans_with_null(curated).select(
        *input_columns, F.inline(F.array(*groups))
    )
    totals = exploded.groupBy("lake_id", "mart", *_GROUP_COLUMNS).agg(
        F.count("*").alias("trips"),
        F.sum("total_fare").alias("revenue"),
        F.avg("total_fare").alias("avg_fare"),
        F.avg("trip_miles").alias("avg_miles"),
        F.count_if(is_shared(F.col("shared_request_flag"))).alias("shared_trips"),
    )
    rank_window = Window.partitionBy("lake_id", "mart", *PERIOD_COLUMNS).orderBy(
        F.desc("trips")
    )
    ranked = _normalize_marts(totals.withColumn("rank", F.rank().over(rank_window)))
    return ranked.filter(F.zeroifnull("rank") <= _TOP_ZONES)


def unstack_mart(marts: DataFrame, name: str) -> DataFrame:
    """Extract one mart for all lakes from the stacked table, with ``lake_id`` and the mart's own columns."""
    columns = (
        F.col(_STACKED_NAMES.get(column, column)).alias(column)
        for column in MARTS[name].names
    )
    return marts.filter(F.col("mart") == name).select("lake_id", *columns)


def audit_marts(
    curated: DataFrame, stored: DataFrame, tolerance: float = 1e-9
) -> DataFrame:
    """Reconcile stored marts with the trips, reporting each ``finding`` with its stored and expected trip counts.

    A stored row is an ``ORPHAN`` if its group is not in the recomputed marts, and ``STALE`` if a measure differs.
    A group's correct rows are ``DOUBLED``, except for one in the newest file that has any. An expected group
    with no stored rows is ``MISSING``.
    """
    group_key = F.struct("lake_id", "mart", *_GROUP_COLUMNS).alias("group")
    measures = F.struct(*_COUNTS, *_AMOUNTS)
    expected = materialize(
        build_marts_by_lake(curated).select(group_key, measures.alias("expected"))
    )
    file = F.struct("last_modified", "object_key").alias("file")
    known_marts = _normalize_marts(stored.filter(F.col("mart").isin(*MARTS)))
    actual = materialize(
        known_marts.groupBy(group_key, file, measures.alias("stored")).agg(
            F.count("*").alias("copies")
        )
    )

    def measure_matches(name: str) -> Column:
        stored_value = F.col("stored")[name]
        expected_value = F.col("expected")[name]
        is_close = F.abs(stored_value - expected_value) <= tolerance * F.least(
            F.abs(stored_value), F.abs(expected_value)
        )
        return stored_value.eqNullSafe(expected_value) | (
            is_close if name in _AMOUNTS else F.lit(False)
        )

    all_measures_match = reduce(and_, map(measure_matches, _COUNTS + _AMOUNTS))
    finding = (
        F.when(F.isnull("expected"), "ORPHAN")
        .when(all_measures_match, "DOUBLED")
        .otherwise("STALE")
    )
    by_group = SaltedGroups(actual, "group", spread="file")
    joined = by_group.attach(by_group.totals().join(expected, "group"), "left")
    counts = [
        F.col(side).trips.alias(f"{side}_trips") for side in ("stored", "expected")
    ]
    classified = joined.groupBy("group", "file", finding.alias("finding"), *counts).agg(
        F.sum("copies").alias("copies")
    )

    by_group = SaltedGroups(classified, "group", spread="file")
    matching_file = F.when(F.col("finding") == "DOUBLED", F.col("file"))
    valid_copies = F.zeroifnull((matching_file == F.col("newest")).cast("int"))
    findings = by_group.attach(by_group.totals(newest=F.max(matching_file)))
    findings = repeat_rows(
        materialize(findings.withColumn("copies", F.col("copies") - valid_copies)),
        "copies",
    )

    missing_groups = expected.join(
        actual.select("group").distinct(), "group", "left_anti"
    )
    missing_findings = missing_groups.select(
        "group", F.lit("MISSING").alias("finding"), counts[1]
    )
    all_findings = findings.unionByName(missing_findings, allowMissingColumns=True)
    return all_findings.select(
        "group.*", "file.object_key", "finding", "stored_trips", "expected_trips"
    )


def build_repair_report(
    trips: DataFrame, old_marts: DataFrame, new_marts: DataFrame
) -> DataFrame:
    """Report the previous dashboard totals, the duplicates removed and the new totals, by lake, platform and year.

    ``trips`` is the output of ``deduplicate_stored_trips``. Both mart inputs are stacked tables.
    """
    keys = ["lake_id", "platform", "year"]

    def select_platform_totals(marts: DataFrame, prefix: str) -> DataFrame:
        totals = (
            F.col(name).alias(f"{prefix}_{name}") for name in ("trips", "revenue")
        )
        return (
            _replace_nans_with_null(marts)
            .filter(F.col("mart") == "platform_by_year")
            .select(*keys, *totals)
        )

    removed = trips.select(*keys, (F.col("copies") - 1).alias("removed_rows"))
    combined = union_by_name(
        select_platform_totals(old_marts, "shown"),
        removed,
        select_platform_totals(new_marts, "total"),
    )
    return combined.groupBy(keys).agg(
        *(
            F.zeroifnull(F.sum(name)).alias(name)
            for name in combined.drop(*keys).columns
        )
    )


def _replace_nans_with_null(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {f.name: nan_to_null(F.col(f.name)) for f in df.schema if f.dataType == DOUBLE}
    )


def _mask_unused_columns(mart: Column, names: tuple[str, ...]) -> list[Column]:
    """Return the given columns, set to null for marts whose schema does not include them."""
    columns_by_mart = {
        name: {_STACKED_NAMES.get(column, column) for column in MARTS[name].names}
        for name in MARTS
    }
    marts_by_column = {
        name: [candidate for candidate in MARTS if name in columns_by_mart[candidate]]
        for name in names
    }
    return [
        F.when(mart.isin(marts_by_column[name]), F.col(name)).alias(name)
        for name in names
    ]


def _normalize_marts(marts: DataFrame) -> DataFrame:
    names = _GROUP_COLUMNS + _COUNTS + _AMOUNTS
    return _replace_nans_with_null(marts).withColumns(
        dict(zip(names, _mask_unused_columns(F.col("mart"), names)))
    )
