"""Validate and merge the zone lookup table, and join it to trips.

The joins have no broadcast hint. Spark broadcasts the lookup table if its files are below the session's
broadcast threshold. Otherwise it shuffles, and adaptive query execution splits the skewed partitions.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.errors import InvalidZoneListError
from ridelake.functions.text import null_if_missing
from ridelake.schemas import ZONE_ATTRIBUTES

# Validation statuses for the lines of an incoming zone file.
OK = "OK"
BAD_LINE = "BAD_LINE"
DUPLICATE_ID = "DUPLICATE_ID"

INSERTED = "INSERTED"
UPDATED = "UPDATED"
UNCHANGED = "UNCHANGED"


def normalize_zones(zones: DataFrame) -> DataFrame:
    """Replace missing-value placeholders in the zone attributes with null."""
    return zones.withColumns(
        {name: null_if_missing(F.col(name)) for name in ZONE_ATTRIBUTES}
    )


def require_unique_ids(zones: DataFrame) -> None:
    """Raise ``InvalidZoneListError`` on a duplicate location ID, which would double-count trips in a join."""
    counts = zones.filter(F.col("locationid").isNotNull()).groupBy("locationid").count()
    duplicate = counts.filter(F.col("count") > 1).orderBy("locationid").first()
    if duplicate:
        raise InvalidZoneListError(
            f"the zone list repeats location id {duplicate.locationid}"
        )


def alias_zone_columns(
    zones: DataFrame, id_column: str, aliases: Mapping[str, str]
) -> DataFrame:
    """Select the location ID as ``id_column`` and the normalized attributes under their ``aliases``."""
    attributes = (F.col(attribute).alias(alias) for attribute, alias in aliases.items())
    return normalize_zones(zones).select(
        F.col("locationid").alias(id_column), *attributes
    )


def join_zones(
    df: DataFrame, zones: DataFrame, id_column: str, **aliases: str
) -> DataFrame:
    """Left join zone attributes, given as ``attribute="alias"``, on ``id_column``. Unmatched IDs get nulls."""
    joined = df.join(alias_zone_columns(zones, id_column, aliases), id_column, "left")
    return joined.select(*df.columns, *aliases.values())


def join_pickup_zone(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Add the ``pickup_zone`` and ``pickup_borough`` columns."""
    return join_zones(
        trips, zones, "pulocationid", zone="pickup_zone", borough="pickup_borough"
    )


def join_dropoff_zone(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Add the ``dropoff_zone`` and ``dropoff_borough`` columns."""
    return join_zones(
        trips, zones, "dolocationid", zone="dropoff_zone", borough="dropoff_borough"
    )


def join_zone_attributes(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Add all attributes of the pickup location: ``pickup_zone``, ``borough`` and ``service_zone``."""
    return join_zones(
        trips,
        zones,
        "pulocationid",
        zone="pickup_zone",
        borough="borough",
        service_zone="service_zone",
    )


def merge_zone_lists(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert incoming zones by ID, setting ``change`` to ``INSERTED``, ``UPDATED`` or ``UNCHANGED``.

    An incoming zone overwrites all attributes, even with nulls. IDs missing from ``incoming`` are retained
    because historical trips still reference them.
    """

    def pack_attributes(zones: DataFrame, alias: str) -> DataFrame:
        return normalize_zones(zones).select(
            "locationid", F.struct(*ZONE_ATTRIBUTES).alias(alias)
        )

    old, new = F.col("old"), F.col("new")
    change_type = (
        F.when(old.isNull(), INSERTED).when(new != old, UPDATED).otherwise(UNCHANGED)
    )
    attributes = (F.coalesce(new, old)[name].alias(name) for name in ZONE_ATTRIBUTES)
    joined = pack_attributes(existing, "old").join(
        pack_attributes(incoming, "new"), "locationid", "full"
    )
    return joined.select("locationid", *attributes, change_type.alias("change"))


def count_stale_pickup_names(curated: DataFrame, zones: DataFrame) -> DataFrame:
    """Count curated trips whose pickup zone or borough differs from the lookup table, by month and location."""
    counts = curated.groupBy(
        "year",
        "month",
        "pulocationid",
        F.col("pickup_zone").alias("old_zone"),
        F.col("pickup_borough").alias("old_borough"),
    ).agg(F.count("*").alias("trips"))
    joined = join_zones(
        counts, zones, "pulocationid", zone="new_zone", borough="new_borough"
    )
    return joined.filter(
        ~(
            F.equal_null("old_zone", "new_zone")
            & F.equal_null("old_borough", "new_borough")
        )
    )
