"""Graph algorithms on the trip network, where nodes are locations and edges are routes.

Trips are scanned once and aggregated into edges. Each iteration joins and aggregates those edges, and
state is checkpointed to shared storage so that losing an executor recomputes at most one step. Each
checkpoint is deleted as soon as the next one is written.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.operators.groups import SaltedGroups
from ridelake.operators.routes import location_traffic
from ridelake.operators.skew import Quantile, exact_quantiles
from ridelake.schemas import ROUTE_COLUMNS
from ridelake.scratch import IntermediateTables, materialize
from ridelake.session import get_shuffle_partitions

_ITERATIONS_PER_CHECK = 6
# Smaller changes are indistinguishable from double-precision rounding error.
_MIN_TOLERANCE = 1e-14


def zone_flow_rank(
    trips: DataFrame, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Compute each location's trip-weighted PageRank ``score``, along with its departures and arrivals.

    Teleportation is uniform, and the score of a dangling node (no departures) is redistributed uniformly.
    The scores sum to 1, with a total error of at most ``tolerance``.
    """
    if not 0 <= damping < 1 or tolerance < _MIN_TOLERANCE / (1 - damping):
        raise ValueError("the scores cannot converge with this damping and tolerance")
    routes = _route_counts(trips)
    nodes = materialize(location_traffic(routes))
    location = F.col("locationid")
    score = F.col("score")
    probability = (damping * F.col("trips") / F.col("departures")).alias("chance")
    edges = routes.join(nodes, F.col("pulocationid") == location).select(
        location, "dolocationid", probability
    )
    edges = edges.repartition(location).persist()

    # Teleportation adds the same amount to every node, so any constant teleport term gives the same scores up
    # to scale. Each convergence check recomputes the term from the current scores. An iteration contracts the
    # error by at least the damping factor, which bounds the remaining error for a given delta.
    decay = damping**_ITERATIONS_PER_CHECK
    teleport_expr = F.avg(
        F.when(F.col("departures") > 0, (1 - damping) * score).otherwise(score)
    )
    ranks = nodes.withColumns({"score": F.lit(1.0), "change": F.lit(math.inf)})
    with IntermediateTables() as tables:
        while True:
            teleport, total, delta = ranks.agg(
                teleport_expr, F.sum(score), F.sum("change")
            ).first()
            if total is None or 2 * delta * decay / (1 - decay) <= tolerance * total:
                break
            scores, base_scores = ranks, nodes.select(
                location, F.lit(teleport).alias("score")
            )
            for _ in range(_ITERATIONS_PER_CHECK):
                contributions = edges.join(scores, "locationid").select(
                    "dolocationid", score * F.col("chance")
                )
                scores = (
                    base_scores.union(contributions)
                    .groupBy(location)
                    .agg(F.sum(score).alias("score"))
                )
            joined = ranks.withColumnRenamed("score", "earlier").join(
                scores, "locationid"
            )
            ranks = tables.store(
                joined.withColumn("change", F.abs(score - F.col("earlier"))).drop(
                    "earlier"
                ),
                ranks,
            )
        edges.unpersist()
        return materialize(
            ranks.select(
                location, (score / total).alias("score"), "departures", "arrivals"
            )
        )


def zone_shortest_miles(trips: DataFrame) -> DataFrame:
    """Compute all-pairs shortest paths in ``miles``, weighting each route by its median trip distance.

    A shortest path of more than ``n`` legs has a shortest path of exactly ``n`` legs as its prefix. Each
    iteration therefore extends only those prefixes, by any known path, doubling the number of legs covered.
    """
    interzone_trips = trips.filter(F.col("pulocationid") != F.col("dolocationid"))
    edges = exact_quantiles(
        interzone_trips, ROUTE_COLUMNS, {"miles": Quantile("trip_miles", 0.5)}
    )
    direct_paths = edges.select(
        F.col("pulocationid").alias("from_id"),
        F.col("dolocationid").alias("to_id"),
        "miles",
        F.lit(1).alias("legs"),
        F.col("miles").alias("direct_miles"),
    )
    with IntermediateTables() as tables:
        paths = tables.store(direct_paths)
        # A shortest path never revisits a node, so the number of origins bounds its number of legs.
        legs, max_legs = 1, paths.select("from_id").distinct().count()
        while (
            legs < max_legs
            and not (heads := paths.filter(F.col("legs") == legs)).isEmpty()
        ):
            paths = tables.store(
                _keep_shortest(paths.unionByName(_extend_paths(heads, paths), True)),
                replacing=paths,
            )
            legs *= 2
        return tables.hand_over(paths).drop("legs")


def zone_travel_communities(trips: DataFrame) -> DataFrame:
    """Group locations into communities by linking each to its most frequent destination other than itself.

    Ties are broken by lowest id. A community's id is its lowest location id.
    """
    routes = _route_counts(trips)
    interzone_routes = routes.filter(F.col("pulocationid") != F.col("dolocationid"))
    main_destination = F.min_by(
        "dolocationid", F.struct(-F.col("trips"), "dolocationid")
    ).alias("main_destination")
    destinations = interzone_routes.groupBy(
        F.col("pulocationid").alias("locationid")
    ).agg(main_destination)
    edges = (
        location_traffic(routes)
        .select("locationid")
        .join(destinations, "locationid", "left")
    )

    by_label = SaltedGroups(
        _label_communities(materialize(edges)), "label", spread="locationid"
    )
    communities = by_label.totals(
        community_id=F.min("locationid"), community_size=F.count("*")
    )
    return by_label.attach(communities).drop("label")


def _route_counts(trips: DataFrame) -> DataFrame:
    return materialize(trips.groupBy(*ROUTE_COLUMNS).agg(F.count("*").alias("trips")))


def _extend_paths(heads: DataFrame, paths: DataFrame) -> DataFrame:
    """Extend each path in ``heads`` with every path that starts at its destination."""
    # This join has a high fan-out, so set the partition count explicitly instead of relying on input size.
    head = heads.repartition(
        get_shuffle_partitions(heads.sparkSession), "from_id"
    ).alias("head")
    joined = head.join(
        paths.alias("tail"), F.col("head.to_id") == F.col("tail.from_id")
    )
    return joined.filter(F.col("head.from_id") != F.col("tail.to_id")).select(
        "head.from_id",
        "tail.to_id",
        (F.col("head.miles") + F.col("tail.miles")).alias("miles"),
        (F.col("head.legs") + F.col("tail.legs")).alias("legs"),
    )


def _keep_shortest(paths: DataFrame) -> DataFrame:
    return paths.groupBy("from_id", "to_id").agg(
        F.min("miles").alias("miles"),
        F.min_by("legs", "miles").alias("legs"),
        F.max("direct_miles").alias("direct_miles"),
    )


def _label_communities(edges: DataFrame) -> DataFrame:
    """Add a ``label`` identifying each location's connected component, using pointer jumping.

    Every node has at most one outgoing edge, so all paths in a component end in the same cycle or sink.
    Each iteration doubles the jump distance and tracks the minimum id visited. Once that distance covers
    all nodes, the minimum id from the pointer's target onward is the minimum id of the cycle.
    """
    pointers = edges.withColumns(
        {
            "ahead": F.coalesce("main_destination", "locationid"),
            "lowest": F.col("locationid"),
        }
    )

    def join_targets(df: DataFrame) -> DataFrame:
        targets = df.select("locationid", "ahead", "lowest").toDF(
            "ahead", "beyond", "label"
        )
        by_target = SaltedGroups(df, "ahead", spread="locationid")
        return by_target.attach(by_target.totals().join(targets, "ahead"))

    jump = {"ahead": F.col("beyond"), "lowest": F.least("lowest", "label")}
    with IntermediateTables() as tables:
        for _ in range(edges.count().bit_length()):
            pointers = tables.store(
                join_targets(pointers).withColumns(jump).select(pointers.columns),
                replacing=pointers,
            )
        return materialize(join_targets(pointers).select(*edges.columns, "label"))
