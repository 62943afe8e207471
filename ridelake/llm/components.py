"""Distributed connected components using two alternating star contraction steps."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.operators.groups import SaltedGroups
from ridelake.scratch import IntermediateTables


def connected_components(edges: DataFrame, scratch: IntermediateTables) -> DataFrame:
    """Map each vertex to its root, the smallest vertex in its connected component.

    Each edge must point from a ``vertex`` to a smaller ``parent``. Roots have no output row of their own.
    The iteration count is logarithmic in the length of the longest path, and edges of high-degree vertices
    are salted across tasks to avoid skew. The result is stored in ``scratch``.
    """
    edges = scratch.store(edges.select("vertex", "parent").distinct())
    while True:
        contracted = _merge_parents(_compress_paths(edges))
        edges = scratch.store(
            contracted.groupBy("vertex", "parent").agg(F.max("moved").alias("moved")),
            edges,
        )
        if not edges.agg(F.max("moved")).first()[0]:
            return edges


def _compress_paths(edges: DataFrame) -> DataFrame:
    by_parent = SaltedGroups(edges, "parent", spread="vertex")
    grandparents = (
        edges.groupBy("vertex").agg(F.min("parent")).toDF("parent", "grandparent")
    )
    return by_parent.attach(
        by_parent.totals().join(grandparents, "parent"), "left"
    ).select(
        "vertex",
        F.coalesce("grandparent", "parent").alias("parent"),
        F.isnotnull("grandparent").alias("moved"),
    )


def _merge_parents(edges: DataFrame) -> DataFrame:
    """Keep each vertex's smallest parent and point its other parents to that one."""
    by_vertex = SaltedGroups(edges, "vertex", spread="parent")
    multi_parent = by_vertex.totals(
        smallest=F.min("parent"), largest=F.max("parent")
    ).filter("smallest < largest")
    is_extra_parent = F.coalesce(F.col("parent") > F.col("smallest"), F.lit(False))
    return by_vertex.attach(multi_parent, "left").select(
        F.when(is_extra_parent, F.col("parent"))
        .otherwise(F.col("vertex"))
        .alias("vertex"),
        F.coalesce("smallest", "parent").alias("parent"),
        (F.col("moved") | is_extra_parent).alias("moved"),
    )
