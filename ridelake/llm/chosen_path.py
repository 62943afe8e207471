"""Candidate generation for a set similarity join using Chosen Path trees.

Each tree node samples some MinHash positions and partitions its sets by their value at each one, so
similar sets tend to share a path. A node is split until it is small enough for an all-pairs sketch
comparison, or until its members are so similar that further splits would only duplicate them. Enough
independent trees are built to reach the target recall for pairs at the similarity threshold.

See Christiani, Pagh and Sivertsen, "Scalable and Robust Set Similarity Join", ICDE 2018.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.llm.arrays import (
    GOLDEN_GAMMA,
    flatten_list_array,
    mix64,
    lengths_to_offsets,
    concat_ranges,
)
from ridelake.operators.groups import SaltedGroups
from ridelake.scratch import IntermediateTables

NUM_PERMUTATIONS = 256
SKETCH_WORDS = 2 * NUM_PERMUTATIONS // 64
_PERMUTATIONS = (mix64(np.arange(1, NUM_PERMUTATIONS + 1, dtype=np.uint64)) | 1).astype(
    np.uint32
)


@dataclass(frozen=True)
class ForestConfig:
    """Configuration for a forest of Chosen Path trees.

    ``recall`` is the minimum probability of finding a pair whose Jaccard similarity equals ``threshold``.
    This bound holds at maximum depth. Most pairs are found in shallow leaves, where misses are far rarer.
    Sets descend ``levels`` levels between shuffles, at most ``descents`` times. Any node still larger than
    ``leaf_size`` after that becomes a single candidate region, so no candidates are dropped.
    """

    threshold: float = 0.8
    recall: float = 0.999
    leaf_size: int = 1024
    levels: int = 4
    descents: int = 6
    seed: int = 0

    def branching(self, descent: int) -> float:
        """Return the mean number of MinHash positions sampled per node.

        The top levels process every set, so they sample only one. At deeper levels, the branching factor
        must be high enough that a similar pair gains shared paths faster than it loses them.
        """
        return 1.2 / self.threshold if descent else 1.0

    def trees(self) -> int:
        """Return the number of trees needed for the target recall, averaged over MinHash match counts."""
        match_rates = np.arange(NUM_PERMUTATIONS + 1) / NUM_PERMUTATIONS
        survival_prob = np.ones(NUM_PERMUTATIONS + 1)
        for level in reversed(range(self.levels * self.descents)):
            extra_prob, min_branches = math.modf(self.branching(level // self.levels))
            miss_prob = 1 - match_rates * survival_prob
            survival_prob = 1 - miss_prob**min_branches * (
                1 - extra_prob + extra_prob * miss_prob
            )
        match_pmf = _binomial_pmf(self.threshold)
        for num_trees in range(1, 2000):
            if match_pmf @ (1 - survival_prob) ** num_trees <= 0.999 * (
                1 - self.recall
            ):
                return num_trees
        raise ValueError("no number of trees reaches this recall; use fewer levels")

    def most_differences(self) -> int:
        """Return the sketch distance cutoff that uses at most 0.1% of the allowed false negative rate."""
        distance_cdf = np.cumsum(_binomial_pmf(0.75 * (1 - self.threshold)))
        return int(np.searchsorted(distance_cdf, 1 - 0.001 * (1 - self.recall)))


def compute_minhashes(sets: list[np.ndarray]) -> np.ndarray:
    """Compute a MinHash signature for each set of hashes, with one 16-bit value per permutation."""
    offsets = lengths_to_offsets([len(elements) for elements in sets])
    non_empty = np.flatnonzero(np.diff(offsets))
    elements = np.concatenate(sets).astype(np.uint32)
    starts = offsets[non_empty]
    minhashes = np.zeros((NUM_PERMUTATIONS, len(sets)), np.uint32)
    permuted = np.empty_like(elements)
    for row, multiplier in zip(minhashes, _PERMUTATIONS):
        row[non_empty] = np.minimum.reduceat(
            np.multiply(elements, multiplier, out=permuted), starts
        )
    return (minhashes.T * (GOLDEN_GAMMA >> 32) >> 16).astype(np.uint16, order="C")


def sketches(tokens: np.ndarray) -> np.ndarray:
    """Pack the two lowest bits of each MinHash value into two bit planes of 64-bit words."""
    return np.hstack([np.packbits(tokens & bit > 0, axis=1) for bit in (1, 2)]).view(
        np.int64
    )


def label_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each vertex with the smallest index in its connected component.

    ``adjacency`` must be a symmetric boolean matrix with a true diagonal.
    """
    labels = np.arange(len(adjacency))
    unvisited = adjacency.sum(axis=1) > 1
    while unvisited.any():
        root = unvisited.argmax()
        frontier = adjacency[root]
        while frontier.any():
            labels[frontier], unvisited[frontier] = root, False
            frontier = adjacency[frontier].any(axis=0) & unvisited
    return labels


def find_candidate_regions(
    sets: DataFrame, config: ForestConfig, scratch: IntermediateTables
) -> DataFrame:
    """Return overlapping groups of candidate similar sets as ``region``, ``doc_id`` and ``n_shingles``.

    ``sets`` must be materialized and also contain each set's ``tokens`` (MinHash signature) and ``sketch``.
    A region is identified by its smallest id, so identical groups from different trees are deduplicated.
    """
    columns = ["region", "doc_id", "n_shingles"]
    roots = mix64(
        np.arange(1, config.trees() + 1, dtype=np.uint64) + (config.seed << 32)
    ).view(np.int64)
    frontier = sets.select("doc_id", "tokens", F.lit(roots.tolist()).alias("nodes"))
    regions = []
    with IntermediateTables() as temp:
        for descent in range(config.descents):
            descend = partial(
                _descend_trees,
                levels=config.levels,
                branching=config.branching(descent),
            )
            paths = temp.store(
                frontier.mapInArrow(descend, "node bigint, doc_id bigint")
            )
            by_node = SaltedGroups(paths, "node", spread="doc_id")
            shared_paths = by_node.attach(
                by_node.totals(size=F.count("*")).filter("size > 1")
            )
            members = temp.store(
                shared_paths.join(
                    sets.select("doc_id", "n_shingles", "sketch"), "doc_id"
                ),
                paths,
            )

            is_leaf = F.col("size") <= config.leaf_size
            regions.append(
                _build_leaf_regions(members.filter(is_leaf), config.most_differences())
            )
            if (members.agg(F.max("size")).first()[0] or 0) <= config.leaf_size:
                break

            oversized = temp.store(
                _with_mean_similarity(members.filter(~is_leaf)).drop("sketch")
            )
            is_terminal = (F.col("similarity") >= 0.75 * config.threshold) | F.lit(
                descent == config.descents - 1
            )
            regions.append(oversized.filter(is_terminal).select(*columns))
            if oversized.agg(F.min(is_terminal)).first()[0]:
                break
            nodes = (
                oversized.filter(~is_terminal)
                .groupBy("doc_id")
                .agg(F.collect_set("node").alias("nodes"))
            )
            frontier = nodes.join(sets.select("doc_id", "tokens"), "doc_id")
        return scratch.store(reduce(DataFrame.union, regions).distinct())


def _binomial_pmf(p: float) -> np.ndarray:
    support = range(NUM_PERMUTATIONS + 1)
    return np.array(
        [
            math.comb(NUM_PERMUTATIONS, k) * p**k * (1 - p) ** (NUM_PERMUTATIONS - k)
            for k in support
        ]
    )


def _descend_trees(
    batches: Iterator[pa.RecordBatch], levels: int, branching: float
) -> Iterator[pa.RecordBatch]:
    """Route each set to its descendant nodes. A node's hash determines which MinHash positions it samples."""
    extra_prob, min_branches = math.modf(branching)
    for batch in (
        source.slice(start, 1024)
        for source in batches
        for start in range(0, len(source), 1024)
    ):
        tokens = np.frombuffer(
            b"".join(batch["tokens"].to_pylist()), np.uint16
        ).reshape(-1, NUM_PERMUTATIONS)
        nodes = flatten_list_array(batch["nodes"]).view(np.uint64)
        rows = np.repeat(np.arange(len(batch)), batch["nodes"].value_lengths())
        for _ in range(levels):
            fanout = int(min_branches) + (nodes >> 48 < extra_prob * 2**16)
            branch_ids = concat_ranges(np.ones_like(fanout), fanout).view(np.uint64)
            branch_hashes = mix64(np.repeat(nodes, fanout) + branch_ids * GOLDEN_GAMMA)
            rows = np.repeat(rows, fanout)
            nodes = mix64(
                branch_hashes ^ tokens[rows, branch_hashes % NUM_PERMUTATIONS]
            )
        yield pa.record_batch(
            {"node": nodes.view(np.int64), "doc_id": batch["doc_id"].take(rows)}
        )


def _with_mean_similarity(members: DataFrame) -> DataFrame:
    """Estimate each node's mean pairwise similarity from the bias of its members' sketch bits."""
    squared_biases = (
        f"pow(2 * sum(getbit(sketch[0], {bit})) / count(*) - 1, 2)" for bit in range(64)
    )
    mean = F.expr(
        f"aggregate(array({', '.join(squared_biases)}), 0D, (total, next) -> total + next) / 64"
    )
    by_node = SaltedGroups(members, "node", spread="doc_id")
    return by_node.attach(by_node.totals(similarity=mean, region=F.min("doc_id")))


def _build_leaf_regions(members: DataFrame, max_distance: int) -> DataFrame:
    """Link sketches within ``max_distance`` in each leaf and emit each non-singleton component as a region."""

    def cluster_leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, sizes, sketch = batch["members"].flatten().flatten()
            bits = (
                flatten_list_array(sketch)
                .view(np.uint64)
                .reshape(-1, 2, SKETCH_WORDS // 2)
            )
            labels = np.arange(len(ids))
            for start, end in pairwise(
                lengths_to_offsets(batch["members"].value_lengths())
            ):
                labels[start:end] = start + label_components(
                    _hamming_distances(bits[start:end]) <= max_distance
                )
            regions = pa.record_batch(
                {"region": ids.take(labels), "doc_id": ids, "n_shingles": sizes}
            )
            yield regions.filter(np.bincount(labels)[labels] > 1)

    member = F.struct("doc_id", "n_shingles", "sketch")
    leaves = members.groupBy("node").agg(
        F.sort_array(F.collect_list(member)).alias("members")
    )
    return leaves.mapInArrow(
        cluster_leaves, "region bigint, doc_id bigint, n_shingles bigint"
    )


def _hamming_distances(bits: np.ndarray) -> np.ndarray:
    distances = np.zeros((len(bits), len(bits)), np.uint16)
    for low, high in np.ascontiguousarray(bits.T):
        distances += np.bitwise_count((low[:, None] ^ low) | (high[:, None] ^ high))
    return distances
