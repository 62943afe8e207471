"""Near-duplicate detection on word shingles, using a Chosen Path similarity join.

Documents with identical shingle sets are collapsed to one representative. Trees over the representatives'
MinHash tokens produce candidate regions, where edges are verified on the full sets and then merged into
connected components. Candidate pairs are never materialized as rows: each task compares a bounded block of
sets and returns only the edges needed to preserve its connectivity.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelake.llm import documents
from ridelake.llm.arrays import (
    LOWERCASE_TABLE,
    hash_skipgrams,
    to_list_array,
    mix64,
    slice_batches,
    unique_counts,
    split_words,
)
from ridelake.llm.chosen_path import (
    SKETCH_WORDS,
    ForestConfig,
    find_candidate_regions,
    label_components,
    compute_minhashes,
    sketches,
)
from ridelake.llm.components import connected_components
from ridelake.operators.groups import SaltedGroups, flag_bloom_matches
from ridelake.scratch import IntermediateTables, materialize

_SIGNATURE_SCHEMA = "doc_id bigint, text_hash bigint, n_shingles bigint, set_hash binary, tokens binary, sketch array<bigint>"
# When sizing blocks, a longer document counts as multiple documents of this many shingles.
_TYPICAL_SHINGLE_COUNT = 1000


def mark_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    forest: ForestConfig = ForestConfig(),
    block_size: int = 512,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every input row.

    Texts are split on ASCII whitespace, and A-Z are lowercased. A text's shingle set contains the 64-bit
    hashes of all sequences of ``shingle_words`` consecutive words; a shorter text forms a single shingle.
    Two texts match if their Jaccard similarity is at least ``forest.threshold``. ``component_id`` is the
    smallest id in the connected component, and that document is kept. ``block_size`` bounds task memory.

    Texts without words and rows with a null id match nothing and are kept. Rows with the same id are treated
    as one document and share a component. Empty input returns no rows.
    """
    return _detect_near_duplicates(docs, shingle_words, forest, block_size).drop(
        "text_hash"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    forest: ForestConfig = ForestConfig(),
    block_size: int = 512,
) -> DataFrame:
    """Return the original rows that ``mark_near_duplicates`` keeps, deduplicated by id and text."""
    return documents.filter_and_deduplicate(
        docs, _detect_near_duplicates(docs, shingle_words, forest, block_size)
    )


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text."""
    words = split_words(texts, LOWERCASE_TABLE)
    hashes = words.hashes()
    shingles = mix64(hash_skipgrams(hashes, range(width)))

    def build_shingle_set(start: int, end: int) -> np.ndarray:
        if end - start >= width:
            return unique_counts(shingles[start : end - width + 1])[0]
        return mix64(hash_skipgrams(hashes[start:end], range(max(end - start, 1))))

    return [
        build_shingle_set(start, end) for start, end in pairwise(words.bounds.tolist())
    ]


def _detect_near_duplicates(
    docs: DataFrame, width: int, forest: ForestConfig, block_size: int
) -> DataFrame:
    texts = docs.select(documents.doc_id(), documents.text_hash(), documents.text())
    with IntermediateTables() as intermediates:
        signatures = texts.mapInArrow(
            partial(_compute_signatures, width=width), _SIGNATURE_SCHEMA
        )
        signatures = intermediates.store(
            signatures.withColumn("row", F.monotonically_increasing_id())
        )
        by_set = SaltedGroups(signatures, "set_hash", spread="row")
        shared_signature = F.first(F.struct("n_shingles", "tokens", "sketch"))
        unique_sets = (
            by_set.totals(vertex=F.min("doc_id"), shared=shared_signature)
            .select("*", "shared.*")
            .drop("shared")
        )
        unique_sets = intermediates.store(
            unique_sets.filter("n_shingles > 0 AND vertex IS NOT NULL")
        )

        regions = find_candidate_regions(
            unique_sets.withColumnRenamed("vertex", "doc_id"), forest, intermediates
        )
        matcher = _RegionMatcher(
            texts, regions, width, forest.threshold, block_size, intermediates
        )
        components = matcher.components().select("vertex", "parent")

        set_components = unique_sets.drop("n_shingles", "tokens", "sketch").join(
            components, "vertex", "left"
        )
        component_id = F.when(
            F.isnotnull("doc_id"), F.coalesce("parent", "vertex", "doc_id")
        )
        return materialize(
            by_set.attach(set_components, "left").select(
                *documents.ROW_KEY_COLUMNS,
                "n_shingles",
                component_id.alias("component_id"),
                component_id.eqNullSafe(F.col("doc_id")).alias("kept"),
            )
        )


def _compute_signatures(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        sets = shingle_sets(batch["text"], width)
        minhashes = compute_minhashes(sets)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "text_hash": batch["text_hash"],
                "n_shingles": [len(shingles) for shingles in sets],
                "set_hash": [xxhash.xxh3_128_digest(shingles) for shingles in sets],
                "tokens": [row.tobytes() for row in minhashes],
                "sketch": to_list_array(
                    sketches(minhashes).ravel(), np.arange(len(sets) + 1) * SKETCH_WORDS
                ),
            }
        )


class _RegionMatcher:
    """Computes exact connected components within regions of any size, loading one or two blocks per task."""

    def __init__(
        self,
        texts: DataFrame,
        regions: DataFrame,
        width: int,
        threshold: float,
        block_size: int,
        intermediates: IntermediateTables,
    ):
        self._regions = regions
        self._width = width
        self._steps = intermediates
        self._threshold = Fraction(threshold).limit_denominator(10_000)
        self._load = (
            F.greatest(F.col("n_shingles") / _TYPICAL_SHINGLE_COUNT, F.lit(1))
            / block_size
        )
        candidate_texts = flag_bloom_matches(texts, regions.select("doc_id")).filter(
            "maybe_listed"
        )
        self._texts = intermediates.store(
            candidate_texts.select("doc_id", "text").distinct()
        )

    def components(self) -> DataFrame:
        """Find components with a cheap within-block pass, then compare only members still disconnected."""
        by_region = SaltedGroups(self._regions, "region", spread="doc_id")
        members = self._steps.store(
            by_region.attach(by_region.totals(blocks=F.ceil(F.sum(self._load))))
        )
        components = connected_components(
            self._links_within_blocks(members), self._steps
        )
        if (members.agg(F.max("blocks")).first()[0] or 0) <= 1:
            return components

        parents = components.select(F.col("vertex").alias("doc_id"), "parent")
        multi_block_members = members.filter("blocks > 1").join(
            parents, "doc_id", "left"
        )
        multi_block_members = self._steps.store(
            multi_block_members.withColumn("vertex", F.coalesce("parent", "doc_id"))
        )
        extra_edges = self._steps.store(self._links_of_outsiders(multi_block_members))
        if not extra_edges.count():
            return components
        return connected_components(
            components.select("vertex", "parent").union(extra_edges), self._steps
        )

    def _links_within_blocks(self, members: DataFrame) -> DataFrame:
        """Find edges within each block.

        About one in eight members is replicated to an earlier block, to connect large groups in linear time.
        """
        block_id = _assign_block(F.col("blocks"))
        is_replicated = (block_id > 0) & (F.hash("doc_id") % 8 == 0)
        block_ids = F.array_compact(
            F.array(block_id, F.when(is_replicated, F.shiftright(block_id, 1)))
        )
        return self._links(
            members.withColumn("vertex", F.col("doc_id")).withColumn(
                "task", F.explode(block_ids)
            )
        )

    def _links_of_outsiders(self, members: DataFrame) -> DataFrame:
        """Compare the members outside a region's largest component against the entire region."""
        component_loads = members.groupBy("region", "vertex").agg(
            F.sum(self._load).alias("load")
        )
        layout = component_loads.groupBy("region").agg(
            F.max(F.struct("load", "vertex")).vertex.alias("largest"),
            F.ceil(F.max("load")).alias("inner_blocks"),
            F.ceil(F.sum("load") - F.max("load")).alias("outer_blocks"),
        )
        by_region = SaltedGroups(members, "region", spread="doc_id")
        layout = self._steps.store(
            by_region.totals().join(layout.filter("outer_blocks > 0"), "region")
        )

        n_inner = F.col("inner_blocks")
        n_outer = F.col("outer_blocks")
        in_largest = F.col("vertex") == F.col("largest")
        block_id = F.when(in_largest, n_outer + _assign_block(n_inner)).otherwise(
            _assign_block(n_outer)
        )
        partner_ids = F.sequence(
            F.lit(0), F.when(in_largest, n_outer).otherwise(n_outer + n_inner) - 1
        )
        replicated = (
            by_region.attach(layout)
            .withColumn("own", block_id)
            .withColumn("partner", F.explode(partner_ids))
        )
        return self._links(
            replicated.filter("own != partner").withColumn(
                "task", F.sort_array(F.array("own", "partner"))
            )
        )

    def _links(self, assignments: DataFrame) -> DataFrame:
        width, threshold = self._width, self._threshold

        def find_edges(block: pa.Table) -> pa.Table:
            return _link_block(block, width, threshold)

        task_texts = assignments.select("region", "task", "doc_id", "vertex").join(
            self._texts, "doc_id"
        )
        return task_texts.groupBy("region", "task").applyInArrow(
            find_edges, "vertex bigint, parent bigint"
        )


def _assign_block(n_blocks: Column) -> Column:
    return F.pmod(F.xxhash64("doc_id"), n_blocks)


def _link_block(block: pa.Table, width: int, threshold: Fraction) -> pa.Table:
    """Link each vertex in a block to the smallest vertex in its component, using exact Jaccard similarity."""
    block = block.sort_by("vertex")
    sets = [
        shingles
        for batch in slice_batches(block.to_batches())
        for shingles in shingle_sets(batch["text"], width)
    ]
    intersections = _intersection_sizes(sets)
    sizes = intersections.diagonal()
    adjacency = (
        intersections * threshold.denominator
        >= (sizes[:, None] + sizes - intersections) * threshold.numerator
    )
    vertices = block["vertex"].to_numpy()
    parents = vertices[label_components(adjacency)]
    return pa.table({"vertex": vertices, "parent": parents}).filter(vertices != parents)


def _intersection_sizes(sets: list[np.ndarray], chunk_size: int = 4096) -> np.ndarray:
    """Compute pairwise intersection sizes by multiplying the incidence matrix by its transpose.

    Columns are processed in chunks, and elements that occur in only one set are skipped.
    """
    sizes = [len(elements) for elements in sets]
    elements = np.concatenate(sets)
    set_ids = np.repeat(np.arange(len(sets)), sizes)[np.argsort(elements)]
    counts = unique_counts(elements)[1]
    set_ids = set_ids[np.repeat(counts > 1, counts)]
    counts = counts[counts > 1]

    intersections = np.zeros((len(sets), len(sets)), np.int64)
    for start in range(0, len(counts), chunk_size):
        chunk_counts = counts[start : start + chunk_size]
        chunk_set_ids, set_ids = np.split(set_ids, [chunk_counts.sum()])
        incidence = np.zeros((len(sets), len(chunk_counts)), np.float32)
        incidence[
            chunk_set_ids, np.repeat(np.arange(len(chunk_counts)), chunk_counts)
        ] = 1
        intersections += (incidence @ incidence.T).astype(np.int64)
    np.fill_diagonal(intersections, sizes)
    return intersections
