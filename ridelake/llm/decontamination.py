"""Benchmark contamination detection using spaced seeds, which tolerate word substitutions.

A seed is a hash of the six words selected by a mask, skipping those in between. Benchmark seeds are joined
with document seeds, and each hit is verified against its surrounding words. A document overlaps a benchmark
item if at least 10 words match in a 13-word window. The masks are lossless for such overlaps: for any three
substitutions in a window, at least one mask avoids them all.

Words are runs of letters and digits. Matching ignores case, punctuation and spacing.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelake.llm import documents
from ridelake.llm.arrays import (
    STRIP_PUNCTUATION_TABLE,
    hash_skipgrams,
    to_list_array,
    offsets_to_segment_ids,
    normalize_texts,
    slice_batches,
    split_words,
)
from ridelake.operators.groups import SaltedGroups
from ridelake.scratch import IntermediateTables, materialize

SEED_MASKS = (
    "111111",
    "11010111",
    "1100100111",
    "1110001011",
    "1110110001",
    "11001010011",
)
WINDOW, LEAST_MATCHES = 13, 10

_SEED_OFFSETS = [
    [offset for offset, bit in enumerate(mask) if bit == "1"] for mask in SEED_MASKS
]
# Word offsets, relative to a seed, covering every window that can contain it.
_CONTEXT_OFFSETS = np.arange(min(map(len, SEED_MASKS)) - WINDOW, WINDOW)
_SEED_SCHEMA = "seed bigint, first_word bigint, last_word bigint, n_words bigint, context array<bigint>"
# Sentinels that pad both ends of a text. They differ so that padding never counts as a match.
_DOCUMENT_EDGE, _ITEM_EDGE = 1, 2
_PROBE_SHIFTS = (0, 6, 12, 18)


def mark_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Return ``doc_id``, a ``contaminated`` flag and the benchmark ``overlaps`` for each input row.

    ``benchmark`` must have ``item_id`` and ``text``. Each overlap holds the item id, the zero-based indices
    of the first and last document words covered by verified seeds, and the ``matches`` in the best window.

    Items of six to nine words must match in full. Shorter or null items are inconclusive and are ignored.
    Null ids are preserved, duplicate rows each get a result, and benchmark items are deduplicated. Documents
    without words are never flagged, and an empty benchmark flags nothing. Empty input returns no rows.
    """
    return _detect_contamination(docs, benchmark).drop("text_hash")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Drop the rows flagged by ``mark_contaminated``, leaving all columns unchanged."""
    return documents.drop_by_row_key(
        docs, _detect_contamination(docs, benchmark).filter("contaminated")
    )


def _detect_contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    items = benchmark.select(
        F.col("item_id").cast("bigint"), documents.text()
    ).distinct()
    texts = docs.select(documents.doc_id(), documents.text_hash(), documents.text())
    with IntermediateTables() as scratch:
        item_seeds = scratch.store(
            items.mapInArrow(
                _extract_benchmark_seeds, f"item_id bigint, {_SEED_SCHEMA}"
            )
        )
        extract_seeds = partial(
            _extract_document_seeds, sieve=_build_bloom_filter(item_seeds)
        )
        doc_seeds = scratch.store(
            texts.mapInArrow(
                extract_seeds, f"doc_id bigint, text_hash bigint, {_SEED_SCHEMA}"
            )
        )
        overlaps = _verify_seed_hits(
            doc_seeds.filter("seed IS NOT NULL"), item_seeds
        ).alias("found")
        doc_keys = doc_seeds.filter("seed IS NULL").alias("doc")
        return materialize(
            doc_keys.join(
                overlaps, documents.row_key_join_condition("doc", "found"), "left"
            ).select(
                "doc.doc_id",
                "doc.text_hash",
                F.isnotnull("overlaps").alias("contaminated"),
                F.coalesce("overlaps", F.array()).alias("overlaps"),
            )
        )


def _verify_seed_hits(hits: DataFrame, item_seeds: DataFrame) -> DataFrame:
    """Join document and benchmark seeds, keeping hits that lie in a window with enough matching words."""
    by_seed = SaltedGroups(hits, "seed", spread="doc_id")
    item_contexts = item_seeds.select(
        "seed",
        "item_id",
        F.col("context").alias("expected"),
        F.least("n_words", F.lit(LEAST_MATCHES)).alias("needed"),
    )
    candidates = by_seed.attach(by_seed.totals().join(item_contexts, "seed"))

    match_bits = (
        F.expr(f"shiftleft(int(context[{i}] = expected[{i}]), {i})")
        for i in range(len(_CONTEXT_OFFSETS))
    )
    # explode() prevents Spark from inlining the whole comparison into each window expression below.
    candidates = candidates.withColumn(
        "agreement", F.explode(F.array(reduce(Column.bitwiseOR, match_bits)))
    )
    window_masks = (
        (2**WINDOW - 1) << start for start in range(len(_CONTEXT_OFFSETS) - WINDOW + 1)
    )
    max_matches = F.greatest(
        *(F.bit_count(F.col("agreement").bitwiseAND(mask)) for mask in window_masks)
    )
    verified = candidates.withColumn("matches", max_matches).filter("matches >= needed")

    overlap = F.struct(
        "item_id",
        F.min("first_word").alias("first_word"),
        F.max("last_word").alias("last_word"),
        F.max("matches").alias("matches"),
    )
    overlaps = verified.groupBy(*documents.ROW_KEY_COLUMNS, "item_id").agg(
        overlap.alias("overlap")
    )
    return overlaps.groupBy(*documents.ROW_KEY_COLUMNS).agg(
        F.sort_array(F.collect_list("overlap")).alias("overlaps")
    )


def _build_bloom_filter(item_seeds: DataFrame) -> np.ndarray:
    """Build a 1 to 32 MB Bloom filter of benchmark seeds to prune document seeds before the join."""
    index_bits = min(max((2 * item_seeds.count()).bit_length(), 17), 22)
    probes = " | ".join(
        f"shiftleft(1L, int(shiftright(seed, {shift}) & 63))" for shift in _PROBE_SHIFTS
    )
    nonzero_words = item_seeds.groupBy(
        F.shiftrightunsigned("seed", 64 - index_bits)
    ).agg(F.bit_or(F.expr(probes)))
    indices, filter_words = (
        column.to_numpy() for column in nonzero_words.toArrow().columns
    )
    bloom_filter = np.zeros(1 << index_bits, np.int64)
    bloom_filter[indices] = filter_words
    return bloom_filter.view(np.uint64)


class _PaddedWordHashes:
    """A flat array of word hashes for a batch of texts, with ``WINDOW`` padding values around each text."""

    def __init__(self, batch: pa.RecordBatch, pad_value: int):
        words = split_words(normalize_texts(batch["text"]), STRIP_PUNCTUATION_TABLE)
        self.names = batch.drop_columns("text")
        self._lengths = np.diff(words.bounds)
        self._starts = words.bounds[:-1] + WINDOW * np.arange(1, len(batch) + 1)
        self.hashes = np.full(
            words.bounds[-1] + WINDOW * (len(batch) + 1), pad_value, np.uint64
        )
        self.hashes[
            np.arange(words.bounds[-1])
            + WINDOW * (offsets_to_segment_ids(words.bounds) + 1)
        ] = words.hashes()

    def seed_rows(
        self, seeds: np.ndarray, positions: np.ndarray, span: int
    ) -> pa.RecordBatch:
        """Return a row for each seed at ``positions`` that lies entirely within one text."""
        text_idx = np.maximum(np.searchsorted(self._starts, positions, "right") - 1, 0)
        first_word = positions - self._starts[text_idx]
        in_bounds = (first_word >= 0) & (first_word + span <= self._lengths[text_idx])
        positions, text_idx, first_word = (
            positions[in_bounds],
            text_idx[in_bounds],
            first_word[in_bounds],
        )
        context = self.hashes[positions[:, None] + _CONTEXT_OFFSETS].view(np.int64)
        key_columns = {
            name: self.names[name].take(text_idx) for name in self.names.column_names
        }
        return pa.record_batch(
            key_columns
            | {
                "seed": seeds[positions].view(np.int64),
                "first_word": first_word,
                "last_word": first_word + span - 1,
                "n_words": self._lengths[text_idx],
                "context": to_list_array(
                    context.ravel(), np.arange(len(context) + 1) * len(_CONTEXT_OFFSETS)
                ),
            }
        )


def _extract_benchmark_seeds(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, 1 << 18):
        padded = _PaddedWordHashes(batch, _ITEM_EDGE)
        for offsets in _SEED_OFFSETS:
            seeds = hash_skipgrams(padded.hashes, offsets)
            yield padded.seed_rows(seeds, np.arange(len(seeds)), offsets[-1] + 1)


def _extract_document_seeds(
    batches: Iterator[pa.RecordBatch], sieve: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield the seeds that pass the Bloom filter ``sieve``, plus one row with a null seed per document."""
    index_shift = 64 - (len(sieve) - 1).bit_length()
    for batch in slice_batches(batches):
        padded = _PaddedWordHashes(batch, _DOCUMENT_EDGE)
        results = [padded.names]
        for offsets in _SEED_OFFSETS:
            seeds = hash_skipgrams(padded.hashes, offsets)
            filter_words = sieve[(seeds >> index_shift).view(np.int64)]
            positions = np.flatnonzero(filter_words != 0)
            for shift in _PROBE_SHIFTS:
                positions = positions[
                    filter_words[positions] >> (seeds[positions] >> shift & 63) & 1 == 1
                ]
            results.append(padded.seed_rows(seeds, positions, offsets[-1] + 1))
        yield from pa.concat_tables(
            map(pa.table, results), promote_options="default"
        ).combine_chunks().to_batches()
