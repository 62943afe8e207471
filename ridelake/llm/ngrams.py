"""Distributed unigram and bigram counting, with lookup of per-n-gram values for the source texts.

One row per token would be many times the size of the text. Documents are therefore packed into blocks with
a local vocabulary, and each block sends its distinct n-grams as one list per hash shard. Lookup results are
returned as lists in the same order. An n-gram appears once per block regardless of its frequency, so both
block and shard sizes are bounded.
"""

from collections.abc import Iterator, Sequence
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelake.llm.arrays import (
    GOLDEN_GAMMA,
    LOWERCASE_TABLE,
    flatten_list_array,
    mix64,
    lengths_to_offsets,
    to_single_row,
    pack_binary,
    slice_batches,
    split_words,
    unpack_binary,
)
from ridelake.scratch import IntermediateTables

# Hash of the end-of-text token, which also serves as the context of a text's first word.
BOUNDARY_TOKEN = 0

_BLOCK_SCHEMA = "doc_ids array<bigint>, train array<boolean>, lengths array<bigint>, tokens binary, words binary"
_REQUEST_SCHEMA = (
    "shard int, block bigint, contexts binary, words binary, counts binary"
)
REPEATED_NGRAM_SCHEMA = (
    "shard int, contexts array<bigint>, words array<bigint>, counts array<bigint>"
)
_SHARD_COUNTS_SCHEMA = f"{REPEATED_NGRAM_SCHEMA}, singles bigint, doubles bigint, types bigint, tokens bigint, block bigint, slots binary"


def pack_blocks(texts: DataFrame, block_bytes: int) -> DataFrame:
    """Pack rows of ``doc_id``, ``text`` and ``train`` into one row per ``block``.

    The caller must materialize the result, because block ids are nondeterministic.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, block_bytes):
            lengths, hashes = [], []
            for chunk in slice_batches([batch]):
                words = split_words(chunk["text"], LOWERCASE_TABLE)
                lengths.append(np.diff(words.bounds) + 1)
                hashes.append(
                    np.insert(words.hashes(), words.bounds[1:], BOUNDARY_TOKEN)
                )
            tokens, vocabulary = pd.factorize(np.concatenate(hashes).view(np.int64))
            metadata = to_single_row(
                doc_ids=batch["doc_id"],
                train=batch["train"],
                lengths=np.concatenate(lengths),
            )
            content = {
                "tokens": [tokens.astype(np.int32).tobytes()],
                "words": [vocabulary.tobytes()],
            }
            yield pa.record_batch(metadata | content)

    return texts.mapInArrow(pack, _BLOCK_SCHEMA).withColumn(
        "block", F.monotonically_increasing_id()
    )


class BlockNgrams(NamedTuple):
    """A block's distinct n-grams, sorted by shard. ``of_token`` indexes the n-gram ending at each token."""

    contexts: np.ndarray
    words: np.ndarray
    shards: np.ndarray
    of_token: np.ndarray


def extract_block_ngrams(
    block: pa.Table | pa.RecordBatch, order: int, shards: int
) -> BlockNgrams:
    """Extract a block's unigrams (order 1, with a constant context) or bigrams (order 2)."""
    tokens = unpack_binary(block["tokens"], np.int32)
    vocabulary = unpack_binary(block["words"], np.int64)
    if order == 1:
        ngram_ids = tokens
        contexts = np.zeros_like(vocabulary)
        words = vocabulary
    else:
        ngram_ids, bigrams = pd.factorize(
            np.roll(tokens, 1).astype(np.int64) * len(vocabulary) + tokens
        )
        contexts, words = (
            vocabulary[index] for index in np.divmod(bigrams, len(vocabulary))
        )
    shard_ids = (mix64((contexts * 3 + words).view(np.uint64)) % shards).astype(
        np.min_scalar_type(shards)
    )
    sort_order = np.argsort(shard_ids, kind="stable")
    rank = np.empty(len(shard_ids), np.int32)
    rank[sort_order] = np.arange(len(shard_ids))
    return BlockNgrams(
        contexts[sort_order], words[sort_order], shard_ids[sort_order], rank[ngram_ids]
    )


class NgramCounts:
    """Counts of all n-grams of one order in the training texts of the given blocks.

    ``repeated`` has one row per ``shard``, with the ``contexts``, ``words`` and ``counts`` of the n-grams
    seen more than once. For singletons, only their total number is stored, as ``singles``. Shards are counted
    in ``n_passes`` passes to reduce peak shuffle disk usage.
    """

    def __init__(
        self,
        blocks: DataFrame,
        order: int,
        shards: int,
        intermediates: IntermediateTables,
        n_passes: int = 1,
    ):
        pass_counts = []
        for pass_index in range(n_passes):
            shard_range = range(
                shards * pass_index // n_passes, shards * (pass_index + 1) // n_passes
            )
            requests = blocks.mapInArrow(
                partial(
                    _build_shard_requests,
                    order=order,
                    shards=shards,
                    wanted=shard_range,
                ),
                _REQUEST_SCHEMA,
            )
            pass_counts.append(
                intermediates.store(
                    requests.groupBy("shard").applyInArrow(
                        _count_shard, _SHARD_COUNTS_SCHEMA
                    )
                )
            )
        shard_counts = reduce(DataFrame.union, pass_counts)
        self._order = order
        self._slots = shard_counts.where("block IS NOT NULL").select(
            "shard", "block", "slots"
        )
        self.repeated = shard_counts.where("block IS NULL").select(
            "shard", "contexts", "words", "counts"
        )
        totals = (
            F.zeroifnull(F.sum(name))
            for name in ("singles", "doubles", "types", "tokens")
        )
        self.singles, self.doubles, self.types, self.tokens = shard_counts.agg(
            *totals
        ).first()

    def answer(
        self,
        block_filter: Column,
        repeated_values: DataFrame,
        unseen_values: Sequence[float],
        singleton_values: Sequence[float],
    ) -> DataFrame:
        """Look up n-gram ``values``, returning one row per ``shard`` and ``block`` matching ``block_filter``.

        ``repeated_values`` holds the ``values`` of each ``shard``'s repeated n-grams, in one row or in several
        ordered by ``place``. All other n-grams default to ``unseen_values`` or ``singleton_values``.
        """

        def look_up(requests: pa.Table, shard_values: pa.Table) -> pa.Table:
            values = np.concatenate(
                [
                    unseen_values,
                    singleton_values,
                    flatten_list_array(shard_values.sort_by("place")["values"]),
                ]
            ).reshape(-1, len(unseen_values))
            offsets = (
                lengths_to_offsets(pc.binary_length(requests["slots"]))
                // 4
                * len(unseen_values)
            )
            packed_values = pack_binary(
                values.take(unpack_binary(requests["slots"], np.int32), axis=0).ravel(),
                offsets,
            )
            return pa.table(
                {
                    "block": requests["block"],
                    "shard": requests["shard"],
                    "values": packed_values,
                }
            )

        by_shard = repeated_values.select(
            F.col("shard").alias("home"), "place", "values"
        ).groupBy("home")
        cogrouped = self._slots.where(block_filter).groupBy("shard").cogroup(by_shard)
        results = cogrouped.applyInArrow(
            look_up, "block bigint, shard int, values binary"
        )
        return results.withColumn("order", F.lit(self._order))


def _build_shard_requests(
    batches: Iterator[pa.RecordBatch], order: int, shards: int, wanted: range
) -> Iterator[pa.RecordBatch]:
    for block in (
        batch.slice(row, 1) for batch in batches for row in range(len(batch))
    ):
        ngrams = extract_block_ngrams(block, order, shards)
        train_mask = np.repeat(
            block["train"].flatten().to_pylist(), flatten_list_array(block["lengths"])
        )
        counts = np.bincount(
            ngrams.of_token[train_mask], minlength=len(ngrams.words)
        ).astype(np.int32)
        shard_slice = slice(
            *np.searchsorted(ngrams.shards, [wanted.start, wanted.stop])
        )
        shard_ids, sizes = np.unique(ngrams.shards[shard_slice], return_counts=True)
        columns = {"contexts": ngrams.contexts, "words": ngrams.words, "counts": counts}
        yield pa.record_batch(
            {
                "shard": shard_ids.astype(np.int32),
                "block": pa.repeat(block["block"][0], len(shard_ids)),
            }
            | {
                name: pack_binary(values[shard_slice], lengths_to_offsets(sizes))
                for name, values in columns.items()
            }
        )


def _count_shard(requests: pa.Table) -> pa.Table:
    """Return one row of aggregated counts for the shard, plus one row of lookup slots per block.

    Slot 0 is for unseen n-grams, slot 1 is for singletons, and slots from 2 up identify repeated n-grams.
    """
    contexts = unpack_binary(requests["contexts"], np.int64)
    words = unpack_binary(requests["words"], np.int64)
    ngram_ids, unique_hashes = pd.factorize(
        contexts.view(np.uint64) * GOLDEN_GAMMA + words.view(np.uint64)
    )
    counts = np.bincount(ngram_ids, unpack_binary(requests["counts"], np.int32)).astype(
        np.int64
    )
    slots = np.where(counts > 1, 1 + np.cumsum(counts > 1), counts).astype(np.int32)
    source_index = np.empty(len(unique_hashes), np.int64)
    source_index[ngram_ids] = np.arange(len(ngram_ids))
    repeated = np.flatnonzero(counts > 1)
    list_columns = {
        "contexts": contexts[source_index[repeated]],
        "words": words[source_index[repeated]],
        "counts": counts[repeated],
    }
    sum_columns = {
        "singles": counts == 1,
        "doubles": counts == 2,
        "types": counts > 0,
        "tokens": counts,
    }
    shard_row = to_single_row(**list_columns) | {
        name: [values.sum()] for name, values in sum_columns.items()
    }
    offsets = lengths_to_offsets(pc.binary_length(requests["words"])) // words.itemsize
    block_rows = {
        "block": requests["block"],
        "slots": pack_binary(slots[ngram_ids], offsets),
    }
    rows = pa.concat_tables(
        [pa.table(shard_row), pa.table(block_rows)], promote_options="default"
    )
    return rows.append_column("shard", pa.repeat(requests["shard"][0], len(rows)))
