"""Weighted source mixing with a low-discrepancy schedule, in pure Spark SQL.

Each source's documents are randomly ordered, concatenated and split into blocks with a fixed word count.
The mix is a sequence of slots, each holding one block. Slots are assigned to sources by mapping a
golden-ratio sequence onto the sources' cumulative shares, and a source's n-th slot gets its n-th block. Any
contiguous range of the mix therefore approximates the target proportions, wherever training stops.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelake.llm import documents
from ridelake.operators.groups import SaltedGroups
from ridelake.operators.skew import repeat_rows, running_totals
from ridelake.scratch import IntermediateTables, materialize

_SPACE = r"[\x20\x09-\x0D]"
_NOT_SPACE = r"[^\x20\x09-\x0D]"


class MixPlan(NamedTuple):
    """The layout of a data mix, without the document text.

    ``documents`` has one ``row`` per input row, with its ``size`` in words and its source's
    ``source_size`` and ``target``. Each record in ``pieces`` places a span of a ``row`` (``words`` words
    starting at ``first_word``) at ``offset`` in the block of a ``slot``, for a given ``epoch``. All indices
    are zero-based.
    """

    documents: DataFrame
    pieces: DataFrame

    def usage(self) -> DataFrame:
        """Return every input row with the number of words ``taken`` from it across all epochs."""
        words_taken = self.pieces.groupBy("row").agg(F.sum("words").alias("taken"))
        doc_usage = self.documents.join(words_taken, "row", "left").fillna(0, "taken")
        return doc_usage.select(
            "doc_id", "size", "source_size", "target", "taken", "source"
        )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_epochs: int = 3,
    block_words: int = 2048,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``share`` times the word count of ``docs``, allocated to each ``source`` by ``weight``.

    Each source is capped at ``max_epochs`` passes, and any shortfall is redistributed to the others by
    weight. Targets are rounded to the nearest word, so a source's last block may be partial.

    A null source is treated like any other. Sources without a positive weight contribute nothing, and
    multiple weights for a source are summed. Texts without words take no space, and long texts span blocks.
    Duplicate rows and rows with null ids count as separate documents. The plan depends on the rows and the
    seed, but not on row order. Empty input returns an empty plan.
    """
    word_count = F.regexp_count(
        F.coalesce("text", F.lit("")), F.lit(f"{_NOT_SPACE}+")
    ).cast("bigint")
    doc_sizes = docs.select(
        documents.doc_id(), documents.text_hash(), "source", word_count.alias("size")
    )
    doc_sizes = doc_sizes.withColumns(
        {"source_key": _source_key(), "row": F.monotonically_increasing_id()}
    )
    valid_weights = weights.filter("weight > 0 AND NOT isnan(weight)")
    source_weights = valid_weights.groupBy(_source_key().alias("source_key")).agg(
        F.sum("weight").alias("weight")
    )

    with IntermediateTables() as scratch:
        by_source = SaltedGroups(scratch.store(doc_sizes), "source_key", spread="row")
        source_stats = by_source.totals(source_size=F.sum("size")).join(
            source_weights, "source_key", "left"
        )
        sources = scratch.store(
            source_stats.withColumn("weight", F.zeroifnull("weight").cast("double"))
        )
        sources = sources.withColumn(
            "target", _capped_targets(sources, share, max_epochs)
        )
        sources = sources.withColumn("quota", F.round("target").cast("bigint"))
        doc_stats = materialize(by_source.attach(sources))
        blocks = _split_into_blocks(doc_stats, block_words, seed)
        pieces = blocks.join(
            _schedule_blocks(sources, block_words, scratch), ["source_key", "block"]
        )
        return MixPlan(doc_stats, materialize(pieces.drop("source_key")))


def build_mixed_texts(plan: MixPlan, docs: DataFrame) -> DataFrame:
    """Return the pieces of a mix with their ``text``. Read them in order of ``slot`` and ``offset``.

    ``docs`` must be the documents used to build the plan. Texts are split at the start of a word, so
    concatenating a document's pieces reproduces its text.
    """
    fields = ["slot", "offset", "source", "epoch", "first_word", "words"]
    doc_pieces = plan.pieces.groupBy("row", "size", *documents.ROW_KEY_COLUMNS).agg(
        F.collect_list(F.struct(*fields)).alias("pieces"),
        F.min("words").alias("shortest"),
    )
    texts = docs.select(documents.doc_id(), documents.text_hash(), "text").distinct()
    joined = doc_pieces.alias("wanted").join(
        texts.alias("stored"), documents.row_key_join_condition("wanted", "stored")
    )

    word_pattern = F.lit(f"{_SPACE}*+{_NOT_SPACE}++{_SPACE}*+")
    words = F.when(
        F.col("shortest") < F.col("size"), F.regexp_extract_all("text", word_pattern, 0)
    )
    tokenized = joined.select(
        "wanted.doc_id", "pieces", F.explode(F.array(words.otherwise(F.array("text"))))
    )

    def with_text(piece: Column) -> Column:
        return piece.withField(
            "text", F.array_join(F.slice("col", piece.first_word + 1, piece.words), "")
        )

    return tokenized.select("doc_id", F.inline(F.transform("pieces", with_text)))


def assign_round_robin_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign ``weights`` round-robin to the sources, sorted by code point with nulls last."""
    sources = docs.select("source").distinct().withColumn("sources", F.lit(1))
    ranked = running_totals(
        sources, [], F.struct(F.isnull("source"), "source"), ["sources"]
    )
    weight_index = (F.col("sources_before") % len(weights)).cast("int")
    return ranked.select(
        "source", F.get(F.lit(list(weights)), weight_index).alias("weight")
    )


def golden_stride(num_slots: int) -> int:
    """Return a stride near ``num_slots`` divided by the golden ratio that visits every slot exactly once.

    The continued fraction terms of ``num_slots / stride`` bound the discrepancy of the sequence, so the
    candidate with the smallest sum of terms is chosen.
    """

    def sum_partial_quotients(stride: int) -> int:
        total, dividend = 0, num_slots
        while stride:
            total, dividend, stride = (
                total + dividend // stride,
                stride,
                dividend % stride,
            )
        return total

    ideal = round(num_slots * (math.sqrt(5) - 1) / 2)
    candidates = sorted(
        range(max(ideal - 100, 1), ideal + 101), key=lambda stride: abs(stride - ideal)
    )
    return min(
        (stride for stride in candidates if math.gcd(stride, num_slots) == 1),
        key=sum_partial_quotients,
    )


def _source_key() -> Column:
    return F.coalesce(F.concat(F.lit("+"), F.col("source").cast("string")), F.lit(""))


def _capped_targets(sources: DataFrame, share: float, max_epochs: int) -> Column:
    """Compute each source's target word count by water-filling.

    Increase the words per unit of weight until the uncapped sources cover the remaining budget.
    """
    capacity = (F.col("source_size") * max_epochs).cast("double")
    weight = F.col("weight")
    words_per_weight, prev_num_capped = 0.0, -1
    while True:
        capped = weight * words_per_weight > capacity
        total_words, num_capped, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.count_if(capped),
            F.sum(F.when(capped, capacity)),
            F.sum(F.when(~capped, weight)),
        ).first()
        if num_capped <= prev_num_capped or not uncapped_weight:
            return F.least(capacity, weight * words_per_weight)
        words_per_weight = (share * total_words - (capped_words or 0)) / uncapped_weight
        prev_num_capped = num_capped


def _schedule_blocks(
    sources: DataFrame, block_words: int, scratch: IntermediateTables
) -> DataFrame:
    """Assign each ``slot`` a source and a ``block`` index, which is its rank among that source's slots."""
    num_blocks = F.expr(f"(quota + {block_words - 1}) div {block_words}").alias(
        "blocks"
    )
    block_ranges = running_totals(
        sources.select("source_key", num_blocks), [], F.col("source_key"), ["blocks"]
    )
    block_ranges = scratch.store(block_ranges)
    num_slots = block_ranges.agg(F.sum("blocks")).first()[0] or 1

    # Points are integer multiples of 1 / num_slots, so the interval lookup can be an equi-join.
    interval_point = (F.col("blocks_before") + F.col("copy") - 1).alias("point")
    intervals = repeat_rows(block_ranges, "blocks").select("source_key", interval_point)
    slot_point = (
        F.col("id").cast("decimal(19)") * golden_stride(num_slots) % num_slots
    ).cast("bigint")
    slots = sources.sparkSession.range(num_slots).select(
        F.col("id").alias("slot"), slot_point.alias("point")
    )
    assignments = scratch.store(
        slots.join(intervals, "point").select(
            "source_key", "slot", F.lit(1).alias("slots")
        )
    )
    ranked = running_totals(assignments, ["source_key"], F.col("slot"), ["slots"])
    return ranked.select("source_key", "slot", F.col("slots_before").alias("block"))


def _split_into_blocks(doc_stats: DataFrame, block_words: int, seed: int) -> DataFrame:
    """Randomly reorder each source's documents every epoch and split them at block boundaries."""
    epochs = F.explode(
        F.sequence(F.lit(0), F.expr("int((quota - 1) div source_size)"))
    ).alias("epoch")
    payload_cols = ["source_key", "source", "row", "size", *documents.ROW_KEY_COLUMNS]
    doc_epochs = doc_stats.filter("size > 0 AND quota > 0").select(
        *payload_cols, "quota", epochs
    )
    random_key = F.xxhash64(F.lit(seed), "epoch", *documents.ROW_KEY_COLUMNS)
    doc_spans = running_totals(
        doc_epochs, ["source_key"], F.struct("epoch", random_key, "row"), ["size"]
    )

    start = F.col("size_before")
    doc_spans = doc_spans.filter(start < F.col("quota")).withColumn(
        "end", F.least(start + F.col("size"), "quota")
    )
    block_index = F.expr(
        f"explode(sequence(size_before div {block_words}, (end - 1) div {block_words}))"
    )
    block_start = F.col("block") * block_words
    piece_start = F.greatest(start, block_start)
    return doc_spans.withColumn("block", block_index).select(
        *payload_cols,
        "epoch",
        "block",
        (piece_start - block_start).cast("int").alias("offset"),
        (piece_start - start).cast("int").alias("first_word"),
        (F.least("end", block_start + block_words) - piece_start)
        .cast("int")
        .alias("words"),
    )
