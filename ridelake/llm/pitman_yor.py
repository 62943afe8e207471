"""Text scoring with a hierarchical Pitman-Yor bigram model of the whole corpus.

The model uses the Chinese restaurant franchise representation. Each context word has a restaurant whose
customers are the tokens that follow it. Each table is a customer in a shared parent (unigram) restaurant,
whose base distribution is uniform over the vocabulary plus one unknown word. Several Gibbs chains resample
the two levels alternately, updating all n-grams of a level in parallel. A token's probability is the mean of
the chains' predictions.

An n-gram with one customer always has one table, so only repeated unigrams and bigrams are resampled.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelake.llm import documents
from ridelake.llm.arrays import (
    flatten_list_array,
    to_list_array,
    lengths_to_offsets,
    to_single_row,
    segment_sums,
    unpack_binary,
)
from ridelake.llm.ngrams import (
    REPEATED_NGRAM_SCHEMA,
    NgramCounts,
    extract_block_ngrams,
    pack_blocks,
)
from ridelake.llm.seating import TableCountSampler
from ridelake.scratch import IntermediateTables, materialize
from ridelake.session import get_shuffle_partitions

_SCORE_SCHEMA = "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, base_score double, score double"
_TOKENS_PER_SHARD = 1_200_000


@dataclass(frozen=True)
class SamplerConfig:
    """Gibbs sampler settings. If ``discount`` is unset, each level estimates it from its rare n-grams."""

    chains: int = 3
    sweeps: int = 3
    strength: float = 5.0
    discount: float | None = None
    seed: int = 0


def score_texts(
    docs: DataFrame,
    train: Column,
    config: SamplerConfig = SamplerConfig(),
    block_bytes: int = 8 << 20,
    n_passes: int = 3,
) -> DataFrame:
    """Fit the model on the rows where ``train`` is true, then score every row.

    Texts are split on ASCII whitespace, A-Z are lowercased, and an end-of-text token is appended. Tokens are
    identified by 64-bit hashes. Each output row has ``doc_id``, ``held_out``, ``n_tokens``, ``n_known``
    (tokens seen in training), ``score`` (log10 probability), ``perplexity``, ``train_tokens`` (corpus total)
    and ``base_score`` (log10 probability under a unigram baseline with add-0.5 smoothing). ``block_bytes``
    bounds task memory, and a higher ``n_passes`` reduces the disk usage of the two large shuffles.

    A null or empty text has only the end-of-text token, a null ``train`` means held out, and null ids pass
    through. Duplicate rows are each counted and scored. With no training rows, every token is the unknown word
    and has probability 1. Empty input returns no rows. Results do not depend on input order or partitioning.
    """
    spark = docs.sparkSession
    texts = docs.select(
        documents.doc_id(),
        documents.text(),
        F.coalesce(train, F.lit(False)).alias("train"),
    )
    with IntermediateTables(sparing_disk=True) as intermediates:
        blocks = intermediates.store(pack_blocks(texts, block_bytes))
        n_tokens = blocks.select(F.explode("lengths")).agg(F.sum("col")).first()[0] or 0
        shards = max(get_shuffle_partitions(spark), n_tokens // _TOKENS_PER_SHARD)
        unigrams = NgramCounts(blocks, 1, shards, intermediates)
        bigrams = NgramCounts(blocks, 2, shards, intermediates, n_passes)

        franchise = _ChineseRestaurantFranchise(
            unigrams, bigrams, config, intermediates
        )
        for sweep in range(config.sweeps):
            franchise.reseat_contexts(sweep)
            franchise.reseat_parent(sweep)

        score_block = _make_block_scorer(
            config, shards, unigrams.tokens + 0.5 * (unigrams.types + 1)
        )
        pass_scores = []
        for block_filter in (
            F.pmod(F.hash("block"), n_passes) == pass_index
            for pass_index in range(n_passes)
        ):
            ngram_values = (
                franchise.answers(block_filter)
                .withColumnRenamed("block", "asker")
                .groupBy("asker")
            )
            cogrouped = (
                blocks.filter(block_filter).groupBy("block").cogroup(ngram_values)
            )
            pass_scores.append(
                materialize(cogrouped.applyInArrow(score_block, _SCORE_SCHEMA), spark)
            )
    return reduce(DataFrame.union, pass_scores).select(
        *["doc_id", "held_out", "n_tokens", "n_known"],
        F.lit(unigrams.tokens).cast("bigint").alias("train_tokens"),
        *["base_score", "score"],
        F.pow(F.lit(10.0), -F.col("score") / F.col("n_tokens")).alias("perplexity"),
    )


class _ChineseRestaurantFranchise:
    """Sampler state, held in two DataFrames with per-chain counts. Starts with one table per customer.

    Repeated bigrams stay in their shards, where ``joined`` counts the customers who joined an existing table.
    Each repeated word has one row, with ``own_tables`` (the table count of its context restaurant) and its
    ``customers`` and ``tables`` in the parent. A word is shuffled at most once to each shard, regardless of
    how many of the shard's bigrams contain it.
    """

    def __init__(
        self,
        words: NgramCounts,
        bigrams: NgramCounts,
        config: SamplerConfig,
        intermediates: IntermediateTables,
    ):
        self._word_counts = words
        self._pair_counts = bigrams
        self._sampler = config
        self._steps = intermediates
        self._parent_discount = config.discount or _estimate_discount(words)
        self._discount = config.discount or _estimate_discount(bigrams)
        self._base = 1 / (words.types + 1)
        zeros = F.array_repeat(
            F.lit(0).cast("bigint"), F.size("counts") * config.chains
        )
        self._pairs = bigrams.repeated.withColumn("joined", zeros)
        exploded = words.repeated.select(
            "shard", F.posexplode(F.arrays_zip("words", "counts"))
        )
        word_rows = exploded.select("shard", "pos", "col.*").toDF(
            "shard", "place", "word", "count"
        )
        initial_counts = F.array_repeat("count", config.chains)
        self._words = word_rows.withColumns(
            {
                "own_tables": initial_counts,
                "customers": initial_counts,
                "tables": initial_counts,
            }
        )
        self._parent_customers = self._parent_tables = [words.tokens] * config.chains

    def reseat_contexts(self, sweep: int) -> None:
        """Resample each repeated bigram's table count, given its context's tables and the parent probabilities."""
        word_stats = self._words.select(
            "word", "own_tables", self._each_chain(self._word_chance).alias("parent")
        )
        shard_words = self._pairs.select(
            "shard", F.explode(F.array_union("contexts", "words"))
        ).toDF("asker", "word")
        cogrouped = (
            self._pairs.drop("values")
            .groupBy("shard")
            .cogroup(shard_words.join(word_stats, "word").groupBy("asker"))
        )
        resample = _make_bigram_sampler(self._sampler, self._discount, sweep)
        resampled = cogrouped.applyInArrow(
            resample,
            f"{REPEATED_NGRAM_SCHEMA}, joined array<bigint>, values array<double>",
        )
        self._pairs = self._steps.store(resampled, replacing=self._pairs)

    def reseat_parent(self, sweep: int) -> None:
        """Recompute the parent's customer counts (one per context table), then resample its table counts."""
        chains = range(self._sampler.chains)
        discount = self._parent_discount
        shard_sums = self._pairs.select("contexts", "words", "joined").mapInArrow(
            partial(_sum_joins_by_word, chains=len(chains)),
            "word bigint, at_own array<bigint>, at_others array<bigint>",
        )

        def sum_per_chain(column: str) -> Column:
            return self._each_chain(lambda chain: F.sum(F.col(column)[chain])).alias(
                column
            )

        def subtract_from_count(column: str) -> Column:
            return self._each_chain(
                lambda chain: F.col("count") - F.zeroifnull(F.col(column)[chain])
            )

        joined_counts = shard_sums.groupBy("word").agg(
            sum_per_chain("at_own"), sum_per_chain("at_others")
        )
        updated_counts = {
            "own_tables": subtract_from_count("at_own"),
            "customers": subtract_from_count("at_others"),
        }
        words = (
            self._words.join(joined_counts, "word", "left")
            .withColumns(updated_counts)
            .drop("at_own", "at_others")
        )
        new_table_weights = self._each_chain(
            lambda chain: self._parent_openness(chain)
            - discount * F.col("tables")[chain]
        )
        base_probs = F.array_repeat(F.lit(self._base), len(chains))
        seed = F.xxhash64(F.lit(self._sampler.seed), F.lit(sweep), "word")
        tables = _make_table_count_sampler(discount)(
            "customers", new_table_weights, base_probs, seed
        )
        self._words = self._steps.store(
            words.withColumn("tables", tables), replacing=self._words
        )

        def sum_with_singletons(column: str) -> Column:
            return self._each_chain(
                lambda chain: F.zeroifnull(F.sum(F.col(column)[chain]))
                + self._word_counts.singles
            )

        self._parent_customers, self._parent_tables = self._words.agg(
            sum_with_singletons("customers"), sum_with_singletons("tables")
        ).first()

    def answers(self, block_filter: Column) -> DataFrame:
        """Return the values needed to score the blocks matching ``block_filter``, tagged by n-gram ``order``.

        Unigram values are the count, the backoff weight for each chain, then the parent probability for each
        chain. A bigram's value is its count minus the discount times its mean table count.
        """
        chains = range(self._sampler.chains)
        strength = self._sampler.strength

        def build_unigram_values[Number](
            count: Number, context_tables: list[Number], parent_probs: list[Number]
        ) -> list[Number]:
            return [
                count,
                *(
                    self._openness(tables) / (strength + count)
                    for tables in context_tables
                ),
                *parent_probs,
            ]

        unseen_values, singleton_values = (
            build_unigram_values(
                count,
                [count for _ in chains],
                [self._parent_chance(chain, count, count) for chain in chains],
            )
            for count in (0, 1)
        )
        context_tables = [F.col("own_tables")[chain] for chain in chains]
        parent_probs = [self._word_chance(chain) for chain in chains]
        unigrams = self._words.withColumn(
            "values",
            F.array(build_unigram_values(F.col("count"), context_tables, parent_probs)),
        )
        bigrams = self._pairs.withColumn("place", F.lit(0))
        unigram_results = self._word_counts.answer(
            block_filter, unigrams, unseen_values, singleton_values
        )
        return unigram_results.union(
            self._pair_counts.answer(block_filter, bigrams, [0.0], [1 - self._discount])
        )

    def _each_chain(self, make_column: Callable[[int], Column]) -> Column:
        return F.array(*map(make_column, range(self._sampler.chains)))

    def _openness[Number](self, tables: Number) -> Number:
        return self._sampler.strength + self._discount * tables

    def _parent_openness(self, chain: int) -> float:
        return (
            self._sampler.strength + self._parent_discount * self._parent_tables[chain]
        )

    def _parent_chance[Number](
        self, chain: int, customers: Number, tables: Number
    ) -> Number:
        weight = (
            customers
            - self._parent_discount * tables
            + self._parent_openness(chain) * self._base
        )
        return weight / (self._sampler.strength + self._parent_customers[chain])

    def _word_chance(self, chain: int) -> Column:
        return self._parent_chance(
            chain, F.col("customers")[chain], F.col("tables")[chain]
        )


def _estimate_discount(counts: NgramCounts) -> float:
    """Return the leave-one-out discount estimate of Ney, Essen and Kneser.

    Pseudo-counts of one singleton and one doubleton keep the estimate within (0, 1).
    """
    return (counts.singles + 1) / (counts.singles + 2 * counts.doubles + 3)


def _make_bigram_sampler(
    config: SamplerConfig, discount: float, sweep: int
) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def resample(shard: pa.Table, word_stats: pa.Table) -> pa.Table:
        contexts, words, counts = (
            flatten_list_array(shard[name])[:, None]
            for name in ("contexts", "words", "counts")
        )
        word_stats = word_stats.sort_by("word")

        def look_up_stat(word_hashes: np.ndarray, name: str) -> np.ndarray:
            return flatten_list_array(word_stats[name]).reshape(-1, config.chains)[
                np.searchsorted(word_stats["word"], word_hashes.ravel())
            ]

        tables = counts - flatten_list_array(shard["joined"]).reshape(-1, config.chains)
        new_table_weights = config.strength + discount * (
            look_up_stat(contexts, "own_tables") - tables
        )
        seeds = (
            contexts * 5
            + words
            + (config.seed << 32)
            + sweep * config.chains
            + np.arange(config.chains)
        )
        sampler_inputs = np.broadcast_arrays(
            counts,
            new_table_weights,
            look_up_stat(words, "parent"),
            seeds.view(np.uint64),
        )
        tables = (
            TableCountSampler(discount)
            .draw(*map(np.ravel, sampler_inputs))
            .reshape(tables.shape)
        )
        new_state = to_single_row(
            joined=(counts - tables).ravel(),
            values=(counts - discount * tables).mean(axis=1),
        )
        return pa.table({name: shard[name] for name in shard.column_names} | new_state)

    return resample


def _sum_joins_by_word(
    batches: Iterator[pa.RecordBatch], chains: int
) -> Iterator[pa.RecordBatch]:
    """Sum each shard's ``joined`` counts by context word (``at_own``) and by predicted word (``at_others``)."""
    for shard in (
        batch.slice(row, 1) for batch in batches for row in range(len(batch))
    ):
        joined_counts = flatten_list_array(shard["joined"]).reshape(-1, chains)
        is_nonzero = joined_counts.any(axis=1)
        words, inverse_indices = np.unique(
            [
                flatten_list_array(shard[name])[is_nonzero]
                for name in ("contexts", "words")
            ],
            return_inverse=True,
        )
        sums = np.zeros((2, len(words), chains), np.int64)
        for word_sums, word_ids in zip(sums, inverse_indices):
            np.add.at(word_sums, word_ids, joined_counts[is_nonzero])
        context_sums, predicted_sums = (
            to_list_array(word_sums.ravel(), np.arange(len(words) + 1) * chains)
            for word_sums in sums
        )
        yield pa.record_batch(
            {"word": words, "at_own": context_sums, "at_others": predicted_sums}
        )


def _make_table_count_sampler(discount: float) -> Callable[..., Column]:
    """Wrap ``TableCountSampler.draw`` in an Arrow UDF that takes per-chain array columns and a seed column."""

    def draw(
        batches: Iterator[tuple[pa.Array, pa.Array, pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        sampler = None
        for customers, new_table_weights, parent_probs, seeds in batches:
            sampler = sampler or TableCountSampler(discount)
            chains = len(customers[0])
            chain_seeds = (
                (seeds.to_numpy()[:, None] + np.arange(chains)).ravel().view(np.uint64)
            )
            tables = sampler.draw(
                flatten_list_array(customers),
                flatten_list_array(new_table_weights),
                flatten_list_array(parent_probs),
                chain_seeds,
            )
            yield to_list_array(tables, np.arange(len(seeds) + 1) * chains)

    return F.arrow_udf(draw, "array<bigint>")


def _make_block_scorer(
    config: SamplerConfig, shards: int, smoothed_total: float
) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def score_block(block: pa.Table, ngram_values: pa.Table) -> pa.Table:
        def unpack_ngram_values(order: int) -> tuple[np.ndarray, np.ndarray]:
            values = unpack_binary(
                ngram_values.filter(pc.field("order") == order).sort_by("shard")[
                    "values"
                ],
                np.float64,
            )
            return values, extract_block_ngrams(block, order, shards).of_token

        unigram_values, word_ids = unpack_ngram_values(1)
        counts, *chain_values = unigram_values.reshape(
            -1, 1 + 2 * config.chains
        ).T.copy()
        context_ids = np.roll(word_ids, 1)
        discounted_counts, bigram_ids = unpack_ngram_values(2)
        probs = discounted_counts[bigram_ids] / (config.strength + counts[context_ids])
        for backoff_weights, parent_probs in zip(
            chain_values[: config.chains], chain_values[config.chains :]
        ):
            probs += (
                backoff_weights[context_ids] * parent_probs[word_ids] / config.chains
            )

        offsets = lengths_to_offsets(flatten_list_array(block["lengths"]))
        return pa.table(
            {
                "doc_id": pc.list_flatten(block["doc_ids"]),
                "held_out": pc.invert(pc.list_flatten(block["train"])),
                "n_tokens": np.diff(offsets),
                "n_known": segment_sums(
                    (counts > 0).astype(np.int64)[word_ids], offsets
                ),
                "base_score": segment_sums(
                    np.log10((counts + 0.5) / smoothed_total)[word_ids], offsets
                ),
                "score": segment_sums(np.log10(probs), offsets),
            }
        )

    return score_block
