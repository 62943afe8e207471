"""URL filtering with allow/block rules, falling back to two character-level language models.

One variable-order Markov model is trained on accepted URLs and one on rejected URLs, both with
Witten-Bell interpolation. A URL's per-character log-likelihood ratio is calibrated to a probability on
held-out examples. Characters are the bytes of the URL, with A-Z lower-cased.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridelake.llm import documents
from ridelake.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    segment_sums,
    slice_batches,
    unique_counts,
)
from ridelake.llm.noisy_or import softplus, sigmoid
from ridelake.scratch import IntermediateTables

ALLOW, BLOCK = "allow", "block"

# N-grams are packed into integers: a sentinel 1 bit, then nine bits per symbol (a byte or the boundary marker).
_BITS, _BORDER = 9, 256
_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"


class Rule(NamedTuple):
    """An allow/block rule matching URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str


@dataclass(frozen=True)
class MarkovModel:
    """Sorted n-grams (``grams``) and their discounted conditional probabilities (``shares``)."""

    grams: np.ndarray
    shares: np.ndarray

    def log_chances(self, ngrams: np.ndarray, order: int) -> np.ndarray:
        """Return the log probability of each n-gram's last symbol, interpolated with lower-order contexts."""
        contexts, sizes = unique_counts(self.grams >> _BITS)
        context_mass = segment_sums(self.shares, lengths_to_offsets(sizes))
        probs = np.full(len(ngrams), 1 / (_BORDER + 1))
        for n in range(1, order + 2):
            sentinel = 1 << _BITS * n
            suffixes = ngrams % sentinel + sentinel
            backoff_weights = 1 - _look_up(contexts, context_mass, suffixes >> _BITS)
            probs = (
                _look_up(self.grams, self.shares, suffixes) + backoff_weights * probs
            )
        return np.log(probs)


@dataclass(frozen=True)
class UrlModel:
    """The two Markov models and the linear calibration from their log-likelihood ratio to a rejection logit."""

    order: int
    accepted: MarkovModel
    rejected: MarkovModel
    slope: float = 1.0
    intercept: float = 0.0


def apply_rules(pages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add the ``host`` and ``path`` parsed from each ``url``, the matching ``rule`` and its ``verdict``.

    The host follows the first ``://`` and has A-Z lower-cased. Host and path are empty if the URL is null
    or lacks ``://``. The longest matching rule takes precedence, with ties broken by rule order. If none
    matches, rule and verdict are null. Existing output columns are overwritten.
    """
    host, path = (
        F.coalesce(F.regexp_extract("url", _HOST_AND_PATH, group), F.lit(""))
        for group in (1, 2)
    )
    parsed = pages.withColumns(
        {"host": F.translate(host, ascii_uppercase, ascii_lowercase), "path": path}
    )

    def match_rule(rule: Rule) -> Column:
        is_match = F.concat(F.lit("."), "host").endswith(f".{rule.host}") & F.col(
            "path"
        ).startswith(rule.path)
        return F.when(is_match, F.lit([rule.host + rule.path, rule.verdict]))

    longest_first = sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    best_match = F.coalesce(
        *map(match_rule, longest_first), F.lit(None).cast("array<string>")
    )
    return parsed.withColumns({"rule": best_match[0], "verdict": best_match[1]})


def fit_url_model(
    examples: DataFrame, order: int = 5, max_grams: int = 1_000_000
) -> UrlModel:
    """Train on rows whose ``url`` has a ``verdict``, holding out a fifth of the URLs for calibration.

    Uses contexts of up to ``order`` characters that occur more than once. If more than ``max_grams`` n-grams
    remain, the rarest are pruned and back off to shorter contexts. If the training counts lack either class,
    every log ratio is 0. If the calibration set lacks either class, the log ratio is used as the logit.
    """
    if not 0 <= order <= 5:
        raise ValueError("contexts can have 0 to 5 characters")
    labelled = examples.filter(F.col("verdict").isin(ALLOW, BLOCK))
    urls = labelled.select(
        documents.text("url"), (F.col("verdict") == BLOCK).alias("rejected")
    )
    is_calibration = F.xxhash64("text") % 5 == 0

    with IntermediateTables() as intermediates:
        ngrams = intermediates.store(
            _ngram_probabilities(urls.filter(~is_calibration), order)
        )
        frequent_ngrams = (
            ngrams.filter(F.col("count") >= _min_count_threshold(ngrams, max_grams))
            .toArrow()
            .sort_by("gram")
        )
    class_tables = [
        frequent_ngrams.filter(pc.field("rejected") == rejected)
        for rejected in (False, True)
    ]
    if not all(map(len, class_tables)):
        class_tables = [frequent_ngrams[:0], frequent_ngrams[:0]]
    model = UrlModel(
        order,
        *(
            MarkovModel(table["gram"].to_numpy(), table["share"].to_numpy())
            for table in class_tables
        ),
    )

    ratios = urls.filter(is_calibration).select(
        F.round(_log_ratio(model, F.col("text")), 2), "rejected"
    )
    histogram = (
        ratios.toDF("ratio", "rejected").groupBy("ratio", "rejected").count().toArrow()
    )
    slope, intercept = _platt_scaling(
        *(column.to_numpy() for column in histogram.sort_by("ratio").columns)
    )
    return replace(model, slope=slope, intercept=intercept)


def filter_urls(
    pages: DataFrame, rules: Sequence[Rule], model: UrlModel, threshold: float = 0.5
) -> DataFrame:
    """Run ``apply_rules`` and add the model's ``log_ratio`` and ``block_chance`` for every URL.

    A URL with no matching rule is blocked if that probability exceeds ``threshold``, and allowed otherwise.
    Null URLs are treated as empty strings. Each row is scored independently on its full URL, so duplicates
    are preserved and empty input gives empty output.
    """
    scored = apply_rules(pages, rules).withColumn(
        "log_ratio", _log_ratio(model, documents.text("url"))
    )
    block_prob = 1 / (1 + F.exp(-model.slope * F.col("log_ratio") - model.intercept))
    verdict = F.coalesce(
        "verdict", F.when(block_prob > threshold, BLOCK).otherwise(ALLOW)
    )
    return scored.withColumns({"verdict": verdict, "block_chance": block_prob})


def _extract_longest_ngrams(
    urls: pa.Array, order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-grams ending at each byte and end-of-URL marker, and each URL's offsets into them."""
    encoded = urls.cast(pa.large_binary()).to_pylist()
    lengths = np.array([len(url) for url in encoded])
    url_offsets = lengths_to_offsets(lengths + order + 1)
    symbols = np.full(url_offsets[-1], _BORDER, np.int64)
    symbols[concat_ranges(url_offsets[:-1] + order, lengths)] = np.frombuffer(
        b"".join(encoded).lower(), np.uint8
    )
    ngram_starts = concat_ranges(url_offsets[:-1], lengths + 1)
    ngrams = np.ones(len(ngram_starts), np.int64)
    for position in range(order + 1):
        ngrams = ngrams << _BITS | symbols[ngram_starts + position]
    return ngrams, lengths_to_offsets(lengths + 1)


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], order: int
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        ngrams, offsets = _extract_longest_ngrams(batch["text"], order)
        rejected = np.repeat(
            batch["rejected"].to_numpy(zero_copy_only=False), np.diff(offsets)
        )
        keys, counts = unique_counts(ngrams << 1 | rejected)
        yield pa.record_batch(
            {"rejected": keys & 1 == 1, "gram": keys >> 1, "count": counts}
        )


def _ngram_probabilities(urls: DataFrame, order: int) -> DataFrame:
    longest_ngrams = urls.mapInArrow(
        partial(_count_ngrams, order=order),
        "rejected boolean, gram bigint, count bigint",
    )
    sentinels = (1 << _BITS * n for n in range(1, order + 2))
    suffixes = longest_ngrams.withColumn(
        "gram",
        F.explode(
            F.array(*(F.col("gram") % sentinel + sentinel for sentinel in sentinels))
        ),
    )
    ngram_counts = suffixes.groupBy("rejected", "gram").agg(
        F.sum("count").alias("count")
    )
    # Window partitions stay small: a context has at most one row per symbol.
    context_window = Window.partitionBy("rejected", F.shiftright("gram", _BITS))
    context_count = F.sum("count").over(context_window)
    n_symbols = F.count("*").over(context_window)
    return ngram_counts.withColumns(
        {"seen": context_count, "share": F.col("count") / (context_count + n_symbols)}
    ).filter("seen > 1")


def _min_count_threshold(ngrams: DataFrame, max_grams: int) -> int:
    """Return the smallest power-of-two count threshold that retains at most ``max_grams`` n-grams."""
    histogram = ngrams.groupBy(F.length(F.bin("count"))).count().collect()
    return next(
        2**power
        for power in range(64)
        if sum(n_rows for bit_length, n_rows in histogram if bit_length > power)
        <= max_grams
    )


def _log_ratio(model: UrlModel, url: Column) -> Column:
    """Return a URL's log-likelihood ratio (rejected model over accepted model), in nats per symbol."""

    def compute_log_ratios(urls: pa.Array) -> pa.Array:
        ratios = []
        for batch in slice_batches([pa.record_batch({"text": urls})]):
            ngrams, offsets = _extract_longest_ngrams(batch["text"], model.order)
            unique_ngrams, inverse = np.unique(ngrams, return_inverse=True)
            rejected_logp, accepted_logp = (
                lm.log_chances(unique_ngrams, model.order)
                for lm in (model.rejected, model.accepted)
            )
            ratios.append(
                segment_sums((rejected_logp - accepted_logp)[inverse], offsets)
                / np.diff(offsets)
            )
        return pa.array(np.concatenate(ratios))

    return F.arrow_udf(compute_log_ratios, "double")(url)


def _look_up(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    indices = np.searchsorted(keys, wanted)
    return np.where(
        np.append(keys, -1)[indices] == wanted, np.append(values, 0)[indices], 0
    )


def _platt_scaling(
    ratios: np.ndarray, rejected: np.ndarray, counts: np.ndarray
) -> tuple[float, float]:
    """Fit slope and intercept by logistic regression, using Platt's smoothed targets and damped Newton steps."""
    n_rejected = counts[rejected].sum()
    n_accepted = counts[~rejected].sum()
    if not n_rejected or not n_accepted:
        return 1.0, 0.0
    targets = np.where(
        rejected, (n_rejected + 1) / (n_rejected + 2), 1 / (n_accepted + 2)
    )
    inputs = np.column_stack([ratios, np.ones(len(ratios))])

    def loss(coefs: np.ndarray) -> float:
        return counts @ (softplus(inputs @ coefs) - targets * (inputs @ coefs))

    coefs = np.zeros(2)
    while True:
        probs = sigmoid(inputs @ coefs)
        hessian = inputs.T * (counts * probs * (1 - probs)) @ inputs + 1e-9 * np.eye(2)
        step = np.linalg.solve(hessian, inputs.T @ (counts * (targets - probs)))
        next_coefs = min(
            (coefs + step / 2**halvings for halvings in range(20)), key=loss
        )
        if loss(next_coefs) >= loss(coefs) * (1 - 1e-12):
            return tuple(coefs.tolist())
        coefs = next_coefs
