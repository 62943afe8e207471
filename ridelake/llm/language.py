"""Language identification by sparse multinomial logistic regression on TF-IDF character n-grams.

Document frequencies are computed over all training rows. The weights are fitted on a bounded sample using
follow-the-regularized-leader (FTRL) with an elastic net penalty (McMahan et al., "Ad Click Prediction",
KDD 2013). Scores are calibrated by temperature scaling on a holdout split of that sample.
"""

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelake.llm import documents
from ridelake.llm.arrays import (
    GOLDEN_GAMMA,
    flatten_list_array,
    to_single_row,
    segment_sums,
    slice_batches,
    unique_counts,
)
from ridelake.llm.sampling import sample_per_label

UNDETERMINED = "und"

_LETTER = r"\p{L}"
_MODEL_SCHEMA = "languages array<string>, buckets array<bigint>, weights array<float>, temperature double"
_MAX_NGRAM_LENGTH = 3
_BUCKET_BITS = 18
_BUCKETS = 1 << _BUCKET_BITS
# Keep slices small enough that a text index and a hash bucket can be packed into 32 bits.
_SLICE_BYTES = 1 << 18
# Lookup table for the Basic Multilingual Plane: lowercases letters and marks, and maps the rest to a space.
_CHAR_NORMALIZATION_TABLE = np.array(
    [
        ord(char.lower()[0]) if unicodedata.category(char)[0] in "LM" else 32
        for char in map(chr, range(1 << 16))
    ],
    np.uint32,
)

type Example = tuple[np.ndarray, np.ndarray, int]


@dataclass(frozen=True)
class TrainingConfig:
    """Training sample limits, in rows and bytes of text, and optimizer hyperparameters."""

    max_rows: int = 6000
    max_bytes: int = 24 << 20
    epochs: int = 2
    learning_rate: float = 2.0
    smoothing: float = 0.1
    l1: float = 0.002
    l2: float = 0.01
    seed: int = 0


@dataclass(frozen=True)
class LanguageModel:
    """A sparse language classifier.

    ``weights`` has one column per language and one row per entry in ``buckets``, which lists only the hash
    buckets with a nonzero weight.
    """

    languages: tuple[str, ...]
    idf: np.ndarray
    buckets: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0


def fit_language_model(
    labeled_docs: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Train on ``text`` and ``lang``. Rows with no label or no letters are not used as training examples."""
    training_rows = labeled_docs.select(
        documents.text(), F.col("lang").cast("string").alias("label")
    ).dropna()
    idf = _inverse_document_frequencies(training_rows)

    def fit(sample: pa.Table) -> pa.Table:
        return _fit_sample(sample, idf, config)

    # The optimizer is sequential, so train on the bounded sample in a single task.
    sample = sample_per_label(training_rows, config.max_rows, config.max_bytes).filter(
        F.col("text").rlike(_LETTER)
    )
    fitted = sample.groupBy().applyInArrow(fit, _MODEL_SCHEMA).toArrow()
    languages = tuple(flatten_list_array(fitted["languages"]))
    buckets = flatten_list_array(fitted["buckets"])
    weights = flatten_list_array(fitted["weights"]).reshape(
        len(buckets), len(languages)
    )
    return LanguageModel(
        languages, idf, buckets, weights, *fitted["temperature"].to_pylist()
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the most likely language of each full text as ``lang_pred`` and its probability as ``score``.

    Texts that are null or have no letters get ``und`` and a score of 0, as do all texts if the model has no
    languages. Ties are broken by language name. Rows are scored independently, so duplicates are preserved
    and empty input returns no rows. Existing ``lang_pred`` and ``score`` columns are overwritten.
    """
    prediction = _predict_language(model)
    return docs.withColumns({"lang_pred": prediction.lang, "score": prediction.score})


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Return the unchanged rows whose predicted language has a probability of at least ``min_score``.

    A model with no languages cannot score texts, so it drops only those with no letters.
    """
    if not model.languages:
        return docs.filter(documents.text().rlike(_LETTER))
    return docs.filter(
        F.nullif(_predict_language(model).score, F.lit(0.0)) >= min_score
    )


def _predict_language(model: LanguageModel) -> Column:
    def predict(text_batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        labels = pa.array([*model.languages, UNDETERMINED])
        bucket_to_row = np.full(_BUCKETS, len(model.buckets), np.int32)
        bucket_to_row[model.buckets] = np.arange(len(model.buckets))
        weights = np.pad(model.weights / model.temperature, ((0, 1), (0, 0))).T.copy()

        def predict_batch(texts: pa.Array) -> pa.Array:
            buckets, values, offsets = _tf_idf(texts, model.idf)
            rows = bucket_to_row.take(buckets)
            probs = _softmax(
                np.column_stack(
                    [
                        segment_sums(coefs.take(rows) * values, offsets)
                        for coefs in weights
                    ]
                )
            )
            has_letter = _has_letter(texts)
            predicted = labels.take(
                np.where(has_letter, probs.argmax(axis=1), len(model.languages))
            )
            return pa.StructArray.from_arrays(
                [predicted, pa.array(probs.max(axis=1) * has_letter)], ["lang", "score"]
            )

        for texts in text_batches:
            chunks = slice_batches([pa.record_batch({"text": texts})], _SLICE_BYTES)
            yield pa.concat_arrays([predict_batch(chunk["text"]) for chunk in chunks])

    if not model.languages:
        return F.struct(F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score"))
    return F.arrow_udf(predict, "lang string, score double")(documents.text())


def _has_letter(texts: pa.Array) -> np.ndarray:
    return pc.match_substring_regex(texts, _LETTER).to_numpy(zero_copy_only=False)


def _count_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Count hashed character n-grams, returning buckets, counts and per-text offsets in CSR layout."""
    padding = " " * (_MAX_NGRAM_LENGTH - 1)
    padded = [padding + text + padding for text in texts.to_pylist()]
    codepoints = np.frombuffer(
        "".join([*padded, padding]).encode("utf-32-le"), np.uint32
    )
    codepoints = np.where(
        codepoints < len(_CHAR_NORMALIZATION_TABLE),
        _CHAR_NORMALIZATION_TABLE.take(codepoints, mode="clip"),
        codepoints,
    )
    key_prefixes = np.arange(len(padded) + 1, dtype=np.uint32) << _BUCKET_BITS
    prefix_per_char = np.repeat(key_prefixes[:-1], [len(text) for text in padded])

    keys = np.empty((_MAX_NGRAM_LENGTH, len(prefix_per_char)), np.uint32)
    ngram_hashes = np.zeros(len(prefix_per_char), np.uint32)
    for offset, key_row in enumerate(keys):
        ngram_hashes = (
            ngram_hashes + codepoints[offset : offset + len(prefix_per_char)]
        ) * (GOLDEN_GAMMA >> 32)
        np.bitwise_or(prefix_per_char, ngram_hashes >> (32 - _BUCKET_BITS), out=key_row)
    unique_keys, counts = unique_counts(keys.ravel())
    return (
        (unique_keys & (_BUCKETS - 1)).view(np.int32),
        counts,
        np.searchsorted(unique_keys, key_prefixes),
    )


def _tf_idf(
    texts: pa.Array, idf: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Compute L2-normalized TF-IDF vectors with sublinear TF, in the same layout as ``_count_ngrams``."""
    buckets, counts, offsets = _count_ngrams(texts)
    values = (1 + np.log(counts.astype(np.float32))) * idf.take(buckets)
    return (
        buckets,
        values / np.repeat(np.sqrt(segment_sums(values**2, offsets)), np.diff(offsets)),
        offsets,
    )


def _inverse_document_frequencies(docs: DataFrame) -> np.ndarray:
    def count_docs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The extra element after the last bucket holds the total document count.
        doc_freqs = np.zeros(_BUCKETS + 1, np.int64)
        for batch in slice_batches(batches, _SLICE_BYTES):
            np.add.at(doc_freqs, _count_ngrams(batch["text"])[0], 1)
            doc_freqs[-1] += len(batch)
        yield pa.record_batch(
            {"bucket": np.flatnonzero(doc_freqs), "texts": doc_freqs[doc_freqs > 0]}
        )

    totals = (
        docs.select("text")
        .mapInArrow(count_docs, "bucket bigint, texts bigint")
        .groupBy("bucket")
        .sum("texts")
    )
    buckets, counts = (column.to_numpy() for column in totals.toArrow().columns)
    doc_freqs = np.bincount(buckets, counts, _BUCKETS + 1)
    return (1 + np.log((1 + doc_freqs[-1]) / (1 + doc_freqs[:-1]))).astype(np.float32)


def _fit_sample(sample: pa.Table, idf: np.ndarray, config: TrainingConfig) -> pa.Table:
    languages = sorted(pc.unique(sample["label"]).to_pylist())
    rng = np.random.default_rng(config.seed)
    train_set, holdout_set = [], []
    for label, language in enumerate(languages):
        texts = sorted(sample.filter(pc.field("label") == language)["text"].to_pylist())
        excerpts = [_sample_excerpt(text, rng) for text in texts]
        for i, pair in enumerate(
            zip(_iter_examples(texts, label, idf), _iter_examples(excerpts, label, idf))
        ):
            (holdout_set if i % 8 == 7 else train_set).extend(pair)

    weights = _fit_ftrl(train_set, len(languages), config, rng)
    buckets = np.flatnonzero(weights.any(axis=1))
    model = to_single_row(
        languages=pa.array(languages), buckets=buckets, weights=weights[buckets].ravel()
    )
    return pa.table(model | {"temperature": [_fit_temperature(holdout_set, weights)]})


def _iter_examples(texts: list[str], label: int, idf: np.ndarray) -> Iterator[Example]:
    for batch in slice_batches([pa.record_batch({"text": texts})], _SLICE_BYTES):
        buckets, values, offsets = _tf_idf(batch["text"], idf)
        yield from (
            (buckets[start:end], values[start:end], label)
            for start, end in pairwise(offsets)
        )


def _sample_excerpt(text: str, rng: np.random.Generator) -> str:
    """Sample a short excerpt for data augmentation, as full texts alone generalize poorly to short inputs."""
    words, length = text.split(), rng.integers(2, 12)
    start = rng.integers(max(len(words) - length, 0) + 1)
    return " ".join(words[start : start + length])


def _fit_ftrl(
    examples: list[Example],
    num_classes: int,
    config: TrainingConfig,
    rng: np.random.Generator,
) -> np.ndarray:
    """Fit the weights with FTRL-Proximal.

    Each weight is computed in closed form from the accumulators ``z`` (sum of adjusted gradients) and
    ``sqrt_n`` (root of the sum of squared gradients), and is exactly 0 unless ``abs(z)`` exceeds ``l1``.
    """

    def compute_weights(z: np.ndarray, sqrt_n: np.ndarray) -> np.ndarray:
        denominator = (config.smoothing + sqrt_n) / config.learning_rate + config.l2
        return (np.clip(z, -config.l1, config.l1) - z) / denominator

    z_by_bucket, sqrt_n_by_bucket = np.zeros((2, _BUCKETS, num_classes), np.float32)
    # Run extra passes over small samples so that the weights get enough updates.
    num_updates = max(config.epochs * len(examples), 4000) if examples else 0
    for i in rng.permutation(num_updates):
        buckets, values, label = examples[i % len(examples)]
        z, sqrt_n = z_by_bucket.take(buckets, axis=0), sqrt_n_by_bucket.take(
            buckets, axis=0
        )
        weights = compute_weights(z, sqrt_n)
        errors = _softmax(values @ weights).astype(np.float32)
        errors[label] -= 1
        gradient = np.outer(values, errors)
        sqrt_n_by_bucket[buckets] = new_sqrt_n = np.sqrt(sqrt_n**2 + gradient**2)
        z_by_bucket[buckets] = (
            z + gradient - (new_sqrt_n - sqrt_n) / config.learning_rate * weights
        )
    return compute_weights(z_by_bucket, sqrt_n_by_bucket)


def _fit_temperature(examples: list[Example], weights: np.ndarray) -> float:
    """Find the softmax temperature that minimizes log loss.

    Label smoothing prevents the temperature from collapsing when every example is classified correctly.
    """
    if not examples:
        return 1.0
    logits = np.array([values @ weights[buckets] for buckets, values, _ in examples])
    smoothing = 1 / (len(examples) + 2)
    num_classes = logits.shape[1]
    targets = (1 - smoothing) * np.eye(num_classes)[
        [label for *_, label in examples]
    ] + smoothing / num_classes

    def log_loss(temperature: float) -> float:
        scaled = logits / temperature
        return np.sum(
            targets * (np.logaddexp.reduce(scaled, axis=1, keepdims=True) - scaled)
        )

    return float(min(np.geomspace(0.05, 20, 121), key=log_loss))


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True), dtype=np.float64)
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)
