"""Toxicity classification with multiple-instance learning: train on document labels and score sentences.

A document is toxic if any sentence is, so sentence scores are aggregated with noisy-OR. Training on the
aggregate learns which words and stems make a sentence toxic, and scoring returns the spans of those
sentences. A sentence ends at a line break, or at ``.``, ``!`` or ``?`` unless a word follows directly.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridelake.llm import arrays, documents
from ridelake.llm.noisy_or import (
    Bags,
    NoisyOr,
    fit_noisy_or,
    sigmoid,
    single_feature_gain,
)
from ridelake.llm.sampling import sample_per_label
from ridelake.scratch import IntermediateTables

_STEM_BYTES = range(3, 11)
_PREFILTER_SIZE = 1 << 18
_PREDICTION_SCHEMA = (
    "score double, sentences array<struct<start: int, end: int, score: double>>"
)


@dataclass(frozen=True)
class ToxicityModel:
    """Sorted hashes of the selected word and stem features, and the classifier trained on them."""

    features: np.ndarray
    classifier: NoisyOr


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 16_000,
    max_candidates: int = 8192,
    min_gain: float = 6.0,
) -> ToxicityModel:
    """Train on the full text of at most ``max_rows`` labelled IDs, with balanced classes where possible.

    ``labels`` has ``doc_id`` and ``toxic`` columns. Labels with a null or no matching document are ignored,
    and an ID is toxic if any of its labels is positive. Without toxic examples, all scores stay near 0.
    The classifier selects its features from the top ``max_candidates`` words and stems.
    """
    labels_by_doc = labels.dropna(subset=["doc_id", "toxic"]).groupBy(
        documents.doc_id()
    )
    sampled_labels = sample_per_label(
        labels_by_doc.agg((F.max(F.col("toxic").cast("int")) > 0).alias("label")),
        max_rows,
    )
    texts = docs.select(documents.doc_id(), documents.text()).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    with IntermediateTables() as intermediates:
        sample = intermediates.store(
            _downweight_near_duplicates(texts.drop("doc_id").distinct())
        )
        hashes = _select_candidate_features(sample, max_candidates)
        classifier = fit_noisy_or(_collect_bags(sample, hashes), len(hashes), min_gain)
    weights = classifier.weights.reshape(-1, 2)
    is_selected = weights.any(axis=1)
    return ToxicityModel(
        hashes[is_selected], replace(classifier, weights=weights[is_selected].ravel())
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.3
) -> DataFrame:
    """Add the full-text ``score``, ``predicted`` (1 if at least ``threshold``) and flagged ``sentences``.

    A sentence is flagged if its own score reaches the threshold. Its span runs from the ``start`` of its
    first word to the ``end`` of its last, as zero-based code point offsets. Null or empty text has no
    sentences and gets the model's minimum score. Rows are scored independently, so duplicates are preserved
    and empty input gives empty output. Existing output columns are overwritten.
    """

    def predict(texts: pa.Array) -> pa.Array:
        chunks = arrays.slice_batches([pa.record_batch({"text": texts})])
        return pa.concat_arrays(
            [_score_batch(chunk["text"], model, threshold) for chunk in chunks]
        )

    result = F.arrow_udf(predict, _PREDICTION_SCHEMA)(documents.text())
    predicted = (result.score >= threshold).cast("int")
    return docs.withColumns(
        {"score": result.score, "predicted": predicted, "sentences": result.sentences}
    )


class _Sentences:
    """Sentence segmentation of a batch of texts. Sentence i spans words ``bounds[i]:bounds[i + 1]``."""

    def __init__(self, texts: pa.Array):
        self.words = words = arrays.split_words(
            arrays.normalize_texts(texts), arrays.STRIP_PUNCTUATION_TABLE
        )
        source_bytes = words.source[:-1]
        is_terminator = np.logical_or.reduce(
            [source_bytes == byte for byte in b".!?"]
        ) & (words.data[1:] == 32)
        is_sentence_start = np.zeros(len(words.starts) + 1, bool)
        is_sentence_start[
            np.searchsorted(
                words.starts, np.flatnonzero(is_terminator | (source_bytes == 10))
            )
        ] = True
        self.bounds = np.flatnonzero(is_sentence_start)
        self.text_bounds = np.searchsorted(self.bounds, words.bounds)
        self.text_of = arrays.offsets_to_segment_ids(self.text_bounds)

    def features(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield sentence IDs and hashes for all words and stems. More specific features have smaller hashes."""
        words = self.words
        sentence_ids = arrays.offsets_to_segment_ids(self.bounds)
        yield sentence_ids, words.hashes() >> 4
        lengths = words.ends - words.starts
        for rank, stem_length in enumerate(reversed(_STEM_BYTES), 1):
            eligible_idx = np.flatnonzero(lengths >= stem_length)
            starts = words.starts[eligible_idx]
            yield sentence_ids[eligible_idx], arrays.hash_spans(
                words.data, starts, starts + stem_length
            ) >> 4 | rank << 60

    def occurrences(self, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted, distinct (sentence ID, feature variant) pairs for the hashes in ``wanted``."""
        prefilter = np.zeros(_PREFILTER_SIZE, bool)
        prefilter[wanted % _PREFILTER_SIZE] = True
        pairs = []
        for sentence_ids, hashes in self.features():
            candidate_idx = np.flatnonzero(
                prefilter[hashes.view(np.int64) & (_PREFILTER_SIZE - 1)]
            )
            feature_ids = np.minimum(
                np.searchsorted(wanted, hashes[candidate_idx]), len(wanted) - 1
            )
            pairs.append(
                (sentence_ids[candidate_idx] << 32 | feature_ids)[
                    wanted[feature_ids] == hashes[candidate_idx]
                ]
            )
        unique_pairs, counts = arrays.unique_counts(np.concatenate(pairs))
        sentence_ids = unique_pairs >> 32
        feature_ids = unique_pairs & 0xFFFFFFFF
        text_feature_ids = np.unique(
            self.text_of[sentence_ids] << 32 | feature_ids, return_inverse=True
        )[1]
        return sentence_ids, 2 * feature_ids + (
            np.bincount(text_feature_ids, counts)[text_feature_ids] > 1
        )

    def spans(self, sentence_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end offsets of the given sentences within their texts, in code points."""
        words = self.words
        continuation_offsets = np.flatnonzero(words.source & 0xC0 == 0x80)
        first_word = self.bounds[sentence_ids]
        last_word = self.bounds[sentence_ids + 1] - 1
        byte_offsets = np.array(
            [
                words.text_starts[self.text_of[sentence_ids]],
                words.starts[first_word],
                words.ends[last_word],
            ]
        )
        text_start, start, end = (
            byte_offsets - np.searchsorted(continuation_offsets, byte_offsets)
        ).astype(np.int32)
        return start - text_start, end - text_start


def _score_batch(texts: pa.Array, model: ToxicityModel, threshold: float) -> pa.Array:
    sentences = _Sentences(texts)
    logits = model.classifier.instance_logits(
        *sentences.occurrences(model.features), len(sentences.text_of)
    )
    doc_scores = model.classifier.bag_chances(logits, sentences.text_of, len(texts))
    sentence_scores = sigmoid(logits)
    flagged_ids = np.flatnonzero(sentence_scores >= threshold)
    spans = pa.StructArray.from_arrays(
        [*sentences.spans(flagged_ids), sentence_scores[flagged_ids]],
        ["start", "end", "score"],
    )
    spans_by_doc = arrays.to_list_array(
        spans, np.searchsorted(flagged_ids, sentences.text_bounds)
    )
    return pa.StructArray.from_arrays(
        [pa.array(doc_scores), spans_by_doc], ["score", "sentences"]
    )


def _downweight_near_duplicates(sample: DataFrame) -> DataFrame:
    """Weight near-duplicates by 1 / group size, so rare words in a duplicated toxic text don't all look toxic."""

    def compute_minhash(texts: pa.Array) -> pa.Array:
        minhashes = []
        for chunk in arrays.slice_batches([pa.record_batch({"text": texts})]):
            words = arrays.split_words(chunk["text"], arrays.LOWERCASE_TABLE)
            hashes = words.hashes()
            for start, end in pairwise(words.bounds):
                shingles = arrays.hash_skipgrams(
                    hashes[start:end], range(np.clip(end - start, 1, 4))
                )
                minhashes.append(shingles.view(np.int64).min(initial=2**63 - 1))
        return pa.array(minhashes, pa.int64())

    minhash = F.arrow_udf(compute_minhash, "bigint")("text")
    group_size = F.count("*").over(Window.partitionBy("label", "family"))
    return sample.withColumn("family", minhash).withColumn("vote", 1 / group_size)


def _select_candidate_features(sample: DataFrame, max_candidates: int) -> np.ndarray:
    """Return the sorted hashes of the top features by univariate gain. Words common in non-toxic text drop out."""
    texts = sample.select(
        "text", "label", (F.col("vote") * F.col("weight")).alias("weight")
    )
    toxic_weight, total_weight = texts.agg(
        F.sum(F.when(F.col("label"), F.col("weight"))), F.sum("weight")
    ).first()
    base_rate = ((toxic_weight or 0) + 0.5) / ((total_weight or 0) + 1)

    def compute_partial_gains(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in arrays.slice_batches(batches, 2 << 20):
            sentences = _Sentences(batch["text"])
            sentence_ids, hashes = map(np.concatenate, zip(*sentences.features()))
            codes, unique_hashes = pd.factorize(hashes.view(np.int64))
            pairs, occurrences = arrays.unique_counts(
                sentences.text_of[sentence_ids] << 32 | codes
            )
            label, weight = (
                np.asarray(batch[name])[pairs >> 32] for name in ("label", "weight")
            )
            gains = np.bincount(
                pairs & 0xFFFFFFFF,
                weight * single_feature_gain(label, occurrences, base_rate),
            )
            yield pa.record_batch(
                {"feature": unique_hashes, "gain": gains.astype(float)}
            )

    by_feature = texts.mapInArrow(
        compute_partial_gains, "feature bigint, gain double"
    ).groupBy("feature")
    gains = by_feature.agg(F.round(F.sum("gain"), 6).alias("gain")).where("gain > 0")
    top_features = gains.orderBy(F.desc("gain"), "feature").take(max_candidates)
    return np.sort(
        np.array([row.feature for row in top_features], np.int64).view(np.uint64)
    )


def _collect_bags(sample: DataFrame, hashes: np.ndarray) -> Bags:
    """Collect the sample to the driver for training, reducing each text to its candidate feature occurrences."""
    base_schema = (
        "lot bigint, label boolean, weight double, vote double, instances bigint"
    )
    keyed_sample = sample.select(
        F.xxhash64("text", "label").alias("lot"), "label", "weight", "vote", "text"
    )
    occurrences = keyed_sample.mapInArrow(
        partial(_locate_features, hashes=hashes),
        f"{base_schema}, instance array<int>, variant array<int>",
    )
    bags = occurrences.toArrow().sort_by("lot")
    weight = bags["weight"].to_numpy()
    return Bags(
        positive=bags["label"].to_numpy(),
        weight=bags["vote"].to_numpy() * weight / weight.min(initial=np.inf),
        instances=bags["instances"].to_numpy(),
        bag=arrays.offsets_to_segment_ids(
            arrays.lengths_to_offsets(pc.list_value_length(bags["variant"]))
        ),
        instance=arrays.flatten_list_array(bags["instance"]),
        variant=arrays.flatten_list_array(bags["variant"]),
    )


def _locate_features(
    batches: Iterator[pa.RecordBatch], hashes: np.ndarray
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.slice_batches(batches):
        sentences = _Sentences(batch["text"])
        sentence_ids, variant_ids = sentences.occurrences(hashes)
        offsets = np.searchsorted(sentence_ids, sentences.text_bounds)
        yield pa.record_batch(
            {name: batch[name] for name in batch.column_names if name != "text"}
            | {
                "instances": np.diff(sentences.text_bounds),
                "instance": arrays.to_list_array(
                    sentence_ids.astype(np.int32), offsets
                ),
                "variant": arrays.to_list_array(variant_ids.astype(np.int32), offsets),
            }
        )
