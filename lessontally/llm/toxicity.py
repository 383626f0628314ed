"""A toxicity classifier: FTRL-proximal logistic regression over hashed word n-grams and skip-grams.

See McMahan et al., "Ad Click Prediction: a View from the Trenches" (2013). Per-coordinate learning rates
let the weights of rare toxic terms adapt quickly, and L1 regularisation keeps nearly all others at exactly zero.
Features are scaled by their log-count ratio (Wang and Manning, "Baselines and Bigrams", 2012), so that
the thousands of non-toxic words in a long text do not outweigh its few toxic terms.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lessontally.llm.arrays import list_parent_indices, reduce_lists, sorted_distinct
from lessontally.llm.frames import clean_binary_labels, stored, select_texts
from lessontally.llm.words import grams, tokenise_alphanumeric, iter_text_chunks
from lessontally.scratch import scratch_scope
from lessontally.shipping import ship_package

# The model has at most 2 ** FEATURE_HASH_BITS weights, regardless of corpus size.
FEATURE_HASH_BITS = 22
# Unigrams, bigrams, and skip-grams that skip one word.
NGRAM_OFFSETS = ((0,), (0, 1), (0, 2))

_INTERCEPT_INDEX = 0
# Unigrams are hashed to the lower half of the feature space, and word pairs to the upper half.
_PAIR_FEATURE_OFFSET = 1 << FEATURE_HASH_BITS - 1
# Word pairs are numerous and most occur once. Downweight them so they only learn what unigrams cannot.
_PAIR_SCALE = 0.25
_INTERCEPT_SCALE = 5
# Pseudocount added to both classes to smooth the log-count ratio.
_SMOOTHING_COUNT = 5


@dataclass(frozen=True)
class FtrlSettings:
    """FTRL hyperparameters. The per-coordinate learning rate is ``alpha / (beta + sqrt(sum(gradient ** 2)))``."""

    alpha: float = 0.5
    beta: float = 1.0
    l1: float = 4.0
    l2: float = 0.0
    epochs: int = 4


@dataclass(frozen=True)
class ToxicityModel:
    """A sparse logistic regression model, stored as feature indices and their non-zero weights."""

    features: np.ndarray
    weights: np.ndarray

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id`` and a ``score`` in [0, 1] for every row. Null or empty text uses only the intercept.

        Identical texts get identical scores. Long texts are not truncated, other columns are ignored, and
        empty input returns no rows.
        """
        ship_package(docs.sparkSession)
        broadcast_model = docs.sparkSession.sparkContext.broadcast(
            (self.features, self.weights)
        )

        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            dense_weights = np.zeros(1 << FEATURE_HASH_BITS, np.float32)
            dense_weights[broadcast_model.value[0]] = broadcast_model.value[1]
            for chunk in iter_text_chunks(batches):
                features, counts = extract_hashed_features(chunk["text"])
                margins = reduce_lists(
                    dense_weights[features].astype(np.float64), counts
                )
                yield pa.record_batch(
                    {
                        "doc_id": chunk["doc_id"],
                        "score": 0.5 + 0.5 * np.tanh(0.5 * margins),
                    }
                )

        return stored(
            select_texts(docs).mapInArrow(score_batches, "doc_id long, score double"),
            "toxicity-scores",
        )


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    settings: FtrlSettings = FtrlSettings(),
    *,
    max_examples: int = 200_000,
    bytes_per_learner: int = 32 << 20,
) -> ToxicityModel:
    """Fit a model on the documents that ``labels`` (``doc_id``, ``label``) marks as toxic (1) or non-toxic (0).

    At most ``max_examples`` labelled ids are sampled by hash. The limit allows a broadcast join, so the
    corpus is scanned without a shuffle. The examples are partitioned across parallel learners with about
    ``bytes_per_learner`` of text each, and the learners' weights are averaged.

    Null or conflicting labels are ignored, and documents are not deduplicated. With no training
    examples, the model has no weights and always scores 0.5.
    """

    def train_learner(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        examples = []
        for chunk in iter_text_chunks(batches):
            features, counts = extract_hashed_features(chunk["text"])
            features_per_doc = np.split(features, np.cumsum(counts)[:-1])
            examples += zip(
                chunk["draw"].to_pylist(), chunk["label"].to_pylist(), features_per_doc
            )
        _, targets, features = zip(*sorted(examples, key=lambda example: example[0]))
        scales = compute_feature_scales(features, targets)
        weights = scales * train_ftrl(features, targets, scales, settings)
        yield pa.record_batch(
            {"feature": np.flatnonzero(weights), "weight": weights[weights != 0]}
        )

    ship_package(docs.sparkSession)
    with scratch_scope(docs.sparkSession):
        sampled_labels = (
            clean_binary_labels(labels)
            .orderBy(F.xxhash64("doc_id"))
            .limit(max_examples)
        )
        labelled_texts = select_texts(docs).join(F.broadcast(sampled_labels), "doc_id")
        examples = stored(
            labelled_texts.select(
                "text", "label", F.xxhash64("text", "doc_id").alias("draw")
            ),
            "examples",
        )
        num_learners = math.ceil(
            (examples.agg(F.sum(F.octet_length("text"))).first()[0] or 1)
            / bytes_per_learner
        )
        averaged_weights = (
            examples.withColumn("learner", F.pmod("draw", F.lit(num_learners)))
            .groupBy("learner")
            .applyInArrow(train_learner, "feature long, weight float")
            .groupBy("feature")
            .agg((F.sum("weight") / num_learners).cast("float").alias("weight"))
        )
        weights = stored(averaged_weights, "weights").toArrow().sort_by("feature")
    return ToxicityModel(
        weights["feature"].to_numpy().astype(np.int32), weights["weight"].to_numpy()
    )


def extract_hashed_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of each text's distinct feature indices (intercept first) and the count per text."""
    words = tokenise_alphanumeric(texts)
    keys = [np.arange(len(texts)) << FEATURE_HASH_BITS | _INTERCEPT_INDEX]
    for offsets in NGRAM_OFFSETS:
        hashes, counts = grams(words, offsets)
        features = hashes.view(np.int64) & _PAIR_FEATURE_OFFSET - 1 | (
            _PAIR_FEATURE_OFFSET if len(offsets) > 1 else 0
        )
        keys.append(list_parent_indices(counts) << FEATURE_HASH_BITS | features)
    distinct_keys = sorted_distinct(np.concatenate(keys))
    return (distinct_keys & (1 << FEATURE_HASH_BITS) - 1).astype(np.int32), np.bincount(
        distinct_keys >> FEATURE_HASH_BITS
    )


def compute_feature_scales(
    examples: Sequence[np.ndarray], targets: Sequence[int]
) -> np.ndarray:
    """Compute each feature's value when present, based on its absolute log-count ratio between the classes."""
    counts = np.zeros((2, 1 << FEATURE_HASH_BITS), np.float32)
    for features, target in zip(examples, targets):
        counts[target][features] += 1
    totals = counts.sum(axis=1, keepdims=True) + 1
    non_toxic_counts, toxic_counts = counts * (totals.sum() / totals) + _SMOOTHING_COUNT
    scales = np.abs(np.log(toxic_counts / non_toxic_counts))
    scales[_PAIR_FEATURE_OFFSET:] *= _PAIR_SCALE
    scales[_INTERCEPT_INDEX] = _INTERCEPT_SCALE
    return scales


def train_ftrl(
    examples: Sequence[np.ndarray],
    targets: Sequence[int],
    scales: np.ndarray,
    settings: FtrlSettings,
) -> np.ndarray:
    """Train on the examples in order and return dense weights. Each example indexes feature values in ``scales``."""
    linear_accum, grad_norm = np.zeros((2, len(scales)), np.float32)

    def compute_weights(linear_accum: np.ndarray, grad_norm: np.ndarray) -> np.ndarray:
        soft_thresholded = linear_accum.clip(-settings.l1, settings.l1) - linear_accum
        return soft_thresholded / (
            (settings.beta + grad_norm) / settings.alpha + settings.l2
        )

    for _ in range(settings.epochs):
        for features, target in zip(examples, targets):
            features = features.astype(np.intp)
            prev_accum = linear_accum[features]
            prev_norm = grad_norm[features]
            values = scales[features]
            weights = compute_weights(prev_accum, prev_norm)
            gradient = values * (
                0.5 + 0.5 * math.tanh(0.5 * (weights * values).sum()) - target
            )
            grad_norm[features] = new_norm = np.sqrt(
                prev_norm * prev_norm + gradient * gradient
            )
            linear_accum[features] = (
                prev_accum
                + gradient
                - (new_norm - prev_norm) / settings.alpha * weights
            )
    return compute_weights(linear_accum, grad_norm)
