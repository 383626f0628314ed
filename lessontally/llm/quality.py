"""A document quality classifier: regularised quadratic discriminant analysis of text statistics.

These statistics have low variance for high-quality text and high variance, in many directions, for
low-quality text. A Gaussian per class captures that, whereas a linear decision boundary cannot.
See Friedman, "Regularized Discriminant Analysis" (1989).
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lessontally.llm.arrays import (
    to_list_array,
    list_parent_indices,
    reduce_lists,
    run_start_mask,
)
from lessontally.llm.frames import (
    join_summary,
    clean_binary_labels,
    stored,
    select_texts,
    sanitized_text,
)
from lessontally.llm.words import (
    grams,
    tokenise_on_whitespace,
    split_bytes,
    to_terminated_bytes,
    iter_text_chunks,
)
from lessontally.scratch import scratch_scope
from lessontally.shipping import ship_package

STATISTICS = (
    "words",
    "word_length",
    "words_per_line",
    "capitals",
    "digits",
    "symbols",
    "sentence_marks",
    "short_words",
    "distinct_words",
    "commonest_word",
    "repeated_trigrams",
    "repeated_lines",
)

_SENTENCE_PUNCTUATION = ".,;:?'\"()-"
_CHARACTER_CLASSES = {
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "symbols": "".join(sorted(set(string.punctuation) - set(_SENTENCE_PUNCTUATION))),
    "sentence_marks": _SENTENCE_PUNCTUATION,
}
_CLASS_TABLES = {
    name: bytes(chr(byte) in chars for byte in range(256))
    for name, chars in _CHARACTER_CLASSES.items()
}
_SHORT_WORD_BYTES = 3
# Prevents a feature that is constant in the training data from dominating the score.
_MIN_VARIANCE = 1e-3


@dataclass(frozen=True)
class ClassDensity:
    """A class-conditional Gaussian. Stores the inverse Cholesky factor so scoring needs no matrix factorisation."""

    mean: np.ndarray
    whitener: np.ndarray
    log_weight: float

    @classmethod
    def of(cls, mean: np.ndarray, covariance: np.ndarray, prior: float) -> ClassDensity:
        """Build a density by factorising the covariance and including its determinant in the log weight."""
        factor = np.linalg.cholesky(covariance)
        return cls(
            mean, np.linalg.inv(factor), np.log(prior) - np.log(np.diag(factor)).sum()
        )

    def log_density(self, features: np.ndarray) -> np.ndarray:
        """Return the log prior plus log density of each row, up to a constant shared by all classes."""
        return self.log_weight - 0.5 * np.square(
            (features - self.mean) @ self.whitener.T
        ).sum(axis=1)


@dataclass(frozen=True)
class QualityModel:
    """A binary classifier defined by the densities of low-quality and high-quality documents."""

    poor: ClassDensity
    good: ClassDensity

    def probability(self, features: np.ndarray) -> np.ndarray:
        """Return the probability of the high-quality class for each row of ``compute_text_statistics``."""
        return 0.5 + 0.5 * np.tanh(
            0.5 * (self.good.log_density(features) - self.poor.log_density(features))
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id`` and a ``score`` from 0 to 1 for every row. Null text is scored as empty text.

        Identical texts get identical scores. Long texts are not truncated, other columns are ignored, and
        empty input returns no rows.
        """
        ship_package(docs.sparkSession)
        return stored(
            docs.select("doc_id", self._score_column().alias("score")), "quality-scores"
        )

    def accepted(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Filter to rows that score at least ``threshold``, keeping all columns. Requires no shuffle."""
        ship_package(docs.sparkSession)
        return docs.filter(self._score_column() >= threshold)

    def _score_column(self) -> Column:
        def score(texts: pa.Array) -> pa.Array:
            chunks = iter_text_chunks([pa.record_batch({"text": texts})])
            return pa.array(
                np.concatenate(
                    [
                        [],
                        *(
                            self.probability(compute_text_statistics(c["text"]))
                            for c in chunks
                        ),
                    ]
                )
            )

        return F.arrow_udf(score, "double")(sanitized_text())


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, *, pooling: float = 0.75, shrinkage: float = 0.1
) -> QualityModel:
    """Fit on all documents that ``labels`` (``doc_id``, ``label``) marks as high (1) or low (0) quality.

    Each class covariance is shrunk by ``pooling`` towards the pooled covariance, and then by ``shrinkage``
    towards its diagonal. The moments are aggregated in Spark, and only the totals are collected to the driver.

    Null or conflicting labels are ignored, and documents are not deduplicated. If a class has no
    examples, every text gets the same score: the fraction of positive examples, with add-one smoothing.
    """
    ship_package(docs.sparkSession)
    moments = _compute_class_moments(docs, clean_binary_labels(labels))
    counts = moments[:, 0, 0]
    priors = (counts + 1) / (counts.sum() + 2)
    identity = np.eye(len(STATISTICS))
    if not counts.all():
        return QualityModel(
            *(
                ClassDensity.of(np.zeros(len(STATISTICS)), identity, prior)
                for prior in priors
            )
        )

    means = moments[:, 0, 1:] / counts[:, None]
    scatters = [
        moment[1:, 1:] - count * np.outer(mean, mean)
        for moment, count, mean in zip(moments, counts, means)
    ]
    pooled = sum(scatters) / counts.sum()
    densities = []
    for mean, scatter, count, prior in zip(means, scatters, counts, priors):
        blended = (1 - pooling) * scatter / count + pooling * pooled
        shrunk = (1 - shrinkage) * blended + (
            shrinkage * pooled + _MIN_VARIANCE
        ) * identity
        densities.append(ClassDensity.of(mean, shrunk, prior))
    return QualityModel(*densities)


def compute_text_statistics(texts: pa.Array) -> np.ndarray:
    """Compute one row of ``STATISTICS`` per text: logarithms of sizes and arcsine square roots of proportions.

    Both transforms are variance-stabilising. Lengths are in bytes,
    and non-ASCII characters count as lowercase letters.
    """

    def arcsine_ratio(count: np.ndarray, total: np.ndarray) -> np.ndarray:
        return np.arcsin(np.sqrt(count / np.maximum(total, 1)))

    words = tokenise_on_whitespace(texts)
    data, sizes = to_terminated_bytes(texts, "\n")
    lines = split_bytes(data, sizes, ord("\n"))
    trigrams, trigram_counts = grams(words, range(3))
    byte_counts = reduce_lists(words.byte_lengths, words.counts)
    distinct_words, max_frequency = _count_distinct_and_max_frequency(
        words.hashes, words.counts
    )
    columns = {
        "words": np.log1p(words.counts),
        "word_length": np.log1p(byte_counts / np.maximum(words.counts, 1)),
        "words_per_line": np.log1p(words.counts / np.maximum(lines.counts, 1)),
        "short_words": arcsine_ratio(
            reduce_lists(words.byte_lengths <= _SHORT_WORD_BYTES, words.counts),
            words.counts,
        ),
        "distinct_words": arcsine_ratio(distinct_words, words.counts),
        "commonest_word": arcsine_ratio(np.maximum(max_frequency - 1, 0), words.counts),
    }
    for name, table in _CLASS_TABLES.items():
        positions = np.flatnonzero(np.frombuffer(data.translate(table), bool))
        columns[name] = arcsine_ratio(
            np.diff(np.searchsorted(positions, np.cumsum(sizes)), prepend=0),
            byte_counts,
        )
    for name, hashes, counts in (
        ("repeated_trigrams", trigrams, trigram_counts),
        ("repeated_lines", lines.hashes, lines.counts),
    ):
        columns[name] = arcsine_ratio(
            counts - _count_distinct_and_max_frequency(hashes, counts)[0], counts
        )
    return np.column_stack([columns[name] for name in STATISTICS])


def _count_distinct_and_max_frequency(
    hashes: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct hash count and the frequency of its most common hash."""
    text_bits = len(counts).bit_length()
    is_run_start = run_start_mask(
        np.sort(
            list_parent_indices(counts).view(np.uint64) << 64 - text_bits
            | hashes >> text_bits
        )
    )
    distinct = reduce_lists(is_run_start, counts)
    return distinct, reduce_lists(
        np.diff(np.flatnonzero(is_run_start), append=len(is_run_start)),
        distinct,
        np.maximum,
    )


def _compute_class_moments(docs: DataFrame, labels: DataFrame) -> np.ndarray:
    """Sum the outer products of the (1, statistics) vectors for each class."""
    width = len(STATISTICS) + 1

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            rows = np.column_stack(
                [np.ones(len(chunk)), compute_text_statistics(chunk["text"])]
            )
            features = to_list_array(rows.ravel(), np.full(len(rows), width))
            yield pa.record_batch({"doc_id": chunk["doc_id"], "features": features})

    def sum_outer_products(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, label = (
                batch["features"].flatten().to_numpy().reshape(-1, width),
                batch["label"].to_numpy(),
            )
            sums = np.stack(
                [
                    rows[label == class_id].T @ rows[label == class_id]
                    for class_id in (0, 1)
                ]
            )
            yield pa.record_batch({"cell": np.arange(sums.size), "total": sums.ravel()})

    doc_features = select_texts(docs).mapInArrow(
        extract_features, "doc_id long, features array<double>"
    )
    partial_sums = join_summary(doc_features, labels, "doc_id").mapInArrow(
        sum_outer_products, "cell long, total double"
    )
    moments = np.zeros(2 * width * width)
    with scratch_scope(docs.sparkSession):
        for cell, total in stored(
            partial_sums.groupBy("cell").agg(F.sum("total").alias("total")), "moments"
        ).collect():
            moments[cell] = total
    return moments.reshape(2, width, width)
