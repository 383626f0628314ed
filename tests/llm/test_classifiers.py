"""Tests for the quality and toxicity classifiers on held-out documents."""

import math
import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from lessontally.llm.quality import (
    STATISTICS,
    ClassDensity,
    fit_quality_model,
    compute_text_statistics,
)
from lessontally.llm.toxicity import FtrlSettings, fit_toxicity_model, train_ftrl
from tests.llm.support import (
    LABELS_SCHEMA,
    EDGE_CASE_ROWS,
    documents,
    junk,
    prose,
    generate_random_words,
    collect_sorted_tuples,
    with_conflicting_columns,
)
from tests.support import make_df

EDGE_CASE_LABELS = [(None, 1), (9002, None), (9004, 0), (9004, 1), (9005, 7)]


def test_quality_separates_held_out_prose_from_junk(spark):
    rows = [
        (doc_id, (junk if doc_id % 5 == 0 else prose)(doc_id, 20 + 3 * doc_id))
        for doc_id in range(300)
    ]
    labels = [(doc_id, int(doc_id % 5 > 0)) for doc_id in range(0, 300, 2)]
    docs = with_conflicting_columns(
        documents(spark, [*rows, (301, prose(1, 30_000)), *EDGE_CASE_ROWS])
    )
    model = fit_quality_model(
        docs, make_df(spark, LABELS_SCHEMA, labels + labels[:3] + EDGE_CASE_LABELS)
    )

    scores = collect_sorted_tuples(model.score(docs))
    assert len(scores) == docs.count() and all(0 <= score <= 1 for _, score in scores)
    assert dict(scores)[9001] == dict(scores)[9002]
    assert all(
        (dict(scores)[doc_id] >= 0.5) == (doc_id % 5 > 0) for doc_id in range(1, 300, 2)
    )
    accepted_df = model.accepted(docs)
    assert accepted_df.columns == docs.columns
    assert collect_sorted_tuples(accepted_df, "doc_id") == sorted(
        ((doc_id,) for doc_id, score in scores if score >= 0.5), key=repr
    )


def test_quality_with_single_class_returns_class_prior(spark):
    docs = documents(spark, [(1, "one"), (2, "two"), (3, "$$$")])
    model = fit_quality_model(docs, make_df(spark, LABELS_SCHEMA, [(1, 1), (2, 1)]))
    assert [
        score for _, score in collect_sorted_tuples(model.score(docs))
    ] == pytest.approx([0.75] * 3)


def test_cholesky_log_density_matches_gaussian_formula():
    rng = np.random.default_rng(0)
    mean = rng.normal(size=4)
    points = rng.normal(size=(5, 4))
    covariance = np.cov(rng.normal(size=(4, 30)))
    distances = [
        (point - mean) @ np.linalg.solve(covariance, point - mean) for point in points
    ]
    expected = math.log(0.3) - 0.5 * (
        np.linalg.slogdet(covariance)[1] + np.array(distances)
    )
    assert ClassDensity.of(mean, covariance, 0.3).log_density(points) == pytest.approx(
        expected
    )


def test_text_statistics_match_hand_computed_values():
    stats = dict(
        zip(
            STATISTICS,
            compute_text_statistics(pa.array(["", "Go on, #12\nGo on, #12\nwords"]))[1],
        )
    )
    ratios = {
        "capitals": 2 / 21,
        "digits": 4 / 21,
        "symbols": 2 / 21,
        "sentence_marks": 2 / 21,
        "short_words": 6 / 7,
    }
    ratios |= {
        "distinct_words": 4 / 7,
        "commonest_word": 1 / 7,
        "repeated_trigrams": 1 / 5,
        "repeated_lines": 1 / 3,
    }
    assert {name: math.sin(stats[name]) ** 2 for name in ratios} == pytest.approx(
        ratios
    )
    assert np.expm1(
        [stats["words"], stats["word_length"], stats["words_per_line"]]
    ) == pytest.approx([7, 3, 7 / 3])


def test_toxicity_learns_unigrams_bigrams_and_skip_grams(spark):
    # The insults are synthetic. Harmless texts contain the same words in a different order.
    toxic = ["GRAWLIX!", "wet sock", "you {} turnip"]
    harmless = ["", "sock wet", "turnip {} you"]

    def make_text(doc_id):
        words = generate_random_words(doc_id, 40)
        return " ".join(
            [
                *words[:20],
                (harmless if doc_id % 4 else toxic)[doc_id % 3].format(words[0]),
                *words[20:],
            ]
        )

    rows = [(doc_id, make_text(doc_id)) for doc_id in range(1500)]
    docs = with_conflicting_columns(
        documents(
            spark, [*rows, (1500, prose(0, 30_000) + " grawlix"), *EDGE_CASE_ROWS]
        )
    )
    labels_df = make_df(
        spark,
        LABELS_SCHEMA,
        [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(1200)] + EDGE_CASE_LABELS,
    )
    model = fit_toxicity_model(
        docs, labels_df, max_examples=1100, bytes_per_learner=150_000
    )

    scores = collect_sorted_tuples(model.score(docs))
    assert len(scores) == docs.count() and all(0 <= score <= 1 for _, score in scores)
    scores = dict(scores)
    assert (
        sum(
            (scores[doc_id] >= 0.3) == (doc_id % 4 == 0) for doc_id in range(1200, 1500)
        )
        >= 294
    )
    assert scores[9001] == scores[9002] < 0.5
    assert len(model.weights) < 500


def test_toxicity_without_labels_returns_neutral_score(spark):
    docs = documents(spark, EDGE_CASE_ROWS)
    assert set(
        collect_sorted_tuples(
            fit_toxicity_model(docs, make_df(spark, LABELS_SCHEMA, [])).score(docs),
            "score",
        )
    ) == {(0.5,)}


def test_ftrl_matches_per_coordinate_update_rule():
    rng = random.Random(2)
    settings = FtrlSettings(alpha=0.4, beta=0.7, l1=0.8, l2=0.1, epochs=2)
    examples = [rng.sample(range(30), 6) for _ in range(150)]
    labels = [int(min(example) < 2) for example in examples]
    scales = np.linspace(0.5, 2, 30, dtype=np.float32)
    linear_acc = defaultdict(float)
    squared_grad_acc = defaultdict(float)

    def compute_weight(feature):
        denominator = (
            settings.beta + math.sqrt(squared_grad_acc[feature])
        ) / settings.alpha + settings.l2
        return (
            -math.copysign(
                max(abs(linear_acc[feature]) - settings.l1, 0), linear_acc[feature]
            )
            / denominator
        )

    for example, label in list(zip(examples, labels)) * settings.epochs:
        weights = {feature: compute_weight(feature) for feature in example}
        error = (
            1
            / (
                1
                + math.exp(
                    -sum(
                        weight * scales[feature] for feature, weight in weights.items()
                    )
                )
            )
            - label
        )
        for feature, weight in weights.items():
            gradient = error * scales[feature]
            sigma = (
                math.sqrt(squared_grad_acc[feature] + gradient**2)
                - math.sqrt(squared_grad_acc[feature])
            ) / settings.alpha
            linear_acc[feature] += gradient - sigma * weight
            squared_grad_acc[feature] += gradient**2
    actual = train_ftrl(
        [np.array(example) for example in examples], labels, scales, settings
    )
    assert actual == pytest.approx(
        [compute_weight(feature) for feature in range(30)], abs=1e-4
    )
