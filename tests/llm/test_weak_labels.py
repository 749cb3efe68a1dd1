"""Tests for the label model on simulated votes and for the classifier against held-out manual labels."""

from collections import Counter
from math import exp, hypot, prod

import numpy as np
import pytest
import xxhash
from pyspark.errors import PythonException

from alphaloom.llm import queries
from alphaloom.llm.batches import hash_words
from alphaloom.llm.hashed_classifier import NUM_FEATURES, HashedClassifier
from alphaloom.llm.weak_labels import ABSTAIN, BAD, LabelModel, QualityClassifier
from tests.llm.corpus import (
    collect_by_id,
    documents,
    lower,
    generate_text,
    collect_texts_by_id,
    words,
)


def test_label_model_recovers_accuracies_without_ground_truth():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.85, 0.75, 0.65, 0.5])
    true_labels = rng.random((50_000, 1)) < 0.7
    votes = np.where(
        rng.random((50_000, 5)) < accuracies, true_labels, ~true_labels
    ).astype(int)
    votes[rng.random(votes.shape) < 0.3] = ABSTAIN

    model = LabelModel.fit(*np.unique(votes, axis=0, return_counts=True))
    np.testing.assert_allclose(model.accuracies, accuracies, atol=0.02)
    np.testing.assert_allclose(model.prior, [0.3, 0.7], atol=0.02)


def test_label_model_matches_row_wise_expectation_maximisation():
    rng = np.random.default_rng(1)
    true_labels = rng.random((300, 1)) < 0.6
    votes = np.where(
        rng.random((300, 4)) < 0.3, ABSTAIN, true_labels ^ (rng.random((300, 4)) < 0.15)
    ).tolist()
    posteriors = [0.25 ** row.count(BAD) for row in votes]
    for _ in range(500):
        counts = np.array([[[3.0, 1, 1]] * 4, [[1, 3, 1]] * 4])
        for row, posterior in zip(votes, posteriors):
            for labeller, vote in enumerate(row):
                counts[:, labeller, vote] += 1 - posterior, posterior
        confusion, prior = (
            counts / counts.sum(axis=2, keepdims=True),
            (sum(posteriors) + 1) / 302,
        )
        likelihoods = [
            prod(confusion[:, labeller, vote] for labeller, vote in enumerate(row))
            for row in votes
        ]
        posteriors = [
            prior * lik_good / (prior * lik_good + (1 - prior) * lik_bad)
            for lik_bad, lik_good in likelihoods
        ]

    patterns = np.unique(votes, axis=0, return_counts=True)
    model = LabelModel.fit(*patterns)
    np.testing.assert_allclose(model.confusion, confusion, atol=1e-6)
    np.testing.assert_allclose(model.prior, [1 - prior, prior], atol=1e-6)
    with pytest.raises(ArithmeticError, match="3 steps"):
        LabelModel.fit(*patterns, max_steps=3)


def test_classifier_minimises_loss_and_matches_reference_scores(spark):
    def featurize(text):
        counts = Counter(
            1 + xxhash.xxh3_64_intdigest(word.encode()) % (NUM_FEATURES - 1)
            for word in words(lower(text))
        )
        return np.array(
            [
                1,
                *(
                    counts[bucket] / max(hypot(*counts.values()), 1)
                    for bucket in range(1, NUM_FEATURES)
                ),
            ]
        )

    texts = [
        generate_text(doc_id, doc_id, "abc" if doc_id % 2 else "cde")
        for doc_id in range(60)
    ]
    labels = np.tile([0.1, 1.0], 30)
    train_df = documents(spark, list(enumerate(texts))).selectExpr(
        "*", "if(doc_id % 2 = 1, 1D, 0.1D) AS good"
    )
    train_df = train_df.selectExpr(
        "doc_id", "text", "array(1 - good, good) AS memberships"
    )
    classifier = HashedClassifier.fit(train_df, 2, hash_words)
    x = np.array(list(map(featurize, texts)))
    predictions = collect_by_id(classifier.predict(train_df.drop("memberships")))
    expected_scores = np.array(
        [
            1
            / (1 + exp(row @ classifier.weights[:, 0] - row @ classifier.weights[:, 1]))
            for row in x
        ]
    )
    np.testing.assert_allclose(
        [predictions[doc_id]["posteriors"][1] for doc_id in range(60)],
        expected_scores,
        atol=1e-6,
    )

    def loss(weights):
        return (
            np.mean(np.logaddexp(0, x @ weights) - labels * (x @ weights))
            + 1e-5 / 4 * weights @ weights
        )

    optimal_weights = np.zeros(NUM_FEATURES)
    for _ in range(12):
        probs = 1 / (1 + np.exp(-x @ optimal_weights))
        hessian = x.T * (probs * (1 - probs)) @ x / 60 + 1e-5 / 2 * np.eye(NUM_FEATURES)
        optimal_weights -= np.linalg.solve(
            hessian, x.T @ (probs - labels) / 60 + 1e-5 / 2 * optimal_weights
        )
    assert 0 <= loss(classifier.weights @ [-1, 1]) - loss(optimal_weights) <= 1e-4
    with pytest.raises(PythonException, match="did not converge in 3 steps"):
        HashedClassifier.fit(train_df, 2, hash_words, max_steps=3)


def test_query_agrees_with_held_out_labels(
    spark, sample_tables, sample_texts, sample_quality
):
    results = collect_by_id(queries.quality_scores(spark, sample_tables))
    assert results.keys() == sample_texts.keys()
    labelled_predictions = [
        (sample_quality.get(doc_id), row["kept"])
        for doc_id, row in results.items()
        if sample_texts[doc_id]
    ]
    assert (
        np.mean([is_kept for quality, is_kept in labelled_predictions if quality == 1])
        > 0.98
    )
    assert (
        np.mean([is_kept for quality, is_kept in labelled_predictions if quality == 0])
        < 0.05
    )


def test_scores_edge_case_documents(awkward):
    classifier = QualityClassifier.fit(awkward, max_examples=8)
    results = collect_by_id(classifier.score(awkward))
    assert results.keys() == collect_texts_by_id(awkward).keys() and all(
        0 <= row["score"] <= 1 for row in results.values()
    )
    assert [results[doc_id]["score"] for doc_id in (2, 3, 4)] == [0, 0, 0]
    assert (
        results[1] | {"doc_id": 6} == results[6]
        and results[1]["kept"]
        and results[5]["kept"]
    )
    assert set(collect_by_id(classifier.weak_labels)[2]["votes"]) == {ABSTAIN}


def test_empty_input(spark, nothing):
    classifier = QualityClassifier.fit(nothing)
    assert classifier.score(nothing).count() == 0
    assert classifier.score(documents(spark, [(1, "word")])).first().kept
