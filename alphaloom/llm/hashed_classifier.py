"""Logistic regression on hashed word counts, trained on a bounded sample and applied to all documents with Spark."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alphaloom.llm.batches import from_binary, slice_batches, to_binary
from alphaloom.sources.storage import materialize

# Training uses 4 bytes per feature per example: 80 MB for 10,000 examples.
NUM_FEATURES = 2048

# Maps texts to word hashes (one row per hash function, one column per word) and each text's word offsets.
WordHasher = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class HashedClassifier:
    """A linear model with one column of ``weights`` per class."""

    hashes: WordHasher
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        n_classes: int,
        hasher: WordHasher,
        penalty: float = 1e-5,
        tolerance: float = 1e-4,
        max_steps: int = 10_000,
    ) -> "HashedClassifier":
        """Train on a bounded DataFrame of ``text`` and ``memberships`` (each row's class probabilities).

        Training runs in a single task, and only the weights are collected to the driver. It stops once the
        L2-regularized mean log loss is provably within ``tolerance`` of its minimum, and fails if it does not converge
        within ``max_steps``. With no examples, the model predicts a uniform distribution over the classes.
        """

        def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch, features, _ in _featurize_batches(batches, hasher):
                serialized = to_binary(
                    features.ravel(), NUM_FEATURES * np.arange(len(features) + 1)
                )
                yield pa.record_batch(
                    {"features": serialized, "memberships": batch["memberships"]}
                )

        def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            # Append to a single buffer to avoid holding two copies of the examples in memory.
            feature_buffer, memberships = bytearray(), []
            for batch in filter(len, batches):
                feature_buffer += from_binary(batch["features"], np.uint8)[0].data
                memberships.append(np.array(batch["memberships"].flatten(), np.float32))
            pa.default_memory_pool().release_unused()
            if feature_buffer:
                features = np.frombuffer(feature_buffer, np.float32).reshape(
                    -1, NUM_FEATURES
                )
                targets = np.concatenate(memberships).reshape(-1, n_classes)
                weights = _minimize_loss(
                    features, targets, penalty, tolerance, max_steps
                )
                yield pa.record_batch({"weights": [weights.ravel()]})

        features_df = examples.mapInArrow(
            featurize, "features binary, memberships array<double>"
        )
        weight_rows = (
            features_df.repartition(1)
            .mapInArrow(train, "weights array<float>")
            .collect()
        )
        weights = (
            np.array(weight_rows[0].weights)
            if weight_rows
            else np.zeros(NUM_FEATURES * n_classes)
        )
        return cls(hasher, weights.reshape(NUM_FEATURES, n_classes))

    def predict(self, texts: DataFrame) -> DataFrame:
        """Score rows of ``doc_id`` and ``text``, returning ``doc_id``, ``n_words`` and per-class ``posteriors``."""

        def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch, features, n_words in _featurize_batches(batches, self.hashes):
                posteriors = list(_softmax(features @ self.weights).round(12))
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"],
                        "n_words": n_words,
                        "posteriors": posteriors,
                    }
                )

        return texts.mapInArrow(
            score, "doc_id bigint, n_words bigint, posteriors array<double>"
        )


def bounded_sample(df: DataFrame, max_rows: int) -> DataFrame:
    """Return a materialized sample of up to ``max_rows`` rows, chosen by ``doc_id`` hash. Intended for narrow rows."""
    sample_key = F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1 << 53)) / (
        1 << 53
    )
    # Filter first so that the input to the sort does not grow with the table.
    prefiltered = df.filter(sample_key * df.count() < 2 * max_rows)
    return materialize(prefiltered.orderBy(sample_key, "doc_id").limit(max_rows))


def _featurize_batches(
    batches: Iterator[pa.RecordBatch], hasher: WordHasher
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Yield each batch slice with its features (a bias term, then L2-normalized hashed counts) and word counts."""
    for batch in slice_batches(batches, "text", row_bytes=NUM_FEATURES):
        word_hashes, offsets = hasher(batch["text"])
        n_words = np.diff(offsets)
        flat_indices = np.repeat(
            NUM_FEATURES * np.arange(len(n_words)) + 1, n_words
        ) + (word_hashes % (NUM_FEATURES - 1)).astype(np.int64)
        features = np.bincount(
            flat_indices.ravel(), minlength=NUM_FEATURES * len(n_words)
        ).astype(np.float32)
        features = features.reshape(-1, NUM_FEATURES)
        features /= np.maximum(np.linalg.norm(features, axis=1, keepdims=True), 1)
        features[:, 0] = 1
        yield batch, features, n_words


def _minimize_loss(
    features: np.ndarray,
    targets: np.ndarray,
    penalty: float,
    tolerance: float,
    max_steps: int,
) -> np.ndarray:
    """Run accelerated gradient descent. Preconditioning with Bohning's (1992) Hessian bound avoids a learning rate."""
    hessian_bound = features.T @ features / (2 * len(features))
    hessian_bound[np.diag_indices(NUM_FEATURES)] += penalty
    preconditioner = np.linalg.inv(hessian_bound)
    weights = prev_weights = np.zeros((NUM_FEATURES, targets.shape[1]), np.float32)
    steps_since_restart = 0
    for _ in range(max_steps):
        lookahead = weights + steps_since_restart / (steps_since_restart + 3) * (
            weights - prev_weights
        )
        gradient = ((_softmax(features @ lookahead) - targets).T @ features).T / len(
            features
        ) + penalty * lookahead
        # The L2 penalty makes the loss strongly convex, so this expression bounds the optimality gap.
        if (gradient**2).sum() / (2 * penalty) <= tolerance:
            return lookahead
        prev_weights = weights
        weights = lookahead - preconditioner @ gradient
        steps_since_restart = (
            steps_since_restart + 1
            if (gradient * (weights - prev_weights)).sum() < 0
            else 0
        )
    raise ArithmeticError(f"the classifier did not converge in {max_steps} steps")


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)
