"""NumPy implementation of a class-factored log-bilinear language model, run by each task on its own partition.

The context token embeddings are mapped linearly to a prediction vector (Mnih and Hinton, 2007). The next token's
class, and the token within that class, are each modeled by a softmax over a unigram prior plus the dot product with
that vector. Training uses noise-contrastive estimation (Mnih and Teh, 2012), which avoids the softmax. Scoring
computes both softmaxes exactly; class factoring cuts this to a few hundred dot products per token instead of one
per vocabulary word.
"""

from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from alphaloom.llm.batches import lengths_to_offsets

# End-of-document token, also used to pad the context at the start of a document.
END_ID = 0

_SCORING_BATCH_SIZE = 1 << 17
_MAX_LOGITS_PER_BATCH = 1 << 17


@dataclass(frozen=True)
class TrainingConfig:
    """Model size and training hyperparameters.

    The ``vocabulary`` most frequent words get an embedding. Each of the ``epochs`` reads every document once and is
    split into ``rounds``. In each round, tasks train on their shard of the documents in mini-batches of ``batch``
    tokens, with ``noise`` negative classes and negative words per target, and their weights are then averaged.
    """

    vocabulary: int = 30_000
    classes: int = 128
    context: int = 3
    dimensions: int = 16
    noise: int = 3
    batch: int = 2048
    learning_rate: float = 0.3
    rounds: int = 4
    epochs: int = 1
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0 <= self.vocabulary <= 65_000:
            raise ValueError("vocabulary must be from 0 to 65,000, as ids have 16 bits")
        if self.dimensions < 2 or self.dimensions % 2:
            raise ValueError("dimensions must be even and at least 2")
        if min(self.classes, self.context, self.noise, self.batch, self.rounds) < 1:
            raise ValueError(
                "classes, context, noise, batch and rounds must be at least 1"
            )


class LogBilinearNetwork:
    """A log-bilinear network, initialized to the add-one unigram model of the given token ``counts``.

    The rows of ``weights`` are, in order: token output vectors, class output vectors, token embeddings and context
    matrices. The last element of a prediction is fixed at 1, so the last element of an output vector acts as a bias.
    ``squares`` holds the AdaGrad squared-gradient accumulator for each row.
    """

    def __init__(self, counts: np.ndarray, settings: TrainingConfig):
        self.settings = settings
        unigram = (counts + 1) / (counts + 1).sum()
        # Binning classes by square-root frequency keeps the softmax small for the most frequent tokens.
        sqrt_freq = np.sqrt(unigram)
        bins = (
            (np.cumsum(sqrt_freq) - sqrt_freq) / sqrt_freq.sum() * settings.classes
        ).astype(int)
        _, self._class_of, self._sizes = np.unique(
            bins, return_inverse=True, return_counts=True
        )
        self._bounds = lengths_to_offsets(self._sizes)
        self._class_unigram = np.bincount(self._class_of, unigram)

        in_class_probs = unigram / self._class_unigram[self._class_of]
        self._prior = np.log(
            np.concatenate([in_class_probs, self._class_unigram])
        ).astype(np.float32)
        noise_probs = np.concatenate(
            [1 / self._sizes[self._class_of], self._class_unigram]
        )
        self._prior_odds = self._prior - np.log(settings.noise * noise_probs).astype(
            np.float32
        )

        self._classes, self._embeddings = len(counts), len(self._prior)
        self._matrices = self._embeddings + len(counts)
        output_vectors = np.zeros((len(self._prior), settings.dimensions))
        embeddings = np.random.default_rng(settings.seed).normal(
            0, 0.1, (len(counts), settings.dimensions)
        )
        context_matrices = np.tile(
            np.eye(settings.dimensions), (settings.context, 1)
        ) / np.sqrt(settings.context)
        self.weights = np.concatenate(
            [output_vectors, embeddings, context_matrices], dtype=np.float32
        )
        self.squares = np.ones(len(self.weights), np.float32)

    def learn(
        self, ids: np.ndarray, offsets: np.ndarray, rng: np.random.Generator
    ) -> None:
        """Run one shuffled training pass over the token ``ids``, where ``offsets`` marks the document boundaries."""
        order = rng.permutation(len(ids))
        contexts = self._contexts(ids, offsets).take(order, axis=0)
        ids = ids[order]
        for start in range(0, len(ids), self.settings.batch):
            batch = slice(start, start + self.settings.batch)
            self._step(contexts[batch], ids[batch].astype(np.intp), rng)

    def log_probabilities(self, ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the natural log probability of each token, given the preceding tokens in its document."""
        contexts = self._contexts(ids, offsets)
        log_probs = np.empty(len(ids))
        for start in range(0, len(ids), _SCORING_BATCH_SIZE):
            order = start + np.argsort(
                ids[start : start + _SCORING_BATCH_SIZE], kind="stable"
            )
            targets = ids[order].astype(np.intp)
            _, predictions = self._predict(contexts.take(order, axis=0))
            scores = self._log_softmax(
                predictions,
                slice(self._classes, self._embeddings),
                self._class_of[targets],
            )
            splits = np.searchsorted(targets, self._bounds)
            for class_id in np.flatnonzero((np.diff(splits) > 0) & (self._sizes > 1)):
                in_class = slice(*splits[class_id : class_id + 2])
                class_rows = slice(*self._bounds[class_id : class_id + 2])
                scores[in_class] += self._log_softmax(
                    predictions[in_class],
                    class_rows,
                    targets[in_class] - class_rows.start,
                )
            log_probs[order] = scores
        return log_probs

    def _contexts(self, ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        contexts = np.empty((len(ids), self.settings.context), ids.dtype)
        for lag in range(self.settings.context):
            ids = np.roll(ids, 1)
            ids[offsets[:-1]] = END_ID
            contexts[:, lag] = ids
        return contexts

    def _predict(self, contexts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        embedded = (
            self.weights[self._embeddings :]
            .take(contexts, axis=0)
            .reshape(len(contexts), -1)
        )
        predictions = embedded @ self.weights[self._matrices :]
        predictions[:, -1] = 1
        return embedded, predictions

    def _log_softmax(
        self, predictions: np.ndarray, output_rows: slice, targets: np.ndarray
    ) -> np.ndarray:
        """Return the log probability of each prediction's target under a softmax over ``output_rows``."""
        log_probs = np.empty(len(targets))
        batch_size = max(
            _MAX_LOGITS_PER_BATCH // (output_rows.stop - output_rows.start), 1
        )
        for start in range(0, len(targets), batch_size):
            batch = slice(start, start + batch_size)
            logits = self.weights[output_rows] @ predictions[batch].T
            logits += self._prior[output_rows, None]
            logits -= logits.max(axis=0)
            target_logits = logits[targets[batch], np.arange(logits.shape[1])]
            log_probs[batch] = target_logits - np.log(
                np.exp(logits, out=logits).sum(axis=0)
            )
        return log_probs

    def _step(
        self, contexts: np.ndarray, targets: np.ndarray, rng: np.random.Generator
    ) -> None:
        """Run one NCE step, sampling negative classes by frequency and negative tokens from the target's class."""
        batch_size = len(targets)
        n_negatives = self.settings.noise
        classes = self._class_of[targets, None]
        neg_tokens = self._bounds[classes] + (
            rng.random((batch_size, n_negatives)) * self._sizes[classes]
        ).astype(np.intp)
        sampled_classes = rng.choice(
            len(self._sizes), batch_size + n_negatives - 1, p=self._class_unigram
        )
        neg_classes = sliding_window_view(sampled_classes, n_negatives)
        output_rows = np.column_stack(
            [targets, self._classes + classes, neg_tokens, self._classes + neg_classes]
        )

        embedded, predictions = self._predict(contexts)
        output_vectors = self.weights.take(output_rows, axis=0)
        logits = (
            np.einsum("tod,td->to", output_vectors, predictions)
            + self._prior_odds[output_rows]
        )
        logit_grads = -0.5 - 0.5 * np.tanh(0.5 * logits)
        logit_grads[:, :2] += 1
        prediction_grads = (logit_grads[:, None, :] @ output_vectors)[:, 0]
        prediction_grads[:, -1] = 0

        self._ascend(
            *self._by_row(
                output_rows, np.einsum("to,td->tod", logit_grads, predictions)
            )
        )
        embedding_rows = self._embeddings + contexts.astype(np.intp)
        self._ascend(
            *self._by_row(
                embedding_rows, prediction_grads @ self.weights[self._matrices :].T
            )
        )
        self._ascend(
            np.arange(self._matrices, len(self.weights)),
            embedded.T @ prediction_grads / batch_size,
        )

    def _by_row(
        self, rows: np.ndarray, gradients: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the unique ``rows`` and the summed gradient of each."""
        is_used = np.zeros(len(self.weights), bool)
        is_used[rows] = True
        unique_rows = np.flatnonzero(is_used)
        row_to_idx = np.empty(len(self.weights), np.intp)
        row_to_idx[unique_rows] = np.arange(len(unique_rows))
        # Viewing each pair of floats as one complex number halves the cost of the scatter-add.
        sums = np.zeros((len(unique_rows), self.settings.dimensions // 2), np.complex64)
        flat_indices = (
            np.arange(sums.size)
            .reshape(sums.shape)
            .take(row_to_idx[rows.ravel()], axis=0)
        )
        np.add.at(
            sums.ravel(), flat_indices.ravel(), gradients.ravel().view(np.complex64)
        )
        return unique_rows, sums.view(np.float32)

    def _ascend(self, rows: np.ndarray, gradients: np.ndarray) -> None:
        self.squares[rows] += (
            np.einsum("rd,rd->r", gradients, gradients) / self.settings.dimensions
        )
        step_sizes = self.settings.learning_rate / np.sqrt(self.squares[rows])
        self.weights[rows] = (
            self.weights.take(rows, axis=0) + gradients * step_sizes[:, None]
        )
