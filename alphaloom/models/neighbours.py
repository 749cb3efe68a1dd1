"""A k-nearest-neighbours regressor, for use with ``walk_forward_estimator``."""

import numpy as np


class NearestNeighbours:
    """Predicts the mean label of the ``count`` nearest training rows, breaking ties by row order."""

    def __init__(self, count: int = 10) -> None:
        if count < 1:
            raise ValueError(f"at least 1 neighbour is needed, not {count}")
        self.count = count
        self._inputs = self._labels = np.empty(0)

    def fit(self, features: np.ndarray, labels: np.ndarray) -> "NearestNeighbours":
        """Store the training data."""
        self._inputs, self._labels = features, labels
        return self

    def predict(self, features: np.ndarray) -> np.ndarray:
        """Return one prediction per row, using Euclidean distance."""
        squared_distances = np.square(features[:, None, :] - self._inputs).sum(axis=-1)
        neighbour_idx = np.argsort(squared_distances, axis=1, kind="stable")[
            :, : self.count
        ]
        return self._labels[neighbour_idx].mean(axis=1)
