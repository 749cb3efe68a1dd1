"""Quantize embeddings to integer vectors so that sums and products are exact."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def quantize(vector: Column, scale: int) -> Column:
    """Return ``floor(scale * x)`` for each element, or NULL if the vector is NULL or has a NULL or non-finite element."""
    elements = vector.cast("array<double>")
    all_finite = F.forall(elements, lambda x: F.abs(x) < float("inf"))
    return F.when(all_finite, F.transform(elements, lambda x: F.floor(x * scale)))


def vectors_to_matrix(vectors: pa.Array, n_dims: int) -> np.ndarray:
    """Convert a column of integer vectors to a matrix with one row per vector, zero-padded to ``n_dims``."""
    lengths = vectors.value_lengths().to_numpy()
    if (lengths > n_dims).any():
        raise ValueError(
            f"a vector has {lengths.max()} entries, but there are only {n_dims} dimensions"
        )
    matrix = np.zeros((len(vectors), n_dims), np.int64)
    matrix[np.arange(n_dims) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix
