"""PCA whitening of embeddings, using a covariance matrix that is exact until the final division.

Only variances are aggregated: one per dimension and one per pairwise sum of dimensions. Covariances follow from the
polarization identity ``cov(a, b) = (var(a + b) - var(a) - var(b)) / 2``. In floating point this would suffer from
catastrophic cancellation, so all sums use integer arithmetic. Values are centered on the rounded mean before
squaring, and the fractional part of the mean is corrected for exactly afterwards. The matrix is therefore
independent of row order and partitioning, and the driver collects only one sum per pair of dimensions.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from alphaloom.llm.vectors import vectors_to_matrix, quantize
from alphaloom.sources.storage import materialize

# Number of elements a task squares per chunk, sized to fit in the CPU cache.
_ENTRIES_AT_ONCE = 1 << 17
# Eigenvalues below this fraction of the largest have too few significant digits to divide by.
_MIN_EIGENVALUE = 1e-11


@dataclass(frozen=True)
class Whitening:
    """PCA whitening model fitted on the ``n`` distinct quantized vectors in ``fit_list``.

    ``sums`` holds their per-dimension sums and ``covariance`` their population covariance (divisor ``n``). The
    columns of ``components`` are its unit eigenvectors, sorted by descending ``eigenvalues`` and signed so that the
    largest-magnitude element is positive. Zero-variance directions are dropped.
    """

    scale: int
    fit_list: DataFrame
    n: int
    sums: tuple[int, ...]
    covariance: np.ndarray
    eigenvalues: np.ndarray
    components: np.ndarray

    @classmethod
    def fit(
        cls, vectors: DataFrame, n_components: int | None = None, scale: int = 256
    ) -> "Whitening":
        """Fit the top ``n_components`` principal components (all by default) of ``floor(scale * embedding)``.

        Vectors are deduplicated, and those that are NULL or contain a NULL or non-finite element are dropped. Short
        or empty vectors are zero-padded. Fewer than two distinct vectors yield no components. For repeated
        eigenvalues the components are an arbitrary orthogonal basis, the same for all rows. Fails if a sum of
        squares exceeds 38 digits.
        """
        if scale < 1 or (n_components is not None and n_components < 1):
            raise ValueError("scale and n_components must be at least 1")
        n_dims = (
            vectors.filter(_quantize_embedding(scale).isNotNull())
            .agg(F.max(F.size("embedding")))
            .first()[0]
            or 0
        )
        padded = F.concat(
            "x", F.array_repeat(F.lit(0).cast("long"), n_dims - F.size("x"))
        )
        train_vectors = (
            vectors.select(_quantize_embedding(scale).alias("x"))
            .select(padded.alias("x"))
            .distinct()
        )
        train_vectors = materialize(train_vectors).filter("x IS NOT NULL")

        entries = train_vectors.select(F.posexplode("x").alias("dimension", "entry"))
        totals = dict(
            entries.groupBy("dimension")
            .agg(F.sum(F.col("entry").cast("decimal(28, 0)")))
            .collect()
        )
        n = train_vectors.count()
        sums = tuple(int(totals[dimension]) for dimension in range(n_dims))
        covariance = _covariance_by_polarization(train_vectors, n, sums)
        eigenvalues, components = _principal_components(covariance)
        return cls(
            scale,
            train_vectors,
            n,
            sums,
            covariance,
            eigenvalues[:n_components],
            components[:, :n_components],
        )

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.eigenvalues / np.trace(self.covariance)

    def transform(self, vectors: DataFrame) -> DataFrame:
        """Return ``vec_id``, the quantized vector ``x`` and its ``whitened`` coordinates, one per component.

        Every row whose vector is valid for ``fit`` yields one output row, even if its id is NULL or duplicated. Other
        columns are ignored. Fails if a vector has more dimensions than the training vectors.
        """
        return self._whiten(
            vectors.select("vec_id", _quantize_embedding(self.scale).alias("x"))
        )

    def deviation(self, x: Column) -> Column:
        """Return the exact sum over dimensions of ``(n * x - sums) ** 2``, or NULL if it overflows a long."""
        centre, remainders = (
            F.lit(list(part)).cast("array<bigint>")
            for part in _split_mean(self.n, self.sums)
        )

        def scale_deviation(rounded_mean: Column, dimension: Column) -> Column:
            offset = F.try_subtract(
                F.coalesce(F.get(x, dimension), F.lit(0)), rounded_mean
            )
            return F.try_subtract(
                F.try_multiply(offset, F.lit(self.n)), F.get(remainders, dimension)
            )

        zero = F.lit(0).cast("long")
        return F.aggregate(
            F.transform(centre, scale_deviation),
            zero,
            lambda acc, d: F.try_add(acc, F.try_multiply(d, d)),
        )

    def identity_error(self) -> float:
        """Return the maximum absolute difference between the whitened training vectors' covariance and the identity."""
        n_components, n = len(self.eigenvalues), self.n
        if not n_components:
            return 0.0

        def compute_moments(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            total = np.zeros((n_components + 1, n_components))
            for batch in batches:
                whitened = (
                    batch["whitened"].flatten().to_numpy().reshape(-1, n_components)
                )
                total += np.vstack([whitened.sum(axis=0), whitened.T @ whitened])
            yield pa.record_batch(
                {"cell": np.arange(total.size), "total": total.ravel() / n}
            )

        partial_sums = (
            self._whiten(self.fit_list)
            .select("whitened")
            .mapInArrow(compute_moments, "cell bigint, total double")
        )
        mean, *second_moments = np.reshape(
            _collect_cell_totals(partial_sums), (n_components + 1, n_components)
        )
        return float(
            np.abs(
                np.array(second_moments) - np.outer(mean, mean) - np.eye(n_components)
            ).max()
        )

    def _whiten(self, rows: DataFrame) -> DataFrame:
        centre, remainders = (
            np.array(part, np.int64) for part in _split_mean(self.n, self.sums)
        )
        fractional_mean = remainders / max(self.n, 1)
        projection = self.components / np.sqrt(self.eigenvalues)

        def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                batch = batch.filter(batch["x"].is_valid())
                whitened = (
                    vectors_to_matrix(batch["x"], len(centre))
                    - centre
                    - fractional_mean
                ) @ projection
                offsets = (
                    np.arange(batch.num_rows + 1, dtype=np.int32) * whitened.shape[1]
                )
                yield batch.append_column(
                    "whitened", pa.ListArray.from_arrays(offsets, whitened.ravel())
                )

        return rows.mapInArrow(
            project,
            rows.withColumn("whitened", F.lit(None).cast("array<double>")).schema,
        )


def _quantize_embedding(scale: int) -> Column:
    return quantize(F.col("embedding"), scale)


def _split_mean(
    n: int, sums: tuple[int, ...]
) -> tuple[tuple[int, ...], tuple[int, ...]]:
    """Return each dimension's mean rounded to the nearest integer, and the remainder ``sum - n * rounded_mean``."""
    centre = tuple((2 * total + n) // (2 * n) for total in sums)
    return centre, tuple(
        total - n * rounded_mean for total, rounded_mean in zip(sums, centre)
    )


def _covariance_by_polarization(
    train_vectors: DataFrame, n: int, sums: tuple[int, ...]
) -> np.ndarray:
    """Return the covariance matrix, with each element rounded only once from its exact value."""
    centre, remainders = _split_mean(n, sums)
    i, j = np.triu_indices(len(sums))
    sum_squares = np.array(
        [
            int(total)
            for total in _collect_cell_totals(
                _partial_sums_of_squares(train_vectors, centre)
            )
        ],
        object,
    )
    remainders = np.array(remainders, object)
    # Variances scaled by n ** 2: of a single dimension on the diagonal, and of a pairwise sum off the diagonal.
    scaled_var = (
        n * sum_squares
        - np.where(i == j, remainders[i], remainders[i] + remainders[j]) ** 2
    )
    diagonal = scaled_var[i == j]
    scaled_cov = np.where(
        i == j, 2 * scaled_var, scaled_var - diagonal[i] - diagonal[j]
    )
    covariance = np.zeros((len(sums), len(sums)))
    covariance[i, j] = covariance[j, i] = scaled_cov / (2 * n * n)
    return covariance


def _partial_sums_of_squares(
    train_vectors: DataFrame, centre: tuple[int, ...]
) -> DataFrame:
    """Return exact per-partition sums of squares, as a ``total`` for each ``cell`` of the upper triangle."""
    n_dims = len(centre)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(n_dims * (n_dims + 1) // 2, object)
        for batch in batches:
            totals += _batch_sums_of_squares(
                vectors_to_matrix(batch["x"], n_dims), np.array(centre, np.int64)
            )
        yield pa.record_batch(
            {
                "cell": np.arange(len(totals)),
                "total": pa.array(totals, pa.decimal128(38)),
            }
        )

    return train_vectors.mapInArrow(
        aggregate_partition, "cell bigint, total decimal(38, 0)"
    )


def _batch_sums_of_squares(rows: np.ndarray, centre: np.ndarray) -> np.ndarray:
    """Sum the squares of each centered dimension and each pairwise sum, using Python ints if int64 could overflow."""
    magnitude_bound = 2 * np.abs(rows - centre.astype(float)).max(initial=0) + 4096
    dtype = np.int64 if len(rows) * magnitude_bound**2 < 2**62 else object
    n_dims = len(centre)
    totals = np.zeros((n_dims, n_dims), dtype)
    chunk_size = _ENTRIES_AT_ONCE // (n_dims + 1) + 1
    for start in range(0, len(rows), chunk_size):
        columns = np.ascontiguousarray(
            (rows[start : start + chunk_size].astype(dtype) - centre.astype(dtype)).T
        )
        for dimension, column in enumerate(columns):
            terms = columns[dimension:] + column
            terms[0] = column
            totals[dimension, dimension:] += np.einsum("cr,cr->c", terms, terms)
    return totals[np.triu_indices(n_dims)].astype(object)


def _collect_cell_totals(partial_sums: DataFrame) -> list:
    """Aggregate the partial sums in Spark and collect one total per cell, ordered by cell."""
    return (
        partial_sums.groupBy("cell")
        .agg(F.sum("total").alias("total"))
        .toArrow()
        .sort_by("cell")["total"]
        .to_pylist()
    )


def _principal_components(covariance: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    eigenvalues, components = np.linalg.eigh(covariance)
    retained = np.flatnonzero(
        eigenvalues > _MIN_EIGENVALUE * eigenvalues.max(initial=0)
    )[::-1]
    signs = [np.sign(max(components[:, index], key=abs)) for index in retained]
    return eigenvalues[retained], components[:, retained] * np.array(signs)
