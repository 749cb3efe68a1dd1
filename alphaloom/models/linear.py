"""Linear, ridge and lasso regression on standardised features, solved from sufficient statistics.

All three need only the row count, means and scatter matrix of the training data. These moments are small and
mergeable, so the same solvers handle per-series folds and a model pooled across the cluster. Arrays may have
leading batch dimensions to solve many fits at once.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

MODEL_KINDS = ("linear", "ridge", "lasso")

# Least squares treats eigenvalues below this fraction of the largest one as zero.
RANK_TOLERANCE = 1e-10
_LASSO_TOLERANCE = 1e-12
_DUPLICATE_FEATURE_TOLERANCE = 1e-13
# Values up to this magnitude can be squared and summed over any number of rows without overflow.
_MAX_SAFE_TO_SQUARE = 2.0**400


class Moments(NamedTuple):
    """Row count, column means and scatter matrix (centred cross-product sums). The last column is the target.

    Deviations are divided by each column's ``unit``: 1, or a power of two if their squares would overflow.
    """

    n: np.ndarray
    mean: np.ndarray
    scatter: np.ndarray
    unit: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray, ranges: Sequence[slice]) -> "Moments":
        """Compute the moments of each of ``ranges`` in linear time. Starts and stops must be non-decreasing."""
        starts, stops = np.array([span.indices(len(values))[:2] for span in ranges]).T
        # A range's unit must depend only on its own rows, so partial sums are not shared if any value could overflow.
        group_moments = []
        can_share_sums = np.abs(values).max() <= _MAX_SAFE_TO_SQUARE
        while len(starts):
            n_overlapping = np.searchsorted(starts, stops[0]) if can_share_sums else 1
            group_moments.append(
                cls._of_overlapping(
                    values, starts[:n_overlapping], stops[:n_overlapping]
                )
            )
            starts = starts[n_overlapping:]
            stops = stops[n_overlapping:]
        return cls(*map(np.concatenate, zip(*group_moments)))

    @classmethod
    def _of_overlapping(
        cls, values: np.ndarray, starts: np.ndarray, stops: np.ndarray
    ) -> "Moments":
        """Compute the moments of overlapping ranges using cumulative sums outwards from their intersection.

        Rows are never subtracted, so an outlier cannot reduce the precision of a range that excludes it. Centring
        on the intersection's mean keeps the sums small and gives a constant column exactly zero scatter.
        """
        overlap = values[starts[-1] : stops[0]]
        max_abs = np.abs(overlap).max(axis=0)
        unit = np.where(
            max_abs > _MAX_SAFE_TO_SQUARE, np.ldexp(0.5, np.frexp(max_abs)[1]), 1.0
        )
        overlap = overlap / unit
        origin = overlap[0] + (overlap - overlap[0]).mean(axis=0)
        augmented = np.insert(
            values[starts[0] : stops[-1]] / unit - origin, 0, 1, axis=1
        )
        segments = np.split(
            augmented, np.append(starts[1:], [starts[-1], *stops[:-1]]) - starts[0]
        )
        left_sums, right_sums = np.split(
            np.array([segment.T @ segment for segment in segments]), 2
        )
        totals = left_sums[::-1].cumsum(axis=0)[::-1] + right_sums.cumsum(axis=0)
        n, sums = totals[:, 0, 0], totals[:, 0, 1:]
        scatter = (
            totals[:, 1:, 1:] - sums[:, :, None] * sums[:, None, :] / n[:, None, None]
        )
        return cls(
            stops - starts,
            (origin + sums / n[:, None]) * unit,
            scatter,
            np.tile(unit, (len(n), 1)),
        )

    def merged(self) -> "Moments":
        """Merge this batch of moments into the moments of all the underlying rows."""
        n, unit = self.n.sum(), self.unit.max(axis=0)
        means = self.mean / unit
        unit_ratio = self.unit / unit
        offsets = means - means[0]
        shift = self.n @ offsets / n
        offsets -= shift
        scatter = (self.scatter * unit_ratio[:, :, None] * unit_ratio[:, None, :]).sum(
            axis=0
        ) + (offsets.T * self.n) @ offsets
        return Moments(
            n[None], ((means[0] + shift) * unit)[None], scatter[None], unit[None]
        )

    def using(self, feature_idx: np.ndarray) -> "Moments":
        """Select features by index, plus the target. A 2-D index array adds an axis with one entry per subset."""
        columns = np.insert(feature_idx, feature_idx.shape[-1], -1, axis=-1)
        n = self.n.reshape(-1, *[1] * (feature_idx.ndim - 1))
        scatter = self.scatter[:, columns[..., :, None], columns[..., None, :]]
        return Moments(n, self.mean[:, columns], scatter, self.unit[:, columns])


class LinearFit(NamedTuple):
    """Fitted models, with coefficients in standardised units. The fields are the columns of a model table."""

    n_rows: np.ndarray
    train_mean: np.ndarray
    train_scale: np.ndarray
    coefficient: np.ndarray
    intercept: np.ndarray
    train_mse: np.ndarray

    def predict(self, features: np.ndarray) -> np.ndarray:
        """Return predictions for ``features`` of shape (models, rows, features)."""
        centred = features - self.train_mean[..., None, :]
        return self.intercept[..., None] + np.matvec(
            centred, self.coefficient / self.train_scale
        )


def get_scaler_params(moments: Moments) -> tuple[np.ndarray, np.ndarray]:
    """Return the features' means and population standard deviations; a constant feature has scale 1."""
    std = np.sqrt(
        np.diagonal(moments.scatter, axis1=-2, axis2=-1)[..., :-1]
        / moments.n[..., None]
    )
    return moments.mean[..., :-1], np.where(std > 0, std * moments.unit[..., :-1], 1.0)


@dataclass(frozen=True)
class LinearModel:
    """Linear model configuration. Constant features get coefficient 0, and the intercept is never penalised.

    * ``linear`` minimises the squared error, returning the minimum-norm solution if there are several.
    * ``ridge`` minimises the sum of squared errors plus ``penalty`` times the coefficients' squared L2 norm.
    * ``lasso`` minimises half the mean squared error plus ``penalty`` times the coefficients' L1 norm.

    Features are always centred, so disabling ``fit_intercept`` sets the intercept to 0 with the same coefficients.
    """

    kind: str = "ridge"
    penalty: float = 1.0
    fit_intercept: bool = True

    def __post_init__(self) -> None:
        if self.kind not in MODEL_KINDS:
            raise ValueError(
                f"unknown model type {self.kind!r}; choose from {', '.join(MODEL_KINDS)}"
            )
        if not self.penalty >= 0:
            raise ValueError(f"the penalty must be 0 or more, not {self.penalty}")

    @property
    def is_penalised(self) -> bool:
        """Whether the model is regularised rather than ordinary least squares."""
        return self.kind != "linear" and self.penalty > 0

    def fit(self, moments: Moments) -> LinearFit:
        """Fit one model per batch entry in ``moments``."""
        if not np.isfinite(moments.scatter).all():
            raise ArithmeticError(
                "a model cannot be fitted on values that are not finite"
            )
        mean, scale = get_scaler_params(moments)
        feature_std = scale / moments.unit[..., :-1]
        label_unit = moments.unit[..., -1]
        covariance = moments.scatter / moments.n[..., None, None]
        gram = (
            covariance[..., :-1, :-1]
            / feature_std[..., :, None]
            / feature_std[..., None, :]
        )
        cross_cov = covariance[..., :-1, -1] / feature_std

        if not self.is_penalised:
            coefficient = _solve_least_squares(gram, cross_cov)
        elif self.kind == "ridge":
            coefficient = _solve_regularized(
                gram, cross_cov, self.penalty / moments.n[..., None]
            )
        else:
            coefficient = _split_weight_among_duplicates(
                _solve_lasso(gram, cross_cov, self.penalty / label_unit[..., None]),
                gram,
            )

        label_mean = moments.mean[..., -1]
        intercept = label_mean if self.fit_intercept else np.zeros_like(label_mean)
        explained_var = np.vecdot(
            coefficient, 2 * cross_cov - np.matvec(gram, coefficient)
        )
        residual_var = (
            np.maximum(covariance[..., -1, -1] - explained_var, 0)
            * label_unit
            * label_unit
        )
        train_mse = residual_var + (label_mean - intercept) ** 2
        return LinearFit(
            moments.n,
            mean,
            scale,
            coefficient * label_unit[..., None],
            intercept,
            train_mse,
        )

    def fit_rows(self, values: np.ndarray) -> LinearFit:
        """Fit one model on all rows of ``values``, whose last column is the target.

        Without a penalty, fitting from moments loses precision on nearly collinear features. One step of iterative
        refinement on the residuals recovers it.
        """
        fit = self.fit(Moments.of(values, [slice(None)]))
        features = values[:, :-1]
        if self.is_penalised:
            return fit
        residuals = values[:, -1] - fit.predict(features[None])[0]
        correction = self.fit(
            Moments.of(np.column_stack([features, residuals]), [slice(None)])
        )
        return fit._replace(coefficient=fit.coefficient + correction.coefficient)


def _solve_regularized(
    gram: np.ndarray, rhs: np.ndarray, diagonal: np.ndarray
) -> np.ndarray:
    """Solve ``(gram + diag(diagonal)) @ x = rhs`` for ``x``."""
    return np.linalg.solve(
        gram + diagonal[..., None] * np.eye(gram.shape[-1]), rhs[..., None]
    )[..., 0]


def _solve_least_squares(gram: np.ndarray, cross_cov: np.ndarray) -> np.ndarray:
    coefficient = np.matvec(
        np.linalg.pinv(gram, rtol=RANK_TOLERANCE, hermitian=True), cross_cov
    )
    return np.where(np.diagonal(gram, axis1=-2, axis2=-1) > 0, coefficient, 0.0)


def _solve_lasso(
    gram: np.ndarray, cross_cov: np.ndarray, penalty: np.ndarray
) -> np.ndarray:
    """Solve the lasso with the active-set method of Osborne, Presnell and Turlach (2000).

    With fixed signs the problem is a linear system. Each iteration solves it, truncating the step where a coefficient
    reaches 0. Once the active set is optimal, the feature with the largest KKT violation enters it. Unlike coordinate
    descent, this reaches the exact minimum in a few iterations, even with highly correlated features.
    """
    coefficient = np.zeros_like(cross_cov)
    feature_idx = np.arange(cross_cov.shape[-1])
    for _ in range(100 * len(feature_idx)):
        neg_gradient = cross_cov - np.matvec(gram, coefficient)
        tolerance = _LASSO_TOLERANCE * (np.abs(cross_cov) + np.abs(coefficient)).max(
            axis=-1, keepdims=True
        )
        sign = np.sign(coefficient)
        is_solved = (np.abs((neg_gradient - penalty * sign) * sign) <= tolerance).all(
            axis=-1, keepdims=True
        )
        violation = np.where(sign == 0, np.abs(neg_gradient) - penalty, 0)
        entering = (
            is_solved
            & (violation > tolerance)
            & (feature_idx == violation.argmax(axis=-1, keepdims=True))
        )
        unconverged = ~is_solved | entering.any(axis=-1, keepdims=True)
        if not unconverged.any():
            return coefficient

        sign = np.where(entering, np.sign(neg_gradient), sign)
        active = (sign != 0) & unconverged
        active_gram = gram * (active[..., :, None] & active[..., None, :])
        step = _solve_regularized(
            active_gram,
            (neg_gradient - penalty * sign) * active,
            np.where(active, _DUPLICATE_FEATURE_TOLERANCE, 1.0),
        )
        zero_crossing = np.divide(
            -coefficient,
            step,
            out=np.full_like(step, np.inf),
            where=coefficient * step < 0,
        )
        step_size = np.minimum(zero_crossing.min(axis=-1, keepdims=True), 1)
        coefficient = np.where(
            zero_crossing <= step_size, 0.0, coefficient + step_size * step
        )
    raise ArithmeticError("the lasso did not converge")


def _split_weight_among_duplicates(
    coefficient: np.ndarray, gram: np.ndarray
) -> np.ndarray:
    """Split weight equally among perfectly correlated features. The objective value is unchanged."""
    duplicate_signs = np.where(
        np.abs(gram) >= 1 - _DUPLICATE_FEATURE_TOLERANCE, np.sign(gram), 0
    )
    return np.matvec(
        duplicate_signs,
        coefficient / np.maximum(np.abs(duplicate_signs).sum(axis=-1), 1),
    )
