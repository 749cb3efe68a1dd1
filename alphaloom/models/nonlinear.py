"""A pooled model of nonlinear effects and interactions: ridge regression on a fixed basis expansion.

Unlike boosted trees or a neural network, it needs a single pass over the data after scaling and uses no
randomness, so the fitted model does not depend on how the data is partitioned.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alphaloom.functions.columns import require_columns
from alphaloom.models.design import DesignSpec
from alphaloom.models.linear import LinearModel, Moments, get_scaler_params
from alphaloom.models.pooled import PooledModel, sum_over_rows
from alphaloom.operators.per_series import as_vector, to_matrix

# Acts as a zero-coefficient prior weighted like this many rows: strong on small tables, negligible on large ones.
DEFAULT_PENALTY = 1000.0


def fit_nonlinear(
    df: DataFrame,
    design: DesignSpec,
    moments: Moments,
    penalty: float = DEFAULT_PENALTY,
) -> PooledModel:
    """Fit one coefficient per expanded term. ``moments`` is the result of ``compute_pooled_moments`` on ``df``."""
    (mean,), (scale,) = get_scaler_params(moments)
    scale = _reduce_precision(scale)
    mean = np.round(mean / scale, 6) * scale

    def compute_cross_products(values: np.ndarray) -> np.ndarray:
        matrix = np.column_stack(
            [
                np.ones(len(values)),
                _expand_features((values[:, :-1] - mean) / scale),
                values[:, -1],
            ]
        )
        return (matrix.T @ matrix).ravel()

    totals = sum_over_rows(df, design.variables, compute_cross_products)
    totals = totals.reshape(round(len(totals) ** 0.5), -1)
    n, sums = totals[0, 0], totals[0, 1:]
    # Terms are bounded, so uncentred sums are accurate. The variance floor avoids amplifying noise in a constant term.
    scatter = totals[1:, 1:] - np.outer(sums, sums) / n + 1e-9 * n * np.eye(len(sums))
    fit = LinearModel("ridge", penalty).fit(
        Moments(np.array(n), sums / n, scatter, np.ones(len(sums)))
    )

    weights = fit.coefficient / fit.train_scale
    parameters = (
        mean,
        scale,
        _reduce_precision(weights),
        _reduce_precision(fit.intercept - weights @ fit.train_mean),
    )
    return PooledModel(
        list(design.features), *[values.tolist() for values in parameters]
    )


def add_nonlinear_prediction(
    df: DataFrame, model: PooledModel, output_col: str = "prediction"
) -> DataFrame:
    """Add the prediction of a model from ``fit_nonlinear``. Feature columns are matched by name."""
    require_columns(df, model.features, "model input")

    def predict(features: pa.Array) -> pa.Array:
        terms = _expand_features(
            (to_matrix(features) - model.train_mean) / model.train_scale
        )
        return pa.array(
            model.intercept + (terms * model.coefficient).sum(axis=1), from_pandas=True
        )

    return df.withColumn(
        output_col, F.arrow_udf(predict, "double")(as_vector(model.features))
    )


def _reduce_precision(values: np.ndarray) -> np.ndarray:
    """Round to about six significant digits, dropping those that depend on the summation order across tasks."""
    mantissa, exponent = np.frexp(values)
    return np.ldexp(mantissa.round(6), exponent)


def _expand_features(standardised: np.ndarray) -> np.ndarray:
    """Return soft-clipped, smooth-step, absolute-value and pairwise-product terms, all at most 4 in magnitude."""
    soft_clipped = 2 * np.tanh(standardised / 2)
    i, j = np.triu_indices(soft_clipped.shape[1])
    return np.hstack(
        [
            soft_clipped,
            np.tanh(2 * standardised),
            np.abs(soft_clipped),
            soft_clipped[:, i] * soft_clipped[:, j],
        ]
    )
