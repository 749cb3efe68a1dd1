"""Market beta estimation that is robust to bad prices and outlier weeks."""

import numpy as np
from pyspark.sql import DataFrame

from alphaloom.functions.windows import Series
from alphaloom.models.design import DesignSpec
from alphaloom.operators.per_series import Arrays, map_series

# Weekly residuals above this threshold are penalised linearly instead of quadratically.
HUBER_DELTA = 0.05

_STEP_LENGTHS = 2.0 ** -np.arange(50)
_MAX_ITERATIONS = 500


def robust_beta(
    returns: DataFrame, series: Series, min_weeks: int = 52, delta: float = HUBER_DELTA
) -> DataFrame:
    """Return the OLS and Huber regression slopes of ``asset_ret`` on ``bench_ret`` for each series.

    Series with fewer than ``min_weeks`` complete rows, or a constant benchmark return, are omitted.
    """

    def fit_betas(_: np.ndarray, values: np.ndarray) -> Arrays | None:
        market, asset = values.T
        if len(market) < min_weeks or not np.ptp(market):
            return None
        centred = market - market.mean()
        return {
            "n_weeks": np.array([len(market)]),
            "beta_ols": np.array(
                [centred @ (asset - asset.mean()) / (centred @ centred)]
            ),
            "beta_robust": np.array([huber_slope(market, asset, delta)]),
        }

    design = DesignSpec(series, ("bench_ret",), "asset_ret")
    schema = "n_weeks bigint, beta_ols double, beta_robust double"
    return map_series(design.rows(returns), series, design.variables, fit_betas, schema)


def huber_slope(x: np.ndarray, y: np.ndarray, delta: float) -> float:
    """Fit a line with an intercept by minimising the Huber loss, and return its slope.

    The loss is convex and piecewise quadratic, so Newton's method converges as soon as the outliers are
    identified. Outliers keep a tiny Hessian weight so that the step is defined even if every point is an outlier.
    """
    x_std = x.std()
    design_matrix = np.column_stack([np.ones_like(x), (x - np.median(x)) / x_std])
    coefs = np.array([np.median(y), 0.0])
    for _ in range(_MAX_ITERATIONS):
        residual = y - design_matrix @ coefs
        hessian_weights = np.where(
            np.abs(residual) <= delta,
            1.0,
            1e-9 * delta / np.maximum(np.abs(residual), delta),
        )
        step = np.linalg.lstsq(
            (design_matrix.T * hessian_weights) @ design_matrix,
            residual.clip(-delta, delta) @ design_matrix,
        )[0]
        # Line search: take the longest step at which the loss is still decreasing or nearly flat.
        fitted_change = design_matrix @ step
        descent_rates = (residual - np.outer(_STEP_LENGTHS, fitted_change)).clip(
            -delta, delta
        ) @ fitted_change
        step *= _STEP_LENGTHS[np.argmax(descent_rates >= -1e-6 * descent_rates[-1])]
        coefs += step
        if np.abs(step).max() <= 1e-13 * (delta + np.abs(coefs).max()):
            return coefs[1] / x_std
    raise ArithmeticError("the Huber fit did not converge")
