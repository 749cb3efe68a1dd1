"""Pooled logistic regression for the probability that the target is positive."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alphaloom.functions.columns import named
from alphaloom.models.design import DesignSpec
from alphaloom.models.linear import get_scaler_params
from alphaloom.models.pooled import PooledModel, compute_pooled_moments, sum_over_rows

_MAX_ITERATIONS = 100
# Newton's method converges quadratically, so the remaining error is about the square of this step size.
_STEP_TOLERANCE = 1e-6


def fit_direction_classifier(
    df: DataFrame, design: DesignSpec, penalty: float = 1.0
) -> PooledModel | None:
    """Minimise the total log loss plus half ``penalty`` times the squared L2 norm of the standardised coefficients.

    Returns ``None`` unless both classes are present. ``df`` is scanned once per iteration, so materialise it first.
    With few features Newton's method needs a handful of passes, whereas gradient methods need dozens.
    """
    if not penalty > 0:
        raise ValueError(f"the penalty must be above 0, not {penalty}")
    df = df.withColumn(design.target, (named(design.target) > 0).cast("double"))
    moments = compute_pooled_moments(df, design)
    if moments is None or not moments.scatter[0, -1, -1]:
        return None
    (mean,), (scale,) = get_scaler_params(moments)
    l2_penalty = np.array([*[penalty] * len(design.features), 0.0])

    def compute_loss_and_step(weights: np.ndarray) -> tuple[float, np.ndarray]:
        def compute_loss_and_derivatives(values: np.ndarray) -> np.ndarray:
            design_matrix = np.column_stack(
                [(values[:, :-1] - mean) / scale, np.ones(len(values))]
            )
            is_positive = values[:, -1] > 0
            logit = design_matrix @ weights
            probability = (1 + np.tanh(logit / 2)) / 2
            batch_hessian = (
                design_matrix.T * (probability * (1 - probability))
            ) @ design_matrix
            log_loss = np.logaddexp(0, np.where(is_positive, -logit, logit)).sum()
            return np.concatenate(
                [
                    [log_loss],
                    (probability - is_positive) @ design_matrix,
                    batch_hessian.ravel(),
                ]
            )

        loss, gradient, hessian = np.split(
            sum_over_rows(df, design.variables, compute_loss_and_derivatives),
            [1, 1 + len(weights)],
        )
        penalised_hessian = hessian.reshape(len(weights), -1) + np.diag(l2_penalty)
        return loss[0] + l2_penalty @ weights**2 / 2, -np.linalg.solve(
            penalised_hessian, gradient + l2_penalty * weights
        )

    weights = np.zeros(len(l2_penalty))
    loss, step = compute_loss_and_step(weights)
    for _ in range(_MAX_ITERATIONS):
        if np.abs(step).max() < _STEP_TOLERANCE:
            *coefficient, intercept = (weights + step).tolist()
            return PooledModel(
                list(design.features),
                mean.tolist(),
                scale.tolist(),
                coefficient,
                intercept,
            )
        next_loss, next_step = compute_loss_and_step(weights + step)
        if next_loss <= loss * (1 + 1e-12):
            weights, loss, step = weights + step, next_loss, next_step
        else:
            step = step / 2
    raise ArithmeticError("the logistic model did not converge")


def add_probability(
    df: DataFrame, model: PooledModel, output_col: str = "prob_up"
) -> DataFrame:
    """Add the predicted probability that the target is positive."""
    return model.add_linear_score(df, output_col).withColumn(
        output_col, 1 / (1 + F.exp(-named(output_col)))
    )
