"""Per-series penalty tuning and feature selection using walk-forward validation."""

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alphaloom.models.design import DesignSpec
from alphaloom.models.folds import FoldSpec
from alphaloom.models.linear import LinearModel, Moments
from alphaloom.models.walk_forward import Trial, compare_trials
from alphaloom.operators.per_series import Arrays, map_series

# Errors within this factor of the minimum are treated as ties.
_TIE_TOLERANCE_FACTOR = 1 + 1e-9


def search_penalty(
    df: DataFrame,
    design: DesignSpec,
    folds: FoldSpec,
    penalties: Sequence[float],
    model_type: str = "ridge",
) -> DataFrame:
    """Return the error per series and penalty. ``is_best`` flags the lowest; ties go to the largest penalty."""
    series_window = design.series.whole
    results = compare_trials(
        df,
        design,
        [Trial(LinearModel(model_type, penalty), folds) for penalty in set(penalties)],
    )
    candidate_penalty = F.when(
        F.col("rmse_oos")
        <= F.min("rmse_oos").over(series_window) * _TIE_TOLERANCE_FACTOR,
        F.col("penalty"),
    )
    is_best = F.col("penalty") == F.max(candidate_penalty).over(series_window)
    return results.select(
        *design.series.keys, "penalty", "rmse_oos", "r2_oos", is_best.alias("is_best")
    )


def ablate_groups(
    df: DataFrame,
    design: DesignSpec,
    model: LinearModel,
    folds: FoldSpec,
    feature_groups: Mapping[str, Sequence[str]],
) -> DataFrame:
    """Return the RMSE of each series with all features and with each feature group excluded in turn."""
    trials = [
        Trial(model, folds),
        *[
            Trial(model, folds, tuple(group), name)
            for name, group in feature_groups.items()
        ],
    ]
    is_baseline = F.col("trial") == 0
    baseline_rmse = F.max(F.when(is_baseline, F.col("rmse_oos"))).over(
        design.series.whole
    )
    results = (
        compare_trials(df, design, trials)
        .withColumn("rmse_full", baseline_rmse)
        .filter(~is_baseline)
    )
    return results.selectExpr(
        *design.series.keys,
        "label AS dropped_group",
        "rmse_full",
        "rmse_oos AS rmse_without"
    )


def select_features_forward(
    df: DataFrame, design: DesignSpec, model: LinearModel, folds: FoldSpec, count: int
) -> DataFrame:
    """Select ``count`` features per series by greedy forward selection on walk-forward RMSE.

    Ties go to the feature listed first in the design. Every subset is fitted from the same per-fold moments, so
    the whole search needs only one scan and one shuffle.
    """
    feature_names = np.array(design.features, dtype=object)

    def select_features(_: np.ndarray, values: np.ndarray) -> Arrays | None:
        train_slices = folds.train_rows(len(values))
        test_values = values[folds.test_rows(len(values))]
        if not train_slices:
            return None
        moments = Moments.of(values, train_slices)
        selected, errors = [], []
        for _ in range(min(count, len(feature_names))):
            subsets = np.array(
                [
                    [*selected, feature]
                    for feature in range(len(feature_names))
                    if feature not in selected
                ]
            )
            predictions = model.fit(moments.using(subsets)).predict(
                test_values[:, :, subsets].swapaxes(1, 2)
            )
            residuals = np.concatenate(
                predictions - test_values[:, None, :, -1], axis=1
            )
            rmse = np.hypot.reduce(residuals, axis=1, initial=0) / np.sqrt(
                residuals.shape[1]
            )
            best_index = np.argmax(rmse <= rmse.min() * _TIE_TOLERANCE_FACTOR)
            selected.append(subsets[best_index, -1])
            errors.append(rmse[best_index])
        return {
            "round_no": np.arange(len(selected)) + 1,
            "feature": feature_names[selected],
            "rmse_oos": np.array(errors),
        }

    return map_series(
        df,
        design.series,
        design.variables,
        select_features,
        "round_no int, feature string, rmse_oos double",
    )
