"""Out-of-sample forecasts: every fold's test rows are predicted by a model fitted on earlier rows only.

The training and test rows of a series are co-located in one task, so predictions are made locally and the
per-fold models are never shuffled. All trials share a single shuffle of the input.
"""

import copy
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cache, partial
from typing import Any, Protocol

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alphaloom.functions.columns import quote_identifier
from alphaloom.models.design import DesignSpec
from alphaloom.models.folds import FoldSpec
from alphaloom.models.linear import LinearFit, LinearModel, Moments, get_scaler_params
from alphaloom.models.metrics import forecast_metrics
from alphaloom.operators.per_series import Arrays, map_series


@dataclass(frozen=True)
class Trial:
    """A forecast configuration: a model, its folds and the features to exclude (``without``)."""

    model: LinearModel
    folds: FoldSpec
    without: tuple[str, ...] = ()
    label: str = ""


class Estimator(Protocol):
    """An object with ``fit`` and ``predict`` methods, such as a scikit-learn regressor."""

    def fit(self, inputs: np.ndarray, labels: np.ndarray, /) -> Any:
        """Fit the estimator on rows sorted by time."""

    def predict(self, inputs: np.ndarray, /) -> np.ndarray:
        """Return one prediction per row."""


def walk_forward(
    df: DataFrame, design: DesignSpec, model: LinearModel, folds: FoldSpec
) -> DataFrame:
    """Return ``fold``, ``truth`` and ``prediction`` for every test row, refitting the scaler and model per fold."""
    return run_trials(df, design, [Trial(model, folds)]).drop("trial")


def run_trials(df: DataFrame, design: DesignSpec, trials: Sequence[Trial]) -> DataFrame:
    """Return the forecasts of all ``trials``, indexed from 0 in ``trial``. Shared moments and fits are cached."""
    unknown_features = {name for trial in trials for name in trial.without} - set(
        design.features
    )
    if unknown_features:
        raise ValueError(
            f"cannot leave out what is not a feature: {', '.join(sorted(unknown_features))}"
        )

    def forecast(dates: np.ndarray, values: np.ndarray) -> Arrays | None:
        get_moments = cache(partial(Moments.of, values))

        @cache
        def fit(
            train_slices: tuple[slice, ...],
            model: LinearModel,
            feature_indices: tuple[int, ...],
        ) -> LinearFit:
            return model.fit(
                get_moments(train_slices).using(np.array(feature_indices, dtype=int))
            )

        results = []
        for trial_index, trial in enumerate(trials):
            train_slices, test_indices = tuple(
                trial.folds.train_rows(len(values))
            ), trial.folds.test_rows(len(values))
            if not train_slices:
                continue
            feature_indices = tuple(
                i for i, name in enumerate(design.features) if name not in trial.without
            )
            fits = fit(
                train_slices, replace(trial.model, fit_intercept=True), feature_indices
            )
            fits = fits._replace(intercept=fits.intercept * trial.model.fit_intercept)
            result = _build_forecast_columns(
                design,
                dates,
                values,
                test_indices,
                fits.predict(values[:, feature_indices][test_indices]),
            )
            results.append(result | {"trial": np.full(test_indices.size, trial_index)})
        return (
            {
                name: np.concatenate([result[name] for result in results])
                for name in results[0]
            }
            if results
            else None
        )

    return map_series(
        df,
        design.series,
        design.variables,
        forecast,
        f"{_forecast_schema(design)}, trial int",
    )


def compare_trials(
    df: DataFrame, design: DesignSpec, trials: Sequence[Trial]
) -> DataFrame:
    """Return the ``forecast_metrics`` for each series and trial, along with the trial's settings."""
    settings = {
        "label": [trial.label for trial in trials],
        "model_type": [trial.model.kind for trial in trials],
        "penalty": [float(trial.model.penalty) for trial in trials],
        "fit_intercept": [trial.model.fit_intercept for trial in trials],
        "train_window": [trial.folds.train_window for trial in trials],
        "expanding": [trial.folds.expanding for trial in trials],
    }
    metrics = forecast_metrics(
        run_trials(df, design, trials), [*design.series.keys, "trial"]
    )
    return metrics.withColumns(
        {name: F.lit(values)[F.col("trial")] for name, values in settings.items()}
    )


def walk_forward_estimator(
    df: DataFrame, design: DesignSpec, estimator: Estimator, folds: FoldSpec
) -> DataFrame:
    """Like ``walk_forward``, for any estimator. Each fold fits a fresh copy on its standardised training rows."""

    def forecast(dates: np.ndarray, values: np.ndarray) -> Arrays | None:
        train_slices = folds.train_rows(len(values))
        test_indices = folds.test_rows(len(values))
        if not train_slices:
            return None
        inputs, labels = values[:, :-1], values[:, -1]
        predictions = []
        for train, test, mean, scale in zip(
            train_slices,
            test_indices,
            *get_scaler_params(Moments.of(values, train_slices)),
        ):
            fold_estimator = copy.deepcopy(estimator)
            fold_estimator.fit((inputs[train] - mean) / scale, labels[train].copy())
            predictions.append(fold_estimator.predict((inputs[test] - mean) / scale))
        return _build_forecast_columns(
            design, dates, values, test_indices, np.array(predictions, dtype=float)
        )

    return map_series(
        df, design.series, design.variables, forecast, _forecast_schema(design)
    )


def _forecast_schema(design: DesignSpec) -> str:
    return f"{quote_identifier(design.series.time)} date, fold int, truth double, prediction double"


def _build_forecast_columns(
    design: DesignSpec,
    dates: np.ndarray,
    values: np.ndarray,
    test_indices: np.ndarray,
    predictions: np.ndarray,
) -> dict[str, np.ndarray]:
    if np.isnan(predictions).any():
        raise ArithmeticError("the model gave no prediction for a tested row")
    return {
        design.series.time: dates[test_indices].ravel(),
        "fold": np.arange(len(test_indices)).repeat(test_indices.shape[1]),
        "truth": values[test_indices, -1].ravel(),
        "prediction": predictions.ravel(),
    }
