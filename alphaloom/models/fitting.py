"""Model tables: one row per fitted linear model, with all the parameters needed for scoring.

Each row has its keys, a ``features`` array, the matching ``train_mean``, ``train_scale`` and ``coefficient``
arrays, and ``intercept``, ``n_rows`` and ``train_mse``. The input is shuffled once by series and all folds of a
series are fitted together, so rows are not duplicated per fold.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alphaloom.functions.columns import named, quote_identifier
from alphaloom.functions.numeric import round_for_ranking
from alphaloom.functions.windows import Series
from alphaloom.models.design import DesignSpec
from alphaloom.models.folds import FoldSpec
from alphaloom.models.linear import LinearFit, LinearModel, Moments, get_scaler_params
from alphaloom.operators.per_series import Arrays, map_series

FIT_SCHEMA = (
    "n_rows bigint, train_mean array<double>, train_scale array<double>, coefficient array<double>, "
    "intercept double, train_mse double"
)
_PER_FEATURE_COLUMNS = ("features", "train_mean", "train_scale", "coefficient")

# Coefficients must exceed this to count as positive, which excludes floating-point noise around 0.
_POSITIVE_THRESHOLD = 1e-12


def fit_final(
    df: DataFrame, design: DesignSpec, *models: LinearModel, min_rows: int = 1
) -> DataFrame:
    """Fit ``models`` on all rows of each series with at least ``min_rows``; ``model_no`` is the 0-based model index."""

    def fit_series(_: np.ndarray, values: np.ndarray) -> Arrays | None:
        if len(values) < min_rows:
            return None
        fits = LinearFit(
            *map(np.concatenate, zip(*[model.fit_rows(values) for model in models]))
        )
        return {"model_no": np.arange(len(models)), **fits._asdict()}

    models_df = map_series(
        df, design.series, design.variables, fit_series, f"model_no int, {FIT_SCHEMA}"
    )
    return models_df.withColumn("features", F.lit(list(design.features)))


def fit_folds(
    df: DataFrame,
    design: DesignSpec,
    model: LinearModel,
    folds: FoldSpec,
    only: DataFrame | None = None,
) -> DataFrame:
    """Fit a scaler and model on each fold's training rows. Pass ``fold_ranges`` rows as ``only`` to filter folds."""
    series = design.series
    if only is None:
        df = df.withColumn("_wanted", F.lit(1))
    else:
        train_ends_df = only.groupBy(*series.keys).agg(
            F.collect_list("train_end").alias("_ends")
        )
        is_train_end = F.array_contains("_ends", named(series.time))
        df = df.join(train_ends_df, list(series.keys)).withColumn(
            "_wanted", is_train_end.cast("int")
        )

    def fit_series(_: np.ndarray, values: np.ndarray) -> Arrays | None:
        selected = {
            fold: span
            for fold, span in enumerate(folds.train_rows(len(values)))
            if values[span.stop - 1, -1]
        }
        if not selected:
            return None
        fits = model.fit(Moments.of(values[:, :-1], list(selected.values())))
        return {"fold": np.array(list(selected)), **fits._asdict()}

    models_df = map_series(
        df,
        series,
        [*design.variables, "_wanted"],
        fit_series,
        f"fold int, {FIT_SCHEMA}",
    )
    return models_df.withColumn("features", F.lit(list(design.features)))


def scaler_drift(df: DataFrame, design: DesignSpec, folds: FoldSpec) -> DataFrame:
    """Return scaler parameters per fold and feature, with ``max_abs_z``: the test rows' largest absolute z-score."""

    def compute_drift(_: np.ndarray, values: np.ndarray) -> Arrays | None:
        train_slices = folds.train_rows(len(values))
        if not train_slices:
            return None
        mean, scale = get_scaler_params(Moments.of(values, train_slices))
        test_features = values[folds.test_rows(len(values)), :-1]
        max_abs_z = np.abs(test_features - mean[:, None]).max(axis=1) / scale
        return {
            "fold": np.arange(len(train_slices)),
            "train_mean": mean,
            "train_scale": scale,
            "max_abs_z": max_abs_z,
        }

    schema = "fold int, train_mean array<double>, train_scale array<double>, max_abs_z array<double>"
    scalers_df = map_series(df, design.series, design.variables, compute_drift, schema)
    per_feature = F.arrays_zip(
        F.lit(list(design.features)).alias("feature"),
        "train_mean",
        "train_scale",
        "max_abs_z",
    )
    return scalers_df.select(*design.series.keys, "fold", F.inline(per_feature))


def standardize_test_rows(
    df: DataFrame, design: DesignSpec, folds: FoldSpec
) -> DataFrame:
    """Return each test row with its ``fold``, its target, and its features standardised by that fold's scaler.

    The scaler is fitted on the fold's training rows only, so the output can feed another model or a drift
    monitor without look-ahead bias. A feature that was constant in training is centred but not scaled.
    """

    def standardize(dates: np.ndarray, values: np.ndarray) -> Arrays | None:
        train_slices = folds.train_rows(len(values))
        test_idx = folds.test_rows(len(values))
        if not train_slices:
            return None
        (mean, scale), test_values = (
            get_scaler_params(Moments.of(values, train_slices)),
            values[test_idx],
        )
        test_values[..., :-1] = (test_values[..., :-1] - mean[:, None]) / scale[:, None]
        fold_ids = np.arange(len(train_slices)).repeat(folds.horizon)
        return {
            design.series.time: dates[test_idx].ravel(),
            "fold": fold_ids,
            "_cells": test_values.reshape(test_idx.size, -1),
        }

    schema = (
        f"{quote_identifier(design.series.time)} date, fold int, _cells array<double>"
    )
    standardized_df = map_series(
        df, design.series, design.variables, standardize, schema
    )
    variable_cols = [
        F.get("_cells", i).alias(name) for i, name in enumerate(design.variables)
    ]
    return standardized_df.select(*design.series.columns, "fold", *variable_cols)


def explode_coefficients(models_df: DataFrame) -> DataFrame:
    """Return one row per model and ``feature``, with that feature's mean, scale and coefficient."""
    other_cols = [
        name for name in models_df.columns if name not in _PER_FEATURE_COLUMNS
    ]
    return models_df.select(
        *other_cols, F.inline(F.arrays_zip(*_PER_FEATURE_COLUMNS))
    ).withColumnRenamed("features", "feature")


def rank_coefficients(models_df: DataFrame, series: Series) -> DataFrame:
    """Rank coefficients by absolute value, with ``place`` 1 for the largest. Expects one model per series."""
    rank_window = series.whole.orderBy(
        round_for_ranking(F.abs("coefficient")).desc(), "feature"
    )
    return explode_coefficients(models_df).select(
        *series.keys,
        "feature",
        *_PER_FEATURE_COLUMNS[1:],
        "intercept",
        F.row_number().over(rank_window).alias("place"),
    )


def coefficient_stability(fold_models_df: DataFrame, series: Series) -> DataFrame:
    """Return summary statistics of each feature's coefficient across a series' folds."""
    return (
        explode_coefficients(fold_models_df)
        .groupBy(*series.keys, "feature")
        .agg(
            F.count("*").alias("n_folds"),
            F.avg("coefficient").alias("mean_coef"),
            F.min("coefficient").alias("min_coef"),
            F.max("coefficient").alias("max_coef"),
            F.stddev_pop("coefficient").alias("std_coef"),
            F.count_if(F.col("coefficient") > _POSITIVE_THRESHOLD).alias("n_positive"),
        )
    )
