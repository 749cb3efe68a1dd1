"""Attribute out-of-sample forecasts to individual features and feature categories."""

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alphaloom.functions.columns import quote_identifier
from alphaloom.functions.numeric import round_for_ranking
from alphaloom.models.design import DesignSpec
from alphaloom.models.folds import FoldSpec
from alphaloom.models.linear import LinearModel, Moments
from alphaloom.operators.per_series import Arrays, map_series


def compute_feature_contributions(
    df: DataFrame, design: DesignSpec, model: LinearModel, folds: FoldSpec
) -> DataFrame:
    """Return ``prediction``, ``intercept`` and per-feature ``contributions`` for every test row of every fold.

    A contribution is the fold's model coefficient times the feature value, standardized on the fold's training rows.
    Features that are constant in training contribute 0. Contributions plus intercept equal the ``walk_forward`` forecast.
    """

    def explain_series(dates: np.ndarray, values: np.ndarray) -> Arrays | None:
        train_spans = folds.train_rows(len(values))
        test_indices = folds.test_rows(len(values))
        if not train_spans:
            return None
        fits = model.fit(Moments.of(values, train_spans))
        features = values[test_indices, :-1]
        contributions = (features - fits.train_mean[:, None]) * (
            fits.coefficient / fits.train_scale
        )[:, None]
        return {
            design.series.time: dates[test_indices].ravel(),
            "prediction": fits.predict(features).ravel(),
            "intercept": fits.intercept.repeat(folds.horizon),
            "contributions": contributions.reshape(test_indices.size, -1),
        }

    schema = f"{quote_identifier(design.series.time)} date, prediction double, intercept double, contributions array<double>"
    return map_series(df, design.series, design.variables, explain_series, schema)


def sum_contributions_by_category(
    contributions_df: DataFrame,
    design: DesignSpec,
    categories: Mapping[str, Sequence[str]],
) -> DataFrame:
    """Sum the output of ``compute_feature_contributions`` into ``<category>_part`` columns, and add ``top_input``.

    Every feature must appear exactly once in ``categories``, so that the category sums plus the intercept equal the
    forecast. ``top_input`` is the feature with the largest absolute contribution, with ties broken by name.
    """
    if sorted(name for features in categories.values() for name in features) != sorted(
        design.features
    ):
        raise ValueError(
            f"the categories must hold each of these exactly once: {', '.join(design.features)}"
        )
    by_feature = {
        name: F.get("contributions", index)
        for index, name in enumerate(design.features)
    }
    category_sums = [
        sum(map(by_feature.get, features), F.lit(0.0)).alias(f"{name}_part")
        for name, features in categories.items()
    ]
    sort_keys = [
        F.struct(
            (-round_for_ranking(F.abs(by_feature[name]))).alias("size"),
            F.lit(name).alias("name"),
        )
        for name in by_feature
    ]
    top_input = F.array_min(F.array(*sort_keys))["name"].alias("top_input")
    return contributions_df.select(
        *design.series.columns, "prediction", "intercept", *category_sums, top_input
    )
