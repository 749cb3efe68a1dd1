"""Scoring against a model table. Uses only a join and a column expression, so it also supports streaming."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from alphaloom.functions.columns import quote_identifiers, require_columns


def score(
    df: DataFrame,
    models: DataFrame,
    join_keys: Sequence[str],
    features: Sequence[str] | None = None,
    output_col: str = "prediction",
) -> DataFrame:
    """Join each row to its model on ``join_keys`` and add the prediction. Rows without a model are dropped.

    Features are matched by name, and a missing feature column raises an error. The names are read from the model
    table unless ``features`` is passed, for example by a caller that has just fitted the models.
    """
    if features is None:
        features = get_model_features(models)
    require_columns(df, features, "model input")
    weights = F.expr(
        "zip_with(coefficient, train_scale, (coefficient, scale) -> coefficient / scale)"
    )
    parameters = models.select(*join_keys, weights, "train_mean", "intercept").toDF(
        *join_keys, "_weight", "_mean", "_intercept"
    )
    return df.join(parameters, list(join_keys)).select(
        *quote_identifiers(df.columns), linear_prediction(features).alias(output_col)
    )


def get_model_features(models: DataFrame) -> list[str]:
    """Return the feature names shared by all models in the table, or an empty list if the table is empty."""
    feature_lists = models.select("features").distinct().take(2)
    if len(feature_lists) > 1:
        raise ValueError("the models in one table must have the same inputs")
    return feature_lists[0].features if feature_lists else []


def linear_prediction(features: Sequence[str]) -> Column:
    """Return ``_intercept`` plus the dot product of ``_weight`` and the ``features`` centred by ``_mean``."""
    terms = [
        f"({name} - get(_mean, {i})) * get(_weight, {i})"
        for i, name in enumerate(quote_identifiers(features))
    ]
    return F.expr(" + ".join(["_intercept", *terms]))


def trade_signal(prediction: Column) -> Column:
    """Return "buy" if the predicted alpha is positive, otherwise "sell". A NULL prediction gives NULL."""
    return F.when(prediction > 0, "buy").when(prediction <= 0, "sell")
