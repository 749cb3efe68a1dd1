"""Streaming jobs that score the signal feed with saved models."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alphaloom.models.metrics import forecast_metrics
from alphaloom.models.scoring import get_model_features, score, trade_signal
from alphaloom.operators.cleaning import drop_incomplete, nullify_non_finite
from alphaloom.sources.storage import Location
from alphaloom.sources.tables import SIGNAL_ROWS
from alphaloom.streaming.job import AppendOnlyJob, UpsertJob, deduplicate_deliveries

_NUM_SALT_BUCKETS = 32


class SignalScoring(AppendOnlyJob):
    """Emits one buy or sell signal per record received on or after ``since`` that has all features and a model."""

    inputs = (SIGNAL_ROWS,)
    schema = "row_id bigint, symbol string, week_end date, prediction double, trade_signal string"

    def __init__(self, folder: Location, models: DataFrame, since: date) -> None:
        super().__init__(folder)
        self._models = models
        self._features = get_model_features(models)
        self._since = since

    def transform(self, signals: DataFrame) -> DataFrame:
        recent_df = SIGNAL_ROWS.arrived_since(signals, self._since)
        complete_df = drop_incomplete(recent_df, self._features).select(
            "row_id", "symbol", "week_end", *self._features
        )
        scored_df = _score_salted(
            deduplicate_deliveries(complete_df, "row_id"), self._models, self._features
        )
        signal = trade_signal(F.col("prediction")).alias("trade_signal")
        return scored_df.select("row_id", "symbol", "week_end", "prediction", signal)


class ModelErrors(UpsertJob):
    """Maintains the weekly RMSE of the models and the zero-forecast baseline across all symbols, from ``since`` on."""

    inputs = (SIGNAL_ROWS,)
    scope, entry, delivery_id = ("week_end",), ("symbol",), "row_id"
    schema = "week_end date, n_symbols bigint, rmse double, zero_rmse double"

    def __init__(
        self,
        folder: Location,
        models: DataFrame,
        since: date,
        months_per_partition: int = 3,
    ) -> None:
        super().__init__(folder, months_per_partition)
        self._models = models
        self._features = get_model_features(models)
        self._since = since

    def entries(self, signals: DataFrame) -> DataFrame:
        # Log incomplete rows too: an incomplete correction retracts the row it supersedes.
        recent_df = nullify_non_finite(signals.filter(F.col("week_end") >= self._since))
        scored_df = _score_salted(recent_df, self._models, self._features)
        return scored_df.select(
            "row_id",
            "symbol",
            "week_end",
            F.col("fwd_alpha").alias("truth"),
            "prediction",
        )

    def compute(self, latest_df: DataFrame) -> DataFrame:
        metrics = forecast_metrics(latest_df, self.scope)
        return metrics.selectExpr(
            "week_end", "n_oos AS n_symbols", "rmse_oos AS rmse", "zero_rmse"
        )


def _score_salted(df: DataFrame, models: DataFrame, features: list[str]) -> DataFrame:
    """Score rows using a salted join key, since Spark does not optimize skewed joins in streaming queries."""
    replicated_models = models.withColumn(
        "_copy", F.explode(F.lit(list(range(_NUM_SALT_BUCKETS))))
    )
    salted_df = df.withColumn(
        "_copy", F.pmod(F.hash("row_id"), F.lit(_NUM_SALT_BUCKETS))
    )
    return score(salted_df, replicated_models, ["symbol", "_copy"], features).drop(
        "_copy"
    )
