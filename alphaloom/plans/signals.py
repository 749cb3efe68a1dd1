"""Batch inference: predict each asset's signal for the week after its latest panel row with its saved final model."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alphaloom.functions.columns import quote_identifiers
from alphaloom.models.scoring import score, trade_signal
from alphaloom.operators.cleaning import get_latest_versions, nullify_non_finite
from alphaloom.operators.panel import PANEL
from alphaloom.plans import features, preprocessing, training
from alphaloom.plans.run import Run
from alphaloom.sources.storage import materialize_temporarily

SIGNALS = "_signals"


def run_signals(run: Run, features_df: DataFrame | None = None) -> DataFrame:
    """Save and return one signal row per asset. Only the latest week is scored, with no fallback to earlier weeks.

    ``status`` is the first match among ``no_panel``, ``no_model``, ``missing_input`` and ``scored``.
    Features are computed from the stored panel unless ``features_df`` is given, in which case it must include
    each asset's latest row.
    """
    config = run.config
    keys = list(PANEL.keys)
    feature_cols = run.config.model.design.features
    if features_df is None:
        panel = run.read_input(
            config.preprocessing, config.features.input_stage, config.features.input
        )
        features_df = features.add_features(panel, config.features)
    input_df = features_df.select(*quote_identifiers([*PANEL.columns, *feature_cols]))
    status = (
        F.when(F.col(PANEL.time).isNull(), "no_panel")
        .when(F.col("has_model").isNull(), "no_model")
        .when(F.col("prediction").isNull(), "missing_input")
        .otherwise("scored")
    )
    with materialize_temporarily(
        nullify_non_finite(get_latest_versions(input_df, keys, PANEL.time))
    ) as latest_df:
        scored = score(
            latest_df,
            training.saved_output(run, training.FINAL_MODELS),
            keys,
            feature_cols,
        )
        signals = (
            preprocessing.panel_assets(run)
            .join(latest_df.select(*PANEL.columns), keys, "left")
            .join(
                scored.selectExpr(*keys, "prediction", "true AS has_model"),
                keys,
                "left",
            )
            .select(*PANEL.columns, status.alias("status"), "prediction")
            .withColumn("trade_signal", trade_signal(F.col("prediction")))
        )
        return run.save(
            signals, config.model.stage + SIGNALS, config.model.model_output
        )
