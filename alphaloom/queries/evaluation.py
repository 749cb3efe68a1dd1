"""Jobs for walk-forward validation on the vendor's signals and for backtesting the resulting forecasts."""

from datetime import date
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alphaloom.models import backtest, point_in_time, pooled, selection
from alphaloom.models.folds import FoldSpec, evaluation_span
from alphaloom.models.linear import LinearModel
from alphaloom.models.metrics import forecast_metrics
from alphaloom.models.neighbours import NearestNeighbours
from alphaloom.models.walk_forward import (
    Estimator,
    Trial,
    compare_trials,
    walk_forward,
    walk_forward_estimator,
)
from alphaloom.plans.fold_store import FoldModelStore
from alphaloom.queries.signal_setup import (
    DESIGN,
    FOLDS,
    RIDGE,
    SIGNAL_GROUPS,
    load_training_rows,
)
from alphaloom.session import run_concurrently
from alphaloom.sources.snapshots import SnapshotStore
from alphaloom.sources.storage import materialize, new_scratch_location
from alphaloom.sources.tables import SIGNAL_ROWS


def walk_forward_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each symbol's test weeks with a ridge model fitted on the 228 weeks before each fold."""
    return walk_forward(load_training_rows(spark, data_dir), DESIGN, RIDGE, FOLDS)


def point_in_time_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate live use: retrain every four weeks on point-in-time data and forecast with the saved model versions."""
    raw_signals = SIGNAL_ROWS.load(spark, data_dir)
    schedule = point_in_time.RetrainingSchedule()
    snapshots = SnapshotStore(new_scratch_location(spark, "model-versions"))
    snapshots.save(
        point_in_time.fit_model_versions(
            raw_signals, SIGNAL_ROWS, DESIGN, LinearModel(), schedule
        ),
        "models",
    )
    return point_in_time.replay_live_forecasts(
        raw_signals, SIGNAL_ROWS, DESIGN, snapshots.read("models"), schedule
    )


def walk_forward_expanding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the default ridge model per symbol on expanding folds against the zero-forecast baseline."""
    training_df = materialize(load_training_rows(spark, data_dir))
    folds = FoldSpec(expanding=True)
    metrics = forecast_metrics(
        walk_forward(training_df, DESIGN, LinearModel(), folds), DESIGN.series.keys
    )
    return metrics.join(
        evaluation_span(training_df, DESIGN.series, folds), "symbol"
    ).select(
        "symbol",
        "n_rows",
        "n_oos",
        "rmse_oos",
        "r2_oos",
        "zero_rmse",
        "zero_r2",
        "oos_cutoff_date",
    )


def walk_forward_lasso(
    spark: SparkSession, data_dir: str, penalty: float = 0.001
) -> DataFrame:
    """Evaluate a lasso model per symbol on rolling folds against the zero-forecast baseline."""
    forecasts = walk_forward(
        load_training_rows(spark, data_dir),
        DESIGN,
        LinearModel("lasso", penalty),
        FOLDS,
    )
    return forecast_metrics(forecasts, DESIGN.series.keys).select(
        "symbol", "n_oos", "rmse_oos", "zero_rmse"
    )


def walk_forward_custom(
    spark: SparkSession, data_dir: str, estimator: Estimator | None = None
) -> DataFrame:
    """Forecast every test week with ``estimator``, by default k-nearest neighbours regression with k = 10."""
    estimator = NearestNeighbours(10) if estimator is None else estimator
    return walk_forward_estimator(
        load_training_rows(spark, data_dir), DESIGN, estimator, FOLDS
    )


def pooled_walk_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate a ridge model pooled across all symbols, including those with short histories."""
    folds = pooled.fit_pooled_folds(
        load_training_rows(spark, data_dir), DESIGN, RIDGE, FOLDS
    )
    return folds.selectExpr(
        "fold",
        "test_days[0] AS test_start",
        "n_rows AS n_train",
        "n_oos",
        "rmse_oos",
        "r2_oos",
        "zero_rmse",
    )


def pooled_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pooled ridge model's out-of-sample forecast for every symbol and test week."""
    training_df = materialize(load_training_rows(spark, data_dir))
    scored = pooled.add_pooled_forecasts(
        training_df, DESIGN, pooled.fit_pooled_folds(training_df, DESIGN, RIDGE, FOLDS)
    )
    return scored.select(
        *DESIGN.series.columns, F.col(DESIGN.target).alias("truth"), "prediction"
    )


def resume_walk_forward(
    spark: SparkSession, data_dir: str, since: date = date(2025, 7, 1)
) -> DataFrame:
    """Fit fold models on data received before ``since``, update them incrementally and flag the refitted folds."""
    raw_signals = SIGNAL_ROWS.load(spark, data_dir)
    store = FoldModelStore(
        new_scratch_location(spark, "fold-models"), DESIGN, RIDGE, FOLDS
    )

    def materialize_training_rows(signals_df: DataFrame) -> DataFrame:
        return materialize(DESIGN.rows(SIGNAL_ROWS.latest(signals_df), "row_id"))

    _, current_df = run_concurrently(
        spark,
        lambda: store.update(
            materialize_training_rows(SIGNAL_ROWS.arrived_before(raw_signals, since)),
            "earlier",
        ),
        lambda: materialize_training_rows(raw_signals),
    )
    store.update(current_df, "current")
    metrics = forecast_metrics(store.forecasts(current_df), ["symbol", "fold"]).join(
        store.read(), ["symbol", "fold"]
    )
    return metrics.select(
        "symbol",
        "fold",
        "train_end",
        F.col("rmse_oos").alias("test_rmse"),
        (F.col("fitted_by") == "current").alias("refitted"),
    )


def ridge_penalty_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid-search each symbol's ridge penalty by walk-forward error."""
    return selection.search_penalty(
        load_training_rows(spark, data_dir), DESIGN, FOLDS, (0.1, 1, 20, 100, 1000)
    )


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare model types, training windows, rolling vs. expanding folds and intercepts on the same test weeks."""
    trials = [
        Trial(
            LinearModel(kind, RIDGE.penalty, intercept),
            FoldSpec(window, FOLDS.horizon, expanding, FOLDS.start),
        )
        for kind, window, expanding, intercept in product(
            ("linear", "ridge"), (156, 228), (False, True), (False, True)
        )
    ]
    return compare_trials(load_training_rows(spark, data_dir), DESIGN, trials).select(
        "symbol",
        "model_type",
        "train_window",
        "expanding",
        "fit_intercept",
        "n_oos",
        "rmse_oos",
    )


def feature_group_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each feature group's contribution by evaluating the model without it."""
    return selection.ablate_groups(
        load_training_rows(spark, data_dir), DESIGN, RIDGE, FOLDS, SIGNAL_GROUPS
    )


def forward_feature_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select five features per symbol by greedy forward selection."""
    return selection.select_features_forward(
        load_training_rows(spark, data_dir), DESIGN, RIDGE, FOLDS, count=5
    )


def signal_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each symbol's out-of-sample buy and sell signals by hit rate, gain, drawdown and turnover."""
    return backtest.evaluate_signal_performance(
        walk_forward_predict(spark, data_dir), DESIGN.series
    )


def signal_quintile_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank symbols into forecast quintiles each week and return each quintile's realised alpha."""
    return backtest.quantile_returns(
        walk_forward_predict(spark, data_dir), DESIGN.series
    )


def weekly_rank_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weekly cross-sectional rank correlation between forecasts and realised alpha."""
    return backtest.rank_correlation(
        walk_forward_predict(spark, data_dir), DESIGN.series
    )


def bootstrap_skill_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap a confidence interval for each model's error reduction over the zero-forecast baseline."""
    return backtest.skill_interval(walk_forward_predict(spark, data_dir), DESIGN.series)
