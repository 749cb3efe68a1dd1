"""Queries that run each research pipeline stage, along with its upstream dependencies, using default settings."""

from dataclasses import replace
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alphaloom.models import attribution, portfolio
from alphaloom.models.walk_forward import walk_forward
from alphaloom.operators import diagnostics, panel
from alphaloom.plans import (
    collect,
    dashboard,
    features,
    preprocessing,
    signals,
    training,
)
from alphaloom.plans.config import Settings, load_config
from alphaloom.plans.run import Run
from alphaloom.plans.stages import STAGES, latest_run, run_stages
from alphaloom.sources.raw_series import (
    RAW_MACRO,
    RAW_MICROSTRUCTURE,
    RAW_PRICES,
    RAW_SEARCH,
    RawSource,
)
from alphaloom.sources.storage import new_scratch_location

# Experiment that uses only lagged alpha features, with a shorter training window and weaker regularization.
TRIAL_SETTINGS = {
    "features": {
        "stage": "features_trial",
        "specs": [
            {
                "type": "lagged_alpha",
                "column": "alpha",
                "lags": [1, 2, 4, 8],
                "mas": [4, 12],
            }
        ],
    },
    "model": {
        "stage": "model_trial",
        "input_stage": "features_trial",
        "inputs": [
            "alpha_lag1",
            "alpha_lag2",
            "alpha_lag4",
            "alpha_lag8",
            "alpha_ma4",
            "alpha_ma12",
        ],
        "train_window": 156,
        "penalty": 1.0,
    },
    "dashboard": {"stage": "dashboard_trial", "predictions_stage": "model_trial"},
}

# Input features of the default model, grouped by category.
INPUT_CATEGORIES = {
    "lagged_alpha": [
        "alpha_lag1",
        "alpha_lag2",
        "alpha_lag4",
        "alpha_lag8",
        "alpha_ma4",
        "alpha_ma12",
    ],
    "market_macro": [
        "bench_px",
        "bench_px_mom_4",
        "policy_rate_latest_pct_change",
        "yield_2y_diff_1",
        "cpi_latest_pct_change",
    ],
    "momentum": ["asset_px_mom_4", "sector_px_mom_4", "peer_px_mom_4"],
    "liquidity": [
        "vol_norm_mom_4",
        "price_impact_rm_4",
        "volatility_diff_1",
        "hl_range_diff_1",
    ],
    "sentiment": ["interest_diff_1", "interest_z_16"],
}


def collect_weekly_prices(
    spark: SparkSession,
    data_dir: str,
    symbols: list[str] | None = None,
    start: date = date(2018, 1, 1),
    end: date | None = None,
) -> DataFrame:
    """Write the current weekly adjusted closes as one CSV series per symbol and read them back."""
    filters = {
        "symbols": symbols,
        "start": start.isoformat(),
        "end": end and end.isoformat(),
    }
    return _collect_and_read(
        _create_run(spark, data_dir, {"collect": filters}), RAW_PRICES
    )


def collect_macro_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each listed macro series to Monday-ending weeks, write it to CSV with its name and read it back."""
    return _collect_and_read(_create_run(spark, data_dir), RAW_MACRO)


def collect_search_interest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each symbol's latest monthly search export as a weekly CSV series and read it back."""
    return _collect_and_read(_create_run(spark, data_dir), RAW_SEARCH)


def collect_microstructure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write Friday-ending weekly bars and their liquidity metrics to CSV and read them back."""
    return _collect_and_read(_create_run(spark, data_dir), RAW_MICROSTRUCTURE)


def collect_all_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all collectors into one raw directory and list the resulting series."""
    run = _create_run(spark, data_dir)
    return collect.list_raw_series(run, collect.run_collect(run))


def preprocess_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect the raw series and align them into a weekly panel of complete rows per asset."""
    run = _create_run(spark, data_dir)
    collect.run_collect(run)
    return preprocessing.run_preprocessing(run)


def panel_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each panel column's date range per asset and the number of weeks in which it is the only missing value."""
    run = _create_run(spark, data_dir)
    series = preprocessing.series_from_tables(run)
    return panel.compute_panel_coverage(
        preprocessing.panel_assets(run), series, run.config.preprocessing.sources
    )


def feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add beta, alpha, the label and the configured features to the panel, keeping complete rows."""
    run = _create_run(spark, data_dir)
    preprocessing.save_panel(run, preprocessing.panel_from_tables(run))
    return features.run_features(run)


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls per asset and feature, before incomplete rows are dropped."""
    return diagnostics.null_counts(
        _build_all_feature_rows(_create_run(spark, data_dir)), panel.PANEL
    )


def null_row_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the rows that the feature stage drops after the warm-up period, with their null columns."""
    return diagnostics.null_rows(
        _build_all_feature_rows(_create_run(spark, data_dir)), panel.PANEL
    )


def train_evaluate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the model stage and return each asset's model and zero-baseline metrics from the saved report."""
    return _train_and_load_report(_create_run(spark, data_dir)).selectExpr(
        "symbol",
        "n_rows",
        "walk_forward.n_oos",
        "walk_forward.rmse_oos",
        "walk_forward.r2_oos",
        "zero_baseline.rmse_oos AS zero_rmse",
        "zero_baseline.r2_oos AS zero_r2",
        "oos_cutoff_date",
        "first_oos_date",
    )


def run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the model stage and flatten its JSON report: model and baseline metrics, parameters and features."""
    return _train_and_load_report(_create_run(spark, data_dir)).selectExpr(
        "symbol",
        "n_rows",
        "walk_forward.n_oos",
        "walk_forward.rmse_oos",
        "walk_forward.r2_oos",
        "zero_baseline.n_oos AS zero_n_oos",
        "zero_baseline.rmse_oos AS zero_rmse",
        "zero_baseline.r2_oos AS zero_r2",
        "model_type",
        "model_params.*",
        "train_window",
        "horizon",
        "array_join(features_used, ',') AS features_used",
        "target_col",
        "predicted_col",
        "oos_cutoff_date",
    )


def next_week_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline from the input tables and return each asset's next-week buy/sell signal, or why it has none."""
    run = _create_run(spark, data_dir)
    panel_df = preprocessing.save_panel(run, preprocessing.panel_from_tables(run))
    _, dropped_df = features.save_features_of(run, panel_df)
    training.run_training(run)
    # An asset's latest row has no label yet, so it is always among the dropped rows.
    return signals.run_signals(run, dropped_df)


def portfolio_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest a long/short portfolio on out-of-sample forecasts, save the weights and return weekly performance."""
    run = _create_run(spark, data_dir)
    features_df = features.save_features(run, _build_all_feature_rows(run))
    config = run.config.model
    input_df = config.design.rows(features.spread_assets(features_df))
    forecasts_df = walk_forward(input_df, config.design, config.estimator, config.folds)
    with_betas_df = portfolio.add_betas(forecasts_df, features_df, panel.PANEL)
    return portfolio.compute_weekly_performance(
        run.save(
            portfolio.add_portfolio_weights(with_betas_df, panel.PANEL), "portfolio"
        ),
        panel.PANEL,
    )


def forecast_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each out-of-sample forecast by feature category and identify its top contributing feature."""
    run = _create_run(spark, data_dir)
    features_df = features.save_features(run, _build_all_feature_rows(run))
    config = run.config.model
    input_df = config.design.rows(features.spread_assets(features_df))
    contributions_df = attribution.compute_feature_contributions(
        input_df, config.design, config.estimator, config.folds
    )
    return attribution.sum_contributions_by_category(
        contributions_df, config.design, INPUT_CATEGORIES
    )


def dashboard_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each asset's predictions and model inputs together with its price and search interest."""
    run = _create_run(spark, data_dir)
    panel_df = preprocessing.save_panel(run, preprocessing.panel_from_tables(run))
    training.save_predictions(
        run,
        features.save_features(
            run, features.add_features(panel_df, run.config.features)
        ),
    )
    return dashboard.run_dashboard(run)


def run_all_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run through the feature stage, resume from the saved snapshots, and count rows per stage and asset."""
    run = _create_run(spark, data_dir)
    run_stages(run, through=features.STAGE)
    run_stages(latest_run(data_dir, run.output))

    stage_dfs = [
        run.snapshots.read(stage).select(
            F.lit(stage).alias("stage_name"), "symbol", "week_end"
        )
        for stage in (
            preprocessing.STAGE,
            features.STAGE,
            training.STAGE,
            dashboard.STAGE,
        )
    ]
    grouped = reduce(DataFrame.unionByName, stage_dfs).groupBy("stage_name", "symbol")
    return grouped.agg(
        F.count("*").alias("n_rows"),
        F.min("week_end").alias("first_week"),
        F.max("week_end").alias("last_week"),
    )


def run_named_experiments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the default and trial experiments on one saved panel, using separate stage names and CSV snapshots."""

    def with_csv_format(settings: Settings) -> Settings:
        return {
            stage: {**settings.get(stage, {}), "format": "csv"}
            for stage in list(STAGES)[1:]
        }

    default_run = _create_run(spark, data_dir, with_csv_format({}))
    runs = [
        default_run,
        replace(default_run, config=load_config(with_csv_format(TRIAL_SETTINGS))),
    ]
    preprocessing.save_panel(default_run, preprocessing.panel_from_tables(default_run))
    for run in runs:
        for stage in (features.STAGE, training.STAGE, dashboard.STAGE):
            STAGES[stage](run)

    output_cols = [*panel.PANEL.columns, "alpha_fwd_1", "pred_alpha_fwd_1", "asset_px"]
    stage_names = [run.config.dashboard.stage for run in runs]
    dashboard_dfs = [
        default_run.snapshots.read(name).select(
            F.lit(name).alias("stage_name"), *output_cols
        )
        for name in stage_names
    ]
    return reduce(DataFrame.unionByName, dashboard_dfs)


def _train_and_load_report(run: Run) -> DataFrame:
    features.save_features(run, _build_all_feature_rows(run))
    return training.run_training(run)


def _create_run(
    spark: SparkSession, data_dir: str, settings: Settings | None = None
) -> Run:
    return Run(data_dir, new_scratch_location(spark, "run"), load_config(settings))


def _collect_and_read(run: Run, source: RawSource) -> DataFrame:
    collect.collect_source(run, source)
    return source.read(run.raw_folder)


def _build_all_feature_rows(run: Run) -> DataFrame:
    return features.add_features(
        preprocessing.panel_from_tables(run), run.config.features
    )
