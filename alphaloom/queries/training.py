"""Cross-validation folds and model training on the vendor signals."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alphaloom.functions.numeric import finite_or_null
from alphaloom.models import fitting, logistic, nonlinear
from alphaloom.models.folds import FoldSpec, assign_folds, fold_ranges
from alphaloom.models.linear import LinearModel
from alphaloom.models.pooled import PooledModel, fit_pooled, compute_pooled_moments
from alphaloom.models.scoring import score, trade_signal
from alphaloom.operators.cleaning import drop_incomplete
from alphaloom.queries.signal_setup import (
    DESIGN,
    FOLDS,
    MIN_ROWS,
    RIDGE,
    deploy_models,
    load_training_rows,
)
from alphaloom.session import repartition_by_keys
from alphaloom.sources.snapshots import SnapshotStore
from alphaloom.sources.storage import materialize, new_scratch_location, read_table
from alphaloom.sources.tables import SIGNAL_ROWS

HOLD_OUT_FROM = date(2024, 1, 1)


def folds_rolling(
    spark: SparkSession, data_dir: str, train_window: int = 228, horizon: int = 4
) -> DataFrame:
    """List the training and test weeks of each symbol's rolling folds."""
    weeks_df = repartition_by_keys(
        load_training_rows(spark, data_dir).select(*DESIGN.series.columns),
        DESIGN.series.keys,
    )
    assignments_df = assign_folds(
        weeks_df, DESIGN.series, FoldSpec(train_window, horizon)
    )
    return assignments_df.select("symbol", "fold", "week_end", "fold_role")


def folds_expanding(
    spark: SparkSession, data_dir: str, train_window: int = 156, horizon: int = 4
) -> DataFrame:
    """List each symbol's expanding folds with their date ranges."""
    return fold_ranges(
        load_training_rows(spark, data_dir),
        DESIGN.series,
        FoldSpec(train_window, horizon, expanding=True),
    )


def standardize_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a scaler on each fold's training rows and report the feature drift in its test rows."""
    return fitting.scaler_drift(load_training_rows(spark, data_dir), DESIGN, FOLDS)


def standardized_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each test week's label and its signals, standardized with the fold's training statistics."""
    return fitting.standardize_test_rows(
        load_training_rows(spark, data_dir), DESIGN, FOLDS
    )


def fit_ols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit OLS per symbol; constant features get a zero coefficient and duplicate features split theirs."""
    models_df = fitting.fit_final(
        load_training_rows(spark, data_dir),
        DESIGN,
        LinearModel("linear"),
        min_rows=MIN_ROWS,
    )
    return fitting.explode_coefficients(models_df).select(
        "symbol", "feature", "coefficient", "intercept", "n_rows"
    )


def fit_ridge(spark: SparkSession, data_dir: str, name: str = "") -> DataFrame:
    """Fit and save each symbol's final ridge model, under ``name`` if given, and rank its coefficients."""
    models_df = deploy_models(
        SIGNAL_ROWS.load(spark, data_dir), new_scratch_location(spark, "ridge"), name
    )
    return fitting.rank_coefficients(models_df, DESIGN.series)


def fit_lasso(
    spark: SparkSession,
    data_dir: str,
    penalties: tuple[float, ...] = (1.0, 0.01, 0.001),
) -> DataFrame:
    """Fit a lasso model per symbol and penalty to show which features keep non-zero coefficients."""
    estimators = [LinearModel("lasso", penalty) for penalty in penalties]
    models_df = fitting.fit_final(
        load_training_rows(spark, data_dir), DESIGN, *estimators, min_rows=MIN_ROWS
    )
    penalty = F.lit(list(penalties))[F.col("model_no")]
    l1_norm = F.aggregate("coefficient", F.lit(0.0), lambda acc, x: acc + F.abs(x))
    with_objective_df = models_df.withColumns(
        {"penalty": penalty, "objective": F.col("train_mse") / 2 + penalty * l1_norm}
    )
    return fitting.explode_coefficients(with_objective_df).select(
        "symbol", "penalty", "feature", "coefficient", "intercept", "objective"
    )


def coefficient_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much each ridge coefficient varies, and how often it is positive, across a symbol's folds."""
    models_df = fitting.fit_folds(
        load_training_rows(spark, data_dir), DESIGN, RIDGE, FOLDS
    )
    return fitting.coefficient_stability(models_df, DESIGN.series)


def score_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the unlabeled weeks with the saved models and persist the resulting buy/sell signals."""
    raw_df = SIGNAL_ROWS.load(spark, data_dir)
    location = new_scratch_location(spark, "signals")
    unlabeled_df = drop_incomplete(
        SIGNAL_ROWS.latest_where(raw_df, finite_or_null(DESIGN.target).isNull()),
        DESIGN.features,
    )
    scored_df = score(unlabeled_df, deploy_models(raw_df, location), DESIGN.series.keys)
    signal = trade_signal(F.col("prediction")).alias("trade_signal")
    return read_table(
        SnapshotStore(location).save(
            scored_df.select(*DESIGN.series.columns, "prediction", signal), "signals"
        )
    )


def direction_classifier(
    spark: SparkSession, data_dir: str, hold_out_from: date = HOLD_OUT_FROM
) -> DataFrame:
    """Train a classifier on all symbols and predict the probability of positive alpha for the holdout weeks."""
    train_df, test_df = _train_test_split(spark, data_dir, hold_out_from)
    model = logistic.fit_direction_classifier(train_df, DESIGN)
    if model is None:
        return spark.createDataFrame(
            [], "symbol string, week_end date, went_up boolean, prob_up double"
        )
    scored_df = logistic.add_probability(
        test_df, _save_and_reload(spark, model, "direction")
    )
    return scored_df.select(
        *DESIGN.series.columns, (F.col(DESIGN.target) > 0).alias("went_up"), "prob_up"
    )


def pooled_nonlinear_model(
    spark: SparkSession, data_dir: str, hold_out_from: date = HOLD_OUT_FROM
) -> DataFrame:
    """Train a ridge model and a nonlinear challenger on all symbols, and forecast the holdout weeks with both."""
    train_df, test_df = _train_test_split(spark, data_dir, hold_out_from)
    moments = compute_pooled_moments(train_df, DESIGN)
    if moments is None:
        schema = "symbol string, week_end date, truth double, ridge_prediction double, prediction double"
        return spark.createDataFrame([], schema)
    challenger = _save_and_reload(
        spark, nonlinear.fit_nonlinear(train_df, DESIGN, moments), "challenger"
    )
    scored_df = fit_pooled(moments, DESIGN, RIDGE).add_linear_score(
        test_df, "ridge_prediction"
    )
    scored_df = nonlinear.add_nonlinear_prediction(scored_df, challenger)
    return scored_df.select(
        *DESIGN.series.columns,
        F.col(DESIGN.target).alias("truth"),
        "ridge_prediction",
        "prediction"
    )


def _train_test_split(
    spark: SparkSession, data_dir: str, split_date: date
) -> tuple[DataFrame, DataFrame]:
    df = materialize(load_training_rows(spark, data_dir))
    week_col = F.col(DESIGN.series.time)
    return df.filter(week_col < split_date), df.filter(week_col >= split_date)


def _save_and_reload(
    spark: SparkSession, model: PooledModel, scratch_name: str
) -> PooledModel:
    """Save ``model`` as a snapshot and load it back."""
    location = SnapshotStore(new_scratch_location(spark, scratch_name)).save(
        model.to_table(spark), "models"
    )
    return PooledModel.from_table(read_table(location))
