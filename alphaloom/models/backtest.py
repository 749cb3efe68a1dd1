"""Backtest metrics for out-of-sample forecasts, per symbol over time and per week across symbols.

Every function takes the output of ``walk_forward``.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alphaloom.functions.numeric import round_for_ranking, correlation
from alphaloom.functions.windows import Series, lag
from alphaloom.operators.per_series import Arrays, map_series
from alphaloom.operators.ranking import rank_within


def evaluate_signal_performance(forecasts: DataFrame, series: Series) -> DataFrame:
    """Backtest going long on a positive forecast and short otherwise. Returns are summed, without costs or compounding."""
    side = F.col("side")
    gain = F.col("gain")
    cumulative_gain = F.col("running")
    weekly_pnl = (
        forecasts.withColumn("side", F.when(F.col("prediction") > 0, 1).otherwise(-1))
        .withColumn("gain", side * F.col("truth"))
        .withColumns(
            {
                "running": F.sum(gain).over(series.so_far),
                "switched": side != lag(side, series),
            }
        )
        .withColumn(
            "drawdown",
            F.greatest(F.max(cumulative_gain).over(series.so_far), F.lit(0.0))
            - cumulative_gain,
        )
    )
    return weekly_pnl.groupBy(*series.keys).agg(
        F.count("*").alias("n_weeks"),
        F.avg((gain > 0).cast("int")).alias("hit_rate"),
        F.sum(gain).alias("total_gain"),
        F.max("drawdown").alias("max_drawdown"),
        F.count_if("switched").alias("n_switches"),
    )


def quantile_returns(
    forecasts: DataFrame,
    series: Series,
    n_quantiles: int = 5,
    output_col: str = "quintile",
) -> DataFrame:
    """Bucket each date's series into ``n_quantiles`` by ascending forecast, and compute each bucket's mean return."""
    rounded = forecasts.withColumn("_forecast", round_for_ranking(F.col("prediction")))
    ranked = rank_within(rounded, [series.time], {"_rank": ["_forecast", *series.keys]})
    quantile = F.expr(
        f"CAST(({n_quantiles:d} * _rank.before) DIV _rank.size + 1 AS int)"
    )
    return ranked.groupBy(series.time, quantile.alias(output_col)).agg(
        F.count("*").alias("n_symbols"),
        F.avg("prediction").alias("mean_prediction"),
        F.avg("truth").alias("mean_truth"),
    )


def rank_correlation(forecasts: DataFrame, series: Series) -> DataFrame:
    """Return the cross-sectional Spearman correlation between forecasts and realized values for each date."""
    rounded = forecasts.select(
        series.time, round_for_ranking(F.col("prediction")).alias("prediction"), "truth"
    )
    ranked = rank_within(
        rounded, [series.time], {"expected": ["prediction"], "realised": ["truth"]}
    )
    average_ranks = [
        F.expr(f"{rank}.before + ({rank}.tied + 1) / 2")
        for rank in ("expected", "realised")
    ]
    return ranked.groupBy(series.time).agg(
        F.count("*").alias("n_symbols"), correlation(*average_ranks).alias("rank_corr")
    )


def skill_interval(
    forecasts: DataFrame,
    series: Series,
    min_folds: int = 10,
    n_resamples: int = 4000,
    seed: int = 0,
) -> DataFrame:
    """Return each series' mean squared error reduction versus a zero forecast, with a 95% bootstrap confidence interval.

    Whole folds are resampled because rows within a fold share a model. An interval above 0 indicates forecast skill.
    """

    def bootstrap_interval(_: np.ndarray, reductions: np.ndarray) -> Arrays | None:
        if len(reductions) < min_folds:
            return None
        means = (
            np.random.default_rng(seed)
            .choice(reductions[:, 0], (n_resamples, len(reductions)))
            .mean(axis=1)
        )
        low, high = np.quantile(means, [[0.025], [0.975]])
        n_folds = np.array([len(reductions)])
        return {
            "n_folds": n_folds,
            "mean_saving": reductions.mean(axis=0),
            "saving_low": low,
            "saving_high": high,
        }

    error_reduction = F.col("truth") ** 2 - (F.col("truth") - F.col("prediction")) ** 2
    per_fold = forecasts.groupBy(*series.keys, "fold").agg(
        F.min(series.time).alias(series.time), F.avg(error_reduction).alias("saving")
    )
    schema = "n_folds bigint, mean_saving double, saving_low double, saving_high double"
    return map_series(per_fold, series, ["saving"], bootstrap_interval, schema)
