"""A forecast-weighted long-short portfolio over all assets, rebalanced on every forecast date."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alphaloom.functions.windows import Series, lag
from alphaloom.session import repartition_by_keys, num_tasks_for_rows
from alphaloom.sources.storage import materialize


def add_betas(
    forecasts_df: DataFrame, features_df: DataFrame, series: Series
) -> DataFrame:
    """Join each forecast to the ``beta_roll`` of its stored feature row."""
    betas_df = features_df.select(*series.columns, "beta_roll")
    num_partitions = num_tasks_for_rows(features_df.count())
    return repartition_by_keys(forecasts_df, series.columns, num_partitions).join(
        repartition_by_keys(betas_df, series.columns, num_partitions), series.columns
    )


def add_portfolio_weights(forecasts_df: DataFrame, series: Series) -> DataFrame:
    """Add ``weight``: the prediction divided by its date's sum of absolute predictions, or 0 if that sum is 0."""
    forecasts_df = materialize(forecasts_df)
    # Broadcast the totals (one row per date) to avoid shuffling all of a date's assets into one task.
    totals_df = F.broadcast(
        forecasts_df.groupBy(series.time).agg(
            F.sum(F.abs("prediction")).alias("_gross")
        )
    )
    weight = F.coalesce(F.try_divide("prediction", "_gross"), F.lit(0.0))
    return forecasts_df.join(totals_df, series.time).select(
        *forecasts_df.columns, weight.alias("weight")
    )


def compute_weekly_performance(holdings_df: DataFrame, series: Series) -> DataFrame:
    """Return the portfolio's size, net weight, beta, alpha, cumulative alpha and turnover per date, before costs.

    ``holdings_df`` must have ``weight``, ``beta_roll`` and the realised alpha as ``truth``. Turnover is the sum of
    absolute weight changes since the previous date; an asset with no row on a date has weight 0.
    """
    weight = F.col("weight")
    date_series = Series((), series.time)
    # One row per date, so unpartitioned windows over it are safe.
    metrics_df = holdings_df.groupBy(series.time).agg(
        F.count("*").alias("n_symbols"),
        F.sum(weight).alias("net_weight"),
        F.sum(weight * F.col("beta_roll")).alias("portfolio_beta"),
        F.sum(weight * F.col("truth")).alias("portfolio_alpha"),
    )
    next_dates_df = F.broadcast(
        metrics_df.select(
            series.time, lag(F.col(series.time), date_series, -1).alias("_next")
        )
    )
    closing_df = holdings_df.join(next_dates_df, series.time).select(
        *series.keys, "_next", -weight
    )
    weight_changes_df = holdings_df.select(*series.columns, weight).union(closing_df)
    repartitioned_df = repartition_by_keys(
        weight_changes_df, series.columns, num_tasks_for_rows(2 * holdings_df.count())
    )
    trades_df = repartitioned_df.groupBy(*series.columns).agg(
        F.abs(F.sum(weight)).alias("traded")
    )
    turnover_df = trades_df.groupBy(series.time).agg(F.sum("traded").alias("turnover"))
    return metrics_df.withColumn(
        "total_alpha", F.sum("portfolio_alpha").over(date_series.so_far)
    ).join(turnover_df, series.time)
