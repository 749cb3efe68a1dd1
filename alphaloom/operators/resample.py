"""Resample series of any frequency to a weekly calendar.

Downsampling uses map-side partial aggregation, so it scales to series of any size.
Downstream steps operate on one row per week.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from alphaloom.functions.calendar import MONDAY, day_numbers, week_end
from alphaloom.functions.columns import named, quote_identifier, quote_identifiers
from alphaloom.functions.windows import Series, lag

WEEK = "week_end"

# Built-in preparation methods for a configured source; the first is the default.
METHODS = ("last", "mean", "ffill")


def first_non_null(name: str, series: Series) -> Column:
    """Return an aggregate expression for the column's earliest non-null value."""
    return _aggregate_non_null_by_time("min_by", quote_identifier(name), series)


def last_non_null(name: str, series: Series) -> Column:
    """Return an aggregate expression for the column's latest non-null value."""
    return _aggregate_non_null_by_time("max_by", quote_identifier(name), series)


def with_week_key(series: Series) -> Series:
    """Return ``series`` with ``week_end`` added to its keys, so that each week is treated as a separate series."""
    return Series((*series.keys, WEEK), series.time)


def without_week_key(series: Series) -> Series:
    """Return ``series`` with ``week_end`` removed from its keys, if present."""
    return Series(tuple(key for key in series.keys if key != WEEK), series.time)


def aggregate_weeks(
    df: DataFrame,
    series: Series,
    aggregates: Mapping[str, Column],
    weekday: str = MONDAY,
) -> DataFrame:
    """Compute ``aggregates`` per series and non-empty week. ``week_end`` is the ``weekday`` that ends the week.

    If ``week_end`` is already a key (see ``with_week_key``), it is reused, which avoids another shuffle of rows
    that are partitioned by it.
    """
    week_cols = (
        []
        if WEEK in series.keys
        else [week_end(named(series.time), weekday).alias(WEEK)]
    )
    grouped = df.groupBy(*quote_identifiers(series.keys), *week_cols)
    return grouped.agg(
        *[aggregate.alias(name) for name, aggregate in aggregates.items()]
    )


def resample_weekly_last(df: DataFrame, series: Series) -> DataFrame:
    """Return each column's last non-null value per Monday-ending week; values may come from different rows."""
    return aggregate_weeks(
        df, series, {name: last_non_null(name, series) for name in series.values(df)}
    )


def resample_weekly_mean(
    df: DataFrame, series: Series, count_as: str = ""
) -> DataFrame:
    """Return each column's mean per Monday-ending week, ignoring NULLs, plus the row count as ``count_as`` if given."""
    means = {name: F.avg(named(name)) for name in series.values(df)}
    return aggregate_weeks(
        df, series, means | ({count_as: F.count("*")} if count_as else {})
    )


def add_missing_weeks(weekly_df: DataFrame, series: Series) -> DataFrame:
    """Add a row of NULLs for each week that is missing between a series' first and last ``week_end``."""
    weekly_series = series.on(WEEK)
    is_original_week = F.col("_week") == F.col(WEEK)
    return _repeat_weekly(weekly_df, weekly_series, F.col(WEEK)).select(
        *quote_identifiers(series.keys),
        F.col("_week").alias(WEEK),
        *[
            F.when(is_original_week, named(name)).alias(name)
            for name in weekly_series.values(weekly_df)
        ],
    )


def upsample_weekly(df: DataFrame, series: Series) -> DataFrame:
    """Upsample a date-indexed series to weekly, using the latest row as of each Monday even if it contains NULLs.

    The output runs from the first Monday on or after the series' start to the first Monday on or after its end.
    """
    exploded_df = _repeat_weekly(df, series, week_end(named(series.time)))
    return exploded_df.select(
        *quote_identifiers(series.keys),
        F.col("_week").alias(WEEK),
        *quote_identifiers(series.values(df)),
    )


def _aggregate_non_null_by_time(
    agg_func: str, value_expr: str, series: Series
) -> Column:
    """Skip NULL values by nulling their time, since ``min_by`` and ``max_by`` only ignore NULL ordering keys."""
    return F.expr(
        f"{agg_func}({value_expr}, if({value_expr} IS NULL, NULL, {quote_identifier(series.time)}))"
    )


def _repeat_weekly(df: DataFrame, series: Series, start_date: Column) -> DataFrame:
    """Repeat each row every 7 days from ``start_date`` to the next row's date (exclusive); emit the last row once."""
    end_date = F.coalesce(
        F.date_sub(lag(named(series.time), series, -1), 1), start_date
    )
    exploded_df = df.withColumn("_until", end_date).withColumn(
        "_week", F.explode(day_numbers(start_date, F.col("_until"), 7))
    )
    return exploded_df.withColumn("_week", F.date_from_unix_date("_week"))
