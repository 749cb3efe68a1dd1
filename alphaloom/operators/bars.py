"""Open-high-low-close-volume (OHLCV) bars: resampling, liquidity features and validation."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from alphaloom.functions.calendar import FRIDAY, week_start
from alphaloom.functions.columns import quote_identifiers, require_columns
from alphaloom.functions.numeric import finite_or_null
from alphaloom.functions.windows import Series, rolling_volatility, trailing_return
from alphaloom.operators.resample import (
    WEEK,
    without_week_key,
    add_missing_weeks,
    aggregate_weeks,
    first_non_null,
    last_non_null,
)
from alphaloom.session import repartition_by_keys, num_tasks_for_rows

BAR_SERIES = Series(("symbol",), "bar_ts")
PRICE_COLUMNS = ("open_px", "high_px", "low_px", "close_px")
OHLCV = (*PRICE_COLUMNS, "volume")
VOLATILITY_WEEKS = 4


def daily_bars(bars: DataFrame, series: Series = BAR_SERIES) -> DataFrame:
    """Resample to one bar per series and calendar date (``bar_date``). All-NULL columns stay NULL."""
    aggregates = [
        aggregate.alias(name)
        for name, aggregate in _ohlcv_aggregates(bars, series).items()
    ]
    return bars.groupBy(
        *series.keys, F.col(series.time).cast("date").alias("bar_date")
    ).agg(*aggregates)


def weekly_bars(
    bars: DataFrame, series: Series = BAR_SERIES, weekday: str = FRIDAY
) -> DataFrame:
    """Resample to one bar per series and non-empty week, with ``n_bars``. Missing volume is filled with 0."""
    aggregates = _ohlcv_aggregates(bars, series) | {"n_bars": F.count("*")}
    return aggregate_weeks(bars, series, aggregates, weekday).fillna({"volume": 0})


def add_weekly_liquidity_metrics(
    bars: DataFrame, series: Series = BAR_SERIES, min_tasks: int = 0
) -> DataFrame:
    """Return a bar for every Friday-ending week of each series, with four liquidity metrics.

    They are the high-low range, the relative change in volume, the price move per share traded and the
    volatility of the last four weekly returns. A week without trading has NULL prices and volume 0.
    """
    weekly_series = without_week_key(series).on(WEEK)
    traded_weeks = repartition_by_keys(
        weekly_bars(bars, series).drop("n_bars"), weekly_series.keys, min_tasks
    )
    all_weeks = add_missing_weeks(traded_weeks, weekly_series).fillna({"volume": 0})
    return all_weeks.withColumns(
        {
            "hl_range": F.col("high_px") - F.col("low_px"),
            "vol_norm": trailing_return(F.col("volume"), weekly_series),
            "price_impact": F.try_divide(
                F.col("close_px") - F.col("open_px"), "volume"
            ),
            "volatility": rolling_volatility(
                F.col("close_px"), weekly_series, VOLATILITY_WEEKS
            ),
        }
    )


def weekly_closes(bars: DataFrame, series: Series = BAR_SERIES) -> DataFrame:
    """Return each week's last non-null close and its timestamp, keyed by the week's Monday like weekly prices."""
    bars_with_close = bars.filter(F.col("close_px").isNotNull())
    return bars_with_close.groupBy(
        *series.keys, week_start(F.col(series.time)).alias("week_start")
    ).agg(
        F.max_by("close_px", series.time).alias("close_px"),
        F.max(series.time).alias("close_ts"),
    )


def flag_bars(raw_bars: DataFrame, series: Series = BAR_SERIES) -> DataFrame:
    """Drop exact duplicates and add ``reason``: the first validation check a bar fails, or NULL if it is valid."""
    require_columns(raw_bars, ["bar_id", *series.columns, *OHLCV], "bars")
    # Duplicates and corrections share the original bar's timestamp, so one shuffle detects both.
    partitioned = repartition_by_keys(
        raw_bars, series.columns, num_tasks_for_rows(raw_bars.count())
    )
    latest_id = F.max("bar_id").over(Window.partitionBy(series.time, *series.keys))
    has_complete_key = F.expr(
        " AND ".join(
            f"{name} IS NOT NULL" for name in quote_identifiers(series.columns)
        )
    )
    open_px, high_px, low_px, close_px, volume = map(F.col, OHLCV)
    n_finite_prices = F.size(
        F.array_compact(F.array(*map(finite_or_null, PRICE_COLUMNS)))
    )
    reason = (
        F.when(has_complete_key & (F.col("bar_id") < F.col("_last_id")), "superseded")
        .when(volume.isNull() | (n_finite_prices < len(PRICE_COLUMNS)), "missing_value")
        .when(F.least(*PRICE_COLUMNS) <= 0, "bad_price")
        .when(
            ~open_px.between(low_px, high_px) | ~close_px.between(low_px, high_px),
            "bad_range",
        )
        .when(volume < 0, "bad_volume")
    )
    deduplicated = partitioned.distinct().withColumn("_last_id", latest_id)
    return deduplicated.select(*raw_bars.columns, reason.alias("reason"))


def _ohlcv_aggregates(bars: DataFrame, series: Series) -> dict[str, Column]:
    """Return the aggregate expressions for resampling bars. Each ignores NULLs in its own column."""
    require_columns(bars, OHLCV, "bars")
    return {
        "open_px": first_non_null("open_px", series),
        "high_px": F.max("high_px"),
        "low_px": F.min("low_px"),
        "close_px": last_non_null("close_px", series),
        "volume": F.sum("volume"),
    }
