"""Detect stock splits by comparing unadjusted and adjusted closes, and back-adjust the bars that precede them.

A vendor's adjusted closes are continuous across a split while unadjusted closes jump, so their ratio changes by the
split size. Dividends change that ratio only slightly, and a price crash doesn't change it at all.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from alphaloom.functions.calendar import day_numbers, week_start
from alphaloom.functions.windows import Series, lag
from alphaloom.operators.bars import BAR_SERIES, PRICE_COLUMNS, weekly_closes
from alphaloom.operators.crowded import SKEW_THRESHOLD_ROWS
from alphaloom.operators.windowed import WindowColumn, add_window_columns
from alphaloom.sources.storage import materialize

MIN_SPLIT_RATIO = 1.4


def detect_splits(
    bars: DataFrame,
    prices: DataFrame,
    min_ratio: float = MIN_SPLIT_RATIO,
    max_rows: int = SKEW_THRESHOLD_ROWS,
) -> DataFrame:
    """Return ``symbol``, ``split_ts`` and ``split_size`` (2 for a 2-for-1 split) for every split.

    Expects the current ``bars`` and weekly ``prices``, and uses only positive closes. A week's ratio is its last
    unadjusted close divided by the adjusted close. A split is detected when two consecutive ratios, however far apart
    in time, differ by more than a factor of ``min_ratio``. It takes effect at the bar between them whose close changes
    by the largest factor, up or down. Ties go to the earliest bar.
    """
    if not min_ratio > 1:
        raise ValueError(f"the least split must be above 1, not {min_ratio}")
    valid_bars = bars.filter("close_px > 0").select(*BAR_SERIES.columns, "close_px")
    ratio_changes = _find_ratio_changes(
        weekly_closes(valid_bars), prices.filter("adj_close > 0"), min_ratio
    )

    # Include the week in the join key so that symbols with many bars or many splits don't become hot keys.
    mondays = day_numbers(F.col("week_start"), week_start(F.col("through_ts")), 7)
    split_weeks = materialize(
        ratio_changes.select(
            "symbol",
            "after_ts",
            "through_ts",
            "split_size",
            F.explode(mondays).alias("day"),
        )
    )
    joined_bars = valid_bars.withColumn(
        "day", F.unix_date(week_start(F.col("bar_ts")))
    ).join(split_weeks, ["symbol", "day"])
    candidate_bars = materialize(
        joined_bars.filter("bar_ts BETWEEN after_ts AND through_ts").drop(
            "day", "through_ts"
        )
    )

    interval_series = Series(("symbol", "after_ts"), BAR_SERIES.time)
    prev_close = WindowColumn.over_rows("previous", "close_px", lag, 1)
    price_moves = add_window_columns(
        candidate_bars, interval_series, [prev_close], max_rows=max_rows
    ).filter("previous IS NOT NULL")
    largest_move_ts = F.min(
        F.struct(
            -F.expr("greatest(close_px / previous, previous / close_px)"), "bar_ts"
        )
    )["bar_ts"]
    splits = price_moves.groupBy(*interval_series.keys, "split_size").agg(
        largest_move_ts.alias("split_ts")
    )
    return splits.select("symbol", "split_ts", "split_size")


def adjust_bars_for_splits(bars: DataFrame, splits: DataFrame) -> DataFrame:
    """Return split-adjusted ``bars``, with prices divided and volume multiplied by ``split_factor``.

    The factor is the product of the symbol's ``splits`` that take effect after the bar. NULLs are preserved.
    ``bars`` is scanned twice.
    """
    bars_with_year = bars.withColumn("year", F.year("bar_ts"))
    splits_by_symbol = splits.groupBy("symbol").agg(
        F.sort_array(F.collect_list(F.struct("split_ts", "split_size"))).alias("all")
    )
    # Joining on symbol and year reduces skew from large symbols, and each bar only has to scan that year's splits.
    symbol_years = (
        bars_with_year.select("symbol", "year")
        .distinct()
        .join(splits_by_symbol, "symbol")
    )
    same_year_splits = F.filter(
        "all", lambda split: F.year(split.split_ts) == F.col("year")
    )
    later_years_factor = _cumulative_split_factor(
        F.filter("all", lambda split: F.year(split.split_ts) > F.col("year"))
    )
    symbol_years = materialize(
        symbol_years.select(
            "symbol",
            "year",
            same_year_splits.alias("own"),
            later_years_factor.alias("later"),
        )
    )

    factor = F.col("later") * _cumulative_split_factor(
        F.filter("own", lambda split: split.split_ts > F.col("bar_ts"))
    )
    bars_with_factor = bars_with_year.join(
        symbol_years, ["symbol", "year"], "left"
    ).withColumn("split_factor", F.coalesce(factor, F.lit(1.0)))
    adjusted_prices = [
        F.try_divide(name, "split_factor").alias(name) for name in PRICE_COLUMNS
    ]
    return bars_with_factor.select(
        *BAR_SERIES.columns,
        "split_factor",
        *adjusted_prices,
        F.expr("volume * split_factor AS volume"),
    )


def _find_ratio_changes(
    closes: DataFrame, prices: DataFrame, min_ratio: float
) -> DataFrame:
    """Return each jump in the weekly ratio, with its ``split_size``.

    ``after_ts`` and ``through_ts`` are the timestamps of the weekly closes before and after the jump.
    """
    weekly_series = BAR_SERIES.on("week_start")
    weekly_prices = closes.join(
        prices.selectExpr("symbol", "price_date AS week_start", "adj_close"),
        weekly_series.columns,
    )
    ratio = F.col("close_px") / F.col("adj_close")
    split_size = F.col("split_size")
    ratio_changes = weekly_prices.select(
        *weekly_series.columns,
        F.col("close_ts").alias("after_ts"),
        lag(F.col("close_ts"), weekly_series, -1).alias("through_ts"),
        F.try_divide(ratio, lag(ratio, weekly_series, -1)).alias("split_size"),
    )
    return ratio_changes.filter(
        ~split_size.between(1 / min_ratio, min_ratio) & ~F.isnan(split_size)
    )


def _cumulative_split_factor(splits: Column) -> Column:
    return F.aggregate(splits, F.lit(1.0), lambda acc, split: acc * split.split_size)
