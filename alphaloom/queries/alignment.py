"""Jobs that align time series of different frequencies to common dates."""

import json
from collections.abc import Sequence
from datetime import date
from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alphaloom.functions.windows import Series
from alphaloom.operators import windowed
from alphaloom.operators.align import asof_join, pivot_series
from alphaloom.operators.alpha import PRICE_SERIES, get_linked_prices
from alphaloom.operators.bars import BAR_SERIES, OHLCV, weekly_closes
from alphaloom.operators.cleaning import (
    deduplicate_keep_last,
    nullify_non_finite,
    filter_symbols_and_dates,
)
from alphaloom.operators.macro import add_point_in_time_readings
from alphaloom.operators.resample import (
    add_missing_weeks,
    resample_weekly_last,
    resample_weekly_mean,
)
from alphaloom.operators.watch_lists import get_watch_list_closes
from alphaloom.sources.tables import (
    ASSETS,
    MACRO_OBSERVATIONS,
    PRICE_BARS,
    WATCH_LISTS,
    WEEKLY_PRICES,
)

# Maps each macro column in the panel to its publisher's series code.
MACRO_CODES = {
    "yield_10y": "YLD10",
    "yield_2y": "YLD02",
    "policy_rate": "POLRATE",
    "cpi": "PRICEIX",
}
WATCH_LIST = tuple(
    json.loads(resources.files(__package__).joinpath("watch_list.json").read_text())
)


def dedupe_keep_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate bars by symbol and date, keeping the entire last row and counting the dropped duplicates."""
    bars = PRICE_BARS.load(spark, data_dir)
    dated_bars = bars.select(
        "symbol",
        F.col("bar_ts").cast("date").alias("bar_date"),
        "bar_id",
        "bar_ts",
        *OHLCV
    )
    return nullify_non_finite(
        deduplicate_keep_last(dated_bars, ["symbol", "bar_date"], ["bar_ts", "bar_id"])
    )


def weekly_close_from_bars(
    spark: SparkSession,
    data_dir: str,
    symbols: Sequence[str] | DataFrame | None = None,
    start: date = date(2018, 1, 1),
    end: date | None = None,
) -> DataFrame:
    """Derive unadjusted weekly closes from the bars of ``symbols``, by default all assets and their benchmarks."""
    if symbols is None:
        symbols = ASSETS.load(spark, data_dir).select(
            F.explode(F.array("symbol", "benchmark"))
        )
    closes = weekly_closes(
        filter_symbols_and_dates(
            PRICE_BARS.load_current(spark, data_dir), BAR_SERIES, start=start, end=end
        )
    )
    return filter_symbols_and_dates(closes, BAR_SERIES, symbols)


def requested_closes(
    spark: SparkSession, data_dir: str, symbols: Sequence[str]
) -> DataFrame:
    """Pivot weekly closes to one column per symbol, in the given order. Symbols without data get a null column."""
    return pivot_series(
        WEEKLY_PRICES.load_current(spark, data_dir), PRICE_SERIES, "adj_close", symbols
    )


def weekly_close_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pivoted weekly closes of the indexes, funds and stocks listed in ``watch_list.json``."""
    return requested_closes(spark, data_dir, WATCH_LIST)


def watch_list_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weekly closes for each user's watch list in long format, keeping missing prices as nulls."""
    return get_watch_list_closes(
        WATCH_LISTS.load(spark, data_dir), WEEKLY_PRICES.load_current(spark, data_dir)
    )


def align_outer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outer-align each asset's prices by date with those of its benchmark, sector fund, volatility index and peer."""
    return get_linked_prices(
        ASSETS.load(spark, data_dir), WEEKLY_PRICES.load_current(spark, data_dir)
    )


def resample_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample bars to weeks ending on Monday, taking each column's last non-null value."""
    return add_missing_weeks(
        resample_weekly_last(
            _current_bar_values(PRICE_BARS.load(spark, data_dir)), BAR_SERIES
        ),
        BAR_SERIES,
    )


def resample_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample bars to weeks ending on Monday, taking each column's mean and the bar count."""
    weekly_df = resample_weekly_mean(
        _current_bar_values(PRICE_BARS.load(spark, data_dir)),
        BAR_SERIES,
        count_as="n_bars",
    )
    return add_missing_weeks(weekly_df, BAR_SERIES).fillna({"n_bars": 0})


def forward_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill missing bar values with each column's last non-null value."""
    raw_bars = PRICE_BARS.load(spark, data_dir)
    return windowed.forward_fill(
        _current_bar_values(raw_bars), BAR_SERIES, sized_by=raw_bars
    )


def asof_benchmark_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each asset bar to the latest benchmark bar at or before its timestamp."""
    raw_bars = PRICE_BARS.load(spark, data_dir)
    assets = ASSETS.load(spark, data_dir)
    bars = PRICE_BARS.current(raw_bars)
    benchmark_bars = filter_symbols_and_dates(
        bars, BAR_SERIES, assets.select("benchmark")
    )
    joined = asof_join(
        bars.join(assets, "symbol"),
        benchmark_bars.selectExpr(
            "symbol AS benchmark", "bar_ts", "close_px AS bench_close"
        ),
        Series(("benchmark",), "bar_ts"),
        matched_at="bench_ts",
        times_from=raw_bars.join(assets, "symbol"),
    )
    return joined.select(*BAR_SERIES.columns, "close_px", "bench_ts", "bench_close")


def macro_point_in_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each weekly price date to the latest macro readings published before that date."""
    dates = WEEKLY_PRICES.load(spark, data_dir).select(*PRICE_SERIES.columns).distinct()
    return add_point_in_time_readings(
        dates, PRICE_SERIES.time, MACRO_OBSERVATIONS.load(spark, data_dir), MACRO_CODES
    )


def _current_bar_values(raw_bars: DataFrame) -> DataFrame:
    return PRICE_BARS.current(raw_bars).select(*BAR_SERIES.columns, *OHLCV)
