"""Tests for stock splits: worked examples, SQL parity on edge cases, and the effect on liquidity features."""

from datetime import datetime, timedelta

import pytest

from alphaloom.operators.splits import detect_splits, adjust_bars_for_splits
from alphaloom.plans import collect
from alphaloom.plans.config import load_config
from alphaloom.plans.run import Run
from alphaloom.queries import ingestion, ingestion_sql
from alphaloom.sources.raw_series import RAW_MICROSTRUCTURE
from alphaloom.sources.storage import read_table
from alphaloom.sources.tables import PRICE_BARS, WEEKLY_PRICES
from tests import made_up
from tests.support import assert_frames_equal, nth_monday, rows, run_duckdb_sql

# Symbol -> (closes by day offset, adjusted closes by week offset), relative to the first Monday of 2024.
MARKET = {
    "twice": (
        {-400: 60.0, -3: 60.0, 0: 60.0, 2: 30.0, 4: 30.0, 7: 0.0, 8: None, 9: 10.0},
        {-1: 10, 0: 10, 1: 10},
    ),
    "reverse after a halt": (
        {4: 1.0, 30: 1.0, 31: 5.0, 74: 5.0},
        {0: 5, 4: None, 10: 5},
    ),
    "tied moves": ({4: 40.0, 7: 20.0, 8: 10.0}, {0: 10, 1: 10}),
    "crash": ({4: 40.0, 11: 10.0}, {0: 40, 1: 10}),
    "on the limit": ({4: 14.0, 11: 10.0}, {0: 10, 1: 10}),
    "unpriced": ({4: 40.0, 11: 10.0}, {0: 0, 1: 10}),
}


def timestamp_for_day(day):
    return datetime(2024, 1, 1, 16) + timedelta(days=day)


def write_market_data(folder, market):
    closes = [
        (symbol, timestamp_for_day(day), close)
        for symbol, (daily, _) in market.items()
        for day, close in daily.items()
    ]
    adjusted = [
        (symbol, nth_monday(week), close)
        for symbol, (_, weekly) in market.items()
        for week, close in weekly.items()
    ]
    bars = [
        (bar_id, *key, close, close, close, close, 100, timestamp_for_day(0))
        for bar_id, (*key, close) in enumerate(closes)
    ]
    made_up.write_input_table(folder, PRICE_BARS, bars)
    made_up.write_input_table(
        folder,
        WEEKLY_PRICES,
        [(row_id, *row, timestamp_for_day(0)) for row_id, row in enumerate(adjusted)],
    )
    return str(folder)


@pytest.mark.parametrize("max_rows", [2, 1000])
def test_detects_and_adjusts_splits_with_and_without_slicing(spark, tmp_path, max_rows):
    data_dir = write_market_data(tmp_path, MARKET)
    bars = PRICE_BARS.load_current(spark, data_dir)
    prices = WEEKLY_PRICES.load_current(spark, data_dir)
    splits = detect_splits(bars, prices, max_rows=max_rows)
    expected = [
        ("reverse after a halt", 31, 0.2),
        ("tied moves", 7, 4),
        ("twice", 2, 2),
        ("twice", 9, 3),
    ]
    assert rows(splits) == [
        (symbol, timestamp_for_day(day), ratio) for symbol, day, ratio in expected
    ]

    adjusted = rows(
        adjust_bars_for_splits(bars, splits),
        "symbol",
        "bar_ts",
        "split_factor",
        "close_px",
        "volume",
    )
    assert [row[2:] for row in adjusted if row[0] == "twice"] == [
        *[(6, 10, 600)] * 3,
        *[(3, close, 300) for close in (10, 10, 0, None)],
        (1, 10, 100),
    ]
    assert [row[2:4] for row in adjusted if row[0] == "crash"] == [
        (1, 40),
        (1, 10),
    ] and len(adjusted) == bars.count()


def test_split_adjusted_bars_match_sql_on_edge_cases(spark, awkward_tables):
    expected = run_duckdb_sql(awkward_tables, ingestion_sql.SPLIT_ADJUSTED_BARS)
    assert_frames_equal(ingestion.split_adjusted_bars(spark, awkward_tables), expected)


def test_collect_with_split_adjustment_removes_spurious_volatility(folder, tmp_path):
    closes = {7 * week + 4: 20.0 if week < 3 else 10.0 for week in range(5)}
    data_dir = write_market_data(tmp_path, {"A": (closes, dict.fromkeys(range(5), 10))})
    for adjust_splits, volatility in ((False, 0.25), (True, 0)):
        run = Run(
            data_dir,
            folder / "output",
            load_config({"collect": {"adjust_splits": adjust_splits}}),
        )
        assert rows(
            collect.build_source_rows(run, RAW_MICROSTRUCTURE).dropna(), "volatility"
        ) == [(volatility,)]
    assert rows(read_table(run.raw_folder / "splits")) == [
        ("A", timestamp_for_day(25), 2)
    ]
