"""Tests on small synthetic inputs, with expected results computed by hand from each job's definition."""

from datetime import date, datetime
from itertools import accumulate
from statistics import stdev

import pytest
from pytest import approx

from alphaloom.functions.windows import Series
from alphaloom.operators import alpha, bars, macro
from alphaloom.operators.ranking import rank_within
from alphaloom.queries import alignment, ingestion, returns
from alphaloom.sources.tables import (
    ASSETS,
    MACRO_OBSERVATIONS,
    PRICE_BARS,
    WEEKLY_PRICES,
)
from tests.support import NAN, assert_frames_equal, nth_monday, rows

WEEKLY_SERIES = Series(("symbol",), "price_date")
BAR_SCHEMA = f"symbol string, bar_ts timestamp_ntz, {' double, '.join(bars.PRICE_COLUMNS)} double, volume long"


@pytest.fixture
def store(spark, tmp_path):
    """Return a function that writes an input table and returns the data directory."""

    def write(table, records):
        spark.createDataFrame(records, table.schema).coalesce(1).write.parquet(
            f"{tmp_path}/{table.name}.parquet"
        )
        return str(tmp_path)

    return write


def make_weekly_df(spark, symbol="A", **columns):
    """Build a DataFrame of one symbol's values on consecutive Mondays."""
    records = [
        (
            symbol,
            nth_monday(week),
            *(None if value is None else float(value) for value in values),
        )
        for week, values in enumerate(zip(*columns.values()))
    ]
    schema = "symbol string, price_date date" + "".join(
        f", {name} double" for name in columns
    )
    return spark.createDataFrame(records, schema).coalesce(1)


def compound_returns(period_returns):
    return list(
        accumulate(period_returns, lambda price, ret: price * (1 + ret), initial=100)
    )


def test_microstructure_handles_empty_week_zero_volume_and_null_close(spark):
    daily_bars = [
        (2, 10.0, 12.0, 9.0, 11.0, 30),
        (5, 11.0, 21.0, 10.0, 20.0, 70),
        (19, 20.0, 31.0, 19.0, 30.0, 50),
        (22, 30.0, 30.0, 30.0, None, 0),
        (27, 30.0, 33.0, 14.0, 15.0, 10),
    ]
    df = spark.createDataFrame(
        [("A", datetime(2024, 1, day, 16), *bar) for day, *bar in daily_bars],
        BAR_SCHEMA,
    )
    columns = [
        "week_end",
        "close_px",
        "volume",
        "hl_range",
        "vol_norm",
        "price_impact",
        "volatility",
    ]
    assert rows(bars.add_weekly_liquidity_metrics(df), *columns) == [
        (date(2024, 1, 5), 20, 100, 12, None, 0.1, None),
        (date(2024, 1, 12), None, 0, None, -1, None, None),
        (date(2024, 1, 19), 30, 50, 12, None, 0.2, None),
        (date(2024, 1, 26), None, 0, 0, -1, None, None),
        (date(2024, 2, 2), 15, 10, 19, None, -1.5, approx(stdev([0, 0.5, 0, -0.5]))),
    ]
    closes = rows(bars.weekly_closes(df), "week_start", "close_px")
    assert closes == [(nth_monday(0), 20), (nth_monday(2), 30), (nth_monday(3), 15)]


def test_macro_resampling_takes_last_non_null_reading_and_keeps_empty_weeks(spark):
    readings = [
        ("R", 2, 1.0),
        ("R", 5, 2.0),
        ("R", 8, None),
        ("R", 16, 3.0),
        ("unlisted", 2, 9.0),
    ]
    records = [(code, date(2024, 1, day), value) for code, day, value in readings]
    observations = spark.createDataFrame(
        records, "series_code string, obs_date date, reading double"
    )
    weekly_df = macro.resample_macro_weekly(
        spark.createDataFrame([("R", "rate")], ["series_code", "series_name"]),
        observations,
    )
    assert rows(weekly_df) == [
        ("R", "rate", nth_monday(1), 2),
        ("R", "rate", nth_monday(2), None),
        ("R", "rate", nth_monday(3), 3),
    ]


def test_point_in_time_readings_are_broadcast_only_for_requested_dates(spark):
    releases = spark.createDataFrame(
        [(1, "R", nth_monday(0), 2.0, datetime(2024, 1, 3))], MACRO_OBSERVATIONS.schema
    )
    dates_df = spark.createDataFrame(
        [(nth_monday(0),), (date(2400, 1, 1),)], "day date"
    )
    actual = macro.add_point_in_time_readings(dates_df, "day", releases, {"rate": "R"})
    assert rows(actual) == [(nth_monday(0), None), (date(2400, 1, 1), 2)]
    assert (
        "LeftSemi"
        in actual._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("BroadcastExchange")[2]
    )


def test_two_factor_model_recovers_known_betas_and_alpha(spark):
    market = [0.01, -0.02, 0.03, 0.0]
    sector = [0.02, 0.01, -0.01, 0.04]
    asset = [0.005 + 2 * m - 0.5 * s for m, s in zip(market, sector)]
    df = make_weekly_df(
        spark,
        asset_px=compound_returns(asset),
        bench_px=compound_returns(market),
        sector_px=compound_returns(sector),
    )
    actual = rows(alpha.compute_two_factor_alpha(df, WEEKLY_SERIES, window=4))
    assert actual == [("A", nth_monday(4), approx(2), approx(-0.5), approx(0.005))]


def test_beta_windows_are_evaluated_on_following_week(spark):
    df = make_weekly_df(
        spark,
        asset_px=compound_returns([0, 0.1, 0.4, 0.5]),
        bench_px=compound_returns([0, 0.1, 0.2, 0.1]),
    )
    actual = rows(alpha.compare_beta_windows(df, WEEKLY_SERIES, [2, 3]))
    assert actual == [
        ("A", 2, 1, approx(3), approx(0.2)),
        ("A", 3, 1, approx(2), approx(0.3)),
    ]


def test_sector_relative_momentum_is_ranked_with_ties(spark):
    closes = {"FUND": [8, 10], "A": [2, 3], "B": [4, 6], "C": [4, 4]}
    records = [
        (symbol, nth_monday(week), float(px))
        for symbol, values in closes.items()
        for week, px in enumerate(values)
    ]
    prices = spark.createDataFrame(
        records, "symbol string, price_date date, adj_close double"
    )
    assets = spark.createDataFrame(
        [(symbol, "FUND") for symbol in "ABC"], "symbol string, sector_fund string"
    )
    actual = alpha.sector_relative_momentum(assets, prices, rows=1).drop(
        "price_date", "sector_fund"
    )
    assert rows(actual) == [("A", 0.25, 1, 3), ("B", 0.25, 1, 3), ("C", -0.25, 3, 3)]


def test_refresh_flags_only_previously_missing_dates_as_new(spark, store):
    early = datetime(2025, 6, 30, 23)
    late = datetime(2025, 7, 1)
    records = [(week, "IDX", nth_monday(week), 5.0, early) for week in range(3)]
    records += [
        (3, "A", nth_monday(0), 1.0, early),
        (4, "A", nth_monday(2), 2.0, early),
    ]
    records += [(5, "A", nth_monday(1), 3.0, late), (6, "A", nth_monday(2), 6.0, late)]
    store(ASSETS, [("A", "IDX", None, None, None)])
    actual = returns.refresh_residual_alpha(spark, store(WEEKLY_PRICES, records))
    expected = [
        (nth_monday(0), None, False),
        (nth_monday(1), 2, True),
        (nth_monday(2), 1, False),
    ]
    assert rows(actual, "price_date", "asset_ret", "is_new") == expected


def test_requested_closes_has_one_column_per_symbol(spark, store):
    symbols = ["^FEAR", "B.B", *(f"S{i}" for i in range(25))]
    records = [
        (i, symbol, nth_monday(0), float(i), None) for i, symbol in enumerate(symbols)
    ]
    records += [
        (90, "B.B", nth_monday(0), None, None),
        *[(91, "unasked", nth_monday(1), 1.0, None), records[5]] * 50,
    ]
    panel = alignment.requested_closes(
        spark, store(WEEKLY_PRICES, records), [*symbols, "absent"]
    )
    assert panel.columns == ["price_date", *symbols, "absent"]
    assert rows(panel) == [(nth_monday(0), 0, None, *range(2, 27), None)]


def test_trading_gaps_skip_holidays_and_distinguish_halts_from_outages(spark, store):
    daily_bars = [("B", day, 1.0, 1) for day in (1, 2, 3, 5, 8, 9)] + [
        ("IDX", 4, 1.0, 1),
        ("never", 2, NAN, 1),
    ]
    daily_bars += [
        ("A", 2, 1.0, 1),
        ("A", 3, 1.0, 1),
        ("A", 3, 1.0, 0),
        ("A", 4, None, 7),
        ("A", 8, 1.0, 1),
    ]
    records = [
        (
            bar_id,
            symbol,
            datetime(2024, 1, day, 16),
            None,
            None,
            None,
            close,
            volume,
            None,
        )
        for bar_id, (symbol, day, close, volume) in enumerate(daily_bars)
    ]
    store(ASSETS, [(symbol, None, None, None, None) for symbol in ("A", "B", "never")])
    assert rows(ingestion.trading_gaps(spark, store(PRICE_BARS, records))) == [
        ("A", date(2024, 1, 3), date(2024, 1, 5), 2, 1, False),
        ("A", date(2024, 1, 9), date(2024, 1, 9), 1, 1, True),
    ]


def test_nulls_rank_first_with_and_without_slicing(spark):
    df = spark.range(100).selectExpr(
        "id", "nullif(id % 2, 0) AS team", "nullif(id % 5, 0) AS x"
    )
    unsliced, sliced = (
        rank_within(df, ["team"], {"rank": ["x"]}, max_rows) for max_rows in (1000, 10)
    )
    assert_frames_equal(
        *(ranked.select("id", "rank.*") for ranked in (unsliced, sliced))
    )
    assert rows(sliced.filter("x IS NULL").select("rank.*")) == [(0, 10, 50)] * 20
