"""Tests for cleaning, weekly calendars, joins and panel building, using inputs small enough to verify by hand."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from alphaloom.functions.calendar import FRIDAY, week_end, week_start
from alphaloom.functions.windows import Series
from alphaloom.operators import resample
from alphaloom.operators.align import (
    align_outer,
    enrich_left,
    join_linked_series,
    pivot_series,
)
from alphaloom.operators.bars import flag_bars, add_weekly_liquidity_metrics
from alphaloom.operators.cleaning import (
    drop_incomplete,
    deduplicate_keep_last,
    get_latest_versions,
    filter_symbols_and_dates,
)
from alphaloom.operators.macro import add_point_in_time_readings
from alphaloom.operators.panel import (
    PanelSource,
    compute_panel_coverage,
    build_weekly_panel,
)
from alphaloom.sources.tables import MACRO_OBSERVATIONS, PRICE_BARS
from tests.support import INF, NAN, collect_column, nth_monday, rows

SERIES = Series(("symbol",), "time")


def january_timestamp(day, hour=0):
    return f"2024-01-{day:02d} {hour:02d}:00:00"


@pytest.fixture
def readings(spark):
    def make_df(data, time_type="timestamp_ntz"):
        df = spark.createDataFrame(data, "symbol string, time string, x double")
        return df.withColumn("time", F.col("time").cast(time_type))

    return make_df


def test_week_labels_include_entire_last_day(readings):
    time_col = F.col("time")
    df = readings(
        [("A", january_timestamp(day, 23), 0.0) for day in (1, 2, 5, 7)]
    ).orderBy(time_col)
    labels_df = df.select(
        F.day(week_end(time_col)),
        F.day(week_end(time_col, FRIDAY)),
        F.day(week_start(time_col)),
    )
    assert rows(labels_df) == [(1, 5, 1), (8, 5, 1), (8, 5, 1), (8, 12, 1)]


@pytest.mark.parametrize(
    ("method", "expected"),
    [
        (resample.resample_weekly_last, [1, 4, None, 8]),
        (resample.resample_weekly_mean, [1, 3, None, 8]),
    ],
)
def test_resampling_skips_nulls_and_keeps_empty_weeks(readings, method, expected):
    values = {
        january_timestamp(1, 15): 1.0,
        january_timestamp(2): 2.0,
        january_timestamp(5): 4.0,
        january_timestamp(8): None,
        january_timestamp(16): 8.0,
    }
    weekly_df = resample.add_missing_weeks(
        method(readings([("A", *pair) for pair in values.items()]), SERIES), SERIES
    )
    assert rows(weekly_df) == [
        ("A", nth_monday(week), value) for week, value in enumerate(expected)
    ]


def test_upsampling_uses_latest_row_even_if_null(readings):
    values = {
        "2024-01-01": 10.0,
        "2024-01-31": 5.0,
        "2024-02-01": None,
        "2024-03-01": 30.0,
    }
    weekly_df = resample.upsample_weekly(
        readings([("A", *pair) for pair in values.items()], "date"), SERIES
    )
    assert rows(weekly_df) == [
        ("A", nth_monday(week), value)
        for week, value in enumerate([10] * 5 + [None] * 4 + [30])
    ]


@pytest.mark.parametrize("width", [2, 12])
def test_deduplication_preserves_nulls_in_latest_version(spark, width):
    versions = [
        ("k", 1, *[1] * width),
        ("k", 2, None, *[2] * (width - 1)),
        ("k", 1, *[1] * width),
    ]
    df = spark.createDataFrame(
        versions, ["key", "version", *[f"c.{i}" for i in range(width)]]
    )
    assert rows(get_latest_versions(df, ["key"], "version")) == [versions[1]]
    assert rows(deduplicate_keep_last(df, ["key"], ["version"])) == [(*versions[1], 2)]


def test_drop_incomplete_removes_null_and_non_finite_rows(readings):
    df = readings(
        [("A", january_timestamp(1), value) for value in (1.0, None, NAN, -INF)]
        + [(None, january_timestamp(1), 2.0)]
    )
    assert rows(drop_incomplete(df), "x") == [(1,)]
    assert rows(drop_incomplete(df, ["x"]), "x") == [(1,), (2,)]


def test_date_filter_includes_start_and_excludes_end(spark, readings):
    df = readings(
        [
            (symbol, january_timestamp(day), float(day))
            for symbol in "Aa"
            for day in (1, 2, 3)
        ]
    )
    for symbols in (
        ["a", "Z"],
        spark.createDataFrame([("a",), ("a",), (None,)], "wanted string"),
    ):
        filtered_df = filter_symbols_and_dates(
            df, SERIES, symbols, date(2024, 1, 2), date(2024, 1, 3)
        )
        assert rows(filtered_df, "symbol", "x") == [("a", 2)]


@pytest.mark.parametrize("followers_per_copy", [1, 3, 500])
def test_shared_series_joins_to_each_linked_asset_exactly_once(
    spark, readings, followers_per_copy
):
    assets_df = spark.createDataFrame(
        [(f"S{i}", "IDX") for i in range(9)] + [("X", None)], ["symbol", "benchmark"]
    )
    prices_df = readings(
        [
            ("IDX", "2024-01-01", 1.0),
            ("IDX", "2024-01-08", None),
            ("X", "2024-01-01", 5.0),
        ],
        "date",
    )
    links = {"symbol": {"own": "x"}, "benchmark": {"market": "x"}}
    joined_df = join_linked_series(
        assets_df, prices_df, SERIES, links, followers_per_copy
    )
    expected = [
        (f"S{i}", nth_monday(week), None, value)
        for i in range(9)
        for week, value in enumerate([1, None])
    ]
    assert (
        rows(joined_df)
        == rows(align_outer([joined_df], SERIES))
        == [*expected, ("X", nth_monday(0), 5, None)]
    )


def test_pivot_matches_columns_by_name(readings):
    prices_df = readings(
        [("B.1", "2024-01-01", 1.0), ("^A", "2024-01-01", 2.0)], "date"
    )
    wide_df = pivot_series(prices_df, SERIES, "x", ["^A", "Z", "B.1"])
    assert wide_df.first().asDict() == {
        "time": nth_monday(0),
        "^A": 2,
        "Z": None,
        "B.1": 1,
    }


def test_enrich_left_preserves_left_rows_and_columns(readings):
    left_df = readings([("A", "2024-01-01", 1.0), ("A", "2024-01-08", 2.0)], "date")
    right_df = readings(
        [("A", "2024-01-01", 9.0), ("B", "2024-01-08", 9.0)], "date"
    ).selectExpr("*", "3 AS y", "4 AS z")
    assert rows(enrich_left(left_df, right_df, SERIES).drop("time")) == [
        ("A", 1, 3, 4),
        ("A", 2, None, None),
    ]
    assert enrich_left(left_df, right_df, SERIES, ["z", "x"]).columns == [
        "symbol",
        "time",
        "x",
        "z",
    ]
    with pytest.raises(ValueError, match="no column absent"):
        enrich_left(left_df, right_df, SERIES, ["absent"])


def test_macro_readings_are_visible_only_after_publication(spark):
    releases = [
        (1, 1, 1.0, 2),
        (5, 2, 2.0, 4),
        (3, 2, 9.0, 5),
        (6, 2, None, 6),
        (7, 1, 1.5, 7),
        (8, 2, 3.0, 8),
    ]
    observations_df = spark.createDataFrame(
        [
            (id_, "C", date(2023, month, 1), value, datetime(2024, 1, day))
            for id_, month, value, day in releases
        ],
        MACRO_OBSERVATIONS.schema,
    )
    days_df = spark.createDataFrame(
        [(date(2024, 1, day),) for day in (2, 3, 4, 5, 6, 7, 8, 9, 31)], "day date"
    )
    point_in_time_df = add_point_in_time_readings(
        days_df, "day", observations_df, {"c": "C"}
    )
    assert collect_column(point_in_time_df, "c", "day") == [
        None,
        1,
        1,
        2,
        2,
        1,
        1.5,
        3,
        3,
    ]


def test_flag_bars_assigns_first_matching_reason(spark):
    cases = [
        (0, NAN, 2.0, 1.0, 1.0, 1, "superseded"),
        (0, 0.0, INF, 1.0, 1.0, 1, "missing_value"),
        (1, 0.0, 2.0, 1.0, 1.0, -1, "bad_price"),
        (2, 1.0, 2.0, 1.0, 3.0, -1, "bad_range"),
        (3, 1.0, 2.0, 1.0, 2.0, -1, "bad_volume"),
        (4, 1.0, 1.0, 1.0, 1.0, 0, None),
    ]
    bars = [
        (i, "A", datetime(2024, 1, 1, hour), *values, None)
        for i, (hour, *values, _) in enumerate(cases)
    ]
    flagged_df = flag_bars(spark.createDataFrame(bars * 2, PRICE_BARS.schema))
    assert collect_column(flagged_df, "reason", "bar_id") == [
        reason for *_, reason in cases
    ]


@pytest.mark.parametrize("operator", [flag_bars, add_weekly_liquidity_metrics])
def test_error_names_missing_bar_column(spark, operator):
    with pytest.raises(ValueError, match="no column low_px"):
        operator(spark.createDataFrame([], PRICE_BARS.schema).drop("low_px"))


@pytest.fixture
def panel_inputs(spark, readings):
    prices = {
        "2024-01-02": 1.0,
        "2024-01-04": 3.0,
        "2024-01-15": None,
        "2024-01-22": 5.0,
        "2024-01-29": 6.0,
    }
    rates = {
        "2024-01-01": 0.5,
        "2024-01-08": None,
        "2024-01-15": None,
        "2024-01-22": None,
    }
    prices_df = readings(
        [(symbol, *pair) for symbol in ("A", "UNLISTED") for pair in prices.items()],
        "date",
    )
    macro_df = readings([("RATE", *pair) for pair in rates.items()], "date")
    source_dfs = {
        "prices": prices_df.toDF("symbol", "price_date", "adj_close"),
        "macro": macro_df.toDF("series_code", "week_end", "reading"),
    }
    return spark.createDataFrame([("A",), ("EMPTY",)], "symbol string"), source_dfs


@pytest.mark.parametrize(
    ("method", "expected"),
    [("last", {1: 3, 3: 5}), ("mean", {1: 2, 3: 5}), ("ffill", {1: 3, 2: 3, 3: 5})],
)
def test_panel_is_truncated_to_shortest_source(panel_inputs, method, expected):
    sources = [
        PanelSource("macro", {"10Y.rate": "reading"}, series="RATE", method="ffill"),
        PanelSource("prices", {"px": "adj_close"}, method=method),
    ]
    assert rows(build_weekly_panel(*panel_inputs, sources)) == [
        ("A", nth_monday(week), 0.5, px) for week, px in expected.items()
    ]


def test_coverage_without_shared_sources(panel_inputs):
    coverage_df = compute_panel_coverage(
        *panel_inputs, [PanelSource("prices", {"px": "adj_close"})]
    )
    assert rows(coverage_df) == [
        ("A", "px", 3, nth_monday(1), nth_monday(4), 1),
        ("EMPTY", "px", 0, None, None, 0),
    ]
