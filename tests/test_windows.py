"""Tests for time-series window expressions and the feature specs built on them."""

import statistics

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from alphaloom.functions import windows
from alphaloom.functions.windows import Series
from alphaloom.operators.alpha import add_excess_return, add_residual_alpha
from alphaloom.operators.cleaning import nullify_non_finite
from alphaloom.operators.covariance import add_rolling_covariances
from alphaloom.operators.features import (
    apply_features,
    build_feature_columns,
    lag_and_mean_columns,
)
from tests.support import INF, assert_frames_equal, collect_column, nth_monday

SERIES = Series(("key",), "day")


@pytest.fixture
def series_of(spark):
    def build(values, name="x"):
        rows = [
            ("k", nth_monday(week), value if value is None else float(value))
            for week, value in enumerate(values)
        ]
        return nullify_non_finite(
            spark.createDataFrame(rows, "key string, day date, x double").toDF(
                "key", "day", name
            )
        )

    return build


@pytest.mark.parametrize(
    ("function", "rows", "values", "expected"),
    [
        (
            windows.trailing_return,
            1,
            [10, None, 12, 0, 0, 3, -3, -6],
            [None, 0, 0.2, -1, None, None, -2, 1],
        ),
        (
            windows.forward_return,
            2,
            [None, 10, None, 15, 0, 1],
            [None, 0.5, -1, 1 / 15 - 1, None, None],
        ),
        (windows.lag, -1, [1, None, 3], [None, 3, None]),
        (windows.diff, 1, [1, 3, None, 4], [None, 2, None, None]),
        (
            windows.rolling_mean,
            2,
            [1, INF, 2, 4, None, 6, 8],
            [None, None, None, 3, None, None, 7],
        ),
        (windows.rolling_zscore, 3, [7, 0.1, 0.1, 0.1], [None, None, -(3**-0.5), None]),
        (windows.rolling_zscore, 1, [1, 2], [None, None]),
        (windows.rolling_volatility, 2, [1, 2, None, 2], [None, None, 0.5**0.5, 0]),
    ],
)
def test_window_functions_handle_nulls_zeros_and_constants(
    series_of, function, rows, values, expected
):
    result = series_of(values).withColumn("result", function(F.col("x"), SERIES, rows))
    assert collect_column(result, "result", "day") == pytest.approx(expected)


@pytest.mark.parametrize(
    ("settings", "values", "expected"),
    [
        ({}, [100, 100, 110, None, 110, 99], [None, None, 0.1, 0.1, 0.1, -0.1]),
        ({}, [2, 0, 0, 5, 5, 10], [None, -1, -1, None, None, 1]),
        ({"eps": 0.5}, [1, 2, 3, 3.3], [None, 1, 1, 1]),
        ({"eps": 0.5, "epsilon": 0.2}, [1, 2, 3, 3.3], [None, 1, 0.5, 0.5]),
    ],
)
def test_latest_pct_change(series_of, settings, values, expected):
    result = apply_features(
        series_of(values),
        SERIES,
        [{"type": "latest_pct_change", "column": "x", **settings}],
    )
    assert collect_column(result, "x_latest_pct_change", "day") == pytest.approx(
        expected
    )


def test_specs_run_in_order_and_overwrite_columns_with_special_characters(series_of):
    name = "^10Y.`b`"
    lag_col = f"{name}_lag_1"
    specs = {
        "reads the given column": {"type": "diff", "column": lag_col},
        "overwrites it": {"type": "lag", "column": name, "lag": 1},
        "reads the new one": {
            "type": "lagged_alpha",
            "column": "ignored",
            "alpha_col": lag_col,
            "mas": [2],
        },
    }
    result = apply_features(
        series_of([1, 2, 4], name).withColumn(lag_col, F.lit(9.0)), SERIES, specs
    )
    assert result.columns == [
        "key",
        "day",
        name,
        lag_col,
        f"{lag_col}_diff_1",
        f"{lag_col}_lag1",
        f"{lag_col}_ma2",
    ]
    assert result.orderBy("day").collect()[-1][2:] == (4, 2, 0, 1, 1.5)


def test_default_lags_and_moving_averages():
    names = ["a_lag1", "a_lag2", "a_lag4", "a_lag8", "a_ma4", "a_ma12"]
    assert [feature.name for feature in lag_and_mean_columns("a")] == names


@pytest.mark.parametrize(
    ("spec", "message"),
    [
        ({"type": "median", "column": "x"}, "unknown feature type"),
        ({"type": "lag", "column": "x"}, "needs 'lag'"),
        ({"type": "zscore", "window": 3}, "needs 'column'"),
        ({"type": "momentum", "column": "x", "window": 0}, "not a valid window"),
        ({"type": "diff", "column": "x", "lag": 1.5}, "not a valid lag"),
    ],
)
def test_invalid_specs_are_rejected(spec, message):
    with pytest.raises(ValueError, match=message):
        build_feature_columns([spec])


def test_unknown_column_is_rejected(series_of):
    with pytest.raises(ValueError, match="unknown column y"):
        apply_features(series_of([1]), SERIES, [{"type": "diff", "column": "y"}])


def test_rolling_variance_is_stable_after_outlier_and_zero_for_constants(series_of):
    values = [1e12, 3, 1, 4, 1, 5, 9, 2, 6, None, *[0.1] * 7, 5]
    for window_sizes in ([1], [5], [6], [4, 8]):
        actual = add_rolling_covariances(
            series_of(values), SERIES, {str(n): ("x", "x", n) for n in window_sizes}
        )
        for n in window_sizes:
            frames = [
                ([None] * n + values)[end + 1 : end + 1 + n]
                for end in range(len(values))
            ]
            expected = [
                np.nan if None in frame else statistics.pvariance(frame)
                for frame in frames
            ]
            np.testing.assert_allclose(
                np.array(collect_column(actual, str(n), "day"), dtype=float),
                expected,
                rtol=1e-13,
            )


@pytest.mark.parametrize("keys", [("key",), ()])
def test_alpha_matches_pandas_on_series_with_gaps(spark, keys):
    rng, expected = np.random.default_rng(0), []
    for key in "pqr" if keys else "p":
        pdf = pd.DataFrame(
            np.cumprod(rng.normal(1, 0.03, (40, 2)), axis=0), columns=["^A.1", "B"]
        )
        pdf = pdf.mask(rng.random(pdf.shape) < 0.1).assign(
            key=key, day=list(map(nth_monday, range(0, 80, 2)))
        )
        asset, market = (
            pdf[name].ffill() / pdf[name].ffill().shift() - 1 for name in ("^A.1", "B")
        )
        beta = (
            asset.rolling(8).corr(market)
            * asset.rolling(8).std()
            / market.rolling(8).std()
        )
        pdf = pdf.assign(
            beta_roll=beta,
            asset_ret=asset,
            bench_ret=market,
            alpha=asset - beta * market,
        )
        forward_returns = (
            pdf[["alpha", "asset_ret", "bench_ret"]]
            .assign(excess_ret=asset - market)
            .shift(-1)
        )
        expected.append(pdf.join(forward_returns.add_suffix("_fwd_1")))
    expected = pd.concat(expected)
    series = Series(keys, "day")
    prices = nullify_non_finite(spark.createDataFrame(expected.iloc[::-1, :4]))
    actual = add_excess_return(
        add_residual_alpha(prices, series, "^A.1", "B", window=8), series, "^A.1", "B"
    )
    assert_frames_equal(actual, expected)
