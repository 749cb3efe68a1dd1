"""Tests that splitting a skewed key into range slices gives exactly the same result as a single task."""

from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from alphaloom.functions import windows
from alphaloom.functions.windows import Series
from alphaloom.operators.align import asof_join
from alphaloom.operators.crowded import (
    SLICE_ID,
    assign_range_slices,
    split_skewed_groups,
)
from alphaloom.operators.features import build_feature_columns, latest_change_columns
from alphaloom.operators.ranking import rank_within
from alphaloom.operators.windowed import WindowColumn, add_window_columns, forward_fill
from tests.support import assert_frames_equal, rows

TICKS = Series(("key",), "time")
START = datetime(2024, 1, 1)


@pytest.fixture(scope="module")
def ticks(spark):
    """A hot key with a burst and a NULL run longer than a slice, a key with fewer rows than slices, and a small key."""
    rng, data = np.random.default_rng(5), []
    for key, n in {"hot": 160, "warm": 7, "cold": 3}.items():
        for i in range(n):
            time = START + (timedelta(microseconds=i) if i < 120 else timedelta(days=i))
            x = (
                None
                if 50 <= i < 110 or rng.random() < 0.1
                else float(rng.integers(0, 4))
            )
            data.append((key, time, x, i if i in (2, 150) else None))
    return spark.createDataFrame(
        data, "key string, time timestamp_ntz, x double, `rare.y` bigint"
    ).cache()


def test_only_skewed_keys_are_sliced(ticks):
    regular_df, skewed_df = split_skewed_groups(ticks, ["key"], max_rows=7)
    assert (regular_df.count(), rows(skewed_df.select("key").distinct())) == (
        10,
        [("hot",)],
    )
    assert split_skewed_groups(ticks, ["key"], max_rows=160)[1] is None


def test_all_keys_are_sliced_when_skewed_key_count_exceeds_limit(spark):
    regular_df, skewed_df = split_skewed_groups(
        spark.range(4001).selectExpr("id DIV 2 AS key"), ["key"], max_rows=1
    )
    assert (regular_df.count(), skewed_df.count()) == (0, 4001)


def test_slices_are_balanced_for_bursty_timestamps(ticks):
    sizes = [
        size
        for _, size in rows(
            assign_range_slices(ticks, TICKS.columns).groupBy(SLICE_ID).count()
        )
    ]
    assert len(sizes) == 8 and max(sizes) < 30


def test_forward_fill_crosses_all_null_slices_but_not_keys(ticks):
    expected = ticks.toPandas().sort_values("time")
    expected[["x", "rare.y"]] = expected.groupby("key")[["x", "rare.y"]].ffill()
    assert_frames_equal(forward_fill(ticks, TICKS, max_rows=5), expected)


@pytest.mark.parametrize("layout", ["keyed", "null key", "no keys"])
def test_sliced_features_match_unsliced_window(ticks, layout):
    specs = [
        {"type": "lag", "column": "x", "lag": 45},
        {"type": "lag", "column": "x", "lag": -30},
        {"type": "diff", "column": "rare.y", "lag": 148},
        {"type": "momentum", "column": "x", "window": 45},
        {"type": "zscore", "column": "x", "window": 3},
        {"type": "rolling_mean", "column": "x_z_3", "window": 2},
    ]
    volatility = WindowColumn.over_rows(
        "volatility", "x", windows.rolling_volatility, 4
    )
    columns = [
        *build_feature_columns(specs),
        volatility,
        *latest_change_columns("x", time_as="moved_at"),
    ]
    df, series = {
        "keyed": (ticks, TICKS),
        "null key": (ticks.withColumn("key", F.nullif("key", F.lit("hot"))), TICKS),
        "no keys": (ticks.where("key = 'hot'"), Series((), "time")),
    }[layout]
    sliced_df, unsliced_df = (
        add_window_columns(df, series, columns, max_rows=limit) for limit in (5, 1000)
    )
    assert_frames_equal(sliced_df, unsliced_df, rtol=0, atol=0)


@pytest.mark.parametrize("max_rows", [5, 1000])
def test_asof_join_uses_latest_row_even_if_null(ticks, max_rows):
    right_df = ticks.select("key", "time", "x").where("key <> 'cold'")
    shift_col = F.explode(F.lit([-1, 0, 0, 3600])).alias("shift")
    left_df = ticks.select("key", "time", shift_col).withColumn(
        "time", F.expr("timestampadd(SECOND, shift, time)")
    )
    left_df = left_df.withColumn("key", F.nullif("key", F.lit("warm")))
    right_pdf = (
        right_df.toPandas()
        .assign(at=lambda pdf: pdf.time)[["key", "time", "at", "x"]]
        .sort_values("time")
    )
    expected = pd.merge_asof(
        left_df.toPandas().sort_values("time"), right_pdf, on="time", by="key"
    )
    assert_frames_equal(
        asof_join(left_df, right_df, TICKS, "at", max_rows=max_rows), expected
    )


@pytest.mark.parametrize("max_rows", [20, 1000])
def test_ranks_match_pandas_when_one_third_of_rows_are_tied(spark, max_rows):
    df = spark.range(300).selectExpr(
        "id",
        "least(id DIV 10, 2) AS team",
        "id % 2 AS week",
        "double(if(id % 3 = 0, 0, hash(id) % 40)) AS x",
    )
    ranked_df = rank_within(
        df, ["team", "week"], {"rank": ["x"], "place": ["x", "id"]}, max_rows
    )
    expected = df.toPandas().sort_values("id")
    groups = expected.groupby(["team", "week"]).x
    expected = expected.assign(
        before=groups.rank("min") - 1,
        tied=groups.rank("max") - groups.rank("min") + 1,
        size=groups.transform("size"),
        place=groups.rank("first") - 1,
    )
    assert_frames_equal(
        ranked_df.selectExpr(*df.columns, "rank.*", "place.before AS place"), expected
    )
