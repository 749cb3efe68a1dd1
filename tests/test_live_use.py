"""Test point-in-time correctness and forecast attribution with hand-computed examples."""

from datetime import date, datetime

import pytest

from alphaloom.functions.windows import Series
from alphaloom.models.attribution import sum_contributions_by_category
from alphaloom.models.design import DesignSpec
from alphaloom.models.linear import LinearModel
from alphaloom.models.point_in_time import (
    RetrainingSchedule,
    replay_live_forecasts,
    fit_model_versions,
    build_row_versions,
)
from alphaloom.sources.tables import Feed
from tests.support import INF, NAN, rows

SERIES = Series(("symbol",), "day")
FEED = Feed(
    "feed",
    "id bigint, symbol string, day date, x double, y double, received_at timestamp_ntz",
    SERIES,
    "id",
)
# Retraining cutoffs fall at the start of January 10, 20 and 30.
SCHEDULE = RetrainingSchedule(date(2024, 1, 10), every_days=10, train_window=2)


def make_deliveries_df(spark, *records):
    """Build a feed from (id, day, feature, label, arrival day) tuples, duplicating each row.

    Days are in January 2024, and rows arrive at 00:00 on their arrival day.
    """
    feed_rows = [
        (2**60 + id_, "A", date(2024, 1, day), x, y, datetime(2024, 1, arrival))
        for id_, day, x, y, arrival in records
    ]
    return spark.createDataFrame(feed_rows * 2, FEED.schema).coalesce(2)


def test_row_version_is_valid_from_arrival_until_superseded_by_higher_id(spark):
    ids_and_arrivals = [(1, 2), (2, 9), (5, 10), (4, 15), (3, 25), (6, 29)]
    feed_df = make_deliveries_df(
        spark,
        *[(id_, 1, 0.0, 0.0, arrival) for id_, arrival in ids_and_arrivals],
        (7, 20, 0.0, 0.0, 1),
    )
    actual = build_row_versions(feed_df, FEED, SCHEDULE).selectExpr(
        "id % 16", "day(known_from)", "day(known_until)"
    )
    assert rows(actual) == [(2, 10, 20), (5, 20, 30), (6, 30, None), (7, 30, None)]


def test_replay_uses_first_valid_features_and_latest_labels_and_skips_stale_models(
    spark,
):
    feed_df = make_deliveries_df(
        spark,
        *[
            (1, 1, 0.0, 0.0, 2),
            (2, 2, 1.0, 2.0, 3),
            (3, 10, NAN, None, 11),
            (4, 10, 5.0, None, 28),
        ],
        *[
            (5, 2, 1.0, None, 15),
            (6, 25, 3.0, 9.0, 26),
            (7, 10, 6.0, 7.0, 31),
            (8, 30, 10.0, INF, 31),
        ],
    )
    design = DesignSpec(SERIES, ("x",), "y")
    model_versions = fit_model_versions(
        feed_df, FEED, design, LinearModel("linear"), SCHEDULE
    )
    model_params = model_versions.selectExpr(
        "day(cutoff_date)", "train_mean", "train_scale", "coefficient", "intercept"
    )
    assert rows(model_params) == [
        (10, [0.5], [0.5], [1], 1),
        (30, [1.5], [1.5], [4.5], 4.5),
    ]
    actual = replay_live_forecasts(feed_df, FEED, design, model_versions, SCHEDULE)
    assert rows(actual.selectExpr("day(day)", "prediction", "truth")) == [
        (10, 10, 7),
        (30, 30, None),
    ]


def test_attribution_breaks_ties_by_name_and_requires_one_category_per_feature(spark):
    design = DesignSpec(SERIES, ("b", "a", "Z"), "y")
    records = [
        ("A", date(2024, 1, 1), 1.5, 1.0, [2 + 1e-12, -2.0, 0.5]),
        ("A", date(2024, 1, 2), 1.0, 1.0, [0.0] * 3),
    ]
    contributions_df = spark.createDataFrame(
        records, [*SERIES.columns, "prediction", "intercept", "contributions"]
    )
    actual = sum_contributions_by_category(
        contributions_df, design, {"pair": ["a", "b"], "rest": ["Z"]}
    )
    assert rows(actual.selectExpr("round(pair_part, 9)", "rest_part", "top_input")) == [
        (0, 0, "Z"),
        (0, 0.5, "a"),
    ]
    with pytest.raises(ValueError, match="exactly once"):
        sum_contributions_by_category(
            contributions_df, design, {"pair": ["a", "b"], "again": ["a"]}
        )
