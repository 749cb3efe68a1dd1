"""Tests that approximate queries stay within their stated error bounds of the exact results."""

from itertools import combinations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from alphaloom.operators import sketches
from tests.support import assert_frames_equal, nth_monday


def assert_quantile(estimate, values, quantile, tolerance):
    min_rank = np.sum(values < estimate) + 1
    max_rank = np.sum(values <= estimate)
    rank_tolerance = tolerance * len(values) + 1
    assert (
        min_rank <= max_rank
        and min_rank - rank_tolerance
        <= quantile * len(values)
        <= max_rank + rank_tolerance
    )


def pairwise_cosine_similarities(returns: pd.DataFrame) -> dict[tuple[str, str], float]:
    """Return the cosine similarity of each pair of columns with at least 52 non-null values, not all zero."""
    valid_returns = returns.loc[
        :, (returns.count() >= 52) & (returns.abs().sum() > 0)
    ].fillna(0)
    unit_vectors = valid_returns / np.linalg.norm(valid_returns, axis=0)
    similarities = unit_vectors.T @ unit_vectors
    return {
        (a, b): similarities[a][b] for a, b in combinations(sorted(unit_vectors), 2)
    }


def assert_finds_similar_pairs(result_rows, exact_similarities):
    expected = {
        pair: cosine for pair, cosine in exact_similarities.items() if cosine >= 0.8
    }
    actual = {(row.symbol_a, row.symbol_b): row.similarity for row in result_rows}
    assert len(result_rows) == len(actual) >= 0.95 * len(expected) > 0
    assert actual == pytest.approx({pair: expected[pair] for pair in actual})


def test_distinct_counts_above_sketch_size_ignore_duplicates_and_order(spark):
    bars_df = spark.range(120_000).selectExpr(
        "string(id % 40000) AS symbol",
        "date_add(DATE'2024-01-01', int(id DIV 2000)) AS bar_ts",
        "1 AS volume",
    )
    baseline_df = sketches.estimate_active_symbols(bars_df)
    assert baseline_df.where("period_label = 'all'").first()[1:] == pytest.approx(
        (40_000, 120_000), rel=0.03
    )
    assert_frames_equal(
        sketches.estimate_active_symbols(bars_df.union(bars_df).repartition(5)),
        baseline_df,
    )


def test_profiles_all_null_feature(spark):
    df = spark.createDataFrame([(nth_monday(0), None)], "week_end date, x double")
    assert tuple(sketches.profile_features_by_year(df, "week_end", ["x"]).first()) == (
        "x",
        2024,
        0,
        1,
        0,
        None,
        None,
        None,
    )


@pytest.fixture(scope="module")
def clustered(spark):
    """Generate 60 assets with missing prices, 20 of which have pairwise similarities near the threshold."""
    rng = np.random.default_rng(3)
    returns = rng.normal(0, 0.01, (90, 60))
    returns[:, :20] += rng.normal(0, 0.024, (90, 1))
    levels = pd.DataFrame(
        np.cumprod(1 + returns, axis=0),
        map(nth_monday, range(90)),
        [f"S{i:02d}" for i in range(60)],
    )
    levels = levels.mask(rng.random(levels.shape) < 0.02)
    prices_df = spark.createDataFrame(
        levels.stack().reset_index(), "price_date date, symbol string, adj_close double"
    )
    assets_df = prices_df.select(
        "symbol",
        F.when(F.col("symbol") < "S45", "BIG").otherwise("SMALL").alias("sector_fund"),
    )
    return assets_df.distinct(), prices_df, levels / levels.shift() - 1
