"""Exact, skew-tolerant ranking within groups of any size, such as all symbols in one week."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from alphaloom.operators.crowded import (
    SKEW_THRESHOLD_ROWS,
    SLICE_ID,
    assign_range_slices,
    split_skewed_groups,
)
from alphaloom.sources.storage import materialize


def rank_within(
    df: DataFrame,
    keys: Sequence[str],
    rankings: Mapping[str, Sequence[str]],
    max_rows: int = SKEW_THRESHOLD_ROWS,
) -> DataFrame:
    """Add a ``struct(before, tied, size)`` column for each ``{column name: ascending sort columns}`` in ``rankings``.

    ``before`` counts the rows in the group that sort strictly earlier, ``tied`` counts equal rows including the
    current one, and ``size`` is the group's row count. NULLs sort first and tie with each other, and a NULL key
    forms its own group. Groups larger than ``max_rows`` are split across tasks, with identical results.
    """
    regular_df, skewed_df = split_skewed_groups(materialize(df), keys, max_rows)
    for name, order_by in rankings.items():
        regular_df = _rank_with_window(regular_df, keys, name, order_by)
    if skewed_df is None:
        return regular_df
    ranked_df = skewed_df
    for name, order_by in rankings.items():
        ranked_df = _null_safe_join(
            ranked_df,
            _rank_skewed_groups(skewed_df, keys, name, order_by),
            [*keys, *order_by],
        )
    return regular_df.unionByName(ranked_df)


def _rank_with_window(
    df: DataFrame, keys: Sequence[str], output_col: str, order_by: Sequence[str]
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*order_by)
    rows_before = F.rank().over(window).cast("bigint") - 1
    cumulative_count = F.count("*").over(
        window.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    )
    group_size = F.count("*").over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return df.withColumn(
        output_col,
        F.struct(
            rows_before.alias("before"),
            (cumulative_count - rows_before).alias("tied"),
            group_size.alias("size"),
        ),
    )


def _rank_skewed_groups(
    df: DataFrame, keys: Sequence[str], output_col: str, order_by: Sequence[str]
) -> DataFrame:
    """Rank each distinct value by its cumulative count within its range slice plus the row count of earlier slices."""
    value_counts_df = assign_range_slices(
        df.groupBy(*keys, *order_by).agg(F.count("*").alias("_tied")),
        [*keys, *order_by],
    )

    group_window = Window.partitionBy(*keys)
    slice_counts_df = value_counts_df.groupBy(*keys, SLICE_ID).agg(
        F.sum("_tied").alias("_rows")
    )
    offsets_df = slice_counts_df.select(
        *keys,
        SLICE_ID,
        (F.sum("_rows").over(group_window.orderBy(SLICE_ID)) - F.col("_rows")).alias(
            "_offset"
        ),
        F.sum("_rows").over(group_window).alias("_size"),
    )
    cumulative_count = F.col("_offset") + F.sum("_tied").over(
        Window.partitionBy(*keys, SLICE_ID).orderBy(*order_by)
    )
    rank = F.struct(
        (cumulative_count - F.col("_tied")).alias("before"),
        F.col("_tied").alias("tied"),
        F.col("_size").alias("size"),
    )
    return _null_safe_join(value_counts_df, offsets_df, [*keys, SLICE_ID]).select(
        *keys, *order_by, rank.alias(output_col)
    )


def _null_safe_join(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    """Inner join on a struct of the ``on`` columns, so that NULL keys compare equal."""
    join_key = F.struct(*on)
    return (
        left.withColumn("_on", join_key)
        .join(right.withColumn("_on", join_key).drop(*on), "_on")
        .drop("_on")
    )
