"""Skew handling for window functions: detect oversized groups and split them into ordered slices.

A window sends all rows of a key to one task, and Spark has no built-in mitigation for a skewed window key.
Skewed keys are detected by row count. Their rows are range-partitioned, windows run per slice, and each slice
receives a small summary of the other slices. All other keys use a regular window.
"""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alphaloom.functions.columns import named, quote_identifiers
from alphaloom.session import get_shuffle_partitions
from alphaloom.sources.storage import materialize

# More rows than a century of daily values, so only intraday series and wide cross-sections are sliced.
SKEW_THRESHOLD_ROWS = 50_000
SLICE_ID = "_slice"
ROWS_FROM_END = "_from_end"

# Up to this many skewed keys are isolated by a filter that is pushed down to the scan. With more, all rows are sliced.
_MAX_COLLECTED_KEYS = 1000
# The low bits of monotonically_increasing_id(), which hold the row index within a partition.
_ROW_INDEX_MASK = (1 << 33) - 1


def split_skewed_groups(
    df: DataFrame,
    keys: Sequence[str],
    max_rows: int = SKEW_THRESHOLD_ROWS,
    counts_from: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``df`` into whole groups known to have at most ``max_rows`` rows, and the rest (``None`` if no skew).

    Rows are counted in ``counts_from`` if given: a cheaper DataFrame with similar group sizes, such as the upstream
    feed of ``df``. The counts only select between two exact execution paths, so they cannot affect the result.
    """
    group_sizes = (
        (df if counts_from is None else counts_from)
        .groupBy(*quote_identifiers(keys))
        .agg(F.count("*").alias("_rows"))
    )
    skewed_groups = group_sizes.filter(F.col("_rows") > max_rows).take(
        _MAX_COLLECTED_KEYS + 1
    )
    if not skewed_groups:
        return df, None
    if (
        not keys
        or len(skewed_groups) > _MAX_COLLECTED_KEYS
        or any(None in tuple(group) for group in skewed_groups)
    ):
        return df.limit(0), df
    is_skewed = reduce(
        and_,
        [
            named(key).isNotNull()
            & named(key).isin({row[key] for row in skewed_groups})
            for key in keys
        ],
    )
    return df.filter(~is_skewed), df.filter(is_skewed)


def assign_range_slices(
    df: DataFrame, order_by: Sequence[str], numbered: bool = False
) -> DataFrame:
    """Range-partition by ``order_by`` into one slice per shuffle partition and add its index as ``SLICE_ID``.

    Range boundaries are sampled, so they adapt to bursts in the data but differ between evaluations. The result
    is materialized so that all consumers, and any retried task, see the same slices.
    If ``numbered``, each row also gets ``ROWS_FROM_END``, the number of rows after it in its slice.
    """
    partitioned = df.repartitionByRange(
        get_shuffle_partitions(df.sparkSession), *quote_identifiers(order_by)
    )
    if numbered:
        sorted_desc = partitioned.sortWithinPartitions(
            *(named(name).desc() for name in order_by)
        )
        partitioned = sorted_desc.withColumn(
            ROWS_FROM_END, F.monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK)
        )
    return materialize(partitioned.withColumn(SLICE_ID, F.spark_partition_id()))


def repartition_by_slice(sliced: DataFrame) -> DataFrame:
    """Put each slice in its own partition, since hash partitioning would cause collisions and leave tasks idle."""
    return sliced.repartitionById(get_shuffle_partitions(sliced.sparkSession), SLICE_ID)
