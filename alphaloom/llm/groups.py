"""Skew-resistant group aggregates, running totals and connected components that never send a whole group to one task."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from alphaloom.session import get_shuffle_partitions
from alphaloom.sources.storage import materialize

# Each group tracks the salts used by its rows in a 64-bit mask, one bit per salt.
_NUM_SALTS = 64


def add_group_aggregates(
    df: DataFrame,
    key: str,
    salt_col: str,
    aggregates: Sequence[Column],
    transform_groups: Callable[[DataFrame], DataFrame] = lambda groups: groups,
) -> DataFrame:
    """Add per-``key`` ``aggregates`` to each row, like a window aggregation that can split hot keys.

    Uses partial aggregation, then joins the result back with a salt derived from ``salt_col``. Adaptive query
    execution splits any partitions that are still skewed. ``transform_groups`` may filter or extend the aggregated
    DataFrame; removing a group also drops its rows. ``df`` is read twice and its keys must not be NULL.
    """
    salted = df.withColumn(
        "salt", F.pmod(F.xxhash64(salt_col), F.lit(_NUM_SALTS)).cast("int")
    )
    groups = transform_groups(
        salted.groupBy(key).agg(
            *aggregates, F.expr("bit_or(shiftleft(1L, salt))").alias("salts")
        )
    )
    used_salts = F.filter(
        F.lit(list(range(_NUM_SALTS))), lambda salt: F.getbit("salts", salt) == 1
    )
    return salted.join(
        groups.withColumn("salt", F.explode(used_salts)), [key, "salt"]
    ).drop("salt", "salts")


def add_start_offsets(
    df: DataFrame, order_col: str, size_col: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Add ``start``, the exclusive running total of ``size_col`` per group, ordered by the unique ``order_col``.

    Rows are range-partitioned and summed within each range, so only one total per range is sent to a single task.
    """
    ranged = df.repartitionByRange(
        get_shuffle_partitions(df.sparkSession), *group_cols, order_col
    )
    # Range bounds are sampled, so materialize to ensure that both branches below see the same partitioning.
    ranged = materialize(ranged.withColumn("range", F.spark_partition_id()))
    range_keys = [*group_cols, "range"]
    totals = ranged.groupBy(*range_keys).agg(F.sum(size_col).alias("total"))
    range_start = F.sum("total").over(
        Window.partitionBy(*group_cols).orderBy("range")
    ) - F.col("total")
    offset_in_range = F.sum(size_col).over(
        Window.partitionBy(*range_keys).orderBy(order_col)
    ) - F.col(size_col)
    joined = ranged.join(
        totals.select(*range_keys, range_start.alias("range_start")), range_keys
    )
    return joined.select(
        *df.columns, (F.col("range_start") + offset_in_range).alias("start")
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each child to the smallest id in its component, given ``(child, parent)`` edges with ``parent < child``.

    Alternates the large-star and small-star steps of Kiveris et al. (2014), which collapse even long chains in a
    logarithmic number of iterations. Each iteration is materialized to shared storage.
    """
    edges = materialize(edges.select("child", "parent").distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(materialize(_large_star(edges))).distinct())
    return edges


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every child has exactly one parent and no children of its own."""
    endpoints = edges.selectExpr(
        "stack(2, child, true, parent, false) AS (id, is_child)"
    )
    degrees = endpoints.groupBy("id").agg(
        F.count("*").alias("n_links"), F.bool_or("is_child").alias("is_child")
    )
    return degrees.filter("is_child AND n_links > 1").count() == 0


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's parent with that parent's smallest parent, if it has one."""
    min_parents = edges.groupBy(F.col("child").alias("parent")).agg(
        F.min("parent").alias("above")
    )
    # Materialize so that both join sides are plain shuffles and a skewed parent with many children can be split.
    joined = edges.join(materialize(min_parents), "parent", "left")
    return joined.select("child", F.coalesce("above", "parent").alias("parent"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each child and all its other parents to its smallest parent."""
    with_min_parent = add_group_aggregates(
        edges, "child", "parent", [F.min("parent").alias("smallest")]
    )
    return with_min_parent.selectExpr(
        "if(parent = smallest, child, parent) AS child", "smallest AS parent"
    )
