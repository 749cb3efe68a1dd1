"""Split the exact pairwise comparison within an arbitrarily large group into tasks of bounded size.

Group members are hash-partitioned, and each tile covers a pair of partitions. Core members, whose edges to each other
are already known, are assigned to separate partitions, and core-to-core tiles are skipped.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from alphaloom.session import repartition_by_keys

_TILE_KEYS = ["anchor", "low_part", "high_part"]


def estimate_row_load(n_bytes: Column, tile_bytes: int, max_rows: int) -> Column:
    """Estimate a row's load in bytes, adding a per-row overhead that limits a partition to about ``max_rows`` rows."""
    return F.least(n_bytes + tile_bytes // max_rows + 1, F.lit(tile_bytes))


def partition_assignment_columns(
    in_core: Column, core_load: Column, total_load: Column, tile_bytes: int
) -> list[Column]:
    """Return ``part`` (a partition hashed from ``doc_id`` and ``anchor``) and ``meets`` (how many it is compared with)."""
    core_parts = F.ceil(core_load / tile_bytes)
    non_core_parts = F.ceil((total_load - core_load) / tile_bytes)
    row_hash = F.xxhash64("doc_id", "anchor")
    return [
        F.when(in_core, non_core_parts + F.pmod(row_hash, core_parts))
        .otherwise(F.pmod(row_hash, non_core_parts))
        .alias("part"),
        F.when(in_core, non_core_parts)
        .otherwise(non_core_parts + core_parts)
        .alias("meets"),
    ]


def copy_to_tiles(members: DataFrame) -> DataFrame:
    """Replicate each partitioned row to one tile per partition it is compared with."""
    replicated = members.filter("meets > 0").withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("meets") - 1))
    )
    tile_cols = {
        "low_part": F.least("part", "other"),
        "high_part": F.greatest("part", "other"),
    }
    return replicated.withColumns(tile_cols).drop("meets", "other")


def map_tiles(
    tiles: DataFrame,
    compare: Callable[[pa.Table, np.ndarray, np.ndarray], dict],
    schema: str,
) -> DataFrame:
    """Apply ``compare`` to each tile, passing its rows sorted by ``doc_id`` and the row indices of both partitions.

    When a partition is compared with itself, both index arrays are the same object.
    """

    def compare_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("doc_id")
        parts = tile["part"].to_numpy()
        low = tile["low_part"][0].as_py()
        high = tile["high_part"][0].as_py()
        left = np.flatnonzero(parts == low)
        return pa.table(
            compare(tile, left, left if low == high else np.flatnonzero(parts == high))
        )

    return (
        repartition_by_keys(tiles, _TILE_KEYS)
        .groupBy(_TILE_KEYS)
        .applyInArrow(compare_tile, schema)
    )
