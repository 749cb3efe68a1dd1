"""Hard negative mining for contrastive training, using exact integer inner products.

A hard negative scores almost as high against the anchor as a positive does, but not so high that it is likely a
mislabelled positive. Anchors and candidates are hash-partitioned into blocks by id, never by label or vector, so
frequent labels or vectors cannot cause skew. Each tile pairs an anchor block with a candidate block, scores them with
``residues`` and returns its local top k; a window function then selects the global top k. One pass over the tiles
finds the positives and a second finds the negatives.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from alphaloom.llm.residues import ResidueSystem
from alphaloom.llm.vectors import vectors_to_matrix, quantize
from alphaloom.session import get_shuffle_partitions
from alphaloom.sources.storage import materialize

_TILE_KEYS = ["anchor_block", "row_block"]
_POSITIVE_COLUMNS = ("anchor_id", "positive_id", "positive_score")
_NEGATIVE_COLUMNS = (*_POSITIVE_COLUMNS, "negative_id", "negative_score")

# Sentinel score for excluded pairs.
_MASKED_SCORE = np.iinfo(np.int64).min
# Number of scores held in memory at a time within a tile.
_SCORES_AT_ONCE = 1 << 17
# Candidate blocks are shrunk to increase parallelism, but not below this many rows.
_MIN_ROWS = 2048


@dataclass(frozen=True)
class MiningConfig:
    """Settings for mining up to ``positives`` positives per anchor and ``negatives`` negatives per positive.

    A negative must score between ``low_percent`` and ``high_percent`` of its positive's score. Vector elements are
    quantized as ``floor(scale * x)``. ``block_entries``, the size of one side of a tile, affects only performance.
    """

    positives: int = 5
    negatives: int = 3
    low_percent: int = 50
    high_percent: int = 95
    scale: int = 256
    block_entries: int = 1 << 20

    def __post_init__(self) -> None:
        if min(self.positives, self.negatives, self.scale, self.block_entries) < 1:
            raise ValueError(
                "positives, negatives, scale and block_entries must be at least 1"
            )
        if not 0 <= self.low_percent <= self.high_percent <= 100:
            raise ValueError(
                "low_percent and high_percent must lie between 0 and 100, in this order"
            )


@dataclass(frozen=True)
class _Tiling:
    """Block counts for each side, the vector dimension (``width``), and a residue system covering all scores."""

    anchor_blocks: int
    row_blocks: int
    width: int
    system: ResidueSystem

    @classmethod
    def of(cls, rows: DataFrame, mining: MiningConfig) -> "_Tiling":
        # Every inner product is bounded by the largest squared norm.
        squared_norm = F.aggregate(
            "x", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
        )
        stats = rows.agg(
            F.count("*"),
            F.count_if("is_anchor"),
            F.max(F.size("x")),
            F.max(squared_norm),
        )
        n_rows, n_anchors, width, max_squared_norm = (
            value or 0 for value in stats.first()
        )
        rows_per_block = max(mining.block_entries // max(width, 16), 1)
        anchor_blocks = max(ceil(n_anchors / rows_per_block), 1)
        blocks_for_parallelism = min(
            get_shuffle_partitions(rows.sparkSession) // anchor_blocks,
            n_rows // _MIN_ROWS,
        )
        row_blocks = max(ceil(n_rows / rows_per_block), blocks_for_parallelism, 1)
        return cls(
            anchor_blocks,
            row_blocks,
            width,
            ResidueSystem.covering(ceil(max_squared_norm * (1 + 1e-9))),
        )

    def side(self, table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the ids, labels and residue-encoded vectors for one side of a tile."""
        residues = self.system.encode(
            vectors_to_matrix(table["x"].combine_chunks(), self.width)
        )
        return table["vec_id"].to_numpy(), table["label"].to_numpy(), residues

    def search(
        self,
        anchors: DataFrame,
        rows: DataFrame,
        select_fn: Callable,
        columns: tuple[str, ...],
    ) -> DataFrame:
        """Apply ``select_fn`` to every pair of anchor and row blocks, concatenating its chunks into ``columns``."""

        def process_tile(tile_anchors: pa.Table, tile_rows: pa.Table) -> pa.Table:
            chunks = (
                select_fn(tile_anchors, tile_rows, self)
                if tile_anchors.num_rows and tile_rows.num_rows
                else ()
            )
            return pa.table(
                list(np.hstack([np.empty((len(columns), 0), np.int64), *chunks])),
                names=columns,
            )

        block_counts = dict(zip(_TILE_KEYS, (self.anchor_blocks, self.row_blocks)))
        num_partitions = min(
            self.anchor_blocks * self.row_blocks,
            get_shuffle_partitions(rows.sparkSession),
        )

        def replicate(df: DataFrame, block_col: str, other_block_col: str) -> DataFrame:
            bucketed = df.withColumn(
                block_col,
                F.pmod(F.xxhash64("vec_id"), F.lit(block_counts[block_col])).cast(
                    "int"
                ),
            )
            replicated = bucketed.withColumn(
                other_block_col,
                F.explode(
                    F.sequence(F.lit(0), F.lit(block_counts[other_block_col] - 1))
                ),
            )
            return replicated.drop("is_anchor").repartition(num_partitions, *_TILE_KEYS)

        cogrouped = (
            replicate(anchors, *_TILE_KEYS)
            .groupBy(_TILE_KEYS)
            .cogroup(replicate(rows, *reversed(_TILE_KEYS)).groupBy(_TILE_KEYS))
        )
        return cogrouped.applyInArrow(
            process_tile, ", ".join(f"{name} bigint" for name in columns)
        )


def mine_hard_negatives(
    vectors: DataFrame, is_anchor: Column, mining: MiningConfig = MiningConfig()
) -> DataFrame:
    """Return training triplets for the anchor rows of ``vectors`` (``vec_id``, ``label``, ``embedding``).

    Candidates are ranked by descending score, with ties broken by the smaller id. An anchor's positives are the
    top-ranked other rows with the same label. A positive's negatives are the top-ranked rows with a different label
    whose scores fall within its inclusive score range. Positives without negatives and anchors without positives
    produce no rows.

    Rows with a NULL id, label or vector, or with a NULL or non-finite element, are dropped. Short or empty vectors are
    zero-padded. Identical vectors with different ids are treated as distinct rows; duplicate ids are resolved by
    keeping the row with the greatest label and vector. Other columns are ignored, and empty input produces no rows.
    Raises ``OverflowError`` if scores might not fit in 64 bits.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (1-based), ``negative_id``, ``positive_score``, ``negative_score``.
    """
    rows = _prepare_vectors(vectors, is_anchor, mining.scale)
    tiling = _Tiling.of(rows, mining)
    anchors = rows.filter("is_anchor")

    positives = tiling.search(
        anchors, rows, partial(_select_positives, mining=mining), _POSITIVE_COLUMNS
    )
    positives = _first(positives, ["anchor_id"], "positive", mining.positives)
    positives_list = F.collect_list(F.struct("positive_id", "positive_score")).alias(
        "positives"
    )
    anchors = anchors.join(
        positives.groupBy(F.col("anchor_id").alias("vec_id")).agg(positives_list),
        "vec_id",
    )

    negatives = tiling.search(
        materialize(anchors),
        rows,
        partial(_select_negatives, mining=mining),
        _NEGATIVE_COLUMNS,
    )
    triplets = _first(
        negatives, ["anchor_id", "positive_id"], "negative", mining.negatives
    )
    return triplets.select(
        "anchor_id",
        "positive_id",
        "rank",
        "negative_id",
        "positive_score",
        "negative_score",
    )


def _prepare_vectors(vectors: DataFrame, is_anchor: Column, scale: int) -> DataFrame:
    """Quantize, materialize and deduplicate vectors by id. Vectors are shuffled only if duplicate ids exist."""
    key_cols = [F.col(name).cast("long") for name in ("vec_id", "label")]
    rows = vectors.select(
        *key_cols,
        quantize(F.col("embedding"), scale).alias("x"),
        is_anchor.alias("is_anchor"),
    )
    rows = materialize(rows).dropna(subset=["vec_id", "label", "x"])
    if rows.groupBy("vec_id").count().filter("count > 1").count() == 0:
        return rows
    return materialize(
        rows.groupBy("vec_id").agg(F.max(F.struct("*")).alias("row")).select("row.*")
    )


def _first(df: DataFrame, group_cols: list[str], prefix: str, k: int) -> DataFrame:
    window = Window.partitionBy(group_cols).orderBy(
        F.desc(f"{prefix}_score"), f"{prefix}_id"
    )
    return df.withColumn("rank", F.row_number().over(window)).filter(F.col("rank") <= k)


def _select_positives(
    anchors: pa.Table, rows: pa.Table, tiling: _Tiling, mining: MiningConfig
) -> Iterator[np.ndarray]:
    """Yield a tile's top positives. Sorting both sides by label lets each anchor batch score only its label range."""
    anchor_ids, anchor_labels, left = tiling.side(anchors.sort_by("label"))
    ids, labels, right = tiling.side(
        rows.sort_by([("label", "ascending"), ("vec_id", "ascending")])
    )
    for batch in _iter_anchor_slices(len(anchor_ids), len(ids)):
        batch_ids = anchor_ids[batch]
        batch_labels = anchor_labels[batch]
        label_range = slice(
            labels.searchsorted(batch_labels[0]),
            labels.searchsorted(batch_labels[-1], "right"),
        )
        scores = tiling.system.inner_products(left[:, batch], right[:, label_range])
        is_positive = (batch_labels[:, None] == labels[label_range]) & (
            batch_ids[:, None] != ids[label_range]
        )
        for anchor_idx, row_idx in _iter_top_k(
            np.where(is_positive, scores, _MASKED_SCORE), mining.positives
        ):
            yield np.stack(
                [
                    batch_ids[anchor_idx],
                    ids[label_range][row_idx],
                    scores[anchor_idx, row_idx],
                ]
            )


def _select_negatives(
    anchors: pa.Table, rows: pa.Table, tiling: _Tiling, mining: MiningConfig
) -> Iterator[np.ndarray]:
    anchor_ids, anchor_labels, left = tiling.side(anchors)
    ids, labels, right = tiling.side(rows.sort_by("vec_id"))
    positives = anchors["positives"].combine_chunks()
    for batch in _iter_anchor_slices(len(anchor_ids), len(ids)):
        anchor_idx = np.repeat(
            np.arange(len(positives[batch])), positives[batch].value_lengths()
        )
        positive_ids, positive_scores = (
            field.to_numpy() for field in positives[batch].flatten().flatten()
        )
        low = -_percent_of(-positive_scores, mining.low_percent)
        high = _percent_of(positive_scores, mining.high_percent)

        scores = tiling.system.inner_products(left[:, batch], right)
        scores = np.where(anchor_labels[batch, None] != labels, scores, _MASKED_SCORE)[
            anchor_idx
        ]
        in_range = (low[:, None] <= scores) & (scores <= high[:, None])
        for pair_idx, row_idx in _iter_top_k(
            np.where(in_range, scores, _MASKED_SCORE), mining.negatives
        ):
            pair_anchor_ids = anchor_ids[batch][anchor_idx[pair_idx]]
            yield np.stack(
                [
                    pair_anchor_ids,
                    positive_ids[pair_idx],
                    positive_scores[pair_idx],
                    ids[row_idx],
                    scores[pair_idx, row_idx],
                ]
            )


def _iter_anchor_slices(n_anchors: int, n_rows: int) -> Iterator[slice]:
    batch_size = max(_SCORES_AT_ONCE // n_rows, 1)
    return (
        slice(start, start + batch_size) for start in range(0, n_anchors, batch_size)
    )


def _percent_of(scores: np.ndarray, percent: int) -> np.ndarray:
    """Return ``floor(scores * percent / 100)`` without computing the full product, which could overflow."""
    quotient, remainder = np.divmod(scores, 100)
    return quotient * percent + remainder * percent // 100


def _iter_top_k(scores: np.ndarray, k: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield row and column indices of each row's top ``k`` scores, one rank at a time. Modifies ``scores`` in place."""
    rows = np.arange(len(scores))
    for _ in range(min(k, scores.shape[1])):
        columns = scores.argmax(axis=1)
        is_valid = scores[rows, columns] != _MASKED_SCORE
        scores[rows, columns] = _MASKED_SCORE
        yield rows[is_valid], columns[is_valid]
