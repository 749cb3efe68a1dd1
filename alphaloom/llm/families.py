"""Exact similarity links within a large group of similar texts, without pairwise comparison of the full texts.

A group's centroid (the ``centre`` column, of size c) is the set of shingles found in most of its members, and the
members close to it form a family. Each member is encoded as a diff: the m centroid shingles it is missing and the e
extra shingles it has. Two members with d diff entries in common have a Jaccard similarity of
(c - m1 - m2 + d) / (c + e1 + e2 - d). This allows three optimizations:

* For shingles unique to one member, only the count matters. Members that are otherwise identical form one variant
  and have the same links. Any number of pages generated from one template collapse to a few variants.
* Similarity is lowest at d = 0. Variants close enough to the centroid that this lower bound meets the threshold form
  a core, whose members do not need to be compared with each other.
* A variant with too many unique shingles cannot match any other and is pruned. This removes texts that only share a
  passage. The remaining variants are compared by their small diffs instead of their full texts.

The results are correct for any centroid. A poor centroid only increases the number of comparisons.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from alphaloom.llm.batches import from_binary
from alphaloom.llm.chosen_path import SimilarityConfig
from alphaloom.llm.documents import filter_by_ids
from alphaloom.llm.groups import add_group_aggregates
from alphaloom.llm.shingles import (
    label_components,
    intersection_sizes,
    build_shingle_sets,
)
from alphaloom.llm.tiles import (
    copy_to_tiles,
    estimate_row_load,
    map_tiles,
    partition_assignment_columns,
)
from alphaloom.session import repartition_by_keys
from alphaloom.sources.storage import materialize

LINKS_SCHEMA = "child bigint, parent bigint, links bigint"

_PARTITION_KEYS = ["anchor", "part"]
_DIFFS_SCHEMA = "anchor bigint, doc_id bigint, copies bigint, centre bigint, missing array<bigint>, extra array<bigint>"

# Approximate limit on variants per tile side. The left side is compared with the right in small batches of rows.
_MAX_TILE_VARIANTS = 4096
_ROWS_AT_ONCE = 256
# A text is excluded from the family if its diff is larger than this multiple of the centroid size.
_MAX_DIFF_SIZE = 4


@dataclass(frozen=True)
class Families:
    """Family ``members`` (``doc_id``, ``family``) and the similarity ``links`` within each family.

    Each row of ``links`` connects ``child`` to a ``parent`` with an equal or smaller id. Summing the ``links`` column
    by child gives the total number of copies of all other members that are similar to that child.
    """

    members: DataFrame
    links: DataFrame

    @classmethod
    def none(cls, candidates: DataFrame) -> "Families":
        """Return an empty result, so that every pair of ``candidates`` still has to be compared."""
        empty_df = candidates.limit(0)
        links = empty_df.selectExpr(
            "doc_id AS child", "doc_id AS parent", "copies AS links"
        )
        return cls(empty_df.selectExpr("doc_id", "doc_id AS family"), links)


def find_families(
    texts: DataFrame,
    candidates: DataFrame,
    config: SimilarityConfig,
    count_links: bool = True,
) -> Families:
    """Find a family and its links in each group too large for one tile, using only each document's largest group.

    ``candidates`` is a materialized DataFrame of ``anchor``, ``doc_id``, ``copies`` and ``load`` (the row's size in a
    tile, in bytes). If ``count_links`` is false, connectivity is correct but link counts are not, and the core's
    radius doubles.
    """
    num_parts = F.ceil(F.sum("load") / config.tile_bytes).alias("parts")
    oversized = add_group_aggregates(
        candidates,
        "anchor",
        "doc_id",
        [num_parts],
        lambda groups: groups.filter("parts > 1"),
    )
    largest_groups = oversized.groupBy("doc_id", "copies").agg(
        F.max(F.struct("parts", "anchor")).alias("largest")
    )
    part = F.pmod(F.xxhash64("doc_id"), F.col("largest.parts")).alias("part")
    assignments = materialize(
        largest_groups.select("doc_id", "copies", "largest.*", part)
    )
    if assignments.count() == 0:
        return Families.none(candidates)

    members = materialize(
        _assign_variants(
            materialize(_diff_against_centroid(texts, assignments, config))
        )
    )
    representative = F.min_by(
        F.struct("anchor", "doc_id", "centre", "n_missing", "n_extra", "changes"),
        "doc_id",
    )
    variants = members.groupBy("variant").agg(
        representative.alias("first"), F.sum("copies").alias("copies")
    )
    variants = materialize(variants.select("variant", "first.*", "copies"))
    variant_links = materialize(
        _link_variants(variants.drop("variant"), config, count_links)
    )
    links = _build_member_links(members, variant_links, config).unionByName(
        variant_links.withColumn("links", F.lit(0))
    )
    return Families(
        members.selectExpr("doc_id", "anchor AS family"), materialize(links)
    )


def _diff_against_centroid(
    texts: DataFrame, assignments: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return the centroid size (``centre``) and diff for each document close enough to its group's centroid."""

    def compute_centroid(first_part: pa.Table) -> pa.Table:
        shingle_sets = build_shingle_sets(
            first_part["text"].combine_chunks(), config.shingle_words
        )
        shingles, counts = np.unique(np.concatenate(shingle_sets), return_counts=True)
        centroid = pa.array([shingles[2 * counts > len(shingle_sets)].tobytes()])
        return first_part.select(["anchor", "parts"])[:1].append_column(
            "centre", centroid
        )

    def compute_diffs(docs: pa.Table, centroids: pa.Table) -> pa.Table:
        centroid, missing, extra = (), [], []
        if docs.num_rows and centroids.num_rows:
            centroid, _ = from_binary(centroids["centre"].combine_chunks(), np.uint64)
            for shingle_set in build_shingle_sets(
                docs["text"].combine_chunks(), config.shingle_words
            ):
                missing.append(_shingle_difference(centroid, shingle_set))
                extra.append(_shingle_difference(shingle_set, centroid))
        diffs = docs.select(["anchor", "doc_id", "copies"])[: len(missing)]
        diffs = diffs.append_column(
            "centre", pa.array(np.full(len(missing), len(centroid)))
        )
        for name, shingles in (("missing", missing), ("extra", extra)):
            diffs = diffs.append_column(name, pa.array(shingles, pa.list_(pa.int64())))
        return diffs

    first_parts = _partition_texts(texts, assignments.filter("part = 0")).groupBy(
        _PARTITION_KEYS
    )
    centroids = materialize(
        first_parts.applyInArrow(
            compute_centroid, "anchor bigint, parts bigint, centre binary"
        )
    )
    part_centroids = centroids.select(
        "anchor",
        F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"),
        "centre",
    )
    cogrouped = (
        _partition_texts(texts, assignments)
        .groupBy(_PARTITION_KEYS)
        .cogroup(part_centroids.groupBy(_PARTITION_KEYS))
    )
    return cogrouped.applyInArrow(compute_diffs, _DIFFS_SCHEMA).filter(
        f"size(missing) + size(extra) <= {_MAX_DIFF_SIZE} * centre"
    )


def _assign_variants(diffs: DataFrame) -> DataFrame:
    """Add a ``variant`` hash to each member, keeping diff entries that may be shared and only counting the rest."""
    extra_shingles = diffs.select("doc_id", F.explode("extra").alias("shingle"))
    doc_frequency = [F.count("*").alias("holders")]
    shared = add_group_aggregates(
        extra_shingles,
        "shingle",
        "doc_id",
        doc_frequency,
        lambda shingles: shingles.filter("holders > 1"),
    )
    shared = shared.groupBy("doc_id").agg(F.collect_list("shingle").alias("shared"))
    members = diffs.join(shared, "doc_id", "left").selectExpr(
        "anchor",
        "doc_id",
        "copies",
        "centre",
        "size(missing) AS n_missing",
        "size(extra) AS n_extra",
        "sort_array(concat(missing, coalesce(shared, array()))) AS changes",
    )
    return members.withColumn(
        "variant",
        F.unhex(F.sha2(F.struct("anchor", "n_extra", "changes").cast("string"), 256)),
    )


def _link_variants(
    variants: DataFrame, config: SimilarityConfig, count_links: bool
) -> DataFrame:
    """Return links between variants in the ``Families.links`` format, identifying each variant by its smallest id."""
    n_shingles, n_unique = _shingle_counts()
    variants = variants.filter((n_shingles - n_unique) / n_shingles >= config.threshold)
    diff_stats = F.struct(
        F.col("n_missing") + config.threshold * F.col("n_extra"),
        "doc_id",
        "n_missing",
        "n_extra",
    )
    if count_links:
        in_core = _similarity_lower_bound(diff_stats) >= config.threshold
    else:
        # Connectivity only requires each core variant to be similar to the variant closest to the centroid.
        variants = add_group_aggregates(
            variants, "anchor", "doc_id", [F.min(diff_stats).alias("hub")]
        )
        in_core = (_similarity_lower_bound(F.col("hub")) >= config.threshold) | (
            F.col("doc_id") == F.col("hub.doc_id")
        )
    load = estimate_row_load(
        8 * F.size("changes"), config.tile_bytes, _MAX_TILE_VARIANTS
    )
    group_aggs = [
        F.expr("sum(load) AS total_load"),
        F.expr("sum(if(in_core, load, 0)) AS core_load"),
        F.expr("sum(if(in_core, copies, 0)) AS core_copies"),
        F.expr("min(if(in_core, doc_id, NULL)) AS core_id"),
    ]
    variants = add_group_aggregates(
        variants.withColumns({"in_core": in_core, "load": load}),
        "anchor",
        "doc_id",
        group_aggs,
    )
    core_links = variants.filter("in_core").selectExpr(
        "doc_id AS child", "core_id AS parent", "core_copies - copies AS links"
    )

    partition_cols = partition_assignment_columns(
        F.col("in_core"), F.col("core_load"), F.col("total_load"), config.tile_bytes
    )
    partitioned = variants.select(
        "anchor",
        "doc_id",
        "copies",
        "centre",
        "n_missing",
        "n_extra",
        "changes",
        *partition_cols,
    )
    return core_links.unionByName(
        map_tiles(
            copy_to_tiles(partitioned),
            lambda *args: _compare_variant_tile(*args, config),
            LINKS_SCHEMA,
        )
    )


def _shingle_counts() -> tuple[Column, Column]:
    """Return expressions for a member's total shingle count and the number of shingles unique to it."""
    return F.expr("centre - n_missing + n_extra"), F.expr(
        "n_missing + n_extra - size(changes)"
    )


def _similarity_lower_bound(other: Column) -> Column:
    """Return a variant's minimum similarity to ``other``, reached when their diffs are disjoint."""
    centroid_size = F.col("centre")
    return (centroid_size - F.col("n_missing") - other["n_missing"]) / (
        centroid_size + F.col("n_extra") + other["n_extra"]
    )


def _compare_variant_tile(
    tile: pa.Table, left: np.ndarray, right: np.ndarray, config: SimilarityConfig
) -> dict:
    """Count links between the left and right variants of a tile and reduce them to a spanning forest."""
    column_names = ("doc_id", "copies", "centre", "n_missing", "n_extra", "changes")
    ids, copies, centroid_size, n_missing, n_extra, diffs = (
        tile[name].to_numpy() for name in column_names
    )
    link_counts = np.zeros(len(ids), np.int64)
    roots = np.arange(len(ids))
    for start in range(0, len(left) if len(right) else 0, _ROWS_AT_ONCE):
        rows = left[start : start + _ROWS_AT_ONCE]
        columns = right[start:] if left is right else right
        diff_overlap = intersection_sizes(diffs[rows], diffs[columns])
        n_shared = (
            (centroid_size - n_missing)[rows, None] - n_missing[columns] + diff_overlap
        )
        is_link = (
            n_shared
            / ((centroid_size + n_extra)[rows, None] + n_extra[columns] - diff_overlap)
            >= config.threshold
        )
        if left is right:
            is_link = np.triu(is_link, 1)
        link_counts[rows] += np.einsum("rc,c->r", is_link, copies[columns])
        link_counts[columns] += np.einsum("rc,r->c", is_link, copies[rows])
        row_idx, col_idx = np.nonzero(is_link & (roots[rows, None] != roots[columns]))
        roots = label_components(
            len(ids), roots[rows[row_idx]], roots[columns[col_idx]]
        )[roots]
    return {
        "child": ids[link_counts > 0],
        "parent": ids[roots[link_counts > 0]],
        "links": link_counts[link_counts > 0],
    }


def _build_member_links(
    members: DataFrame, variant_links: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Count each member's links to other variants, plus links within its own variant if those meet the threshold.

    Either kind of link puts all members of a variant in the same connected component.
    """
    inter_variant_links = variant_links.groupBy(F.col("child").alias("parent")).agg(
        F.sum("links").alias("outward")
    )
    variant_aggs = [
        F.min("doc_id").alias("parent"),
        F.sum("copies").alias("all_copies"),
    ]
    members = add_group_aggregates(
        members,
        "variant",
        "doc_id",
        variant_aggs,
        lambda df: df.join(inter_variant_links, "parent", "left"),
    )
    n_shingles, n_unique = _shingle_counts()
    intra_variant_count = F.when(
        (n_shingles - n_unique) / (n_shingles + n_unique) >= config.threshold,
        F.expr("all_copies - copies"),
    ).otherwise(0)
    link_count = intra_variant_count + F.coalesce("outward", F.lit(0))
    return members.select(
        F.col("doc_id").alias("child"), "parent", link_count.alias("links")
    ).filter("links > 0")


def _shingle_difference(shingles: np.ndarray, excluded: np.ndarray) -> np.ndarray:
    """Return the ``shingles`` not in ``excluded``, as signed integers. ``excluded`` must be sorted."""
    return shingles[
        excluded.searchsorted(shingles) == excluded.searchsorted(shingles, "right")
    ].view(np.int64)


def _partition_texts(texts: DataFrame, assignments: DataFrame) -> DataFrame:
    return repartition_by_keys(
        filter_by_ids(texts, assignments).join(assignments, "doc_id"), _PARTITION_KEYS
    )
