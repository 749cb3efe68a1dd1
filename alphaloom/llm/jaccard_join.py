"""Jaccard similarity self-join on word n-grams, and the resulting near-duplicate clusters.

Documents with identical shingle sets are first deduplicated to one representative. ``chosen_path`` builds candidate
groups from the representatives, and each group is compared exactly in tiles of bounded size. A pair that appears in
several groups is counted only in the first. Links can therefore be counted and reduced to spanning trees within each
tile, so clustering never shuffles or stores the pairs. For a group too large for one tile, ``families`` computes the
links among documents close to the group's centroid; only pairs involving another document are compared by full text.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alphaloom.llm.batches import slice_batches, limit_batch_bytes
from alphaloom.llm.chosen_path import (
    NUM_MINHASHES,
    SimilarityConfig,
    find_candidate_groups,
)
from alphaloom.llm.documents import (
    ensure_unique_ids,
    select_document_texts,
    filter_by_ids,
    exclude_by_ids,
)
from alphaloom.llm.families import LINKS_SCHEMA, Families, find_families
from alphaloom.llm.groups import connected_components, add_group_aggregates
from alphaloom.llm.shingles import (
    label_components,
    compute_minhashes,
    intersection_sizes,
    build_shingle_sets,
)
from alphaloom.llm.tiles import (
    copy_to_tiles,
    estimate_row_load,
    map_tiles,
    partition_assignment_columns,
)
from alphaloom.sources.storage import materialize, materialize_with_cleanup

# Approximate limit on documents per tile side, regardless of how short they are.
_MAX_TILE_DOCUMENTS = 1024

# Builds a tile's output columns from its rows, the left and right row indices of its links, and their similarities.
_TileReporter = Callable[[pa.Table, np.ndarray, np.ndarray, np.ndarray], dict]


@dataclass(frozen=True)
class JaccardJoin:
    """Candidate groups for a corpus, which can be verified to produce similar ``pairs`` or clusters (``classes``).

    Texts are split on ASCII whitespace, and only A-Z are lowercased. A text with fewer words than the shingle size
    becomes a single shingle, so it matches only texts with the same words; NULL, empty and blank texts match each
    other. The similarity threshold is inclusive. Missing and duplicate ids are handled as in ``ensure_unique_ids``.
    Long texts are not truncated, and other columns are ignored.
    """

    search: SimilarityConfig
    _texts: DataFrame
    _digests: DataFrame
    _members: DataFrame

    @classmethod
    def prepare(
        cls, docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
    ) -> "JaccardJoin":
        """Compute MinHash sketches and generate the candidate groups."""
        texts = select_document_texts(docs)
        with limit_batch_bytes(docs.sparkSession):
            sketches = materialize(_compute_sketches(texts, config))
            members = materialize_with_cleanup(lambda: _candidates(sketches, config))
        return cls(config, texts, sketches.select("doc_id", "digest"), members)

    def membership(self) -> DataFrame:
        """Return each ``doc_id`` with its ``representative_id``, the smallest id with the same shingle set."""
        with_representative = add_group_aggregates(
            self._digests,
            "digest",
            "doc_id",
            [F.min("doc_id").alias("representative_id")],
        )
        return with_representative.drop("digest")

    def pairs(self) -> DataFrame:
        """Return each similar pair of representatives once, as ``left_id`` < ``right_id`` with their ``similarity``.

        Only candidates in the same cluster are compared. Large clusters produce many pairs; ``classes`` is cheaper.
        """

        def report_pairs(
            tile: pa.Table,
            left: np.ndarray,
            right: np.ndarray,
            similarities: np.ndarray,
        ) -> dict:
            pair_ids = np.sort(
                tile["doc_id"].to_numpy()[np.stack([left, right])], axis=0
            )
            return {
                "left_id": pair_ids[0],
                "right_id": pair_ids[1],
                "similarity": similarities,
            }

        clustered = self._members.join(
            materialize_with_cleanup(self.components), "doc_id"
        )
        clustered = clustered.withColumn(
            "anchor", F.xxhash64("anchor", "class_id")
        ).drop("class_id", "kept")
        members = add_group_aggregates(
            clustered, "anchor", "doc_id", [F.count("*").alias("size")]
        ).filter("size > 1")
        intra_cluster_join = replace(self, _members=materialize(members.drop("size")))
        return intra_cluster_join._verify(
            Families.none(members),
            report_pairs,
            "left_id bigint, right_id bigint, similarity double",
        )

    def classes(self) -> DataFrame:
        """Return ``doc_id``, ``class_id``, ``n_links`` and ``kept`` for each document.

        ``class_id`` is the smallest id in the document's connected component, and ``kept`` is true only for that id.
        ``n_links`` is the number of other documents directly similar to this one, including exact duplicates.
        """
        return self._classify(count_links=True)

    def components(self) -> DataFrame:
        """Return ``classes`` without ``n_links``, which avoids most comparisons within large clusters."""
        return self._classify(count_links=False).drop("n_links")

    def _classify(self, count_links: bool) -> DataFrame:
        def report_links(
            tile: pa.Table, left: np.ndarray, right: np.ndarray, _: np.ndarray
        ) -> dict:
            ids = tile["doc_id"].to_numpy()
            copies = tile["copies"].to_numpy()
            link_counts = np.zeros(len(ids), np.int64)
            np.add.at(
                link_counts,
                np.concatenate([left, right]),
                copies[np.concatenate([right, left])],
            )
            parents = ids[label_components(len(ids), left, right)]
            return {
                "child": ids[link_counts > 0],
                "parent": parents[link_counts > 0],
                "links": link_counts[link_counts > 0],
            }

        families = find_families(self._texts, self._members, self.search, count_links)
        links = materialize(
            self._verify(families, report_links, LINKS_SCHEMA)
        ).unionByName(families.links)
        roots = connected_components(links.filter("child != parent"))
        link_stats = links.drop("parent").unionByName(roots, allowMissingColumns=True)
        link_stats = link_stats.groupBy("child").agg(
            F.sum("links").alias("links"), F.min("parent").alias("root")
        )

        digest_aggs = [F.min("doc_id").alias("child"), F.count("*").alias("copies")]
        docs = add_group_aggregates(
            self._digests,
            "digest",
            "doc_id",
            digest_aggs,
            lambda df: df.join(link_stats, "child", "left"),
        )
        return docs.selectExpr(
            "doc_id",
            "coalesce(root, child) AS class_id",
            "copies - 1 + coalesce(links, 0) AS n_links",
            "doc_id = coalesce(root, child) AS kept",
        )

    def _verify(
        self, families: Families, reporter: _TileReporter, schema: str
    ) -> DataFrame:
        """Verify candidate pairs and pass the matches to ``reporter``, excluding pairs within the same family."""
        config = self.search
        tiles = _replicate_to_tiles(
            self._texts, _assign_partitions(self._members, families, config.tile_bytes)
        )
        return map_tiles(
            tiles,
            lambda tile, left, right: reporter(
                tile, *_find_similar_pairs(tile, left, right, config)
            ),
            schema,
        )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster, preserving all columns."""
    docs = ensure_unique_ids(docs)
    duplicates = materialize_with_cleanup(
        lambda: JaccardJoin.prepare(docs, config).components().filter("NOT kept")
    )
    return exclude_by_ids(docs, duplicates)


def _compute_sketches(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return each document's size in bytes, shingle set digest and MinHash signature (``tokens``)."""
    multipliers = (
        np.random.default_rng(config.seed).integers(
            0, 1 << 32, NUM_MINHASHES, np.uint32
        )
        | 1
    )

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            shingle_sets = build_shingle_sets(batch["text"], config.shingle_words)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_bytes": batch["n_bytes"],
                    "digest": [
                        xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets
                    ],
                    "tokens": [
                        compute_minhashes(shingles, multipliers).view(np.int32)
                        for shingles in shingle_sets
                    ],
                }
            )

    with_size = texts.withColumn("n_bytes", F.octet_length("text"))
    return with_size.mapInArrow(
        sketch_batches, "doc_id bigint, n_bytes int, digest binary, tokens array<int>"
    )


def _candidates(sketches: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return candidate groups of representatives, with each member's ``copies`` and ``load``."""
    first_doc = F.min_by(F.struct("doc_id", "n_bytes", "tokens"), "doc_id").alias(
        "first"
    )
    deduplicated = materialize(
        sketches.groupBy("digest")
        .agg(first_doc, F.count("*").alias("copies"))
        .select("first.*", "copies")
    )
    load = estimate_row_load(F.col("n_bytes"), config.tile_bytes, _MAX_TILE_DOCUMENTS)
    return find_candidate_groups(deduplicated, config).join(
        deduplicated.select("doc_id", "copies", load.alias("load")), "doc_id"
    )


def _assign_partitions(
    members: DataFrame, families: Families, tile_bytes: int
) -> DataFrame:
    """Split each group into partitions of bounded size.

    Each member gets its partition index (``part``) and the number of partitions it is compared with (``meets``).
    A group's core is its largest family, and groups consisting only of their core are dropped. ``family`` may be NULL.
    """
    members = members.join(families.members, "doc_id", "left")
    family_loads = (
        members.filter("family IS NOT NULL")
        .groupBy("anchor", "family")
        .agg(F.sum("load").alias("load"))
    )
    cores = family_loads.groupBy("anchor").agg(
        F.max(F.struct("load", "family")).alias("core")
    )
    core_load = F.coalesce("core.load", F.lit(0))

    def join_and_filter_cores(groups: DataFrame) -> DataFrame:
        return groups.join(cores, "anchor", "left").filter(F.col("total") > core_load)

    members = add_group_aggregates(
        members,
        "anchor",
        "doc_id",
        [F.sum("load").alias("total")],
        join_and_filter_cores,
    )
    partition_cols = partition_assignment_columns(
        F.col("family") == F.col("core.family"), core_load, F.col("total"), tile_bytes
    )
    return members.select("doc_id", "copies", "family", "anchor", *partition_cols)


def _replicate_to_tiles(texts: DataFrame, layout: DataFrame) -> DataFrame:
    """Replicate each member's text to one tile for each partition it is compared with."""
    # The list is bounded because a document belongs to at most one group per Chosen Path branch it follows.
    groups = F.collect_list(F.struct("anchor", "part", "meets")).alias("groups")
    candidates = materialize(layout.groupBy("doc_id", "copies", "family").agg(groups))

    candidate_texts = (
        filter_by_ids(texts, candidates)
        .join(candidates, "doc_id")
        .withColumn("anchors", F.col("groups.anchor"))
    )
    return copy_to_tiles(
        candidate_texts.select(
            "doc_id", "copies", "family", "text", "anchors", F.inline("groups")
        )
    )


def _find_similar_pairs(
    tile: pa.Table, left: np.ndarray, right: np.ndarray, config: SimilarityConfig
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row indices and similarity of each similar pair not reported by another tile or a family."""
    if not len(left) or not len(right):
        return left[:0], right[:0], np.empty(0)

    def count_overlaps(sets: list[np.ndarray]) -> np.ndarray:
        return (
            intersection_sizes(sets, sets)
            if left is right
            else intersection_sizes([sets[i] for i in left], [sets[i] for i in right])
        )

    shingle_sets = build_shingle_sets(
        tile["text"].combine_chunks(), config.shingle_words
    )
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    n_shared = count_overlaps(shingle_sets)
    similarity = n_shared / (sizes[left, None] + sizes[right] - n_shared)
    anchor = tile["anchor"][0].as_py()
    in_earlier_group = (
        count_overlaps(
            [anchors[anchors < anchor] for anchors in tile["anchors"].to_numpy()]
        )
        > 0
    )
    family_codes = (
        tile["family"]
        .combine_chunks()
        .dictionary_encode()
        .indices.fill_null(-1)
        .to_numpy()
    )
    same_family = (family_codes[left, None] == family_codes[right]) & (
        family_codes[right] >= 0
    )
    is_link = (similarity >= config.threshold) & ~in_earlier_group & ~same_family
    rows, columns = np.nonzero(np.triu(is_link, 1) if left is right else is_link)
    return left[rows], right[columns], similarity[rows, columns]
