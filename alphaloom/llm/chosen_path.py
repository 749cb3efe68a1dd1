"""Candidate generation for a Jaccard self-join using Chosen Path (Christiani, Pagh and Sivertsen, 2018).

Each set is represented by a signature of 64 MinHash tokens. A repetition starts with all sets in one bucket. A bucket
samples, on average, 1 / threshold of the 64 positions and splits into one child per distinct token at each position.
A pair at the threshold therefore shares one child on average, while less similar pairs are pruned. Splitting recurses
until a bucket is small enough for all-pairs comparison. Three rules prevent boilerplate and large duplicate clusters
from causing path explosion:

* The first batch has spare repetitions, and each set drops those that assign it to its largest buckets. A similar
  pair still shares enough paths, while a text that only contains a common passage never splits on it again.
* An oversized bucket whose members are close to one centroid is not split, since they would keep colliding. Buckets
  with the same centroid are merged into one group, which is verified once.
* Additional repetitions, up to the target recall, run only on the sets that are still in oversized buckets at the
  depth covered by the earlier repetitions.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import count, pairwise
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from alphaloom.llm.batches import lengths_to_offsets
from alphaloom.llm.groups import connected_components, add_group_aggregates
from alphaloom.llm.shingles import label_components
from alphaloom.sources.storage import materialize, materialize_temporarily

NUM_MINHASHES = 64
# Each repetition in the first batch starts by splitting on a different signature position.
INITIAL_REPETITIONS = 32

# The first batch retains enough repetitions for paths of this depth, so a second batch is rarely needed.
_EXPECTED_DEPTH = 3
# Stop splitting a bucket once its mean similarity reaches this fraction of the threshold.
_MIN_BUCKET_SIMILARITY = 0.4
# Two buckets share a centroid if their signatures differ in at most this many bits. Unrelated ones differ in about 16.
_MAX_CENTROID_HAMMING_DISTANCE = 5


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for finding pairs whose ``shingle_words``-gram sets have Jaccard similarity of at least ``threshold``.

    Each pair is found with probability at least ``recall``. The other settings only affect performance: buckets of up
    to ``bucket_size`` sets are compared pairwise, and each side of an exact comparison holds about ``tile_bytes`` of
    text.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    recall: float = 0.999
    bucket_size: int = 200
    tile_bytes: int = 2 << 20
    seed: int = 0

    def __post_init__(self) -> None:
        if not (0.2 <= self.threshold <= 1 and 0 < self.recall <= 0.99999):
            raise ValueError(
                "threshold must be from 0.2 to 1, and recall above 0 and up to 0.99999"
            )
        if min(self.shingle_words, self.bucket_size, self.tile_bytes) < 1:
            raise ValueError(
                "shingle_words, bucket_size and tile_bytes must be at least 1"
            )

    def least_agreement(self) -> int:
        """Return the minimum MinHash matches required for exact comparison; uses 10% of the false-negative budget."""
        return int(
            np.searchsorted(
                np.cumsum(self._agreement_chances(NUM_MINHASHES)),
                (1 - self.recall) / 10,
                side="right",
            )
        )

    def spare_runs(self) -> int:
        """Return how many first-batch repetitions each set may drop."""
        feasible = (
            n_spare
            for n_spare in range(INITIAL_REPETITIONS)
            if self._miss(n_spare, 0, _EXPECTED_DEPTH) <= self._allowance(0)
        )
        return max(feasible, default=0)

    def runs_for(self, depth: int, batch: int = 0) -> int:
        """Return how many repetitions must follow the first batch for a pair to survive ``depth`` splits."""
        n_spare = self.spare_runs()
        return next(
            n_extra_reps
            for n_extra_reps in count()
            if self._miss(n_spare, n_extra_reps, depth) <= self._allowance(batch)
        )

    def _allowance(self, batch: int) -> float:
        """Return the false-negative budget for a batch of repetitions: half of what earlier batches left."""
        return 0.9 * (1 - self.recall) / 2 ** (batch + 1)

    def _miss(self, n_spare: int, n_extra_reps: int, depth: int) -> float:
        """Return the probability that a pair at the threshold has enough matches but shares no path of ``depth``."""
        match_rate, (n_branches, p_extra_branch) = np.arange(
            NUM_MINHASHES + 1
        ) / NUM_MINHASHES, divmod(1 / self.threshold, 1)
        p_survive = np.ones(NUM_MINHASHES + 1)
        for _ in range(depth):
            p_child_survive = p_survive
            p_branch_miss = 1 - match_rate * p_survive
            p_survive = 1 - p_branch_miss**n_branches * (
                1 - p_extra_branch + p_extra_branch * p_branch_miss
            )
        initial_matches, remaining_matches = np.ogrid[
            : INITIAL_REPETITIONS + 1, : NUM_MINHASHES - INITIAL_REPETITIONS + 1
        ]
        n_matches = initial_matches + remaining_matches
        n_paths = np.maximum(initial_matches - n_spare, 0)
        p_miss = (1 - p_child_survive[n_matches]) ** n_paths * (
            1 - p_survive[n_matches]
        ) ** n_extra_reps
        p_miss *= n_matches >= self.least_agreement()
        return (
            self._agreement_chances(INITIAL_REPETITIONS)
            @ p_miss
            @ self._agreement_chances(NUM_MINHASHES - INITIAL_REPETITIONS)
        )

    def _agreement_chances(self, n_positions: int) -> np.ndarray:
        """Return the binomial PMF of the number of matches across ``n_positions`` for a pair at the threshold."""
        p = self.threshold
        return np.array(
            [
                comb(n_positions, k) * p**k * (1 - p) ** (n_positions - k)
                for k in range(n_positions + 1)
            ],
            float,
        )


def find_candidate_groups(signatures: DataFrame, search: SimilarityConfig) -> DataFrame:
    """Return ``anchor`` and ``doc_id`` rows such that the documents of a similar pair share an anchor.

    ``signatures`` is a materialized DataFrame of ``doc_id`` and ``tokens``. An anchor is the smallest id in a group of
    candidates that collided in a bucket. Most repetitions find the same groups, so keying them by anchor deduplicates
    most of the work.
    """
    signatures = signatures.select("doc_id", "tokens")
    is_small = F.col("size") <= search.bucket_size
    initial_tokens = signatures.select(
        "doc_id",
        F.posexplode(F.slice("tokens", 1, INITIAL_REPETITIONS)).alias("run", "token"),
    )
    initial_buckets = materialize(
        _drop_singleton_buckets(
            initial_tokens.select("doc_id", F.xxhash64("run", "token").alias("bucket"))
        )
    )
    size_rank = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(F.desc("size"), "bucket")
    )
    paths = (
        initial_buckets.filter(~is_small)
        .withColumn("rank", size_rank)
        .filter(F.col("rank") > search.spare_runs())
    )
    paths = materialize(paths.select("bucket", "doc_id"))
    if paths.count() == 0 and search.runs_for(1) == 0:
        return _group_by_minhash_agreement(
            initial_buckets.filter(is_small), signatures, search
        ).distinct()

    expanded_buckets = reduce(
        DataFrame.unionByName, _expand_paths(paths, signatures, search)
    )
    small_buckets = initial_buckets.unionByName(
        expanded_buckets.select(initial_buckets.columns)
    ).filter(is_small)
    dense_groups = _merge_by_centroid(
        expanded_buckets.filter(~is_small & F.col("alike"))
    )
    return (
        _group_by_minhash_agreement(small_buckets, signatures, search)
        .unionByName(dense_groups)
        .distinct()
    )


def _expand_paths(
    paths: DataFrame, signatures: DataFrame, search: SimilarityConfig
) -> Iterator[DataFrame]:
    """Yield each level of the first batch's remaining ``paths``, then of any further batches needed for recall."""
    n_extra_reps, active_docs = 0, signatures.select("doc_id")
    for batch in count():
        levels = _descend(paths, signatures, search)
        yield from levels
        covered_depth = sum(
            search.runs_for(depth, batch) <= n_extra_reps
            for depth in range(1, len(levels) + 1)
        )
        if covered_depth == len(levels):
            return
        if covered_depth:
            active_docs = _filter_buckets_to_split(levels[covered_depth - 1], search)
        next_reps = range(n_extra_reps, search.runs_for(len(levels) + 1, batch + 1))
        roots = F.array(
            *(
                F.xxhash64(F.lit("root"), F.lit(search.seed), F.lit(rep))
                for rep in next_reps
            )
        )
        paths = _split(
            signatures.join(active_docs, "doc_id", "left_semi").withColumn(
                "bucket", F.explode(roots)
            ),
            search,
        )
        n_extra_reps = next_reps.stop


def _descend(
    paths: DataFrame, signatures: DataFrame, search: SimilarityConfig
) -> list[DataFrame]:
    """Split buckets level by level and return the materialized members of non-singleton buckets at each depth.

    Each set follows many paths, so its tokens are joined in once per depth instead of being shuffled with every path.
    """
    bit_sketch = F.aggregate(
        "tokens",
        F.lit(0).cast("long"),
        lambda acc, token: F.shiftleft(acc, 1) + token.bitwiseAND(1),
    )
    similarity, centroid = _bucket_similarity_aggs()
    bucket_aggs = [
        F.min("doc_id").alias("anchor"),
        (similarity >= _MIN_BUCKET_SIMILARITY * search.threshold).alias("alike"),
        centroid,
    ]

    def build_level(members: DataFrame) -> DataFrame:
        with materialize_temporarily(
            members.select("bucket", "doc_id", "bits")
        ) as materialized:
            return materialize(
                _drop_singleton_buckets(materialized, *bucket_aggs).drop("bits")
            )

    paths = paths.select("bucket", "doc_id")
    with materialize_temporarily(
        signatures.join(paths, "doc_id", "left_semi").withColumn("bits", bit_sketch)
    ) as active_signatures:
        levels = [build_level(paths.join(active_signatures, "doc_id"))]
        while (
            oversized_buckets := _filter_buckets_to_split(levels[-1], search)
        ).count():
            levels.append(
                build_level(
                    _split(oversized_buckets.join(active_signatures, "doc_id"), search)
                )
            )
    return levels


def _drop_singleton_buckets(members: DataFrame, *aggregates: Column) -> DataFrame:
    """Return the members of non-singleton buckets, with each bucket's ``size`` and ``aggregates`` added."""
    bucket_aggs = [F.count("*").alias("size"), *aggregates]
    return add_group_aggregates(
        members,
        "bucket",
        "doc_id",
        bucket_aggs,
        lambda buckets: buckets.filter("size > 1"),
    )


def _filter_buckets_to_split(level: DataFrame, search: SimilarityConfig) -> DataFrame:
    return level.filter((F.col("size") > search.bucket_size) & ~F.col("alike")).select(
        "bucket", "doc_id"
    )


def _split(members: DataFrame, search: SimilarityConfig) -> DataFrame:
    """Assign each member to one child bucket per sampled position, keyed by the member's token at that position."""
    uniform_sample = F.pmod(F.xxhash64("bucket"), F.lit(1 << 30)) / (1 << 30)
    branches = members.withColumn(
        "branch",
        F.explode(F.sequence(F.lit(1), F.floor(1 / search.threshold + uniform_sample))),
    )
    position = F.pmod(F.xxhash64("bucket", "branch"), F.lit(NUM_MINHASHES)).cast("int")
    return branches.withColumn(
        "bucket", F.xxhash64("bucket", "branch", F.get("tokens", position))
    )


def _bucket_similarity_aggs() -> tuple[Column, Column]:
    """Return two aggregates of a bucket's ``bits``: mean pairwise similarity and the centroid signature (``centre``).

    The sketch has one bit per token, and only positions unused by the first split are included. With bits mapped to +1
    or -1, the expected product for two sets equals their similarity. The mean product over all pairs is the square of
    the mean. The centroid signature encodes the signs of the means.
    """
    means = [
        f"(2 * sum(getbit(bits, {position})) / count(*) - 1)"
        for position in range(NUM_MINHASHES - INITIAL_REPETITIONS)
    ]
    similarity = f"({' + '.join(f'pow({mean}, 2)' for mean in means)}) / {len(means)}"
    centroid = " + ".join(
        f"if({mean} > 0, {1 << position}L, 0L)" for position, mean in enumerate(means)
    )
    return F.expr(similarity), F.expr(centroid).alias("centre")


def _merge_by_centroid(dense_buckets: DataFrame) -> DataFrame:
    """Merge overlapping buckets that share a centroid by assigning their members a common ``anchor``."""
    with_primary_bucket = dense_buckets.withColumn(
        "home", F.min(F.struct("anchor", "centre")).over(Window.partitionBy("doc_id"))
    )
    hamming_distance = F.bit_count(F.col("centre").bitwiseXOR(F.col("home.centre")))
    edges = with_primary_bucket.filter(
        hamming_distance <= _MAX_CENTROID_HAMMING_DISTANCE
    ).selectExpr("anchor AS child", "home.anchor AS parent")
    roots = connected_components(edges.filter("child != parent")).withColumnRenamed(
        "child", "anchor"
    )
    members = dense_buckets.select("anchor", "doc_id")
    merged = add_group_aggregates(
        members,
        "anchor",
        "doc_id",
        [],
        lambda groups: groups.join(roots, "anchor", "left"),
    )
    return merged.selectExpr("coalesce(parent, anchor) AS anchor", "doc_id")


def _group_by_minhash_agreement(
    members: DataFrame, signatures: DataFrame, search: SimilarityConfig
) -> DataFrame:
    """Compare signatures pairwise in each small bucket and group those with enough matches by connected component."""
    min_matches = search.least_agreement()

    def compare_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, tokens = batch["members"].flatten().flatten()
            ids = ids.to_numpy()
            tokens = tokens.flatten().to_numpy().reshape(-1, NUM_MINHASHES)
            roots = np.arange(len(ids))
            for start, end in pairwise(
                lengths_to_offsets(batch["members"].value_lengths().to_numpy()).tolist()
            ):
                match_counts = (tokens[start:end, None] == tokens[start:end]).sum(
                    axis=2, dtype=np.uint8
                )
                left, right = np.nonzero(match_counts >= min_matches)
                if len(left) > end - start:
                    roots[start:end] = start + label_components(
                        end - start, left, right
                    )
            has_match = np.bincount(roots)[roots] > 1
            yield pa.record_batch(
                {"anchor": ids[roots[has_match]], "doc_id": ids[has_match]}
            )

    # Many repetitions produce buckets with identical members, so deduplicate them and compare each only once.
    distinct_id_lists = (
        members.groupBy("bucket")
        .agg(F.sort_array(F.collect_list("doc_id")).alias("ids"))
        .select("ids")
        .distinct()
    )
    members = distinct_id_lists.select(
        F.xxhash64("ids").alias("bucket"), F.explode("ids").alias("doc_id")
    ).join(signatures, "doc_id")
    buckets = members.groupBy("bucket").agg(
        F.sort_array(F.collect_list(F.struct("doc_id", "tokens"))).alias("members")
    )
    return buckets.select("members").mapInArrow(
        compare_signatures, "anchor bigint, doc_id bigint"
    )
