"""A versioned Parquet table whose updates rewrite only the affected partitions.

Overwriting partitions in place loses rows if the job fails midway. Instead, new data goes to a new directory,
and the update is committed by writing a small version file that maps each partition to its directories. An
interrupted update therefore leaves the table unchanged. Concurrent writers are not supported.
"""

from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass
from itertools import chain
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from alphaloom.functions.columns import quote_identifiers
from alphaloom.operators.cleaning import get_latest_versions
from alphaloom.session import repartition_by_keys, num_tasks_for_rows
from alphaloom.sources.storage import Location, parquet_writer

PARTITION_COLUMN = "part"
_SPLIT_COLUMN = "_piece"

KEYS_PER_BUCKET = 256
_MAX_BUCKETS = 8192
# Maximum number of layers per partition. An append that would exceed it triggers compaction.
MAX_LAYERS = 8


class _Layer(NamedTuple):
    """A directory holding part of a partition, and the approximate number of rows appended to it."""

    folder: str
    size: int = 0


def partition_by_period(time: str, months: int) -> Column:
    """Partition by periods of ``months`` calendar months, for tables whose updates mostly affect recent dates."""
    date_col = F.col(time).cast("date")
    return F.floor((F.year(date_col) * 12 + F.month(date_col) - 1) / months).cast("int")


def partition_by_hash(key: str, buckets: int) -> Column:
    """Hash-partition by ``key`` into ``buckets`` buckets, for tables whose updates replace whole series."""
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")


def get_or_init_bucket_count(
    directory: Location, keys_df: DataFrame, wanted: int | None = None
) -> int:
    """Return the bucket count of the tables in ``directory``, which must never change once data is written.

    The first call persists it: ``wanted`` if given, otherwise a count derived from the distinct rows of ``keys_df``.
    """
    metadata_file = directory / "_buckets.json"
    if not metadata_file.exists():
        metadata_file.write_json(
            wanted
            or min(keys_df.distinct().count() // KEYS_PER_BUCKET + 1, _MAX_BUCKETS)
        )
    buckets = metadata_file.read_json()
    if wanted not in (None, buckets):
        raise ValueError(
            f"{directory.path} was created with {buckets} buckets, not {wanted}"
        )
    return buckets


@dataclass(frozen=True, eq=False)
class PartitionedTable:
    """A partitioned table at ``location``, which reads as empty until the first write.

    Writes require a ``partition`` expression: ``partition_by_period``, ``partition_by_hash``, or both combined as
    ``period * buckets + bucket``.
    """

    location: Location
    schema: str | StructType
    partition: Column | None = None

    def read(self, partitions: Collection[int] | None = None) -> DataFrame:
        """Return a snapshot of all partitions or the given ones; later updates don't affect the result."""
        manifest = self._current()[1]
        return self._open(
            chain(
                *(
                    manifest[part]
                    for part in manifest
                    if partitions is None or part in partitions
                )
            )
        )

    def read_by_age(self) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Return the single-layer partitions, the base layers of the other partitions, and their delta layers."""
        partition_layers = self._current()[1].values()
        return (
            self._open(layers[0] for layers in partition_layers if len(layers) == 1),
            self._open(layers[0] for layers in partition_layers if len(layers) > 1),
            self._open(layer for layers in partition_layers for layer in layers[1:]),
        )

    def version(self) -> int:
        """Return the number of committed updates."""
        return self._current()[0]

    def partitions(self) -> set[int]:
        """Return the non-empty partitions."""
        return set(self._current()[1])

    def partitions_of(self, rows: DataFrame) -> set[int]:
        """Return the partitions that ``rows`` belong to, collecting at most one value per period or bucket."""
        return set(rows.agg(F.collect_set(self.partition)).first()[0])

    def sizes_of(self, rows: DataFrame, weight: str = "1") -> dict[int, int]:
        """Return the count of ``rows`` per partition, weighted by the SQL expression ``weight``."""
        return dict(rows.groupBy(self.partition).agg(F.sum(F.expr(weight))).collect())

    def overwrite(self, partitions: Collection[int], rows: DataFrame) -> None:
        """Overwrite ``partitions`` with ``rows``, which may also create new partitions."""
        version, manifest = self._current()
        retained = {
            part: layers for part, layers in manifest.items() if part not in partitions
        }
        written = {
            part: [_Layer(directory)]
            for part, directory in self._write(self._placed(rows)).items()
        }
        if retained.keys() & written.keys():
            raise ValueError(
                f"rows fall in partitions not named for overwriting: {retained.keys() & written.keys()}"
            )
        self._commit(version + 1, retained | written)

    def append(
        self,
        rows: DataFrame,
        sizes: Mapping[int, int],
        compact: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Append ``rows`` as a new layer in each affected partition. ``sizes`` holds their counts, as from ``sizes_of``.

        A partition is compacted only when it has too many layers: the newest are merged until the next is more than
        twice their combined size. All written rows pass through ``compact``, which may drop superseded ones.
        """
        self._append(rows, sizes, lambda df, _: self._placed(compact(df)))

    def append_latest(
        self,
        rows: DataFrame,
        sizes: Mapping[int, int],
        keys: Sequence[str],
        version_col: str,
    ) -> None:
        """Like ``append``, keeping the highest ``version_col`` per key. The partition must depend only on ``keys``.

        Partitioning and deduplication share a single shuffle. Large partitions are split by key hash.
        """

        def deduplicate(df: DataFrame, total_sizes: Mapping[int, int]) -> DataFrame:
            num_splits = F.lit(1)
            if split_counts := {
                part: num_tasks_for_rows(size)
                for part, size in total_sizes.items()
                if num_tasks_for_rows(size) > 1
            }:
                split_count_map = F.map_from_arrays(
                    F.lit(list(split_counts)), F.lit(list(split_counts.values()))
                )
                num_splits = F.coalesce(
                    F.try_element_at(split_count_map, self.partition), num_splits
                )
            split_df = df.withColumns(
                {
                    PARTITION_COLUMN: self.partition,
                    _SPLIT_COLUMN: F.pmod(
                        F.xxhash64(*quote_identifiers(keys)), num_splits
                    ),
                }
            )
            partitioned_df = repartition_by_keys(
                split_df,
                [PARTITION_COLUMN, _SPLIT_COLUMN],
                num_tasks_for_rows(sum(total_sizes.values())),
            )
            latest_df = get_latest_versions(
                partitioned_df, [PARTITION_COLUMN, _SPLIT_COLUMN, *keys], version_col
            )
            return latest_df.drop(_SPLIT_COLUMN).sortWithinPartitions(
                PARTITION_COLUMN, *quote_identifiers(keys)
            )

        self._append(rows, sizes, deduplicate)

    def _append(
        self,
        rows: DataFrame,
        sizes: Mapping[int, int],
        place: Callable[[DataFrame, Mapping[int, int]], DataFrame],
    ) -> None:
        (version, manifest), sizes, layers_to_merge = self._current(), dict(sizes), []
        for part in sizes:
            layers = manifest.get(part, [])
            needs_compaction = len(layers) >= MAX_LAYERS
            while (
                needs_compaction
                and layers
                and (len(layers) >= MAX_LAYERS or layers[-1].size <= 2 * sizes[part])
            ):
                layers_to_merge.append(layers.pop())
                sizes[part] += layers_to_merge[-1].size
        for part, directory in self._write(
            place(self._open(layers_to_merge).unionByName(rows), sizes)
        ).items():
            manifest[part] = [*manifest.get(part, []), _Layer(directory, sizes[part])]
        self._commit(version + 1, manifest)

    def replace(
        self,
        scope: DataFrame,
        rows: DataFrame,
        partitions: Collection[int] | None = None,
    ) -> None:
        """Delete the stored rows that match ``scope`` on all of its columns, and insert ``rows``.

        This applies inserts, updates and deletes in a single idempotent commit. Pass the
        ``partitions`` of ``scope`` if they are already known.
        """
        if partitions is None:
            partitions = self.partitions_of(scope)
        if partitions:
            unchanged_df = self.read(partitions).join(scope, scope.columns, "left_anti")
            self.overwrite(partitions, unchanged_df.unionByName(rows))

    def superseded_folders(self) -> list[str]:
        """Return the directories the table no longer references. They are retained for readers of older versions."""
        data_dir = self.location / "data"
        referenced_dirs = {
            layer.folder for layer in chain(*self._current()[1].values())
        }
        all_dirs = [
            f"data/{write_id}/{entry}"
            for write_id in data_dir.entries()
            for entry in _list_partition_dirs(data_dir / write_id)
        ]
        return [
            (self.location / directory).path
            for directory in all_dirs
            if directory not in referenced_dirs
        ]

    def _open(self, layers: Iterable[_Layer]) -> DataFrame:
        paths = [(self.location / layer.folder).path for layer in layers]
        df = self.location.spark.read.schema(self.schema).parquet(*paths)
        # limit(0) lets the optimizer prune the empty relation from downstream plans.
        return df if paths else df.limit(0)

    def _placed(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn(PARTITION_COLUMN, self.partition).hint(
            "rebalance", PARTITION_COLUMN
        )

    def _write(self, partitioned_df: DataFrame) -> dict[int, str]:
        """Write ``partitioned_df`` to a new, uncommitted directory and return each partition's relative path."""
        write_dir = f"data/{uuid4().hex}"
        parquet_writer(partitioned_df).partitionBy(PARTITION_COLUMN).save(
            (self.location / write_dir).path
        )
        return {
            int(entry.partition("=")[2]): f"{write_dir}/{entry}"
            for entry in _list_partition_dirs(self.location / write_dir)
        }

    def _commit(self, version: int, manifest: Mapping[int, list[_Layer]]) -> None:
        (self.location / "versions" / f"{version:012d}.json").write_json(manifest)

    def _current(self) -> tuple[int, dict[int, list[_Layer]]]:
        """Return the latest version number and its manifest, which maps each partition to its layers, oldest first."""
        versions_dir = self.location / "versions"
        latest_file = max(
            (entry for entry in versions_dir.entries() if entry.endswith(".json")),
            default=None,
        )
        if latest_file is None:
            return 0, {}
        # Legacy version files store a single directory per partition instead of a list of layers.
        return int(latest_file.removesuffix(".json")), {
            int(part): (
                [_Layer(layers)]
                if isinstance(layers, str)
                else [_Layer(*layer) for layer in layers]
            )
            for part, layers in (versions_dir / latest_file).read_json().items()
        }


def _list_partition_dirs(directory: Location) -> list[str]:
    return [
        entry
        for entry in directory.entries()
        if entry.startswith(f"{PARTITION_COLUMN}=")
    ]
