"""Incremental exact deduplication against a persistent index of text digests, using only Spark SQL functions."""

from functools import reduce
from hashlib import sha256
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from alphaloom.llm.documents import (
    WHITESPACE_PATTERN,
    ensure_unique_ids,
    text_or_empty,
    exclude_by_ids,
)
from alphaloom.llm.groups import add_group_aggregates
from alphaloom.session import temporary_conf, get_shuffle_partitions
from alphaloom.sources.storage import Location, materialize, materialize_with_cleanup

DIGEST_COLUMN = "text_sha256"

# Lets a sort-merge join reuse the on-disk sort order of single-file buckets.
_BUCKET_ORDERING_CONF = "spark.sql.legacy.bucketedTableScan.outputOrdering"
# Target entries per write task, so a small layer is written by fewer tasks than it has buckets.
_MIN_ENTRIES = 5000


class DigestIndex:
    """A Parquet-backed index that maps the digest of each distinct text seen so far to its canonical document id.

    The index consists of LSM-style layers, each bucketed by digest with one sorted file per bucket. An incoming batch
    is shuffled to match the bucketing, so the index itself is never shuffled or sorted for a lookup, regardless of its
    size. A batch's new digests form a new layer, which is compacted with preceding layers less than twice its size.
    This limits the index to log2(texts) layers, and each digest is rewritten about that many times.

    The number of ``buckets`` defaults to the number of shuffle partitions. It is fixed when the index is created and
    stored in its metadata. Concurrent writers are not supported.
    """

    def __init__(self, folder: Location, buckets: int | None = None):
        self._spark, self._folder = folder.spark, folder
        metadata_file = folder / "_index.json"
        if not metadata_file.exists():
            metadata_file.write_json(
                {"buckets": buckets or get_shuffle_partitions(self._spark)}
            )
        self.buckets = metadata_file.read_json()["buckets"]
        if buckets not in (None, self.buckets):
            raise ValueError(
                f"the index at {folder.path} has {self.buckets} buckets, not {buckets}"
            )
        (folder / "digests").make_folder()

    def entries(self) -> DataFrame:
        """Return all index entries as ``text_sha256`` and ``keep_id``."""
        return reduce(
            DataFrame.union,
            (self._spark.table(self._table(name)) for name in self._layers()),
        )

    def unseen(self, texts: DataFrame) -> DataFrame:
        """Return the rows of ``texts`` (one per digest) that are not in the index, without adding them."""
        layers = self._files_of(self._touched(texts))
        bucketed = texts.repartition(self.buckets, DIGEST_COLUMN)
        return reduce(
            lambda acc, layer: acc.join(layer, DIGEST_COLUMN, "left_anti"),
            layers,
            bucketed,
        )

    def known(self, texts: DataFrame) -> DataFrame:
        """Look up ``texts`` (one row per digest) in a single index scan and materialize the matching entries."""
        bucket_ids = self._touched(texts)
        bucketed = texts.select(DIGEST_COLUMN).repartition(self.buckets, DIGEST_COLUMN)
        matched = reduce(
            DataFrame.union,
            (
                bucketed.join(layer, DIGEST_COLUMN)
                for layer in self._files_of(bucket_ids)
            ),
        )
        with temporary_conf(self._spark, _BUCKET_ORDERING_CONF, "true", force=True):
            return materialize(matched.coalesce(max(len(bucket_ids), 1)))

    def superseded_folders(self) -> list[str]:
        """Return the paths of inactive layers. They are retained because existing readers may still need them."""
        stored_layers = {
            name for name in self._folder.entries() if name.startswith("digests")
        }
        return [
            (self._folder / name).path
            for name in sorted(stored_layers - self._layers().keys())
        ]

    def add(self, docs: DataFrame) -> DataFrame:
        """Append the new digests from ``docs`` to the index and map each document to its canonical document.

        Texts are duplicates if they are identical after removing ASCII whitespace, so NULL, empty and blank texts
        are all equal. An already indexed document remains canonical. Among new duplicates, the longest is kept, with
        ties broken by smallest id. The operation is idempotent: retrying a batch, e.g. after a failure, leaves the
        index unchanged and returns the same result. NULL and duplicate ids are handled by ``ensure_unique_ids``.
        Texts are never truncated, other columns are ignored, and an empty batch returns no rows.

        Returns ``doc_id``, ``keep_id``, ``group_size`` (copies of the text in this batch), ``kept`` and
        ``text_sha256``.
        """
        text = text_or_empty()
        digest = F.sha2(F.regexp_replace(text, WHITESPACE_PATTERN, ""), 256)
        digests = materialize(
            ensure_unique_ids(docs).select(
                "doc_id", digest.alias(DIGEST_COLUMN), F.length(text).alias("n_chars")
            )
        )

        def get_or_insert_entries(texts: DataFrame) -> DataFrame:
            # Materialize, or Spark would push the anti-join below the aggregate, skewing a text's copies onto one task.
            texts = materialize(texts)
            existing_entries = self.known(texts)
            new_entries = materialize(
                texts.join(existing_entries.hint("merge"), DIGEST_COLUMN, "left_anti")
            )
            self._append(new_entries.select(DIGEST_COLUMN, "keep_id"))
            return new_entries.unionByName(
                texts.drop("keep_id").join(existing_entries, DIGEST_COLUMN)
            )

        digest_aggs = [
            F.expr("min_by(doc_id, struct(-n_chars, doc_id)) AS keep_id"),
            F.count("*").alias("group_size"),
        ]
        resolved = add_group_aggregates(
            digests, DIGEST_COLUMN, "doc_id", digest_aggs, get_or_insert_entries
        )
        return resolved.selectExpr(
            "doc_id", "keep_id", "group_size", "doc_id = keep_id AS kept", DIGEST_COLUMN
        )

    def _bucket(self) -> Column:
        return F.pmod(F.hash(DIGEST_COLUMN), F.lit(self.buckets))

    def _touched(self, texts: DataFrame) -> list[int]:
        return texts.agg(F.collect_set(self._bucket())).first()[0]

    def _files_of(self, buckets: list[int]) -> list[DataFrame]:
        """Return each layer pruned to ``buckets``, with a sort-merge join hint."""
        # Spark puts the bucket id in the file name and applies file name filters before opening any files.
        bucket_filter = (
            F.regexp_extract("_metadata.file_name", r"_(\d+)\.", 1)
            .cast("int")
            .isin(buckets)
        )
        return [
            self._spark.table(self._table(name)).filter(bucket_filter).hint("merge")
            for name in self._layers()
        ]

    def _append(self, entries: DataFrame) -> None:
        """Write a layer, then commit it with a new manifest. A failure in between leaves the index unchanged."""
        layers = self._layers()
        n_entries = entries.count()
        compacted_tables = []
        if not n_entries:
            return
        while layers and list(layers.values())[-1] < 2 * n_entries:
            layer_name, layer_size = layers.popitem()
            compacted_tables.append(self._table(layer_name))
            n_entries += layer_size
        layer_name = f"digests-{uuid4().hex}"
        versions_dir = self._folder / "versions"
        layer_df = reduce(
            DataFrame.union, map(self._spark.table, compacted_tables), entries
        )
        layer_df = layer_df.repartitionById(
            min(self.buckets, n_entries // _MIN_ENTRIES + 1), self._bucket()
        )
        (self._folder / layer_name).make_folder()
        layer_df.write.insertInto(self._table(layer_name))
        (versions_dir / f"{len(versions_dir.entries()) + 1:012d}.json").write_json(
            layers | {layer_name: n_entries}
        )
        for table in compacted_tables:
            self._spark.sql(f"DROP TABLE {table}")

    def _layers(self) -> dict[str, int]:
        """Return the folder name and entry count of each active layer, oldest first."""
        versions_dir = self._folder / "versions"
        latest_manifest = max(
            (entry for entry in versions_dir.entries() if entry.endswith(".json")),
            default=None,
        )
        return (
            (versions_dir / latest_manifest).read_json()
            if latest_manifest
            else {"digests": 0}
        )

    def _table(self, layer: str) -> str:
        """Register a layer in the catalog and return its table name. It is external, so dropping it keeps the files."""
        layer_dir = self._folder / layer
        table = f"digest_index_{sha256(layer_dir.uri.encode()).hexdigest()[:24]}"
        self._spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table} ({DIGEST_COLUMN} string, keep_id bigint) USING parquet "
            f"CLUSTERED BY ({DIGEST_COLUMN}) SORTED BY ({DIGEST_COLUMN}) INTO {self.buckets} BUCKETS LOCATION :path",
            {"path": (layer_dir.parent / layer_dir.name).path},
        )
        return table


def drop_exact_duplicates(docs: DataFrame, index: DigestIndex) -> DataFrame:
    """Add ``docs`` to ``index`` and return the deduplicated documents with all their columns."""
    docs = ensure_unique_ids(docs)
    return exclude_by_ids(
        docs,
        materialize_with_cleanup(
            lambda: index.add(docs).filter("NOT kept").select("doc_id")
        ),
    )
