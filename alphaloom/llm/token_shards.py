"""Store a tokenized corpus as wavelet-matrix shards that support both training reads and token search.

Each task writes uniquely named shard files. A manifest table, written last, lists only the files from successful
attempts, so losing an executor can only leave orphaned files behind. The folder must be on a file system that
PyArrow can open from the executors: a shared mount, HDFS, S3 or GCS.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alphaloom.llm.batches import from_binary, to_binary
from alphaloom.llm.documents import select_document_texts
from alphaloom.llm.groups import add_start_offsets
from alphaloom.llm.tokenizing import Encoding, tokenize_batches
from alphaloom.llm.wavelet import ShardReader, encode_shard
from alphaloom.session import get_shuffle_partitions
from alphaloom.sources.storage import Location, materialize, read_table, write_table

_DOCS_PER_BATCH = 1000


@dataclass(frozen=True)
class TokenShards:
    """Token shards stored in ``folder``. Positions are global token offsets, with documents ordered by ``doc_id``."""

    folder: Location

    def write(
        self, docs: DataFrame, encoding: Encoding, shard_tokens: int = 1 << 23
    ) -> None:
        """Tokenize and write all documents in ``doc_id`` order, replacing any existing corpus on completion.

        A shard is closed once it reaches ``shard_tokens``; documents are never split across shards. Empty or NULL
        text produces only the EOS token. Missing and duplicate ids are handled as in ``ensure_unique_ids``, and other
        columns are ignored.
        """
        shards_dir = self.folder / "shards"
        shards_dir.make_folder()
        uri = shards_dir.uri

        def write_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            file_system, path = FileSystem.from_uri(uri)
            for shard in _rebatch_into_shards(
                tokenize_batches(batches, encoding), shard_tokens
            ):
                file_name = f"{uuid4().hex}.wavelet"
                doc_ids = shard["doc_id"].to_numpy()
                ids, offsets = from_binary(
                    shard["ids"].combine_chunks(), encoding.dtype
                )
                with file_system.open_output_stream(f"{path}/{file_name}") as file:
                    n_bytes = file.write(
                        encode_shard(doc_ids, offsets, ids, encoding.bits)
                    )
                stats = {
                    "n_docs": [len(doc_ids)],
                    "n_tokens": [len(ids)],
                    "n_bytes": [n_bytes],
                }
                yield pa.record_batch(
                    {"file": [file_name], "first_doc_id": doc_ids[:1]} | stats
                )

        texts = select_document_texts(docs)
        sorted_texts = texts.repartitionByRange(
            get_shuffle_partitions(docs.sparkSession), "doc_id"
        ).sortWithinPartitions("doc_id")
        schema = "file string, first_doc_id bigint, n_docs bigint, n_tokens bigint, n_bytes bigint"
        shard_metadata = materialize(sorted_texts.mapInArrow(write_shards, schema))
        write_table(
            add_start_offsets(shard_metadata, "first_doc_id", "n_tokens"),
            self.folder / "manifest",
        )

    def manifest(self) -> DataFrame:
        """Return ``file``, ``first_doc_id``, ``n_docs``, ``n_tokens``, ``n_bytes`` and ``start`` for each shard."""
        return read_table(self.folder / "manifest")

    def documents(self) -> DataFrame:
        """Return ``doc_id``, ``start``, ``n_tokens`` and ``ids`` (little-endian unsigned 32-bit integers)."""

        def read_documents(shard: ShardReader, shard_start: int) -> Iterator[dict]:
            ids = shard.decode()
            for start, end in pairwise(
                [*range(0, len(shard.doc_ids), _DOCS_PER_BATCH), len(shard.doc_ids)]
            ):
                offsets = shard.doc_bounds[start : end + 1]
                yield {
                    "doc_id": shard.doc_ids[start:end],
                    "start": shard_start + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": to_binary(
                        ids[offsets[0] : offsets[-1]].astype("<u4"),
                        offsets - offsets[0],
                    ),
                }

        return self._ask(
            self.manifest(),
            read_documents,
            "doc_id bigint, start bigint, n_tokens bigint, ids binary",
        )

    def tokens_between(self, start: int, end: int) -> DataFrame:
        """Return ``position`` and ``token_id`` for each position in ``[start, end)``."""

        def read_tokens(shard: ShardReader, shard_start: int) -> Iterator[dict]:
            local_positions = np.arange(
                max(start - shard_start, 0), min(end - shard_start, shard.n_tokens)
            )
            for positions in np.array_split(
                local_positions, len(local_positions) // 500_000 + 1
            ):
                yield {
                    "position": shard_start + positions,
                    "token_id": shard.access(positions),
                }

        overlapping_shards = self.manifest().filter(
            (F.col("start") < end) & (F.col("start") + F.col("n_tokens") > start)
        )
        return self._ask(
            overlapping_shards, read_tokens, "position bigint, token_id bigint"
        )

    def counts(self, token_ids: Sequence[int]) -> DataFrame:
        """Return ``token_id`` and ``occurrences`` for each of ``token_ids``, without decoding any document."""
        unique_ids = sorted(set(token_ids))

        def count_tokens(shard: ShardReader, _: int) -> Iterator[dict]:
            token_counts = [shard.count(token_id) for token_id in unique_ids]
            yield {
                "token_id": np.array(unique_ids, np.int64),
                "occurrences": np.array(token_counts, np.int64),
            }

        shard_counts = self._ask(
            self.manifest(), count_tokens, "token_id bigint, occurrences bigint"
        )
        return shard_counts.groupBy("token_id").agg(
            F.sum("occurrences").alias("occurrences")
        )

    def occurrences(self, token_id: int) -> DataFrame:
        """Return ``doc_id``, ``offset`` (within the document) and ``position`` for each occurrence of ``token_id``."""

        def find_occurrences(shard: ShardReader, shard_start: int) -> Iterator[dict]:
            positions = shard.occurrences(token_id)
            doc_indices = np.searchsorted(shard.doc_bounds, positions, side="right") - 1
            offsets = positions - shard.doc_bounds[doc_indices]
            yield {
                "doc_id": shard.doc_ids[doc_indices],
                "offset": offsets,
                "position": shard_start + positions,
            }

        return self._ask(
            self.manifest(),
            find_occurrences,
            "doc_id bigint, offset bigint, position bigint",
        )

    def _ask(
        self,
        shards: DataFrame,
        query_fn: Callable[[ShardReader, int], Iterator[dict]],
        schema: str,
    ) -> DataFrame:
        """Run ``query_fn(reader, shard_start)`` for each shard on the executors and return the columns it yields."""
        uri = (self.folder / "shards").uri

        def query_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            file_system, path = FileSystem.from_uri(uri)
            for batch in batches:
                for entry in batch.to_pylist():
                    with file_system.open_input_file(f"{path}/{entry['file']}") as file:
                        yield from map(
                            pa.record_batch, query_fn(ShardReader(file), entry["start"])
                        )

        partitioned = shards.select("file", "start").repartitionByRange(
            get_shuffle_partitions(self.folder.spark), "start"
        )
        return partitioned.mapInArrow(query_partition, schema)


def _rebatch_into_shards(
    batches: Iterator[pa.RecordBatch], shard_tokens: int
) -> Iterator[pa.Table]:
    """Buffer documents and yield a table whenever it reaches ``shard_tokens``. The last table may be smaller."""
    buffer, remaining = [], shard_tokens
    for batch in batches:
        while batch.num_rows:
            cumulative_tokens = np.cumsum(batch["n_tokens"].to_numpy())
            n_rows = min(
                np.searchsorted(cumulative_tokens, remaining) + 1, batch.num_rows
            )
            buffer.append(batch.slice(0, n_rows))
            batch = batch.slice(n_rows)
            remaining = remaining - cumulative_tokens[n_rows - 1]
            if remaining <= 0:
                yield pa.Table.from_batches(buffer)
                buffer, remaining = [], shard_tokens
    if buffer:
        yield pa.Table.from_batches(buffer)
