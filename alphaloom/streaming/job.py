"""Base classes for append-only and upsert streaming jobs."""

from abc import ABC, abstractmethod

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from alphaloom.operators.cleaning import get_latest_versions
from alphaloom.operators.resample import WEEK
from alphaloom.session import (
    run_concurrently,
    temporary_conf,
    repartition_by_keys,
    num_tasks_for_rows,
)
from alphaloom.sources.keyed_table import KeyedTable
from alphaloom.sources.partitioned_table import (
    PartitionedTable,
    partition_by_hash,
    partition_by_period,
    get_or_init_bucket_count,
)
from alphaloom.sources.storage import Location, materialize_temporarily
from alphaloom.sources.tables import Table

MAX_BYTES_PER_BATCH = 16 * 2**30

# Without a watermark, state is unbounded, so keep it on disk rather than on the executor heap.
_STATE_STORE_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def read_inbox_stream(
    table: Table, inbox_dir: Location, max_bytes_per_batch: int = MAX_BYTES_PER_BATCH
) -> DataFrame:
    """Stream the Parquet files that land anywhere under ``inbox_dir``, using ``table``'s declared schema."""
    reader = inbox_dir.spark.readStream.schema(table.schema)
    return reader.options(
        recursiveFileLookup=True, maxBytesPerTrigger=max_bytes_per_batch
    ).parquet(inbox_dir.path)


def deduplicate_deliveries(stream: DataFrame, id_column: str) -> DataFrame:
    """Deduplicate the stream on ``id_column``. Duplicates can arrive at any time, so the state retains every id.

    Streaming deduplication has no partial aggregation, so a heavily duplicated row would overload one task.
    Each task therefore drops local duplicates before the shuffle, sending only the ids out of the JVM.
    """

    @F.arrow_udf("boolean")
    def is_first_occurrence(ids: pa.Array) -> pa.Array:
        return pc.equal(pc.index_in(ids, ids), np.arange(len(ids)))

    return stream.filter(
        is_first_occurrence.asNondeterministic()(id_column)
    ).dropDuplicates([id_column])


class StreamJob(ABC):
    """A job that streams its ``inputs`` into a table with ``schema``, storing the table and checkpoint in ``folder``."""

    inputs: tuple[Table, ...]
    schema: str

    def __init__(self, folder: Location, buckets: int | None = None) -> None:
        self.folder, self._buckets = folder, buckets

    def start(
        self,
        *streams: DataFrame,
        trigger_interval: str = "",
        partitions: int | None = None,
    ) -> StreamingQuery:
        """Start or resume the query with a ``trigger_interval`` such as ``"1 minute"``, or ``availableNow`` if empty.

        For a stateful job, ``partitions`` is fixed by the first run. It defaults to the shuffle partition count.
        """
        spark = self.folder.spark
        writer = self.writer(*streams).option(
            "checkpointLocation", (self.folder / "checkpoint").path
        )
        with (
            temporary_conf(
                spark,
                "spark.sql.streaming.stateStore.providerClass",
                _STATE_STORE_PROVIDER,
            ),
            temporary_conf(
                spark, "spark.sql.shuffle.partitions", partitions, force=True
            ),
        ):
            return (
                writer.trigger(processingTime=trigger_interval)
                if trigger_interval
                else writer.trigger(availableNow=True)
            ).start()

    def expect(self, symbols_df: DataFrame) -> None:
        """Initialize a new job's bucket count from ``symbols_df``, such as the asset list, rather than its first batch.

        An explicitly configured or previously saved bucket count takes precedence.
        """
        get_or_init_bucket_count(
            self.folder, symbols_df.select("symbol"), self._buckets
        )

    @abstractmethod
    def writer(self, *streams: DataFrame) -> DataStreamWriter:
        """Return the job's stream writer without starting it."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the output table as of the last committed batch."""


class AppendOnlyJob(StreamJob):
    """A job whose output rows never change once written. Spark's file sink commits each batch exactly once."""

    @abstractmethod
    def transform(self, *streams: DataFrame) -> DataFrame:
        """Return the stream of rows to append."""

    def writer(self, *streams: DataFrame) -> DataStreamWriter:
        return (
            self.transform(*streams)
            .writeStream.format("parquet")
            .option("path", (self.folder / "table").path)
        )

    def read(self) -> DataFrame:
        return self.folder.spark.read.schema(self.schema).parquet(
            (self.folder / "table").path
        )


class UpsertJob(StreamJob):
    """A job whose weekly output rows can be updated or deleted by corrections.

    A running aggregate cannot retract a value such as a weekly high. Instead, each batch is appended to a log that is
    eventually compacted to the latest record per ``entry`` key, and each affected ``scope`` (output key) is recomputed
    from its entries. The log and table are both partitioned by period, and by symbol if it is part of the scope, so
    a batch reads only the affected log partitions and, apart from compaction, writes only its own entries and rows.
    Replaying a batch after a failure is idempotent, whether the log, the table or both had been written.
    """

    scope: tuple[str, ...]
    entry: tuple[str, ...]
    delivery_id: str

    def __init__(
        self,
        folder: Location,
        months_per_partition: int = 6,
        buckets: int | None = None,
    ) -> None:
        super().__init__(folder, buckets)
        self._months = months_per_partition

    @abstractmethod
    def entries(self, *streams: DataFrame) -> DataFrame:
        """Return the stream of log entries, including the ``scope``, ``entry`` and ``delivery_id`` columns."""

    @abstractmethod
    def compute(self, current_df: DataFrame) -> DataFrame:
        """Return at most one row per scope in ``current_df``, which holds the latest version of each of its entries."""

    def writer(self, *streams: DataFrame) -> DataStreamWriter:
        return self.entries(*streams).writeStream.foreachBatch(
            lambda batch_df, _: self.apply(batch_df)
        )

    def read(self) -> DataFrame:
        return KeyedTable(self.folder / "table", self.schema, self.scope).read()

    def current_entries(
        self,
        batch_df: DataFrame,
        log_df: DataFrame,
        affected_keys_df: DataFrame,
        min_tasks: int = 0,
    ) -> DataFrame:
        """Return the latest version of each entry in the affected scopes. Other scopes are filtered out first.

        If the scope includes the symbol, rows are repartitioned by scope so that ``compute`` needs no extra shuffle.
        """
        entries_df = batch_df.unionByName(
            log_df.join(affected_keys_df, list(self.scope), "left_semi")
        )
        return self._latest(
            repartition_by_keys(entries_df, self.scope, min_tasks)
            if "symbol" in self.scope
            else entries_df
        )

    def apply(self, batch_df: DataFrame) -> None:
        """Append a micro-batch to the log, and recompute and upsert the affected scopes."""
        with materialize_temporarily(
            batch_df.groupBy(*self.scope).count()
        ) as key_counts_df:
            affected_keys_df, partition_expr = key_counts_df.drop(
                "count"
            ), partition_by_period(WEEK, self._months)
            if "symbol" in self.scope:
                buckets = get_or_init_bucket_count(
                    self.folder, affected_keys_df.select("symbol"), self._buckets
                )
                partition_expr = partition_expr * buckets + partition_by_hash(
                    "symbol", buckets
                )
            log = PartitionedTable(self.folder / "log", batch_df.schema, partition_expr)
            table = KeyedTable(
                self.folder / "table", self.schema, self.scope, partition_expr
            )

            if partition_sizes := log.sizes_of(key_counts_df, weight="count"):
                current_df = self.current_entries(
                    batch_df,
                    log.read(partition_sizes),
                    affected_keys_df,
                    num_tasks_for_rows(sum(partition_sizes.values())),
                )
                run_concurrently(
                    batch_df.sparkSession,
                    lambda: log.append_latest(
                        batch_df,
                        partition_sizes,
                        [*self.scope, *self.entry],
                        self.delivery_id,
                    ),
                    lambda: table.upsert(
                        affected_keys_df, self.compute(current_df), partition_sizes
                    ),
                )

    def _latest(self, entries_df: DataFrame) -> DataFrame:
        return get_latest_versions(
            entries_df, [*self.scope, *self.entry], self.delivery_id
        )
