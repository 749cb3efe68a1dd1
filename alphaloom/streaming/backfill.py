"""Backfill a streaming job's table from historical data before the job goes live on the same inbox directories."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alphaloom.session import run_concurrently, get_shuffle_partitions
from alphaloom.sources.storage import Location, parquet_writer
from alphaloom.sources.tables import Table
from alphaloom.streaming.job import StreamJob, read_inbox_stream

# Cumulative fractions of the history at which each chunk ends: a large backlog first, then smaller chunks.
CHUNK_END_FRACTIONS = (0.6, 0.9)
ROWS_PER_PARTITION = 1_000_000


def get_inbox_dir(job: StreamJob, table: Table) -> Location:
    """Return the directory from which a backfilled ``job`` reads ``table``'s records."""
    return job.folder / "inbox" / table.name


def process_available_input(job: StreamJob, partitions: int | None = None) -> None:
    """Resume ``job`` from its checkpoint, process all new files in its inboxes, and wait for it to terminate."""
    for table in job.inputs:
        get_inbox_dir(job, table).make_folder()
    job.start(
        *[read_inbox_stream(table, get_inbox_dir(job, table)) for table in job.inputs],
        partitions=partitions,
    ).awaitTermination()


def backfill(
    job: StreamJob, data_dir: str, end_fractions: Sequence[float] = CHUNK_END_FRACTIONS
) -> None:
    """Replay all historical input through a new ``job`` in arrival order, one chunk at a time.

    Each state partition costs one commit per batch, so the partition count scales with the size of the history.
    Tables are sized for all symbols in the history, including those that first appear after the first chunk.
    """
    spark = job.folder.spark
    symbols_df = reduce(
        DataFrame.union,
        [table.load(spark, data_dir).select("symbol") for table in job.inputs],
    )
    split_tasks = [
        partial(_split_history, job, table, data_dir, end_fractions)
        for table in job.inputs
    ]
    _, *row_counts = run_concurrently(
        spark, partial(job.expect, symbols_df), *split_tasks
    )
    partitions = max(
        spark.sparkContext.defaultParallelism, sum(row_counts) // ROWS_PER_PARTITION
    )
    for chunk_id in range(len(end_fractions) + 1):
        for table in job.inputs:
            chunk_dir = _history_dir(job, table) / f"instalment={chunk_id}"
            if chunk_dir.exists():
                chunk_dir.move_to(get_inbox_dir(job, table) / f"history-{chunk_id}")
        process_available_input(job, min(partitions, get_shuffle_partitions(spark)))


def _history_dir(job: StreamJob, table: Table) -> Location:
    return job.folder / "history" / table.name


def _split_history(
    job: StreamJob, table: Table, data_dir: str, end_fractions: Sequence[float]
) -> int:
    """Write ``table``'s rows in chunks by arrival date and return the total row count.

    Each chunk uses a separate filtered scan, since a partitioned write would sort each task's entire input.
    """
    df = table.load(job.folder.spark, data_dir)
    arrival_day = F.unix_date(F.col("received_at").cast("date"))
    daily_counts_df = df.groupBy(arrival_day.alias("day")).count()
    percentiles = F.percentile("day", list(end_fractions), F.col("count"))
    row_count, cutoff_days, distinct_days = daily_counts_df.agg(
        F.sum("count"), percentiles, F.collect_set("day")
    ).first()
    chunk_id_expr = sum(
        ((arrival_day > cutoff).cast("int") for cutoff in cutoff_days or []), F.lit(0)
    )
    if row_count:
        for chunk_id in {
            sum(day > cutoff for cutoff in cutoff_days or []) for day in distinct_days
        } or {0}:
            parquet_writer(df.filter(chunk_id_expr == chunk_id)).save(
                (_history_dir(job, table) / f"instalment={chunk_id}").path
            )
    return row_count or 0
