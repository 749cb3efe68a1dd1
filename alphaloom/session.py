"""Spark session setup, configuration and parallelism helpers."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from math import ceil
from threading import RLock

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from alphaloom.functions.columns import quote_identifiers

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Optimize skewed joins even if that introduces an extra shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A stage with many window frames generates more classes than the default cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # No job adds classes to its session, and per-session class loaders recompile generated code on every stream start.
    "spark.sql.artifact.isolation.enabled": "false",
    # Capturing the Python call site of every expression slows down building wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# A task needs about 100 MB to sort or aggregate this many narrow rows.
ROWS_PER_TASK = 500_000

_CONF_LOCK = RLock()


def start_session(conf: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session with the library's default configuration, overridden by ``conf``.

    The defaults never affect results, so any other session works too. The master, memory, number of
    shuffle partitions and ``spark.checkpoint.dir`` are left to the cluster configuration.
    """
    return (
        SparkSession.builder.appName("alphaloom")
        .config(map={**DEFAULT_SPARK_CONF, **(conf or {})})
        .getOrCreate()
    )


@contextmanager
def temporary_conf(
    spark: SparkSession, key: str, value: str | int | None, force: bool = False
) -> Iterator[None]:
    """Set a Spark config within the block. An existing session value takes precedence unless ``force`` is set."""
    with _CONF_LOCK:
        original_value = spark.conf.get(key, None)
        if value is not None and (force or original_value is None):
            spark.conf.set(key, value)
        try:
            yield
        finally:
            if original_value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, original_value)


def session_with_conf(spark: SparkSession, key: str, value: str | int) -> SparkSession:
    """Return a new session with the configuration of ``spark``, defaulting ``key`` to ``value`` if it is unset."""
    new_session = spark.newSession()
    for conf_key, conf_value in (
        {key: value} | spark.conf.getAll
    ).items() - new_session.conf.getAll.items():
        new_session.conf.set(conf_key, conf_value)
    return new_session


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's initial number of shuffle partitions, before adaptive coalescing."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def num_tasks_for_rows(n_rows: int, rows_per_task: int | None = None) -> int:
    """Return the number of tasks needed for ``n_rows``, so that task size stays bounded as the input grows."""
    return ceil(n_rows / (rows_per_task or ROWS_PER_TASK))


def repartition_by_keys(
    df: DataFrame, keys: Sequence[str], min_tasks: int = 0
) -> DataFrame:
    """Repartition ``df`` by ``keys`` into the session's number of shuffle partitions, or ``min_tasks`` if greater.

    Adaptive query execution coalesces partitions by byte size. An explicit count prevents that, for steps whose cost
    is driven by something else: window frames, text parsing, exploding rows, or opening one file per key.
    """
    return df.repartition(
        max(get_shuffle_partitions(df.sparkSession), min_tasks),
        *quote_identifiers(keys),
    )


def run_concurrently[T](spark: SparkSession, *jobs: Callable[[], T]) -> list[T]:
    """Run independent jobs concurrently, so that one job's straggler tasks don't leave the cluster idle.

    Returns the results in submission order. If a job fails, the others finish before the error is raised.
    """
    with ThreadPoolExecutor(max_workers=max(len(jobs), 1)) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]
