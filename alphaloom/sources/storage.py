"""File system utilities and self-describing table storage for any file system that Spark supports.

Only scratch data is ever deleted, and only by the run that created it. Overwritten tables are kept as backups.
"""

import json
import logging
import tempfile
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from alphaloom.functions.columns import named, quote_identifiers
from alphaloom.sources.small_files import write_partitioned_text

logger = logging.getLogger(__name__)

# Holds the format and schema. Written last, so it doubles as the table's commit marker.
METADATA_FILE = "_table.json"
BACKUP_DIR = "_replaced"
# Subdirectory for a table's rejected rows. Readers skip it because of the leading underscore.
REJECTED_DIR = "_left_out"
_KEEP_COLUMN = "kept_in_table"
# Suffix of a fully written table that is staged to replace the existing one.
STAGING_SUFFIX = "~next"

# Spark's default timestamp formats only have millisecond precision.
_TIMESTAMP_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}
_CSV_OPTIONS = {
    **_TIMESTAMP_OPTIONS,
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_WRITE_OPTIONS = {
    "parquet": {},
    "csv": _CSV_OPTIONS,
    "json": {**_TIMESTAMP_OPTIONS, "ignoreNullFields": False},
}
# With a nullValue that never occurs in the data, an unquoted empty field reads as NULL and a quoted one as ''.
_READ_OPTIONS = {
    "parquet": {},
    "csv": {**_CSV_OPTIONS, "nullValue": "\0\0"},
    "json": _TIMESTAMP_OPTIONS,
}

# Scratch locations to delete when the innermost ``scratch_scope`` exits.
_SCRATCH_LOCATIONS: ContextVar[list["Location"]] = ContextVar("scratch_scope")


@dataclass(frozen=True)
class Location:
    """A file or directory, given as a path or URI. ``location / "name"`` returns a child location."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    @property
    def name(self) -> str:
        """The final path component."""
        return self.path.rstrip("/").rpartition("/")[2]

    @property
    def parent(self) -> "Location":
        """The parent directory."""
        file_system, path = self._resolve()
        return Location(
            self.spark, file_system.makeQualified(path).getParent().toString()
        )

    @property
    def uri(self) -> str:
        """The fully qualified URI, including the scheme, for use with other libraries."""
        file_system, path = self._resolve()
        return file_system.makeQualified(path).toUri().toASCIIString()

    @property
    def mounted_path(self) -> str | None:
        """The local OS path, or None if the location is not on the ``file`` scheme."""
        file_system, path = self._resolve()
        uri = file_system.makeQualified(path).toUri()
        return uri.getPath() if uri.getScheme() == "file" else None

    def exists(self) -> bool:
        """Return whether the path exists."""
        file_system, path = self._resolve()
        return file_system.exists(path)

    def entries(self) -> list[str]:
        """Return the sorted entry names in this directory, or an empty list if it doesn't exist."""
        file_system, path = self._resolve()
        if not file_system.exists(path):
            return []
        # Concatenate the paths in the JVM, since fetching each name takes several Py4J calls.
        paths = getattr(self.spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
            file_system.listStatus(path)
        )
        joined = (
            getattr(self.spark._jvm, "scala.collection.immutable.ArraySeq")
            .unsafeWrapArray(paths)
            .mkString("\0")
        )
        return sorted(entry.rpartition("/")[2] for entry in joined.split("\0") if entry)

    def make_folder(self) -> None:
        """Create this directory and any missing parents. Does nothing if it already exists."""
        file_system, path = self._resolve()
        file_system.mkdirs(path)

    def move_to(self, target: "Location") -> None:
        """Rename this file or directory to ``target``, which must not exist."""
        file_system, path = self._resolve()
        _, destination = target._resolve()
        if file_system.exists(destination):
            raise FileExistsError(target.path)
        file_system.mkdirs(destination.getParent())
        if not file_system.rename(path, destination):
            raise OSError(f"could not move {self.path} to {target.path}")

    def read_json(self) -> Any:
        """Read and parse a small JSON file."""
        file_system, path = self._resolve()
        stream = file_system.open(path)
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def write_json(self, content: Any) -> None:
        """Atomically create a small JSON file at this location."""
        temp_file = Location(self.spark, f"{self.path}.{uuid4().hex}.draft")
        file_system, path = temp_file._resolve()
        stream = file_system.create(path, False)
        try:
            stream.write(json.dumps(content).encode())
        finally:
            stream.close()
        temp_file.move_to(self)

    def _resolve(self) -> tuple[Any, Any]:
        """Return the Hadoop ``FileSystem`` and ``Path`` for this location."""
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path


def get_shared_dir(spark: SparkSession) -> Location:
    """Return the directory shared by all executors, as configured by ``spark.checkpoint.dir``.

    If it is unset, a local session falls back to a temporary directory and a cluster session raises ``ValueError``.
    """
    context = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not path:
        if context.master.partition("[")[0] != "local":
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        context.setCheckpointDir(tempfile.mkdtemp(prefix="alphaloom-"))
        path = context.getCheckpointDir()
    return Location(spark, path)


def new_scratch_location(spark: SparkSession, prefix: str) -> Location:
    """Return a unique scratch location in the shared directory."""
    return get_shared_dir(spark) / f"alphaloom-{prefix}-{uuid4().hex}"


def parquet_writer(df: DataFrame) -> DataFrameWriter:
    """Return a Parquet writer that dictionary-encodes only string and date columns, making writes a third faster.

    Defaults to Zstandard unless the session sets a codec, since Snappy compresses numeric columns poorly.
    """
    codec = (
        df.sparkSession.conf.get("spark.sql.parquet.compression.codec", None) or "zstd"
    )
    dictionary_options = {
        f"parquet.enable.dictionary#{name}": True
        for name, dtype in df.dtypes
        if dtype in ("string", "date")
    }
    writer = df.write.format("parquet").option("compression", codec)
    return writer.option("parquet.enable.dictionary", False).options(
        **dictionary_options
    )


def materialize(df: DataFrame, compression: str = "snappy") -> DataFrame:
    """Write ``df`` to the shared directory and return a DataFrame that reads it back.

    The data survives executor loss and is kept until the enclosing ``scratch_scope`` ends or the JVM exits. Unlike
    a checkpoint, it is columnar and has a known size, so Spark only broadcasts it in joins if it is under
    ``spark.sql.autoBroadcastJoinThreshold``.
    """
    return materialize_with_cleanup(lambda: df, compression)


def materialize_with_cleanup(
    build_df: Callable[[], DataFrame], compression: str = "snappy"
) -> DataFrame:
    """Materialize the result of ``build_df``, then delete any intermediate scratch data that it created."""
    outer_locations = _SCRATCH_LOCATIONS.get([])
    with scratch_scope():
        df = build_df()
        outer_locations.append(new_scratch_location(df.sparkSession, "scratch"))
        return _materialize_to(df, outer_locations[-1], compression)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the scratch data that this thread created with ``materialize`` inside the block."""
    locations = []
    token = _SCRATCH_LOCATIONS.set(locations)
    try:
        yield
    finally:
        _SCRATCH_LOCATIONS.reset(token)
        for location in locations:
            _delete_materialized(location)


@contextmanager
def materialize_temporarily(df: DataFrame) -> Iterator[DataFrame]:
    """Like ``materialize``, but delete the data on exit so that long-running jobs don't accumulate it."""
    location = new_scratch_location(df.sparkSession, "scratch")
    try:
        yield _materialize_to(df, location)
    finally:
        _delete_materialized(location)


def _delete_materialized(location: Location) -> None:
    file_system, path = location._resolve()
    file_system.delete(path, True)
    file_system.cancelDeleteOnExit(path)


def _materialize_to(
    df: DataFrame, location: Location, compression: str = "snappy"
) -> DataFrame:
    parquet_writer(df).option("compression", compression).save(location.path)
    file_system, path = location._resolve()
    file_system.deleteOnExit(path)
    return df.sparkSession.read.schema(df.schema).parquet(location.path)


def write_table(
    df: DataFrame, target: Location, file_format: str = "parquet", folder_per: str = ""
) -> None:
    """Write ``df`` to ``target`` as Parquet, CSV or JSON, optionally partitioned by the ``folder_per`` column.

    An existing table stays readable until the new one is complete, then moves to ``_replaced`` in the parent
    directory. If an overwrite fails at any point, one of the two versions is readable. ``df`` may read from ``target``.
    """
    writer = _create_writer(df, file_format)
    if folder_per:
        writer = writer.partitionBy(folder_per)
    with _stage_table(
        target, df.schema, file_format, small_files=bool(folder_per)
    ) as output_dir:
        writer.save(output_dir.path)


def write_table_with_rejects(
    df: DataFrame, condition: Column, target: Location, file_format: str = "parquet"
) -> None:
    """Write the rows matching ``condition`` as a table, saving the rest in the same pass for ``read_rejected_rows``."""
    writer = _create_writer(
        df.withColumn(_KEEP_COLUMN, condition.eqNullSafe(True)), file_format
    ).partitionBy(_KEEP_COLUMN)
    with _stage_table(target, df.schema, file_format) as output_dir:
        writer.save((output_dir / REJECTED_DIR).path)
        accepted_dir, rejected_dir = (
            output_dir / REJECTED_DIR / f"{_KEEP_COLUMN}={value}"
            for value in ("true", "false")
        )
        if not accepted_dir.exists():
            _create_writer(df.limit(0), file_format).save(accepted_dir.path)
        for name in accepted_dir.entries():
            (accepted_dir / name).move_to(output_dir / name)
        rejected_dir.make_folder()
        _write_metadata(rejected_dir, df.schema, file_format)


def write_partitioned_csv(
    df: DataFrame, target: Location, folder_per: str, sort_columns: Sequence[str]
) -> None:
    """Like ``write_table`` for CSV, but optimized for many small partitions, each sorted by ``sort_columns``."""
    sorted_df = df.sortWithinPartitions(*quote_identifiers([folder_per, *sort_columns]))
    if target.mounted_path is None:
        write_table(sorted_df, target, "csv", folder_per)
        return
    data_columns = [name for name in df.columns if name != folder_per]
    (header,) = (
        df.sparkSession.range(1)
        .select(F.to_csv(F.struct(*map(F.lit, data_columns)), _CSV_OPTIONS))
        .first()
    )
    lines_df = sorted_df.select(
        named(folder_per).cast("string"),
        F.to_csv(F.struct(*quote_identifiers(data_columns)), _CSV_OPTIONS),
    )
    with _stage_table(target, df.schema, "csv", small_files=True) as output_dir:
        write_partitioned_text(lines_df, output_dir.mounted_path, ".csv", header)


def _create_writer(df: DataFrame, file_format: str) -> DataFrameWriter:
    if file_format not in _WRITE_OPTIONS:
        raise ValueError(
            f"unknown format {file_format!r}; choose from {', '.join(_WRITE_OPTIONS)}"
        )
    writer = (
        parquet_writer(df) if file_format == "parquet" else df.write.format(file_format)
    )
    return writer.options(**_WRITE_OPTIONS[file_format])


@contextmanager
def _stage_table(
    target: Location, schema: StructType, file_format: str, small_files: bool = False
) -> Iterator[Location]:
    """Yield an unused output directory, and commit it as the table at ``target`` if the block succeeds."""
    staging_dir = _staging_location(target)
    is_overwrite = target.exists() or staging_dir.exists()
    output_dir = (
        target.parent / f"{target.name}.{uuid4().hex}.draft" if is_overwrite else target
    )
    yield output_dir
    _write_metadata(output_dir, schema, file_format, small_files)
    if is_overwrite:
        _promote_staged_table(staging_dir, target)
        output_dir.move_to(staging_dir)
        _promote_staged_table(staging_dir, target)
    logger.info("Wrote %s", target.path)


def is_committed(table: Location) -> bool:
    """Return whether ``write_table`` has committed a table for this location."""
    return _find_committed_location(table) is not None


def read_table(table: Location) -> DataFrame:
    """Read a table written by ``write_table`` with its original schema. Partial writes are never read."""
    location = _find_committed_location(table)
    if location is None:
        raise FileNotFoundError(f"no finished table at {table.path}")
    metadata = (location / METADATA_FILE).read_json()
    file_format = metadata["format"]
    reader = table.spark.read.format(file_format).options(**_READ_OPTIONS[file_format])
    reader = reader.option(
        "multiLine", metadata.get("multi_line", file_format == "csv")
    )
    return reader.schema(StructType.fromJson(metadata["schema"])).load(location.path)


def read_rejected_rows(table: Location) -> DataFrame:
    """Return the rows that ``write_table_with_rejects`` excluded from the table."""
    return read_table(
        (_find_committed_location(table) or table)
        / REJECTED_DIR
        / f"{_KEEP_COLUMN}=false"
    )


def _write_metadata(
    table: Location, schema: StructType, file_format: str, small_files: bool = False
) -> None:
    # multiLine makes files unsplittable, which costs nothing for small per-series files.
    multi_line = file_format == "csv" and (small_files or _has_multiline_records(table))
    (table / METADATA_FILE).write_json(
        {"format": file_format, "schema": schema.jsonValue(), "multi_line": multi_line}
    )


def _staging_location(table: Location) -> Location:
    return Location(table.spark, table.path.rstrip("/") + STAGING_SUFFIX)


def _find_committed_location(table: Location) -> Location | None:
    """Return the table's location, or its staging location if an overwrite was interrupted between the two renames."""
    return next(
        (
            location
            for location in (table, _staging_location(table))
            if (location / METADATA_FILE).exists()
        ),
        None,
    )


def _promote_staged_table(staging_dir: Location, target: Location) -> None:
    """Move the staged table, if any, to ``target``, backing up the existing table first."""
    if staging_dir.exists():
        if target.exists():
            target.move_to(target.parent / BACKUP_DIR / f"{target.name}.{uuid4().hex}")
        staging_dir.move_to(target)


def _has_multiline_records(csv_dir: Location) -> bool:
    """Return whether any quoted field contains a line break. Such files cannot be split across tasks."""
    lines_df = csv_dir.spark.read.text(csv_dir.path)
    return lines_df.filter(F.regexp_count("value", F.lit('"')) % 2 == 1).count() > 0
