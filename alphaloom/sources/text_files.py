"""Read a list of text files of any size in parallel splits, with file-level line numbers.

Each task numbers the lines within its own split. Per-split line counts, one small row each, then give each split's
line offset in the file. This avoids sending a whole file through one task, and only the listed files are opened.
"""

import re
from collections import defaultdict
from collections.abc import Collection
from dataclasses import dataclass
from functools import cached_property
from urllib.parse import unquote, urlsplit

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from alphaloom.session import temporary_conf
from alphaloom.sources.storage import Location, materialize

_SPLIT_KEY = ["_uri", "_offset"]
# Spark's default of 4 MB would launch a task, and write a part file, for every 32 small files.
_OPEN_COST_BYTES = 256 * 1024


@dataclass(frozen=True)
class TextFiles:
    """The materialized lines of a set of files, plus one metadata row per split. Lines end in LF or CRLF."""

    _lines: DataFrame
    _splits: DataFrame

    @classmethod
    def read(
        cls, root: Location, files: Collection[str], missing_ok: bool = False
    ) -> "TextFiles":
        """Read ``files``, given as paths relative to ``root``, in a single full scan.

        A missing file raises ``FileNotFoundError``, or has no lines if ``missing_ok``. A directory of Spark part files
        is treated as one file, with its parts concatenated in path order at any depth. The split size is set by
        ``spark.sql.files.maxPartitionBytes``; non-splittable compressed files are read by one task each.
        """
        existing_files = _find_existing_files(root, files)
        if not missing_ok and (missing_files := sorted(set(files) - existing_files)):
            raise FileNotFoundError(
                f"{root.path} has no file {', '.join(missing_files)}"
            )
        scanned_df = _scan_lines(root, sorted(existing_files)).withColumn(
            "_split", F.xxhash64(*_SPLIT_KEY)
        )
        with temporary_conf(
            root.spark, "spark.sql.files.openCostInBytes", _OPEN_COST_BYTES
        ):
            lines_df = materialize(scanned_df, "zstd")
        splits_df = lines_df.groupBy(*_SPLIT_KEY, "_split").agg(
            F.min("_serial").alias("_first"), F.count("*").alias("_n_lines")
        )
        return cls(
            lines_df,
            materialize(
                splits_df.withColumn("file", F.explode(_candidate_paths(root))), "zstd"
            ),
        )

    @cached_property
    def n_lines(self) -> int:
        """The total number of lines across all files."""
        return self._lines.count()

    def lines(self, files_df: DataFrame, **per_file_columns: Column) -> DataFrame:
        """Join each row of ``files_df`` to every ``line`` of its ``file``, with a 1-based ``line_no``.

        ``per_file_columns`` are computed once per file and may reference ``first_line``. Lines are joined by split so
        that a large file doesn't become a hot key. The join key is a hash of the split, since the URI is many times
        larger than a line; a range check on the serial number guards against hash collisions.
        """
        lines_before = F.sum("_n_lines").over(
            Window.partitionBy("file").orderBy(_SPLIT_KEY)
        ) - F.col("_n_lines")
        splits_df = self._splits.join(files_df, "file", "left_semi").withColumn(
            "_before", lines_before
        )
        if per_file_columns:
            first_lines_df = self._lines.filter("_offset = 0").selectExpr(
                "_serial AS _first", "line"
            )
            first_lines_df = first_lines_df.join(self._splits, "_first", "left_semi")
            first_line = F.first("line").over(
                Window.partitionBy("file").orderBy(_SPLIT_KEY)
            )
            splits_df = (
                splits_df.join(first_lines_df, "_first", "left")
                .withColumn("first_line", first_line)
                .withColumns(per_file_columns)
            )
        splits_df = materialize(
            splits_df.drop(*_SPLIT_KEY, "line", "first_line").join(files_df, "file"),
            "zstd",
        )
        joined_df = self._lines.join(splits_df, "_split").filter(
            "_serial >= _first AND _serial < _first + _n_lines"
        )
        return joined_df.select(
            *files_df.columns,
            *per_file_columns,
            F.expr("_before + _serial - _first + 1 AS line_no"),
            "line",
        )


def validate_relative_path(file: str) -> None:
    """Reject paths that could escape the root directory, and file names that Spark would silently skip as hidden."""
    if {"", ".", ".."} & set(file.split("/")):
        raise ValueError(f"{file!r} must be a plain path inside the data folder")
    if file.rpartition("/")[2].startswith(("_", ".")):
        raise ValueError(
            f"{file!r} cannot be read, as Spark takes names that start with '_' or '.' for hidden"
        )


def _find_existing_files(root: Location, files: Collection[str]) -> set[str]:
    """Return the subset of ``files`` that exist, listing each parent directory only once."""
    files_by_dir = defaultdict(dict)
    for file in files:
        validate_relative_path(file)
        directory, _, name = file.rpartition("/")
        files_by_dir[directory][name] = file
    return {
        paths_by_name[name]
        for directory, paths_by_name in files_by_dir.items()
        for name in paths_by_name.keys() & (root / directory).entries()
    }


def _scan_lines(root: Location, files: list[str]) -> DataFrame:
    """Return each ``line`` with its split key and a unique ``_serial`` number that is consecutive within the split."""
    spark = root.spark
    if not files:
        return spark.createDataFrame(
            [], "_uri string, _offset bigint, _serial bigint, line string"
        )
    escaped_paths = [
        re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", (root / file).path) for file in files
    ]
    # By default Spark launches one listing task per path, and that overhead exceeds the cost of the listing itself.
    parallelism = spark.sparkContext.defaultParallelism
    with temporary_conf(
        spark, "spark.sql.sources.parallelPartitionDiscovery.parallelism", parallelism
    ):
        text_df = spark.read.text(escaped_paths, lineSep="\n", recursiveFileLookup=True)
    return text_df.selectExpr(
        "_metadata.file_path AS _uri",
        "_metadata.file_block_start AS _offset",
        "monotonically_increasing_id() AS _serial",
        r"if(endswith(value, '\r'), left(value, length(value) - 1), value) AS line",
    )


def _candidate_paths(root: Location) -> Column:
    """Return every prefix of ``_uri``'s path relative to ``root``, since any of them may be the requested path."""
    path = F.url_decode(
        F.replace(F.parse_url("_uri", F.lit("PATH")), F.lit("+"), F.lit("%2B"))
    )
    segments = F.split(
        F.substr(path, F.lit(len(unquote(urlsplit(root.uri).path).rstrip("/")) + 2)),
        "/",
    )
    return F.transform(
        segments, lambda _, depth: F.array_join(F.slice(segments, 1, depth + 1), "/")
    )
