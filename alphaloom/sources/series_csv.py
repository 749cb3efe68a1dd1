"""Parse time series CSV files whose headers and column counts vary from file to file.

Spark's CSV reader requires one schema for all files and provides no line numbers, so each file is loaded as a single
``(file_id, csv_text)`` row and split with column expressions. Use ``named_files`` to read files of any size from a directory.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from alphaloom.functions.text import (
    split_csv_line,
    parse_number,
    parse_timestamp,
    split_lines,
    unquote_cell,
)
from alphaloom.operators.cleaning import nullify_non_finite
from alphaloom.session import repartition_by_keys


def read_text_files(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Read ``paths`` recursively into one ``(file_id, file_name, csv_text)`` row per file; the id is the file's URI.

    Intended for small files, since each row holds an entire file.
    """
    files_df = spark.read.text(paths, wholetext=True, recursiveFileLookup=True)
    return files_df.selectExpr(
        "_metadata.file_path AS file_id", "_metadata.file_name", "value AS csv_text"
    )


def parse_series_readings(files_df: DataFrame) -> DataFrame:
    """Return one row per file, timestamped line and value column.

    The first column is the timestamp, regardless of its header. Missing, non-numeric and non-finite cells become
    NULL readings, and cells beyond the header width are ignored. Other columns of ``files_df`` are passed through.
    """
    lines_df = (
        _explode_data_lines(files_df)
        .filter(F.col("obs_ts").isNotNull())
        .withColumn("cells", split_csv_line(F.col("line")))
    )
    cells_df = lines_df.select(
        "*", F.posexplode_outer("header").alias("column_no", "series_name")
    ).filter("column_no > 0")
    readings_df = cells_df.withColumn(
        "reading", parse_numeric_cell(F.get("cells", "column_no"))
    )
    return nullify_non_finite(
        readings_df.select(
            *_labels(files_df),
            "line_no",
            "column_no",
            "series_name",
            "obs_ts",
            "reading"
        )
    )


def skipped_lines(files_df: DataFrame) -> DataFrame:
    """Return the non-empty lines that ``parse_series_readings`` skips because they lack a valid timestamp."""
    skipped_df = _explode_data_lines(files_df).filter(
        F.col("obs_ts").isNull() & (F.col("line") != "")
    )
    return skipped_df.select(*_labels(files_df), "line_no", "line")


def parse_line_timestamp(line: Column) -> Column:
    """Parse a line's first cell as a timestamp, returning NULL if it is invalid."""
    return parse_timestamp(unquote_cell(F.substring_index(line, ",", 1)))


def parse_numeric_cell(cell: Column) -> Column:
    """Parse an optionally quoted cell as a number, returning NULL if it is invalid."""
    return parse_number(unquote_cell(cell))


def _labels(files_df: DataFrame) -> list[str]:
    return [name for name in files_df.columns if name != "csv_text"]


def _explode_data_lines(files_df: DataFrame) -> DataFrame:
    """Return one row per line after the header, numbered from 2, with its timestamp and its file's header.

    Files are repartitioned before exploding, while they are still compact text. This distributes parsing evenly and
    keeps each series in one partition for downstream steps.
    """
    passthrough_cols = _labels(files_df)
    split_df = repartition_by_keys(files_df, ["file_id"]).select(
        *passthrough_cols, split_lines(F.col("csv_text")).alias("lines")
    )
    with_header_df = split_df.withColumn(
        "header", F.transform(split_csv_line(F.get("lines", 0)), unquote_cell)
    )
    lines_df = with_header_df.select(
        *passthrough_cols, "header", F.posexplode_outer("lines").alias("index", "line")
    ).filter("index > 0")
    return lines_df.withColumns(
        {"line_no": F.col("index") + 1, "obs_ts": parse_line_timestamp(F.col("line"))}
    )
