"""Timestamp parsing and format inference for text files.

A file's ``time_format`` is a Spark datetime pattern, or ``infer``. If it is empty, only ``yyyy-MM-dd`` and
``yyyy-MM-dd HH:mm:ss`` are accepted. Timestamps are read as wall-clock time: any zone or offset is parsed but ignored.
"""

from collections.abc import Collection

from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from alphaloom.functions.text import parse_timestamp

STRICT_FORMAT = ""
INFER_FORMAT = "infer"

_OPTIONAL_TIME_PATTERN = "[[ ]['T']H:mm[:ss[.SSSSSSSSS]][XXX]]"

# Inferable formats in order of preference, each mapped to a prefix regex. Checking the regex first avoids a slow
# failed parse for every combination of line and non-matching format.
KNOWN_FORMATS = {
    f"yyyy-M-d{_OPTIONAL_TIME_PATTERN}": r"\d{4}-\d\d?-",
    f"yyyy/M/d{_OPTIONAL_TIME_PATTERN}": r"\d{4}/",
    f"M/d/yyyy{_OPTIONAL_TIME_PATTERN}": r"(?:0?\d|1[0-2])/",
    f"d/M/yyyy{_OPTIONAL_TIME_PATTERN}": r"\d\d?/(?:0?\d|1[0-2])/",
    f"d.M.yyyy{_OPTIONAL_TIME_PATTERN}": r"\d\d?\.",
    f"d-MMM-yyyy{_OPTIONAL_TIME_PATTERN}": r"\d\d?-\p{Alpha}",
    f"d MMM yyyy{_OPTIONAL_TIME_PATTERN}": r"\d\d? \p{Alpha}",
    f"MMM d, yyyy{_OPTIONAL_TIME_PATTERN}": r"\p{Alpha}{3} \d",
    f"yyyyMMdd{_OPTIONAL_TIME_PATTERN}": r"\d{8}",
    "yyyy-MM": r"\d{4}-\d\d\z",
}


def validate_formats(spark: SparkSession, patterns: Collection[str]) -> None:
    """Raise a ``ValueError`` naming the first of ``patterns`` that is not a valid Spark datetime pattern."""
    for pattern in sorted(patterns):
        try:
            spark.sql(
                "SELECT try_to_timestamp('', :pattern)", {"pattern": pattern}
            ).first()
        except PySparkException as error:
            raise ValueError(
                f"time format {pattern!r} is neither {INFER_FORMAT!r} nor a datetime pattern"
            ) from error


def parse_time_by_format(
    cell: Column, time_format: Column, patterns: Collection[str]
) -> Column:
    """Parse ``cell`` with its row's format if that is in ``patterns``, otherwise strictly. Returns NULL on failure."""
    timestamp = parse_timestamp(cell)
    for pattern in sorted(patterns):
        timestamp = F.when(
            time_format == pattern, _parse_with_pattern(cell, pattern)
        ).otherwise(timestamp)
    return timestamp


def infer_formats(cells_df: DataFrame) -> DataFrame:
    """Return, for each ``file``, the known ``time_format`` that parses the most ``cell`` values.

    All rows are checked, so a single day above 12 determines the day/month order for the whole file.
    Ambiguous files default to month first. Files that match no format are omitted.
    """
    match_counts = [
        F.count_if(_matches_format(F.col("cell"), pattern)) for pattern in KNOWN_FORMATS
    ]
    counts_df = (
        cells_df.groupBy("file")
        .agg(F.array(*match_counts).alias("counts"))
        .filter("array_max(counts) > 0")
    )
    best_index = F.array_position("counts", F.array_max("counts")).cast("int")
    return counts_df.select(
        "file",
        F.element_at(F.lit(list(KNOWN_FORMATS)), best_index).alias("time_format"),
    )


def _matches_format(cell: Column, pattern: str) -> Column:
    return (
        cell.rlike(rf"\A{KNOWN_FORMATS.get(pattern, '')}")
        & F.try_to_timestamp(cell, F.lit(pattern)).isNotNull()
    )


def _parse_with_pattern(cell: Column, pattern: str) -> Column:
    """Parse as TIMESTAMP_NTZ. ``try_to_timestamp`` only validates, as it shifts times in the session zone's DST gaps."""
    return F.when(
        _matches_format(cell, pattern), F.to_timestamp_ntz(cell, F.lit(pattern))
    )
