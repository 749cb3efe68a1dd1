"""Prepare additional raw series using the method configured for each file."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alphaloom.operators.cleaning import get_latest_versions
from alphaloom.operators.resample import METHODS
from alphaloom.operators.series_methods import (
    READINGS,
    PrepMethods,
    apply_prep_methods,
    validate_methods,
)
from alphaloom.sources.series_csv import parse_series_readings


def prepare_series(files: DataFrame) -> DataFrame:
    """Apply each file's ``prep_method`` to its value columns, keeping the last line for duplicate timestamps.

    ``last`` (the default) and ``mean`` return a row for every Monday-ending week in a series' date range. ``ffill``
    keeps the timestamps and forward-fills NULLs. Files with other methods are skipped; see ``files_with_unknown_method``.

    Each file is stored in a single row, which bounds the size of its series, so windows need no skew handling.
    """
    return apply_prep_methods(_deduplicate_readings(files), {})


def prepare_series_with_methods(files: DataFrame, methods: PrepMethods) -> DataFrame:
    """Like ``prepare_series``, but also accept custom ``methods`` and raise ``ValueError`` for an unknown method.

    A custom method may change a file's columns, so the result omits ``series_name``.
    """
    validate_methods(files, methods)
    return apply_prep_methods(_deduplicate_readings(files).drop("series_name"), methods)


def files_with_unknown_method(files: DataFrame) -> DataFrame:
    """Return the files that ``prepare_series`` skips because their ``prep_method`` is not built in."""
    return files.filter(~F.col("prep_method").isin(*METHODS)).select(
        "file_id", "file_name", "prep_method"
    )


def _deduplicate_readings(files: DataFrame) -> DataFrame:
    configured_df = files.select(
        "file_id",
        F.coalesce("prep_method", F.lit(METHODS[0])).alias("prep_method"),
        "csv_text",
    )
    dedup_keys = [*READINGS.keys, "series_name", "prep_method", READINGS.time]
    return get_latest_versions(
        parse_series_readings(configured_df), dedup_keys, "line_no"
    ).select(*dedup_keys, "reading")
