"""Preprocess flat time series files of any size, each with its configured method.

``python -m alphaloom.plans.file_series DATA_DIR OUTPUT_DIR SETTINGS`` saves the result as a snapshot. The settings
file contains the arguments to ``save_prepared_files``, for example::

    {"files": {"ACME": "acme.csv", "10Y": {"file": "rates.csv", "method": "median"}},
     "methods": {"median": "alphaloom.queries.smoothing:weekly_median"}}
"""

import argparse
import json
from collections.abc import Mapping, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alphaloom.functions.columns import require_columns
from alphaloom.operators.resample import METHODS
from alphaloom.operators.series_methods import (
    PrepMethod,
    PrepMethods,
    load_methods,
    validate_methods,
)
from alphaloom.session import start_session
from alphaloom.sources.named_files import SERIES_LAYOUT, ConfiguredFiles
from alphaloom.sources.snapshots import SnapshotStore, current_run_stamp
from alphaloom.sources.storage import Location, read_table, scratch_scope
from alphaloom.sources.time_formats import STRICT_FORMAT

STAGE = "file_series"
SKIPPED_LINES = "file_series_skipped_lines"
TIME_FORMATS = "file_series_time_formats"

FileSpecs = Mapping[str, str | Mapping[str, str]]


def build_sources_table(spark: SparkSession, files: FileSpecs) -> DataFrame:
    """Build the config table from ``files``, which maps each name to a path, or to ``file`` and optional settings."""

    def build_row(
        name: str,
        file: str,
        layout: str = SERIES_LAYOUT,
        method: str = METHODS[0],
        time_format: str = STRICT_FORMAT,
    ) -> tuple:
        return name, file, layout, method, time_format

    rows = [
        build_row(name, spec) if isinstance(spec, str) else build_row(name, **spec)
        for name, spec in files.items()
    ]
    schema = "source_name string, file string, layout string, method string, time_format string"
    return spark.createDataFrame(rows, schema)


def with_source_defaults(sources: DataFrame) -> DataFrame:
    """Fill missing or NULL settings with the defaults: layout ``series``, method ``last`` and strict time parsing."""
    require_columns(sources, ["source_name", "file"], "the sources")
    defaults = {
        "layout": SERIES_LAYOUT,
        "method": METHODS[0],
        "time_format": STRICT_FORMAT,
    }
    missing_columns = {
        name: F.lit(value)
        for name, value in defaults.items()
        if name not in sources.columns
    }
    return sources.withColumns(missing_columns).fillna(defaults)


def preprocess_files(
    sources: DataFrame, root: Location, methods: PrepMethods | None = None
) -> DataFrame:
    """Return the preprocessed series of all ``sources``, with the source line number of each value.

    ``sources`` is the config table: a unique ``source_name``, its ``file`` under ``root`` and optionally ``layout``,
    ``time_format`` and ``method`` (built-in or one of ``methods``). A missing file, unknown method or invalid format
    raises an error identifying it before any file is read. Other files under ``root`` are never opened.

    Returns ``source_name``, ``column_no``, ``obs_ts``, ``reading`` and ``line_no``. ``line_no`` is NULL when there is
    no reading or a custom method was applied.
    """
    return _prepare_readings(_read(sources, root, methods or {}), methods or {})


def save_prepared_files(
    root: Location,
    snapshots: SnapshotStore,
    files: FileSpecs,
    methods: Mapping[str, PrepMethod | str] | None = None,
    output: str = "",
    file_format: str = "parquet",
) -> DataFrame:
    """Save and return the result of ``preprocess_files`` as a snapshot named ``output`` (default: the run timestamp).

    Malformed lines and each source's configured or inferred time format are saved alongside it.
    """
    custom_methods = load_methods(methods or {})
    run_stamp = current_run_stamp()
    with scratch_scope():
        loaded_files = _read(
            build_sources_table(root.spark, files), root, custom_methods
        )
        snapshots.save(
            loaded_files.skipped_lines(), SKIPPED_LINES, output, run_stamp, file_format
        )
        time_formats = loaded_files.wanted.selectExpr(
            "file_id AS source_name", "file", "time_format"
        )
        snapshots.save(time_formats, TIME_FORMATS, output, run_stamp, file_format)
        return read_table(
            snapshots.save(
                _prepare_readings(loaded_files, custom_methods),
                STAGE,
                output,
                run_stamp,
                file_format,
            )
        )


def main(argv: Sequence[str] | None = None) -> None:
    """Preprocess the files listed in the settings file given on the command line."""
    parser = argparse.ArgumentParser(
        description="Prepare plain series files, each by its configured method."
    )
    parser.add_argument("data_dir", help="folder of the files")
    parser.add_argument("output_dir", help="folder for the snapshots")
    parser.add_argument(
        "settings",
        type=Path,
        help="JSON file with files, and optionally methods, output, file_format",
    )
    args = parser.parse_args(argv)
    settings = json.loads(args.settings.read_text())
    spark = start_session()
    save_prepared_files(
        Location(spark, args.data_dir),
        SnapshotStore(Location(spark, args.output_dir)),
        **settings,
    )


def _read(sources: DataFrame, root: Location, methods: PrepMethods) -> ConfiguredFiles:
    columns = [
        "source_name AS file_id",
        "file",
        "layout",
        "time_format",
        "method AS prep_method",
    ]
    file_configs = with_source_defaults(sources).selectExpr(*columns)
    if (
        invalid_row := file_configs.groupBy("file_id")
        .count()
        .filter("count > 1 OR file_id IS NULL")
        .first()
    ):
        raise ValueError(
            f"each source needs a name of its own, unlike {invalid_row.file_id!r}"
        )
    validate_methods(file_configs, methods)
    return ConfiguredFiles.read(root, file_configs)


def _prepare_readings(loaded_files: ConfiguredFiles, methods: PrepMethods) -> DataFrame:
    return loaded_files.prepared(methods).selectExpr(
        "file_id AS source_name", "column_no", "obs_ts", "reading", "line_no"
    )


if __name__ == "__main__":
    main()
