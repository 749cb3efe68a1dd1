"""Read the text files listed in a configuration. A series is identified by file and column position, not by header."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alphaloom.functions.calendar import week_end
from alphaloom.functions.text import split_csv_line, first_csv_cell
from alphaloom.functions.windows import Series
from alphaloom.operators.cleaning import get_latest_versions, nullify_non_finite
from alphaloom.operators.resample import WEEK, upsample_weekly
from alphaloom.operators.series_methods import PrepMethods, apply_prep_methods
from alphaloom.session import repartition_by_keys, num_tasks_for_rows
from alphaloom.sources.search_exports import PREAMBLE_LINES, parse_export_line
from alphaloom.sources.series_csv import parse_numeric_cell
from alphaloom.sources.storage import Location, materialize
from alphaloom.sources.text_files import TextFiles, validate_relative_path
from alphaloom.sources.time_formats import (
    INFER_FORMAT,
    STRICT_FORMAT,
    parse_time_by_format,
    infer_formats,
    validate_formats,
)

SERIES_LAYOUT = "series"
MONTHLY_EXPORT_LAYOUT = "monthly_export"


@dataclass(frozen=True)
class NamedFile:
    """A path relative to the data directory and its layout: a ``series`` CSV with a header, or a search ``monthly_export``.

    Only the ``series`` layout accepts a ``time_format``; see ``time_formats``.
    """

    file: str
    layout: str = SERIES_LAYOUT
    time_format: str = STRICT_FORMAT

    def __post_init__(self) -> None:
        if self.layout not in (SERIES_LAYOUT, MONTHLY_EXPORT_LAYOUT):
            raise ValueError(
                f"unknown layout {self.layout!r}; choose from {SERIES_LAYOUT}, {MONTHLY_EXPORT_LAYOUT}"
            )
        if self.layout == MONTHLY_EXPORT_LAYOUT and self.time_format:
            raise ValueError(
                f"{self.file} is a {MONTHLY_EXPORT_LAYOUT}, which takes no time format"
            )
        validate_relative_path(self.file)


@dataclass(frozen=True)
class ConfiguredFiles:
    """The contents of the files in ``wanted``, a manifest of unique ``file_id``, ``file``, ``layout`` and ``prep_method``.

    A file can be of any size and listed under several ids. Parsing rules and line numbers match ``series_csv`` and
    ``search_exports``, unless the file overrides timestamp parsing with a ``time_format``.
    ``patterns`` holds the time formats in use.
    """

    wanted: DataFrame
    text: TextFiles
    patterns: frozenset[str]

    @classmethod
    def read(
        cls, root: Location, manifest_df: DataFrame, missing_ok: bool = False
    ) -> "ConfiguredFiles":
        """Read only the files in ``manifest_df`` from ``root``. A missing file is an error unless ``missing_ok`` is set.

        File names are collected to the driver, which needs the file list to plan the scan anyway.
        In the result's ``wanted``, time formats marked for inference are replaced with the inferred format.
        """
        configured_format = (
            F.col("time_format")
            if "time_format" in manifest_df.columns
            else F.lit(None)
        )
        manifest_df = manifest_df.withColumn(
            "time_format", F.coalesce(configured_format, F.lit(STRICT_FORMAT))
        )
        file_specs = (
            manifest_df.select("file", "layout", "time_format")
            .distinct()
            .toArrow()
            .to_pylist()
        )
        files = {
            NamedFile(**spec).file for spec in file_specs if spec["file"] is not None
        }
        if not missing_ok and any(spec["file"] is None for spec in file_specs):
            raise FileNotFoundError("a source names no file")
        formats = {spec["time_format"] for spec in file_specs}
        validate_formats(root.spark, formats - {STRICT_FORMAT, INFER_FORMAT})
        text_files = TextFiles.read(root, files, missing_ok)
        if INFER_FORMAT in formats:
            manifest_df = materialize(_with_inferred_formats(manifest_df, text_files))
            formats = set(manifest_df.agg(F.collect_set("time_format")).first()[0])
        return cls(manifest_df, text_files, frozenset(formats - {STRICT_FORMAT}))

    def readings(self) -> DataFrame:
        """Return ``file_id``, ``prep_method``, ``column_no``, ``obs_ts``, ``reading`` and ``line_no``.

        Duplicate timestamps keep the entire last line. Exports are upsampled to Mondays using the latest month's value.
        """
        return self._readings_by_week().drop(WEEK)

    def prepared(self, methods: PrepMethods) -> DataFrame:
        """Apply each file's prep method, built in or from ``methods``, to its ``readings``; see ``apply_prep_methods``."""
        return apply_prep_methods(
            self._readings_by_week(),
            methods,
            _explode_columns(self._lines),
            num_tasks_for_rows(self.text.n_lines),
        )

    def skipped_lines(self) -> DataFrame:
        """Return ``file``, ``line_no`` and ``line`` for each non-empty data line without a valid timestamp or month."""
        lines_df = self.text.lines(
            self.wanted.select("file", "layout", "time_format").distinct()
        ).filter("line != ''")
        skipped_dfs = [
            self._series_lines(lines_df).filter("obs_ts IS NULL"),
            _parse_export_lines(lines_df).filter("month IS NULL"),
        ]
        return DataFrame.union(
            *(df.select("file", "line_no", "line") for df in skipped_dfs)
        ).distinct()

    @cached_property
    def _lines(self) -> DataFrame:
        return self.text.lines(
            self.wanted, width=F.size(split_csv_line(F.col("first_line"))) - 1
        )

    def _readings_by_week(self) -> DataFrame:
        """Return the readings partitioned by file and week, so deduplication and weekly aggregation share one shuffle."""
        num_tasks = num_tasks_for_rows(self.text.n_lines)
        parsed_df = _extract_series_values(self._series_lines(self._lines)).unionByName(
            _extract_export_values(self._lines, num_tasks)
        )
        partitioned_df = repartition_by_keys(
            parsed_df.withColumn(WEEK, week_end(F.col("obs_ts"))),
            ["file_id", WEEK],
            num_tasks,
        )
        cells_df = _explode_columns(
            get_latest_versions(
                partitioned_df,
                ["file_id", "obs_ts", WEEK, "prep_method", "width"],
                "line_no",
            )
        )
        reading = F.get("values", F.col("column_no") - 1).alias("reading")
        return nullify_non_finite(
            cells_df.select(
                "file_id",
                "prep_method",
                "column_no",
                "obs_ts",
                reading,
                "line_no",
                WEEK,
            )
        )

    def _series_lines(self, lines_df: DataFrame) -> DataFrame:
        body_df = lines_df.filter(
            (F.col("layout") == SERIES_LAYOUT) & (F.col("line_no") > 1)
        )
        return body_df.withColumn(
            "obs_ts",
            parse_time_by_format(
                first_csv_cell(F.col("line")), F.col("time_format"), self.patterns
            ),
        )


def _with_inferred_formats(manifest_df: DataFrame, text_files: TextFiles) -> DataFrame:
    needs_inference = F.col("time_format") == INFER_FORMAT
    lines_df = text_files.lines(
        manifest_df.filter(needs_inference).select("file").distinct()
    ).filter("line_no > 1")
    formats_df = infer_formats(
        lines_df.select("file", first_csv_cell(F.col("line")).alias("cell"))
    )
    inferred_df = (
        manifest_df.filter(needs_inference)
        .drop("time_format")
        .join(formats_df, "file", "left")
        .fillna({"time_format": STRICT_FORMAT})
    )
    return manifest_df.filter(~needs_inference).unionByName(inferred_df)


def _parse_export_lines(lines_df: DataFrame) -> DataFrame:
    body_df = lines_df.filter(
        (F.col("layout") == MONTHLY_EXPORT_LAYOUT) & (F.col("line_no") > PREAMBLE_LINES)
    )
    return body_df.withColumn("parsed", parse_export_line(F.split("line", ","))).select(
        "*", "parsed.*"
    )


def _explode_columns(lines_df: DataFrame) -> DataFrame:
    return lines_df.filter("width > 0").withColumn(
        "column_no", F.explode(F.sequence(F.lit(1), "width"))
    )


def _extract_series_values(lines_df: DataFrame) -> DataFrame:
    values = F.transform(
        F.slice(split_csv_line(F.col("line")), 2, F.col("width")), parse_numeric_cell
    ).alias("values")
    return lines_df.filter("obs_ts IS NOT NULL").select(
        "file_id", "prep_method", "width", "obs_ts", values, "line_no"
    )


def _extract_export_values(lines_df: DataFrame, num_tasks: int) -> DataFrame:
    monthly_series = Series(("file_id", "prep_method"), "month")
    valid_df = (
        _parse_export_lines(lines_df)
        .filter("month IS NOT NULL")
        .select(*monthly_series.columns, "interest", "line_no")
    )
    monthly_df = repartition_by_keys(
        get_latest_versions(valid_df, monthly_series.columns, "line_no"),
        ["file_id"],
        num_tasks,
    )
    select_exprs = [
        f"CAST({WEEK} AS timestamp_ntz) AS obs_ts",
        "array(double(interest)) AS `values`",
        "line_no",
    ]
    return upsample_weekly(monthly_df, monthly_series).selectExpr(
        *monthly_series.keys, "1 AS width", *select_exprs
    )
