"""Stage 1, collection: ingest vendor deliveries and write cleaned series to the raw folder."""

import logging
from collections.abc import Callable, Iterable, Mapping
from dataclasses import replace
from functools import partial, reduce
from typing import Any

from pyspark.sql import DataFrame

from alphaloom.functions.calendar import FRIDAY
from alphaloom.functions.windows import Series
from alphaloom.operators.bars import BAR_SERIES, OHLCV, add_weekly_liquidity_metrics
from alphaloom.operators.cleaning import filter_symbols_and_dates
from alphaloom.operators.macro import resample_macro_weekly
from alphaloom.operators.resample import with_week_key
from alphaloom.operators.splits import detect_splits, adjust_bars_for_splits
from alphaloom.plans.run import Run
from alphaloom.session import run_concurrently, repartition_by_keys, num_tasks_for_rows
from alphaloom.sources import raw_series, tables
from alphaloom.sources.named_files import ConfiguredFiles, NamedFile
from alphaloom.sources.raw_series import RawSource
from alphaloom.sources.search_exports import (
    MONTHLY_SERIES,
    get_latest_exports,
    compute_weekly_interest,
)
from alphaloom.sources.storage import (
    Location,
    materialize,
    read_table,
    scratch_scope,
    write_table,
)

logger = logging.getLogger(__name__)

# Parsing expands each export from one small row into hundreds, so input bytes are a poor estimate of task size.
EXPORTS_PER_TASK = 1000


def run_collect(run: Run) -> list[RawSource]:
    """Collect all configured sources concurrently, and return them."""
    sources = [
        source for source in _COLLECTORS if run.config.collect.origins[source.name]
    ]
    for source in _COLLECTORS:
        if source not in (*sources, raw_series.RAW_FILES):
            logger.warning(
                "No %s source is configured, so it is not collected.", source.name
            )
    run_concurrently(
        run.spark, *[partial(collect_source, run, source) for source in sources]
    )
    return sources


def collect_source(run: Run, source: RawSource) -> None:
    """Write one source's series to the raw folder, overwriting the output of any earlier run."""
    with scratch_scope():
        source.write(build_source_rows(run, source), run.raw_folder)


def build_source_rows(run: Run, source: RawSource) -> DataFrame:
    """Return the series that collecting ``source`` would write."""
    origin = run.config.collect.origins[source.name]
    if not origin:
        raise ValueError(f"no {source.name} source is configured")
    return _COLLECTORS[source](run, origin)


def list_raw_series(run: Run, sources: Iterable[RawSource]) -> DataFrame:
    """Return a summary of every series in ``sources``, based on its files in the raw folder."""
    return reduce(
        DataFrame.unionByName, [source.describe(run.raw_folder) for source in sources]
    )


def adjust_and_report_splits(
    bars: DataFrame, prices: DataFrame, report_location: Location
) -> DataFrame:
    """Detect splits using the adjusted ``prices``, save them as CSV, and return the current ``bars`` split-adjusted."""
    bars = materialize(bars.select(*BAR_SERIES.columns, *OHLCV))
    write_table(detect_splits(bars, prices), report_location, "csv")
    return adjust_bars_for_splits(bars, read_table(report_location))


def _prices(run: Run, origin: str) -> DataFrame:
    feed = tables.WEEKLY_PRICES
    deliveries = _load_filtered_feed(run, feed, origin)
    # Repartition explicitly, or the aggregation that applies corrections would run in a fixed number of tasks.
    repartitioned = repartition_by_keys(
        deliveries, feed.series.columns, num_tasks_for_rows(deliveries.count())
    )
    return feed.current(repartitioned).select("symbol", "price_date", "adj_close")


def _collect_macro(run: Run, origin: str) -> DataFrame:
    """Resample macro observations to weekly. ``origin`` is the metadata table that lists and names the series."""
    observations = _current(
        run, tables.MACRO_OBSERVATIONS, tables.MACRO_OBSERVATIONS.name
    )
    return resample_macro_weekly(
        _load_table(run, tables.MACRO_SERIES, origin), observations
    )


def _collect_search(run: Run, origin: str) -> DataFrame:
    """Compute weekly search interest from the latest exports. The configured date range is not applied."""
    exports = _load_table(run, tables.SEARCH_EXPORTS, origin)
    filtered_exports = filter_symbols_and_dates(
        exports, Series(("symbol",), "received_at"), run.config.collect.symbols
    )
    latest_exports = repartition_by_keys(
        get_latest_exports(filtered_exports),
        MONTHLY_SERIES.keys,
        num_tasks_for_rows(filtered_exports.count(), EXPORTS_PER_TASK),
    )
    return compute_weekly_interest(latest_exports).drop("export_id")


def _collect_microstructure(run: Run, origin: str) -> DataFrame:
    feed = tables.PRICE_BARS
    deliveries = _load_filtered_feed(run, feed, origin)
    num_tasks = num_tasks_for_rows(deliveries.count())
    if run.config.collect.adjust_splits:
        prices = build_source_rows(run, raw_series.RAW_PRICES)
        return add_weekly_liquidity_metrics(
            adjust_and_report_splits(
                feed.current(deliveries), prices, run.raw_folder / "splits"
            ),
            BAR_SERIES,
            num_tasks,
        )
    return add_weekly_liquidity_metrics(
        feed.current_by_week(deliveries, FRIDAY, num_tasks),
        with_week_key(BAR_SERIES),
        num_tasks,
    )


def _collect_files(run: Run, origin: Mapping[str, NamedFile]) -> DataFrame:
    """Read each file's value columns as series named ``name``, ``name:2`` and so on, after its configured name.

    Files are read in full regardless of size. Malformed lines and files that yield no rows are reported alongside
    the series.
    """
    config_rows = [
        (name, file.file, file.layout, file.time_format, None)
        for name, file in origin.items()
    ]
    schema = "file_id string, file string, layout string, time_format string, prep_method string"
    file_configs = run.spark.createDataFrame(config_rows, schema)
    files = ConfiguredFiles.read(Location(run.spark, run.data_dir), file_configs)
    readings = materialize(files.readings().drop("prep_method", "line_no"))
    empty_files = file_configs.join(
        readings.select("file_id").distinct(), "file_id", "left_anti"
    )
    write_table(files.skipped_lines(), run.raw_folder / "files_skipped_lines", "csv")
    write_table(
        empty_files.selectExpr("file", "layout", "file_id AS name"),
        run.raw_folder / "files_without_rows",
        "csv",
    )
    series_name_expr = (
        "if(column_no = 1, file_id, concat(file_id, ':', column_no)) AS series_name"
    )
    return readings.selectExpr(series_name_expr, "obs_ts", "reading")


def _load_table(run: Run, table: tables.Table, table_name: str) -> DataFrame:
    return replace(table, name=table_name).load(run.spark, run.data_dir)


def _current(run: Run, feed: tables.Feed, table_name: str) -> DataFrame:
    return feed.current(_load_filtered_feed(run, feed, table_name))


def _load_filtered_feed(run: Run, feed: tables.Feed, table_name: str) -> DataFrame:
    config = run.config.collect
    symbols = config.symbols if "symbol" in feed.series.keys else None
    deliveries = replace(feed, name=table_name).load_for_shuffle(
        run.spark, run.data_dir
    )
    return filter_symbols_and_dates(
        deliveries, feed.series, symbols, config.start, config.end
    )


_COLLECTORS: dict[RawSource, Callable[[Run, Any], DataFrame]] = {
    raw_series.RAW_PRICES: _prices,
    raw_series.RAW_MACRO: _collect_macro,
    raw_series.RAW_SEARCH: _collect_search,
    raw_series.RAW_MICROSTRUCTURE: _collect_microstructure,
    raw_series.RAW_FILES: _collect_files,
}
