"""Jobs that ingest vendor files and downloads, and validate and maintain stored bars and prices."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alphaloom.operators.cleaning import nullify_non_finite
from alphaloom.operators.diagnostics import feed_revisions
from alphaloom.operators.gaps import find_trading_gaps
from alphaloom.operators.series_files import (
    files_with_unknown_method,
    prepare_series,
    prepare_series_with_methods,
)
from alphaloom.plans.bar_history import DailyBarHistory, validate_and_store_bars
from alphaloom.plans.collect import adjust_and_report_splits
from alphaloom.queries.smoothing import smoothed_median, weekly_median
from alphaloom.sources.downloads import flatten_downloads, find_rejected_tickers
from alphaloom.sources.search_exports import audit_exports, parse_monthly_interest
from alphaloom.sources.series_csv import parse_series_readings, skipped_lines
from alphaloom.sources.storage import new_scratch_location, write_table
from alphaloom.sources.tables import (
    ASSETS,
    BAR_DOWNLOADS,
    PRICE_BARS,
    SEARCH_EXPORTS,
    SERIES_FILES,
    WEEKLY_PRICES,
)


def scan_series_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse series CSV files with arbitrary columns into one long-format table, and quarantine malformed lines."""
    files = SERIES_FILES.load(spark, data_dir).drop("prep_method")
    write_table(skipped_lines(files), new_scratch_location(spark, "skipped-lines"))
    return parse_series_readings(files.drop("file_name"))


def preprocess_series_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample or forward-fill each series file by its configured method, and report files with an unknown method."""
    files = SERIES_FILES.load(spark, data_dir)
    write_table(
        files_with_unknown_method(files), new_scratch_location(spark, "unknown-methods")
    )
    return prepare_series(files)


def preprocess_custom_methods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preprocess series files with custom methods: the weekly median where configured, otherwise a smoothed median."""
    method = F.when(F.col("prep_method") == "median", "median").otherwise("smooth")
    files = SERIES_FILES.load(spark, data_dir).withColumn("prep_method", method)
    weekly_df = prepare_series_with_methods(
        files, {"median": weekly_median, "smooth": smoothed_median}
    )
    return weekly_df.selectExpr(
        "file_id",
        "column_no",
        "date(obs_ts) AS week_end",
        "prep_method AS method_name",
        "reading",
    )


def scan_monthly_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the monthly values from every search-interest export, including superseded exports."""
    return parse_monthly_interest(SEARCH_EXPORTS.load(spark, data_dir))


def audit_search_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each search-interest export for a header and for missing, duplicate and unparseable months."""
    return audit_exports(SEARCH_EXPORTS.load(spark, data_dir))


def conform_ohlcv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten wide vendor downloads into daily bars, and report the tickers that lack a required field."""
    downloads = BAR_DOWNLOADS.load(spark, data_dir)
    write_table(
        find_rejected_tickers(downloads),
        new_scratch_location(spark, "rejected-tickers"),
    )
    return flatten_downloads(downloads)


def validate_price_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split raw bars into clean and quarantine tables, and return the quarantined rows with their rejection reasons."""
    _, quarantine = validate_and_store_bars(
        PRICE_BARS.load(spark, data_dir), new_scratch_location(spark, "screened-bars")
    )
    return quarantine.select("bar_id", "symbol", "bar_ts", "reason")


def split_adjusted_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect and report stock splits, and back-adjust earlier bars so features do not treat splits as price moves."""
    bars = PRICE_BARS.load_current(spark, data_dir)
    prices = WEEKLY_PRICES.load_current(spark, data_dir)
    return adjust_and_report_splits(bars, prices, new_scratch_location(spark, "splits"))


def upsert_daily_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a daily history from the bar feed, upsert the vendor downloads into it and return the result."""
    history = DailyBarHistory(new_scratch_location(spark, "daily-bars"))
    history.rebuild(PRICE_BARS.load_current(spark, data_dir))
    history.merge(flatten_downloads(BAR_DOWNLOADS.load(spark, data_dir)))
    return history.read()


def snapshot_revisions(
    spark: SparkSession, data_dir: str, since: date = date(2025, 7, 1)
) -> DataFrame:
    """Return the weekly prices added or revised on or after ``since``, for review before retraining."""
    raw_prices = nullify_non_finite(WEEKLY_PRICES.load(spark, data_dir))
    is_old = F.col(WEEKLY_PRICES.arrival) < since
    changes = feed_revisions(
        raw_prices, WEEKLY_PRICES.series, "adj_close", WEEKLY_PRICES.delivery_id, is_old
    )
    return changes.withColumnsRenamed(
        {"old_value": "old_close", "new_value": "new_close"}
    )


def trading_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each asset's halts, outages and no-trade periods, which weekly bars and forward-filled closes would hide."""
    bars = PRICE_BARS.load_current(spark, data_dir)
    return find_trading_gaps(bars, ASSETS.load(spark, data_dir).select("symbol"))
