"""Parse vendor downloads of daily bars: wide responses with one column per field and ticker.

Values are looked up by column header, never by the order in which the tickers were requested.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from alphaloom.operators.cleaning import nullify_non_finite

# Maps each required vendor field to its bar column.
FIELDS = {
    "Open": "open_px",
    "High": "high_px",
    "Low": "low_px",
    "Close": "close_px",
    "Volume": "volume",
}


def flatten_downloads(downloads: DataFrame) -> DataFrame:
    """Return one row per download, accepted ticker and date, without a shuffle.

    Tickers missing a required field are dropped; see ``find_rejected_tickers``. Duplicate dates keep the last
    row. Missing and non-finite values become NULL.
    """
    accepted_tickers = F.filter(
        _ticker_field_positions(), lambda ticker: F.array_min(ticker.positions) > 0
    )
    accepted_df = downloads.select(
        "download_id",
        "day_rows",
        accepted_tickers.alias("accepted"),
        F.reverse("day_rows.bar_date").alias("newest_first"),
    )
    days_df = accepted_df.select(
        "download_id",
        "accepted",
        "newest_first",
        F.posexplode("day_rows").alias("index", "day"),
    )
    last_index = F.size("newest_first") - F.array_position(
        "newest_first", F.col("day.bar_date")
    )
    bars_df = days_df.filter(F.col("index") == last_index).select(
        "download_id", "day.*", F.inline("accepted")
    )
    value_cols = [
        F.get("cells", F.col("positions")[i] - 1).alias(name)
        for i, name in enumerate(FIELDS.values())
    ]
    return nullify_non_finite(
        bars_df.select("download_id", "symbol", "bar_date", *value_cols)
    )


def find_rejected_tickers(downloads: DataFrame) -> DataFrame:
    """Return one row per download and ticker that lacks required fields, listing them in ``missing_fields``."""
    tickers_df = downloads.select("download_id", F.inline(_ticker_field_positions()))
    missing_fields = [
        F.when(F.col("positions")[i] == 0, field) for i, field in enumerate(FIELDS)
    ]
    rejected_df = tickers_df.filter(F.array_min("positions") == 0)
    return rejected_df.select(
        "download_id",
        "symbol",
        F.concat_ws(",", *missing_fields).alias("missing_fields"),
    )


def _ticker_field_positions() -> Column:
    """Return ``struct(symbol, positions)`` per requested ticker: each field's 1-based column index, or 0 if missing."""

    def find_positions(ticker: Column) -> Column:
        headers = [
            F.struct(F.lit(field).alias("field_name"), ticker.alias("ticker"))
            for field in FIELDS
        ]
        positions = [
            F.coalesce(F.array_position("headers", header), F.lit(0)).cast("int")
            for header in headers
        ]
        return F.struct(ticker.alias("symbol"), F.array(*positions).alias("positions"))

    return F.transform(F.array_distinct(F.array_compact("tickers")), find_positions)
