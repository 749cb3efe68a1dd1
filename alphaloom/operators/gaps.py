"""Detect gaps of consecutive trading days on which an asset did not trade."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alphaloom.functions.windows import Series, lag, row_index
from alphaloom.operators.cleaning import filter_symbols_and_dates
from alphaloom.sources.storage import materialize

_SYMBOL_DAYS = Series(("symbol",), "day")
_CALENDAR = Series((), "day")


def find_trading_gaps(bars: DataFrame, symbols: DataFrame) -> DataFrame:
    """Return one row per symbol and run of consecutive trading days without a trade, after its first trade.

    A trade is a bar with a non-null close and a positive volume. A trading day is a day on which any of
    ``symbols`` trades. ``n_absent`` counts how many of the gap's ``n_days`` have no bar at all, which distinguishes
    a data outage from a trading halt. ``ongoing`` flags gaps that extend to the latest trading day.
    Gaps are derived from consecutive trades, so no rows are generated for missing days.
    """
    has_trade = F.count_if(F.col("close_px").isNotNull() & (F.col("volume") > 0)) > 0
    daily_df = bars.groupBy("symbol", F.col("bar_ts").cast("date").alias("day")).agg(
        has_trade.alias("traded")
    )
    daily_df = materialize(filter_symbols_and_dates(daily_df, _SYMBOL_DAYS, symbols))
    # The calendar has one row per distinct date, so it is small enough for an unpartitioned window and a broadcast.
    day_index_cols = [
        row_index(_CALENDAR).alias("day_no"),
        F.count("*").over(_CALENDAR.whole).alias("all_days"),
    ]
    calendar_df = F.broadcast(
        materialize(
            daily_df.filter("traded")
            .select("day")
            .distinct()
            .select("day", *day_index_cols)
        )
    )

    row_index_cols = {
        "row_no": row_index(_SYMBOL_DAYS),
        "all_rows": F.count("*").over(_SYMBOL_DAYS.whole),
    }
    trades_df = (
        daily_df.join(calendar_df, "day").withColumns(row_index_cols).filter("traded")
    )
    next_day, next_row = (
        lag(F.col(index_col), _SYMBOL_DAYS, -1) for index_col in ("day_no", "row_no")
    )
    gaps_df = trades_df.select(
        "symbol",
        (F.col("day_no") + 1).alias("first_no"),
        (F.coalesce(next_day, "all_days") - 1).alias("last_no"),
        (F.coalesce(next_row, "all_rows") - F.col("row_no") - 1).alias("n_present"),
        next_day.isNull().alias("ongoing"),
    ).filter("first_no <= last_no")

    for bound in ("first", "last"):
        gaps_df = gaps_df.join(
            calendar_df.selectExpr(f"day_no AS {bound}_no", f"day AS {bound}_date"),
            f"{bound}_no",
        )
    gap_lengths_df = gaps_df.withColumn(
        "n_days", F.col("last_no") - F.col("first_no") + 1
    )
    n_absent = (F.col("n_days") - F.col("n_present")).alias("n_absent")
    return gap_lengths_df.select(
        "symbol", "first_date", "last_date", "n_days", n_absent, "ongoing"
    )
