"""Align weekly closes by date for any number of watch lists, each with its own symbols and date range."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alphaloom.operators.align import ASSET_KEY, join_linked_series
from alphaloom.operators.alpha import PRICE_SERIES


def get_watch_list_closes(
    watch_lists: DataFrame, prices: DataFrame, default_start: date = date(2018, 1, 1)
) -> DataFrame:
    """Return each list's closes in long format: ``list_id``, ``price_date``, ``column_no``, ``symbol``, ``adj_close``.

    ``column_no`` is the 1-based position in the list's ``symbols`` after removing NULLs and duplicates. Symbols are
    matched to the current ``prices`` by exact name, and unknown symbols get NULL closes. A list covers the dates on
    which any of its symbols has a price row, from ``start_date`` (or ``default_start``) until ``end_date``, exclusive.

    Hot keys, such as an index that is on most lists, are replicated for the join by ``join_linked_series``.
    """
    cleaned_lists = watch_lists.withColumn(
        "symbols", F.array_distinct(F.array_compact("symbols"))
    )
    entries = cleaned_lists.select(
        "*", F.posexplode("symbols").alias("place", "wanted")
    )
    entries = entries.select(
        F.struct("list_id", "place", "start_date", "end_date").alias(ASSET_KEY),
        "wanted",
    )
    matched_prices = join_linked_series(
        entries, prices, PRICE_SERIES, {"wanted": {"adj_close": "adj_close"}}
    )

    price_date = F.col(PRICE_SERIES.time)
    start_date = F.coalesce("start_date", F.lit(default_start))
    closes = matched_prices.select(f"{ASSET_KEY}.*", price_date, "adj_close")
    closes = closes.filter(
        (price_date >= start_date)
        & (F.col("end_date").isNull() | (price_date < F.col("end_date")))
    )
    closes_by_position = F.map_from_entries(
        F.collect_list(F.struct("place", "adj_close"))
    ).alias("closes")
    closes_by_date = (
        closes.groupBy("list_id", price_date)
        .agg(closes_by_position)
        .join(cleaned_lists.select("list_id", "symbols"), "list_id")
    )
    symbol_closes = F.transform(
        "symbols",
        lambda symbol, index: F.struct(
            (index + 1).alias("column_no"),
            symbol.alias("symbol"),
            F.try_element_at("closes", index).alias("adj_close"),
        ),
    )
    return closes_by_date.select("list_id", price_date, F.inline(symbol_closes))
