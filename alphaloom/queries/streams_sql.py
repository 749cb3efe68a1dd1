"""DuckDB reference SQL for the final output of the jobs in ``streams`` that do not require a fitted model."""

from alphaloom.queries.common_sql import (
    BAR_VALUES,
    PRICE_DATE_WINDOW,
    CURRENT_BARS,
    CURRENT_PRICES,
    OHLC_AGGREGATES,
    pct_change_sql,
    friday_on_or_after,
    monday_on_or_after,
)
from alphaloom.queries.returns_sql import RESIDUAL_ALPHA
from alphaloom.queries.stages_sql import NEWEST_SEARCH_INTEREST

STREAM_INGEST_BARS = f"""
SELECT DISTINCT ON (bar_id) bar_id, symbol, bar_ts, {BAR_VALUES}, received_at,
    (received_at::DATE - bar_ts::DATE)::INT AS days_late
FROM price_bars
"""

STREAM_WEEKLY_BARS = f"""
SELECT symbol, {friday_on_or_after("bar_ts")} AS week_end, {OHLC_AGGREGATES}, coalesce(sum(volume), 0)::BIGINT AS volume,
    count(*) AS n_bars
FROM {CURRENT_BARS} GROUP BY ALL
"""

STREAM_LATEST_PRICES = f"""
SELECT *, lag(price_date) OVER w AS previous_date, lag(adj_close) OVER w AS previous_close,
    {pct_change_sql("adj_close")} AS last_return
FROM {CURRENT_PRICES} WHERE adj_close IS NOT NULL {PRICE_DATE_WINDOW} QUALIFY lead(price_date) OVER w IS NULL
"""

STREAM_RESIDUAL_ALPHA = f"SELECT symbol, price_date, beta_roll, alpha FROM ({RESIDUAL_ALPHA}) WHERE alpha IS NOT NULL"

STREAM_SEARCH_EXPORTS = NEWEST_SEARCH_INTEREST

STREAM_ALIGN_SOURCES = f"""
SELECT * FROM (
    SELECT symbol, {monday_on_or_after("price_date")} AS week_end, arg_max(adj_close, price_date) AS adj_close
    FROM {CURRENT_PRICES} GROUP BY ALL
) JOIN (
    SELECT symbol, {monday_on_or_after("bar_ts")} AS week_end, arg_max(close_px, bar_ts) AS close_px,
        coalesce(sum(volume), 0)::BIGINT AS volume
    FROM {CURRENT_BARS} GROUP BY ALL
) USING (symbol, week_end)
WHERE adj_close IS NOT NULL AND close_px IS NOT NULL
"""
