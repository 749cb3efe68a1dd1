"""DuckDB reference queries for the jobs in ``alignment``."""

from alphaloom.operators.bars import OHLCV
from alphaloom.queries.alignment import WATCH_LIST
from alphaloom.queries.common_sql import (
    BAR_VALUES,
    BAR_TIME_WINDOW,
    CURRENT_BARS,
    CURRENT_PRICES,
    monday_on_or_after,
    week_grid,
)

DEDUPE_KEEP_LAST = f"""
SELECT symbol, bar_ts::DATE AS bar_date, bar_id, bar_ts, {BAR_VALUES}, count(*) OVER same_day - 1 AS n_dropped
FROM price_bars WINDOW same_day AS (PARTITION BY symbol, bar_ts::DATE)
QUALIFY row_number() OVER (same_day ORDER BY bar_ts DESC, bar_id DESC) = 1
"""

WEEKLY_CLOSE_FROM_BARS = f"""
SELECT symbol, date_trunc('week', bar_ts)::DATE AS week_start, arg_max(close_px, bar_ts) AS close_px,
    max(bar_ts) AS close_ts
FROM {CURRENT_BARS}
WHERE bar_ts >= DATE '2018-01-01' AND close_px IS NOT NULL
    AND symbol IN (SELECT unnest([symbol, benchmark]) FROM assets)
GROUP BY ALL
"""

WEEKLY_CLOSE_PANEL = f"""
PIVOT (FROM {CURRENT_PRICES} WHERE symbol IN {WATCH_LIST}) ON symbol IN {WATCH_LIST} USING max(adj_close)
"""

_LINKED_PRICE_COLUMNS = ["asset_px", "bench_px", "sector_px", "fear_px", "peer_px"]

ALIGN_OUTER = f"""
SELECT asset AS symbol, price_date, {", ".join(f"max(adj_close) FILTER (link = '{c}') AS {c}" for c in _LINKED_PRICE_COLUMNS)}
FROM (
    SELECT symbol AS asset, unnest({_LINKED_PRICE_COLUMNS}) AS link,
        unnest([symbol, benchmark, sector_fund, fear_index, peer]) AS series
    FROM assets
) JOIN {CURRENT_PRICES} prices ON prices.symbol = series
GROUP BY asset, price_date
"""

RESAMPLE_LAST = f"""
WITH weeks AS (
    SELECT symbol, {monday_on_or_after("bar_ts")} AS week_end, {", ".join(f"arg_max({c}, bar_ts) AS {c}" for c in OHLCV)}
    FROM {CURRENT_BARS} GROUP BY ALL
)
SELECT * FROM {week_grid("weeks", "symbol")} LEFT JOIN weeks USING (symbol, week_end)
"""

RESAMPLE_MEAN = f"""
WITH weeks AS (
    SELECT symbol, {monday_on_or_after("bar_ts")} AS week_end, {", ".join(f"avg({c}) AS {c}" for c in OHLCV)}, count(*) AS n_bars
    FROM {CURRENT_BARS} GROUP BY ALL
)
SELECT * REPLACE (coalesce(n_bars, 0) AS n_bars)
FROM {week_grid("weeks", "symbol")} LEFT JOIN weeks USING (symbol, week_end)
"""

FORWARD_FILL = f"""
SELECT symbol, bar_ts, {", ".join(f"last_value({c} IGNORE NULLS) OVER w AS {c}" for c in OHLCV)}
FROM {CURRENT_BARS} {BAR_TIME_WINDOW}
"""

ASOF_BENCHMARK_CLOSE = f"""
SELECT own.symbol, own.bar_ts, own.close_px, market.bar_ts AS bench_ts, market.close_px AS bench_close
FROM (FROM {CURRENT_BARS} JOIN assets USING (symbol)) own
ASOF LEFT JOIN {CURRENT_BARS} market ON own.benchmark = market.symbol AND own.bar_ts >= market.bar_ts
"""

MACRO_POINT_IN_TIME = """
WITH published AS (
    SELECT price_date, series_code, obs_date, arg_max_null(reading, obs_id) AS reading
    FROM (SELECT DISTINCT price_date FROM weekly_prices) JOIN macro_observations ON released_at < price_date
    GROUP BY ALL
), newest AS (
    SELECT price_date,
        arg_max(reading, obs_date) FILTER (series_code = 'YLD10') AS yield_10y,
        arg_max(reading, obs_date) FILTER (series_code = 'YLD02') AS yield_2y,
        arg_max(reading, obs_date) FILTER (series_code = 'POLRATE') AS policy_rate,
        arg_max(reading, obs_date) FILTER (series_code = 'PRICEIX') AS cpi
    FROM published WHERE isfinite(reading) GROUP BY ALL
)
SELECT * FROM (SELECT DISTINCT symbol, price_date FROM weekly_prices) LEFT JOIN newest USING (price_date)
"""

WATCH_LIST_CLOSES = f"""
WITH prices AS (FROM {CURRENT_PRICES}), asked AS (
    SELECT list_id, symbol, row_number() OVER (PARTITION BY list_id ORDER BY min(place))::INT AS column_no
    FROM (SELECT list_id, unnest(symbols) AS symbol, generate_subscripts(symbols, 1) AS place FROM watch_lists)
    WHERE symbol IS NOT NULL GROUP BY list_id, symbol
), dates AS (
    SELECT DISTINCT list_id, price_date FROM asked JOIN prices USING (symbol) JOIN watch_lists USING (list_id)
    WHERE price_date >= coalesce(start_date, DATE '2018-01-01') AND (end_date IS NULL OR price_date < end_date)
)
SELECT list_id, price_date, column_no, symbol, adj_close
FROM dates JOIN asked USING (list_id) LEFT JOIN prices USING (symbol, price_date)
"""
