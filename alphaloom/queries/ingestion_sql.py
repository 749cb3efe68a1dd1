"""DuckDB reference queries for the jobs in ``ingestion``."""

from alphaloom.queries.common_sql import (
    CURRENT_BARS,
    CURRENT_PRICES,
    OHLC_AGGREGATES,
    MIDYEAR_PRICES,
    select_finite,
    monday_on_or_after,
    week_grid,
)

_LINES = r"string_split_regex(csv_text, '\r?\n')"
_NUMBERED_LINES = (
    f"unnest({_LINES}) AS line, generate_subscripts({_LINES}, 1)::INT AS line_no"
)

SCAN_SERIES_CSV = rf"""
WITH split AS (
    SELECT file_id, line_no, [
        if(regexp_full_match(cell, '"([^"]|"")*"'), replace(cell[2:-2], '""', '"'), cell)
        FOR cell IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
    ] AS cells
    FROM (SELECT file_id, {_NUMBERED_LINES} FROM series_files)
), header AS (
    SELECT file_id, unnest(cells[2:]) AS series_name, generate_subscripts(cells[2:], 1)::INT AS column_no
    FROM split WHERE line_no = 1
), cells AS (
    SELECT *, try_strptime(cells[1], ['%Y-%m-%d', '%Y-%m-%d %H:%M:%S']) AS obs_ts, trim(cells[column_no + 1], ' ') AS c
    FROM split JOIN header USING (file_id)
    WHERE line_no > 1 AND regexp_full_match(cells[1], '\d\d\d\d-\d\d-\d\d( \d\d:\d\d:\d\d)?')
)
SELECT file_id, line_no, column_no, series_name, obs_ts, {select_finite("reading")}
FROM (
    SELECT *, if(regexp_full_match(c, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'), try_cast(c AS DOUBLE), NULL) AS reading
    FROM cells WHERE obs_ts IS NOT NULL
)
"""

_FILE_SERIES = "file_id, column_no, series_name, prep_method"

PREPROCESS_SERIES_FILES = f"""
WITH kept AS (
    SELECT r.*, coalesce(prep_method, 'last') AS prep_method
    FROM ({SCAN_SERIES_CSV}) r JOIN series_files USING (file_id)
    QUALIFY row_number() OVER (PARTITION BY file_id, column_no, obs_ts ORDER BY line_no DESC) = 1
), weeks AS (
    SELECT {_FILE_SERIES}, {monday_on_or_after("obs_ts")} AS week_end, avg(reading) AS average, arg_max(reading, obs_ts) AS latest
    FROM kept WHERE prep_method IN ('last', 'mean') GROUP BY ALL
)
SELECT {_FILE_SERIES}, week_end::TIMESTAMP AS obs_ts, if(prep_method = 'mean', average, latest) AS reading
FROM {week_grid("weeks", _FILE_SERIES)} LEFT JOIN weeks USING ({_FILE_SERIES}, week_end)
UNION ALL
SELECT {_FILE_SERIES}, obs_ts, arg_max(reading, obs_ts) OVER (PARTITION BY file_id, column_no ORDER BY obs_ts)
FROM kept WHERE prep_method = 'ffill'
"""

PREPROCESS_CUSTOM_METHODS = f"""
WITH kept AS (
    FROM ({SCAN_SERIES_CSV}) QUALIFY line_no = max(line_no) OVER (PARTITION BY file_id, column_no, obs_ts)
), weeks AS (
    SELECT file_id, column_no, {monday_on_or_after("obs_ts")} AS week_end, median(reading) AS middle FROM kept GROUP BY ALL
), known AS (
    SELECT file_id, column_no, week_end, list_reduce(list(middle) OVER w, lambda a, b: (a + b) / 2) AS s
    FROM weeks WHERE middle IS NOT NULL WINDOW w AS (PARTITION BY file_id, column_no ORDER BY week_end)
)
SELECT file_id, column_no, week_end, if(prep_method = 'median', 'median', 'smooth') AS method_name,
    if(method_name = 'median', middle, arg_max(s, week_end) OVER so_far) AS reading
FROM {week_grid("weeks", "file_id, column_no")} JOIN series_files USING (file_id)
LEFT JOIN weeks USING (file_id, column_no, week_end) LEFT JOIN known USING (file_id, column_no, week_end)
WINDOW so_far AS (PARTITION BY file_id, column_no ORDER BY week_end)
"""

SPLIT_ADJUSTED_BARS = f"""
WITH bars AS (FROM {CURRENT_BARS}), moves AS (
    SELECT symbol, bar_ts, close_px, lag(close_px) OVER (PARTITION BY symbol ORDER BY bar_ts) AS previous
    FROM bars WHERE close_px > 0
), ratios AS (
    SELECT m.symbol, max(bar_ts) AS close_ts, arg_max(close_px, bar_ts) / adj_close AS ratio
    FROM moves m JOIN {CURRENT_PRICES} p ON m.symbol = p.symbol AND price_date = date_trunc('week', bar_ts)
    WHERE adj_close > 0 GROUP BY m.symbol, price_date, adj_close
), steps AS (
    SELECT symbol, close_ts, lead(close_ts) OVER w AS next_ts, ratio / lead(ratio) OVER w AS size
    FROM ratios WINDOW w AS (PARTITION BY symbol ORDER BY close_ts) QUALIFY size > 1.4 OR size < 1 / 1.4
), splits AS (
    SELECT symbol AS stock, close_ts, size,
        first(bar_ts ORDER BY greatest(close_px / previous, previous / close_px) DESC, bar_ts) AS split_ts
    FROM steps JOIN moves USING (symbol) WHERE bar_ts > close_ts AND bar_ts <= next_ts GROUP BY ALL
), factors AS (
    SELECT symbol, bar_ts, coalesce(product(size), 1) AS f
    FROM bars LEFT JOIN splits ON stock = symbol AND split_ts > bar_ts GROUP BY ALL
)
SELECT symbol, bar_ts, f AS split_factor, open_px / f AS open_px, high_px / f AS high_px, low_px / f AS low_px,
    close_px / f AS close_px, volume * f AS volume
FROM bars JOIN factors USING (symbol, bar_ts)
"""

_EXPORT_LINES = rf"""(
    SELECT symbol, export_id, line_no,
        if(regexp_matches(line, '^\d\d\d\d-\d\d(,|$)'), try_cast(line[:7] || '-01' AS DATE), NULL) AS month,
        try_cast(regexp_extract(line, '^[^,]*, *(\d\d?\d?) *(,|$)', 1) AS BIGINT) AS interest
    FROM (SELECT symbol, export_id, {_NUMBERED_LINES} FROM search_exports) WHERE line_no > 3 AND line <> ''
)"""

SCAN_MONTHLY_EXPORT = f"""
SELECT symbol, export_id, month, interest FROM {_EXPORT_LINES} WHERE month IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY export_id, month ORDER BY line_no DESC) = 1
"""

AUDIT_SEARCH_EXPORTS = f"""
SELECT export_id, symbol, coalesce(starts_with({_LINES}[3], 'Month,'), false) AS has_header,
    count(DISTINCT month) AS n_months, count(month) - count(DISTINCT month) AS n_repeated,
    count(month) FILTER (interest IS NULL) AS n_unreadable, count(line_no) - count(month) AS n_rejected,
    coalesce(date_diff('month', min(month), max(month)) + 1 - count(DISTINCT month), 0) AS n_absent,
    min(month) AS first_month, max(month) AS last_month
FROM search_exports LEFT JOIN {_EXPORT_LINES} USING (export_id, symbol) GROUP BY ALL
"""

_CELLS = ", ".join(
    f"day_row.cells[positions[{field_index}]] AS {name}"
    for field_index, name in enumerate(
        ["open_px", "high_px", "low_px", "close_px", "volume"], start=1
    )
)

CONFORM_OHLCV = f"""
WITH fields AS (
    SELECT download_id, h.ticker AS symbol, min(place) AS place,
        list_position(['Open', 'High', 'Low', 'Close', 'Volume'], h.field_name) AS field
    FROM (SELECT *, unnest(headers) AS h, generate_subscripts(headers, 1) AS place FROM bar_downloads)
    WHERE list_contains(tickers, h.ticker) AND field IS NOT NULL GROUP BY ALL
), accepted AS (
    SELECT download_id, symbol, list(place ORDER BY field) AS positions FROM fields GROUP BY ALL HAVING count(*) = 5
), days AS (
    FROM (SELECT download_id, unnest(day_rows) AS day_row, generate_subscripts(day_rows, 1) AS i FROM bar_downloads)
    WHERE day_row.bar_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY download_id, day_row.bar_date ORDER BY i DESC) = 1
)
SELECT download_id, symbol, day_row.bar_date, {select_finite("open_px", "high_px", "low_px", "close_px", "volume")}
FROM (SELECT *, {_CELLS} FROM accepted JOIN days USING (download_id))
"""

VALIDATE_PRICE_BARS = """
SELECT bar_id, symbol, bar_ts, CASE
    WHEN bar_id < max(bar_id) OVER (PARTITION BY symbol, bar_ts) THEN 'superseded'
    WHEN (isfinite(open_px) AND isfinite(high_px) AND isfinite(low_px) AND isfinite(close_px)) IS NOT TRUE
        OR volume IS NULL THEN 'missing_value'
    WHEN least(open_px, high_px, low_px, close_px) <= 0 THEN 'bad_price'
    WHEN least(open_px, close_px) < low_px OR greatest(open_px, close_px) > high_px THEN 'bad_range'
    WHEN volume < 0 THEN 'bad_volume'
END AS reason
FROM (SELECT DISTINCT ON (bar_id) * FROM price_bars) QUALIFY reason IS NOT NULL
"""

UPSERT_DAILY_BARS = f"""
FROM (
    SELECT symbol, bar_ts::DATE AS bar_date, {OHLC_AGGREGATES}, sum(volume)::DOUBLE AS volume
    FROM {CURRENT_BARS} GROUP BY ALL
    UNION ALL BY NAME
    FROM ({CONFORM_OHLCV}) WHERE coalesce(open_px, high_px, low_px, close_px, volume) IS NOT NULL
)
QUALIFY row_number() OVER (PARTITION BY symbol, bar_date ORDER BY download_id DESC NULLS LAST) = 1
"""

SNAPSHOT_REVISIONS = f"""
SELECT symbol, price_date, if(earlier.symbol IS NULL, 'added', 'revised') AS change_kind,
    earlier.adj_close AS old_close, later.adj_close AS new_close
FROM {CURRENT_PRICES} later LEFT JOIN {MIDYEAR_PRICES} earlier USING (symbol, price_date)
WHERE earlier.symbol IS NULL OR earlier.adj_close IS DISTINCT FROM later.adj_close
"""

TRADING_GAPS = f"""
WITH days AS (
    SELECT symbol, bar_ts::DATE AS day, bool_or(close_px IS NOT NULL AND coalesce(volume, 0) > 0) AS traded
    FROM {CURRENT_BARS} SEMI JOIN assets USING (symbol) GROUP BY ALL
), calendar AS (
    SELECT DISTINCT day FROM days WHERE traded
), grid AS (
    SELECT symbol, day, traded, count(*) FILTER (traded) OVER (PARTITION BY symbol ORDER BY day) AS n_trades
    FROM (SELECT symbol, day FROM assets, calendar) LEFT JOIN days USING (symbol, day)
)
SELECT symbol, min(day) AS first_date, max(day) AS last_date, count(*) AS n_days, count(*) - count(traded) AS n_absent,
    max(day) = (SELECT max(day) FROM calendar) AS ongoing
FROM grid WHERE n_trades > 0 AND traded IS NOT TRUE GROUP BY symbol, n_trades
"""
