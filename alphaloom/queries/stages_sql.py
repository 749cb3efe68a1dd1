"""DuckDB reference SQL for the queries in ``stages`` that do not require a fitted model."""

from alphaloom.queries.common_sql import (
    WEEK_WINDOW,
    CURRENT_BARS,
    CURRENT_PRICES,
    OHLC_AGGREGATES,
    beta,
    pct_change_sql,
    select_finite,
    friday_on_or_after,
    mean,
    monday_on_or_after,
    has_changed,
    rolling,
    week_grid,
    zscore,
)
from alphaloom.queries.ingestion_sql import SCAN_MONTHLY_EXPORT

COLLECT_WEEKLY_PRICES = (
    f"SELECT * FROM {CURRENT_PRICES} WHERE price_date >= DATE '2018-01-01'"
)

COLLECT_MACRO_WEEKLY = f"""
WITH weeks AS (
    SELECT series_code, {monday_on_or_after("obs_date")} AS week_end, arg_max(reading, obs_date) AS reading
    FROM (
        SELECT series_code, obs_date, {select_finite("reading")} FROM macro_observations WHERE obs_date >= DATE '2018-01-01'
        QUALIFY row_number() OVER (PARTITION BY series_code, obs_date ORDER BY obs_id DESC) = 1
    ) GROUP BY ALL
)
SELECT series_code, series_name, week_end, reading
FROM {week_grid("weeks", "series_code")} LEFT JOIN weeks USING (series_code, week_end)
JOIN macro_series USING (series_code)
"""

NEWEST_SEARCH_INTEREST = f"""
WITH months AS (
    SELECT *, {monday_on_or_after("month")} AS week_end FROM ({SCAN_MONTHLY_EXPORT})
    WHERE export_id IN (SELECT max(export_id) FROM search_exports GROUP BY symbol)
)
SELECT grid.symbol, grid.week_end, interest, export_id
FROM {week_grid("months", "symbol")} grid ASOF JOIN months ON grid.symbol = months.symbol AND grid.week_end >= month
"""

COLLECT_SEARCH_INTEREST = (
    f"SELECT symbol, week_end, interest FROM ({NEWEST_SEARCH_INTEREST})"
)

COLLECT_MICROSTRUCTURE = f"""
WITH weeks AS (
    SELECT symbol, {friday_on_or_after("bar_ts")} AS week_end, {OHLC_AGGREGATES}, sum(volume) AS volume
    FROM {CURRENT_BARS} WHERE bar_ts >= DATE '2018-01-01' GROUP BY ALL
), gridded AS (
    SELECT * REPLACE (coalesce(volume, 0)::BIGINT AS volume), arg_max(close_px, week_end) OVER w AS filled
    FROM {week_grid("weeks", "symbol")} LEFT JOIN weeks USING (symbol, week_end) {WEEK_WINDOW}
)
SELECT * EXCLUDE (filled, ret), high_px - low_px AS hl_range, {pct_change_sql("volume")} AS vol_norm,
    (close_px - open_px) / nullif(volume, 0) AS price_impact, {rolling("stddev_samp(ret)", "ret", 4)} AS volatility
FROM (SELECT *, {pct_change_sql("filled")} AS ret FROM gridded {WEEK_WINDOW}) {WEEK_WINDOW}
"""

COLLECT_ALL_SOURCES = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS source_name, {key_col} AS series_key, count(*) AS n_rows, count(*) - count({value_col}) AS n_missing,
        min({time_col}) AS first_date, max({time_col}) AS last_date
    FROM ({query}) GROUP BY ALL
    """
    for name, key_col, time_col, value_col, query in [
        ("prices", "symbol", "price_date", "adj_close", COLLECT_WEEKLY_PRICES),
        ("macro", "series_code", "week_end", "reading", COLLECT_MACRO_WEEKLY),
        ("search", "symbol", "week_end", "interest", COLLECT_SEARCH_INTEREST),
        ("microstructure", "symbol", "week_end", "close_px", COLLECT_MICROSTRUCTURE),
    ]
)

_BAR_COLUMNS = "open_px high_px low_px close_px volume hl_range vol_norm price_impact volatility".split()
_PANEL_COLUMNS = [
    *"asset_px bench_px sector_px fear_px peer_px yield_10y yield_2y policy_rate cpi interest".split(),
    *_BAR_COLUMNS,
]

# The panel in long format: one row per asset, Monday-ending week and non-null panel column.
_PANEL_CELLS = f"""(
    WITH prices AS (
        SELECT symbol AS series, {monday_on_or_after("price_date")} AS week_end, arg_max(adj_close, price_date) AS x
        FROM ({COLLECT_WEEKLY_PRICES}) GROUP BY ALL
    ), macro AS (
        SELECT series_code AS series, week_end, if(series_code IN ('POLRATE', 'PRICEIX'),
            arg_max(reading, week_end) OVER (PARTITION BY series_code ORDER BY week_end), reading) AS x
        FROM ({COLLECT_MACRO_WEEKLY})
    ), cells AS (
        SELECT symbol, week_end, column_name, x FROM prices JOIN (
            SELECT symbol, unnest({_PANEL_COLUMNS[:5]}) AS column_name,
                unnest([symbol, benchmark, sector_fund, fear_index, peer]) AS series
            FROM assets
        ) USING (series)
        UNION ALL
        SELECT symbol, week_end, column_name, x FROM macro JOIN (
            SELECT symbol, unnest({_PANEL_COLUMNS[5:9]}) AS column_name,
                unnest(['YLD10', 'YLD02', 'POLRATE', 'PRICEIX']) AS series
            FROM assets
        ) USING (series)
        UNION ALL
        SELECT symbol, week_end, 'interest', interest FROM ({COLLECT_SEARCH_INTEREST})
        UNION ALL
        SELECT symbol, week_end + 3, unnest({_BAR_COLUMNS}), unnest([{", ".join(_BAR_COLUMNS)}])
        FROM ({COLLECT_MICROSTRUCTURE})
    )
    FROM cells SEMI JOIN assets USING (symbol) WHERE x IS NOT NULL
)"""

PREPROCESS_PANEL = f"""
SELECT symbol, week_end, {", ".join(f"max(x) FILTER (column_name = '{name}') AS {name}" for name in _PANEL_COLUMNS)}
FROM {_PANEL_CELLS} GROUP BY ALL HAVING count(*) = 19
"""

PANEL_COVERAGE = f"""
WITH cells AS {_PANEL_CELLS},
spans AS (
    SELECT symbol, column_name, count(*) AS n_weeks, min(week_end) AS first_week, max(week_end) AS last_week
    FROM cells GROUP BY ALL
), sole_gaps AS (
    SELECT symbol, [name FOR name IN {_PANEL_COLUMNS} IF name NOT IN present][1] AS column_name, count(*) AS n_sole_gap
    FROM (SELECT symbol, list(column_name) AS present FROM cells GROUP BY symbol, week_end HAVING count(*) = 18)
    GROUP BY ALL
)
SELECT symbol, column_name, coalesce(n_weeks, 0) AS n_weeks, first_week, last_week,
    coalesce(n_sole_gap, 0) AS n_sole_gap
FROM (SELECT symbol, unnest({_PANEL_COLUMNS}) AS column_name FROM assets)
LEFT JOIN spans USING (symbol, column_name) LEFT JOIN sole_gaps USING (symbol, column_name)
"""


def _trend_features(column: str, *suffixes: str) -> dict[str, str]:
    expressions = {
        "diff_1": f"{column} - lag({column}) OVER w",
        "rm_4": mean(column, 4),
        "z_8": zscore(column, 8),
        "z_16": zscore(column, 16),
        "mom_4": pct_change_sql(column, 4),
        "latest_pct_change": f"(arg_max({column}_move, week_end) OVER w)[1]",
    }
    return {f"{column}_{suffix}": expressions[suffix] for suffix in suffixes}


_FEATURES = {
    **{
        name: name
        for name in [*_PANEL_COLUMNS, "beta_roll", "asset_ret", "bench_ret", "alpha"]
    },
    "alpha_fwd_1": "lead(alpha) OVER w",
    **_trend_features("interest", "diff_1", "rm_4", "z_16"),
    **{
        f"{name}_mom_4": pct_change_sql(name, 4)
        for name in ("asset_px", "bench_px", "sector_px", "peer_px")
    },
    **_trend_features("fear_px", "diff_1", "rm_4"),
    **_trend_features("cpi", "latest_pct_change"),
    **_trend_features("yield_10y", "diff_1"),
    **_trend_features("yield_2y", "diff_1"),
    **_trend_features("policy_rate", "latest_pct_change"),
    **{f"alpha_lag{offset}": f"lag(alpha, {offset}) OVER w" for offset in (1, 2, 4, 8)},
    **{f"alpha_ma{window_size}": mean("alpha", window_size) for window_size in (4, 12)},
    **_trend_features("hl_range", "diff_1", "rm_4", "z_8"),
    **_trend_features("vol_norm", "diff_1", "rm_4", "z_8", "mom_4"),
    **_trend_features("price_impact", "diff_1", "rm_4", "z_8"),
    **_trend_features("volatility", "diff_1", "rm_4", "z_8"),
}

ALL_FEATURE_ROWS = f"""(
    WITH changes AS (
        SELECT *, {pct_change_sql("asset_px")} AS asset_ret, {pct_change_sql("bench_px")} AS bench_ret,
            if({has_changed("cpi")}, [{pct_change_sql("cpi")}], NULL) AS cpi_move,
            if({has_changed("policy_rate")}, [{pct_change_sql("policy_rate")}], NULL) AS policy_rate_move
        FROM ({PREPROCESS_PANEL}) {WEEK_WINDOW}
    ), betas AS (SELECT *, {beta(52)} AS beta_roll FROM changes {WEEK_WINDOW})
    SELECT symbol, week_end, {", ".join(f"{expression} AS {name}" for name, expression in _FEATURES.items())}
    FROM (SELECT *, asset_ret - beta_roll * bench_ret AS alpha FROM betas) {WEEK_WINDOW}
)"""

FEATURE_TABLE = f"SELECT * FROM {ALL_FEATURE_ROWS} WHERE COLUMNS(*) IS NOT NULL"

_NULL_COLUMNS_BY_ROW = f"""(
    SELECT symbol, week_end, row_number() OVER w AS row_no,
        list_where({list(_FEATURES)}, [{", ".join(f"{name} IS NULL" for name in _FEATURES)}]) AS gaps
    FROM {ALL_FEATURE_ROWS} {WEEK_WINDOW}
)"""

NULL_COUNTS = f"""
SELECT symbol, column_name, count(*) AS n_null,
    row_number() OVER (PARTITION BY symbol ORDER BY count(*) DESC, column_name)::INT AS place
FROM (SELECT symbol, unnest(gaps) AS column_name FROM {_NULL_COLUMNS_BY_ROW}) GROUP BY symbol, column_name
"""

NULL_ROW_REPORT = f"""
SELECT symbol, week_end, len(gaps)::INT AS num_nans, array_to_string(gaps, ',') AS nan_columns
FROM {_NULL_COLUMNS_BY_ROW} WHERE row_no > 52 AND len(gaps) > 0
"""

RUN_ALL_STAGES = f"""
WITH feature_rows AS (SELECT symbol, week_end, count(*) OVER (PARTITION BY symbol) AS n FROM ({FEATURE_TABLE}))
SELECT stage_name, symbol, count(*) AS n_rows, min(week_end) AS first_week, max(week_end) AS last_week
FROM (
    SELECT 'preprocessing' AS stage_name, symbol, week_end FROM ({PREPROCESS_PANEL})
    UNION ALL SELECT 'features', symbol, week_end FROM feature_rows
    UNION ALL SELECT unnest(['model', 'dashboard']), symbol, week_end FROM feature_rows WHERE n >= 232
) GROUP BY ALL
"""
