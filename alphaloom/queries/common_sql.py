"""DuckDB SQL fragments shared by the reference queries. Each input table is available as a view of the same name."""

from alphaloom.sources.tables import SIGNAL_COLUMNS


def select_finite(*columns: str) -> str:
    """Return a select list for ``columns`` that replaces non-finite values with NULL."""
    return ", ".join(
        f"if(isfinite({name}), {name}, NULL) AS {name}" for name in columns
    )


def monday_on_or_after(time_col: str) -> str:
    """Return SQL for the first Monday on or after ``time_col``."""
    return f"({time_col}::DATE + ((8 - isodow({time_col})) % 7)::INT)"


def friday_on_or_after(time_col: str) -> str:
    """Return SQL for the first Friday on or after ``time_col``."""
    return f"({time_col}::DATE + ((12 - isodow({time_col})) % 7)::INT)"


def week_grid(table: str, keys: str) -> str:
    """Return a subquery that generates every week from the first to the last ``week_end`` per key in ``table``."""
    weeks = (
        "unnest(generate_series(min(week_end), max(week_end), INTERVAL 7 DAY))::DATE"
    )
    return f"(SELECT {keys}, {weeks} AS week_end FROM {table} GROUP BY {keys})"


def pct_change_sql(value: str, periods: int = 1) -> str:
    """Return SQL for the relative change in ``value`` over ``periods`` rows of window ``w``."""
    return f"({value} / nullif(lag({value}, {periods}) OVER w, 0) - 1)"


def rolling(
    aggregate: str, non_null_expr: str, window_size: int, varying_expr: str = ""
) -> str:
    """Return SQL for ``aggregate`` over the last ``window_size`` rows of window ``w``.

    The result is NULL unless the frame has ``window_size`` non-null values of ``non_null_expr`` and
    ``varying_expr``, if given, is not constant within it.
    """
    frame = f"OVER (w ROWS {window_size - 1} PRECEDING)"
    variation_check = (
        f" AND min({varying_expr}) {frame} < max({varying_expr}) {frame}"
        if varying_expr
        else ""
    )
    return f"if(count({non_null_expr}) {frame} = {window_size}{variation_check}, {aggregate} {frame}, NULL)"


def mean(value: str, window_size: int) -> str:
    """Return SQL for the rolling mean of ``value``."""
    return rolling(f"avg({value})", value, window_size)


def zscore(value: str, window_size: int) -> str:
    """Return SQL for the rolling z-score of ``value``."""
    return f"({value} - {mean(value, window_size)}) / {rolling(f'stddev_samp({value})', value, window_size, value)}"


def beta(window_size: int) -> str:
    """Return SQL for the rolling regression slope of ``asset_ret`` on ``bench_ret``."""
    return rolling(
        "regr_slope(asset_ret, bench_ret)",
        "asset_ret + bench_ret",
        window_size,
        "bench_ret",
    )


def has_changed(value: str) -> str:
    """Return a predicate for whether ``value`` differs from the previous row, ignoring floating-point noise."""
    return f"(abs({pct_change_sql(value)}) > 1e-8 OR (lag({value}) OVER w = 0 AND {value} <> 0))"


def pearson(left: str, right: str) -> str:
    """Return SQL for the Pearson correlation of complete pairs, or NULL if either input is constant."""
    return f"if(min({left}) < max({left}) AND min({right}) < max({right}), corr({left}, {right}), NULL)"


def current_prices_where(condition: str) -> str:
    """Return a subquery for the latest version of each weekly price among the rows that match ``condition``."""
    return f"""(
        SELECT symbol, price_date, {select_finite("adj_close")} FROM weekly_prices WHERE {condition}
        QUALIFY row_number() OVER (PARTITION BY symbol, price_date ORDER BY price_id DESC) = 1
    )"""


PRICE_DATE_WINDOW = "WINDOW w AS (PARTITION BY symbol ORDER BY price_date)"
BAR_TIME_WINDOW = "WINDOW w AS (PARTITION BY symbol ORDER BY bar_ts)"
WEEK_WINDOW = "WINDOW w AS (PARTITION BY symbol ORDER BY week_end)"

CURRENT_PRICES = current_prices_where("true")
MIDYEAR_PRICES = current_prices_where("received_at < DATE '2025-07-01'")

BAR_VALUES = select_finite("open_px", "high_px", "low_px", "close_px") + ", volume"
OHLC_AGGREGATES = """
    arg_min(open_px, bar_ts) AS open_px, max(high_px) AS high_px, min(low_px) AS low_px,
    arg_max(close_px, bar_ts) AS close_px
"""
CURRENT_BARS = f"""(
    SELECT symbol, bar_ts, {BAR_VALUES} FROM price_bars
    QUALIFY row_number() OVER (PARTITION BY symbol, bar_ts ORDER BY bar_id DESC) = 1
)"""

CURRENT_SIGNALS = f"""(
    SELECT symbol, week_end, {select_finite(*SIGNAL_COLUMNS, "fwd_alpha")} FROM signal_rows
    QUALIFY row_number() OVER (PARTITION BY symbol, week_end ORDER BY row_id DESC) = 1
)"""
TRAINING_ROWS = f"""(
    SELECT *, row_number() OVER w - 1 AS i FROM {CURRENT_SIGNALS} WHERE COLUMNS(*) IS NOT NULL {WEEK_WINDOW}
)"""
UNPIVOT_SIGNALS = f"unnest({list(SIGNAL_COLUMNS)}) AS feature, unnest([{', '.join(SIGNAL_COLUMNS)}]) AS x"
