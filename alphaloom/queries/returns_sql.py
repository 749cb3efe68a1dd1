"""DuckDB reference SQL for the queries in ``returns``."""

from alphaloom.queries.common_sql import (
    BAR_TIME_WINDOW,
    PRICE_DATE_WINDOW,
    CURRENT_BARS,
    CURRENT_PRICES,
    MIDYEAR_PRICES,
    beta,
    pct_change_sql,
    mean,
    has_changed,
    rolling,
    zscore,
)

_FILLED_PRICES = f"(SELECT *, last_value(adj_close IGNORE NULLS) OVER w AS f FROM {CURRENT_PRICES} {PRICE_DATE_WINDOW})"
_FILLED_CLOSES = f"(SELECT *, last_value(close_px IGNORE NULLS) OVER w AS f FROM {CURRENT_BARS} {BAR_TIME_WINDOW})"


def _join_linked_prices(link_col: str, prices: str = CURRENT_PRICES) -> str:
    """Return a subquery joining each asset's prices to those of its ``link_col`` symbol where both are non-null."""
    return f"""(
        SELECT assets.*, own.price_date, own.adj_close AS asset_px, linked.adj_close AS linked_px
        FROM assets JOIN {prices} own USING (symbol)
        JOIN {prices} linked ON linked.symbol = {link_col} AND linked.price_date = own.price_date
        WHERE asset_px IS NOT NULL AND linked_px IS NOT NULL
    )"""


def _with_returns(subquery: str) -> str:
    return_exprs = f"{pct_change_sql('asset_px')} AS asset_ret, {pct_change_sql('linked_px')} AS bench_ret"
    return f"(SELECT *, {return_exprs} FROM {subquery} {PRICE_DATE_WINDOW})"


def _alpha(prices: str) -> str:
    return f"""
    SELECT symbol, price_date, asset_ret, bench_ret, beta_roll, asset_ret - beta_roll * bench_ret AS alpha,
        lead(asset_ret - beta_roll * bench_ret) OVER w AS alpha_fwd_1
    FROM (SELECT *, {beta(52)} AS beta_roll FROM {_with_returns(_join_linked_prices("benchmark", prices))} {PRICE_DATE_WINDOW})
    {PRICE_DATE_WINDOW}
    """


FORWARD_RETURN = f"""
SELECT symbol, price_date, {pct_change_sql("f")} AS ret_1, lead(f) OVER w / nullif(f, 0) - 1 AS ret_fwd_1,
    lead(f, 4) OVER w / nullif(f, 0) - 1 AS ret_fwd_4
FROM {_FILLED_PRICES} {PRICE_DATE_WINDOW}
"""

LAG_AND_DIFF = f"""
SELECT *, lag(adj_close) OVER w AS adj_close_lag_1, lag(adj_close, 4) OVER w AS adj_close_lag_4,
    lead(adj_close) OVER w AS adj_close_lead_1, adj_close - lag(adj_close) OVER w AS adj_close_diff_1,
    adj_close - lag(adj_close, 4) OVER w AS adj_close_diff_4
FROM {CURRENT_PRICES} {PRICE_DATE_WINDOW}
"""

APPLY_FEATURE_SPECS = f"""
WITH changes AS (
    SELECT *, {pct_change_sql("f", 4)} AS momentum, adj_close - lag(adj_close) OVER w AS step,
        if({has_changed("f")}, [{pct_change_sql("f")}], NULL) AS move
    FROM {_FILLED_PRICES} {PRICE_DATE_WINDOW}
)
SELECT symbol, price_date, momentum AS adj_close_mom_4, z AS adj_close_mom_4_z_8,
    lag(z) OVER w AS adj_close_mom_4_z_8_lag_1, step AS adj_close_diff_1, {mean("step", 4)} AS adj_close_diff_1_rm_4,
    lag(step) OVER w AS adj_close_diff_1_lag1, (arg_max(move, price_date) OVER w)[1] AS adj_close_latest_pct_change
FROM (SELECT *, {zscore("momentum", 8)} AS z FROM changes {PRICE_DATE_WINDOW}) {PRICE_DATE_WINDOW}
"""

BAR_ROLLING_FEATURES = f"""
SELECT symbol, bar_ts, {mean("close_px", 4)} AS close_px_rm_4, {zscore("close_px", 16)} AS close_px_z_16,
    {pct_change_sql("f", 4)} AS close_px_mom_4, {rolling("stddev_samp(ret)", "ret", 4)} AS volatility
FROM (SELECT *, {pct_change_sql("f")} AS ret FROM {_FILLED_CLOSES} {BAR_TIME_WINDOW}) {BAR_TIME_WINDOW}
"""

LATEST_PCT_CHANGE = f"""
SELECT symbol, bar_ts, (arg_max([size], moved_at) OVER w)[1] AS close_px_latest_pct_change,
    max(moved_at) OVER w AS changed_at
FROM (SELECT *, {pct_change_sql("f")} AS size, if({has_changed("f")}, bar_ts, NULL) AS moved_at FROM {_FILLED_CLOSES} {BAR_TIME_WINDOW})
{BAR_TIME_WINDOW}
"""

EXCESS_RETURN = f"""
SELECT *, asset_ret_fwd_1 - bench_ret_fwd_1 AS excess_ret_fwd_1 FROM (
    SELECT symbol, price_date, lead(asset_ret) OVER w AS asset_ret_fwd_1, lead(bench_ret) OVER w AS bench_ret_fwd_1
    FROM {_with_returns(_join_linked_prices("benchmark"))} {PRICE_DATE_WINDOW}
)
"""

RESIDUAL_ALPHA = _alpha(CURRENT_PRICES)

LAGGED_ALPHA = f"""
SELECT symbol, price_date, alpha, {", ".join(f"lag(alpha, {offset}) OVER w AS alpha_lag{offset}" for offset in (1, 2, 4, 8))},
    {mean("alpha", 4)} AS alpha_ma4, {mean("alpha", 12)} AS alpha_ma12
FROM ({RESIDUAL_ALPHA}) {PRICE_DATE_WINDOW}
"""

REFRESH_RESIDUAL_ALPHA = f"""
SELECT later.*, earlier.symbol IS NULL AS is_new
FROM ({RESIDUAL_ALPHA}) later LEFT JOIN ({_alpha(MIDYEAR_PRICES)}) earlier USING (symbol, price_date)
"""

BETA_WINDOW_SWEEP = f"""
WITH betas AS (
    SELECT *, [{beta(26)}, {beta(52)}, {beta(104)}] AS betas FROM {_with_returns(_join_linked_prices("benchmark"))} {PRICE_DATE_WINDOW}
), hedges AS (
    SELECT *, unnest([26, 52, 104]) AS beta_window, unnest(previous) AS beta
    FROM (SELECT *, lag(betas) OVER w AS previous FROM betas {PRICE_DATE_WINDOW})
    WHERE list_count(previous) = 3 AND asset_ret + bench_ret IS NOT NULL
)
SELECT symbol, beta_window, count(*) AS n_weeks, avg(beta) AS mean_beta,
    sqrt(avg(pow(asset_ret - beta * bench_ret, 2))) AS hedge_rmse
FROM hedges GROUP BY ALL
"""

_TWO_FACTOR_PRICES = f"""(
    SELECT market.*, fund.linked_px AS sector_px
    FROM {_join_linked_prices("benchmark")} market JOIN {_join_linked_prices("sector_fund")} fund USING (symbol, price_date)
)"""

TWO_FACTOR_ALPHA = f"""
WITH framed AS (
    SELECT *, count(asset_ret + bench_ret + sector_ret) OVER f AS n,
        min(bench_ret) OVER f < max(bench_ret) OVER f AND min(sector_ret) OVER f < max(sector_ret) OVER f AS vary,
        corr(bench_ret, sector_ret) OVER f AS r,
        regr_slope(asset_ret, bench_ret) OVER f AS on_market, regr_slope(sector_ret, bench_ret) OVER f AS fund_beta,
        regr_slope(asset_ret, sector_ret) OVER f AS on_fund, regr_slope(bench_ret, sector_ret) OVER f AS market_beta
    FROM (SELECT *, {pct_change_sql("sector_px")} AS sector_ret FROM {_with_returns(_TWO_FACTOR_PRICES)} {PRICE_DATE_WINDOW})
    WINDOW f AS (PARTITION BY symbol ORDER BY price_date ROWS 51 PRECEDING)
)
SELECT symbol, price_date, (on_market - on_fund * fund_beta) / (1 - r * r) AS beta_market,
    (on_fund - on_market * market_beta) / (1 - r * r) AS beta_sector,
    asset_ret - beta_market * bench_ret - beta_sector * sector_ret AS alpha
FROM framed WHERE n = 52 AND vary AND r * r <= 0.999999
"""

SECTOR_RELATIVE_MOMENTUM = f"""
SELECT *, rank() OVER (sector ORDER BY round(relative_mom_4, 9) DESC) AS sector_rank,
    count(*) OVER sector AS n_in_sector
FROM (
    SELECT symbol, price_date, sector_fund, {pct_change_sql("asset_px", 4)} - {pct_change_sql("linked_px", 4)} AS relative_mom_4
    FROM {_join_linked_prices("sector_fund")} {PRICE_DATE_WINDOW}
)
WHERE relative_mom_4 IS NOT NULL WINDOW sector AS (PARTITION BY sector_fund, price_date)
"""
