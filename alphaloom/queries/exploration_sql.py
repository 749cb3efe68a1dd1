"""DuckDB reference queries for the jobs in ``exploration`` with exact results. Pairs are compared by brute force."""

from alphaloom.queries.common_sql import (
    CURRENT_BARS,
    CURRENT_PRICES,
    CURRENT_SIGNALS,
    UNPIVOT_SIGNALS,
    TRAINING_ROWS,
    pearson,
)
from alphaloom.queries.returns_sql import RESIDUAL_ALPHA
from alphaloom.queries.stages_sql import COLLECT_SEARCH_INTEREST


def _signal_correlations(signals: str) -> str:
    return f"""
    WITH cells AS (SELECT symbol, week_end, {UNPIVOT_SIGNALS} FROM {signals})
    SELECT symbol, a.feature AS feature_a, b.feature AS feature_b, count(a.x + b.x) AS n_rows,
        abs({pearson("if(b.x IS NULL, NULL, a.x)", "if(a.x IS NULL, NULL, b.x)")}) AS abs_corr
    FROM cells a JOIN cells b USING (symbol, week_end) WHERE a.feature < b.feature GROUP BY ALL
    """


def _seven_day_returns(prices: str) -> str:
    return f"""(
        SELECT later.symbol, later.price_date, later.adj_close / earlier.adj_close - 1 AS ret
        FROM {prices} later JOIN {prices} earlier
            ON later.symbol = earlier.symbol AND later.price_date = earlier.price_date + 7
        WHERE later.adj_close > 0 AND earlier.adj_close > 0
    )"""


SEVEN_DAY_RETURNS = _seven_day_returns(CURRENT_PRICES)

CORRELATION_MATRIX = _signal_correlations(CURRENT_SIGNALS)

TOP_CORRELATED_PAIRS = f"""
SELECT symbol,
    row_number() OVER (PARTITION BY symbol ORDER BY round(abs_corr, 9) DESC, feature_a, feature_b)::INT AS place,
    feature_a, feature_b, abs_corr
FROM ({_signal_correlations(TRAINING_ROWS)}) WHERE abs_corr IS NOT NULL QUALIFY place <= 10
"""

_TRADED_CLOSES = f"""(
    SELECT symbol, date_trunc('week', bar_ts)::DATE AS price_date, arg_max(close_px, bar_ts) AS adj_close
    FROM {CURRENT_BARS} GROUP BY ALL
)"""

PRICE_LABEL_AUDIT = f"""
SELECT symbol, count(filed) AS n_weeks, {pearson("filed", "traded")} AS return_corr,
    coalesce(return_corr < 0.5, false) AS suspect
FROM assets LEFT JOIN (
    SELECT symbol, a.ret AS filed, b.ret AS traded
    FROM {SEVEN_DAY_RETURNS} a JOIN {_seven_day_returns(_TRADED_CLOSES)} b USING (symbol, price_date)
) USING (symbol) GROUP BY symbol
"""

SEARCH_LEAD_LAG = f"""
WITH changes AS (
    SELECT *, interest - lag(interest) OVER (PARTITION BY symbol ORDER BY week_end) AS step
    FROM ({COLLECT_SEARCH_INTEREST})
), leads AS (SELECT *, unnest(range(9))::INT AS lead_weeks FROM changes WHERE step IS NOT NULL)
SELECT leads.symbol, lead_weeks, count(*) AS n_pairs, {pearson("step", "alpha")} AS lead_corr
FROM leads JOIN ({RESIDUAL_ALPHA}) later ON later.symbol = leads.symbol AND price_date = week_end + 7 * lead_weeks
WHERE alpha IS NOT NULL GROUP BY ALL
"""

SECTOR_PEER_SEARCH = f"""
WITH members AS (FROM {SEVEN_DAY_RETURNS} JOIN assets USING (symbol)),
pairs AS (
    SELECT a.symbol, b.symbol AS candidate, count(*) AS n_weeks, {pearson("a.ret", "b.ret")} AS return_corr
    FROM members a JOIN members b USING (sector_fund, price_date) WHERE a.symbol <> b.symbol GROUP BY ALL
)
SELECT symbol, row_number() OVER (PARTITION BY symbol ORDER BY round(return_corr, 9) DESC, candidate)::INT AS place,
    candidate, n_weeks, return_corr
FROM pairs WHERE n_weeks >= 52 AND return_corr IS NOT NULL QUALIFY place <= 3
"""
