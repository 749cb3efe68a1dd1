"""DuckDB queries for the ``training`` outputs that do not require a fitted model."""

from alphaloom.queries.common_sql import UNPIVOT_SIGNALS, TRAINING_ROWS
from alphaloom.sources.tables import SIGNAL_COLUMNS


def _fold_rows(train_window: int, first_row: str) -> str:
    """Return a subquery that joins each row to every fold it belongs to."""
    return f"""(
        SELECT *, i < {train_window} + 4 * fold AS trains FROM {TRAINING_ROWS} JOIN (
            SELECT symbol, unnest(range((count(*) - {train_window}) // 4))::INT AS fold
            FROM {TRAINING_ROWS} GROUP BY symbol
        ) USING (symbol)
        WHERE i >= {first_row} AND i < {train_window} + 4 * fold + 4
    )"""


FOLDS_ROLLING = f"""
SELECT symbol, fold, week_end, if(trains, 'train', 'test') AS fold_role FROM {_fold_rows(228, "4 * fold")}
"""

FOLDS_EXPANDING = f"""
SELECT symbol, fold, count(*) FILTER (trains) AS n_train,
    min(week_end) AS train_start, max(week_end) FILTER (trains) AS train_end,
    min(week_end) FILTER (NOT trains) AS test_start, max(week_end) AS test_end
FROM {_fold_rows(156, "0")} GROUP BY ALL
"""

STANDARDIZE_FOLDS = f"""
SELECT * EXCLUDE (tests), list_max([abs(x - train_mean) / train_scale FOR x IN tests]) AS max_abs_z FROM (
    SELECT symbol, fold, feature, favg(trained) AS train_mean,
        if(min(trained) < max(trained), stddev_pop(trained), 1) AS train_scale, list(x) FILTER (NOT trains) AS tests
    FROM (SELECT *, if(trains, x, NULL) AS trained FROM (
        SELECT symbol, fold, trains, {UNPIVOT_SIGNALS} FROM {_fold_rows(228, "4 * fold")}
    )) GROUP BY ALL
)
"""


def _standardized(signal: str) -> str:
    """Return a SQL expression that standardizes ``signal`` using the training rows of window ``w``."""
    agg_suffix = f"({signal}) FILTER (trains) OVER w"
    mean, minimum, maximum, stddev = (
        agg + agg_suffix for agg in ("favg", "min", "max", "stddev_pop")
    )
    return f"if({minimum} < {maximum}, ({signal} - {mean}) / {stddev}, {signal} - {minimum}) AS {signal}"


STANDARDIZED_SIGNALS = f"""
SELECT symbol, week_end, fold, {", ".join(map(_standardized, SIGNAL_COLUMNS))}, fwd_alpha
FROM {_fold_rows(228, "4 * fold")} WINDOW w AS (PARTITION BY symbol, fold) QUALIFY NOT trains
"""
