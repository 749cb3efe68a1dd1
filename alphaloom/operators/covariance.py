"""Rolling covariances over long trailing windows.

Spark recomputes every sliding frame from scratch, so a 104-row frame costs 104 updates per row. This module
aggregates only a short block and builds each frame by merging lags of that block. Cumulative sums would be cheaper
still, but a single extreme price would then cause precision loss in all later frames.
"""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from alphaloom.functions.columns import named, quote_identifier, quote_identifiers
from alphaloom.functions.windows import Series, lag


def add_rolling_covariances(
    df: DataFrame, series: Series, specs: Mapping[str, tuple[str, str, int]]
) -> DataFrame:
    """Add, for each ``{name: (left, right, rows)}``, the population covariance over the last ``rows`` rows.

    It is NULL unless the window is full and non-null for every column in ``specs``, and exactly 0 for a constant column.
    """
    if min(rows for *_, rows in specs.values()) < 1:
        raise ValueError(f"a window needs at least 1 row: {specs}")
    block_size = _block_size(math.gcd(*[rows for *_, rows in specs.values()]))
    pairs = list(dict.fromkeys((left, right) for left, right, _ in specs.values()))
    columns = list(dict.fromkeys(name for pair in pairs for name in pair))

    block_window = series.trailing(block_size)
    is_complete = (
        F.count(F.expr(" + ".join(quote_identifiers(columns)))).over(block_window)
        == block_size
    )
    block_stats = F.struct(
        *[F.avg(named(name)).over(block_window).alias(name) for name in columns],
        *[
            F.covar_pop(*map(named, pair)).over(block_window).alias("*".join(pair))
            for pair in pairs
        ],
    )
    offsets = range(block_size, max(rows for *_, rows in specs.values()), block_size)
    lagged_blocks = {
        f"_block_{offset}": lag(F.col("_block_0"), series, offset) for offset in offsets
    }
    covariances = {
        name: _combine_block_covariances(left, right, range(0, rows, block_size))
        for name, (left, right, rows) in specs.items()
    }
    blocks = df.withColumn("_block_0", F.when(is_complete, block_stats)).withColumns(
        lagged_blocks
    )
    return blocks.withColumns(covariances).drop("_block_0", *lagged_blocks)


def _block_size(window_size: int) -> int:
    """Return the smallest divisor of ``window_size`` that is at least its square root."""
    return next(
        size
        for size in range(1, window_size + 1)
        if window_size % size == 0 and size * size >= window_size
    )


def _combine_block_covariances(left: str, right: str, offsets: range) -> Column:
    """Combine equal-sized blocks as the mean within-block covariance plus the covariance of the block means."""

    def mean_sql(terms: list[str]) -> str:
        return f"(({' + '.join(terms)}) / {len(terms)})"

    block_covariances = [
        f"_block_{offset}.{quote_identifier(f'{left}*{right}')}" for offset in offsets
    ]
    x, y = (
        [f"(_block_{offset}.{name} - _block_0.{name})" for offset in offsets]
        for name in quote_identifiers([left, right])
    )
    return F.expr(
        f"{mean_sql(block_covariances)} + {mean_sql([f'{a} * {b}' for a, b in zip(x, y)])} - {mean_sql(x)} * {mean_sql(y)}"
    )
