"""Window expressions for time series.

Offsets and frames are measured in rows, not days. A rolling frame ends at the current row and returns NULL
unless it is full and has no NULLs. Division by zero returns NULL.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from alphaloom.functions.columns import named, quote_identifier, quote_identifiers
from alphaloom.functions.numeric import relative_change


@dataclass(frozen=True)
class Series:
    """Layout of a time series table: ``keys`` are the partition columns and ``time`` is the ordering column.

    A series has at most one row per time value. If ``time`` is a date, the date range bounds the series length
    regardless of table size, so each series fits in one task. A timestamp series has no such bound.
    """

    keys: tuple[str, ...]
    time: str

    @property
    def columns(self) -> list[str]:
        """The columns that uniquely identify a row."""
        return [*self.keys, self.time]

    def on(self, time: str) -> "Series":
        """Return a ``Series`` with the same keys, ordered by another time column."""
        return Series(self.keys, time)

    def values(self, df: DataFrame) -> list[str]:
        """Return the column names of ``df``, excluding the key and time columns."""
        return [name for name in df.columns if name not in self.columns]

    def is_dated(self, df: DataFrame) -> bool:
        """Return whether the time column of ``df`` is a date, which bounds the length of each series."""
        return isinstance(df.schema[self.time].dataType, DateType)

    @property
    def whole(self) -> WindowSpec:
        """An unordered window partitioned by the series keys."""
        return Window.partitionBy(*quote_identifiers(self.keys))

    @property
    def ordered(self) -> WindowSpec:
        """A window partitioned by the series keys and ordered by time."""
        return self.whole.orderBy(quote_identifier(self.time))

    @property
    def so_far(self) -> WindowSpec:
        """An expanding window from the first row through the current row."""
        return self.ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def trailing(self, rows: int) -> WindowSpec:
        """Return a rolling window of ``rows`` rows ending at the current row."""
        if rows < 1:
            raise ValueError(f"a window needs at least 1 row, not {rows}")
        return self.ordered.rowsBetween(1 - rows, Window.currentRow)


def row_index(series: Series) -> Column:
    """Return the zero-based row number within the series."""
    return F.row_number().over(series.ordered) - 1


def carried(value: Column, series: Series) -> Column:
    """Forward-fill ``value`` with the latest non-null value, with no staleness limit."""
    return F.last(value, ignorenulls=True).over(series.so_far)


def lag(value: Column, series: Series, rows: int = 1) -> Column:
    """Return the value from ``rows`` rows earlier; a negative offset acts as a lead."""
    return F.lag(value, rows).over(series.ordered)


def diff(value: Column, series: Series, rows: int = 1) -> Column:
    """Return the difference from the value ``rows`` rows earlier, without forward-filling."""
    return value - lag(value, series, rows)


def trailing_return(value: Column, series: Series, rows: int = 1) -> Column:
    """Return the relative change over the last ``rows`` rows. NULLs are forward-filled first, so a gap yields 0."""
    filled = carried(value, series)
    return relative_change(filled, lag(filled, series, rows))


def forward_return(value: Column, series: Series, rows: int = 1) -> Column:
    """Return the relative change over the next ``rows`` rows, after forward-filling NULLs."""
    filled = carried(value, series)
    return relative_change(lag(filled, series, -rows), filled)


def lag_by_days(value: Column, series: Series, days: int) -> Column:
    """Return the value from exactly ``days`` calendar days earlier, regardless of the rows in between."""
    day_window = series.whole.orderBy(F.unix_date(named(series.time)))
    return F.max(value).over(day_window.rangeBetween(-days, -days))


def seven_day_return(price: Column, series: Series) -> Column:
    """Return the relative change from the price exactly seven days earlier, or NULL unless both are positive."""
    positive_price = F.when(price > 0, price)
    return relative_change(positive_price, lag_by_days(positive_price, series, 7))


def rolling_mean(value: Column, series: Series, rows: int) -> Column:
    """Return the mean of the last ``rows`` values."""
    return _agg_over_full_window(F.avg(value), value, series, rows)


def rolling_std(value: Column, series: Series, rows: int) -> Column:
    """Return the sample standard deviation of the last ``rows`` values."""
    return _agg_over_full_window(F.stddev_samp(value), value, series, rows)


def rolling_zscore(value: Column, series: Series, rows: int) -> Column:
    """Return the rolling z-score using the sample standard deviation, or NULL if the window is constant."""
    return F.try_divide(
        value - F.avg(value).over(series.trailing(rows)),
        rolling_std(value, series, rows),
    )


def rolling_volatility(price: Column, series: Series, rows: int) -> Column:
    """Return the sample standard deviation of the last ``rows`` single-period returns, not annualised."""
    return rolling_std(trailing_return(price, series), series, rows)


def significant_change(value: Column, series: Series, epsilon: float) -> Column:
    """Return ``struct(size, time)`` where the absolute relative change exceeds ``epsilon``, otherwise NULL.

    A change from 0 also counts, with a NULL size. The struct itself is non-null, so it still supersedes earlier
    changes when forward-filled.
    """
    filled = carried(value, series)
    previous = lag(filled, series)
    change = relative_change(filled, previous)
    is_significant = F.when(previous == 0, filled != 0).otherwise(
        F.abs(change) > epsilon
    )
    return F.when(
        is_significant, F.struct(change.alias("size"), named(series.time).alias("time"))
    )


def _agg_over_full_window(
    agg_expr: Column, required_col: Column, series: Series, rows: int
) -> Column:
    """Evaluate ``agg_expr`` over the last ``rows`` rows, provided ``required_col`` has ``rows`` non-null values."""
    window = series.trailing(rows)
    return F.when(F.count(required_col).over(window) == rows, agg_expr.over(window))
