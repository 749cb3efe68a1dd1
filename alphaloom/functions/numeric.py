"""Safe arithmetic that uses NULL as the only missing value and never raises, with or without ANSI mode."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from alphaloom.functions.columns import quote_identifier

# Round computed values to this many decimals before ranking, so floating-point error cannot break a tie.
RANKING_DECIMALS = 9


def is_finite_sql(name: str) -> str:
    """Return a SQL predicate that checks column ``name`` is finite. Spark orders NaN above infinity."""
    return f"abs({quote_identifier(name)}) < double('inf')"


def finite_or_null(name: str) -> Column:
    """Return column ``name`` with NaN and infinite values replaced by NULL."""
    return F.expr(f"if({is_finite_sql(name)}, {quote_identifier(name)}, NULL)")


def relative_change(value: Column, base: Column) -> Column:
    """Return ``value / base - 1``, or NULL for a zero base. A negative base keeps its sign."""
    return F.try_divide(value, base) - 1


def round_for_ranking(value: Column) -> Column:
    """Round ``value`` to ``RANKING_DECIMALS`` decimal places."""
    return F.round(value, RANKING_DECIMALS)


def has_multiple_values(value: Column) -> Column:
    """Aggregate function: return whether a group has at least two distinct values.

    Variance merged across partitions may not be exactly 0 for a constant column; this check is exact.
    """
    return F.min(value) < F.max(value)


def root_mean_square(value: Column) -> Column:
    """Aggregate function: return the root mean square, rescaling the values if their squares overflow."""
    rms, scaled_rms = (F.sqrt(F.avg(x * x)) for x in (value, value * 2.0**-600))
    return F.when(rms < float("inf"), rms).otherwise(scaled_rms * 2.0**600)


def correlation(left: Column, right: Column) -> Column:
    """Aggregate function: return the Pearson correlation of non-null pairs, or NULL if either side is constant."""
    left, right = F.when(right.isNotNull(), left), F.when(left.isNotNull(), right)
    std_product = F.stddev_pop(left) * F.stddev_pop(right)
    return F.when(
        has_multiple_values(left) & has_multiple_values(right),
        F.try_divide(F.covar_pop(left, right), std_product),
    )
