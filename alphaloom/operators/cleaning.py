"""Row-level cleaning: deduplication, non-finite values, incomplete rows, and symbol and date filters."""

from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from alphaloom.functions.columns import (
    named,
    quote_identifier,
    quote_identifiers,
    require_columns,
)
from alphaloom.functions.numeric import is_finite_sql
from alphaloom.functions.windows import Series

_FLOAT_TYPES = ("double", "float")

# Up to this many value columns, a per-column hash aggregate finds the latest row faster than sorting whole rows.
_MAX_NARROW_COLUMNS = 8


def nullify_non_finite(df: DataFrame) -> DataFrame:
    """Replace NaN and infinite values with NULL in every floating-point column."""
    return df.selectExpr(
        *[
            (
                f"if({is_finite_sql(name)}, {quote_identifier(name)}, NULL) AS {quote_identifier(name)}"
                if dtype in _FLOAT_TYPES
                else quote_identifier(name)
            )
            for name, dtype in df.dtypes
        ]
    )


def get_latest_versions(
    df: DataFrame, keys: Sequence[str], version_col: str
) -> DataFrame:
    """Keep the row with the highest ``version_col`` per key. Rows with the same key and version must be identical.

    Spark plans both branches below with a map-side partial step, so each task deduplicates before the shuffle
    and a heavily duplicated key shuffles only one row per task.
    """
    value_cols = quote_identifiers(
        name for name in df.columns if name not in (*keys, version_col)
    )
    if df.isStreaming or len(value_cols) <= _MAX_NARROW_COLUMNS:
        latest_values = [
            F.expr(f"max_by({name}, {quote_identifier(version_col)}) AS {name}")
            for name in value_cols
        ]
        deduplicated = df.groupBy(*quote_identifiers(keys)).agg(
            F.max(named(version_col)).alias(version_col), *latest_values
        )
    else:
        newest_first = Window.partitionBy(*quote_identifiers(keys)).orderBy(
            named(version_col).desc()
        )
        deduplicated = df.withColumn("_age", F.row_number().over(newest_first)).filter(
            "_age = 1"
        )
    return deduplicated.selectExpr(*quote_identifiers(df.columns))


def deduplicate_keep_last(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Keep the last row per key when sorted by ``order_by``, and count the discarded rows in ``n_dropped``.

    NULLs sort first. The remaining columns break ties, so the result does not depend on input order.
    """
    tiebreak_cols = [name for name in df.columns if name not in (*keys, *order_by)]
    deduplicated = df.groupBy(*quote_identifiers(keys)).agg(
        F.max(F.struct(*quote_identifiers([*order_by, *tiebreak_cols]))).alias("_last"),
        (F.count("*") - 1).alias("n_dropped"),
    )
    return deduplicated.select("*", "_last.*").select(
        *quote_identifiers(df.columns), "n_dropped"
    )


def drop_incomplete(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a NULL or non-finite value in any of ``columns`` (all columns by default).

    Uses one predicate per column. ``dropna`` uses a single predicate over all columns, which Spark's constraint
    inference rewrites for every subset of aliased columns, so planning takes minutes with twenty of them.
    """
    return df.filter(is_complete(df, columns))


def is_complete(df: DataFrame, columns: Sequence[str] | None = None) -> Column:
    """Return a predicate that is true if all ``columns`` (all by default) are non-null and finite."""
    require_columns(df, columns or (), "the table to drop rows from")
    predicates = [
        (
            is_finite_sql(name)
            if dtype in _FLOAT_TYPES
            else f"{quote_identifier(name)} IS NOT NULL"
        )
        for name, dtype in df.dtypes
        if columns is None or name in columns
    ]
    return F.expr(" AND ".join(predicates) or "true")


def filter_symbols_and_dates(
    df: DataFrame,
    series: Series,
    symbols: Collection[str] | DataFrame | None = None,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Filter to ``symbols`` from ``start`` (inclusive) to ``end`` (exclusive). ``None`` disables that filter.

    ``symbols`` are values of the first key: a short list, which is pushed down to the scan, or a one-column
    DataFrame of any size.
    """
    if start is not None:
        df = df.filter(named(series.time) >= start)
    if end is not None:
        df = df.filter(named(series.time) < end)
    if isinstance(symbols, DataFrame):
        distinct_symbols = symbols.toDF(series.keys[0]).distinct()
        return df.join(distinct_symbols, series.keys[0], "left_semi").select(
            *quote_identifiers(df.columns)
        )
    return (
        df if symbols is None else df.filter(named(series.keys[0]).isin(list(symbols)))
    )
