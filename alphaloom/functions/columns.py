"""Helpers for quoting and validating user-supplied column names, such as ``^FEAR``, ``10Y`` or ``ACME.B``."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def quote_identifier(name: str) -> str:
    """Quote ``name`` as a SQL identifier, so dots and other special characters are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def quote_identifiers(names: Iterable[str]) -> list[str]:
    """Quote each of ``names`` as a SQL identifier."""
    return [quote_identifier(name) for name in names]


def named(name: str) -> Column:
    """Return a reference to the column with the literal name ``name``."""
    return F.col(quote_identifier(name))


def require_columns(df: DataFrame, names: Iterable[str], description: str) -> None:
    """Raise a ``ValueError`` listing any of ``names`` missing from ``df``, prefixed with ``description``."""
    existing = set(df.columns)
    missing = [name for name in names if name not in existing]
    if missing:
        raise ValueError(f"{description}: no column {', '.join(missing)}")
