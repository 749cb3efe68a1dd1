"""Strict parsers for text from vendor files. Malformed values return NULL instead of raising an error."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_QUOTED_CELL_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"'
_MONTH_PATTERN = r"(?!0000)[0-9]{4}-(?:0[1-9]|1[0-2])"
_TIMESTAMP_PATTERN = _MONTH_PATTERN + r"-[0-9]{2}(?: [0-9]{2}:[0-9]{2}:[0-9]{2})?"
_NUMBER_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"


def matches(text: Column, pattern: str) -> Column:
    """Return whether ``text`` fully matches the regex ``pattern``."""
    return text.rlike(rf"\A(?:{pattern})\z")


def split_lines(text: Column) -> Column:
    """Split ``text`` on LF or CRLF line endings."""
    return F.split(text, r"\r?\n")


def split_csv_line(line: Column) -> Column:
    """Split a CSV line into cells, preserving quotes. A cell with malformed quoting ends at its first comma."""
    cells = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_QUOTED_CELL_PATTERN}|[^,]*+),")
    )
    return F.when(line.contains('"'), cells).otherwise(F.split(line, ","))


def unquote_cell(cell: Column) -> Column:
    """Unquote and unescape a quoted CSV cell. Other cells are returned unchanged."""
    unquoted = F.replace(
        cell.substr(F.lit(2), F.length(cell) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(
        cell.startswith('"') & matches(cell, _QUOTED_CELL_PATTERN), unquoted
    ).otherwise(cell)


def first_csv_cell(line: Column) -> Column:
    """Return the unquoted first cell of a CSV line, without splitting the rest."""
    unquoted = unquote_cell(
        F.regexp_extract(line, rf"\A({_QUOTED_CELL_PATTERN}(?=,|\z)|[^,]*+)", 1)
    )
    return F.when(line.startswith('"'), unquoted).otherwise(
        F.substring_index(line, ",", 1)
    )


def parse_month(text: Column) -> Column:
    """Parse ``yyyy-MM`` as the first day of that month."""
    return F.when(matches(text, _MONTH_PATTERN), text.try_cast("date"))


def parse_timestamp(text: Column) -> Column:
    """Parse ``yyyy-MM-dd`` or ``yyyy-MM-dd HH:mm:ss`` as a timestamp without a time zone."""
    return F.when(matches(text, _TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def parse_number(text: Column) -> Column:
    """Parse a decimal number as a double, allowing a sign, an exponent and surrounding spaces."""
    return F.when(matches(text, f" *+{_NUMBER_PATTERN} *+"), text.try_cast("double"))
