"""Parse monthly search-interest exports: a title, a blank line, a header, then ``yyyy-MM,value`` lines.

Each export is normalized to its own peak, so two exports for the same symbol must never be combined.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from alphaloom.functions.text import matches, parse_month, split_lines
from alphaloom.functions.windows import Series
from alphaloom.operators.cleaning import get_latest_versions
from alphaloom.operators.resample import upsample_weekly

PREAMBLE_LINES = 3
MONTHLY_SERIES = Series(("symbol", "export_id"), "month")


def get_latest_exports(exports: DataFrame) -> DataFrame:
    """Return the export with the highest id per symbol, even if it is empty. Supports streaming DataFrames."""
    return get_latest_versions(
        exports.select("symbol", "export_id", "csv_text"), ["symbol"], "export_id"
    )


def parse_monthly_interest(exports: DataFrame) -> DataFrame:
    """Return ``(symbol, export_id, month, interest)``, keeping the last line for duplicate months."""
    exploded_lines = F.posexplode(
        _parse_export_lines(split_lines(F.col("csv_text")))
    ).alias("line_no", "line")
    lines_df = exports.select(*MONTHLY_SERIES.keys, exploded_lines).select(
        *MONTHLY_SERIES.keys, "line_no", "line.*"
    )
    return get_latest_versions(
        lines_df.filter(F.col("month").isNotNull()), MONTHLY_SERIES.columns, "line_no"
    ).drop("line_no")


def compute_weekly_interest(exports: DataFrame) -> DataFrame:
    """Return ``(symbol, export_id, week_end, interest)``, upsampled to Mondays using the latest month's value."""
    return upsample_weekly(parse_monthly_interest(exports), MONTHLY_SERIES)


def audit_exports(exports: DataFrame) -> DataFrame:
    """Return a header check and counts of present, duplicate, invalid and missing months for each export.

    Each export is a single row, so no shuffle is needed.
    """
    split_df = exports.select(
        "export_id",
        "symbol",
        split_lines(F.coalesce("csv_text", F.lit(""))).alias("lines"),
    )
    parsed_df = split_df.withColumn("body", _parse_export_lines(F.col("lines")))
    dated_df = parsed_df.withColumn(
        "data", F.filter("body", lambda line: line.month.isNotNull())
    )

    n_months = F.size(F.array_distinct("data.month"))
    first_month = F.array_min("data.month")
    last_month = F.array_max("data.month")
    counts = {
        "n_months": n_months,
        "n_repeated": F.size("data") - n_months,
        "n_unreadable": F.size(F.filter("data", lambda line: line.interest.isNull())),
        "n_rejected": F.size("body") - F.size("data"),
        "n_absent": F.coalesce(
            F.months_between(last_month, first_month) + 1 - n_months, F.lit(0)
        ),
    }
    header = F.coalesce(F.get("lines", PREAMBLE_LINES - 1), F.lit(""))
    return dated_df.select(
        "export_id",
        "symbol",
        header.startswith("Month,").alias("has_header"),
        *[count.cast("bigint").alias(name) for name, count in counts.items()],
        first_month.alias("first_month"),
        last_month.alias("last_month"),
    )


def parse_export_line(fields: Column) -> Column:
    """Parse a line's comma-separated fields into ``struct(month, interest)``; either may be NULL."""
    value = F.trim(F.get(fields, 1))
    interest = F.when(matches(value, "[0-9]{1,3}"), value.try_cast("bigint"))
    return F.struct(
        parse_month(F.get(fields, 0)).alias("month"), interest.alias("interest")
    )


def _parse_export_lines(lines: Column) -> Column:
    """Apply ``parse_export_line`` to each non-empty line after the preamble."""
    body = F.filter(lines, lambda line, index: (index >= PREAMBLE_LINES) & (line != ""))
    return F.transform(
        F.transform(body, lambda line: F.split(line, ",")), parse_export_line
    )
