"""Weekly calendar helpers. They use only date arithmetic, so the session time zone never shifts a date."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MONDAY = "Mon"
FRIDAY = "Fri"


def week_end(time: Column, weekday: str = MONDAY) -> Column:
    """Return the first ``weekday`` on or after the date of ``time``, ignoring the time of day."""
    return F.next_day(F.date_sub(time.cast("date"), 1), weekday)


def week_start(time: Column, weekday: str = MONDAY) -> Column:
    """Return the last ``weekday`` on or before the date of ``time``."""
    return F.next_day(F.date_sub(time.cast("date"), 7), weekday)


def day_numbers(start: Column, end: Column, step: int) -> Column:
    """Return every ``step``-th date from ``start`` through ``end`` as epoch days, or NULL if the range is empty."""
    return F.when(
        start <= end, F.sequence(F.unix_date(start), F.unix_date(end), F.lit(step))
    )
