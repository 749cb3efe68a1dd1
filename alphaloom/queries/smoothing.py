"""Two examples of user-defined preprocessing methods.

They can also be referenced from a config file, e.g. ``"methods": {"median": "alphaloom.queries.smoothing:weekly_median"}``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alphaloom.operators.resample import WEEK, add_missing_weeks, aggregate_weeks
from alphaloom.operators.series_methods import READINGS, make_per_file_method


def weekly_median(readings_df: DataFrame) -> DataFrame:
    """Return the median of the non-null readings for every Monday-ending week in each series' date range."""
    weekly_df = aggregate_weeks(readings_df, READINGS, {"reading": F.median("reading")})
    return add_missing_weeks(weekly_df, READINGS).withColumnRenamed(WEEK, READINGS.time)


def smoothed_median(readings_df: DataFrame) -> DataFrame:
    """Return the exponential moving average (alpha 0.5) of the weekly medians, forward-filling missing weeks."""
    return make_per_file_method(
        lambda medians: medians.ewm(alpha=0.5, adjust=False, ignore_na=True).mean()
    )(weekly_median(readings_df))
