"""Macro series operators: weekly resampling of the latest revisions, and daily point-in-time joins."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from alphaloom.functions.calendar import day_numbers
from alphaloom.functions.windows import Series, lag
from alphaloom.operators.cleaning import get_latest_versions, nullify_non_finite
from alphaloom.operators.resample import WEEK, add_missing_weeks, resample_weekly_last

OBSERVATIONS = Series(("series_code",), "obs_date")


def resample_macro_weekly(catalog: DataFrame, observations: DataFrame) -> DataFrame:
    """Return the last reading per Monday-ending week for each series in ``catalog``, with NULL for empty weeks.

    Monthly readings are dated the 1st, so they appear here weeks before they were published. Use
    ``add_point_in_time_readings`` to avoid this look-ahead bias.
    """
    weekly_df = resample_weekly_last(
        observations.select(*OBSERVATIONS.columns, "reading"), OBSERVATIONS
    )
    joined_df = add_missing_weeks(weekly_df, OBSERVATIONS).join(catalog, "series_code")
    return joined_df.select("series_code", "series_name", WEEK, "reading")


def add_point_in_time_readings(
    df: DataFrame, date_col: str, releases: DataFrame, series_codes: Mapping[str, str]
) -> DataFrame:
    """Add the latest reading published before each row's ``date_col``, for each ``{column name: series code}``.

    A revision takes effect the day after its release. If a reading is revised to NULL, the previous
    observation is used instead.
    """
    intervals_df = _build_validity_intervals(
        releases.filter(F.col("series_code").isin(list(series_codes.values())))
    )
    dates_df = df.select(date_col).distinct()
    max_date = dates_df.agg(F.max(date_col)).scalar()
    bounded_df = intervals_df.withColumn(
        "known_until", F.least("known_until", max_date)
    )
    daily_df = bounded_df.withColumn(
        date_col, F.explode(day_numbers(F.col("known_from"), F.col("known_until"), 1))
    )
    latest_reading_cols = [
        F.max_by(
            "reading", F.when(F.col("series_code") == code, F.col("obs_date"))
        ).alias(name)
        for name, code in series_codes.items()
    ]
    matched_df = daily_df.withColumn(date_col, F.date_from_unix_date(date_col)).join(
        dates_df, date_col, "left_semi"
    )
    # Safe to broadcast: one row per distinct date, regardless of the size of either input.
    lookup_df = F.broadcast(matched_df.groupBy(date_col).agg(*latest_reading_cols))
    return df.join(lookup_df, date_col, "left").select(*df.columns, *series_codes)


def _build_validity_intervals(releases: DataFrame) -> DataFrame:
    """Return each non-null reading with the date range in which it could be the latest of its series.

    A NULL ``known_until`` means the interval is open-ended.
    """
    dated_df = releases.select(
        *OBSERVATIONS.columns,
        "obs_id",
        "reading",
        F.date_add(F.col("released_at").cast("date"), 1).alias("known_from"),
    )
    revision_series = Series(tuple(OBSERVATIONS.columns), "known_from")
    versions_df = nullify_non_finite(
        get_latest_versions(dated_df, revision_series.columns, "obs_id")
    ).select(
        *revision_series.columns,
        F.max_by("reading", "obs_id").over(revision_series.so_far).alias("reading"),
        lag(F.col("known_from"), revision_series, -1).alias("revised_on"),
    )
    # A reading is permanently superseded once a later observation has its final revision.
    later_obs_window = OBSERVATIONS.whole.orderBy(
        F.unix_date("obs_date").desc()
    ).rangeBetween(Window.unboundedPreceding, -1)
    superseded_on = F.min(
        F.when(F.col("revised_on").isNull(), F.col("known_from"))
    ).over(later_obs_window)
    non_null_df = versions_df.filter(F.col("reading").isNotNull())
    return non_null_df.withColumn(
        "known_until", F.date_sub(F.least("revised_on", superseded_on), 1)
    )
