"""Point-in-time backtesting: models are retrained on a schedule, using only the deliveries received by each cutoff.

A walk-forward test trains on the current data, including all corrections and late arrivals. Here each row version
has a validity interval between two cutoffs, and forecasts use the row as it was first delivered.
"""

from dataclasses import dataclass
from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from alphaloom.functions.columns import named, quote_identifiers
from alphaloom.functions.numeric import finite_or_null
from alphaloom.models.design import DesignSpec
from alphaloom.models.fitting import FIT_SCHEMA
from alphaloom.models.linear import LinearModel, Moments
from alphaloom.models.scoring import score
from alphaloom.operators.align import stack
from alphaloom.operators.cleaning import drop_incomplete, get_latest_versions
from alphaloom.operators.per_series import Arrays, map_series
from alphaloom.sources.tables import Feed

CUTOFF_COLUMN = "cutoff_date"


@dataclass(frozen=True)
class RetrainingSchedule:
    """Retrain on the latest ``train_window`` rows at the start of ``first`` and every ``every_days`` days after."""

    first: date = date(2018, 1, 1)
    every_days: int = 28
    train_window: int = 156

    def __post_init__(self) -> None:
        if self.every_days < 1 or self.train_window < 1:
            raise ValueError(f"every_days and train_window must be at least 1: {self}")

    def latest_cutoff(self, day: Column) -> Column:
        """Return the last cutoff on or before ``day``, or NULL if there is none."""
        elapsed_days = F.datediff(day, F.lit(self.first))
        return F.when(
            elapsed_days >= 0, F.date_sub(day, elapsed_days % self.every_days)
        )

    def next_cutoff(self, day: Column) -> Column:
        """Return the first cutoff after ``day``."""
        return F.coalesce(
            F.date_add(self.latest_cutoff(day), self.every_days), F.lit(self.first)
        )


def build_row_versions(
    deliveries_df: DataFrame, feed: Feed, schedule: RetrainingSchedule
) -> DataFrame:
    """Return the row versions visible at any cutoff, valid over [``known_from``, ``known_until``); NULL is open-ended.

    For each row dated before a cutoff, the visible version is the highest delivery ID that arrived before that cutoff.
    Each task first deduplicates to one delivery per row and cutoff, so a series' size is bounded by the calendar no
    matter how often it is redelivered.
    """
    key_cols = feed.series.columns
    known_from = schedule.next_cutoff(
        F.greatest(named(feed.arrival).cast("date"), named(feed.series.time))
    )
    with_cutoff_df = deliveries_df.withColumn("known_from", known_from)
    versions_df = get_latest_versions(
        with_cutoff_df, [*key_cols, "known_from"], feed.delivery_id
    )
    version_window = Window.partitionBy(*quote_identifiers(key_cols)).orderBy(
        named(feed.delivery_id).desc()
    )
    known_until = F.min("known_from").over(
        version_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return versions_df.withColumn("known_until", known_until).filter(
        "known_until IS NULL OR known_from < known_until"
    )


def fit_model_versions(
    deliveries_df: DataFrame,
    feed: Feed,
    design: DesignSpec,
    model: LinearModel,
    schedule: RetrainingSchedule,
) -> DataFrame:
    """Return a model table with one model per series and ``cutoff_date`` that has at least one row to forecast.

    A cutoff is skipped for a series if fewer than ``train_window`` complete rows are visible at that point.
    """
    series = design.series
    train_window = schedule.train_window

    def fit_series(dates: np.ndarray, values: np.ndarray) -> Arrays | None:
        known_from = values[:, 0]
        known_until = values[:, 1]
        variables = values[:, 2:]
        moments_by_cutoff = {}
        for cutoff in dates[np.isnan(known_from)]:
            epoch_day = cutoff.astype("datetime64[D]").astype(int)
            visible_idx = np.flatnonzero(
                (known_from <= epoch_day) & ~(known_until <= epoch_day)
            )
            if len(visible_idx) >= train_window:
                moments_by_cutoff[cutoff] = Moments.of(
                    variables[visible_idx[-train_window:]], [slice(None)]
                )
        if not moments_by_cutoff:
            return None
        fits = model.fit(
            Moments(*map(np.concatenate, zip(*moments_by_cutoff.values())))
        )
        return {CUTOFF_COLUMN: np.array(list(moments_by_cutoff)), **fits._asdict()}

    history_df = drop_incomplete(
        build_row_versions(deliveries_df, feed, schedule), design.variables
    )
    history_df = history_df.withColumns(
        {name: F.unix_date(name) for name in ("known_from", "known_until")}
    )
    # Each cutoff to fit is passed to its series' task as a marker row with only the series keys and the date set.
    cutoffs_df = (
        _select_forecastable_rows(deliveries_df, design, schedule)
        .select(*series.keys, F.col(CUTOFF_COLUMN).alias(series.time))
        .distinct()
    )
    value_cols = ["known_from", "known_until", *design.variables]
    models_df = map_series(
        stack([history_df, cutoffs_df]),
        series,
        value_cols,
        fit_series,
        f"{CUTOFF_COLUMN} date, {FIT_SCHEMA}",
    )
    return models_df.withColumn("features", F.lit(list(design.features)))


def replay_live_forecasts(
    deliveries_df: DataFrame,
    feed: Feed,
    design: DesignSpec,
    models_df: DataFrame,
    schedule: RetrainingSchedule,
) -> DataFrame:
    """Return each row's ``cutoff_date``, the ``prediction`` a live system would have made, and the final ``truth``.

    Features come from the row's first delivery with no missing features, even if it arrived late. Each row is scored
    with the model of the latest cutoff on or before its date. If ``models_df`` lacks that model, the row is dropped;
    there is no fallback to an older one.
    """
    key_cols = design.series.columns
    inverted_delivery_id = F.bitwise_not(named(feed.delivery_id)).alias("_earliness")
    features_df = _select_forecastable_rows(deliveries_df, design, schedule)
    features_df = features_df.select(
        *key_cols,
        CUTOFF_COLUMN,
        *quote_identifiers(design.features),
        inverted_delivery_id,
    )
    labels_df = feed.latest(
        deliveries_df.select(
            *key_cols, feed.delivery_id, finite_or_null(design.target).alias("truth")
        )
    )
    labelled_df = get_latest_versions(features_df, key_cols, "_earliness").join(
        labels_df, key_cols
    )
    scored_df = score(
        labelled_df, models_df, [*design.series.keys, CUTOFF_COLUMN], design.features
    )
    return scored_df.select(*key_cols, CUTOFF_COLUMN, "prediction", "truth")


def _select_forecastable_rows(
    deliveries_df: DataFrame, design: DesignSpec, schedule: RetrainingSchedule
) -> DataFrame:
    with_cutoff_df = deliveries_df.withColumn(
        CUTOFF_COLUMN, schedule.latest_cutoff(named(design.series.time))
    )
    return drop_incomplete(with_cutoff_df, [*design.features, CUTOFF_COLUMN])
