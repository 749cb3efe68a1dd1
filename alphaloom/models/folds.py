"""Walk-forward cross-validation: each fold trains on a window of rows and tests on the rows that follow it."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from alphaloom.functions.columns import named
from alphaloom.functions.windows import Series, lag, row_index


@dataclass(frozen=True)
class FoldSpec:
    """Walk-forward split in which fold ``f`` tests ``horizon`` rows from 0-based series row ``start + f * horizon``.

    Each fold trains on the preceding ``train_window`` rows or, if ``expanding``, on all earlier rows. An incomplete
    final fold is dropped, and a series that is too short has no folds. ``first_test`` delays the first test row, so
    that different window sizes can be compared on the same test set.
    """

    train_window: int = 156
    horizon: int = 4
    expanding: bool = False
    first_test: int = 0

    def __post_init__(self) -> None:
        if self.train_window < 1 or self.horizon < 1:
            raise ValueError(f"train_window and horizon must be at least 1: {self}")

    @property
    def start(self) -> int:
        """The index of the first test row."""
        return max(self.train_window, self.first_test)

    def test_rows(self, n_rows: int) -> np.ndarray:
        """Return the test row indices for a series of ``n_rows``, with shape (folds, horizon)."""
        n_folds = max(n_rows - self.start, 0) // self.horizon
        return self.start + np.arange(n_folds * self.horizon).reshape(
            n_folds, self.horizon
        )

    def train_rows(self, n_rows: int) -> list[slice]:
        """Return each fold's training slice for a series of ``n_rows``."""
        stops = self.test_rows(n_rows)[:, 0]
        return [
            slice(0 if self.expanding else stop - self.train_window, stop)
            for stop in stops
        ]


def assign_folds(df: DataFrame, series: Series, folds: FoldSpec) -> DataFrame:
    """Explode each row into one row per ``fold`` it belongs to, with ``fold_role`` set to train or test.

    This multiplies the row count by about ``train_window / horizon``. It is not required for fitting.
    """
    row_idx = F.col("_row")
    test_fold = F.col("_fold")
    last_fold = F.col("_folds") - 1
    if not folds.expanding:
        last_train_fold = F.floor(
            (row_idx - folds.start + folds.train_window) / folds.horizon
        ).cast("int")
        last_fold = F.least(last_fold, last_train_fold)
    first_fold = F.greatest(test_fold, F.lit(0))
    fold_ids = F.when(first_fold <= last_fold, F.sequence(first_fold, last_fold))
    exploded_df = _add_fold_indices(df, series, folds).withColumn(
        "fold", F.explode(fold_ids)
    )
    role = F.when(F.col("fold") == test_fold, "test").otherwise("train")
    return exploded_df.withColumn("fold_role", role).drop("_row", "_fold", "_folds")


def select_test_rows(df: DataFrame, series: Series, folds: FoldSpec) -> DataFrame:
    """Return only the out-of-sample rows, each with its test ``fold``."""
    test_df = _add_fold_indices(df, series, folds).filter(
        "_fold >= 0 AND _fold < _folds"
    )
    return test_df.withColumnRenamed("_fold", "fold").drop("_row", "_folds")


def fold_ranges(
    df: DataFrame, series: Series, folds: FoldSpec, **train_end_exprs: Column
) -> DataFrame:
    """Return one row per fold with ``n_train`` and the start and end times of its training and test windows.

    ``train_end_exprs`` are extra columns, evaluated on the fold's last training row.
    """
    time_col = named(series.time)
    row_number = F.col("_row") + 1
    bounds_df = _add_fold_indices(df, series, folds).select(
        *series.keys,
        (row_number - folds.start).alias("_tested_before"),
        (row_number if folds.expanding else F.lit(folds.train_window))
        .cast("bigint")
        .alias("n_train"),
        (
            F.min(time_col).over(series.so_far)
            if folds.expanding
            else lag(time_col, series, folds.train_window - 1)
        ).alias("train_start"),
        time_col.alias("train_end"),
        lag(time_col, series, -1).alias("test_start"),
        lag(time_col, series, -folds.horizon).alias("test_end"),
        *[column.alias(name) for name, column in train_end_exprs.items()],
    )
    test_offset = F.col("_tested_before")
    fold = F.floor(test_offset / folds.horizon).cast("int")
    ranges_df = bounds_df.filter(
        (fold >= 0)
        & (fold * folds.horizon == test_offset)
        & F.col("test_end").isNotNull()
    )
    return ranges_df.withColumn("_tested_before", fold).withColumnRenamed(
        "_tested_before", "fold"
    )


def evaluation_span(df: DataFrame, series: Series, folds: FoldSpec) -> DataFrame:
    """Return ``n_rows``, ``oos_cutoff_date`` and ``first_oos_date`` for each series with at least one fold.

    With expanding folds the cutoff is the row before the first test row. With rolling folds it is offset from the end
    of the series by the number of test rows, so trailing untested rows shift it later. ``first_oos_date`` is exact.
    """
    time_col = named(series.time)
    row_idx = F.col("_row")
    indexed_df = _add_fold_indices(df.select(*series.columns), series, folds).filter(
        "_folds > 0"
    )
    n_non_test_rows = F.count("*").over(series.whole) - F.col("_folds") * folds.horizon
    with_cutoff_df = indexed_df.withColumn(
        "_cutoff", (F.lit(folds.start) if folds.expanding else n_non_test_rows) - 1
    )
    return with_cutoff_df.groupBy(*series.keys).agg(
        F.count("*").alias("n_rows"),
        F.max(F.when(row_idx == F.col("_cutoff"), time_col)).alias("oos_cutoff_date"),
        F.max(F.when(row_idx == folds.start, time_col)).alias("first_oos_date"),
    )


def _add_fold_indices(df: DataFrame, series: Series, folds: FoldSpec) -> DataFrame:
    """Add the row index, the test fold index (negative before the first fold) and the series' fold count."""

    def get_fold_index(row_idx: Column) -> Column:
        return F.floor((row_idx - folds.start) / folds.horizon).cast("int")

    indexed_df = df.withColumns(
        {
            "_row": row_index(series),
            "_folds": get_fold_index(F.count("*").over(series.whole)),
        }
    )
    return indexed_df.withColumn("_fold", get_fold_index(F.col("_row")))
