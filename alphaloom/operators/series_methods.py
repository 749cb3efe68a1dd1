"""Preparation methods for raw series: three built-in methods, plus custom ones supplied by the caller.

A method transforms a DataFrame of readings. Its input and output both have the columns ``file_id``, ``column_no``,
``obs_ts`` and ``reading``, with one row per series and timestamp. It is called once with all the files configured to
use it, so a method written with column expressions scales like the built-in ones. Use ``make_per_file_method`` to
wrap a pandas function as a method.
"""

from collections.abc import Callable, Mapping
from pkgutil import resolve_name

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alphaloom.functions.columns import require_columns
from alphaloom.functions.windows import Series, carried
from alphaloom.operators.align import stack
from alphaloom.operators.cleaning import nullify_non_finite
from alphaloom.operators.resample import (
    METHODS,
    WEEK,
    without_week_key,
    add_missing_weeks,
    aggregate_weeks,
    last_non_null,
)
from alphaloom.operators.windowed import forward_fill
from alphaloom.session import repartition_by_keys

READINGS = Series(("file_id", "column_no"), "obs_ts")

PrepMethod = Callable[[DataFrame], DataFrame]
PrepMethods = Mapping[str, PrepMethod]


def load_methods(
    custom_methods: Mapping[str, PrepMethod | str],
) -> dict[str, PrepMethod]:
    """Return the custom methods by name, resolving any ``"module:function"`` strings, as used in config files."""
    if reserved_names := sorted(custom_methods.keys() & set(METHODS)):
        raise ValueError(
            f"a supplied method cannot be called {', '.join(reserved_names)}"
        )
    try:
        return {
            name: method if callable(method) else resolve_name(method)
            for name, method in custom_methods.items()
        }
    except (AttributeError, ImportError) as error:
        raise ValueError(f"a supplied method cannot be loaded: {error}") from error


def validate_methods(df: DataFrame, methods: PrepMethods) -> None:
    """Raise a ``ValueError`` if any ``prep_method`` in ``df`` is neither built in nor in ``methods``."""
    known_methods = [*METHODS, *methods]
    (unknown_method,) = (
        df.where(~F.col("prep_method").isin(known_methods))
        .agg(F.min("prep_method"))
        .first()
    )
    if unknown_method is not None:
        raise ValueError(
            f"unknown method {unknown_method!r}; choose from {', '.join(known_methods)}"
        )


def apply_prep_methods(
    readings: DataFrame,
    methods: PrepMethods,
    sizing_df: DataFrame | None = None,
    min_tasks: int = 0,
) -> DataFrame:
    """Apply each series' ``prep_method`` to ``readings``. Series with an unknown method are dropped.

    ``last`` and ``mean`` return a row for every Monday-ending week in a series' date range. ``ffill`` keeps the
    timestamps and forward-fills NULLs. All three preserve any series metadata columns and, if ``line_no`` is present,
    report the latest line that contributed to each value. These columns are NULL for custom ``methods``.

    Each series is assumed to fit in one task, unless ``sizing_df`` provides the files' lines for estimating series
    sizes. Readings partitioned by week may include ``week_end``; the weekly rows are then repartitioned across at
    least ``min_tasks`` tasks.
    """
    method_col = F.col("prep_method")
    value_cols = [name for name in ("reading", "line_no") if name in readings.columns]
    input_series = Series(
        tuple(readings.drop(READINGS.time, *value_cols).columns), READINGS.time
    )
    series = without_week_key(input_series)
    if "line_no" in value_cols:
        readings = readings.withColumn(
            "line_no", F.when(F.col("reading").isNotNull(), F.col("line_no"))
        )

    aggregates = {name: last_non_null(name, series) for name in value_cols}
    aggregates["reading"] = F.when(method_col == "mean", F.avg("reading")).otherwise(
        aggregates["reading"]
    )
    weekly_df = aggregate_weeks(
        readings.where(method_col.isin("last", "mean")), input_series, aggregates
    )
    weekly_df = add_missing_weeks(
        (
            repartition_by_keys(weekly_df, ["file_id"], min_tasks)
            if min_tasks
            else weekly_df
        ),
        series,
    )
    resampled_df = weekly_df.select(
        *series.keys, F.col(WEEK).cast("timestamp_ntz").alias(series.time), *value_cols
    )

    unfilled_df = readings.where(method_col == "ffill").drop(WEEK)
    if sizing_df is None:
        filled_df = unfilled_df.withColumns(
            {name: carried(F.col(name), series) for name in value_cols}
        )
    else:
        filled_df = forward_fill(
            unfilled_df, READINGS, value_cols, sizing_df.where(method_col == "ffill")
        )

    custom_dfs = [
        apply_custom_method(readings.where(method_col == name), func, name).withColumn(
            "prep_method", F.lit(name)
        )
        for name, func in load_methods(methods).items()
    ]
    return stack([resampled_df, filled_df, *custom_dfs])


def apply_custom_method(
    readings: DataFrame, method: PrepMethod, name: str
) -> DataFrame:
    """Apply a custom method to ``readings``, casting any dates to timestamps and setting non-finite values to NULL."""
    result_df = method(readings.select(*READINGS.columns, "reading"))
    require_columns(
        result_df, [*READINGS.columns, "reading"], f"the result of method {name!r}"
    )
    column_types = {"column_no": "int", "obs_ts": "timestamp_ntz", "reading": "double"}
    return nullify_non_finite(
        result_df.select(
            "file_id",
            *(
                F.col(column).cast(data_type)
                for column, data_type in column_types.items()
            ),
        )
    )


def make_per_file_method(func: Callable[[pd.DataFrame], pd.DataFrame]) -> PrepMethod:
    """Create a preparation method from a function that transforms one file's pandas DataFrame.

    The input has a sorted ``DatetimeIndex`` and the file's value columns numbered from 1, with NaN for NULL. The
    output may have different timestamps and columns; its columns are numbered by position. Each file is loaded into
    a single task's memory, so files of unbounded size should be resampled to days or weeks first.
    """

    def apply_to_file(group: pa.Table) -> pa.Table:
        long_pdf = group.drop_columns("file_id").to_pandas()
        result_pdf = pd.DataFrame(
            func(long_pdf.pivot(index="obs_ts", columns="column_no", values="reading"))
        )
        if (
            not isinstance(result_pdf.index, pd.DatetimeIndex)
            or not result_pdf.index.is_unique
            or result_pdf.index.hasnans
        ):
            raise ValueError(
                f"the table made of file {group['file_id'][0]} must have one row per time"
            )
        return pa.table(
            {
                "file_id": pa.repeat(group["file_id"][0], result_pdf.size),
                "column_no": np.tile(
                    np.arange(1, result_pdf.shape[1] + 1, dtype=np.int32),
                    len(result_pdf),
                ),
                "obs_ts": result_pdf.index.as_unit("us")
                .to_numpy()
                .repeat(result_pdf.shape[1]),
                "reading": result_pdf.to_numpy(float, na_value=np.nan).ravel(),
            }
        )

    def prep_method(readings: DataFrame) -> DataFrame:
        input_df = readings.select(
            *READINGS.keys, F.col("obs_ts").cast("timestamp_ntz"), "reading"
        )
        return input_df.groupBy("file_id").applyInArrow(apply_to_file, input_df.schema)

    return prep_method
