"""Add window columns to series of any length, handling skewed keys."""

from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from alphaloom.functions.columns import named, quote_identifiers
from alphaloom.functions.windows import Series, carried
from alphaloom.operators.crowded import (
    SKEW_THRESHOLD_ROWS,
    ROWS_FROM_END,
    SLICE_ID,
    assign_range_slices,
    split_skewed_groups,
    repartition_by_slice,
)
from alphaloom.sources.storage import materialize


@dataclass(frozen=True)
class WindowColumn:
    """Definition of the column ``name``, computed over each series as ``compute(source column, series)``.

    ``reach`` is the lookback in rows, or the lookahead if negative. Forward-filling ``source`` over gaps
    doesn't count towards it.
    """

    name: str
    source: str
    compute: Callable[[Column, Series], Column]
    reach: int = 0

    @classmethod
    def over_rows(
        cls,
        name: str,
        source: str,
        function: Callable[[Column, Series, int], Column],
        num_rows: int,
    ) -> "WindowColumn":
        """Define a column as ``function(source column, series, num_rows)``, reading at most ``num_rows`` rows away."""
        return cls(
            name,
            source,
            lambda value, series: function(value, series, num_rows),
            num_rows,
        )


def add_window_columns(
    df: DataFrame,
    series: Series,
    columns: Sequence[WindowColumn],
    sized_by: DataFrame | None = None,
    max_rows: int = SKEW_THRESHOLD_ROWS,
) -> DataFrame:
    """Add ``columns`` in order. A column may read an earlier one, and reusing a name overwrites that column.

    Date-indexed series need a single shuffle. Timestamp-indexed series are counted first, using ``sized_by`` if
    given, and those longer than ``max_rows`` are split across multiple tasks without changing the result.
    """
    steps = _group_independent_columns(columns, df.columns)
    output_columns = quote_identifiers(
        dict.fromkeys([*df.columns, *(column.name for column in columns)])
    )
    regular_df, skewed_df = (
        (df, None)
        if series.is_dated(df)
        else split_skewed_groups(df, series.keys, max_rows, sized_by)
    )
    for step in steps:
        regular_df = _apply_window_step(regular_df, series, step)
    if skewed_df is None:
        return regular_df.selectExpr(*output_columns)
    sliced_df = assign_range_slices(skewed_df, series.columns, numbered=True)
    for step_index, step in enumerate(steps):
        sliced_df = _apply_window_step_by_slice(
            materialize(sliced_df) if step_index else sliced_df, series, step
        )
    return regular_df.unionByName(sliced_df.drop(SLICE_ID, ROWS_FROM_END)).selectExpr(
        *output_columns
    )


def forward_fill(
    df: DataFrame,
    series: Series,
    columns: Sequence[str] | None = None,
    sized_by: DataFrame | None = None,
    max_rows: int = SKEW_THRESHOLD_ROWS,
) -> DataFrame:
    """Forward-fill NULLs in ``columns`` (default: all value columns) with no gap limit. Leading NULLs are preserved."""
    fill_columns = [
        WindowColumn(name, name, carried)
        for name in (series.values(df) if columns is None else columns)
    ]
    return add_window_columns(df, series, fill_columns, sized_by, max_rows)


def _group_independent_columns(
    columns: Sequence[WindowColumn], input_columns: Sequence[str]
) -> list[list[WindowColumn]]:
    """Group ``columns`` into the fewest projections that give the same result as adding them sequentially.

    A column runs after the step that produces its source, and no earlier than any step using the name it overwrites.
    """
    last_write_step = dict.fromkeys(input_columns, -1)
    last_use_step = defaultdict(int)
    steps = defaultdict(list)
    for column in columns:
        if column.source not in last_write_step:
            raise ValueError(f"{column.name} reads the unknown column {column.source}")
        step = max(last_write_step[column.source] + 1, last_use_step[column.name])
        steps[step].append(column)
        last_use_step[column.source] = max(last_use_step[column.source], step)
        last_write_step[column.name] = last_use_step[column.name] = step
    return [steps[step] for step in sorted(steps)]


def _apply_window_step(
    df: DataFrame, series: Series, step: Sequence[WindowColumn]
) -> DataFrame:
    return df.withColumns(
        {column.name: column.compute(named(column.source), series) for column in step}
    )


def _apply_window_step_by_slice(
    sliced_df: DataFrame, series: Series, step: Sequence[WindowColumn]
) -> DataFrame:
    """Apply ``step`` to each slice independently, temporarily padding it with overlap rows from neighbouring slices."""
    source_columns = sorted({column.source for column in step} - set(series.columns))
    lookbacks = [column.reach for column in step]
    overlap_df = _get_overlap_rows(
        sliced_df, series, source_columns, max(1, *lookbacks)
    )
    if min(lookbacks) < 0:
        overlap_df = overlap_df.union(
            _get_overlap_rows(
                sliced_df, series, source_columns, -min(lookbacks), ahead=True
            )
        )
    padded_df = sliced_df.withColumn("_own", F.lit(True)).unionByName(
        overlap_df, allowMissingColumns=True
    )
    slice_series = Series((*series.keys, SLICE_ID), series.time)
    return (
        _apply_window_step(repartition_by_slice(padded_df), slice_series, step)
        .filter("_own")
        .drop("_own")
    )


def _get_overlap_rows(
    sliced_df: DataFrame,
    series: Series,
    source_columns: Sequence[str],
    num_rows: int,
    ahead: bool = False,
) -> DataFrame:
    """Return the ``num_rows`` rows preceding each slice, or following it if ``ahead``.

    One extra row holds the nearest non-NULL values beyond those. Each task pre-aggregates all but the ``num_rows``
    rows at a slice's boundary into a single row, so only a few rows are shuffled into the window over the whole series.
    """
    keys, time_col, distance = (
        quote_identifiers(series.keys),
        named(series.time),
        F.col(ROWS_FROM_END),
    )
    if ahead:
        # Small enough to broadcast: one row per shuffle partition.
        slice_starts = sliced_df.groupBy(SLICE_ID).agg(
            F.max(ROWS_FROM_END).alias("_start")
        )
        sliced_df, distance = (
            sliced_df.join(F.broadcast(slice_starts), SLICE_ID),
            F.col("_start") - distance,
        )

    def nearest_non_null(name: str) -> Column:
        return F.min_by(named(name), F.when(named(name).isNotNull(), distance)).alias(
            name
        )

    grouped = sliced_df.groupBy(*keys, SLICE_ID, F.least(distance, F.lit(num_rows)))
    boundary_rows = grouped.agg(*map(nearest_non_null, [series.time, *source_columns]))

    series_window = series.whole.orderBy(time_col.desc() if ahead else time_col)
    cumulative_window = series_window.rowsBetween(Window.unboundedPreceding, 0)
    filled_row = F.struct(
        time_col,
        *[
            F.last(named(name), True).over(cumulative_window).alias(name)
            for name in source_columns
        ],
    )
    recent_rows = F.collect_list(
        F.struct(time_col, *quote_identifiers(source_columns))
    ).over(series_window.rowsBetween(1 - num_rows, 0))
    overlap_candidates = boundary_rows.withColumns(
        {
            "_next_slice": F.lead(SLICE_ID).over(series_window),
            "_rows": F.array_compact(
                F.array_prepend(
                    recent_rows, F.lag(filled_row, num_rows).over(series_window)
                )
            ),
        }
    )
    slice_transitions = overlap_candidates.filter(
        F.col("_next_slice") != F.col(SLICE_ID)
    )
    return slice_transitions.select(
        *keys, F.col("_next_slice").alias(SLICE_ID), F.inline("_rows")
    )
