"""Build the weekly panel, which aligns each asset's price, macro, search and liquidity series by week."""

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from alphaloom.functions.columns import named, quote_identifiers, require_columns
from alphaloom.functions.windows import Series, carried
from alphaloom.operators.align import ASSET_KEY, align_outer, join_linked_series, stack
from alphaloom.operators.cleaning import drop_incomplete
from alphaloom.operators.diagnostics import missing_columns
from alphaloom.operators.resample import (
    METHODS,
    WEEK,
    aggregate_weeks,
    last_non_null,
    resample_weekly_last,
    resample_weekly_mean,
)
from alphaloom.operators.series_methods import PrepMethod, apply_custom_method
from alphaloom.session import repartition_by_keys, num_tasks_for_rows
from alphaloom.sources.raw_series import RAW_SOURCES

PANEL = Series((ASSET_KEY,), WEEK)
# Each task holds the full weekly history of its assets, during alignment and in any downstream windows.
ASSETS_PER_TASK = 400

_COMMON_LAYOUT = Series(("_key",), "_date")
_HAS_ROW = "_has_row"


@dataclass(frozen=True)
class PanelSource:
    """Configuration of one panel input: the raw ``source`` and its ``{panel column: source column}`` mapping.

    ``link`` is the asset column used as the join key, unless ``series`` names one series shared by all assets.
    ``method`` aggregates each Monday-ending week to its ``last`` or ``mean`` value; ``ffill`` takes ``last`` and then
    forward-fills weeks in which the series has only NULL values, so it never fills past the series' end. Any other
    ``method`` names the custom function in ``supplied``, which is applied to each series before taking the
    last value per week.
    """

    source: str
    columns: Mapping[str, str]
    link: str = ASSET_KEY
    series: str = ""
    method: str = "last"
    supplied: PrepMethod | None = None

    def __post_init__(self) -> None:
        if self.source not in RAW_SOURCES:
            raise ValueError(
                f"unknown source {self.source!r}; choose from {', '.join(RAW_SOURCES)}"
            )
        if self.method not in METHODS and self.supplied is None:
            raise ValueError(
                f"unknown method {self.method!r}; choose from {', '.join(METHODS)}"
            )


def build_weekly_panel(
    assets: DataFrame,
    raw_tables: Mapping[str, DataFrame],
    sources: Sequence[PanelSource],
) -> DataFrame:
    """Return one row per asset and Monday-ending week in which all ``sources`` have values.

    The shortest source therefore limits each asset's date range; use ``compute_panel_coverage`` to identify it.
    """
    asset_df = _build_asset_columns(assets, raw_tables, sources)
    shared_df = _build_shared_columns(raw_tables, sources)
    return drop_incomplete(_join_shared_columns(asset_df, shared_df, sources))


def compute_panel_coverage(
    assets: DataFrame,
    raw_tables: Mapping[str, DataFrame],
    sources: Sequence[PanelSource],
) -> DataFrame:
    """Return, per asset and panel column, the weeks covered and the number of weeks missing only that column."""
    asset_df = _build_asset_columns(assets, raw_tables, sources)
    shared_df = _build_shared_columns(raw_tables, sources)
    columns = _panel_columns(sources)

    def coverage_span(name: str) -> Column:
        week = F.when(named(name).isNotNull(), F.col(WEEK))
        return F.struct(
            F.count(week).alias("n_weeks"),
            F.min(week).alias("first_week"),
            F.max(week).alias("last_week"),
        )

    def to_map_column(aggregates: Mapping[str, Column]) -> Column:
        return F.map_from_arrays(F.lit(list(aggregates)), F.array(*aggregates.values()))

    gaps_df = _join_shared_columns(asset_df, shared_df, sources).withColumn(
        "_gaps", missing_columns(columns)
    )
    sole_gap_counts = {
        name: F.count_if(F.col("_gaps") == F.lit([name])) for name in columns
    }
    asset_stats_df = gaps_df.groupBy(ASSET_KEY).agg(
        to_map_column(
            {name: coverage_span(name) for name in PANEL.values(asset_df)}
        ).alias("_spans"),
        to_map_column(sole_gap_counts).alias("_sole_gaps"),
    )
    name_col = F.col("column_name")
    coverage_df = (
        assets.select(ASSET_KEY)
        .join(asset_stats_df, ASSET_KEY, "left")
        .withColumn("column_name", F.explode(F.lit(columns)))
        .withColumns(
            {
                "_span": F.try_element_at("_spans", name_col),
                "n_sole_gap": F.try_element_at("_sole_gaps", name_col),
            }
        )
    )
    if shared_df is not None:
        spans_df = shared_df.agg(
            to_map_column(
                {name: coverage_span(name) for name in shared_df.columns[1:]}
            ).alias("_spans")
        )
        # Safe to broadcast: one row per shared column.
        shared_spans_df = F.broadcast(
            spans_df.select(F.explode("_spans").alias("column_name", "_shared_span"))
        )
        coverage_df = coverage_df.join(shared_spans_df, "column_name", "left")
        coverage_df = coverage_df.withColumn(
            "_span", F.coalesce("_shared_span", "_span")
        )
    return coverage_df.select(ASSET_KEY, "column_name", "_span.*", "n_sole_gap").fillna(
        0, ["n_weeks", "n_sole_gap"]
    )


def _panel_columns(sources: Sequence[PanelSource]) -> list[str]:
    columns = [name for source in sources for name in source.columns]
    if len(set(columns)) < len(columns):
        raise ValueError(f"each panel column needs a name of its own: {columns}")
    return columns


def _join_shared_columns(
    asset_df: DataFrame, shared_df: DataFrame | None, sources: Sequence[PanelSource]
) -> DataFrame:
    # Broadcast the shared columns: they have one row per week, regardless of the number of assets.
    joined_df = (
        asset_df
        if shared_df is None
        else asset_df.join(F.broadcast(shared_df), WEEK, "left")
    )
    return joined_df.selectExpr(
        *quote_identifiers([*PANEL.columns, *_panel_columns(sources)])
    )


def _build_asset_columns(
    assets: DataFrame,
    raw_tables: Mapping[str, DataFrame],
    sources: Sequence[PanelSource],
) -> DataFrame:
    """Return the asset-specific columns, aligned on the union of their weeks in a single shuffle."""
    linked_sources = [source for source in sources if not source.series]
    if not linked_sources:
        raise ValueError(
            "a panel needs at least one source that is linked to the assets"
        )
    dfs = []
    for source_df, table_sources in _group_sources_by_table(raw_tables, linked_sources):
        columns_by_join_key = defaultdict(dict)
        for source in table_sources:
            columns_by_join_key[source.link] |= _required_columns(source)
        dfs.append(
            join_linked_series(assets, source_df, _COMMON_LAYOUT, columns_by_join_key)
        )
    return _resample_and_align(
        repartition_by_keys(
            stack(dfs), PANEL.keys, num_tasks_for_rows(assets.count(), ASSETS_PER_TASK)
        ),
        PANEL,
        linked_sources,
    )


def _build_shared_columns(
    raw_tables: Mapping[str, DataFrame], sources: Sequence[PanelSource]
) -> DataFrame | None:
    """Return the columns shared by all assets with one row per week, or ``None`` if there are none."""
    shared_sources = [source for source in sources if source.series]
    key_col = F.col(_COMMON_LAYOUT.keys[0])
    dfs = []
    for source_df, table_sources in _group_sources_by_table(raw_tables, shared_sources):
        value_cols = [
            F.when(key_col == source.series, named(column)).alias(name)
            for source in table_sources
            for name, column in _required_columns(source).items()
        ]
        dfs.append(
            source_df.filter(
                key_col.isin([source.series for source in table_sources])
            ).select(*_COMMON_LAYOUT.columns, *value_cols)
        )
    if not dfs:
        return None
    per_series_df = _resample_and_align(
        stack(dfs).repartition(key_col), _COMMON_LAYOUT.on(WEEK), shared_sources
    )
    return align_outer([per_series_df.drop(*_COMMON_LAYOUT.keys)], Series((), WEEK))


def _group_sources_by_table(
    raw_tables: Mapping[str, DataFrame], sources: Sequence[PanelSource]
) -> Iterator[tuple[DataFrame, list[PanelSource]]]:
    """Yield each table used by ``sources``, in the common layout, with the sources that share a single scan of it."""
    groups = defaultdict(list)
    for index, source in enumerate(sources):
        can_share_scan = source.supplied is None and RAW_SOURCES[
            source.source
        ].series.is_dated(raw_tables[source.source])
        groups[source.source, None if can_share_scan else index].append(source)
    for (table_name, source_index), table_sources in groups.items():
        source_cols = dict.fromkeys(
            column for source in table_sources for column in source.columns.values()
        )
        require_columns(raw_tables[table_name], source_cols, table_name)
        value_exprs = [
            f"CAST({column} AS double) AS {column}"
            for column in quote_identifiers(source_cols)
        ]
        key_exprs = [
            f"{raw_col} AS {common_col}"
            for raw_col, common_col in zip(
                RAW_SOURCES[table_name].series.columns, _COMMON_LAYOUT.columns
            )
        ]
        source_df = raw_tables[table_name].selectExpr(*key_exprs, *value_exprs)
        yield (
            source_df
            if source_index is None
            else _prepare_source(source_df, *table_sources)
        ).withColumn(_HAS_ROW, F.lit(True)), table_sources


def _prepare_source(df: DataFrame, source: PanelSource) -> DataFrame:
    """Apply any custom method, then resample to weeks to bound each series' size before it fans out to assets."""
    if source.series:
        df = df.filter(F.col(_COMMON_LAYOUT.keys[0]) == source.series)
    if source.supplied is not None:
        names_by_index = dict(enumerate(_COMMON_LAYOUT.values(df), start=1))
        value_structs = [
            F.struct(F.lit(index).alias("number"), named(name).alias("value"))
            for index, name in names_by_index.items()
        ]
        unpivoted_df = df.select(
            *_COMMON_LAYOUT.keys,
            F.col(_COMMON_LAYOUT.time).cast("timestamp_ntz"),
            F.inline(F.array(*value_structs)),
        )
        prepared_df = apply_custom_method(
            unpivoted_df.toDF("file_id", "obs_ts", "column_no", "reading"),
            source.supplied,
            source.method,
        )
        value_cols = [
            F.when(F.col("column_no") == index, F.col("reading"))
            for index in names_by_index
        ]
        df = prepared_df.select("file_id", "obs_ts", *value_cols).toDF(*df.columns)
    weekly_df = (
        resample_weekly_mean(df, _COMMON_LAYOUT)
        if source.method == "mean"
        else resample_weekly_last(df, _COMMON_LAYOUT)
    )
    return weekly_df.withColumnRenamed(WEEK, _COMMON_LAYOUT.time)


def _required_columns(source: PanelSource) -> dict[str, str]:
    """Return the source's column mapping plus, for ``ffill``, flag columns marking the weeks in which it has rows."""
    has_row_flags = {
        f"{_HAS_ROW}_{name}": _HAS_ROW
        for name in source.columns
        if source.method == "ffill"
    }
    return {**source.columns, **has_row_flags}


def _resample_and_align(
    unioned_df: DataFrame, weekly_series: Series, sources: Sequence[PanelSource]
) -> DataFrame:
    """Resample and align in a single aggregation, relying on each row populating only its own source's columns."""
    dated_series = weekly_series.on(_COMMON_LAYOUT.time)
    aggregates = {
        name: (
            F.avg(named(name))
            if source.method == "mean"
            else last_non_null(name, dated_series)
        )
        for source in sources
        for name in _required_columns(source)
    }
    ffill_cols = {
        name: F.when(named(f"{_HAS_ROW}_{name}"), carried(named(name), weekly_series))
        for name in _panel_columns(
            [source for source in sources if source.method == "ffill"]
        )
    }
    weekly_df = aggregate_weeks(unioned_df, dated_series, aggregates).withColumns(
        ffill_cols
    )
    return weekly_df.selectExpr(
        *quote_identifiers([*weekly_series.columns, *_panel_columns(sources)])
    )
