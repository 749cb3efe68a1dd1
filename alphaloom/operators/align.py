"""Time series alignment: joins on date, joins from assets to their linked series, and as-of joins."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from alphaloom.functions.columns import (
    named,
    quote_identifier,
    quote_identifiers,
    require_columns,
)
from alphaloom.functions.windows import Series
from alphaloom.operators.cleaning import drop_incomplete
from alphaloom.operators.crowded import SKEW_THRESHOLD_ROWS
from alphaloom.operators.windowed import forward_fill
from alphaloom.session import repartition_by_keys, num_tasks_for_rows
from alphaloom.sources.storage import materialize

ASSET_KEY = "symbol"
ASSETS_PER_REPLICA = 500

# Any series outside the top 1000 by link count has under 0.1% of all links, so it needs no replication.
_MAX_REPLICATED_SERIES = 1000


def join_linked_series(
    assets: DataFrame,
    series_df: DataFrame,
    series: Series,
    links: Mapping[str, Mapping[str, str]],
    assets_per_replica: int = ASSETS_PER_REPLICA,
) -> DataFrame:
    """Join each asset to the time series it references, producing input for ``align_outer``.

    ``links`` maps each foreign key column of ``assets`` to ``{output column: column of series_df}``,
    as in ``{"benchmark": {"bench_px": "adj_close"}}``. The result has one row per asset, link and date, in
    which the other links' columns are NULL.

    Nearly all assets reference the same index, so a plain join would be skewed towards one task. The join is
    salted instead: a series is replicated once per ``assets_per_replica`` assets, and each asset joins one replica.
    """
    (key,) = series.keys
    require_columns(assets, links, "assets")
    if list(links) == [ASSET_KEY]:
        select_exprs = [
            f"{quote_identifier(source)} AS {quote_identifier(name)}"
            for name, source in {ASSET_KEY: key, **links[ASSET_KEY]}.items()
        ]
        # Unless the assets are broadcast, their partition count sets the parallelism of the series' shuffle and sort.
        asset_keys = repartition_by_keys(
            assets.select(ASSET_KEY),
            [ASSET_KEY],
            num_tasks_for_rows(assets.count(), assets_per_replica),
        )
        return series_df.selectExpr(quote_identifier(series.time), *select_exprs).join(
            asset_keys, ASSET_KEY, "left_semi"
        )

    link_structs = [
        F.struct(F.lit(link).alias("_link"), named(link).alias("_series"))
        for link in links
    ]
    asset_links = assets.select(
        F.col(ASSET_KEY).alias("_asset"), F.inline(F.array(*link_structs))
    ).filter("_series IS NOT NULL")
    skewed_counts = _find_skewed_series(asset_links, assets_per_replica)
    num_replicas = _replication_factor(skewed_counts, assets_per_replica)
    salted_links = asset_links.withColumn(
        "_copy", F.pmod(F.xxhash64("_asset"), num_replicas)
    )
    replicated = series_df.withColumnRenamed(key, "_series").withColumn(
        "_copy", F.explode(F.sequence(F.lit(0), num_replicas - 1))
    )
    if skewed_counts:
        # Repartition explicitly: if the links are broadcast, all replicas would stay in the task that read the series.
        replicated = repartition_by_keys(
            replicated,
            ["_series", "_copy"],
            num_tasks_for_rows(sum(skewed_counts.values()), assets_per_replica),
        )
    value_cols = [
        F.when(F.col("_link") == link, named(source)).alias(name)
        for link, columns in links.items()
        for name, source in columns.items()
    ]
    return replicated.join(salted_links, ["_series", "_copy"]).select(
        F.col("_asset").alias(ASSET_KEY), named(series.time), *value_cols
    )


def stack(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union ``dfs`` by column name, filling missing columns with NULL."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def align_outer(dfs: Sequence[DataFrame], series: Series) -> DataFrame:
    """Align the value columns of ``dfs`` on the union of their dates, leaving gaps as NULL.

    Each column must have at most one value per series and date. This is a full outer join of any number of tables
    in one shuffle, and downstream per-series windows can reuse the output partitioning.
    """
    unioned = stack(dfs)
    aggregates = [
        F.expr(f"max({name}) AS {name}")
        for name in quote_identifiers(series.values(unioned))
    ]
    if series.keys and series.is_dated(unioned):
        unioned = repartition_by_keys(unioned, series.keys)
    return unioned.groupBy(*quote_identifiers(series.columns)).agg(*aggregates)


def enrich_left(
    left: DataFrame, right: DataFrame, series: Series, columns: Sequence[str] = ()
) -> DataFrame:
    """Left join ``columns`` of ``right`` (all by default) onto ``left``, skipping those that ``left`` already has."""
    require_columns(right, columns, "the table to add columns from")
    new_cols = [
        name
        for name in dict.fromkeys(columns or right.columns)
        if name not in left.columns
    ]
    return left.join(
        right.select(*quote_identifiers([*series.columns, *new_cols])),
        series.columns,
        "left",
    )


def pivot_series(
    df: DataFrame, series: Series, value_col: str, symbols: Sequence[str]
) -> DataFrame:
    """Pivot ``value_col`` to one row per time and one column per symbol, matched by name rather than position."""
    (key,) = series.keys
    filtered = df.filter(named(key).isin(list(symbols)))
    return (
        filtered.groupBy(named(series.time))
        .pivot(key, list(dict.fromkeys(symbols)))
        .agg(F.max(named(value_col)))
    )


def asof_join(
    left: DataFrame,
    right: DataFrame,
    series: Series,
    matched_at: str,
    times_from: DataFrame | None = None,
    max_rows: int = SKEW_THRESHOLD_ROWS,
) -> DataFrame:
    """Join each row of ``left`` to the latest row of ``right`` with the same keys at or before its time.

    Adds the matched row's values, including NULLs, and its time as ``matched_at``. ``right`` must be unique on key
    and time; ``left`` need not be. Each distinct key and time of ``left`` is looked up once in a merged timeline,
    which is range-partitioned for skewed keys, and the matches are joined back. ``times_from`` can be a
    DataFrame that is cheaper to compute than ``left`` and contains all of its keys and times.
    """
    key_cols = quote_identifiers(series.columns)
    match = F.struct(
        named(series.time).alias(matched_at), *quote_identifiers(series.values(right))
    )
    times = (left if times_from is None else times_from).select(*key_cols)
    lookup_keys = drop_incomplete(times).distinct().withColumn("_asked", F.lit(True))
    timeline = materialize(
        lookup_keys.join(
            right.select(*key_cols, match.alias("_match")), series.columns, "full"
        )
    )
    matches = forward_fill(timeline, series, ["_match"], max_rows=max_rows).filter(
        "_asked"
    )
    return left.join(
        materialize(matches.select(*key_cols, "_match.*")), series.columns, "left"
    )


def _find_skewed_series(
    asset_links: DataFrame, assets_per_replica: int
) -> dict[str, int]:
    """Return the link count of each ``_series`` that needs more than one replica."""
    skewed = (
        asset_links.groupBy("_series")
        .count()
        .filter(F.col("count") > assets_per_replica)
    )
    return dict(skewed.orderBy(F.desc("count"), "_series").take(_MAX_REPLICATED_SERIES))


def _replication_factor(
    skewed_counts: Mapping[str, int], assets_per_replica: int
) -> Column:
    """Return the replica count of each ``_series``, using a literal map to avoid a join."""
    series_key = F.col("_series")
    if not skewed_counts:
        return F.lit(1)
    link_count = F.map_from_arrays(
        F.lit(list(skewed_counts)), F.lit(list(skewed_counts.values()))
    )[series_key]
    return F.when(
        series_key.isin(list(skewed_counts)), F.ceil(link_count / assets_per_replica)
    ).otherwise(1)
