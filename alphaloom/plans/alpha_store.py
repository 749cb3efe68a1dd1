"""A table of betas and alphas, updated incrementally from new, late-arriving and restated prices."""

from contextlib import ExitStack

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from alphaloom.functions.windows import lag
from alphaloom.operators.alpha import (
    ALPHA_COLUMNS,
    BETA_WINDOW,
    PRICE_SERIES,
    add_residual_alpha,
    get_prices_on_common_dates,
)
from alphaloom.session import run_concurrently
from alphaloom.sources.partitioned_table import (
    PartitionedTable,
    partition_by_hash,
    partition_by_period,
    get_or_init_bucket_count,
)
from alphaloom.sources.storage import Location, materialize_temporarily
from alphaloom.sources.tables import WEEKLY_PRICES

_PRICE_SCHEMA = "symbol string, price_date date, price_id bigint, adj_close double"
_ALPHA_SCHEMA = "symbol string, price_date date" + "".join(
    f", {name} double" for name in ALPHA_COLUMNS
)
_TAIL_SCHEMA = "symbol string, dates array<date>, is_whole boolean"


class AlphaStore:
    """Stores the output of ``compute_asset_alpha`` for a fixed table of ``assets``, and the current prices it uses.

    Both tables are partitioned by period and symbol bucket. Window frames are row-based, so no fixed date range is
    guaranteed to cover one. Each asset's tail (the dates of its latest rows) is therefore stored to determine how
    far back prices must be read after a change.
    """

    def __init__(
        self,
        location: Location,
        assets: DataFrame,
        window: int = BETA_WINDOW,
        months_per_partition: int = 12,
        buckets: int | None = None,
    ) -> None:
        self._assets = assets.select("symbol", "benchmark")
        self._window = window
        self._buckets = get_or_init_bucket_count(location, self._assets, buckets)
        bucket_expr = partition_by_hash("symbol", self._buckets)
        partition_expr = (
            partition_by_period(PRICE_SERIES.time, months_per_partition) * self._buckets
            + bucket_expr
        )
        self._prices = PartitionedTable(
            location / "prices", _PRICE_SCHEMA, partition_expr
        )
        self._alpha = PartitionedTable(
            location / "alpha", _ALPHA_SCHEMA, partition_expr
        )
        self._tails = PartitionedTable(location / "tails", _TAIL_SCHEMA, bucket_expr)

    def refresh(self, deliveries: DataFrame) -> None:
        """Apply price deliveries idempotently and in any order. If interrupted, retry with the same deliveries.

        An asset is recomputed only if its own price or its benchmark's changed value, and its rows are replaced
        only from that date on. Prices are written last, so a retry detects the same changes.
        """
        partitions = self._prices.partitions_of(deliveries)
        pending_upserts = _get_price_upserts(
            WEEKLY_PRICES.current(deliveries), self._prices.read(partitions)
        )
        with materialize_temporarily(pending_upserts) as upserts:
            affected_assets = self._affected_assets(upserts.filter("changed"))
            if buckets := self._tails.partitions_of(affected_assets):
                self._recompute(affected_assets, upserts.drop("changed"), buckets)
            self._prices.replace(
                upserts.select(*PRICE_SERIES.columns), upserts.drop("changed")
            )

    def read(self) -> DataFrame:
        """Return a snapshot of the table that is unaffected by later refreshes."""
        return self._alpha.read()

    def _affected_assets(self, changes: DataFrame) -> DataFrame:
        """Return the assets that depend on a changed price, with the earliest change date as ``since``."""
        earliest_changes = changes.groupBy(F.col("symbol").alias("series")).agg(
            F.min(PRICE_SERIES.time).alias("since")
        )
        dependencies = self._assets.withColumn(
            "series", F.explode(F.array("symbol", "benchmark"))
        )
        return (
            dependencies.join(earliest_changes, "series")
            .groupBy(*self._assets.columns)
            .agg(F.min("since").alias("since"))
        )

    def _recompute(
        self, affected_assets: DataFrame, upserts: DataFrame, buckets: set[int]
    ) -> None:
        with ExitStack() as stack:
            affected_assets = stack.enter_context(
                materialize_temporarily(
                    self._with_reach(affected_assets, self._tails.read(buckets))
                )
            )
            read_starts = affected_assets.select(
                F.explode(F.array("symbol", "benchmark")), "read_from"
            ).toDF(*PRICE_SERIES.columns)
            stored_prices = self._prices.read(self._from(self._prices, read_starts))
            prices = stored_prices.join(
                upserts, PRICE_SERIES.columns, "left_anti"
            ).unionByName(upserts)
            date_bounds = affected_assets.select("symbol", "since", "read_from")
            aligned_prices = get_prices_on_common_dates(
                affected_assets, prices, "benchmark"
            ).join(date_bounds, "symbol")

            # Also replace the last row before a change, because its label is the next row's alpha.
            should_replace = F.coalesce(
                lag(F.col(PRICE_SERIES.time), PRICE_SERIES, -1) >= F.col("since"),
                F.lit(True),
            ).alias("replaced")
            alpha = add_residual_alpha(
                aligned_prices.filter("price_date >= read_from"),
                PRICE_SERIES,
                window=self._window,
            )
            recomputed_rows = stack.enter_context(
                materialize_temporarily(
                    alpha.select(*PRICE_SERIES.columns, *ALPHA_COLUMNS, should_replace)
                )
            )
            run_concurrently(
                upserts.sparkSession,
                lambda: self._replace_rows(
                    affected_assets, recomputed_rows.filter("replaced").drop("replaced")
                ),
                lambda: self._tails.replace(
                    affected_assets.select("symbol"),
                    self._new_tails(affected_assets, recomputed_rows),
                    buckets,
                ),
            )

    def _with_reach(self, affected_assets: DataFrame, tails: DataFrame) -> DataFrame:
        """Add ``read_from``, the first price date needed for a full window frame at the last row before the change.

        ``dates`` is trimmed to the tail dates before ``read_from``, and ``is_whole`` means that no older rows exist.
        """
        is_complete = F.coalesce("is_whole", F.lit(True))
        frame_start = F.get(_before(F.col("dates"), F.col("since")), self._window)
        first_date = F.when(is_complete, F.least(F.array_min("dates"), "since"))
        read_from = F.coalesce(frame_start, first_date, F.expr("DATE'0001-01-01'"))
        lookback_columns = {
            "read_from": read_from,
            "is_whole": is_complete | frame_start.isNull(),
        }
        assets_with_lookback = affected_assets.join(
            tails, "symbol", "left"
        ).withColumns(lookback_columns)
        return assets_with_lookback.withColumn(
            "dates", _before(F.col("dates"), F.col("read_from"))
        )

    def _new_tails(
        self, affected_assets: DataFrame, recomputed_rows: DataFrame
    ) -> DataFrame:
        """Return each asset's last two window frames of dates, newest first, to cover corrections up to a frame back."""
        tail_length = 2 * (self._window + 1)
        recomputed_dates = recomputed_rows.groupBy("symbol").agg(
            F.collect_list(PRICE_SERIES.time).alias("recomputed")
        )
        dates = F.sort_array(
            F.flatten(F.array_compact(F.array("dates", "recomputed"))), asc=False
        )
        is_complete = F.col("is_whole") & (F.size(dates) <= tail_length)
        tails = affected_assets.join(recomputed_dates, "symbol", "left")
        return tails.select(
            "symbol",
            F.slice(dates, 1, tail_length).alias("dates"),
            is_complete.alias("is_whole"),
        )

    def _replace_rows(self, affected_assets: DataFrame, new_rows: DataFrame) -> None:
        start_dates = new_rows.select(*PRICE_SERIES.columns).union(
            affected_assets.select("symbol", "since")
        )
        partitions = self._from(self._alpha, start_dates)
        stale_cutoffs = start_dates.groupBy("symbol").agg(
            F.min(PRICE_SERIES.time).alias("stale_from")
        )
        retained_rows = self._alpha.read(partitions).join(
            stale_cutoffs, "symbol", "left"
        )
        retained_rows = retained_rows.filter(
            "stale_from IS NULL OR price_date < stale_from"
        ).drop("stale_from")
        self._alpha.overwrite(partitions, retained_rows.unionByName(new_rows))

    def _from(self, table: PartitionedTable, start_dates: DataFrame) -> set[int]:
        """Return the existing partitions that may contain each symbol in ``start_dates`` on or after its date."""
        first_by_bucket = {
            part % self._buckets: part
            for part in sorted(table.partitions_of(start_dates), reverse=True)
        }
        return {
            part
            for part in table.partitions()
            if part >= first_by_bucket.get(part % self._buckets, part + 1)
        }


def _before(dates: Column, cutoff: Column) -> Column:
    return F.filter(dates, lambda day: day < cutoff)


def _get_price_upserts(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the incoming prices that are new or supersede stored ones; ``changed`` is false if the value is equal."""
    existing = stored.select(
        *PRICE_SERIES.columns,
        F.col("price_id").alias("stored_id"),
        F.col("adj_close").alias("stored"),
    )
    upserts = incoming.join(existing, PRICE_SERIES.columns, "left").filter(
        "stored_id IS NULL OR price_id > stored_id"
    )
    return upserts.select(
        *stored.columns, F.expr("NOT adj_close <=> stored").alias("changed")
    )
