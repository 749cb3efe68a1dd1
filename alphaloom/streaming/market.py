"""Streaming jobs over the bar, price and search-interest feeds."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from alphaloom.functions.calendar import FRIDAY, week_end
from alphaloom.functions.numeric import relative_change
from alphaloom.functions.windows import Series
from alphaloom.operators.alpha import PRICE_SERIES
from alphaloom.operators.bars import BAR_SERIES, weekly_bars
from alphaloom.operators.cleaning import drop_incomplete, nullify_non_finite
from alphaloom.operators.resample import (
    WEEK,
    aggregate_weeks,
    with_week_key,
    last_non_null,
)
from alphaloom.plans.alpha_store import AlphaStore
from alphaloom.session import run_concurrently
from alphaloom.sources.partitioned_table import (
    PartitionedTable,
    partition_by_hash,
    partition_by_period,
    get_or_init_bucket_count,
)
from alphaloom.sources.search_exports import get_latest_exports, compute_weekly_interest
from alphaloom.sources.storage import Location, materialize_temporarily
from alphaloom.sources.tables import PRICE_BARS, SEARCH_EXPORTS, WEEKLY_PRICES
from alphaloom.streaming.job import (
    AppendOnlyJob,
    UpsertJob,
    StreamJob,
    deduplicate_deliveries,
)


class BarIngest(AppendOnlyJob):
    """Appends deduplicated bar records with their arrival delay in days. Corrections do not overwrite the originals."""

    inputs = (PRICE_BARS,)
    schema = f"{PRICE_BARS.schema}, days_late int"

    def transform(self, bars: DataFrame) -> DataFrame:
        days_late = F.datediff(
            F.col("received_at").cast("date"), F.col("bar_ts").cast("date")
        )
        return nullify_non_finite(deduplicate_deliveries(bars, "bar_id")).withColumn(
            "days_late", days_late
        )


class WeeklyBars(UpsertJob):
    """Maintains one OHLCV bar per symbol and week ending on Friday."""

    inputs = (PRICE_BARS,)
    scope, entry, delivery_id = ("symbol", WEEK), ("bar_ts",), "bar_id"
    schema = (
        "symbol string, week_end date, open_px double, high_px double, low_px double, close_px double, "
        "volume bigint, n_bars bigint"
    )

    def entries(self, bars: DataFrame) -> DataFrame:
        return (
            nullify_non_finite(bars)
            .drop("received_at")
            .withColumn(WEEK, week_end(F.col("bar_ts"), FRIDAY))
        )

    def compute(self, latest_df: DataFrame) -> DataFrame:
        return weekly_bars(latest_df, with_week_key(BAR_SERIES))


class AlignedSources(UpsertJob):
    """Maintains the adjusted and traded close per symbol and week ending on Monday, once both are available.

    The feeds are unioned and aggregated because a stream-stream join could neither wait indefinitely for late
    data nor update a row it has already emitted.
    """

    inputs = (WEEKLY_PRICES, PRICE_BARS)
    scope, entry, delivery_id = ("symbol", WEEK), ("is_bar", "time"), "id"
    schema = (
        "symbol string, week_end date, adj_close double, close_px double, volume bigint"
    )

    def entries(self, prices: DataFrame, bars: DataFrame) -> DataFrame:
        adjusted_df = prices.selectExpr(
            "symbol",
            "false AS is_bar",
            "CAST(price_date AS timestamp_ntz) AS time",
            "price_id AS id",
            "adj_close",
        )
        traded_df = bars.selectExpr(
            "symbol",
            "true AS is_bar",
            "bar_ts AS time",
            "bar_id AS id",
            "close_px",
            "volume",
        )
        union_df = adjusted_df.unionByName(traded_df, allowMissingColumns=True)
        return nullify_non_finite(union_df).withColumn(WEEK, week_end(F.col("time")))

    def compute(self, latest_df: DataFrame) -> DataFrame:
        series = with_week_key(Series(("symbol",), "time"))
        close_aggs = {
            name: last_non_null(name, series) for name in ("adj_close", "close_px")
        }
        volume = F.coalesce(F.sum("volume"), F.lit(0))
        return drop_incomplete(
            aggregate_weeks(latest_df, series, close_aggs | {"volume": volume})
        )


class LatestPrices(StreamJob):
    """Maintains each symbol's two latest non-null weekly prices and the return between them.

    Each stored row also holds ``recent``, the symbol's records from the earlier of the two dates onward. These
    records and the incoming batch are enough to update the row. Older prices are read from the log only when
    a recent price is retracted, and then only from that symbol's bucket.
    """

    inputs = (WEEKLY_PRICES,)
    schema = (
        "symbol string, price_date date, adj_close double, previous_date date, previous_close double, "
        "last_return double, recent array<struct<price_date date, price_id bigint, adj_close double>>"
    )

    def writer(self, prices: DataFrame) -> DataStreamWriter:
        return prices.writeStream.foreachBatch(lambda batch_df, _: self.apply(batch_df))

    def apply(self, batch_df: DataFrame) -> None:
        """Upsert the rows for the symbols in a micro-batch and append its latest record versions to the log."""
        with materialize_temporarily(
            WEEKLY_PRICES.current(batch_df).drop("received_at")
        ) as updates_df:
            symbols = updates_df.select("symbol").distinct()
            num_buckets = get_or_init_bucket_count(self.folder, symbols, self._buckets)
            bucket = partition_by_hash("symbol", num_buckets)
            state_table = PartitionedTable(self.folder / "table", self.schema, bucket)
            log_table = PartitionedTable(
                self.folder / "log",
                updates_df.schema,
                partition_by_period(PRICE_SERIES.time, 12) * num_buckets + bucket,
            )
            partition_sizes = log_table.sizes_of(updates_df)
            affected_buckets = {
                partition % num_buckets for partition in partition_sizes
            }

            recent_df = (
                state_table.read(affected_buckets)
                .join(symbols, "symbol", "left_semi")
                .select("symbol", F.inline("recent"))
            )
            retracted_df = recent_df.dropna().join(
                updates_df.filter("adj_close IS NULL"),
                PRICE_SERIES.columns,
                "left_semi",
            )
            retracted_buckets = state_table.partitions_of(retracted_df)
            history_df = log_table.read(
                {
                    partition
                    for partition in log_table.partitions()
                    if partition % num_buckets in retracted_buckets
                }
            )
            union_df = updates_df.unionByName(recent_df).unionByName(
                history_df.join(retracted_df, "symbol", "left_semi")
            )
            run_concurrently(
                batch_df.sparkSession,
                lambda: state_table.replace(
                    symbols,
                    self._rows(WEEKLY_PRICES.latest(union_df)),
                    affected_buckets,
                ),
                lambda: log_table.append(
                    updates_df, partition_sizes, WEEKLY_PRICES.latest
                ),
            )

    @staticmethod
    def _rows(latest_df: DataFrame) -> DataFrame:
        # There is one entry per date, so the collected list is bounded by the number of dates.
        entries_desc = F.sort_array(
            F.collect_list(F.struct("price_date", "price_id", "adj_close")), asc=False
        )
        grouped_df = latest_df.groupBy("symbol").agg(entries_desc.alias("entries"))
        prices_df = grouped_df.withColumn(
            "known", F.filter("entries", lambda entry: entry.adj_close.isNotNull())
        )
        latest = F.get("known", 0)
        previous = F.get("known", 1)
        return prices_df.select(
            "symbol",
            latest.price_date.alias("price_date"),
            latest.adj_close.alias("adj_close"),
            previous.price_date.alias("previous_date"),
            previous.adj_close.alias("previous_close"),
            relative_change(latest.adj_close, previous.adj_close).alias("last_return"),
            F.filter(
                "entries", lambda entry: previous.isNull() | (entry >= previous)
            ).alias("recent"),
        )

    def read(self) -> DataFrame:
        state_df = PartitionedTable(self.folder / "table", self.schema).read()
        return state_df.filter(F.col("price_date").isNotNull()).drop("recent")


class LiveAlpha(StreamJob):
    """Maintains the beta and residual alpha of ``assets`` by refreshing an ``AlphaStore`` on every micro-batch."""

    inputs = (WEEKLY_PRICES,)
    schema = "symbol string, price_date date, beta_roll double, alpha double"

    def __init__(self, folder: Location, assets: DataFrame) -> None:
        super().__init__(folder)
        self._store = AlphaStore(folder / "store", assets)

    def writer(self, prices: DataFrame) -> DataStreamWriter:
        return prices.writeStream.foreachBatch(
            lambda batch_df, _: self._store.refresh(batch_df)
        )

    def read(self) -> DataFrame:
        return (
            self._store.read()
            .filter(F.col("beta_roll").isNotNull())
            .select(*PRICE_SERIES.columns, "beta_roll", "alpha")
        )


class LiveSearchInterest(StreamJob):
    """Maintains each symbol's weekly search interest from its latest export. Only that export is kept in state."""

    inputs = (SEARCH_EXPORTS,)
    schema = "symbol string, week_end date, interest bigint, export_id bigint"

    def writer(self, exports: DataFrame) -> DataStreamWriter:
        return (
            get_latest_exports(exports)
            .writeStream.outputMode("update")
            .foreachBatch(lambda batch_df, _: self.apply(batch_df))
        )

    def read(self) -> DataFrame:
        return PartitionedTable(self.folder / "table", self.schema).read()

    def apply(self, batch_df: DataFrame) -> None:
        """Overwrite all weekly rows for the symbols in a micro-batch of latest exports."""
        with materialize_temporarily(batch_df) as exports:
            symbols = exports.select("symbol")
            bucket = partition_by_hash(
                "symbol", get_or_init_bucket_count(self.folder, symbols, self._buckets)
            )
            PartitionedTable(self.folder / "table", self.schema, bucket).replace(
                symbols, compute_weekly_interest(exports)
            )
