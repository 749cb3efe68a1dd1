"""Input table definitions. Each table is stored as ``<name>.parquet`` in the data directory."""

from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from alphaloom.functions.calendar import week_end
from alphaloom.functions.columns import require_columns
from alphaloom.functions.windows import Series
from alphaloom.operators.cleaning import get_latest_versions, nullify_non_finite
from alphaloom.operators.resample import WEEK, with_week_key
from alphaloom.session import session_with_conf, repartition_by_keys, num_tasks_for_rows

SIGNAL_COLUMNS = tuple(f"x{number:02d}" for number in range(1, 21))
# Buffering this many narrow rows for a shuffle takes about 250 MB per task.
ROWS_PER_SCAN = 2_000_000


@dataclass(frozen=True)
class Table:
    """An input table and its required schema."""

    name: str
    schema: str

    def load(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the table's raw rows. Raises an error naming the column if a required one is missing."""
        df = spark.read.parquet(f"{data_dir}/{self.name}.parquet")
        columns = StructType.fromDDL(self.schema).names
        require_columns(df, columns, self.name)
        return df.selectExpr(*columns)

    def load_for_shuffle(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Like ``load``, but size the scan tasks by row count rather than compressed bytes.

        When shuffling to more than 200 partitions, each task buffers all the rows that it reads.
        """
        df = self.load(spark, data_dir)
        num_tasks = num_tasks_for_rows(df.count(), ROWS_PER_SCAN)
        if num_tasks <= spark.sparkContext.defaultParallelism:
            return df
        # File splits follow the config of the reading session. The union binds the result to the caller's session.
        scan_session = session_with_conf(
            spark, "spark.sql.files.minPartitionNum", num_tasks
        )
        return df.limit(0).union(self.load(scan_session, data_dir))


@dataclass(frozen=True)
class Feed(Table):
    """An input table with at-least-once delivery.

    A duplicate is an identical row with the same ``delivery_id``. A correction has the same series key and time with
    a higher id, and may set a value to NULL. ``arrival`` names the arrival timestamp column.
    """

    series: Series
    delivery_id: str
    arrival: str = "received_at"

    def latest(self, df: DataFrame) -> DataFrame:
        """Return the latest record for each series key and time, with its values unchanged."""
        return get_latest_versions(df, self.series.columns, self.delivery_id)

    def latest_where(self, df: DataFrame, condition: Column) -> DataFrame:
        """Return the latest records that match a highly selective ``condition``. Other rows shuffle only their keys."""
        join_keys = [*self.series.columns, self.delivery_id]
        return self.latest(df.filter(condition)).join(
            self.latest(df.select(join_keys)), join_keys, "left_semi"
        )

    def current(self, df: DataFrame) -> DataFrame:
        """Return the latest records with non-finite values replaced by NULL."""
        return nullify_non_finite(self.latest(df))

    def current_by_week(
        self, df: DataFrame, weekday: str, min_tasks: int = 0
    ) -> DataFrame:
        """Return the ``current`` rows with their ``week_end``, in one shuffle that weekly aggregations can reuse."""
        weekly_feed = replace(self, series=with_week_key(self.series))
        with_week_df = df.withColumn(WEEK, week_end(F.col(self.series.time), weekday))
        return weekly_feed.current(
            repartition_by_keys(with_week_df, weekly_feed.series.keys, min_tasks)
        )

    def load_current(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Load the feed and return its ``current`` rows."""
        return self.current(self.load(spark, data_dir))

    def arrived_before(self, df: DataFrame, cutoff_date: date) -> DataFrame:
        """Return the records that arrived before the start of ``cutoff_date``."""
        return df.filter(F.col(self.arrival) < cutoff_date)

    def arrived_since(self, df: DataFrame, cutoff_date: date) -> DataFrame:
        """Return the records that arrived on or after ``cutoff_date``."""
        return df.filter(F.col(self.arrival) >= cutoff_date)


ASSETS = Table(
    "assets",
    "symbol string, benchmark string, sector_fund string, fear_index string, peer string",
)

MACRO_SERIES = Table("macro_series", "series_code string, series_name string")

SEARCH_EXPORTS = Table(
    "search_exports",
    "export_id bigint, symbol string, csv_text string, received_at timestamp_ntz",
)

SERIES_FILES = Table(
    "series_files",
    "file_id bigint, file_name string, prep_method string, csv_text string",
)

WATCH_LISTS = Table(
    "watch_lists",
    "list_id bigint, symbols array<string>, start_date date, end_date date",
)

BAR_DOWNLOADS = Table(
    "bar_downloads",
    "download_id bigint, tickers array<string>, headers array<struct<field_name string, ticker string>>, "
    "day_rows array<struct<bar_date date, cells array<double>>>",
)

PRICE_BARS = Feed(
    "price_bars",
    "bar_id bigint, symbol string, bar_ts timestamp_ntz, open_px double, high_px double, low_px double, "
    "close_px double, volume bigint, received_at timestamp_ntz",
    Series(("symbol",), "bar_ts"),
    delivery_id="bar_id",
)

WEEKLY_PRICES = Feed(
    "weekly_prices",
    "price_id bigint, symbol string, price_date date, adj_close double, received_at timestamp_ntz",
    Series(("symbol",), "price_date"),
    delivery_id="price_id",
)

MACRO_OBSERVATIONS = Feed(
    "macro_observations",
    "obs_id bigint, series_code string, obs_date date, reading double, released_at timestamp_ntz",
    Series(("series_code",), "obs_date"),
    delivery_id="obs_id",
    arrival="released_at",
)

SIGNAL_ROWS = Feed(
    "signal_rows",
    "row_id bigint, symbol string, week_end date, "
    + "".join(f"{signal} double, " for signal in SIGNAL_COLUMNS)
    + "fwd_alpha double, received_at timestamp_ntz",
    Series(("symbol",), "week_end"),
    delivery_id="row_id",
)
