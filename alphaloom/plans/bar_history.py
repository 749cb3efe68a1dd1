"""Bar storage: validate deliveries, and maintain a daily history by upserting new downloads."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alphaloom.operators.bars import OHLCV, daily_bars, flag_bars
from alphaloom.operators.cleaning import deduplicate_keep_last
from alphaloom.sources.partitioned_table import PartitionedTable, partition_by_period
from alphaloom.sources.storage import Location, read_table, write_table


def validate_and_store_bars(
    deliveries: DataFrame, target: Location
) -> tuple[DataFrame, DataFrame]:
    """Write each distinct delivery to the ``verdict=clean`` or ``verdict=quarantine`` partition, and return both.

    Both partitions come from a single write, so they are always consistent.
    """
    verdict = F.when(F.col("reason").isNull(), "clean").otherwise("quarantine")
    write_table(
        flag_bars(deliveries).withColumn("verdict", verdict),
        target,
        folder_per="verdict",
    )
    stored_bars = read_table(target)
    clean_bars, quarantined_bars = (
        stored_bars.filter(F.col("verdict") == status).drop("verdict")
        for status in ("clean", "quarantine")
    )
    return clean_bars.drop("reason"), quarantined_bars


class DailyBarHistory:
    """A table with one bar per symbol and date. ``download_id`` identifies the source download, if any."""

    SCHEMA = (
        "symbol string, bar_date date, "
        + "".join(f"{name} double, " for name in OHLCV)
        + "download_id bigint"
    )

    def __init__(self, location: Location, months_per_partition: int = 6) -> None:
        self._table = PartitionedTable(
            location, self.SCHEMA, partition_by_period("bar_date", months_per_partition)
        )

    def rebuild(self, bars: DataFrame) -> None:
        """Overwrite the entire history with daily aggregates of ``bars``."""
        daily_df = daily_bars(bars).withColumn(
            "download_id", F.lit(None).cast("bigint")
        )
        self._table.overwrite(
            self._table.partitions(),
            daily_df.withColumn("volume", F.col("volume").cast("double")),
        )

    def merge(self, downloaded_bars: DataFrame) -> None:
        """Upsert the latest downloaded bar for each symbol and date, ignoring bars with no OHLCV values.

        A stored bar is replaced only by one with a higher ``download_id``, so merges are idempotent and
        order-independent. Only the partitions that the downloads cover are read and rewritten.
        """
        bars = downloaded_bars.dropna(how="all", subset=list(OHLCV))
        partitions = self._table.partitions_of(bars)
        merged = deduplicate_keep_last(
            self._table.read(partitions).unionByName(bars),
            ["symbol", "bar_date"],
            ["download_id"],
        )
        self._table.overwrite(partitions, merged.drop("n_dropped"))

    def read(self) -> DataFrame:
        """Return the history."""
        return self._table.read()
