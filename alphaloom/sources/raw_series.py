"""Raw data storage: collected series as CSV files with headers, for manual inspection and the preprocessing stage."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from alphaloom.functions.windows import Series
from alphaloom.session import temporary_conf, repartition_by_keys
from alphaloom.sources.storage import (
    Location,
    read_table,
    write_partitioned_csv,
    write_table,
)

_SERIES_FOLDER_COLUMN = "series"


@dataclass(frozen=True)
class RawSource:
    """A source of collected series. Each has its own subdirectory, so symbols shared across sources never collide."""

    name: str
    key: str
    time: str
    main_value: str
    folder_per_series: bool = True

    @property
    def series(self) -> Series:
        """The source's key and time columns."""
        return Series((self.key,), self.time)

    def write(self, df: DataFrame, raw_dir: Location) -> None:
        """Write ``df`` in time order with NULLs as empty cells, overwriting the source's existing files."""
        target = raw_dir / self.name
        if not self.folder_per_series:
            write_table(df.sortWithinPartitions(self.key, self.time), target, "csv")
            return
        # Spark would skip a shuffle on the key itself if the input was already shuffled on it, even if coalesced to one task.
        partitioned_df = repartition_by_keys(
            df.withColumn(_SERIES_FOLDER_COLUMN, _safe_folder_name(F.col(self.key))),
            [_SERIES_FOLDER_COLUMN],
        )
        write_partitioned_csv(
            partitioned_df, target, _SERIES_FOLDER_COLUMN, [self.time]
        )

    def read(self, raw_dir: Location) -> DataFrame:
        """Read the stored rows with their original schema."""
        # By default Spark launches one listing task per directory, and that overhead exceeds the listing itself.
        parallelism = raw_dir.spark.sparkContext.defaultParallelism
        with temporary_conf(
            raw_dir.spark,
            "spark.sql.sources.parallelPartitionDiscovery.parallelism",
            parallelism,
        ):
            return read_table(raw_dir / self.name).drop(_SERIES_FOLDER_COLUMN)

    def describe(self, raw_dir: Location) -> DataFrame:
        """Return the row count, missing value count and date range of each stored series."""
        df = self.read(raw_dir)
        return df.groupBy(
            F.lit(self.name).alias("source_name"), F.col(self.key).alias("series_key")
        ).agg(
            F.count("*").alias("n_rows"),
            F.count_if(F.col(self.main_value).isNull()).alias("n_missing"),
            F.min(self.time).cast("date").alias("first_date"),
            F.max(self.time).cast("date").alias("last_date"),
        )


def _safe_folder_name(key: Column) -> Column:
    """Return the key, or its SHA-1 hash if it may be an invalid directory name. The files retain the original key."""
    return F.when(key.rlike(r"\A[!-~]{1,64}\z"), key).otherwise(F.sha1(key))


RAW_PRICES = RawSource("prices", "symbol", "price_date", "adj_close")
RAW_MACRO = RawSource("macro", "series_code", "week_end", "reading")
RAW_SEARCH = RawSource("search", "symbol", "week_end", "interest")
RAW_MICROSTRUCTURE = RawSource(
    "microstructure", "symbol", "week_end", "close_px", folder_per_series=False
)
RAW_FILES = RawSource(
    "files", "series_name", "obs_ts", "reading", folder_per_series=False
)

RAW_SOURCES = {
    source.name: source
    for source in (RAW_PRICES, RAW_MACRO, RAW_SEARCH, RAW_MICROSTRUCTURE, RAW_FILES)
}
