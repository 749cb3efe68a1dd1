"""Run context shared by all pipeline stages."""

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from alphaloom.plans.config import Config, StageConfig, load_config
from alphaloom.sources.snapshots import SnapshotStore, current_run_stamp
from alphaloom.sources.storage import Location, is_committed, read_table


@dataclass(frozen=True)
class Run:
    """A pipeline run that reads input tables from ``data_dir`` and writes all results under ``output``."""

    data_dir: str
    output: Location
    config: Config = field(default_factory=load_config)
    stamp: str = field(default_factory=current_run_stamp)

    @property
    def spark(self) -> SparkSession:
        """The Spark session for this run."""
        return self.output.spark

    @property
    def raw_folder(self) -> Location:
        """The location of the collected raw series."""
        return self.output / "raw"

    @property
    def snapshots(self) -> SnapshotStore:
        """The snapshot store shared by all runs with the same output folder."""
        return SnapshotStore(self.output)

    def save(
        self, df: DataFrame, stage: str, name: str = "", file_format: str = "parquet"
    ) -> DataFrame:
        """Save a snapshot under ``name``, defaulting to the run stamp, and read it back."""
        return read_table(self.snapshots.save(df, stage, name, self.stamp, file_format))

    def save_output(self, df: DataFrame, stage_config: StageConfig) -> DataFrame:
        """Save a stage's main table with its configured name and format, and read it back."""
        return self.save(
            df, stage_config.stage, stage_config.output, stage_config.format
        )

    def read_input(
        self, producer: StageConfig, stage: str = "", name: str = ""
    ) -> DataFrame:
        """Read the configured output of ``producer``, unless overridden by ``stage`` or a snapshot ``name``."""
        return (
            self.read(stage, name)
            if stage
            else self.read(producer.stage, name or producer.output)
        )

    def read(self, stage: str, name: str = "") -> DataFrame:
        """Read the named snapshot. Without a name, read this run's snapshot, falling back to the stage's latest."""
        run_snapshot = self.snapshots.stamped(stage, self.stamp)
        return (
            read_table(run_snapshot)
            if not name and is_committed(run_snapshot)
            else self.snapshots.read(stage, name)
        )
