"""Default model configuration and helpers shared by the queries that use the vendor signals."""

from pyspark.sql import DataFrame, SparkSession

from alphaloom.models.design import DesignSpec
from alphaloom.models.fitting import fit_final
from alphaloom.models.folds import FoldSpec
from alphaloom.models.linear import LinearModel
from alphaloom.sources.snapshots import SnapshotStore
from alphaloom.sources.storage import Location
from alphaloom.sources.tables import SIGNAL_ROWS, SIGNAL_COLUMNS

DESIGN = DesignSpec(SIGNAL_ROWS.series, SIGNAL_COLUMNS, "fwd_alpha")
FOLDS = FoldSpec(train_window=228, horizon=4)
RIDGE = LinearModel("ridge", penalty=20.0)

# Only fit a final model for symbols with enough rows for at least one train/test fold.
MIN_ROWS = FOLDS.train_window + FOLDS.horizon

SIGNAL_GROUPS = {
    "own": SIGNAL_COLUMNS[0:6],
    "macro": SIGNAL_COLUMNS[6:9],
    "attention": SIGNAL_COLUMNS[9:11],
    "market": SIGNAL_COLUMNS[11:16],
    "liquidity": SIGNAL_COLUMNS[16:20],
}


def load_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each signal row, dropping rows with a missing signal or label."""
    return DESIGN.rows(SIGNAL_ROWS.latest(SIGNAL_ROWS.load(spark, data_dir)))


def deploy_models(raw_df: DataFrame, location: Location, name: str = "") -> DataFrame:
    """Fit a ridge model per symbol on ``raw_df``, save the models as a snapshot and return the saved table."""
    snapshots = SnapshotStore(location)
    train_df = DESIGN.rows(SIGNAL_ROWS.latest(raw_df))
    snapshots.save(
        fit_final(train_df, DESIGN, RIDGE, min_rows=MIN_ROWS), "models", name
    )
    return snapshots.read("models", name)
