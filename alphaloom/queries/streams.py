"""Queries that backfill each streaming job from the stored feeds in several batches, restarting after each batch."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from alphaloom.queries.signal_setup import deploy_models
from alphaloom.sources.storage import Location, new_scratch_location
from alphaloom.sources.tables import ASSETS, SIGNAL_ROWS
from alphaloom.streaming import market, signals
from alphaloom.streaming.backfill import backfill
from alphaloom.streaming.job import StreamJob

DEPLOYED_ON = date(2025, 1, 1)


def stream_ingest_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the bar feed into a table, writing each record exactly once along with its arrival delay."""
    return _backfill_and_read(
        market.BarIngest(new_scratch_location(spark, "bar-ingest")), data_dir
    )


def stream_weekly_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain Friday-ending weekly bars, handling late-arriving bars and corrections."""
    return _backfill_and_read(
        market.WeeklyBars(new_scratch_location(spark, "weekly-bars")), data_dir
    )


def stream_latest_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a table of each symbol's latest weekly price and return."""
    return _backfill_and_read(
        market.LatestPrices(new_scratch_location(spark, "price-board")), data_dir
    )


def stream_residual_alpha(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each asset's beta and alpha as asset and benchmark prices arrive."""
    return _backfill_and_read(
        market.LiveAlpha(
            new_scratch_location(spark, "live-alpha"), ASSETS.load(spark, data_dir)
        ),
        data_dir,
    )


def stream_search_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample incoming search-interest exports to weekly series, each replacing the symbol's older export."""
    return _backfill_and_read(
        market.LiveSearchInterest(new_scratch_location(spark, "search-interest")),
        data_dir,
    )


def stream_align_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the weekly price stream and the bar stream on symbol and week."""
    return _backfill_and_read(
        market.AlignedSources(new_scratch_location(spark, "aligned-sources")), data_dir
    )


def stream_score_signals(
    spark: SparkSession, data_dir: str, deployed_on: date = DEPLOYED_ON
) -> DataFrame:
    """Score incoming signal rows with models trained on data received before ``deployed_on``."""
    location = new_scratch_location(spark, "signal-scoring")
    return _backfill_and_read(
        signals.SignalScoring(
            location, _models(data_dir, location, deployed_on), deployed_on
        ),
        data_dir,
    )


def stream_model_errors(
    spark: SparkSession, data_dir: str, deployed_on: date = DEPLOYED_ON
) -> DataFrame:
    """Monitor the deployed models' weekly errors against the zero baseline as labels and corrections arrive."""
    location = new_scratch_location(spark, "model-errors")
    return _backfill_and_read(
        signals.ModelErrors(
            location, _models(data_dir, location, deployed_on), deployed_on
        ),
        data_dir,
    )


def _backfill_and_read(job: StreamJob, data_dir: str) -> DataFrame:
    backfill(job, data_dir)
    return job.read()


def _models(data_dir: str, location: Location, deployed_on: date) -> DataFrame:
    return deploy_models(
        SIGNAL_ROWS.arrived_before(
            SIGNAL_ROWS.load(location.spark, data_dir), deployed_on
        ),
        location,
    )
