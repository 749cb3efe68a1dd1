"""Returns, rolling features, betas and alphas."""

import json
from datetime import date
from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alphaloom.functions import windows
from alphaloom.models import robust
from alphaloom.operators import alpha
from alphaloom.operators.alpha import PRICE_SERIES
from alphaloom.operators.bars import BAR_SERIES
from alphaloom.operators.features import (
    apply_features,
    lag_and_mean_columns,
    latest_change_columns,
)
from alphaloom.operators.windowed import WindowColumn, add_window_columns
from alphaloom.plans.alpha_store import AlphaStore
from alphaloom.sources.storage import new_scratch_location
from alphaloom.sources.tables import ASSETS, PRICE_BARS, WEEKLY_PRICES


def forward_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 1-row trailing return and the 1- and 4-row forward returns for each weekly price."""
    price = F.col("adj_close")
    return _prices(spark, data_dir).select(
        *PRICE_SERIES.columns,
        windows.trailing_return(price, PRICE_SERIES).alias("ret_1"),
        *[
            windows.forward_return(price, PRICE_SERIES, horizon).alias(
                f"ret_fwd_{horizon}"
            )
            for horizon in (1, 4)
        ],
    )


def lag_and_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add lag, lead and difference columns to the weekly prices without filling missing values."""
    offsets = {
        "lag_1": (windows.lag, 1),
        "lag_4": (windows.lag, 4),
        "lead_1": (windows.lag, -1),
        "diff_1": (windows.diff, 1),
        "diff_4": (windows.diff, 4),
    }
    columns = [
        WindowColumn.over_rows(f"adj_close_{name}", "adj_close", *offset)
        for name, offset in offsets.items()
    ]
    return add_window_columns(_prices(spark, data_dir), PRICE_SERIES, columns)


def apply_feature_specs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the specs in ``chained_features.json`` to the weekly prices; later features depend on earlier ones."""
    specs = json.loads(
        resources.files(__package__).joinpath("chained_features.json").read_text()
    )
    return apply_features(_prices(spark, data_dir), PRICE_SERIES, specs).drop(
        "adj_close"
    )


def bar_rolling_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rolling mean, z-score, momentum and volatility of the close price at the native bar frequency."""
    columns = [
        WindowColumn.over_rows("close_px_rm_4", "close_px", windows.rolling_mean, 4),
        WindowColumn.over_rows("close_px_z_16", "close_px", windows.rolling_zscore, 16),
        WindowColumn.over_rows(
            "close_px_mom_4", "close_px", windows.trailing_return, 4
        ),
        WindowColumn.over_rows("volatility", "close_px", windows.rolling_volatility, 4),
    ]
    return _compute_close_features(spark, data_dir, columns)


def latest_pct_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest non-zero percentage change in the symbol's close, and its timestamp, as of each bar."""
    return _compute_close_features(
        spark, data_dir, latest_change_columns("close_px", time_as="changed_at")
    )


def excess_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each asset's one-period forward return in excess of its benchmark."""
    return alpha.add_excess_return(
        _load_linked_prices(spark, data_dir, "benchmark"), PRICE_SERIES
    ).drop("asset_px", "bench_px")


def residual_alpha(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each asset's 52-week rolling beta, residual alpha and one-week forward alpha."""
    return alpha.compute_asset_alpha(
        ASSETS.load(spark, data_dir), _prices(spark, data_dir)
    )


def lagged_alpha(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lags and moving averages of alpha from prices only, including for assets with an incomplete panel."""
    alpha_df = residual_alpha(spark, data_dir).select(*PRICE_SERIES.columns, "alpha")
    return add_window_columns(alpha_df, PRICE_SERIES, lag_and_mean_columns("alpha"))


def refresh_residual_alpha(
    spark: SparkSession, data_dir: str, since: date = date(2025, 7, 1)
) -> DataFrame:
    """Build the alpha table from prices received before ``since``, refresh it incrementally and flag the new rows."""
    raw_df = WEEKLY_PRICES.load(spark, data_dir)
    store = AlphaStore(
        new_scratch_location(spark, "alpha"), ASSETS.load(spark, data_dir)
    )
    store.refresh(WEEKLY_PRICES.arrived_before(raw_df, since))
    existing_keys_df = store.read().select(
        *PRICE_SERIES.columns, F.lit(False).alias("is_new")
    )
    store.refresh(WEEKLY_PRICES.arrived_since(raw_df, since))
    return (
        store.read()
        .join(existing_keys_df, PRICE_SERIES.columns, "left")
        .fillna({"is_new": True})
    )


def beta_window_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare 26-, 52- and 104-week rolling betas by their hedging error in the following week."""
    return alpha.compare_beta_windows(
        _load_linked_prices(spark, data_dir, "benchmark"), PRICE_SERIES, (26, 52, 104)
    )


def two_factor_alpha(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each asset's alpha net of its rolling exposures to both the market and its sector."""
    return alpha.compute_two_factor_alpha(
        _load_linked_prices(spark, data_dir, "benchmark", "sector_fund"), PRICE_SERIES
    )


def sector_relative_momentum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank assets within each sector and week by four-week momentum relative to the sector fund."""
    return alpha.sector_relative_momentum(
        ASSETS.load(spark, data_dir), _prices(spark, data_dir)
    )


def robust_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each asset's full-history beta with both OLS and outlier-robust regression."""
    return robust.robust_beta(
        alpha.add_returns(
            _load_linked_prices(spark, data_dir, "benchmark"), PRICE_SERIES
        ),
        PRICE_SERIES,
    )


def _prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return WEEKLY_PRICES.load_current(spark, data_dir).select(
        *PRICE_SERIES.columns, "adj_close"
    )


def _load_linked_prices(
    spark: SparkSession, data_dir: str, *link_cols: str
) -> DataFrame:
    return alpha.get_prices_on_common_dates(
        ASSETS.load(spark, data_dir), _prices(spark, data_dir), *link_cols
    )


def _compute_close_features(
    spark: SparkSession, data_dir: str, columns: list[WindowColumn]
) -> DataFrame:
    raw_df = PRICE_BARS.load(spark, data_dir)
    closes_df = PRICE_BARS.current(raw_df).select(*BAR_SERIES.columns, "close_px")
    return add_window_columns(closes_df, BAR_SERIES, columns, sized_by=raw_df).drop(
        "close_px"
    )
