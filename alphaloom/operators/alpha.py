"""Market-adjusted returns: betas, residual alpha and the labels derived from them."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alphaloom.functions.columns import named, quote_identifiers, require_columns
from alphaloom.functions.numeric import round_for_ranking, root_mean_square
from alphaloom.functions.windows import Series, forward_return, lag, trailing_return
from alphaloom.operators.align import align_outer, join_linked_series
from alphaloom.operators.cleaning import drop_incomplete
from alphaloom.operators.covariance import add_rolling_covariances
from alphaloom.operators.ranking import rank_within

PRICE_SERIES = Series(("symbol",), "price_date")
BETA_WINDOW = 52
ALPHA_COLUMNS = ("asset_ret", "bench_ret", "beta_roll", "alpha", "alpha_fwd_1")

# Maps each asset table column that references a price series to the name of its output price column.
PRICE_LINKS = {
    "symbol": "asset_px",
    "benchmark": "bench_px",
    "sector_fund": "sector_px",
    "fear_index": "fear_px",
    "peer": "peer_px",
}

# Two factors whose squared correlation exceeds this are treated as collinear.
MAX_FACTOR_COLLINEARITY = 0.999999


def get_linked_prices(
    assets: DataFrame, prices: DataFrame, links: Sequence[str] = tuple(PRICE_LINKS)
) -> DataFrame:
    """Return, per asset, the prices of the series referenced by ``links``, outer joined on date."""
    link_columns = {link: {PRICE_LINKS[link]: "adj_close"} for link in links}
    return align_outer(
        [join_linked_series(assets, prices, PRICE_SERIES, link_columns)], PRICE_SERIES
    )


def get_prices_on_common_dates(
    assets: DataFrame, prices: DataFrame, *links: str
) -> DataFrame:
    """Return each asset's price and the prices of ``links``, keeping only dates where all are present."""
    return drop_incomplete(get_linked_prices(assets, prices, ["symbol", *links]))


def add_returns(
    df: DataFrame,
    series: Series,
    asset_col: str = "asset_px",
    benchmark_col: str = "bench_px",
) -> DataFrame:
    """Add the one-period returns ``asset_ret`` and ``bench_ret``."""
    require_columns(df, [asset_col, benchmark_col], "prices")
    return df.withColumns(
        {
            "asset_ret": trailing_return(named(asset_col), series),
            "bench_ret": trailing_return(named(benchmark_col), series),
        }
    )


def add_rolling_betas(
    returns: DataFrame, series: Series, windows: Mapping[str, int]
) -> DataFrame:
    """Add a rolling beta for each ``{column name: window size}``; NULL where ``bench_ret`` is constant."""
    covariance_specs = {
        f"_{name}_{return_col}": (return_col, "bench_ret", rows)
        for name, rows in windows.items()
        for return_col in ("asset_ret", "bench_ret")
    }
    betas = {
        name: F.try_divide(named(f"_{name}_asset_ret"), named(f"_{name}_bench_ret"))
        for name in windows
    }
    return (
        add_rolling_covariances(returns, series, covariance_specs)
        .withColumns(betas)
        .drop(*covariance_specs)
    )


def add_residual_alpha(
    df: DataFrame,
    series: Series,
    asset_col: str = "asset_px",
    benchmark_col: str = "bench_px",
    window: int = BETA_WINDOW,
) -> DataFrame:
    """Add ``beta_roll``, both returns, ``alpha`` and the label ``alpha_fwd_1`` to price time series.

    Alpha is ``asset_ret - beta_roll * bench_ret``, with no intercept or risk-free rate. Beta is estimated
    over ``window`` rows including the current one. The label is the next row's alpha.
    """
    new_cols = ["beta_roll", "asset_ret", "bench_ret", "alpha", "alpha_fwd_1"]
    return (
        add_rolling_betas(
            add_returns(df, series, asset_col, benchmark_col),
            series,
            {"beta_roll": window},
        )
        .withColumn(
            "alpha", F.col("asset_ret") - F.col("beta_roll") * F.col("bench_ret")
        )
        .withColumn("alpha_fwd_1", lag(F.col("alpha"), series, -1))
        .selectExpr(
            *quote_identifiers(name for name in df.columns if name not in new_cols),
            *new_cols,
        )
    )


def compute_asset_alpha(
    assets: DataFrame, prices: DataFrame, window: int = BETA_WINDOW
) -> DataFrame:
    """Return every asset's returns, beta, alpha and label against its own benchmark, including warm-up rows."""
    alpha = add_residual_alpha(
        get_prices_on_common_dates(assets, prices, "benchmark"),
        PRICE_SERIES,
        window=window,
    )
    return alpha.select(*PRICE_SERIES.columns, *ALPHA_COLUMNS)


def add_excess_return(
    df: DataFrame,
    series: Series,
    asset_col: str = "asset_px",
    benchmark_col: str = "bench_px",
) -> DataFrame:
    """Add both forward returns and their difference ``excess_ret_fwd_1``, a label that assumes a beta of 1."""
    forward_returns = df.withColumns(
        {
            "asset_ret_fwd_1": forward_return(named(asset_col), series),
            "bench_ret_fwd_1": forward_return(named(benchmark_col), series),
        }
    )
    return forward_returns.withColumn(
        "excess_ret_fwd_1", F.col("asset_ret_fwd_1") - F.col("bench_ret_fwd_1")
    )


def compare_beta_windows(
    df: DataFrame, series: Series, windows: Sequence[int]
) -> DataFrame:
    """Return, per series and window size, the RMSE from hedging each return with the previous row's beta.

    All windows are compared on the same rows: those where every window has a lagged beta.
    """
    asset_ret = F.col("asset_ret")
    bench_ret = F.col("bench_ret")
    betas = add_rolling_betas(
        add_returns(df, series), series, {str(rows): rows for rows in windows}
    )
    lagged_betas = {str(rows): lag(named(str(rows)), series) for rows in windows}
    id_cols = [*series.keys, "asset_ret", "bench_ret"]
    comparable_rows = drop_incomplete(
        betas.withColumns(lagged_betas).select(*id_cols, *lagged_betas)
    )
    hedges = comparable_rows.unpivot(id_cols, list(lagged_betas), "beta_window", "beta")
    return hedges.groupBy(
        *series.keys, F.col("beta_window").cast("int").alias("beta_window")
    ).agg(
        F.count("*").alias("n_weeks"),
        F.avg("beta").alias("mean_beta"),
        root_mean_square(asset_ret - F.col("beta") * bench_ret).alias("hedge_rmse"),
    )


def compute_two_factor_alpha(
    df: DataFrame, series: Series, window: int = BETA_WINDOW
) -> DataFrame:
    """Return the rolling exposures of ``asset_px`` to ``bench_px`` and ``sector_px``, and the alpha net of both.

    Rows are dropped if their window is incomplete, or if the factors are constant or collinear within it.
    """
    asset = F.col("asset_ret")
    market = F.col("bench_ret")
    sector = F.col("sector_ret")
    covariance_specs = {
        "_var_market": ("bench_ret", "bench_ret", window),
        "_var_sector": ("sector_ret", "sector_ret", window),
        "_overlap": ("bench_ret", "sector_ret", window),
        "_with_market": ("asset_ret", "bench_ret", window),
        "_with_sector": ("asset_ret", "sector_ret", window),
    }
    returns = add_returns(df, series).withColumn(
        "sector_ret", trailing_return(F.col("sector_px"), series)
    )
    covariances = add_rolling_covariances(returns, series, covariance_specs)

    var_market, var_sector, cov_factors, cov_asset_market, cov_asset_sector = map(
        F.col, covariance_specs
    )
    is_well_conditioned = (
        F.try_divide(cov_factors * cov_factors, var_market * var_sector)
        <= MAX_FACTOR_COLLINEARITY
    )
    determinant = var_market * var_sector - cov_factors * cov_factors
    beta_market = F.try_divide(
        cov_asset_market * var_sector - cov_asset_sector * cov_factors, determinant
    )
    beta_sector = F.try_divide(
        cov_asset_sector * var_market - cov_asset_market * cov_factors, determinant
    )
    result = F.struct(
        beta_market.alias("beta_market"),
        beta_sector.alias("beta_sector"),
        (asset - beta_market * market - beta_sector * sector).alias("alpha"),
    )
    # Drop rows with inline(): a filter would be pushed below the covariance projection and evaluate it twice.
    return covariances.select(
        *series.columns, F.inline(F.when(is_well_conditioned, F.array(result)))
    )


def sector_relative_momentum(
    assets: DataFrame, prices: DataFrame, rows: int = 4
) -> DataFrame:
    """Return each asset's momentum minus its sector fund's, ranked within each sector fund and date."""
    momentum_col = f"relative_mom_{rows}"
    asset_momentum, sector_momentum = (
        trailing_return(F.col(price_col), PRICE_SERIES, rows)
        for price_col in ("asset_px", "sector_px")
    )
    momentum = (
        get_prices_on_common_dates(assets, prices, "sector_fund")
        .select(
            *PRICE_SERIES.columns,
            (asset_momentum - sector_momentum).alias(momentum_col),
        )
        .filter(F.col(momentum_col).isNotNull())
        .join(assets.select("symbol", "sector_fund"), "symbol")
        .withColumn("_weakness", -round_for_ranking(F.col(momentum_col)))
    )
    return rank_within(
        momentum, ["sector_fund", "price_date"], {"rank": ["_weakness"]}
    ).select(
        *PRICE_SERIES.columns,
        "sector_fund",
        momentum_col,
        (F.col("rank.before") + 1).alias("sector_rank"),
        F.col("rank.size").alias("n_in_sector"),
    )
