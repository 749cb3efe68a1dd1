"""Market-wide monitoring with approximate sketches, whose size is bounded regardless of the input row count."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from alphaloom.functions.calendar import FRIDAY, week_end
from alphaloom.functions.columns import named
from alphaloom.functions.numeric import relative_change

# The Theta sketch for distinct counts retains the 2**14 smallest hashes. It is exact below that cardinality, has a
# standard error of 0.8% above it, and is insensitive to row order and duplicates.
HLL_PRECISION_BITS = 14

# An approximate quantile of n values has a rank error of at most n / 2000.
QUANTILE_ACCURACY = 2000


def estimate_weekly_return_quantiles(
    bars: DataFrame, percentiles: Sequence[int] = (5, 50, 95)
) -> DataFrame:
    """Estimate percentiles of the open-to-close returns of all bars in each Friday-ending week."""
    valid_df = bars.filter((F.col("open_px") > 0) & (F.col("close_px") > 0))
    grouped = valid_df.groupBy(week_end(F.col("bar_ts"), FRIDAY).alias("week_end"))
    returns = relative_change(F.col("close_px"), F.col("open_px"))
    return grouped.agg(
        F.count("*").alias("n_bars"), *_approx_percentiles(returns, percentiles)
    )


def estimate_active_symbols(bars: DataFrame) -> DataFrame:
    """Estimate the distinct traded symbols and symbol-days per month, per year and overall (labelled ``all``).

    Sketches are built once per month, then merged for the yearly and overall estimates.
    """
    day = F.col("bar_ts").cast("date")
    monthly_sketches_df = (
        bars.filter(F.col("volume") > 0)
        .groupBy(F.trunc(day, "month").alias("month"))
        .agg(
            F.theta_sketch_agg(F.xxhash64("symbol"), HLL_PRECISION_BITS).alias(
                "n_symbols"
            ),
            F.theta_sketch_agg(F.xxhash64("symbol", day), HLL_PRECISION_BITS).alias(
                "n_symbol_days"
            ),
        )
    )
    period_labels = F.array(
        F.date_format("month", "yyyy-MM"), F.date_format("month", "yyyy"), F.lit("all")
    )
    estimates = [
        F.theta_sketch_estimate(F.theta_union_agg(name, HLL_PRECISION_BITS)).alias(name)
        for name in ("n_symbols", "n_symbol_days")
    ]
    return (
        monthly_sketches_df.withColumn("period_label", F.explode(period_labels))
        .groupBy("period_label")
        .agg(*estimates)
    )


def profile_features_by_year(
    df: DataFrame, time_col: str, features: Sequence[str]
) -> DataFrame:
    """Return exact non-null and NULL counts, approximate distinct counts and quartiles per feature and year.

    All features are aggregated in a single pass and then unpivoted.
    """

    def build_profile(name: str) -> Column:
        value = named(name)
        return F.struct(
            F.lit(name).alias("feature"),
            F.count(value).alias("n_values"),
            F.count_if(value.isNull()).alias("n_missing"),
            F.theta_sketch_estimate(
                F.theta_sketch_agg(value, HLL_PRECISION_BITS)
            ).alias("n_distinct"),
            *_approx_percentiles(value, (25, 50, 75)),
        )

    yearly_df = df.groupBy(F.year(named(time_col)).alias("signal_year")).agg(
        F.array(*map(build_profile, features)).alias("profiles")
    )
    profiles_df = yearly_df.select("signal_year", F.inline_outer("profiles"))
    return profiles_df.select(
        "feature", *[name for name in profiles_df.columns if name != "feature"]
    )


def _approx_percentiles(value: Column, percentiles: Sequence[int]) -> list[Column]:
    estimates = F.percentile_approx(
        value, [percentile / 100 for percentile in percentiles], QUANTILE_ACCURACY
    )
    return [
        estimates[i].alias(f"p{percentile:02d}")
        for i, percentile in enumerate(percentiles)
    ]
