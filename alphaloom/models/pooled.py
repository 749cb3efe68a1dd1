"""Pooled models: a single model fitted across all series.

The training set is the whole table, so it is never collected into one task. Each task pre-aggregates its partition
into moments, and only those are shuffled and merged. Their size depends only on the number of features.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from alphaloom.functions.columns import named, require_columns
from alphaloom.functions.windows import Series
from alphaloom.models.design import DesignSpec
from alphaloom.models.fitting import FIT_SCHEMA
from alphaloom.models.folds import FoldSpec, assign_folds
from alphaloom.models.linear import LinearModel, Moments
from alphaloom.models.metrics import error_metrics
from alphaloom.models.scoring import linear_prediction, score
from alphaloom.operators.per_series import as_vector, to_matrix, to_table

_MOMENTS_SCHEMA = (
    "day date, n bigint, mean array<double>, scatter array<double>, unit array<double>"
)


@dataclass(frozen=True)
class PooledModel:
    """The parameters of one fitted model. Serialises to a single row in the layout of other model tables."""

    features: list[str]
    train_mean: list[float]
    train_scale: list[float]
    coefficient: list[float]
    intercept: float

    @classmethod
    def from_table(cls, model_df: DataFrame) -> "PooledModel":
        """Load a model from a DataFrame produced by ``to_table``."""
        return cls(**model_df.first().asDict())

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return the model as a single-row DataFrame that can be saved."""
        return spark.range(1, numPartitions=1).select(
            [F.lit(v).alias(name) for name, v in asdict(self).items()]
        )

    def add_linear_score(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the intercept plus the weighted sum of the standardised features, which are matched by name."""
        require_columns(df, self.features, "model input")
        param_cols = {
            "_weight": F.lit(np.divide(self.coefficient, self.train_scale)),
            "_mean": F.lit(np.array(self.train_mean)),
            "_intercept": F.lit(self.intercept),
        }
        return (
            df.withColumns(param_cols)
            .withColumn(output_col, linear_prediction(self.features))
            .drop(*param_cols)
        )


def compute_pooled_moments(df: DataFrame, design: DesignSpec) -> Moments | None:
    """Return the moments of all rows in ``df``, or ``None`` if it is empty."""
    moments_table = _merge_daily_moments(
        _compute_daily_moments(df, design).withColumn("day", F.lit(None).cast("date"))
    ).toArrow()
    return _as_moments(moments_table) if len(moments_table) else None


def fit_pooled(moments: Moments, design: DesignSpec, model: LinearModel) -> PooledModel:
    """Fit one linear model from the result of ``compute_pooled_moments``."""
    fit = model.fit(moments)
    parameters = (fit.train_mean, fit.train_scale, fit.coefficient, fit.intercept)
    return PooledModel(
        list(design.features), *[values[0].tolist() for values in parameters]
    )


def fit_pooled_folds(
    df: DataFrame, design: DesignSpec, model: LinearModel, folds: FoldSpec
) -> DataFrame:
    """Run walk-forward validation of a pooled model across all series; here ``folds`` counts dates, not rows.

    Returns a model table with one row per ``fold``, including ``test_days``, ``n_oos`` and error metrics. A linear
    model's squared error can be derived from the moments of the test rows, so the data is scanned only once.
    """
    schema = StructType.fromDDL(
        f"fold int, test_days array<date>, {FIT_SCHEMA}, n_oos bigint, mse double, zero_mse double, variance double"
    )
    arrow_schema = to_arrow_schema(schema)

    def evaluate_fold(daily_moments: pa.Table) -> pa.Table:
        train_days, test_days = (
            daily_moments.filter(pc.field("fold_role") == role)
            for role in ("train", "test")
        )
        fit = model.fit(_as_moments(train_days).merged())
        test = _as_moments(test_days).merged()
        error_weights = np.append(-fit.coefficient / fit.train_scale, 1) * test.unit[0]
        label_mean = test.mean[:, -1]
        variance = test.scatter[:, -1, -1] * test.unit[:, -1] ** 2 / test.n
        bias = label_mean - fit.predict(test.mean[:, None, :-1])[:, 0]
        results = {
            "fold": daily_moments["fold"].to_numpy()[:1],
            "test_days": np.sort(test_days["day"].to_numpy())[None],
            "n_oos": test.n,
            "mse": np.maximum(error_weights @ test.scatter @ error_weights, 0) / test.n
            + bias**2,
            "zero_mse": variance + label_mean**2,
            "variance": variance,
        }
        return to_table(results | fit._asdict(), arrow_schema)

    # With one row per date, an unpartitioned window is safe and each fold's group is bounded by the number of dates.
    fold_moments_df = assign_folds(
        _compute_daily_moments(df, design), Series((), "day"), folds
    )
    metrics = error_metrics(F.sqrt("mse"), F.sqrt("zero_mse"), F.col("variance"))
    evaluated_df = fold_moments_df.groupBy("fold").applyInArrow(evaluate_fold, schema)
    models_df = evaluated_df.select(
        "*", F.lit(list(design.features)).alias("features"), *metrics
    )
    return models_df.drop("mse", "zero_mse", "variance")


def add_pooled_forecasts(
    df: DataFrame, design: DesignSpec, fold_models_df: DataFrame
) -> DataFrame:
    """Add an out-of-sample ``prediction`` to every test row of ``fit_pooled_folds``, regardless of series length."""
    daily_models_df = fold_models_df.withColumn(
        design.series.time, F.explode("test_days")
    )
    # One row per test date, so the model table is small enough to broadcast.
    return score(
        df, F.broadcast(daily_models_df), [design.series.time], design.features
    )


def sum_over_rows(
    df: DataFrame, columns: Sequence[str], batch_fn: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Sum ``batch_fn(values)`` over all record batches of ``df``. ``batch_fn`` must return a fixed-size vector."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(
            batch_fn(to_matrix(batch["values"])) for batch in batches if len(batch)
        )
        if isinstance(total, np.ndarray):
            yield pa.record_batch({"index": np.arange(len(total)), "total": total})

    partials_df = df.select(as_vector(columns).alias("values")).mapInArrow(
        sum_partition, "index bigint, total double"
    )
    totals = partials_df.groupBy("index").agg(F.sum("total").alias("total")).toArrow()
    return totals.sort_by("index")["total"].to_numpy()


def _compute_daily_moments(df: DataFrame, design: DesignSpec) -> DataFrame:
    """Return one row of moments per date. Each partition is pre-aggregated before the shuffle."""
    schema = to_arrow_schema(StructType.fromDDL(_MOMENTS_SCHEMA))

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            days, starts = np.unique(
                batch["day"].to_numpy(zero_copy_only=False), return_index=True
            )
            moments = Moments.of(
                to_matrix(batch["values"]),
                list(map(slice, starts, [*starts[1:], None])),
            )
            yield from to_table({"day": days, **moments._asdict()}, schema).to_batches()

    vectors_df = df.select(
        named(design.series.time).alias("day"),
        as_vector(design.variables).alias("values"),
    )
    return _merge_daily_moments(
        vectors_df.sortWithinPartitions("day").mapInArrow(
            aggregate_partition, _MOMENTS_SCHEMA
        )
    )


def _merge_daily_moments(moments_df: DataFrame) -> DataFrame:
    """Merge each day's partial moments one batch at a time, so memory use does not grow with their number."""
    schema = to_arrow_schema(moments_df.schema)

    def merge_group(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        total = _as_moments(next(batches)).merged()
        for batch in batches:
            total = Moments(
                *map(np.concatenate, zip(total, _as_moments(batch)))
            ).merged()
        yield from to_table(
            {"day": pa.repeat(key[0], 1), **total._asdict()}, schema
        ).to_batches()

    return moments_df.groupBy("day").applyInArrow(merge_group, moments_df.schema)


def _as_moments(table: pa.Table | pa.RecordBatch) -> Moments:
    mean, scatter, unit = (
        to_matrix(table[name]) for name in ("mean", "scatter", "unit")
    )
    return Moments(table["n"].to_numpy(), mean, scatter.reshape(*mean.shape, -1), unit)
