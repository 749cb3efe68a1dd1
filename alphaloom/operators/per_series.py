"""Apply NumPy functions to each date-indexed series, for linear algebra that column expressions do not support."""

from collections.abc import Callable, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from alphaloom.functions.columns import quote_identifiers
from alphaloom.functions.windows import Series

Arrays = Mapping[str, np.ndarray]


def map_series(
    df: DataFrame,
    series: Series,
    columns: Sequence[str],
    func: Callable[[np.ndarray, np.ndarray], Arrays | None],
    schema: str,
) -> DataFrame:
    """Apply ``func(dates, values)`` to each series and return its output rows with the series keys.

    ``values`` has one row per date, in time order, and one column per entry of ``columns``; NULL becomes NaN.
    ``func`` returns an array for each field of ``schema``, or ``None`` to emit no rows.

    The time column must be a date, which bounds the number of rows a task holds in memory per series.
    """
    if not series.is_dated(df):
        raise ValueError(f"{series.time} must be a date; resample the series first")
    vector_df = df.select(
        *quote_identifiers(series.columns), as_vector(columns).alias("_values")
    )
    output_schema = StructType()
    for field in [
        *(vector_df.schema[key] for key in series.keys),
        *StructType.fromDDL(schema),
    ]:
        output_schema.add(field.name, field.dataType)
    arrow_schema = to_arrow_schema(output_schema)
    keys = series.keys
    time_col = series.time

    def apply_to_group(group: pa.Table) -> pa.Table:
        dates = group[time_col].to_numpy()
        sort_indices = np.argsort(dates)
        result = func(dates[sort_indices], to_matrix(group["_values"])[sort_indices])
        if result is None:
            return arrow_schema.empty_table()
        num_rows = len(next(iter(result.values())))
        return to_table(
            {key: pa.repeat(group[key][0], num_rows) for key in keys} | dict(result),
            arrow_schema,
        )

    return vector_df.groupBy(*quote_identifiers(keys)).applyInArrow(
        apply_to_group, output_schema
    )


def as_vector(columns: Sequence[str]) -> Column:
    """Combine ``columns`` into one array of doubles, which is transferred to Python as a single buffer."""
    return F.expr(
        f"CAST(array({', '.join(quote_identifiers(columns))}) AS array<double>)"
    )


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty Arrow column of equal-length lists to a 2D NumPy array."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def to_table(
    columns: Mapping[str, np.ndarray | pa.Array], schema: pa.Schema
) -> pa.Table:
    """Convert ``columns`` to an Arrow table, mapping NaN to NULL. Each row of a matrix becomes one flat list."""

    def to_arrow_array(
        values: np.ndarray | pa.Array, data_type: pa.DataType
    ) -> pa.Array:
        if isinstance(values, pa.Array):
            return values.cast(data_type)
        if values.ndim == 1:
            return pa.array(values, data_type, from_pandas=True)
        offsets = np.arange(len(values) + 1, dtype=np.int32) * int(
            np.prod(values.shape[1:])
        )
        return pa.ListArray.from_arrays(
            offsets,
            pa.array(values.ravel(), data_type.value_type, from_pandas=True),
            data_type,
        )

    return pa.Table.from_arrays(
        [to_arrow_array(columns[field.name], field.type) for field in schema],
        schema=schema,
    )
