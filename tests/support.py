"""Helpers for locating the sample tables and comparing results."""

import os
from datetime import date, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

# This time zone has DST transitions that skip midnight, exposing dates that depend on the session time zone.
# Jobs on tables this small finish before the JVM's optimising JIT compiler would pay off.
LOCAL_SETTINGS = {
    "spark.master": "local[*]",
    "spark.driver.memory": "4g",
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    "spark.sql.shuffle.partitions": "8",
    "spark.sql.session.timeZone": "America/Sao_Paulo",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.ui.retainedExecutions": "10",
}

FIRST_MONDAY = date(2024, 1, 1)
NAN, INF = float("nan"), float("inf")


def nth_monday(weeks: int) -> date:
    """Return the date ``weeks`` weeks after the first Monday of 2024."""
    return FIRST_MONDAY + timedelta(weeks=int(weeks))


def sample_dir(scale_factor: str) -> str:
    """Return the directory of the sample tables for the given scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


def run_duckdb_sql(data_dir: str, sql: str) -> pa.Table:
    """Run ``sql`` in DuckDB, with each table in ``data_dir`` registered as a view."""
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            conn.sql(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        return pa.table(conn.sql(sql))


def collect_column(df: DataFrame, column: str, order_by: str | list[str]) -> list:
    """Collect the values of ``column``, sorted by ``order_by``."""
    return [row[column] for row in df.orderBy(order_by).collect()]


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Return the rows as sorted tuples, NULLs first."""
    collected = [
        tuple(row) for row in (df.select(*columns) if columns else df).collect()
    ]
    return sorted(
        collected, key=lambda row: [(value is not None, value) for value in row]
    )


def assert_frames_equal(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table | pd.DataFrame,
    rtol: float = 1e-9,
    atol: float = 1e-12,
) -> None:
    """Assert equal columns and rows, ignoring row order. Floats match within tolerance; NaN is distinct from NULL."""
    left, right = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    if isinstance(right, pd.DataFrame):
        assert list(right.columns) == left.column_names
        right = pa.Table.from_pandas(
            right,
            pa.schema(zip(left.column_names, left.schema.types)),
            preserve_index=False,
        )
    assert list(zip(left.column_names, left.schema.types)) == list(
        zip(right.column_names, right.schema.types)
    )
    assert len(left) == len(right)

    float_cols = [
        field.name for field in left.schema if pa.types.is_floating(field.type)
    ]
    sort_cols = [
        name for name in left.column_names if name not in float_cols
    ] + float_cols
    left, right = (
        table.take(table.to_pandas().sort_values(sort_cols).index.to_numpy())
        for table in (left, right)
    )
    for name in left.column_names:
        assert (
            left[name].is_null().equals(right[name].is_null())
        ), f"NULLs differ in {name}"
        if name in float_cols:
            np.testing.assert_allclose(
                left[name].to_numpy(), right[name].to_numpy(), rtol, atol, err_msg=name
            )
        else:
            assert left[name].equals(right[name]), f"values differ in {name}"
