"""Tests for the polarisation-identity covariance against exact fractions and for whitening against NumPy."""

from fractions import Fraction

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from alphaloom.llm import queries, whitening
from alphaloom.llm.whitening import Whitening
from tests.llm.corpus import make_embeddings_df, quantize_vector
from tests.support import INF, NAN, rows


def exact_covariance(vectors):
    centered = [
        [value - Fraction(sum(column), len(column)) for value in column]
        for column in zip(*vectors)
    ]
    return [
        [
            float(sum(map(Fraction.__mul__, col_a, col_b)) / len(col_a))
            for col_b in centered
        ]
        for col_a in centered
    ]


def test_query_matches_numpy(spark, sample_tables):
    records = pq.read_table(f"{sample_tables}/embeddings.parquet").to_pylist()
    valid_vectors = {
        row["vec_id"]: x
        for row in records
        if (x := quantize_vector(row["embedding"])) is not None
    }
    distinct_vectors, x = np.array(list(set(valid_vectors.values()))), np.array(
        [valid_vectors[key] for key in sorted(valid_vectors)]
    )
    covariance = np.cov(distinct_vectors.T, bias=True)
    eigenvalues, components = (
        array[..., :-5:-1] for array in np.linalg.eigh(covariance)
    )
    expected = (x - distinct_vectors.mean(axis=0)) @ components / np.sqrt(eigenvalues)

    actual = (
        queries.whitened_embeddings(spark, sample_tables)
        .orderBy("vec_id", "component")
        .toArrow()
    )
    actual = {
        name: actual[name].to_numpy().reshape(-1, 4) for name in actual.column_names
    }
    assert (
        actual["vec_id"][:, 0].tolist() == sorted(valid_vectors)
        and (actual["component"] == [1, 2, 3, 4]).all()
    )
    assert (actual["n"] == len(distinct_vectors)).all()
    assert (
        actual["deviation"].T
        == ((len(distinct_vectors) * x - distinct_vectors.sum(axis=0)) ** 2).sum(axis=1)
    ).all()
    np.testing.assert_allclose(
        actual["whitened"] * np.sign(actual["whitened"][0] * expected[0]),
        expected,
        atol=1e-9,
    )
    np.testing.assert_allclose(
        actual["explained"][-1], eigenvalues / np.trace(covariance), rtol=1e-12
    )
    assert (
        len(np.unique(actual["identity_error"])) == 1
        and actual["identity_error"][0, 0] < 1e-12
    )


@pytest.mark.parametrize(
    ("offset", "spreads"),
    [(0, [50, 9, 3]), (10**15, [50, 9, 3]), (-7, [10**13, 10**9, 2])],
)
def test_covariance_is_exact_for_any_offset_spread_and_partitioning(
    spark, monkeypatch, offset, spreads
):
    monkeypatch.setattr(whitening, "_ENTRIES_AT_ONCE", 40)
    x = np.random.default_rng(1).integers(0, spreads, (90, 3)) + offset
    df = spark.createDataFrame(
        list(enumerate(x.astype(float).tolist())),
        "vec_id long, embedding array<double>",
    )
    model = Whitening.fit(df.repartition(4), scale=1)
    assert model.covariance.tolist() == exact_covariance(set(map(tuple, x.tolist())))
    assert model.identity_error() < 1e-6


def test_handles_edge_case_rows_and_zero_variance_components(spark):
    data = [
        (1, [1.0, 2.0, 0.0], 0),
        (1, [1.0, 2.0, 0.0], 0),
        (None, [2.0, 4.0], None),
        (3, [], 1),
        (4, [0.0], 1),
    ]
    data += [
        (5, None, 0),
        (6, [1.0, None, 0.0], 0),
        (7, [NAN] * 9, 0),
        (8, [INF, 0.0, 0.0], 0),
        (9, [1.5, 2.9], 0),
    ]
    model = Whitening.fit(make_embeddings_df(spark, data), n_components=4, scale=1)
    assert (model.n, model.sums, model.explained.round(12).tolist()) == (
        3,
        (3, 6, 0),
        [1.0],
    )

    whitened_df = model.transform(make_embeddings_df(spark, data))
    result_df = whitened_df.select(
        "vec_id", F.round(F.col("whitened")[0] ** 2, 9), model.deviation(F.col("x"))
    )
    assert rows(result_df) == [
        (None, 1.5, 45),
        (1, 0, 0),
        (1, 0, 0),
        (3, 1.5, 45),
        (4, 1.5, 45),
        (9, 0, 0),
    ]
    assert rows(spark.range(1).select(model.deviation(F.lit([2**40])))) == [(None,)]


@pytest.mark.parametrize(
    "table",
    [[], [(1, None, 0)], [(1, [], 0)], [(1, [0.5, 1.0], 0), (2, [0.5, 1.0], 0)]],
)
def test_fewer_than_two_distinct_vectors_yield_no_components(spark, tmp_path, table):
    make_embeddings_df(spark, table).write.parquet(str(tmp_path / "embeddings.parquet"))
    assert queries.whitened_embeddings(spark, str(tmp_path)).collect() == []
