"""Shared fixtures: the sample documents and a small synthetic corpus of edge cases."""

import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import EDGE_CASE_DOCS, documents


@pytest.fixture(scope="package", autouse=True)
def few_partitions(spark):
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", 3)
    yield
    spark.conf.set("spark.sql.shuffle.partitions", original_partitions)


@pytest.fixture(scope="package")
def sample_docs(sample_tables):
    return pq.read_table(f"{sample_tables}/documents.parquet").to_pylist()


@pytest.fixture(scope="package")
def sample_texts(sample_docs):
    return {row["doc_id"]: row["text"] or "" for row in sample_docs}


@pytest.fixture(scope="package")
def sample_quality(sample_tables):
    return {
        row["doc_id"]: row["quality"]
        for row in pq.read_table(f"{sample_tables}/labels.parquet").to_pylist()
    }


@pytest.fixture(scope="package")
def awkward(spark):
    return documents(spark, EDGE_CASE_DOCS)


@pytest.fixture(scope="package")
def nothing(spark):
    return documents(spark, [])
