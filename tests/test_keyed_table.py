"""Test that a keyed table matches a dict given the same updates, regardless of when its layers are compacted."""

import random

import pytest

from alphaloom.sources import partitioned_table
from alphaloom.sources.keyed_table import KeyedTable
from alphaloom.sources.partitioned_table import PartitionedTable, partition_by_hash
from tests.support import rows

SCHEMA = "id bigint, value string"


@pytest.fixture
def table(folder, monkeypatch):
    monkeypatch.setattr(partitioned_table, "MAX_LAYERS", 3)
    return KeyedTable(folder, SCHEMA, ("id",), partition_by_hash("id", 2))


def make_df(spark, values):
    return spark.createDataFrame(list(values.items()), SCHEMA).coalesce(1)


def upsert(table, values, removed=()):
    spark = table.location.spark
    table.upsert(
        make_df(spark, dict.fromkeys([*values, *removed])).select("id"),
        make_df(spark, values),
    )


def test_compaction_preserves_upserts_and_deletes(table):
    rng, expected = random.Random(0), dict.fromkeys(range(200), "first")
    assert rows(table.read()) == []
    upsert(table, expected)
    base_files = set(table.read().inputFiles())
    for update_no in range(5):
        changed_keys = rng.sample([*range(6), 200, 201], 6)
        values, removed = {
            key: rng.choice([None, f"update {update_no}"]) for key in changed_keys[:3]
        }, changed_keys[3:]
        upsert(table, values, removed)
        expected = {
            key: value
            for key, value in (expected | values).items()
            if key not in removed
        }
        assert rows(table.read()) == sorted(expected.items())
    assert (
        base_files < set(table.read().inputFiles())
        and len(table.read().inputFiles()) <= 2 * 3
    )


def test_upsert_is_atomic_and_idempotent(table, monkeypatch):
    def fail_commit(*_):
        raise OSError("stopped")

    upsert(table, {1: "old", 2: "old"})
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(PartitionedTable, "_commit", fail_commit)
        upsert(table, {1: "new"}, removed=[2])
    assert rows(table.read()) == [(1, "old"), (2, "old")]
    for _ in range(2):
        upsert(table, {1: "new"}, removed=[2])
    assert rows(table.read()) == [(1, "new")]


def test_upserts_into_existing_partitioned_table(spark, table, monkeypatch):
    monkeypatch.setattr(partitioned_table, "MAX_LAYERS", 1)
    existing_table = PartitionedTable(table.location, SCHEMA, table.partition)
    existing_table.overwrite([], make_df(spark, dict.fromkeys(range(9), "old")))
    upsert(table, {0: "new"}, removed=[1])
    assert rows(table.read()) == [(0, "new"), *[(key, "old") for key in range(2, 9)]]
