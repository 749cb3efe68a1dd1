"""Tests for the digest index: single-batch and incremental deduplication, idempotency and join plans."""

import random
from collections import defaultdict
from hashlib import sha256

import pytest

from alphaloom.llm import exact_dedup, queries
from alphaloom.llm.exact_dedup import DigestIndex, drop_exact_duplicates
from tests.llm.corpus import collect_by_id, documents, words
from tests.support import assert_frames_equal, rows, run_duckdb_sql


def reference_dedup_verdicts(texts, seen):
    """Return the expected deduplication results for a batch and add its new texts to the ``seen`` dict."""
    groups = defaultdict(list)
    for doc_id, text in texts.items():
        groups["".join(words(text))].append(doc_id)
    for normalized_text, ids in groups.items():
        seen.setdefault(
            normalized_text, min(ids, key=lambda doc_id: (-len(texts[doc_id]), doc_id))
        )
    return sorted(
        (
            doc_id,
            seen[normalized_text],
            len(ids),
            doc_id == seen[normalized_text],
            sha256(normalized_text.encode()).hexdigest(),
        )
        for normalized_text, ids in groups.items()
        for doc_id in ids
    )


def test_query_matches_reference(spark, sample_tables, sample_texts):
    assert rows(queries.exact_copies(spark, sample_tables)) == reference_dedup_verdicts(
        sample_texts, {}
    )


def test_incremental_batches_match_reference_with_bounded_file_count(spark, folder):
    index = DigestIndex(folder, buckets=2)
    rng = random.Random(0)
    seen = {}
    for batch_id in range(20):
        texts = {
            20 * batch_id + i: "".join(rng.choices("ab😀 \n", k=7)) for i in range(20)
        }
        assert rows(
            index.add(documents(spark, list(texts.items())))
        ) == reference_dedup_verdicts(texts, seen)
        assert len(index.entries().inputFiles()) <= 2 * 4
    assert rows(index.entries(), "keep_id") == [
        (doc_id,) for doc_id in sorted(seen.values())
    ]
    assert spark.read.parquet(*index.superseded_folders()).count() < 5 * len(seen)


def test_add_prunes_buckets_and_scans_index_once_without_sorting_it(
    spark, folder, tmp_path, monkeypatch
):
    index = DigestIndex(folder, buckets=4)
    plans = []
    original_materialize = exact_dedup.materialize
    index.add(documents(spark, [(doc_id, f"text {doc_id}") for doc_id in range(100)]))
    (bucket_file_name,) = (
        index.entries().filter("keep_id = 7").select("_metadata.file_name").first()
    )
    # Corrupt the other buckets so that the job fails if it reads any of them.
    for file in tmp_path.glob("digests-*/part-*"):
        if file.name != bucket_file_name:
            file.write_bytes(bytes(file.stat().st_size))

    def record_plan_and_materialize(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_materialize(df)

    monkeypatch.setattr(exact_dedup, "materialize", record_plan_and_materialize)
    result_df = index.add(documents(spark, [(200, "text7")]))
    assert rows(result_df, "keep_id") == [(7,)] and not set(
        result_df.inputFiles()
    ) & set(index.entries().inputFiles())
    (plan,) = [plan for plan in plans if "digest_index" in plan]
    assert [
        plan.count(node)
        for node in ("SortMergeJoin", "Bucketed: true", "Exchange", "- Sort ")
    ] == [1, 1, 1, 1]


def test_query_matches_sql(spark, sample_tables):
    assert_frames_equal(
        queries.exact_copies(spark, sample_tables),
        run_duckdb_sql(sample_tables, queries.EXACT_DUPLICATES_SQL),
    )


def test_existing_entries_take_precedence_and_add_is_idempotent(spark, folder):
    index_location = folder / "it's an index"
    DigestIndex(index_location, buckets=2).add(
        documents(spark, [(5, "a b"), (6, "other")])
    )
    for table in spark.catalog.listTables(pattern="digest_index_*"):
        spark.sql(f"DROP TABLE {table.name}")

    index = DigestIndex(index_location)
    batch_df = documents(
        spark, [(1, " a  b "), (2, "new"), (3, "n ew"), (4, "ne w"), (7, "New")]
    )
    expected = [
        (1, 5, 1, False),
        (2, 3, 3, False),
        (3, 3, 3, True),
        (4, 3, 3, False),
        (7, 7, 1, True),
    ]
    for _ in range(2):
        assert rows(index.add(batch_df).drop("text_sha256")) == expected
        assert rows(index.entries(), "keep_id") == [(3,), (5,), (6,), (7,)]
    with pytest.raises(ValueError, match="2 buckets"):
        DigestIndex(index_location, buckets=4)


def test_anti_join_uses_sort_merge_without_shuffling_index(spark, folder):
    index = DigestIndex(folder, buckets=2)
    unseen_df = index.unseen(spark.range(9).selectExpr("string(id) AS text_sha256"))
    plan = unseen_df._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "LeftAnti" in plan and "Bucketed: true" in plan
    assert plan.count("Exchange") == 1


def test_handles_edge_case_documents(awkward, folder):
    actual = collect_by_id(DigestIndex(folder / "a").add(awkward))
    assert {
        doc_id: row["keep_id"] for doc_id, row in actual.items() if not row["kept"]
    } == {2: 4, 3: 4, 6: 1}
    assert (actual[2]["group_size"], actual[2]["text_sha256"]) == (
        3,
        sha256(b"").hexdigest(),
    )
    deduplicated_df = drop_exact_duplicates(awkward, DigestIndex(folder / "b"))
    assert deduplicated_df.columns == awkward.columns and collect_by_id(
        deduplicated_df
    ).keys() == actual.keys() - {2, 3, 6}


def test_handles_empty_input(nothing, folder):
    assert DigestIndex(folder).add(nothing).count() == 0
