"""End-to-end tests for the five-stage corpus pipeline."""

import json
from collections import Counter

import pytest

import corpus_pipeline
from alphaloom.llm import pipeline
from alphaloom.llm.queries import DOCUMENTS, LANGUAGE_WEIGHTS
from alphaloom.sources.storage import materialize, read_table, get_shared_dir
from tests.llm.corpus import collect_by_id, reference_token_ids, words
from tests.llm.test_jaccard_join import brute_force_clusters
from tests.llm.test_packing import TOKENIZER, assert_covered_without_gaps


def run_stages(spark, docs_df, data_dir):
    results, columns = [], docs_df.columns
    for _, stage in pipeline.STAGES:
        assert docs_df.columns == columns
        docs_df = materialize(stage(spark, docs_df, data_dir))
        results.append(docs_df)
    return results


def test_each_stage_processes_full_output_of_previous_stage(spark, sample_tables):
    *stage_dfs, pieces_df = run_stages(
        spark, DOCUMENTS.load(spark, sample_tables), sample_tables
    )
    filtered, exact_deduped, fuzzy_deduped, mixed = (
        {doc_id: row["text"] for doc_id, row in collect_by_id(df).items()}
        for df in stage_dfs
    )

    normalised = {doc_id: "".join(words(text)) for doc_id, text in filtered.items()}
    assert sorted(map(normalised.get, exact_deduped)) == sorted(
        set(normalised.values())
    )
    assert fuzzy_deduped.keys() == {
        cluster_id for _, cluster_id, _, _ in brute_force_clusters(exact_deduped)
    }
    assert mixed.keys() < fuzzy_deduped.keys() < exact_deduped.keys() < filtered.keys()
    assert_covered_without_gaps(
        pieces_df.toArrow().to_pylist(), reference_token_ids(mixed, TOKENIZER, 0), 1024
    )

    totals = Counter()
    for row in stage_dfs[-1].collect():
        totals[row.lang] += len(words(row.text))
    for language, weight in LANGUAGE_WEIGHTS.items():
        assert totals[language] / totals.total() == pytest.approx(weight, abs=0.04)


def test_edge_case_documents_pass_through_every_stage(spark, awkward, sample_tables):
    filtered_df, exact_deduped_df, fuzzy_deduped_df, mixed_df, pieces_df = run_stages(
        spark, awkward, sample_tables
    )
    assert filtered_df.count() == 7 and sorted(collect_by_id(exact_deduped_df))[1:] == [
        1,
        5,
        8,
        2**62,
    ]
    assert sorted(collect_by_id(fuzzy_deduped_df))[1:] == [1, 5, 8]
    assert (
        {row.doc_id for row in pieces_df.collect()}
        == collect_by_id(mixed_df).keys()
        <= collect_by_id(fuzzy_deduped_df).keys()
    )


def test_empty_input_returns_no_rows_and_cleans_up_intermediate_tables(
    spark, nothing, tmp_path
):
    entries_before = set(get_shared_dir(spark).entries())
    nothing.write.parquet(f"{tmp_path}/documents.parquet")
    nothing.selectExpr("doc_id", "1 AS quality", "0 AS toxic").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
    assert (
        sum(
            "scratch" in entry
            for entry in set(get_shared_dir(spark).entries()) - entries_before
        )
        == 1
    )


def test_interrupted_run_resumes_after_last_completed_stage(
    sample_tables, folder, monkeypatch, capsys
):
    def failing_stage(*_):
        raise InterruptedError

    rules_stage = pipeline.STAGES[0]
    packing_stage = pipeline.STAGES[-1]
    monkeypatch.setattr(pipeline, "STAGES", [rules_stage, ("packing", failing_stage)])
    with pytest.raises(InterruptedError):
        pipeline.prepare_corpus(sample_tables, folder)
    (folder / "packing").make_folder()

    monkeypatch.setattr(
        pipeline, "STAGES", [("quality_rules", failing_stage), packing_stage]
    )
    pipeline.main([sample_tables, folder.path])
    row_counts = json.loads(capsys.readouterr().out)
    (n_tokens,) = read_table(folder / "packing").groupBy().sum("length").first()
    assert 0 < row_counts["quality_rules"] < row_counts["documents"] and row_counts[
        "sequences"
    ] == -(-n_tokens // 1024)
    with pytest.raises(ValueError, match="holds a run on"):
        pipeline.prepare_corpus(f"{sample_tables}/elsewhere", folder)
