"""Test that no operator or pipeline stage truncates a text that exceeds its slice and tile sizes."""

from collections import Counter
from hashlib import sha256
from math import log10

import pytest

from alphaloom.llm import pipeline, queries
from alphaloom.llm.language_model import train
from alphaloom.llm.log_bilinear import TrainingConfig
from tests.llm.corpus import (
    collect_by_id,
    crc32_checksum,
    documents,
    lower,
    generate_text,
    reference_token_ids,
    words,
)
from tests.llm.test_packing import TOKENIZER, assert_covered_without_gaps
from tests.support import rows

LICENSE_SUFFIX = "Only its very last words put this text under the MIT License."
HUGE_TEXT = f"{generate_text(0, 400_000)} {LICENSE_SUFFIX}"
TEXTS = {1: HUGE_TEXT, 2: f"{HUGE_TEXT} More.", 3: generate_text(3, 100)}
N_WORDS = 400_012


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    assert len(HUGE_TEXT) > 2 << 20
    data_dir = tmp_path_factory.mktemp("long")
    docs_df = documents(spark, [(*row, "en", "web") for row in TEXTS.items()])
    docs_df.repartition(3, "doc_id").write.parquet(f"{data_dir}/documents.parquet")
    docs_df.selectExpr("doc_id", "1 AS quality", "0 AS toxic").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    docs_df.selectExpr(
        "doc_id AS page_id", "source AS url", "text AS html"
    ).write.parquet(f"{data_dir}/pages.parquet")
    spark.createDataFrame(
        [(7, LICENSE_SUFFIX)], queries.BENCHMARK.schema
    ).write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


@pytest.mark.parametrize(
    ("query", "expected"),
    [
        (
            queries.exact_copies,
            {
                "group_size": 1,
                "text_sha256": sha256("".join(words(HUGE_TEXT)).encode()).hexdigest(),
            },
        ),
        (
            queries.rule_verdicts,
            {"n_words": N_WORDS, "n_repeat_words": 0, "kept": True},
        ),
        (
            queries.license_notices,
            {"n_words": N_WORDS, "last_word": N_WORDS - 2, "labels": "mit"},
        ),
        (queries.quality_scores, {"kept": True}),
        (queries.mixture_rates, {"n_tokens": N_WORDS, "copies": 1}),
        (queries.near_copy_classes, {"class_id": 1, "n_links": 1}),
        (
            queries.benchmark_contamination,
            {"n_words": N_WORDS, "n_hit": 12, "n_items": 1},
        ),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_query_processes_full_text(spark, tables, query, expected):
    assert collect_by_id(query(spark, tables))[1].items() >= expected.items()


def test_archives_and_shards_contain_full_text(spark, tables):
    assert rows(queries.archived_pages(spark, tables), "page_id", "payload_bytes")[
        0
    ] == (1, len(HUGE_TEXT))
    token_ids = reference_token_ids({1: HUGE_TEXT}, "word_bpe_49k.json", 1)[1]
    assert rows(queries.sharded_tokens(spark, tables))[0] == (
        1,
        0,
        len(token_ids),
        crc32_checksum(token_ids),
    )


def test_language_model_trains_on_and_scores_full_text(spark):
    docs_df = documents(spark, [(1, HUGE_TEXT)])
    counts = Counter([*words(lower(HUGE_TEXT)), None])
    (row,) = (
        train(docs_df, TrainingConfig(vocabulary=100, rounds=1))
        .score(docs_df)
        .collect()
    )
    expected_base_score = sum(
        count * log10((count + 1) / (N_WORDS + len(counts) + 2))
        for count in counts.values()
    )
    assert (row.n_tokens, row.base_score) == (
        N_WORDS + 1,
        pytest.approx(expected_base_score),
    ) and row.score > row.base_score


def test_long_text_passes_through_every_stage(spark, tables):
    pieces = (
        pipeline.apply_stages(queries.DOCUMENTS.load(spark, tables), tables)
        .toArrow()
        .to_pylist()
    )
    assert_covered_without_gaps(
        pieces, reference_token_ids({1: HUGE_TEXT, 3: TEXTS[3]}, TOKENIZER, 0), 1024
    )
