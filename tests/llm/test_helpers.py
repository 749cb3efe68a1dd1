"""Tests for document ids, group aggregates, start offsets, connected components and tokenization."""

import random
import subprocess
import sys
from itertools import accumulate, pairwise

import pyarrow as pa
import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from alphaloom.llm import (
    documents,
    hard_negatives,
    hashed_classifier,
    licenses,
    log_bilinear,
    packing,
    positional_index,
    tokenizing,
    wavelet,
    whitening,
)
from alphaloom.llm.groups import (
    connected_components,
    add_start_offsets,
    add_group_aggregates,
)
from alphaloom.llm.tokenizing import Encoder, Encoding, get_tokenizer_path
from alphaloom.session import temporary_conf
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    collect_by_id,
    generate_text,
    reference_token_ids,
)
from tests.support import rows


def test_ensure_unique_ids_fills_null_ids_and_drops_duplicates(awkward, caplog):
    result_df = documents.ensure_unique_ids(awkward)
    actual = collect_by_id(result_df)
    (generated_id,) = actual.keys() - {row[0] for row in EDGE_CASE_DOCS}
    assert (
        result_df.columns == awkward.columns and len(actual) == len(EDGE_CASE_DOCS) - 2
    )
    assert generated_id < 0 and actual[generated_id]["text"] == generate_text(9, 80)
    assert actual[8]["text"] == generate_text(8, 90)
    assert documents.ensure_unique_ids(result_df) is result_df
    assert "Rows given a doc_id: 1. Rows dropped for repeating one: 2" in caplog.text


@pytest.mark.parametrize("most_broadcast", [0, 10])
def test_filter_by_ids_broadcasts_only_small_id_lists(
    spark, monkeypatch, most_broadcast
):
    monkeypatch.setattr(documents, "BROADCAST_IDS", most_broadcast)
    docs = spark.range(5).toDF("doc_id")
    ids = spark.range(3, 8).toDF("doc_id")
    with temporary_conf(spark, "spark.sql.autoBroadcastJoinThreshold", -1, force=True):
        filtered_df = documents.filter_by_ids(docs, ids)
        assert rows(filtered_df) == [(3,), (4,)] and rows(
            documents.exclude_by_ids(docs, ids)
        ) == [(0,), (1,), (2,)]
    assert (
        "Broadcast" in filtered_df._jdf.queryExecution().executedPlan().toString()
    ) == bool(most_broadcast)


def test_executor_code_unpickles_without_library_installed(tmp_path):
    executor_objects = [
        hashed_classifier.HashedClassifier,
        log_bilinear.LogBilinearNetwork,
        packing.RoundRobin,
        licenses.NoticeScanner,
    ]
    executor_objects += [
        hard_negatives._Tiling,
        positional_index._Segment,
        whitening._batch_sums_of_squares,
    ]
    command = [
        sys.executable,
        "-I",
        "-c",
        "import pickle, sys; pickle.load(sys.stdin.buffer)",
    ]
    subprocess.run(
        command,
        input=cloudpickle.dumps([*executor_objects, Encoder, wavelet.ShardReader]),
        cwd=tmp_path,
        check=True,
    )


def test_group_aggregates_spread_skewed_key_across_partitions(spark):
    skewed_df = spark.range(3000).selectExpr("id", "if(id < 2900, 0, id) AS key")
    with (
        temporary_conf(spark, "spark.sql.autoBroadcastJoinThreshold", -1, force=True),
        temporary_conf(spark, "spark.sql.adaptive.enabled", "false", force=True),
    ):
        result_df = add_group_aggregates(
            skewed_df, "key", "id", [F.count("*").alias("size")]
        )
        partition_counts = (
            result_df.groupBy(F.spark_partition_id(), "size").count().collect()
        )
    assert sum(row["count"] for row in partition_counts if row["size"] == 2900) == 2900
    assert sum(row["count"] for row in partition_counts if row["size"] == 1) == 100
    assert max(row["count"] for row in partition_counts) < 1500


def test_start_offsets_accumulate_across_ranges(spark):
    sizes = [i % 7 for i in range(300)]
    records = [(group, i**3, size) for group in "ab" for i, size in enumerate(sizes)]
    df = spark.createDataFrame(records, "g string, at long, n long")
    expected_offsets = list(accumulate(sizes, initial=0))[:-1]
    assert [
        row[3] for row in rows(add_start_offsets(df, "at", "n", ["g"]))
    ] == expected_offsets * 2


def test_connected_components_on_path_and_star_graphs(spark):
    path_nodes = random.Random(0).sample(range(40), 40)
    edges = [(max(pair), min(pair)) for pair in pairwise(path_nodes)] + [
        (200, leaf) for leaf in range(100, 110)
    ]
    components_df = connected_components(
        spark.createDataFrame(edges * 2, "child long, parent long")
    )
    assert rows(components_df) == [(child, 0) for child in range(1, 40)] + [
        (child, 100) for child in [*range(101, 110), 200]
    ]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_chunked_encoding_matches_whole_text_encoding(spark, monkeypatch, name):
    monkeypatch.setattr(tokenizing, "_REMEMBERED_CHUNKS", 3000)
    whitespace = (
        "   \n\n\t\r\xa0\x85\x1c\N{OGHAM SPACE MARK}\N{EM SPACE}\N{IDEOGRAPHIC SPACE}"
    )
    fragments = [
        *whitespace,
        *"abZ.,'s1é\N{COMBINING ACUTE ACCENT}Σ中😀\0\x7f<|",
        "'ll",
        "the",
        "<|endoftext|>",
    ]
    rng = random.Random(1)
    encoder = Encoder(Encoding.load(spark, get_tokenizer_path(name), end_id=7))
    assert encoder.cuts_texts
    for _ in range(8):
        texts = [
            "".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(1000)
        ]
        ids, offsets = encoder.encode(pa.array(["skipped", *texts])[1:])
        expected = reference_token_ids(dict(enumerate(texts)), name, 7)
        assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == list(
            expected.values()
        )


def test_unsupported_pre_tokenizer_falls_back_to_whole_text_encoding(spark, tmp_path):
    tokenizer = Tokenizer.from_file(get_tokenizer_path("byte_bpe_50k.json"))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    tokenizer.save(str(tmp_path / "prefixed.json"))
    encoder = Encoder(
        Encoding.load(spark, str(tmp_path / "prefixed.json"), end_id=70_000)
    )
    ids, _ = encoder.encode(pa.array(["One, two.\nThree", ""]))
    assert not encoder.cuts_texts and ids.tolist() == [
        *tokenizer.encode("One, two.\nThree").ids,
        70_000,
        70_000,
    ]
