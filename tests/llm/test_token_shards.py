"""Tests for wavelet token shards: lossless round trips and queries checked against plain arrays."""

from itertools import chain

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from alphaloom.llm import queries
from alphaloom.llm.token_shards import TokenShards
from alphaloom.llm.tokenizing import Encoding, get_tokenizer_path
from alphaloom.llm.wavelet import ShardReader, encode_shard
from tests.llm.corpus import (
    ids_to_bytes,
    crc32_checksum,
    collect_texts_by_id,
    reference_token_ids,
)
from tests.support import rows

TOKENIZER = "word_bpe_49k.json"


def iter_docs_with_offsets(token_ids_by_doc):
    start = 0
    for doc_id in sorted(token_ids_by_doc):
        yield doc_id, start, token_ids_by_doc[doc_id]
        start += len(token_ids_by_doc[doc_id])


@settings(deadline=None, max_examples=60)
@given(
    st.lists(st.integers(0, 7) | st.just(70_000), min_size=1, max_size=70),
    st.sampled_from([8, 16, 1024]),
)
def test_shard_queries_match_plain_array(values, block_bits):
    ids = np.array(values, np.uint32)
    shard = ShardReader(
        pa.BufferReader(
            encode_shard(np.array([-3]), np.array([0, len(ids)]), ids, 17, block_bits)
        )
    )
    assert shard.decode().tolist() == values and shard.doc_ids.tolist() == [-3]
    assert shard.access(np.arange(len(ids))[::-1]).tolist() == values[::-1]
    for token_id in (0, 5, 70_000, 9, -1, 1 << 17):
        assert shard.occurrences(token_id).tolist() == [
            pos for pos, value in enumerate(values) if value == token_id
        ]
        assert shard.count(token_id) == values.count(token_id)
        assert shard.count(token_id, len(ids) // 2) == values[: len(ids) // 2].count(
            token_id
        )


def test_query_round_trips_all_documents(spark, sample_tables, sample_texts):
    docs = iter_docs_with_offsets(reference_token_ids(sample_texts, TOKENIZER, 1))
    expected = [
        (doc_id, start, len(ids), crc32_checksum(ids)) for doc_id, start, ids in docs
    ]
    assert rows(queries.sharded_tokens(spark, sample_tables)) == expected


def test_reads_and_searches_edge_case_documents_across_shards(
    spark, awkward, folder, tmp_path
):
    shards = TokenShards(folder / "with space")
    shards.write(
        awkward,
        Encoding.load(spark, get_tokenizer_path(TOKENIZER), end_id=1),
        shard_tokens=200,
    )
    (tmp_path / "with space/shards/lost-attempt.wavelet").write_bytes(b"half written")
    docs = list(
        iter_docs_with_offsets(
            reference_token_ids(collect_texts_by_id(awkward), TOKENIZER, 1)
        )
    )
    tokens = list(chain.from_iterable(ids for _, _, ids in docs))
    top_token = max(tokens[:50], key=tokens.count)

    assert shards.manifest().count() > 3
    assert rows(shards.documents()) == [
        (doc_id, start, len(ids), ids_to_bytes(ids)) for doc_id, start, ids in docs
    ]
    assert rows(shards.tokens_between(100, 900)) == list(enumerate(tokens))[100:900]
    assert rows(shards.counts([1, top_token, 49_000])) == [
        (1, len(docs)),
        (top_token, tokens.count(top_token)),
        (49_000, 0),
    ]
    positions = [
        (doc_id, pos, start + pos)
        for doc_id, start, ids in docs
        for pos, token in enumerate(ids)
        if token == top_token
    ]
    assert rows(shards.occurrences(top_token)) == positions
    assert sum(row.n_bytes for row in shards.manifest().collect()) < 2 * len(tokens)


def test_empty_input(spark, nothing, folder):
    shards = TokenShards(folder)
    shards.write(nothing, Encoding.load(spark, get_tokenizer_path(TOKENIZER), end_id=1))
    assert shards.documents().count() == 0
