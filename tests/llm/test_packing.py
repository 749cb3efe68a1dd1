"""Test sequence packing against a sequential deficit round-robin reference implementation."""

import zlib
from collections import Counter, defaultdict, deque
from heapq import heappop, heappush
from math import ceil

import numpy as np
import pytest

from alphaloom.llm import packing, queries
from alphaloom.llm.tokenizing import Encoding, get_tokenizer_path
from tests.llm.corpus import (
    ids_to_bytes,
    collect_by_id,
    crc32_checksum,
    documents,
    generate_text,
    collect_texts_by_id,
    reference_token_ids,
)

TOKENIZER = "byte_bpe_50k.json"


@pytest.fixture(scope="module")
def encoding(spark):
    return Encoding.load(spark, get_tokenizer_path(TOKENIZER), end_id=0)


def deficit_round_robin(queues, weights, window, packet):
    """Drain the weighted queues in round-robin order, keeping a deficit counter for each."""
    stream = []
    deficits = dict.fromkeys(weights, packet * packing.CREDIT_UNITS // 2)
    while active_sources := [source for source in weights if queues[source]]:
        for source in active_sources:
            deficits[source] += ceil(
                weights[source]
                / sum(map(weights.get, active_sources))
                * window
                * packing.CREDIT_UNITS
            )
            while queues[source] and deficits[source] >= packet * packing.CREDIT_UNITS:
                deficits[source] -= packet * packing.CREDIT_UNITS
                stream += [
                    queues[source].popleft()
                    for _ in range(min(packet, len(queues[source])))
                ]
    return stream


def inner_round_robin(queues, packet):
    """Interleave packets by virtual time: each is due once its source's credit covers a hash-based fraction of it."""
    totals = {source: len(queue) for source, queue in queues.items()}
    heap = []
    stream = []

    def schedule_next_packet(source):
        if remaining := len(queues[source]):
            fraction = (
                zlib.crc32(b"" if source is None else f"+{source}".encode()) / 2**32
            )
            heappush(
                heap,
                (
                    (totals[source] - remaining + fraction * min(packet, remaining))
                    / totals[source],
                    source,
                ),
            )

    for source in queues:
        schedule_next_packet(source)
    while heap:
        _, source = heappop(heap)
        stream += [
            queues[source].popleft() for _ in range(min(packet, len(queues[source])))
        ]
        schedule_next_packet(source)
    return stream


def assert_covered_without_gaps(pieces, token_ids, window):
    covered = Counter()
    for piece in sorted(pieces, key=lambda piece: piece["start"]):
        assert piece["start"] == covered[piece["doc_id"]] and piece[
            "doc_tokens"
        ] == len(token_ids[piece["doc_id"]])
        covered[piece["doc_id"]] += piece["length"]
    assert covered == {
        doc_id: len(doc_tokens) for doc_id, doc_tokens in token_ids.items()
    }
    position = 0
    for piece in sorted(
        pieces, key=lambda piece: (piece["sequence_id"], piece["offset"])
    ):
        assert divmod(position, window) == (piece["sequence_id"], piece["offset"])
        assert 0 < piece["length"] <= window - piece["offset"]
        position += piece["length"]


def get_piece_token_ids(piece, token_ids):
    return token_ids[piece["doc_id"]][piece["start"] : piece["start"] + piece["length"]]


@pytest.mark.parametrize(
    ("window", "packet", "partitions"), [(50, 1, 1), (64, 8, 5), (8, 20, 2)]
)
def test_sequences_match_sequential_reference(
    spark, encoding, window, packet, partitions
):
    weights = {"web": 4.0, None: 2.5, "rare": 0.125, "absent": 1.0}
    sources = ["web", "web", None, "web", "rare", "unweighted"]
    data = [(7 * i, generate_text(i, i % 40), "en", sources[i % 6]) for i in range(90)]
    token_ids = reference_token_ids({row[0]: row[1] for row in data}, TOKENIZER, 0)
    queues = defaultdict(deque)
    for doc_id, _, _, source in data:
        queues[source].extend(token_ids[doc_id])
    stream = [
        *deficit_round_robin(queues, weights, window, packet),
        *queues["unweighted"],
    ]

    pieces_df = packing.pack_documents(
        documents(spark, data).repartition(partitions),
        encoding,
        window,
        weights,
        packet,
    )
    actual = collect_by_id(
        packing.sequences(pieces_df, window, pad_id=9), "sequence_id"
    )
    remainder = len(stream) % window
    padding = [] if remainder.bit_count() <= 1 else [9] * (window - remainder)
    assert b"".join(
        actual[sequence_id]["ids"] for sequence_id in range(len(actual))
    ) == ids_to_bytes(stream + padding)


def test_many_sources_stay_near_target_shares(spark, encoding):
    sources = [None, "", *(f"site{i}" for i in range(998))]
    data = [
        (
            doc_id,
            generate_text(doc_id, 25 + doc_id % 1000 // 20),
            "en",
            sources[doc_id % 1000],
        )
        for doc_id in range(3000)
    ]
    token_ids = reference_token_ids({row[0]: row[1] for row in data}, TOKENIZER, 0)
    queues = defaultdict(deque)
    for doc_id, _, _, source in data:
        queues[source].extend((doc_id, i) for i in range(len(token_ids[doc_id])))
    shares = np.array([len(queues[name]) for name in sources]) / sum(
        map(len, token_ids.values())
    )
    largest_sources = sorted(
        sources, key=lambda name: (-len(queues[name]), name or "")
    )[: packing.OWN_QUEUES]
    outer_queues = {name: queues.pop(name) for name in largest_sources}
    outer_queues["the rest"] = deque(inner_round_robin(queues, packet=4))
    stream = deficit_round_robin(
        outer_queues,
        {name: len(queue) for name, queue in outer_queues.items()},
        window=1024,
        packet=4,
    )

    pieces = (
        packing.pack_documents(documents(spark, data), encoding)
        .orderBy("sequence_id", "offset")
        .toArrow()
        .to_pylist()
    )
    assert_covered_without_gaps(pieces, token_ids, 1024)
    assert all(
        piece["ids"] == ids_to_bytes(get_piece_token_ids(piece, token_ids))
        for piece in pieces
    )
    assert [
        (piece["doc_id"], piece["start"] + i)
        for piece in pieces
        for i in range(piece["length"])
    ] == stream

    token_counts = np.zeros((pieces[-1]["sequence_id"] + 1, 1000))
    for piece in pieces:
        token_counts[piece["sequence_id"], piece["doc_id"] % 1000] += piece["length"]
    deficits = np.outer(
        token_counts.sum(axis=1).cumsum(), shares
    ) - token_counts.cumsum(axis=0)
    assert (
        token_counts.max() <= 8
        and (np.abs(deficits) <= 4 + 2 * shares * (1024 + 4 * 1000)).all()
    )


def test_query_packs_each_token_once_and_preserves_mixture_per_window(
    spark, sample_tables, sample_texts
):
    token_ids = reference_token_ids(sample_texts, TOKENIZER, 0)
    pieces = queries.packed_pieces(spark, sample_tables).toArrow()
    assert_covered_without_gaps(pieces.to_pylist(), token_ids, 1024)
    assert all(
        piece["ids_crc32"] == crc32_checksum(get_piece_token_ids(piece, token_ids))
        for piece in pieces.to_pylist()
    )

    token_counts = (
        pieces.to_pandas()
        .fillna("")
        .pivot_table("length", "sequence_id", "source", "sum", fill_value=0)
        .to_numpy()
    )
    deviations = np.abs(
        token_counts[:-1] - 1024 * token_counts.sum(axis=0) / token_counts.sum()
    )
    assert deviations.max() <= 1024 * 0.03 and deviations.mean() <= 4


def test_edge_case_documents_with_more_sources_than_queues(
    awkward, encoding, monkeypatch
):
    monkeypatch.setattr(packing, "OWN_QUEUES", 2)
    token_ids = reference_token_ids(collect_texts_by_id(awkward), TOKENIZER, 0)
    pieces = packing.pack_documents(awkward, encoding).toArrow().to_pylist()
    assert_covered_without_gaps(pieces, token_ids, 1024)
    assert token_ids[2] == token_ids[3] == [0] and all(
        piece["ids"] == ids_to_bytes(get_piece_token_ids(piece, token_ids))
        for piece in pieces
    )


def test_empty_input_and_invalid_weights(nothing, encoding):
    assert packing.sequences(packing.pack_documents(nothing, encoding)).count() == 0
    with pytest.raises(ValueError, match="weights"):
        packing.pack_documents(nothing, encoding, weights={"web": -1})
