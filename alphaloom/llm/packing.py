"""Pack documents into fixed-length training sequences that each mix the sources in target proportions.

Each source is a queue of its documents' tokens, ordered by id. The queues are scheduled with deficit round-robin
(Shreedhar and Varghese, 1996): every round credits a queue with its share of one window, the queue sends as many
whole packets as its credit covers, and the remainder carries over to the next round. The resulting stream is split
into windows, so only the last one needs padding.

The number of tokens a queue has sent after any round depends only on the quanta and the queue totals. Each task can
therefore compute its own documents' output positions, including the deficits carried over from all other partitions.
The result matches a single sequential run over the whole corpus, regardless of partitioning.

That calculation requires a small number of queues. Any remaining sources are interleaved by an inner round-robin,
which is computed with DataFrame operations and feeds a single queue of the outer one.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alphaloom.llm.batches import (
    lengths_to_offsets,
    from_binary,
    concat_ranges,
    slice_batches,
    limit_batch_bytes,
    to_binary,
)
from alphaloom.llm.documents import select_document_texts
from alphaloom.llm.groups import add_start_offsets, add_group_aggregates
from alphaloom.llm.tokenizing import Encoding, tokenize_batches
from alphaloom.sources.storage import materialize

# Without weights, this many of the largest sources get a dedicated outer queue. The rest use the inner round-robin.
OWN_QUEUES = 255

# Fixed-point credit units per token. This scale supports up to 1.4e14 tokens per queue without overflow.
CREDIT_UNITS = 1 << 16

_TOKENS_SCHEMA = "doc_id bigint, source string, n_tokens bigint, ids binary"
_PIECES_SCHEMA = (
    "doc_id bigint, source string, doc_tokens bigint, start bigint, length bigint, "
    "sequence_id bigint, offset bigint, ids binary"
)


@dataclass(frozen=True)
class RoundRobin:
    """A precomputed deficit round-robin schedule, split into phases that each end when a queue is exhausted.

    Row k of ``credits`` is each queue's cumulative credit before phase k. Row k of ``quanta`` is its credit per round.
    """

    totals: np.ndarray
    packet: int
    credits: np.ndarray
    quanta: np.ndarray

    @classmethod
    def plan(
        cls, totals: np.ndarray, weights: np.ndarray, window: int, packet: int
    ) -> "RoundRobin":
        """Build the schedule, dividing each round among the non-empty queues. Zero-weight queues are served last."""
        required_credit = -(-totals // packet) * packet * CREDIT_UNITS
        # The average deficit is half a packet. Starting from that value keeps the rounds aligned with the windows.
        credits = [np.full_like(totals, packet * CREDIT_UNITS // 2)]
        quanta = []
        while (remaining := np.maximum(required_credit - credits[-1], 0)).any():
            shares = weights * (remaining > 0)
            if not shares.any():
                shares = remaining.astype(float)
            quantum = np.ceil(shares / shares.sum() * window * CREDIT_UNITS).astype(
                np.int64
            )
            rounds = (-(-remaining[quantum > 0] // quantum[quantum > 0])).min()
            credits.append(credits[-1] + rounds * quantum)
            quanta.append(quantum)
        return cls(totals, packet, np.array(credits), np.array(quanta))

    def turns(
        self, queues: np.ndarray, packet_indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the phase, and the round within that phase, in which each queue sends the given packet."""
        required_credit = (packet_indices + 1) * self.packet * CREDIT_UNITS
        phases = np.empty(len(queues), np.int64)
        for queue in np.flatnonzero(np.bincount(queues)):
            mask = queues == queue
            phases[mask] = (
                np.searchsorted(self.credits[:, queue], required_credit[mask]) - 1
            )
        return (
            phases,
            (required_credit - self.credits[phases, queues] - 1)
            // self.quanta[phases, queues],
        )

    def sent_by_others(
        self, queues: np.ndarray, phases: np.ndarray, rounds: np.ndarray
    ) -> np.ndarray:
        """Return the number of tokens all other queues have sent before each queue is served in the given round."""
        sent = np.zeros(len(queues), np.int64)
        for other, total in enumerate(self.totals):
            credit = (
                self.credits[:, other][phases]
                + (rounds + (other < queues)) * self.quanta[:, other][phases]
            )
            sent += np.minimum(
                credit // (self.packet * CREDIT_UNITS) * self.packet, total
            ) * (other != queues)
        return sent


def pack_documents(
    docs: DataFrame,
    encoding: Encoding,
    window: int = 1024,
    weights: Mapping[str | None, float] | None = None,
    packet: int = 4,
) -> DataFrame:
    """Tokenize documents, split them into pieces and assign each piece a position in a ``window``-token sequence.

    ``weights`` are the target proportions by ``source``; by default every sequence matches the corpus distribution.
    No token is dropped: an exhausted source's share is redistributed to the others, and unweighted sources come last.
    A larger ``packet`` splits documents less often but follows the proportions less closely. Without weights, and for
    any number of sources, a source deviates from its target by at most one packet plus twice its share of a round,
    where a round is one window plus one packet per source.

    An empty or NULL text yields only the end-of-text token, and NULL is a valid source. Missing and duplicate ids are
    handled as in ``ensure_unique_ids``. A long text spans as many sequences as needed. Other columns are ignored.

    Returns one row per piece: ``doc_id``, ``source``, ``doc_tokens``, ``start`` (within the document), ``length``,
    ``sequence_id``, ``offset`` (within the sequence) and ``ids`` (little-endian unsigned 32-bit integers).
    """
    if window < 1 or packet < 1:
        raise ValueError("window and packet must be at least 1")
    if weights is not None and not all(
        0 <= weight < np.inf for weight in weights.values()
    ):
        raise ValueError("weights must be finite and not negative")
    texts = select_document_texts(docs, F.col("source").cast("string"))
    tokens = _tokenize_texts(texts, encoding)

    sources = list(weights) if weights is not None else _get_largest_sources(tokens)
    doc_queues = _assign_queues(tokens, sources)
    totals = np.zeros(len(sources) + 1, np.int64)
    for queue, total in doc_queues.groupBy("queue").sum("n_tokens").collect():
        totals[queue] = total
    queue_weights = totals if weights is None else [*weights.values(), 0]
    schedule = RoundRobin.plan(totals, np.array(queue_weights, float), window, packet)
    dtype = encoding.dtype

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "ids"):
            yield _split_into_pieces(batch, dtype, schedule, window)

    is_inner = (F.col("queue") == len(sources)) & F.lit(weights is None)
    queue_offsets = add_start_offsets(
        doc_queues.filter(~is_inner), "doc_id", "n_tokens", ["queue"]
    ).drop("n_tokens")
    spans = tokens.join(queue_offsets, "doc_id").selectExpr(
        "*", "n_tokens AS doc_tokens", "0L AS first"
    )
    if weights is None and totals[-1]:
        inner_spans = _interleave_sources(
            tokens.join(doc_queues.filter(is_inner), "doc_id", "left_semi"),
            packet,
            dtype.itemsize,
        )
        spans = spans.unionByName(inner_spans.withColumn("queue", F.lit(len(sources))))
    return spans.mapInArrow(split_batches, _PIECES_SCHEMA)


def sequences(pieces: DataFrame, window: int = 1024, pad_id: int = 0) -> DataFrame:
    """Assemble ``pack_documents`` pieces into ``sequence_id``, ``n_tokens``, ``doc_ids``, ``offsets`` and ``ids``.

    A short sequence is padded to ``window`` unless its length is a power of two.
    """
    sorted_parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    grouped = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_parts.alias("parts")
    )
    ids = F.aggregate("parts.ids", F.lit(b""), lambda acc, part: F.concat(acc, part))
    padded_length = F.when(F.bit_count("n_tokens") == 1, F.col("n_tokens")).otherwise(
        window
    )
    return grouped.select(
        "sequence_id",
        "n_tokens",
        F.col("parts.doc_id").alias("doc_ids"),
        F.col("parts.offset").alias("offsets"),
        F.rpad(
            ids, (4 * padded_length).cast("int"), F.lit(pad_id.to_bytes(4, "little"))
        ).alias("ids"),
    )


def _tokenize_texts(texts: DataFrame, encoding: Encoding) -> DataFrame:
    """Tokenize and materialize the texts. Batches are kept small because the tokenizer uses much of a worker's memory."""

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in tokenize_batches(batches, encoding):
            pa.default_memory_pool().release_unused()
            yield batch

    with limit_batch_bytes(texts.sparkSession):
        return materialize(texts.mapInArrow(tokenize, _TOKENS_SCHEMA), "zstd")


def _get_largest_sources(tokens: DataFrame) -> list[str | None]:
    source_totals = tokens.groupBy("source").agg(F.sum("n_tokens").alias("total"))
    return [
        row.source
        for row in source_totals.orderBy(F.desc("total"), "source").take(OWN_QUEUES)
    ]


def _assign_queues(tokens: DataFrame, sources: list[str | None]) -> DataFrame:
    """Return each document's token count and queue: its source's index in ``sources``, or ``len(sources)`` if absent."""
    source_array = F.array(*map(F.lit, sources)).cast("array<string>")
    source_index = (
        F.nullif(F.array_position(source_array, F.col("source")), F.lit(0)) - 1
    )
    null_source_index = F.when(F.col("source").isNull(), [*sources, None].index(None))
    return tokens.select(
        "doc_id",
        "n_tokens",
        F.coalesce(null_source_index, source_index, F.lit(len(sources))).alias("queue"),
    )


def _interleave_sources(tokens: DataFrame, packet: int, id_bytes: int) -> DataFrame:
    """Merge any number of sources into one queue, and return each packet's document spans with their ``start`` offset.

    Sources gain credit in proportion to their totals, so they all finish together. A source sends a packet once its
    credit covers a fraction of it. The fraction is a hash of the source name, so equal-sized sources are staggered.
    """
    doc_sizes = tokens.selectExpr(
        "doc_id", "n_tokens", "coalesce(concat('+', source), '') AS name"
    )
    source_offsets = add_start_offsets(doc_sizes, "doc_id", "n_tokens", ["name"])
    source_offsets = add_group_aggregates(
        source_offsets, "name", "doc_id", [F.sum("n_tokens").alias("total")]
    ).drop("n_tokens")
    start = F.col("start")
    packet_start = F.col("low")
    total = F.col("total")
    packet_starts = F.sequence(
        start - start % packet, start + F.col("n_tokens") - 1, F.lit(packet)
    )
    packet_end = F.least(packet_start + packet, total)
    span_start = F.greatest(packet_start, start) - start
    length = F.least(packet_end - start, F.col("n_tokens")) - span_start
    send_time = (
        packet_start + F.crc32("name") / 2**32 * (packet_end - packet_start)
    ) / total
    packets = tokens.join(source_offsets, "doc_id").withColumn(
        "low", F.explode(packet_starts)
    )
    spans = packets.select(
        "doc_id",
        "source",
        F.col("n_tokens").alias("doc_tokens"),
        span_start.alias("first"),
        length.alias("n_tokens"),
        F.substr(
            "ids",
            (span_start * id_bytes + 1).cast("int"),
            (length * id_bytes).cast("int"),
        ).alias("ids"),
        F.struct(
            send_time.alias("due"), "name", (start + span_start).alias("place")
        ).alias("turn"),
    )
    return add_start_offsets(spans, "turn", "n_tokens").drop("turn")


def _split_into_pieces(
    batch: pa.RecordBatch, dtype: np.dtype, schedule: RoundRobin, window: int
) -> pa.RecordBatch:
    """Split document spans at window boundaries and wherever another queue's tokens are interleaved."""
    row_indices, span_offsets, run_starts = _find_contiguous_runs(batch, schedule)
    ids, doc_bounds = from_binary(batch["ids"], dtype)
    run_ends = run_starts + np.diff(
        doc_bounds[row_indices] + span_offsets, append=len(ids)
    )

    n_windows = (run_ends - 1) // window - run_starts // window + 1
    run_indices = np.repeat(np.arange(len(row_indices)), n_windows)
    sequence_ids = concat_ranges(run_starts // window, n_windows)
    piece_starts = np.maximum(run_starts[run_indices], sequence_ids * window)
    lengths = (
        np.minimum(run_ends[run_indices], (sequence_ids + 1) * window) - piece_starts
    )
    metadata = batch.select(["doc_id", "source", "doc_tokens", "first"]).take(
        row_indices[run_indices]
    )
    return pa.record_batch(
        {
            "doc_id": metadata["doc_id"],
            "source": metadata["source"],
            "doc_tokens": metadata["doc_tokens"],
            "start": metadata["first"].to_numpy()
            + span_offsets[run_indices]
            + piece_starts
            - run_starts[run_indices],
            "length": lengths,
            "sequence_id": sequence_ids,
            "offset": piece_starts % window,
            "ids": to_binary(ids.astype("<u4"), lengths_to_offsets(lengths)),
        }
    )


def _find_contiguous_runs(
    batch: pa.RecordBatch, schedule: RoundRobin
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, offset within the span and offset in the output stream of each contiguous token run."""
    queues, queue_offsets, sizes = (
        batch[name].to_numpy() for name in ("queue", "start", "n_tokens")
    )
    first_packets = queue_offsets // schedule.packet
    n_packets = (queue_offsets + sizes - 1) // schedule.packet - first_packets + 1
    row_indices = np.repeat(np.arange(batch.num_rows), n_packets)
    packet_indices = concat_ranges(first_packets, n_packets)
    phases, rounds = schedule.turns(queues[row_indices], packet_indices)

    turn_indices = _find_change_indices(row_indices, phases, rounds)
    row_indices = row_indices[turn_indices]
    packet_indices = packet_indices[turn_indices]
    sent_by_others = schedule.sent_by_others(
        queues[row_indices], phases[turn_indices], rounds[turn_indices]
    )

    run_indices = _find_change_indices(row_indices, sent_by_others)
    row_indices = row_indices[run_indices]
    run_queue_offsets = np.maximum(
        packet_indices[run_indices] * schedule.packet, queue_offsets[row_indices]
    )
    return (
        row_indices,
        run_queue_offsets - queue_offsets[row_indices],
        run_queue_offsets + sent_by_others[run_indices],
    )


def _find_change_indices(*columns: np.ndarray) -> np.ndarray:
    """Return the indices at which any column changes value, including index 0. Values must be non-negative."""
    return np.flatnonzero(
        np.any([np.diff(column, prepend=-1) != 0 for column in columns], axis=0)
    )
