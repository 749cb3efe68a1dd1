"""Convert text to token ids using a Hugging Face ``tokenizers`` file."""

import os
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from alphaloom.llm.batches import (
    SLICE_BYTES,
    lengths_to_offsets,
    from_binary,
    concat_ranges,
    slice_batches,
    to_binary,
)

_REMEMBERED_CHUNKS = 1_500_000
_CHUNKS_PER_CALL = 1000

# Covers every boundary type that ``_mark_chunk_starts`` splits on, plus similar cases where it does not split.
_PROBE_TEXT = "It's one, two.\nThree  spaced   out \n\nlines\n (a.b), 1.5 or...\tx,\ny. Été \N{NBSP}end,' 中 z."


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@dataclass(frozen=True)
class Encoding:
    """A broadcast tokenizer definition and the EOS token id appended to every document."""

    shipped: Broadcast
    end_id: int
    bits: int

    @classmethod
    def load(cls, spark: SparkSession, path: str, end_id: int) -> "Encoding":
        """Load and broadcast a tokenizer file. The file only needs to exist on the driver."""
        definition = Path(path).read_text(encoding="utf-8")
        max_id = max(end_id, *Tokenizer.from_str(definition).get_vocab().values())
        return cls(
            spark.sparkContext.broadcast({"definition": definition}),
            end_id,
            max(max_id.bit_length(), 1),
        )

    @property
    def dtype(self) -> np.dtype:
        """The narrower of uint16 and uint32 that fits every token id."""
        return np.dtype("<u2" if self.bits <= 16 else "<u4")

    def encoder(self) -> "Encoder":
        """Return this Python worker's encoder. It is stored on the broadcast value so later tasks reuse its cache."""
        worker_state = self.shipped.value
        if "encoder" not in worker_state:
            worker_state["encoder"] = Encoder(self)
        return worker_state["encoder"]


class Encoder:
    """Batch text encoder with a chunk-level cache.

    Most tokenization time is spent re-encoding repeated words, so texts are split into chunks at boundaries that
    no token spans, and each distinct chunk is encoded once. Falls back to encoding whole texts if the pre-tokenizer
    does not split a probe text at those boundaries.
    """

    def __init__(self, encoding: Encoding):
        self._encoding = encoding
        self._tokenizer = Tokenizer.from_str(encoding.shipped.value["definition"])
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        chunks, _ = _split_into_chunks(pa.array([_PROBE_TEXT]))
        self.cuts_texts = self._pre_tokens([_PROBE_TEXT]) == self._pre_tokens(
            chunks.to_pylist()
        )
        self._chunks = pa.array([], pa.string())
        self._lengths = np.empty(0, np.int32)
        self._ids = np.empty(0, encoding.dtype)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of ``texts``, with EOS after each text, and the per-text offsets."""
        chunks, text_offsets = (
            _split_into_chunks(texts)
            if self.cuts_texts
            else (texts.cast(pa.string()), np.arange(len(texts) + 1))
        )
        cache_indices = self._learn(chunks)
        lengths = self._lengths[cache_indices]
        ids = self._ids[
            concat_ranges(lengths_to_offsets(self._lengths)[cache_indices], lengths)
        ]
        offsets = lengths_to_offsets(lengths)[text_offsets]
        if (
            len(self._chunks) > _REMEMBERED_CHUNKS
            or self._chunks.nbytes > 32 * _REMEMBERED_CHUNKS
        ):
            self._forget()
        return np.insert(ids, offsets[1:], self._encoding.end_id), offsets + np.arange(
            len(offsets)
        )

    def _forget(self) -> None:
        """Evict the newer half of the cache, since frequent chunks tend to be seen first."""
        half = len(self._chunks) // 2
        lengths = self._lengths[:half]
        self._chunks, self._ids, self._lengths = (
            self._chunks[:half],
            self._ids[: lengths.sum()],
            lengths,
        )

    def _learn(self, chunks: pa.Array) -> np.ndarray:
        """Encode and cache any uncached chunks, and return the cache index of every input chunk."""
        dict_array = chunks.dictionary_encode()
        # Build the hash table from the batch's distinct chunks, which are the smaller side.
        dict_indices = pc.index_in(self._chunks, dict_array.dictionary)
        cache_indices = np.full(len(dict_array.dictionary), -1, np.int32)
        cache_indices[dict_indices.drop_null().to_numpy()] = pc.indices_nonzero(
            dict_indices.is_valid()
        ).to_numpy()
        cache_misses = np.flatnonzero(cache_indices < 0)
        cache_indices[cache_misses] = len(self._chunks) + np.arange(len(cache_misses))
        self._remember(dict_array.dictionary.take(cache_misses))
        return cache_indices[dict_array.indices.to_numpy()]

    def _remember(self, chunks: pa.Array) -> None:
        new_chunks = chunks.to_numpy(zero_copy_only=False).tolist()
        ids, lengths = [self._ids], [self._lengths]
        for start in range(0, len(new_chunks), _CHUNKS_PER_CALL):
            batch = new_chunks[start : start + _CHUNKS_PER_CALL]
            encoded = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids.append(np.array(encoded.ids, self._ids.dtype))
            lengths.append(
                np.bincount(
                    np.array(encoded.word_ids, np.int64), minlength=len(batch)
                ).astype(np.int32)
            )
        chunks = pa.concat_arrays([self._chunks, chunks])
        self._chunks, self._ids, self._lengths = (
            chunks,
            np.concatenate(ids),
            np.concatenate(lengths),
        )

    def _pre_tokens(self, texts: list[str]) -> list[str]:
        """Normalize and pre-tokenize ``texts``, returning the strings passed to the tokenizer's model."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        if normalizer is not None:
            texts = [normalizer.normalize_str(text) for text in texts]
        return (
            texts
            if pre_tokenizer is None
            else [
                part
                for text in texts
                for part, _ in pre_tokenizer.pre_tokenize_str(text)
            ]
        )


def _split_into_chunks(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split ``texts`` into a flat array of chunks and return it with the per-text chunk offsets."""
    data, text_offsets = from_binary(texts, np.uint8)
    is_start = _mark_chunk_starts(data)
    is_start[text_offsets] = True
    starts = np.flatnonzero(is_start)
    return to_binary(data, starts).view(pa.string()), np.searchsorted(
        starts, text_offsets
    )


def _mark_chunk_starts(data: np.ndarray) -> np.ndarray:
    """Mark UTF-8 chunk starts: a space before a word, a period or comma after a-z, and both sides of a lone newline."""
    prev_byte = data[:-2]
    byte = data[1:-1]
    next_byte = data[2:]
    # Non-ASCII whitespace starts with lead byte C2 or E1 to E3.
    next_is_visible = (
        (next_byte > 0x20)
        & (next_byte != 0xC2)
        & ((next_byte < 0xE1) | (next_byte > 0xE3))
    )
    is_space = (byte == ord(" ")) & next_is_visible
    is_punctuation = (
        ((byte == ord(".")) | (byte == ord(",")))
        & (prev_byte >= ord("a"))
        & (prev_byte <= ord("z"))
    )
    is_newline = (
        (byte == ord("\n")) & (prev_byte > 0x20) & (prev_byte < 0x7F) & next_is_visible
    )
    is_start = np.zeros(len(data) + 1, bool)
    is_start[1:-2] = is_space | is_punctuation | is_newline
    is_start[2:-1] |= is_newline
    return is_start


def tokenize_batches(
    batches: Iterator[pa.RecordBatch], encoding: Encoding
) -> Iterator[pa.RecordBatch]:
    """Replace ``text`` with ``n_tokens`` and ``ids`` (token ids including EOS, packed as ``encoding.dtype`` bytes)."""
    for batch in slice_batches(batches, "text", 2 * SLICE_BYTES):
        ids, offsets = encoding.encoder().encode(batch["text"])
        passthrough_cols = {
            name: batch[name] for name in batch.column_names if name != "text"
        }
        yield pa.record_batch(
            passthrough_cols
            | {"n_tokens": np.diff(offsets), "ids": to_binary(ids, offsets)}
        )
