"""Helpers for vectorised text processing on Arrow batches, with all words of a batch stored in flat arrays."""

from collections.abc import Iterable, Iterator
from contextlib import AbstractContextManager
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import SparkSession

from alphaloom.session import temporary_conf

# Intermediate arrays are several times the size of the input text.
SLICE_BYTES = 2 << 20


def limit_batch_bytes(
    spark: SparkSession, max_bytes: int = SLICE_BYTES
) -> AbstractContextManager[None]:
    """Limit Arrow batches to about ``max_bytes`` for jobs run inside the context, to reduce memory usage."""
    return temporary_conf(
        spark, "spark.sql.execution.arrow.maxBytesPerBatch", max_bytes
    )


def slice_batches(
    batches: Iterable[pa.RecordBatch],
    column: str,
    target_bytes: int = SLICE_BYTES,
    row_bytes: int = 0,
) -> Iterator[pa.RecordBatch]:
    """Split ``batches`` into slices of about ``target_bytes``.

    A row's size is the byte length of ``column``, which must not contain NULLs, plus ``row_bytes`` of overhead.
    """
    for batch in batches:
        if batch.num_rows:
            row_offsets = lengths_to_offsets(
                pc.binary_length(batch[column]).to_numpy() + row_bytes
            )[:-1]
            split_points = np.flatnonzero(np.diff(row_offsets // target_bytes)) + 1
            for start, end in pairwise([0, *split_points, batch.num_rows]):
                yield batch.slice(start, end - start)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def split_words(texts: pa.Array, lower: bool = True) -> tuple[pa.Array, np.ndarray]:
    """Split on ASCII whitespace into a flat word array and per-text offsets, lowercasing A-Z if ``lower`` is set."""
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts) if lower else texts)
    words = word_lists.flatten()
    offsets = lengths_to_offsets(pc.list_value_length(word_lists).to_numpy())
    is_word = pc.binary_length(words).to_numpy() > 0
    if is_word.all():
        return words, offsets
    return words.filter(is_word), lengths_to_offsets(is_word)[offsets]


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string, hashing each distinct value only once."""
    encoded = strings.dictionary_encode()
    distinct = encoded.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, distinct), np.uint64, len(distinct)
    )[encoded.indices.to_numpy()]


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Tokenise ``texts`` with ``split_words`` and return the word hashes and per-text offsets."""
    words, offsets = split_words(texts)
    return hash_strings(words), offsets


def to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack ``values`` into a binary column, with one row per segment delimited by ``offsets``."""
    byte_offsets = pa.py_buffer(offsets.astype(np.int64) * values.itemsize)
    column = pa.Array.from_buffers(
        pa.large_binary(), len(offsets) - 1, [None, byte_offsets, pa.py_buffer(values)]
    )
    return column.cast(pa.binary())


def from_binary(
    column: pa.Array, dtype: np.typing.DTypeLike
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a binary or string column without NULLs into a flat ``dtype`` array and per-row offsets."""
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize
