"""Word n-gram (shingle) sets as arrays of 64-bit hashes, and per-task operations on bounded batches of them."""

from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa

from alphaloom.llm.batches import lengths_to_offsets, hash_words, concat_ranges

# 2 ** 64 divided by the golden ratio, an odd multiplier that mixes well.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_COLUMNS_PER_BATCH = 4096


def build_shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """Return each text's sorted, distinct shingles of ``size`` words. Shorter texts are padded to a single shingle."""
    hashes, offsets = hash_words(texts)
    lengths = np.diff(offsets)
    padded_offsets = lengths_to_offsets(np.maximum(lengths, size))
    padded = np.zeros(padded_offsets[-1] + size, np.uint64)
    padded[concat_ranges(padded_offsets[:-1], lengths)] = hashes
    shingles = np.zeros(padded_offsets[-1], np.uint64)
    for shift in range(size):
        shingles = (shingles + padded[shift : shift - size]) * _HASH_MULTIPLIER
        shingles ^= shingles >> np.uint64(32)
    return [
        _dedupe_sorted(shingles[start : end - size + 1])
        for start, end in pairwise(padded_offsets.tolist())
    ]


def compute_minhashes(shingles: np.ndarray, multipliers: np.ndarray) -> np.ndarray:
    """Compute one MinHash per odd 32-bit multiplier. Two sets collide with probability equal to their Jaccard similarity."""
    hashes32 = shingles.astype(np.uint32)
    batches = (
        hashes32[start : start + _COLUMNS_PER_BATCH]
        for start in range(0, len(hashes32), _COLUMNS_PER_BATCH)
    )
    return np.minimum.reduce(
        [(multipliers[:, None] * batch).min(axis=1) for batch in batches]
    )


def intersection_sizes(
    left: Sequence[np.ndarray], right: Sequence[np.ndarray]
) -> np.ndarray:
    """Return the intersection size of each left set with each right set by multiplying incidence matrices."""
    sets = left if left is right else [*left, *right]
    set_ids = np.repeat(
        np.arange(len(sets)), [len(shingle_set) for shingle_set in sets]
    )
    shingles = np.concatenate(sets)
    order = np.argsort(shingles)
    shingles, set_ids = shingles[order], set_ids[order]

    is_first = np.ones(len(shingles), bool)
    is_first[1:] = shingles[1:] != shingles[:-1]
    min_id, max_id = (
        ufunc.reduceat(set_ids, np.flatnonzero(is_first))
        for ufunc in (np.minimum, np.maximum)
    )
    on_both_sides = (
        min_id < max_id
        if left is right
        else (min_id < len(left)) & (max_id >= len(left))
    )
    is_shared = on_both_sides[np.cumsum(is_first) - 1]
    set_ids, columns = set_ids[is_shared], np.cumsum(is_first[is_shared]) - 1
    result = np.zeros((len(left), len(right)))
    for start, end in pairwise(
        [
            *np.flatnonzero(np.diff(columns // _COLUMNS_PER_BATCH, prepend=-1)),
            len(columns),
        ]
    ):
        incidence = np.zeros(
            (len(sets), columns[end - 1] - columns[start] + 1), np.float32
        )
        incidence[set_ids[start:end], columns[start:end] - columns[start]] = 1
        result += incidence[: len(left)] @ incidence[-len(right) :].T
    if left is right:
        np.fill_diagonal(result, [len(shingle_set) for shingle_set in left])
    return result


def label_components(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label each node with the smallest node index in its connected component, given edges ``(src, dst)``."""
    roots = np.arange(n_nodes)
    while (needs_merge := roots[src] != roots[dst]).any():
        src = roots[src[needs_merge]]
        dst = roots[dst[needs_merge]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def _dedupe_sorted(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[np.concatenate([[True], values[1:] != values[:-1]])]
