"""Store a shard of token ids as a compressed wavelet matrix (Claude, Navarro and Ordóñez, 2015).

Bit plane 0 holds the most significant bit of every id. Each subsequent plane holds the next bit, after the ids have
been stably sorted by the previous bit. The planes both encode and index the ids: reading a position, counting an
id and locating its occurrences each take one rank or select operation per plane.

File layout (all numbers are little-endian 64-bit integers):

    magic, plane count, bits per block, token count, document count
    document ids; document start positions, followed by the token count
    per plane, the number of set bits before each block and in the whole plane
    the start offset of each block's frame, followed by the end offset of the last frame
    one Zstandard frame per block, ordered by plane

Rank and select use the directory to decompress only the blocks they need.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard

from alphaloom.llm.batches import lengths_to_offsets

MAGIC = b"WAVELET1"
BLOCK_BITS = 1 << 16


def encode_shard(
    doc_ids: np.ndarray,
    doc_bounds: np.ndarray,
    token_ids: np.ndarray,
    n_planes: int,
    block_bits: int = BLOCK_BITS,
) -> bytes:
    """Serialize documents to the shard format. All ``token_ids`` must be less than ``2 ** n_planes``."""
    compressor = zstandard.ZstdCompressor(level=1, write_checksum=True)
    block_ranks, frames = [], []
    for shift in reversed(range(n_planes)):
        bits = (token_ids & (1 << shift)) != 0
        blocks = [
            bits[start : start + block_bits]
            for start in range(0, len(bits), block_bits)
        ]
        block_ranks.append(
            lengths_to_offsets([np.count_nonzero(block) for block in blocks])
        )
        frames += [compressor.compress(np.packbits(block).data) for block in blocks]
        token_ids = np.concatenate(
            [token_ids.compress(~bits), token_ids.compress(bits)]
        )
    header = [n_planes, block_bits, len(token_ids), len(doc_ids)]
    directory = np.concatenate(
        [
            header,
            doc_ids,
            doc_bounds,
            *block_ranks,
            lengths_to_offsets([len(frame) for frame in frames]),
        ]
    )
    return b"".join([MAGIC, directory.astype("<i8").tobytes(), *frames])


class ShardReader:
    """Reader for a shard file. Positions are relative to the shard's first token."""

    def __init__(self, file: pa.NativeFile):
        if file.read(len(MAGIC)) != MAGIC:
            raise ValueError("not a wavelet shard")

        def read_int64s(count: int) -> np.ndarray:
            return np.frombuffer(file.read(8 * count), "<i8")

        self.planes, self._block_bits, self.n_tokens, n_docs = read_int64s(4).tolist()
        self._blocks = -(-self.n_tokens // self._block_bits)
        self.doc_ids = read_int64s(n_docs)
        self.doc_bounds = read_int64s(n_docs + 1)
        ones = read_int64s(self.planes * (self._blocks + 1)).reshape(self.planes, -1)
        zeros = (
            np.minimum(np.arange(self._blocks + 1) * self._block_bits, self.n_tokens)
            - ones
        )
        self._before = np.stack([zeros, ones])
        self._zeros = zeros[:, -1]
        self._frames = read_int64s(self.planes * self._blocks + 1) + file.tell()
        self._file = file
        self._decompressor = zstandard.ZstdDecompressor()

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the token ids at ``positions``."""
        token_ids = np.zeros(len(positions), np.int64)
        for plane in range(self.planes):
            ranks, next_ranks = np.split(
                self._rank(plane, np.concatenate([positions, positions + 1])), 2
            )
            token_ids = 2 * token_ids + next_ranks - ranks
            positions = np.where(
                next_ranks > ranks, self._zeros[plane] + ranks, positions - ranks
            )
        return token_ids

    def count(self, token_id: int, end: int | None = None) -> int:
        """Count the occurrences of ``token_id`` before position ``end``, by default in the whole shard."""
        return len(self._sorted_range(token_id, self.n_tokens if end is None else end))

    def occurrences(self, token_id: int) -> np.ndarray:
        """Return the positions of ``token_id`` in ascending order."""
        sorted_range = self._sorted_range(token_id, self.n_tokens)
        positions = np.arange(sorted_range.start, sorted_range.stop)
        for plane in reversed(range(self.planes)):
            bit = self._bit_of(token_id, plane)
            positions = self._select(plane, bit, positions - bit * self._zeros[plane])
        return positions

    def decode(self) -> np.ndarray:
        """Decode all token ids by inverting the sorts from the last plane to the first."""
        token_ids = np.zeros(self.n_tokens, np.min_scalar_type((1 << self.planes) - 1))
        for shift, plane in enumerate(reversed(range(self.planes))):
            bits = np.concatenate(
                [self._block(plane, block) for block in range(self._blocks)]
            )
            unsorted = np.empty_like(token_ids)
            unsorted[np.flatnonzero(~bits)] = token_ids[: self._zeros[plane]]
            unsorted[np.flatnonzero(bits)] = token_ids[self._zeros[plane] :] | (
                1 << shift
            )
            token_ids = unsorted
        return token_ids

    def _bit_of(self, token_id: int, plane: int) -> int:
        return (token_id >> (self.planes - 1 - plane)) & 1

    def _sorted_range(self, token_id: int, end: int) -> range:
        """Return the index range, after the final sort, of the occurrences of ``token_id`` before ``end``."""
        if not 0 <= token_id < 1 << self.planes:
            return range(0)
        bounds = np.array([0, end])
        for plane in range(self.planes):
            ranks = self._rank(plane, bounds)
            bounds = (
                self._zeros[plane] + ranks
                if self._bit_of(token_id, plane)
                else bounds - ranks
            )
        return range(*bounds)

    def _rank(self, plane: int, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        blocks, bit_offsets = np.divmod(positions, self._block_bits)
        ranks = self._before[1, plane, blocks]
        for block, indices in _group_indices_by_value(blocks):
            if bit_offsets[indices].any():
                ranks[indices] += np.searchsorted(
                    np.flatnonzero(self._block(plane, block)), bit_offsets[indices]
                )
        return ranks

    def _select(self, plane: int, bit: int, ranks: np.ndarray) -> np.ndarray:
        """Return the positions of the occurrences of ``bit`` with the given zero-based ``ranks``."""
        block_ranks = self._before[bit, plane]
        positions = np.empty_like(ranks)
        for block, indices in _group_indices_by_value(
            np.searchsorted(block_ranks, ranks, side="right") - 1
        ):
            bit_offsets = np.flatnonzero(self._block(plane, block) == bit)
            positions[indices] = (
                block * self._block_bits
                + bit_offsets[ranks[indices] - block_ranks[block]]
            )
        return positions

    def _block(self, plane: int, block: int) -> np.ndarray:
        frame = plane * self._blocks + block
        start, end = self._frames[frame : frame + 2].tolist()
        packed = np.frombuffer(
            self._decompressor.decompress(self._file.read_at(end - start, start)),
            np.uint8,
        )
        return np.unpackbits(
            packed,
            count=min(self._block_bits, self.n_tokens - block * self._block_bits),
        ).view(bool)


def _group_indices_by_value(values: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Pair each distinct value with the indices at which it occurs."""
    order = np.argsort(values, kind="stable")
    distinct, group_starts = np.unique(values[order], return_index=True)
    return zip(distinct.tolist(), np.split(order, group_starts[1:]))
