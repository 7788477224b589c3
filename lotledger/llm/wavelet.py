"""Wavelet matrix (Claude, Navarro and Ordóñez, 2015) over the token ids of one shard.

Token ids are encoded as indices into a shard-local alphabet. Plane 0 stores the most significant
bit of each code. The codes are then stably sorted by that bit, and the next plane stores the next
bit. Rank maps a position to the next plane and select maps it back, so lookups never need to decode
the sequence.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from lotledger.llm.arrays import lengths_to_offsets

_BLOCK_BITS = 512
_WORD_STARTS = np.arange(0, _BLOCK_BITS, 64)
_LOW_BIT_MASKS = np.array([(1 << count) - 1 for count in range(65)], np.uint64)
# Full planes are processed in chunks that fit in the CPU cache.
_STEP = 1 << 15


class BitPlane:
    """A packed bit vector with a cumulative popcount at the start of each block."""

    def __init__(self, packed: bytes, size: int) -> None:
        self.packed, self.size = packed, size
        padded = packed.ljust((size // _BLOCK_BITS + 1) * _BLOCK_BITS // 8, b"\0")
        self._blocks = np.frombuffer(padded, "<u8").reshape(-1, len(_WORD_STARTS))
        self._ones_before = lengths_to_offsets(
            np.bitwise_count(self._blocks).sum(axis=1, dtype=np.int64)
        )
        self.zeros = size - int(self._ones_before[-1])

    def bits_at(self, positions: np.ndarray) -> np.ndarray:
        words = self._blocks.ravel()[positions // 64]
        return (words >> (positions % 64).astype(np.uint64)).astype(np.int64) & 1

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        blocks, bit_offsets = np.divmod(positions, _BLOCK_BITS)
        masks = _LOW_BIT_MASKS[np.clip(bit_offsets[:, None] - _WORD_STARTS, 0, 64)]
        ones = np.bitwise_count(self._blocks[blocks] & masks).sum(
            axis=1, dtype=np.int64
        )
        return self._ones_before[blocks] + ones

    def select(self, bit: int, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the k-th occurrence of `bit` for each zero-based k in `ranks`."""
        block_ranks = self._ones_before
        if not bit:
            block_ranks = _BLOCK_BITS * np.arange(len(block_ranks)) - block_ranks
        blocks = np.searchsorted(block_ranks, ranks, "right") - 1
        unique_blocks, inverse = np.unique(blocks, return_inverse=True)
        bits = np.unpackbits(
            self._blocks[unique_blocks].view(np.uint8), bitorder="little"
        )
        positions = np.flatnonzero(bits == bit)
        offsets = np.searchsorted(
            positions, _BLOCK_BITS * np.arange(len(unique_blocks))
        )
        return (
            _BLOCK_BITS * blocks
            + positions[offsets[inverse] + ranks - block_ranks[blocks]] % _BLOCK_BITS
        )

    def descend(self, positions: np.ndarray, bits: np.ndarray | int) -> np.ndarray:
        """Map positions with the given bit values to their positions in the next plane."""
        ones = self.rank(positions)
        return np.where(bits, self.zeros + ones, positions - ones)

    def moves(self) -> Iterator[tuple[slice, np.ndarray, slice]]:
        """Yield the permutation to the next plane as (chunk, positions in chunk, target slice)."""
        bits = np.unpackbits(
            self._blocks.view(np.uint8), count=self.size, bitorder="little"
        )
        offsets = [0, self.zeros]
        for chunk in _chunk_slices(self.size):
            for bit in (0, 1):
                (positions,) = (bits[chunk] == bit).nonzero()
                yield chunk, positions, slice(
                    offsets[bit], offsets[bit] + len(positions)
                )
                offsets[bit] += len(positions)


@dataclass(frozen=True)
class WaveletMatrix:
    """A non-empty sequence of token ids. The alphabet is sorted by descending frequency."""

    alphabet: np.ndarray
    planes: list[BitPlane]

    @classmethod
    def of(cls, ids: np.ndarray) -> WaveletMatrix:
        counts = np.zeros(int(ids.max()) + 1, np.int64)
        np.add.at(counts, ids, 1)
        # Giving frequent ids small codes keeps the upper planes sparse, so they compress well.
        alphabet = np.argsort(-counts, kind="stable")[
            : np.count_nonzero(counts)
        ].astype("<u4")
        id_to_code = np.zeros(len(counts), np.min_scalar_type(len(alphabet)))
        id_to_code[alphabet] = np.arange(len(alphabet))
        codes, planes = id_to_code[ids], []
        buffer = np.empty_like(codes)
        for level in reversed(range(max(len(alphabet) - 1, 1).bit_length())):
            bit_chunks = (
                codes[chunk] & (1 << level) != 0 for chunk in _chunk_slices(len(ids))
            )
            packed = b"".join(
                np.packbits(bits, bitorder="little") for bits in bit_chunks
            )
            planes.append(BitPlane(packed, len(ids)))
            for chunk, positions, target in planes[-1].moves() if level else ():
                codes[chunk].take(positions, out=buffer[target], mode="clip")
            codes, buffer = buffer, codes
        return cls(alphabet, planes)

    def __len__(self) -> int:
        return self.planes[0].size

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the token ids at the given positions."""
        codes = np.zeros(len(positions), np.int64)
        for plane in self.planes:
            bits = plane.bits_at(positions)
            codes = 2 * codes + bits
            positions = plane.descend(positions, bits)
        return self.alphabet[codes]

    def rank(self, token_id: int, positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of `token_id` before each position."""
        if token_id not in self.alphabet:
            return np.zeros(len(positions), np.int64)
        leaf_positions = self._sorted_places(token_id, np.append(0, positions))
        return leaf_positions[1:] - leaf_positions[0]

    def occurrences(self, token_id: int) -> np.ndarray:
        """Return all positions of `token_id` in ascending order."""
        if token_id not in self.alphabet:
            return np.zeros(0, np.int64)
        positions = np.arange(*self._sorted_places(token_id, np.array([0, len(self)])))
        for plane, bit in reversed(self._path(token_id)):
            positions = plane.select(bit, positions - bit * plane.zeros)
        return positions

    def decode(self) -> np.ndarray:
        """Decode all token ids by inverting each plane's sort, from the last plane to the first."""
        codes = np.zeros(len(self), np.min_scalar_type(len(self.alphabet)))
        buffer = np.empty_like(codes)
        for level, plane in enumerate(reversed(self.planes)):
            codes[plane.zeros :] |= 1 << level
            for chunk, positions, source in plane.moves():
                buffer[chunk][positions] = codes[source]
            codes, buffer = buffer, codes
        return self.alphabet[codes]

    def _path(self, token_id: int) -> list[tuple[BitPlane, int]]:
        code = int(np.argmax(self.alphabet == token_id))
        top_bit = len(self.planes) - 1
        return [
            (plane, code >> (top_bit - depth) & 1)
            for depth, plane in enumerate(self.planes)
        ]

    def _sorted_places(self, token_id: int, positions: np.ndarray) -> np.ndarray:
        for plane, bit in self._path(token_id):
            positions = plane.descend(positions, bit)
        return positions


def _chunk_slices(size: int) -> Iterator[slice]:
    return (slice(start, start + _STEP) for start in range(0, size, _STEP))
