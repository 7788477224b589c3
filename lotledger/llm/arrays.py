"""NumPy helpers for the Arrow text batches that Spark passes to Python workers."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Per-row overhead added to the text length when sizing a slice.
ROW_BYTES = 64

_SLICE_BYTES = 1 << 19
_SHORT_SPAN = 32
_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


def byte_class(byte_values: Iterable[int]) -> bytes:
    """Build a 256-entry membership lookup table for `TextBuffer.matches`."""
    byte_values = set(byte_values)
    return bytes(byte in byte_values for byte in range(256))


_WORD_BYTES = byte_class(set(range(256)) - set(b" \t\n\v\f\r"))


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = _SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches by row into slices of about `target_bytes` of `text`, to bound memory use."""
    for batch in batches:
        row_sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy() + ROW_BYTES
        starts = np.flatnonzero(
            changes(lengths_to_offsets(row_sizes)[:-1] // target_bytes)
        )
        for start, num_rows in zip(starts, np.diff(starts, append=len(batch))):
            yield batch.slice(start, num_rows)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_run_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the run that each element belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def run_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integers in each run. Empty runs sum to 0."""
    sums = np.zeros(len(offsets) - 1, np.int64)
    non_empty = np.diff(offsets) > 0
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=np.int64)
    return sums


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + length)` into one array."""
    offsets = lengths_to_offsets(lengths)
    indices = np.repeat(starts - offsets[:-1], lengths)
    indices += np.arange(offsets[-1])
    return indices


def changes(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def lookup_sorted(
    keys: np.ndarray, values: np.ndarray, query_keys: np.ndarray, default: float
) -> np.ndarray:
    """Look up values for `query_keys` by binary search in sorted `keys`. Misses get `default`."""
    if not len(keys):
        return np.full(len(query_keys), default, values.dtype)
    indices = np.minimum(np.searchsorted(keys, query_keys), len(keys) - 1)
    return np.where(keys[indices] == query_keys, values[indices], default)


def unpack_arrays(column: pa.ChunkedArray, dtype: np.typing.DTypeLike) -> np.ndarray:
    """Decode a binary column of packed arrays into one concatenated array."""
    return np.frombuffer(b"".join(column.to_pylist()), dtype)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit values."""
    values = values ^ (values >> 30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def sliding_uint64(data: bytes) -> np.ndarray:
    """Return the little-endian uint64 at each byte offset, zero-padding past the end."""
    return np.ndarray(len(data), "<u8", data + bytes(8), strides=(1,))


@dataclass(frozen=True)
class TextBuffer:
    """Texts stored as a contiguous UTF-8 buffer with offsets. Nulls are treated as empty."""

    data: bytes
    bounds: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> TextBuffer:
        texts = column.cast(pa.large_binary()).fill_null(b"").to_pylist()
        return cls(
            b"".join(texts),
            lengths_to_offsets(np.array([len(text) for text in texts], np.int64)),
        )

    def matches(self, lookup_table: bytes) -> np.ndarray:
        """Return a boolean mask of the bytes that belong to a `byte_class`."""
        return np.frombuffer(self.data.translate(lookup_table), bool)

    def words(self) -> tuple[np.ndarray, np.ndarray]:
        """Split on ASCII whitespace and return word hashes and each text's offsets into them."""
        in_word = self.matches(_WORD_BYTES)
        is_boundary = np.append(changes(in_word), True)
        is_boundary[self.bounds] = True
        starts = np.flatnonzero(is_boundary[:-1] & in_word)
        ends = np.flatnonzero(is_boundary[1:] & in_word)
        return self.hashes(starts, ends - starts + 1), np.searchsorted(
            starts, self.bounds
        )

    def hashes(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Compute a 64-bit hash of each span. Short spans are vectorized, eight bytes at a time."""
        blocks = sliding_uint64(self.data)
        first_block = blocks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        hashes = mix64(first_block ^ (lengths.view(np.uint64) * ODD_MULTIPLIER))
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _SHORT_SPAN, 8):
            remaining = lengths[pending] - offset
            block = (
                blocks[starts[pending] + offset]
                & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
            )
            hashes[pending] = mix64(hashes[pending] ^ block)
            pending = pending[remaining > 8]
        for index in pending:
            span = self.data[starts[index] : starts[index] + lengths[index]]
            hashes[index] = xxhash.xxh3_64_intdigest(span)
        return hashes


def window_hashes(
    word_hashes: np.ndarray, starts: np.ndarray, width: int
) -> np.ndarray:
    """Hash the window of `width` consecutive word hashes at each start index."""
    num_windows = max(len(word_hashes) - width + 1, 0)
    hashes = word_hashes[:num_windows].copy()
    for offset in range(1, width):
        hashes *= ODD_MULTIPLIER
        hashes += word_hashes[offset : offset + num_windows]
    return mix64(hashes[starts])


class HashSlots:
    """Maps 64-bit hashes to fixed-size array slots by linear probing, for counting and caching."""

    def __init__(self, bits: int) -> None:
        self.size = 1 << bits
        self._shift = 64 - bits
        self._keys = np.zeros(self.size, np.uint64)
        self._taken = 0

    def has_room(self, num_keys: int) -> bool:
        return 3 * (self._taken + num_keys) <= 2 * self.size

    def clear(self) -> None:
        self._keys.fill(0)
        self._taken = 0

    def place(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Insert missing keys and return each key's slot, plus one input index per new key."""
        keys = np.maximum(keys, 1)  # 0 is reserved for empty slots.
        slots = (keys >> self._shift).view(np.int64)
        pending = np.flatnonzero(self._keys[slots] != keys)
        inserted = [pending[:0]]
        while len(pending):
            candidates = pending[self._keys[slots[pending]] == 0]
            inserted.append(
                candidates[np.unique(slots[candidates], return_index=True)[1]]
            )
            self._keys[slots[inserted[-1]]] = keys[inserted[-1]]
            pending = pending[self._keys[slots[pending]] != keys[pending]]
            slots[pending] = (slots[pending] + 1) % self.size
        self._taken += sum(map(len, inserted))
        return slots, np.concatenate(inserted)
