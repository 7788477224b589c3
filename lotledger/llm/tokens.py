"""Tokenization with the `tokenizers` library, caching the token ids of each distinct word.

A BPE tokenizer pre-tokenizes text into words and never merges across word boundaries. Texts are
therefore split at guaranteed boundaries, and each worker caches the token ids of the resulting
pieces. The output is identical to encoding the full text. Tokenizers with an unrecognized
pre-tokenization scheme bypass the cache and encode full texts.
"""

import json
import os
import string
from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from lotledger.llm.arrays import (
    HashSlots,
    TextBuffer,
    lengths_to_offsets,
    byte_class,
    concat_ranges,
    slice_text_batches,
)
from lotledger.llm.frames import build_output_schema
from lotledger.llm.workers import ship_package

_CACHE_BITS = 21
_CACHED_IDS = 1 << 23
_PIECES_AT_ONCE = 1 << 17

_VISIBLE = byte_class(range(0x21, 0x7F))
_LETTERS = byte_class(string.ascii_letters.encode())
_PUNCTUATION = byte_class(string.punctuation.encode())
# Non-ASCII whitespace starts with one of four UTF-8 lead bytes.
_NON_SPACE_LEAD_BYTES = byte_class(
    {*range(0x21, 0x7F), *range(0xC2, 0xF5)} - {0xC2, 0xE1, 0xE2, 0xE3}
)

# Pre-tokenizer that splits into contractions, letters, digits and symbols, dropping whitespace.
_WORD_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}
_WORD_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the executor-side path of a tokenizer file. `folder` defaults to TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def encode(
    texts: pa.Array, tokenizer_path: str, end_id: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated token ids, with `end_id` after each text, and per-text offsets.

    Nulls are treated as empty strings. Special token strings are encoded as ordinary text, so a
    document cannot inject a document boundary.
    """
    ids, offsets = _get_encoder(tokenizer_path).encode(texts)
    return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))


def count_tokens(
    docs: DataFrame, tokenizer_path: str, kept: Sequence[str]
) -> DataFrame:
    """Return the `kept` columns and `n_tokens`, the token count of `text` plus one end token."""

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            _, offsets = _get_encoder(tokenizer_path).encode(batch["text"])
            yield batch.select(kept).append_column(
                "n_tokens", pa.array(np.diff(offsets) + 1)
            )

    ship_package(docs.sparkSession)
    return docs.select(*kept, "text").mapInArrow(
        count_partition, build_output_schema(docs, kept, "n_tokens long")
    )


class _CachingEncoder:
    """Tokenizer wrapper with a fixed-size cache that is cleared when full."""

    def __init__(self, path: str) -> None:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.encode_special_tokens = True
        self._piecewise = _splits_into_words(json.loads(self._tokenizer.to_str()))
        self._slots = HashSlots(_CACHE_BITS)
        self._spans = np.zeros((self._slots.size, 2), np.int32)
        self._ids = np.zeros(_CACHED_IDS, "<u4")
        self._used = 0

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if not self._piecewise:
            ids, counts = self._ask_library(column.fill_null("").to_pylist())
            return ids, lengths_to_offsets(counts)
        texts = TextBuffer.of(column)
        starts = _piece_starts(texts)
        lengths = np.diff(starts, append=len(texts.data))
        keys = texts.hashes(starts, lengths)
        encoded_chunks = []
        for chunk_start in range(0, len(keys) + 1, _PIECES_AT_ONCE):
            chunk = slice(chunk_start, chunk_start + _PIECES_AT_ONCE)
            encoded_chunks.append(
                self._recall(texts.data, keys[chunk], starts[chunk], lengths[chunk])
            )
        ids, counts = map(np.concatenate, zip(*encoded_chunks))
        return ids, lengths_to_offsets(counts)[np.searchsorted(starts, texts.bounds)]

    def _recall(
        self, data: bytes, keys: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return token ids and per-piece token counts from the cache, encoding any misses."""
        if not self._slots.has_room(len(keys)) or self._used >= _CACHED_IDS:
            self._slots.clear()
            self._used = 0
        slots, misses = self._slots.place(keys)
        spans = zip(starts[misses].tolist(), lengths[misses].tolist())
        ids, counts = self._ask_library(
            [data[start : start + length].decode() for start, length in spans]
        )
        end = self._used + len(ids)
        if end > len(self._ids):
            self._ids = np.resize(self._ids, end)
        self._ids[self._used : end] = ids
        self._spans[slots[misses]] = np.column_stack(
            [self._used + lengths_to_offsets(counts)[:-1], counts]
        )
        self._used = end
        cache_offsets, counts = self._spans.take(slots, axis=0).T
        return self._ids.take(concat_ranges(cache_offsets, counts)), counts

    def _ask_library(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ids = [encoding.ids for encoding in encodings]
        return np.fromiter(chain.from_iterable(ids), "<u4"), np.fromiter(
            map(len, ids), np.int64
        )


@lru_cache(maxsize=1)
def _get_encoder(path: str) -> _CachingEncoder:
    return _CachingEncoder(path)


def _piece_starts(texts: TextBuffer) -> np.ndarray:
    """Return the start offset of each piece.

    Texts are split before a word's leading space, between a visible character and a newline, and
    between a letter and punctuation.
    """
    data = np.frombuffer(texts.data, np.uint8)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] = (data[:-1] == ord(" ")) & texts.matches(_NON_SPACE_LEAD_BYTES)[
        1:
    ]
    is_boundary[1:-1] |= texts.matches(_VISIBLE)[:-1] & (data[1:] == ord("\n"))
    is_boundary[1:-1] |= texts.matches(_LETTERS)[:-1] & texts.matches(_PUNCTUATION)[1:]
    is_boundary[texts.bounds] = True
    return np.flatnonzero(is_boundary[:-1])


def _splits_into_words(config: dict) -> bool:
    """Return whether the tokenizer config guarantees a split at every `_piece_starts` boundary."""

    def get_steps(name: str, sequence_key: str) -> list[dict]:
        return config[name].get(sequence_key, [config[name]]) if config[name] else []

    normalizers = get_steps("normalizer", "normalizers")
    pre_tokenizers = get_steps("pre_tokenizer", "pretokenizers")
    if config["model"].get("dropout") or not all(
        token["special"] for token in config["added_tokens"]
    ):
        return False
    if (
        not pre_tokenizers
        or pre_tokenizers[-1]["type"] != "ByteLevel"
        or pre_tokenizers[-1]["add_prefix_space"]
    ):
        return False
    if len(pre_tokenizers) == 1:
        return pre_tokenizers[0]["use_regex"] and not normalizers
    return pre_tokenizers[:-1] == [_WORD_SPLIT] and all(
        step in _WORD_NORMALIZERS for step in normalizers
    )
