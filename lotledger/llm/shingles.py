"""Word n-gram (shingle) sets, with n-grams globally ordered by ascending frequency.

A set is keyed by its `size` and a 64-bit `fingerprint`, so duplicates share a key in any partition.
Ordering requires each n-gram's frequency, so every block of texts shuffles its n-grams to the tasks
that count their hash range, as one packed row per task. Each posting is 8 bytes: the remaining hash
bits and the set's index in the block. Only n-grams that occur at least twice are forwarded to the
block's owner task, since no others can contribute to an overlap. Each is encoded as a *term*: an
integer with its frequency bucket in the bits above its hash, so terms sort in the global order.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from lotledger.llm import arrays
from lotledger.llm.arrays import (
    TextBuffer,
    lengths_to_offsets,
    changes,
    mix64,
    slice_text_batches,
    unpack_arrays,
)
from lotledger.llm.frames import build_output_schema
from lotledger.llm.workers import ship_package
from lotledger.operators.slicing import shuffle_partitions
from lotledger.sources.scratch import materialize_as_parquet

SET_KEY = ["size", "fingerprint"]

_PLACE_BITS, _BLOCK_BITS, _HASH_BITS = 16, 24, 56
_POSITION_MASK = (1 << _PLACE_BITS) - 1
_BLOCK_BYTES = arrays.ROW_BYTES << _PLACE_BITS
_POSTINGS_PER_TASK = 1 << 20
# An n-gram is a hot key if its count reaches `_BUSY_POSTINGS`, summed over the batches where it
# occurs at least `_SEVERAL` times. Hot keys are known to be shared, so they go directly to the
# owner task. All other n-grams are counted exactly.
_SEVERAL = 3
_BUSY_POSTINGS = 1000
_MAX_BUSY = 1 << 20

_KEY_DTYPE = np.dtype([(name, "<i8") for name in SET_KEY])
# A shuffle row holds either a block's `postings`, or `terms` with the `addresses` of their sets.
# The row that a block sends directly to its owner task also holds the `keys` of its sets.
_SHUFFLE_SCHEMA = pa.schema(
    dict.fromkeys(["task", "block"], pa.int64())
    | dict.fromkeys(["postings", "keys", "addresses", "terms"], pa.binary())
)


@dataclass(frozen=True)
class ShingleSets:
    """Shingle sets for a batch of texts: set keys, n-gram hashes, and each hash's text index."""

    keys: np.ndarray
    hashes: np.ndarray
    places: np.ndarray

    @classmethod
    def of(cls, column: pa.Array, width: int) -> ShingleSets:
        """Build each text's set of distinct n-grams, lowercasing ASCII letters.

        A non-blank text with fewer than `width` words produces a single n-gram.
        """
        texts = TextBuffer.of(column)
        words, offsets = TextBuffer(texts.data.lower(), texts.bounds).words()
        word_counts = np.diff(offsets)
        # Zero-pad each text so that a short text still fills one window.
        padded = np.insert(words, np.repeat(offsets[1:], width - 1), 0)
        ngram_counts = np.maximum(word_counts - width + 1, word_counts > 0)
        starts = arrays.concat_ranges(
            offsets[:-1] + (width - 1) * np.arange(len(ngram_counts)), ngram_counts
        )
        hashes = arrays.window_hashes(padded, starts, width)
        offsets = lengths_to_offsets(ngram_counts)
        for start, end in zip(offsets.tolist(), offsets[1:].tolist()):
            hashes[start:end].sort()
        is_distinct = changes(hashes)
        is_distinct[offsets[:-1][ngram_counts > 0]] = True
        keys = np.empty(len(ngram_counts), _KEY_DTYPE)
        hashes = hashes[is_distinct]
        keys["size"] = arrays.run_sums(is_distinct, offsets)
        offsets = lengths_to_offsets(keys["size"])
        keys["fingerprint"] = arrays.run_sums(hashes.view(np.int64), offsets)
        return cls(keys, hashes, arrays.offsets_to_run_ids(offsets))


def fingerprint(docs: DataFrame, width: int) -> DataFrame:
    """Materialize each `doc_id` with its set key, plus per-batch hot key candidates (`crowding`)."""

    def fingerprint_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            sets = ShingleSets.of(batch["text"], width)
            hashes, counts = np.unique(sets.hashes, return_counts=True)
            candidate_arrays = [
                hashes[counts >= _SEVERAL].view(np.int64),
                counts[counts >= _SEVERAL],
            ]
            candidates = pa.StructArray.from_arrays(candidate_arrays, ["hash", "count"])
            # Store the candidates for the whole batch on its first row.
            candidate_lists = pa.ListArray.from_arrays(
                [0] + [len(candidates)] * len(batch), candidates
            )
            keys = {name: sets.keys[name].copy() for name in SET_KEY}
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], **keys, "crowding": candidate_lists}
            )

    ship_package(docs.sparkSession)
    added_fields = (
        "size long, fingerprint long, crowding array<struct<hash: long, count: long>>"
    )
    texts = docs.select("doc_id", "text")
    return materialize_as_parquet(
        texts.mapInArrow(
            fingerprint_batches, build_output_schema(docs, ["doc_id"], added_fields)
        )
    )


def find_shared_terms(
    docs: DataFrame, fingerprints: DataFrame, width: int, share: Fraction
) -> DataFrame:
    """Return the key and sorted `terms` of each set whose shared n-gram fraction reaches `share`.

    A set with duplicates in several blocks is returned once per block.
    """
    n_postings = fingerprints.agg(F.sum("size")).first()[0] or 0
    n_tasks = max(shuffle_partitions(docs), math.ceil(n_postings / _POSTINGS_PER_TASK))
    hot_ngrams = docs.sparkSession.sparkContext.broadcast(
        _find_frequent_ngrams(fingerprints)
    )
    shuffle_schema = from_arrow_schema(_SHUFFLE_SCHEMA)
    output_schema = "size long, fingerprint long, terms array<long>"
    # Sorting makes duplicates adjacent and keeps blocks deterministic across task retries.
    return (
        docs.select("text", F.xxhash64("text").alias("turn"))
        .sortWithinPartitions("turn")
        .mapInArrow(
            lambda batches: _emit_postings(batches, width, hot_ngrams.value, n_tasks),
            shuffle_schema,
        )
        .groupBy("task")
        .applyInArrow(lambda group: _count_postings(group, n_tasks), shuffle_schema)
        .groupBy("task")
        .applyInArrow(lambda group: _assemble_sets(group, share), output_schema)
    )


def _find_frequent_ngrams(fingerprints: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted hashes of the hot n-grams and a lower bound on the frequency of each."""
    totals = (
        fingerprints.select(F.inline("crowding"))
        .groupBy("hash")
        .agg(F.sum("count").alias("count"))
    )
    hot_ngrams = totals.where(F.col("count") >= _BUSY_POSTINGS).orderBy(
        F.desc("count"), "hash"
    )
    hashes, counts = (
        column.to_numpy() for column in hot_ngrams.limit(_MAX_BUSY).toArrow()
    )
    order = np.argsort(hashes.view(np.uint64))
    return hashes.view(np.uint64)[order], counts[order]


def _emit_postings(
    batches: Iterable[pa.RecordBatch],
    width: int,
    hot_ngrams: tuple[np.ndarray, np.ndarray],
    n_tasks: int,
) -> Iterator[pa.RecordBatch]:
    first_block = TaskContext.get().partitionId() << _BLOCK_BITS
    for block, batch in enumerate(
        slice_text_batches(batches, _BLOCK_BYTES), start=first_block
    ):
        sets = ShingleSets.of(
            batch["text"].filter(changes(batch["turn"].to_numpy())), width
        )
        frequencies = arrays.lookup_sorted(*hot_ngrams, sets.hashes, 0)
        needs_count = frequencies == 0
        hot_indices = np.flatnonzero(frequencies)
        hashes = sets.hashes[needs_count]
        set_indices = sets.places[needs_count].view(np.uint64)
        partitioned = _partition_by_task(
            (hashes >> 32) * n_tasks >> 32, postings=hashes << _PLACE_BITS | set_indices
        )
        yield _to_shuffle_batch(
            partitioned | {"block": np.full(len(partitioned["task"]), block)}
        )
        block_row = {
            "task": int(_task_for_blocks(np.array([block]), n_tasks)[0]),
            "block": block,
            "keys": sets.keys.tobytes(),
            "addresses": (block << _PLACE_BITS | sets.places[hot_indices]).tobytes(),
            "terms": _encode_terms(
                sets.hashes[hot_indices], frequencies[hot_indices]
            ).tobytes(),
        }
        yield pa.RecordBatch.from_pylist([block_row], _SHUFFLE_SCHEMA)


def _count_postings(group: pa.Table, n_tasks: int) -> pa.Table:
    """Count the postings in one hash range and send shared n-grams to owner tasks as terms."""
    has_postings = group["postings"].is_valid()
    posting_rows = group.filter(has_postings)
    task = group["task"][:1].to_numpy().view(np.uint64)
    postings = unpack_arrays(posting_rows["postings"], np.uint64)
    order = np.argsort(postings)
    run_lengths = np.diff(
        np.flatnonzero(changes(postings[order] >> _PLACE_BITS)), append=len(order)
    )
    frequencies = np.empty_like(order)
    frequencies[order] = np.repeat(run_lengths, run_lengths)

    shared_indices = np.flatnonzero(frequencies > 1)
    blocks = np.repeat(
        posting_rows["block"].to_numpy(), _counts(posting_rows["postings"], postings)
    )[shared_indices]
    postings = postings[shared_indices]
    terms = _encode_terms(
        mix64((postings >> _PLACE_BITS) + mix64(task)), frequencies[shared_indices]
    )
    addresses = blocks << _PLACE_BITS | postings.view(np.int64) & _POSITION_MASK
    term_batch = _to_shuffle_batch(
        _partition_by_task(
            _task_for_blocks(blocks, n_tasks), addresses=addresses, terms=terms
        )
    )
    return pa.Table.from_batches(
        [term_batch, *group.filter(pc.invert(has_postings)).to_batches()]
    )


def _assemble_sets(group: pa.Table, share: Fraction) -> pa.Table:
    """Reassemble the sets of the blocks owned by one task."""
    block_rows = group.filter(group["keys"].is_valid()).sort_by("block")
    keys = unpack_arrays(block_rows["keys"], _KEY_DTYPE)
    addresses, terms = (
        unpack_arrays(group[name], np.int64) for name in ("addresses", "terms")
    )
    block_indices = np.searchsorted(
        block_rows["block"].to_numpy(), addresses >> _PLACE_BITS
    )
    set_indices = lengths_to_offsets(_counts(block_rows["keys"], keys))[
        block_indices
    ] + (addresses & _POSITION_MASK)

    min_shared = -(-keys["size"] * share.numerator // share.denominator)
    candidate_indices = np.flatnonzero(
        (np.bincount(set_indices, minlength=len(keys)) >= min_shared)[set_indices]
    )
    order = candidate_indices[np.argsort(terms[candidate_indices])]
    order = order[np.argsort(set_indices[order], kind="stable")]
    # Deduplicate, since a rare hash collision can map two n-grams of a set to the same term.
    order = order[changes(set_indices[order]) | changes(terms[order])]
    candidate_sets, term_counts = np.unique(set_indices[order], return_counts=True)
    columns = {name: keys[name][candidate_sets] for name in SET_KEY}
    columns["terms"] = pa.ListArray.from_arrays(
        lengths_to_offsets(term_counts), terms[order]
    )
    return pa.table(columns).filter(term_counts >= min_shared[candidate_sets])


def _encode_terms(hashes: np.ndarray, frequencies: np.ndarray) -> np.ndarray:
    frequency_buckets = np.minimum(3 * np.log2(frequencies), 127).astype(np.uint64)
    return frequency_buckets << _HASH_BITS | hashes >> 64 - _HASH_BITS


def _task_for_blocks(blocks: np.ndarray, n_tasks: int) -> np.ndarray:
    return mix64(blocks.view(np.uint64)) % n_tasks


def _partition_by_task(tasks: np.ndarray, **columns: np.ndarray) -> dict:
    """Return one row per task, with that task's values from each column packed as bytes."""
    order = np.argsort(
        tasks.astype(np.min_scalar_type(tasks.max(initial=0))), kind="stable"
    )
    starts = np.flatnonzero(changes(tasks[order]))
    partitioned = {"task": tasks[order[starts]].view(np.int64)}
    for name, values in columns.items():
        offsets = (np.append(starts, len(order)) * values.itemsize).astype(np.int32)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values[order])]
        partitioned[name] = pa.Array.from_buffers(pa.binary(), len(starts), buffers)
    return partitioned


def _to_shuffle_batch(columns: dict) -> pa.RecordBatch:
    null_columns = {
        field.name: pa.nulls(len(columns["task"]), field.type)
        for field in _SHUFFLE_SCHEMA
    }
    return pa.record_batch(null_columns | columns, schema=_SHUFFLE_SCHEMA)


def _counts(column: pa.ChunkedArray, elements: np.ndarray) -> np.ndarray:
    """Return the number of elements packed in each row of a binary column."""
    return pc.binary_length(column).to_numpy() // elements.itemsize
