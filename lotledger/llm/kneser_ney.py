"""Per-language interpolated modified Kneser-Ney language models (Chen and Goodman, 1998).

The models operate on UTF-8 bytes, so no tokenizer is needed and each context has at most 257
continuations. Each n-gram is packed into a little-endian integer, and `seed`, a hash of the
language, identifies the model it belongs to.

Spark counts all n-grams in the deduplicated texts and estimates the model without pruning. The
model is stored as a table of shards, each with a sorted array of 64-bit hashes and a parallel array
of values. An n-gram's value is its discounted probability given its context; a context's value is
its backoff weight, the probability mass reserved for the next lower order.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lotledger.llm import arrays
from lotledger.llm.arrays import (
    HashSlots,
    lengths_to_offsets,
    lookup_sorted,
    mix64,
    slice_text_batches,
    unpack_arrays,
)
from lotledger.llm.frames import build_output_schema
from lotledger.llm.workers import ship_package
from lotledger.sources.folders import Folder
from lotledger.sources.scratch import materialize_as_parquet

MAX_ORDER = 7
# Broadcast threshold in model entries (12 bytes each). Larger models stay sharded.
BROADCAST_ENTRIES = 8_000_000

# Sentinel bytes that never occur in UTF-8. Texts are left-padded with _START and end with one _END.
_START, _END = 0xFE, 0xFF
_ALPHABET_SIZE = 255
# Fallback discounts for counts of 1, 2 and 3+, used when counts of counts give no valid estimate.
_DEFAULT_DISCOUNTS = (0.5, 1.0, 1.5)

_SHARD_ENTRIES = 1 << 18
_BLOCK_BYTES = 8 << 20
_SLOT_BITS = 21
_STEP = 1 << 16
_ARRAYS_SCHEMA = "hashes binary, values binary"
_SCORES_SCHEMA = "n_predicted long, perplexity double"

# Computes per-text integer metrics for an array of texts, keyed by output column name.
Counts = Callable[[pa.Array], dict[str, np.ndarray]]


@dataclass(frozen=True)
class KneserNeyModel:
    """An n-gram model materialized as `shards`, partitioned by entry hash modulo `n_shards`."""

    shards: DataFrame
    order: int
    entries: int

    @classmethod
    def fit(cls, docs: DataFrame, order: int = 4) -> KneserNeyModel:
        """Fit the model, deduplicating `text` per `lang` so duplicates do not affect scores.

        Null text is treated as empty, and a null `lang` is treated as its own language.
        """
        if not 1 <= order <= MAX_ORDER:
            raise ValueError(f"the order must be from 1 to {MAX_ORDER}")
        ship_package(docs.sparkSession)
        texts = docs.select(
            _language_seed(), F.coalesce("text", F.lit("")).alias("text")
        ).distinct()
        partial_counts = texts.mapInArrow(
            lambda batches: _count_ngrams(batches, order),
            "seed long, gram long, count long",
        )
        ngram_counts = materialize_as_parquet(
            partial_counts.groupBy("seed", "gram").agg(F.sum("count").alias("count"))
        )
        entries = materialize_as_parquet(
            _estimate_entries(
                materialize_as_parquet(_adjusted_counts(ngram_counts, order))
            )
        )
        n_entries = entries.count()
        return cls(
            materialize_as_parquet(
                _build_sorted_shards(entries, _shard_count(n_entries))
            ),
            order,
            n_entries,
        )

    def save(self, path: str) -> None:
        self.shards.write.parquet(path)
        metadata = {"order": self.order, "entries": self.entries}
        Folder(self.shards.sparkSession, path).write_note(metadata)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> KneserNeyModel:
        return cls(spark.read.parquet(path), **Folder(spark, path).read_note())

    def score(
        self,
        docs: DataFrame,
        kept: Sequence[str],
        broadcast_entries: int = BROADCAST_ENTRIES,
        counts: Counts = lambda texts: {},
    ) -> DataFrame:
        """Return the `kept` columns and per-symbol `perplexity` of each full `text` in its `lang`.

        `n_predicted` counts the bytes plus the end marker, so perplexity is defined for empty text.
        Unknown languages use a uniform distribution. Model size only determines whether the model
        is broadcast or looked up by shard; both strategies give bit-identical results.

        Use `counts` to compute additional text metrics in the same pass. A separate Python UDF
        would double the number of worker processes, and therefore their memory usage.
        """
        ship_package(docs.sparkSession)
        docs = docs.select(*kept, _language_seed(), "text")
        order = self.order
        count_fields = [f"{name} long" for name in counts(pa.array([""]))]
        schema = build_output_schema(
            docs, kept, ", ".join([_SCORES_SCHEMA, *count_fields])
        )
        if self.entries > broadcast_entries:
            blocks = materialize_as_parquet(
                docs.mapInArrow(
                    _with_block_ids, build_output_schema(docs, ["*"], "block long")
                )
            )

            def score_block(texts: pa.Table, parts: pa.Table) -> pa.Table:
                scored_batches = _score_batches(
                    texts.to_batches(), kept, _merge_entries(parts), order, counts
                )
                return pa.Table.from_batches(scored_batches)

            entries_by_block = self._parts_needed(blocks).groupBy("block")
            return (
                blocks.groupBy("block")
                .cogroup(entries_by_block)
                .applyInArrow(score_block, schema)
            )
        broadcast_model = docs.sparkSession.sparkContext.broadcast(
            _merge_entries(self.shards.toArrow())
        )
        return docs.mapInArrow(
            lambda batches: _score_batches(
                batches, kept, broadcast_model.value, order, counts
            ),
            schema,
        )

    def _parts_needed(self, blocks: DataFrame) -> DataFrame:
        """Look up the model entries that each block of texts needs from each shard."""
        order = self.order
        n_shards = _shard_count(self.entries)

        def build_lookups(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                block_ids = batch["block"].to_numpy()
                for block_id in np.unique(block_ids):
                    required_hashes = _required_hashes(
                        batch.filter(block_ids == block_id), order
                    )
                    shard_ids, indices_by_shard = _split_by_shard(
                        required_hashes, n_shards
                    )
                    hashes = [
                        required_hashes[indices].tobytes()
                        for indices in indices_by_shard
                    ]
                    columns = {
                        "shard": shard_ids,
                        "block": [block_id] * len(shard_ids),
                        "hashes": hashes,
                    }
                    yield pa.record_batch(columns)

        def resolve_lookups(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            current_shard = None
            for row in (row for batch in batches for row in batch.to_pylist()):
                hashes = np.frombuffer(row["hashes"], np.uint64)
                if row["block"] is None:
                    current_shard = row["shard"]
                    keys = hashes
                    values = np.frombuffer(row["values"], "<f4")
                elif row["shard"] == current_shard:
                    lookup_values = lookup_sorted(keys, values, hashes, np.nan)
                    is_matched = ~np.isnan(lookup_values)
                    yield pa.record_batch(
                        {"block": [row["block"]]}
                        | _pack_entries(hashes, lookup_values, is_matched)
                    )

        # Each shard row (null `block`) sorts before its lookups, so they can be streamed one by one.
        lookups = blocks.mapInArrow(
            build_lookups, "shard long, block long, hashes binary"
        )
        lookups_and_shards = lookups.unionByName(self.shards, allowMissingColumns=True)
        sorted_rows = lookups_and_shards.repartition("shard").sortWithinPartitions(
            "shard", "block"
        )
        return sorted_rows.mapInArrow(resolve_lookups, f"block long, {_ARRAYS_SCHEMA}")


def _language_seed() -> Column:
    return F.xxhash64("lang").alias("seed")


def _shard_count(entries: int) -> int:
    return max(math.ceil(entries / _SHARD_ENTRIES), 1)


def _adjusted_counts(ngram_counts: DataFrame, order: int) -> DataFrame:
    """Return raw counts for the highest order and continuation counts for lower orders."""
    lower_orders = F.lit(list(range(1, order))).cast("array<int>")
    left_extensions = ngram_counts.withColumn("size", F.explode(lower_orders)).select(
        "seed",
        "size",
        F.expr(f"shiftright(gram, 8 * ({order} - size - 1))").alias("gram"),
    )
    grouped_by_suffix = left_extensions.distinct().groupBy(
        "seed", "size", F.shiftright("gram", 8).alias("gram")
    )
    return grouped_by_suffix.count().unionByName(
        ngram_counts.withColumn("size", F.lit(order))
    )


def _estimate_discounts(counts: DataFrame) -> DataFrame:
    """Estimate the three discounts per language and n-gram order from the counts of counts."""
    n = {k: F.count_if(F.col("count") == k) for k in range(1, 5)}
    scale = F.try_divide(n[1], n[1] + 2 * n[2])
    discounts = []
    for k, default in enumerate(_DEFAULT_DISCOUNTS, start=1):
        discount = k - (k + 1) * scale * F.try_divide(n[k + 1], n[k])
        discounts.append(
            F.when((discount > 0) & (discount < k), discount).otherwise(default)
        )
    return counts.groupBy("seed", "size").agg(F.array(*discounts).alias("discounts"))


def _estimate_entries(counts: DataFrame) -> DataFrame:
    """Estimate the `value` of each n-gram and context. The `key` layout matches `_entry_hashes`."""
    discount = F.element_at("discounts", F.least("count", F.lit(3)).cast("int"))
    context = F.expr("gram & (shiftleft(1L, 8 * (size - 1)) - 1)")
    context_window = Window.partitionBy("seed", "size", "context")
    probabilities = (
        counts.join(
            materialize_as_parquet(_estimate_discounts(counts)), ["seed", "size"]
        )
        .select(*counts.columns, discount.alias("discount"), context.alias("context"))
        .withColumns(
            {
                "share": (F.col("count") - F.col("discount"))
                / F.sum("count").over(context_window),
                "rest": F.sum("discount").over(context_window)
                / F.sum("count").over(context_window),
                "is_first": F.col("gram") == F.min("gram").over(context_window),
            }
        )
    )

    def build_entry(symbols_col: str, is_context: int, value: Column) -> Column:
        type_tag = F.shiftleft(
            (2 * F.col("size") + is_context).cast("long"), 8 * MAX_ORDER
        )
        return F.struct(
            type_tag.bitwiseOR(F.col(symbols_col)).alias("key"), value.alias("value")
        )

    backoff_weight = F.when(F.col("is_first"), F.col("rest"))
    entry_pair = F.array(
        build_entry("gram", 0, F.col("share")),
        build_entry("context", 1, backoff_weight),
    )
    return probabilities.select("seed", F.inline(entry_pair)).where(
        F.isnotnull("value")
    )


def _entry_hashes(
    seeds: np.ndarray, ngrams: np.ndarray, order: int
) -> Iterator[list[np.ndarray]]:
    """Yield the hashes of the n-gram suffixes and their contexts, from lowest order to highest."""
    for size in range(1, order + 1):
        suffixes = ngrams >> 8 * (order - size)
        contexts = suffixes & (1 << 8 * (size - 1)) - 1
        yield [
            mix64(seeds ^ (symbols | (2 * size + is_context) << 8 * MAX_ORDER))
            for is_context, symbols in enumerate((suffixes, contexts))
        ]


def _build_sorted_shards(entries: DataFrame, n_shards: int) -> DataFrame:
    def assign_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = mix64(
                (batch["seed"].to_numpy() ^ batch["key"].to_numpy()).view(np.uint64)
            )
            shard_ids = (hashes % n_shards).view(np.int64)
            values = batch["value"]
            yield pa.record_batch(
                {"shard": shard_ids, "hash": hashes.view(np.int64), "value": values}
            )

    def sort_shard(shard: pa.Table) -> pa.Table:
        hashes = shard["hash"].to_numpy().view(np.uint64)
        values = shard["value"].to_numpy()
        return pa.table(
            {"shard": shard["shard"][:1]}
            | _pack_entries(hashes, values, np.argsort(hashes))
        )

    sharded_entries = entries.mapInArrow(
        assign_shards, "shard long, hash long, value double"
    )
    return sharded_entries.groupBy("shard").applyInArrow(
        sort_shard, f"shard long, {_ARRAYS_SCHEMA}"
    )


def _pack_entries(hashes: np.ndarray, values: np.ndarray, indexer: np.ndarray) -> dict:
    hashes = hashes[indexer]
    values = values[indexer].astype("<f4")
    return {"hashes": [hashes.tobytes()], "values": [values.tobytes()]}


def _merge_entries(parts: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    hashes, first_indices = np.unique(
        unpack_arrays(parts["hashes"], np.uint64), return_index=True
    )
    return hashes, unpack_arrays(parts["values"], "<f4")[first_indices]


def _split_by_shard(
    hashes: np.ndarray, n_shards: int
) -> tuple[np.ndarray, list[np.ndarray]]:
    shard_ids = (hashes % n_shards).view(np.int64)
    sort_indices = np.argsort(shard_ids, kind="stable")
    shard_starts = np.flatnonzero(arrays.changes(shard_ids[sort_indices]))
    return shard_ids[sort_indices[shard_starts]], np.split(
        sort_indices, shard_starts[1:]
    )


def _with_block_ids(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    first_block_id = TaskContext.get().partitionId() << 32
    for block_id, batch in enumerate(
        slice_text_batches(batches, _BLOCK_BYTES), start=first_block_id
    ):
        yield batch.append_column("block", pa.repeat(block_id, len(batch)))


def _iter_ngrams(batch: pa.RecordBatch, order: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield (seeds, n-grams, per-text offsets into the n-grams) in chunks of bounded size."""
    texts = batch["text"].cast(pa.large_binary()).fill_null(b"").to_pylist()
    start_padding = bytes([_START] * (order - 1))
    end_marker = bytes([_END])
    byte_windows = arrays.sliding_uint64(
        b"".join(start_padding + text + end_marker for text in texts)
    )
    offsets = lengths_to_offsets(np.array([len(text) + 1 for text in texts]))
    seeds = batch["seed"].to_numpy().view(np.uint64)
    for chunk_start in range(0, offsets[-1], _STEP):
        clipped_offsets = np.clip(offsets, chunk_start, chunk_start + _STEP)
        counts = np.diff(clipped_offsets)
        positions = arrays.concat_ranges(
            clipped_offsets[:-1] + (order - 1) * np.arange(len(texts)), counts
        )
        yield np.repeat(seeds, counts), byte_windows[positions] & (
            1 << 8 * order
        ) - 1, clipped_offsets - chunk_start


def _count_ngrams(
    batches: Iterable[pa.RecordBatch], order: int
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate a task's n-gram counts in a fixed-size hash table, flushing it when full."""
    slots = HashSlots(_SLOT_BITS)
    table = {name: np.zeros(slots.size, np.int64) for name in ("seed", "gram", "count")}

    def flush() -> pa.RecordBatch:
        occupied_slots = np.flatnonzero(table["count"])
        partial_counts = pa.record_batch(
            {name: column[occupied_slots] for name, column in table.items()}
        )
        table["count"][occupied_slots] = 0
        slots.clear()
        return partial_counts

    for batch in slice_text_batches(batches):
        for seeds, ngrams, _ in _iter_ngrams(batch, order):
            if not slots.has_room(len(ngrams)):
                yield flush()
            slot_indices, inserted = slots.place(
                (seeds ^ ngrams) * arrays.ODD_MULTIPLIER
            )
            table["seed"][slot_indices[inserted]] = seeds[inserted].view(np.int64)
            table["gram"][slot_indices[inserted]] = ngrams[inserted].view(np.int64)
            np.add.at(table["count"], slot_indices, 1)
    yield flush()


def _required_hashes(batch: pa.RecordBatch, order: int) -> np.ndarray:
    slots, hashes = HashSlots(_SLOT_BITS), []
    for seeds, ngrams, _ in _iter_ngrams(batch, order):
        if not slots.has_room(len(ngrams)):
            slots.clear()
        _, inserted = slots.place((seeds ^ ngrams) * arrays.ODD_MULTIPLIER)
        for hash_pair in _entry_hashes(seeds[inserted], ngrams[inserted], order):
            hashes += hash_pair
    hashes = np.sort(np.concatenate(hashes))
    return hashes[arrays.changes(hashes)]


def _score_batches(
    batches: Iterable[pa.RecordBatch],
    kept: Sequence[str],
    model: tuple[np.ndarray, np.ndarray],
    order: int,
    compute_extra_counts: Counts,
) -> Iterator[pa.RecordBatch]:
    # Accumulate surprisal as integer millionths of a bit so the sum is independent of batching.
    slots = HashSlots(_SLOT_BITS)
    surprisal_cache = np.zeros(slots.size, np.int32)
    for batch in slice_text_batches(batches):
        total_surprisal, n_predicted = np.zeros((2, len(batch)), np.int64)
        for seeds, ngrams, offsets in _iter_ngrams(batch, order):
            if not slots.has_room(len(ngrams)):
                slots.clear()
            slot_indices, inserted = slots.place(
                (seeds ^ ngrams) * arrays.ODD_MULTIPLIER
            )
            likelihood = np.full(len(inserted), 1 / _ALPHABET_SIZE)
            for suffix_hashes, context_hashes in _entry_hashes(
                seeds[inserted], ngrams[inserted], order
            ):
                likelihood = (
                    lookup_sorted(*model, suffix_hashes, 0)
                    + lookup_sorted(*model, context_hashes, 1) * likelihood
                )
            surprisal_cache[slot_indices[inserted]] = np.rint(
                -1e6 * np.log2(likelihood)
            )
            total_surprisal += arrays.run_sums(surprisal_cache[slot_indices], offsets)
            n_predicted += np.diff(offsets)
        scores = {
            "n_predicted": n_predicted,
            "perplexity": np.exp2(total_surprisal / n_predicted / 1e6),
        }
        scores |= compute_extra_counts(batch["text"])
        yield pa.record_batch({name: batch[name] for name in kept} | scores)
