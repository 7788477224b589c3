"""Pack tokenized documents into fixed-length sequences, approximately minimizing their number."""

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotledger.llm import tokens
from lotledger.llm.arrays import (
    lengths_to_offsets,
    offsets_to_run_ids,
    concat_ranges,
    slice_text_batches,
)
from lotledger.llm.frames import running_total, build_output_schema
from lotledger.llm.packing_plan import Placement, plan_packing
from lotledger.llm.workers import ship_package
from lotledger.sources.scratch import materialize_as_parquet


def tokenize_and_split(
    docs: DataFrame, tokenizer: str, end_id: int, capacity: int
) -> DataFrame:
    """Tokenize each `text`, append `end_id`, and split only documents longer than `capacity`.

    Returns one row per piece with `doc_id`, `piece` (its index), `start` (its offset in the
    document), `length` and `ids`. Null text is treated as empty and produces only `end_id`. Other
    columns are ignored.
    """

    def tokenize_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            token_ids, doc_offsets = tokens.encode(batch["text"], tokenizer, end_id)
            piece_counts = -(-np.diff(doc_offsets) // capacity)
            doc_indices = offsets_to_run_ids(lengths_to_offsets(piece_counts))
            piece_indices = concat_ranges(np.zeros_like(piece_counts), piece_counts)
            piece_offsets = np.append(
                doc_offsets[doc_indices] + piece_indices * capacity, len(token_ids)
            )
            columns = {
                "doc_id": batch["doc_id"].take(doc_indices),
                "piece": piece_indices.astype(np.int32),
                "start": piece_indices * capacity,
                "length": np.diff(piece_offsets),
                "ids": pa.ListArray.from_arrays(
                    piece_offsets, token_ids.view(np.int32)
                ),
            }
            yield pa.record_batch(columns)

    ship_package(docs.sparkSession)
    piece_schema = "piece int, start long, length long, ids array<int>"
    return docs.select("doc_id", "text").mapInArrow(
        tokenize_batches, build_output_schema(docs, ["doc_id"], piece_schema)
    )


def pack_pieces(
    pieces: DataFrame, capacity: int, n_groups: int = 512, small_fraction: float = 0.25
) -> DataFrame:
    """Assign each piece a `sequence_id` and an `offset` in that sequence, contiguous from 0.

    Lengths above `small_fraction` of the capacity are rounded up within `n_groups` groups. The plan
    is built from the length histogram, which has at most `capacity` rows, and each piece is placed
    by its rank among pieces of equal length. Ties are broken by `doc_id` and `piece`, and duplicate
    rows are packed separately. Empty input gives empty output. Existing `sequence_id` and `offset`
    columns are overwritten.
    """
    payload = pieces.drop("sequence_id", "offset")
    pieces = payload.select(F.struct("*").alias("row"), "length", "doc_id", "piece")
    pieces = materialize_as_parquet(
        pieces.withColumn("number", F.monotonically_increasing_id())
    )
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    histogram = dict(pieces.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}"
        )
    placements = np.int64(plan_packing(histogram, capacity, n_groups, small_fraction))
    columns = placements.reshape(-1, len(Placement._fields)).T
    plan = pieces.sparkSession.createDataFrame(
        pa.table(dict(zip(Placement._fields, columns)))
    )

    # Placement needs only the lengths, so token ids are shuffled just once, in the final join.
    ranked = running_total(
        pieces.drop("row"), ["length"], ["doc_id", "piece"], F.lit(1), "rank"
    )
    assignments = (
        ranked.join(F.broadcast(plan), "length")
        .withColumn("place", F.col("rank") - F.col("first_rank"))
        .where("place >= 0 AND place < n_pieces")
        .selectExpr(
            "number",
            "first_sequence + place div each AS sequence_id",
            "first_offset + place % each * length AS offset",
        )
    )
    return pieces.join(assignments, "number").select("row.*", "sequence_id", "offset")


def with_checksums(pieces: DataFrame) -> DataFrame:
    """Add `ids_crc32`, the CRC-32 of each row's `ids` encoded as little-endian 32-bit integers."""

    def compute_checksums(id_lists: pa.Array) -> pa.Array:
        return pa.array(
            [zlib.crc32(ids.values.to_numpy()) for ids in id_lists], pa.int64()
        )

    return pieces.withColumn("ids_crc32", F.arrow_udf(compute_checksums, "long")("ids"))


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Build each sequence's `ids`, with its pieces' `doc_ids` and `offsets` for attention masks."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("parts")
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(sorted_pieces)
        .select(
            "sequence_id",
            F.flatten("parts.ids").alias("ids"),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.offset").alias("offsets"),
        )
    )
