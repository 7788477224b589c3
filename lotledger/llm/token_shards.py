"""Store a tokenized corpus as binary shards that can be searched without decoding.

A directory holds `shard-*.wm` files and a Parquet `manifest`, written last, that records each
file's offset in the global token stream. A file starts with the magic bytes `WAVELET1`, followed by
zstandard frames with 8-byte length prefixes: the documents, the alphabet, and the bit planes of a
wavelet matrix. Integers are little-endian, and frames include checksums.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotledger.llm import tokens
from lotledger.llm.arrays import lengths_to_offsets, slice_text_batches
from lotledger.llm.frames import running_total
from lotledger.llm.wavelet import BitPlane, WaveletMatrix
from lotledger.llm.workers import (
    create_output_folder,
    open_file,
    publish_file,
    ship_package,
)
from lotledger.operators.slicing import shuffle_partitions
from lotledger.sources.folders import Folder
from lotledger.sources.scratch import materialize_as_parquet

_MAGIC = b"WAVELET1"
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("n_tokens", "<i8")])
_WRITE_RESULT_SCHEMA = (
    "task int, part int, file string, n_documents long, n_tokens long"
)
_MANIFEST_SCHEMA = "file string, n_documents long, n_tokens long, start long"


@dataclass(frozen=True)
class Shard:
    """The contents of one shard file: consecutive documents and a wavelet matrix of token ids."""

    documents: np.ndarray
    matrix: WaveletMatrix

    @property
    def doc_ids(self) -> pa.Array:
        return pa.array(self.documents["doc_id"].copy(), mask=~self.documents["has_id"])

    @property
    def bounds(self) -> np.ndarray:
        return lengths_to_offsets(self.documents["n_tokens"])

    def write(self, uri: str) -> None:
        compressor = zstandard.ZstdCompressor(level=1, write_checksum=True)
        sections = [self.documents.tobytes(), self.matrix.alphabet.tobytes()]
        sections += [plane.packed for plane in self.matrix.planes]
        with publish_file(uri) as file:
            file.write(_MAGIC)
            for frame in map(compressor.compress, sections):
                file.write(len(frame).to_bytes(8, "little") + frame)

    @classmethod
    def read(cls, uri: str) -> Shard:
        sections = []
        with open_file(uri) as file:
            if file.read(len(_MAGIC)) != _MAGIC:
                raise ValueError(f"{uri} is no token shard")
            while length_prefix := file.read(8):
                sections.append(
                    zstandard.decompress(
                        file.read(int.from_bytes(length_prefix, "little"))
                    )
                )
        documents = np.frombuffer(sections[0], _DOCUMENT_DTYPE)
        planes = [
            BitPlane(packed, int(documents["n_tokens"].sum()))
            for packed in sections[2:]
        ]
        return cls(documents, WaveletMatrix(np.frombuffer(sections[1], "<u4"), planes))


class TokenShards:
    """A directory of token shards. Each query runs as a Spark job over the shard files."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        ship_package(spark)
        self.folder = Folder(spark, path).uri.rstrip("/")
        self.manifest = spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{path}/manifest")

    @classmethod
    def write(
        cls,
        docs: DataFrame,
        path: str,
        tokenizer_path: str,
        end_id: int,
        shard_tokens: int = 1 << 22,
    ) -> TokenShards:
        """Tokenize each `text`, append `end_id` and write to a new directory in `doc_id` order.

        A shard closes after the document that brings it to `shard_tokens`, so documents are never
        split. A null text is treated as empty. Null ids sort first, ties on `doc_id` are broken by
        a hash of the text, and duplicate rows are all written. Other columns are ignored. Empty
        input produces no shard files.
        """
        spark = docs.sparkSession
        ship_package(spark)
        output_dir = create_output_folder(spark, path)

        def write_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            partition_id = TaskContext.get().partitionId()
            for shard_index, shard in enumerate(
                _build_shards(batches, tokenizer_path, end_id, shard_tokens)
            ):
                file_name = f"shard-{partition_id:06d}-{shard_index:04d}.wm"
                shard.write(f"{output_dir}/{file_name}")
                row = {
                    "task": np.int32([partition_id]),
                    "part": np.int32([shard_index]),
                    "file": [file_name],
                }
                row |= {
                    "n_documents": [len(shard.documents)],
                    "n_tokens": [len(shard.matrix)],
                }
                yield pa.record_batch(row)

        # A total sort order makes writes idempotent: a retried task produces the same files.
        sorted_docs = (
            docs.select(
                F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("tie")
            )
            .repartitionByRange(shuffle_partitions(docs), "doc_id", "tie")
            .sortWithinPartitions("doc_id", "tie")
        )
        write_results = materialize_as_parquet(
            sorted_docs.mapInArrow(write_partition, _WRITE_RESULT_SCHEMA)
        )
        manifest = running_total(
            write_results, [], ["task", "part"], F.col("n_tokens"), "start"
        )
        manifest.drop("task", "part").write.parquet(f"{path}/manifest")
        return cls(spark, path)

    def documents(self) -> DataFrame:
        """Return each document's `doc_id`, `start` offset in the token stream, and token `ids`."""

        def decode_documents(shard: Shard, shard_start: int) -> dict:
            token_ids = pa.ListArray.from_arrays(
                shard.bounds, shard.matrix.decode().view(np.int32)
            )
            return {
                "doc_id": shard.doc_ids,
                "start": shard_start + shard.bounds[:-1],
                "ids": token_ids,
            }

        return self.scan(decode_documents, "doc_id long, start long, ids array<int>")

    def between(self, start: int, end: int) -> DataFrame:
        """Return the `token` at each `position` in [start, end), reading only overlapping shards."""

        def read_range(shard: Shard, shard_start: int) -> dict:
            positions = np.arange(
                max(start, shard_start), min(end, shard_start + len(shard.matrix))
            )
            token_ids = shard.matrix.access(positions - shard_start)
            return {"position": positions, "token": token_ids.view(np.int32)}

        overlaps = (F.col("start") < end) & (F.col("start") + F.col("n_tokens") > start)
        return self.scan(read_range, "position long, token int", overlaps)

    def counts(self, token_ids: Sequence[int]) -> DataFrame:
        """Count the `occurrences` of each `token` in `token_ids`."""
        token_ids = sorted(set(token_ids))

        def count_occurrences(shard: Shard, shard_start: int) -> dict:
            token_counts = [
                shard.matrix.rank(token, shard.bounds[-1:])[0] for token in token_ids
            ]
            return {"token": np.int32(token_ids), "occurrences": np.int64(token_counts)}

        shard_counts = self.scan(count_occurrences, "token int, occurrences long")
        return shard_counts.groupBy("token").agg(
            F.sum("occurrences").alias("occurrences")
        )

    def occurrences(self, token: int) -> DataFrame:
        """Return each `position` of a token, with its `doc_id` and `offset` in that document."""

        def find_occurrences(shard: Shard, shard_start: int) -> dict:
            positions = shard.matrix.occurrences(token)
            doc_offsets = shard.bounds
            doc_indices = np.searchsorted(doc_offsets, positions, "right") - 1
            doc_ids = shard.doc_ids.take(doc_indices)
            token_offsets = positions - doc_offsets[doc_indices]
            return {
                "position": shard_start + positions,
                "doc_id": doc_ids,
                "offset": token_offsets,
            }

        return self.scan(find_occurrences, "position long, doc_id long, offset long")

    def scan(
        self,
        map_shard: Callable[[Shard, int], dict],
        schema: str,
        predicate: Column | str = "true",
    ) -> DataFrame:
        """Return the columns produced by `map_shard(shard, shard_start)` for each shard.

        Only shards whose manifest row matches `predicate` are read. Reads run on the executors.
        """
        shard_dir = self.folder

        def scan_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row in batch.to_pylist():
                    shard = Shard.read(f"{shard_dir}/{row['file']}")
                    yield pa.record_batch(map_shard(shard, row["start"]))

        files = self.manifest.where(predicate).repartition(
            shuffle_partitions(self.manifest)
        )
        return files.mapInArrow(scan_partition, schema)


def _build_shards(
    batches: Iterable[pa.RecordBatch],
    tokenizer_path: str,
    end_id: int,
    shard_tokens: int,
) -> Iterator[Shard]:
    documents, token_ids, n_tokens = [], [], 0
    for batch in slice_text_batches(batches):
        encoded, offsets = tokens.encode(batch["text"], tokenizer_path, end_id)
        for doc_id, start, end in zip(
            batch["doc_id"].to_pylist(), offsets, offsets[1:]
        ):
            documents.append((doc_id or 0, doc_id is not None, end - start))
            token_ids.append(encoded[start:end])
            n_tokens += end - start
            if n_tokens >= shard_tokens:
                yield Shard(
                    np.array(documents, _DOCUMENT_DTYPE),
                    WaveletMatrix.of(np.concatenate(token_ids)),
                )
                documents, token_ids, n_tokens = [], [], 0
    if documents:
        yield Shard(
            np.array(documents, _DOCUMENT_DTYPE),
            WaveletMatrix.of(np.concatenate(token_ids)),
        )
