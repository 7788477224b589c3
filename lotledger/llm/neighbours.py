"""Cosine nearest-neighbour search over learned partitions (Dong, Indyk, Razenshteyn, Wagner, 2020).

The k-NN graph of a sample is split into balanced partitions, and a small classifier is trained to
extend them to the whole space. Each vector is assigned to its most probable partition. A query
probes its top partitions and ranks their vectors by exact cosine similarity.

Null ids, null or zero vectors, vectors with null or non-finite components, and vectors not of the
most common dimension are excluded. Rows that share an id are deduplicated by highest score.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotledger.llm.arrays import changes
from lotledger.llm.frames import literal_table
from lotledger.llm.routing import Router, balanced_partition, count_edges_to_parts
from lotledger.llm.workers import ship_package
from lotledger.operators.relational import get_top_n_per_key
from lotledger.sources.folders import Folder
from lotledger.sources.scratch import materialize_as_parquet

_GRAPH_DEGREE = 10
_MAX_PARTS = 1024
# One in this many sample vectors is held out to tune the number of probes per query.
_HOLDOUT_STRIDE = 5
# Approximate vector components per task on each side (queries, entries), regardless of skew.
_CELL_VALUES = 1 << 21
_MAX_SCORES_PER_BATCH = 1 << 20
# Maximum difference between the matrix product used to select candidates and their final cosines.
_ROUNDING_TOLERANCE = 1e-12
_ENTRIES_SCHEMA = "vec_id long, embedding array<double>, part int"
_NEIGHBOURS_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


@dataclass(frozen=True)
class LearnedIndex:
    """An approximate nearest-neighbour index: partitioned `entries`, a router and a probe count."""

    entries: DataFrame
    router: Router
    probes: int

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        parts: int | None = None,
        recall: float = 0.93,
        max_sample: int = 20_000,
    ) -> LearnedIndex:
        """Index every `vec_id` and `embedding`, training on at most `max_sample` vectors.

        `parts` defaults to the square root of the sample size. The probe count is tuned on held-out
        vectors to reach the target `recall` with a margin of two standard errors. Clustered vectors
        need few probes, while uniformly distributed vectors need many.
        """
        ship_package(vectors.sparkSession)
        valid_vectors = materialize_as_parquet(_filter_valid_vectors(vectors))
        width_counts = valid_vectors.groupBy(F.size("embedding").alias("width")).count()
        most_common = width_counts.orderBy(F.desc("count"), "width").first()
        width = most_common.width if most_common else 1
        valid_vectors = valid_vectors.where(F.size("embedding") == width)

        distinct_embeddings = valid_vectors.select("embedding").distinct()
        sample_table = (
            distinct_embeddings.orderBy(F.xxhash64("embedding"))
            .limit(max_sample)
            .toArrow()
        )
        sample = (
            _to_unit_vectors(sample_table["embedding"], width)
            if most_common
            else np.ones((1, 1))
        )
        router, probes = _train_router(
            vectors.sparkSession, sample.astype(np.float32), parts, recall
        )
        return cls(_route_vectors(valid_vectors, router, 1), router, probes)

    def save(self, path: str) -> None:
        """Write the index to a new directory, partitioned by `part` for partition pruning."""
        self.entries.hint("rebalance", "part").write.partitionBy("part").parquet(path)
        metadata = {
            "layers": [layer.tolist() for layer in self.router.layers],
            "probes": self.probes,
        }
        Folder(self.entries.sparkSession, path).write_note(metadata)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LearnedIndex:
        ship_package(spark)
        metadata = Folder(spark, path).read_note()
        router = Router([np.array(layer, np.float32) for layer in metadata["layers"]])
        return cls(
            spark.read.schema(_ENTRIES_SCHEMA).parquet(path), router, metadata["probes"]
        )

    def search(
        self, queries: DataFrame, count: int, probes: int | None = None
    ) -> DataFrame:
        """Find the `count` nearest neighbours of each query (`vec_id`, `embedding`).

        Returns `query_id`, `rank`, `vec_id` and `score`. Matches on the query's own id are excluded,
        and ties are broken by smallest id. Queries with fewer than `count` results fall back to
        probing all partitions. Other columns are ignored; empty input gives empty output.
        """
        queries = materialize_as_parquet(
            _filter_valid_vectors(queries).where(
                F.size("embedding") == self.router.width
            )
        )
        probes = min(probes or self.probes, self.router.parts)
        results = materialize_as_parquet(self._visit(queries, count, probes))
        complete_ids = results.where(F.col("rank") == count).select("query_id")
        incomplete_queries = materialize_as_parquet(
            queries.join(complete_ids.toDF("vec_id"), "vec_id", "anti")
        )
        if incomplete_queries.isEmpty():
            return results
        fallback_results = self._visit(incomplete_queries, count, self.router.parts)
        return results.join(complete_ids, "query_id", "semi").unionByName(
            fallback_results
        )

    def recall(self, queries: DataFrame, count: int) -> DataFrame:
        """Return one row with the brute-force `true_neighbours` count and the `recall` of `search`."""
        ground_truth = self.search(queries, count, self.router.parts).select(
            "query_id", "vec_id"
        )
        joined = ground_truth.join(
            self.search(queries, count), ground_truth.columns, "left"
        )
        return joined.agg(
            F.count("*").alias("true_neighbours"),
            F.try_divide(F.count("rank"), F.count("*")).alias("recall"),
            F.lit(self.probes).alias("probes"),
            F.lit(self.router.parts).alias("parts"),
        )

    def _visit(self, queries: DataFrame, count: int, probes: int) -> DataFrame:
        """Search each probed partition, salting oversized partitions into a grid of cells."""
        routed_queries = _route_vectors(queries, self.router, probes)
        width = self.router.width
        query_splits = _cuts(routed_queries, width)
        entries = self.entries.where(F.col("part").isin(list(query_splits)))
        grids = [
            (part, query_splits[part], n_columns)
            for part, n_columns in _cuts(entries, width).items()
        ]
        grids = literal_table(
            queries.sparkSession, grids, "part int, n_row int, n_column int"
        )

        def assign_cells(
            df: DataFrame, salt_axis: str, replicate_axis: str
        ) -> DataFrame:
            return df.join(F.broadcast(grids), "part").select(
                *df.columns,
                F.pmod(F.hash("vec_id", "embedding"), f"n_{salt_axis}").alias(
                    salt_axis
                ),
                F.explode(F.sequence(F.lit(0), F.col(f"n_{replicate_axis}") - 1)).alias(
                    replicate_axis
                ),
            )

        cell_keys = ["part", "row", "column"]
        query_cells = assign_cells(routed_queries, "row", "column")
        entry_cells = assign_cells(entries, "column", "row")
        candidates = query_cells.groupBy(*cell_keys).cogroup(
            entry_cells.groupBy(*cell_keys)
        )
        candidates = candidates.applyInArrow(
            lambda queries, entries: _search_cell(queries, entries, count, width),
            "query_id long, vec_id long, score double",
        )
        best_scores = candidates.groupBy("query_id", "vec_id").agg(
            F.max("score").alias("score")
        )
        ranked = get_top_n_per_key(
            best_scores, ["query_id"], [F.desc("score"), "vec_id"], count, "rank"
        )
        return ranked.select("query_id", "rank", "vec_id", "score")


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    def is_finite(value: Column) -> Column:
        return F.abs(value) < math.inf

    typed_vectors = vectors.select(
        F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")
    )
    is_finite_nonzero = F.forall("embedding", is_finite) & F.exists(
        "embedding", lambda x: x != 0
    )
    return typed_vectors.where(F.isnotnull("vec_id") & is_finite_nonzero).distinct()


def _to_unit_vectors(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    vectors = pc.list_flatten(column).to_numpy().reshape(-1, width)
    # Scaling by a power of two is exact and prevents overflow or underflow when squaring.
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    return vectors / np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))


def _train_router(
    spark: SparkSession, sample: np.ndarray, parts: int | None, recall: float
) -> tuple[Router, int]:
    """Return a trained router and the probe count needed to reach `recall` on a holdout set."""
    n_holdout = len(sample) // _HOLDOUT_STRIDE
    holdout = sample[:n_holdout]
    train = sample[n_holdout:]
    parts = min(parts or math.isqrt(len(train)), len(train), _MAX_PARTS)
    graph = _build_knn_graph(spark, train)
    labels = balanced_partition(train, graph, parts)
    router = Router.fit(train, count_edges_to_parts(labels, graph, parts))
    if n_holdout <= _GRAPH_DEGREE:
        return router, parts
    # Both endpoints of these edges are unseen in training, like nearly all rows of a large table.
    ranked_parts = router.most_probable(holdout, parts)
    neighbour_parts = ranked_parts[_build_knn_graph(spark, holdout)[:, :2], 0]
    probe_ranks = np.take_along_axis(
        np.argsort(ranked_parts, axis=1), neighbour_parts, axis=1
    )
    margin = 2 * math.sqrt(recall * (1 - recall) / probe_ranks.size)
    return (
        router,
        int(np.quantile(probe_ranks, min(recall + margin, 1), method="higher")) + 1,
    )


def _build_knn_graph(spark: SparkSession, sample: np.ndarray) -> np.ndarray:
    """Return each vector's neighbour indices in a bounded sample, nearest first, excluding itself."""
    degree = min(_GRAPH_DEGREE, len(sample) - 1)
    broadcast_sample = spark.sparkContext.broadcast(sample)
    block_size = max(_MAX_SCORES_PER_BATCH // len(sample), 1)

    def find_neighbours(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for start in (start for batch in batches for start in batch["id"].to_pylist()):
            distances = (
                -broadcast_sample.value[start : start + block_size]
                @ broadcast_sample.value.T
            )
            np.fill_diagonal(distances[:, start:], np.inf)
            neighbours = np.argpartition(distances, degree, axis=1)[:, :degree]
            sort_indices = np.argsort(
                np.take_along_axis(distances, neighbours, axis=1), axis=1
            )
            neighbours = np.take_along_axis(neighbours, sort_indices, axis=1)
            yield pa.record_batch({"first": [start], "nearest": [neighbours.tobytes()]})

    block_starts = spark.range(0, len(sample), block_size)
    blocks = sorted(
        block_starts.mapInArrow(find_neighbours, "first long, nearest binary").collect()
    )
    broadcast_sample.unpersist()
    edges = np.frombuffer(b"".join(block.nearest for block in blocks), np.int64)
    return edges.reshape(len(sample), degree)


def _route_vectors(vectors: DataFrame, router: Router, probes: int) -> DataFrame:
    """Materialize each vector's top `probes` partitions and return one row per vector and `part`."""

    @F.arrow_udf("array<int>")
    def route(embeddings: pa.Array) -> pa.Array:
        parts = router.most_probable(
            _to_unit_vectors(embeddings, router.width), probes
        ).astype(np.int32)
        return pa.ListArray.from_arrays(
            probes * np.arange(len(parts) + 1), parts.ravel()
        )

    routed_vectors = materialize_as_parquet(
        vectors.withColumn("part", route("embedding"))
    )
    return routed_vectors.withColumn("part", F.explode("part"))


def _cuts(routed_vectors: DataFrame, width: int) -> dict[int, int]:
    counts = routed_vectors.groupBy("part").count().collect()
    return {part: math.ceil(count * width / _CELL_VALUES) for part, count in counts}


def _search_cell(
    queries: pa.Table, entries: pa.Table, count: int, width: int
) -> pa.Table:
    """Find each query's nearest neighbours within one grid cell."""
    if not len(queries) or not len(entries):
        return _NEIGHBOURS_SCHEMA.empty_table()
    entries = entries.sort_by("vec_id")
    entry_ids, entry_vectors = entries["vec_id"].to_numpy(), _to_unit_vectors(
        entries["embedding"], width
    )
    query_ids = queries["vec_id"].to_numpy()
    query_vectors = _to_unit_vectors(queries["embedding"], width)
    # Over-fetch so rows with duplicate ids cannot displace other ids from the results.
    count += len(entry_ids) - len(np.unique(entry_ids))
    # Ties favour smaller ids, so keep the first `count` identical vectors, plus one for a self-match.
    eligible_indices = _first_n_per_label(
        np.unique(entry_vectors, axis=0, return_inverse=True)[1].ravel(), count + 1
    )
    entry_ids, entry_vectors, count = (
        entry_ids[eligible_indices],
        entry_vectors[eligible_indices],
        min(count, len(eligible_indices)),
    )
    results = []
    block_size = max(_MAX_SCORES_PER_BATCH // len(entry_ids), 1)
    for start in range(0, len(query_vectors), block_size):
        block, block_ids = (
            query_vectors[start : start + block_size],
            query_ids[start : start + block_size],
        )
        scores = np.where(
            block_ids[:, None] == entry_ids, -np.inf, block @ entry_vectors.T
        )
        threshold = np.partition(scores, -count, axis=1)[:, [-count]]
        rows, columns = np.nonzero(
            (scores >= threshold - _ROUNDING_TOLERANCE) & (scores > -np.inf)
        )
        pair_batches = np.array_split(
            np.arange(len(rows)), len(rows) * width // _MAX_SCORES_PER_BATCH + 1
        )
        exact_scores = np.concatenate(
            [
                (block[rows[idx]] * entry_vectors[columns[idx]]).sum(axis=1)
                for idx in pair_batches
            ]
        )
        sort_indices = np.lexsort((entry_ids[columns], -exact_scores))
        top_indices = sort_indices[_first_n_per_label(rows[sort_indices], count)]
        neighbours = [
            block_ids[rows[top_indices]],
            entry_ids[columns[top_indices]],
            exact_scores[top_indices],
        ]
        results.append(pa.table(neighbours, schema=_NEIGHBOURS_SCHEMA))
    return pa.concat_tables(results).combine_chunks()


def _first_n_per_label(labels: np.ndarray, count: int) -> np.ndarray:
    """Return the indices of the first `count` occurrences of each label."""
    sort_indices = np.argsort(labels, kind="stable")
    positions = np.arange(len(labels))
    return sort_indices[
        positions - np.maximum.accumulate(positions * changes(labels[sort_indices]))
        < count
    ]
