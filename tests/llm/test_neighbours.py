"""Tests for the learned nearest-neighbour index against brute-force search."""

import math

import numpy as np
import pytest

from lotledger.llm import neighbours, queries
from lotledger.llm.neighbours import LearnedIndex
from lotledger.llm.routing import balanced_partition
from lotledger.llm.tables import SCHEMAS, read_table
from tests.llm.corpus import add_conflicting_columns
from tests.support import collect_dicts, make_df, to_sorted_tuples


def make_clustered_vectors(n_vectors, n_clusters=20, dim=16):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(n_clusters, dim))[
        rng.integers(n_clusters, size=n_vectors)
    ]
    vectors = centres + 0.4 * rng.normal(size=(n_vectors, dim))
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def table(spark, vectors):
    return make_df(spark, SCHEMAS["embeddings"], list(enumerate(vectors))).repartition(
        3
    )


def brute_force_neighbours(vectors, query_step, k):
    """Map (query ID, rank, neighbour ID) to cosine similarity, using row indices as IDs."""
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    top_k = {}
    for query_id in range(0, len(unit_vectors), query_step):
        scores = (unit_vectors * unit_vectors[query_id]).sum(axis=1)
        ranked_ids = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable")
            if vec_id != query_id
        ]
        top_k |= {
            (query_id, rank, vec_id): scores[vec_id]
            for rank, vec_id in enumerate(ranked_ids[:k], start=1)
        }
    return top_k


def recall(results, ground_truth):
    ground_truth = {
        (query_id, vec_id): score
        for (query_id, _, vec_id), score in ground_truth.items()
    }
    hits = {
        (query_id, vec_id): score
        for query_id, _, vec_id, score in results
        if (query_id, vec_id) in ground_truth
    }
    assert hits == pytest.approx({pair: ground_truth[pair] for pair in hits}, abs=1e-14)
    return len(hits) / len(ground_truth)


def test_partition_is_balanced_with_small_edge_cut():
    vectors = make_clustered_vectors(1000)
    knn_graph = np.argsort(-vectors @ vectors.T, axis=1)[:, 1:11]
    labels = balanced_partition(vectors, knn_graph, parts=10)
    assert np.bincount(labels).max() <= 105
    assert (labels[knn_graph] != labels[:, None]).mean() < 0.25


def test_clustered_vectors_need_few_probes_with_small_training_sample(spark):
    vectors = make_clustered_vectors(4000)
    embeddings_df = table(spark, vectors.tolist())
    index = LearnedIndex.build(embeddings_df, max_sample=1000)
    query_df = embeddings_df.where("vec_id % 20 = 0")
    assert index.entries.count() == 4000
    assert index.probes <= index.router.parts / 4
    measured_recall = recall(
        to_sorted_tuples(index.search(query_df, 5)),
        brute_force_neighbours(vectors, 20, 5),
    )
    assert measured_recall >= 0.9
    assert to_sorted_tuples(index.recall(query_df, 5), "true_neighbours", "recall") == [
        (1000, measured_recall)
    ]


def test_loaded_index_returns_same_results_and_prunes_unprobed_partitions(
    spark, tmp_path
):
    vectors = make_clustered_vectors(500)
    embeddings_df = table(spark, vectors.tolist())
    index = LearnedIndex.build(embeddings_df, parts=4)
    query_df = embeddings_df.where("vec_id = 0")
    index.save(f"{tmp_path}/index")
    # Corrupt the query's least probable partition so that reading it would fail.
    unprobed_partition = index.router.most_probable(vectors[:1], 4)[0, -1]
    next(tmp_path.glob(f"index/part={unprobed_partition}/*.parquet")).write_bytes(
        b"damaged"
    )
    loaded_index = LearnedIndex.load(spark, f"{tmp_path}/index")
    assert loaded_index.probes == index.probes
    results = to_sorted_tuples(loaded_index.search(query_df, 5, probes=2))
    assert len(results) == 5 and results == to_sorted_tuples(
        index.search(query_df, 5, probes=2)
    )


def test_skewed_partition_is_split_into_cells_and_ties_break_by_lowest_id(
    spark, monkeypatch
):
    monkeypatch.setattr(neighbours, "_CELL_VALUES", 25 * 16)
    vectors = make_clustered_vectors(300)
    vectors[::3] = vectors[0]
    embeddings_df = table(spark, vectors.tolist())
    index = LearnedIndex.build(embeddings_df, parts=3)
    result_df = index.search(embeddings_df.where("vec_id % 5 = 0"), 5, probes=3)
    assert to_sorted_tuples(result_df, "query_id", "rank", "vec_id") == sorted(
        brute_force_neighbours(vectors, 5, 5)
    )


def test_search_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(
    spark,
):
    valid_vectors = [[1.0, 0.0], [1e300, 1e300], [0.0, 1e-300], [-2.0, 0.0]]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
        [1.0] * 3,
    ]
    embeddings = [
        *enumerate(valid_vectors + invalid_vectors),
        (1, valid_vectors[1]),
        (1, [-1.0, 1.0]),
        (None, [1.0, 0.0]),
    ]
    embeddings = add_conflicting_columns(
        make_df(spark, SCHEMAS["embeddings"], embeddings), "part", "score", "rank"
    )
    result_df = LearnedIndex.build(embeddings).search(
        embeddings.where("vec_id = 0 OR vec_id > 3"), 5, probes=1
    )
    expected_cosines = [pytest.approx(value) for value in (math.sqrt(0.5), 0, -1)]
    assert to_sorted_tuples(result_df) == [
        (0, rank, rank, expected_cosines[rank - 1]) for rank in (1, 2, 3)
    ]


@pytest.mark.parametrize("vectors", [[], [[1.0, 2.0]]])
def test_search_without_candidates_returns_no_rows(spark, vectors):
    embeddings_df = table(spark, vectors)
    assert (
        collect_dicts(LearnedIndex.build(embeddings_df).search(embeddings_df, 5)) == []
    )


def test_nearest_embeddings_recall_is_at_least_90_percent(spark, medium_dir):
    rows = collect_dicts(read_table(spark, medium_dir, "embeddings").sort("vec_id"))
    ground_truth = brute_force_neighbours(
        np.array([row["embedding"] for row in rows]), 50, 5
    )
    assert (
        recall(
            to_sorted_tuples(queries.nearest_embeddings(spark, medium_dir)),
            ground_truth,
        )
        >= 0.9
    )
