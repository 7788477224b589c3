"""Tests that consistent hashing bounds shard sizes and reassigns few rows on resharding."""

import zlib
from bisect import bisect_left
from collections import Counter

import pytest
from pyspark.sql import functions as F

from lotledger.llm import queries, sharding
from lotledger.llm.sharding import assign_shards, write_shards
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, add_conflicting_columns
from tests.support import to_multiset, collect_dicts, to_sorted_tuples


def count_rows_per_shard(rows):
    """Return the row count per shard, asserting that its slots are contiguous from 0."""
    counts = Counter()
    for shard, slot in to_sorted_tuples(rows, "shard", "slot"):
        assert slot == counts[shard]
        counts[shard] += 1
    return counts


def test_assignments_match_clockwise_ring_traversal(spark):
    df = spark.range(1003).withColumn("at", F.xxhash64("id"))
    ring = sharding._build_hash_ring(spark, 5, 4)
    node_hashes = [node_hash for node_hash, _ in ring]
    remaining_capacity = [201, 201, 201, 200, 200]
    pending_rows = sorted(
        (bisect_left(node_hashes, key_hash) % len(ring), key_hash, key)
        for key, key_hash in to_sorted_tuples(df)
    )
    expected = {}
    for hops in range(len(ring)):
        for node, _, key in pending_rows:
            _, shard = ring[(node + hops) % len(ring)]
            if key not in expected and remaining_capacity[shard]:
                remaining_capacity[shard] -= 1
                expected[key] = key, shard, hops
    assigned_rows = collect_dicts(assign_shards(df, ["id"], shards=5, virtual_nodes=4))
    assert to_sorted_tuples(assigned_rows, "id", "shard", "hops") == sorted(
        expected.values()
    )
    assert count_rows_per_shard(assigned_rows) == {
        0: 201,
        1: 201,
        2: 201,
        3: 200,
        4: 200,
    }


@pytest.mark.parametrize(("slack", "most_moved"), [(0.0, 0.14), (0.25, 0.07)])
def test_adding_shard_reassigns_few_rows(spark, slack, most_moved):
    df = spark.range(20_000)
    before, after = (
        collect_dicts(assign_shards(df, ["id"], n_shards, slack=slack))
        for n_shards in (20, 21)
    )
    assert max(count_rows_per_shard(before).values()) <= (1 + slack) * 1000
    assert (
        to_multiset(before, "id", "shard") - to_multiset(after, "id", "shard")
    ).total() < most_moved * 20_000


def test_shards_stay_balanced_with_null_key_skew(spark, tmp_path):
    df = spark.range(600).select(F.when(F.col("id") < 300, F.col("id")).alias("key"))
    df = add_conflicting_columns(df, "shard", "node", "rank", "row", "a.b")
    df = df.withColumn("map", F.create_map(F.lit(1), "key"))
    write_shards(assign_shards(df, ["key"], 7), f"{tmp_path}/shards")
    written_df = spark.read.parquet(f"{tmp_path}/shards")
    assert set(count_rows_per_shard(written_df).values()) == {85, 86}
    assert to_multiset(written_df, "key", "node", "a.b") == to_multiset(
        df, "key", "node", "a.b"
    )


def test_empty_input_returns_no_rows_and_zero_shards_raises(spark):
    assert collect_dicts(assign_shards(spark.range(0), ["id"], 3)) == []
    with pytest.raises(ValueError):
        assign_shards(spark.range(1), ["id"], 0)


def test_ring_shards_computes_edge_case_text_sizes_without_python_udfs(
    spark, tmp_path, capsys
):
    documents(spark, EDGE_CASE_TEXTS).write.parquet(f"{tmp_path}/documents.parquet")
    result_df = queries.ring_shards(spark, str(tmp_path))
    result_df.explain()
    assert "Python" not in capsys.readouterr().out
    expected_sizes = [
        (doc_id, len((text or "").encode()) + 16)
        for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ]
    assert to_sorted_tuples(result_df, "doc_id", "size") == expected_sizes
    assert set(count_rows_per_shard(result_df).values()) == {1}


def test_ring_shards_writes_full_documents_and_reports_sizes_and_checksums(
    spark, tmp_path, monkeypatch
):
    docs = documents(spark, EDGE_CASE_TEXTS * 9, doc_id=[None, 1, 1] * 33)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    monkeypatch.setattr(
        queries, "new_folder", lambda spark, purpose: f"{tmp_path}/shards"
    )
    results = collect_dicts(queries.ring_shards(spark, str(tmp_path)))
    written_rows = collect_dicts(spark.read.parquet(f"{tmp_path}/shards"))
    assert to_multiset(written_rows, *docs.columns) == to_multiset(docs, *docs.columns)
    assert set(count_rows_per_shard(written_rows).values()) == {2, 3}
    bytes_by_location = {
        (row["shard"], row["slot"]): (row["text"] or "").encode()
        for row in written_rows
    }
    expected = [
        (*location, len(text_bytes) + 16, zlib.crc32(text_bytes))
        for location, text_bytes in bytes_by_location.items()
    ]
    assert to_sorted_tuples(results, "shard", "slot", "size", "text_crc32") == sorted(
        expected
    )


def test_ring_shards_returns_no_rows_for_empty_input(spark, tmp_path):
    documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert collect_dicts(queries.ring_shards(spark, str(tmp_path))) == []


def test_equal_keys_are_colocated_unless_shard_is_full(spark):
    assigned_df = assign_shards(
        spark.range(5000).selectExpr("id % 500 AS key"), ["key"], shards=7
    )
    assert len(to_multiset(assigned_df, "key", "shard")) < 500 + 7
