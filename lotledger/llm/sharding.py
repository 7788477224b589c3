"""Consistent hashing with bounded loads, based on Mirrokni, Thorup and Zadimoghaddam (2018).

Each shard has many virtual nodes on a 64-bit hash ring. A row maps to the next node clockwise from
its key's hash, and probes forward while that node's shard is full. All rows between two nodes share
a probe sequence, so placement is planned from one count per node, regardless of the number of rows.
No Python runs on the executors.
"""

import math
from collections import Counter
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotledger.llm.frames import literal_table
from lotledger.operators.slicing import shuffle_partitions
from lotledger.session import temporary_settings
from lotledger.sources.scratch import materialize_as_parquet

# The ring size and the partition count bound how much data is collected or broadcast.
MAX_NODES = 1 << 18

_LEAST, _GREATEST = -(1 << 63), (1 << 63) - 1
_ASSIGNMENT_COLUMNS = ("shard", "slot", "hops")
_COMPRESSION_CONF = {"spark.sql.parquet.compression.codec": "zstd"}


class ShardPlacement(NamedTuple):
    """An assignment of consecutively ranked rows from one node to consecutive slots in a shard."""

    node: int
    first_rank: int
    n_rows: int
    shard: int
    first_slot: int
    hops: int


_PLACEMENTS_SCHEMA = (
    "node int, first_rank long, n_rows long, shard int, first_slot long, hops int"
)


def assign_shards(
    df: DataFrame,
    key_columns: Sequence[str],
    shards: int,
    virtual_nodes: int = 128,
    slack: float = 0.0,
) -> DataFrame:
    """Add each row's `shard`, its zero-based `slot`, and the number of full nodes skipped (`hops`).

    Shard size is capped at `1 + slack` times the mean row count, rounded up. With zero slack, row
    counts differ by at most one. More slack means fewer rows move when rows or shards are added.

    Nulls are hashed like any other key. Rows with equal keys start at the same ring position but
    are placed individually, so the cap still holds; ties are broken by a hash of their primitive
    columns. Existing columns with the output names are replaced. Empty input gives empty output.
    """
    if (
        shards < 1
        or virtual_nodes < 1
        or shards * virtual_nodes > MAX_NODES
        or slack < 0
    ):
        raise ValueError(
            f"a ring needs 1 to {MAX_NODES} nodes and a slack of 0 or more"
        )
    spark = df.sparkSession
    payload = df.drop(*_ASSIGNMENT_COLUMNS)
    ring = _build_hash_ring(spark, shards, virtual_nodes)
    quoted_columns = {
        f"`{name.replace('`', '``')}`": dtype for name, dtype in payload.dtypes
    }
    primitive_columns = [
        name
        for name, dtype in quoted_columns.items()
        if "<" not in dtype and dtype != "variant"
    ]
    hashed = df.select(
        F.struct(*quoted_columns).alias("row"),
        F.xxhash64(*key_columns).alias("point"),
        F.xxhash64(F.lit("tie"), *primitive_columns).alias("tie"),
    )
    ranked, row_counts = _rank_within_nodes(
        _with_next_node(hashed, [node_hash for node_hash, _ in ring])
    )
    capacities = _shard_capacities(sum(row_counts.values()), shards, slack)
    placements = literal_table(
        spark,
        plan_placements([shard for _, shard in ring], row_counts, capacities),
        _PLACEMENTS_SCHEMA,
    )

    offset = F.col("rank") - F.col("first_rank")
    return (
        ranked.join(F.broadcast(placements), "node")
        .where((offset >= 0) & (offset < F.col("n_rows")))
        .select("row.*", "shard", (F.col("first_slot") + offset).alias("slot"), "hops")
    )


def write_shards(assigned: DataFrame, path: str) -> None:
    """Write each shard to a `shard=N` Parquet partition, with file names sorted in slot order."""
    partitioned = assigned.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    partitioned.write.partitionBy("shard").parquet(path)


def plan_placements(
    node_shards: Sequence[int], row_counts: dict[int, int], capacities: Sequence[int]
) -> list[ShardPlacement]:
    """Assign each node's rows to shards, probing one hop per round so nearer rows take priority."""
    loads, placements = [0] * len(capacities), []
    pending, hops = dict(sorted(row_counts.items())), 0
    while pending:
        for node, remaining in pending.items():
            shard = node_shards[(node + hops) % len(node_shards)]
            if n_placed := min(remaining, capacities[shard] - loads[shard]):
                placements.append(
                    ShardPlacement(
                        node,
                        row_counts[node] - remaining,
                        n_placed,
                        shard,
                        loads[shard],
                        hops,
                    )
                )
                loads[shard] += n_placed
                pending[node] -= n_placed
        pending, hops = {
            node: remaining for node, remaining in pending.items() if remaining
        }, hops + 1
    return placements


def _rank_within_nodes(df: DataFrame) -> tuple[DataFrame, dict[int, int]]:
    """Return the rows with their `rank` within each node, and the row count per node.

    Rows may contain full texts, so they are shuffled and materialized only once, and numbered
    within range partitions.
    """
    spark = df.sparkSession
    sort_columns = ("node", "point", "tie")
    # Salt duplicate rows with their source partition id, which is stable across task retries.
    salted = df.withColumn("origin", F.spark_partition_id())
    partitioned = salted.repartitionByRange(
        shuffle_partitions(df), *sort_columns, "origin"
    )
    partition_id = F.spark_partition_id()
    row_id = F.monotonically_increasing_id()
    numbered = partitioned.sortWithinPartitions(*sort_columns).withColumns(
        {"part": partition_id, "number": row_id}
    )
    with temporary_settings(spark, _COMPRESSION_CONF):
        materialized = materialize_as_parquet(
            numbered.select("row", "node", "part", "number")
        )

    partition_stats = materialized.groupBy("node", "part").agg(
        F.min("number"), F.count("*")
    )
    row_counts, rank_offsets = Counter(), []
    for node, partition_id, first_row_id, n_rows in sorted(partition_stats.collect()):
        rank_offsets.append((node, partition_id, row_counts[node] - first_row_id))
        row_counts[node] += n_rows
    rank_offsets = literal_table(spark, rank_offsets, "node int, part int, shift long")
    with_offsets = materialized.join(F.broadcast(rank_offsets), ["node", "part"])
    return with_offsets.withColumn("rank", F.col("number") + F.col("shift")), row_counts


def _shard_capacities(total_rows: int, shards: int, slack: float) -> list[int]:
    if slack:
        return [math.ceil((1 + slack) * total_rows / shards)] * shards
    return [
        total_rows // shards + (shard < total_rows % shards) for shard in range(shards)
    ]


def _build_hash_ring(
    spark: SparkSession, shards: int, virtual_nodes: int
) -> list[tuple[int, int]]:
    """Return each node's `(hash, shard)` in ring order. Hashes do not depend on the ring size."""
    shard = F.expr(f"id div {virtual_nodes}")
    replica = F.col("id") % virtual_nodes
    nodes = spark.range(shards * virtual_nodes).select(
        F.xxhash64(shard, replica), shard
    )
    return sorted(map(tuple, nodes.collect()))


def _with_next_node(df: DataFrame, node_hashes: list[int]) -> DataFrame:
    """Add the first `node` at or after each `point`, via a range join bucketed on the high bits."""
    lows = [_LEAST, *(node_hash + 1 for node_hash in node_hashes)]
    highs = [*node_hashes, _GREATEST]
    hash_ranges = [
        (node % len(node_hashes), *bounds)
        for node, bounds in enumerate(zip(lows, highs))
    ]
    hash_ranges = [(node, low, high) for node, low, high in hash_ranges if low <= high]
    shift = 64 - len(node_hashes).bit_length()
    buckets = F.sequence(F.shiftright("low", shift), F.shiftright("high", shift))
    ranges_df = literal_table(
        df.sparkSession, hash_ranges, "node int, low long, high long"
    )
    return (
        df.withColumn("cell", F.shiftright("point", shift))
        .join(F.broadcast(ranges_df.withColumn("cell", F.explode(buckets))), "cell")
        .where(F.col("point").between(F.col("low"), F.col("high")))
        .select(*df.columns, "node")
    )
