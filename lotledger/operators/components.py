"""Connected components of an undirected graph.

Implements the alternating large-star/small-star algorithm from Kiveris et al., "Connected
Components in MapReduce and Beyond" (2014). It converges in few iterations even on long chains, and
the number of edges never grows. An edge always points from a `node` to a smaller `parent`.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotledger.sources.scratch import materialize_as_parquet


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Label each `node` in a two-column edge list with the smallest node in its `component`."""
    node_cols = edge_list.columns
    edges = materialize_as_parquet(
        _normalize_edges(edge_list.select(F.greatest(*node_cols), F.least(*node_cols)))
    )
    while not _is_star_forest(edges):
        edges = materialize_as_parquet(_large_star(_small_star(edges)))
    roots = edges.select(F.col("parent").alias("node"), "parent").distinct()
    return edges.unionByName(roots).withColumnRenamed("parent", "component")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other parents to its smallest parent."""
    joined_df = edges.join(_least_parents(edges), "node")
    child = F.when(F.col("parent") == F.col("least"), F.col("node")).otherwise(
        F.col("parent")
    )
    return _normalize_edges(joined_df.select(child, "least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's children to its smallest parent."""
    joined_df = edges.join(
        _least_parents(edges).toDF("parent", "least"), "parent", "left"
    )
    return _normalize_edges(joined_df.select("node", F.coalesce("least", "parent")))


def _least_parents(edges: DataFrame) -> DataFrame:
    """Return the smallest parent of each node.

    Spark splits a skewed join partition only if both sides are shuffled for that join. Grouping
    by a struct prevents the downstream join from reusing this aggregation's partitioning.
    """
    by_node = edges.groupBy(F.struct("node").alias("key"))
    return by_node.agg(F.min("parent").alias("least")).select("key.node", "least")


def _normalize_edges(pairs: DataFrame) -> DataFrame:
    edges = pairs.toDF("node", "parent")
    return edges.where(F.col("node") != F.col("parent")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a parent has exactly one edge."""
    endpoints = edges.select(
        F.posexplode(F.array("parent", "node")).alias("is_child", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("is_child").alias("is_child"), F.count("*").alias("n")
    )
    return degrees.where((F.col("is_child") == 1) & (F.col("n") > 1)).isEmpty()
