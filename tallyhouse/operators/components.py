"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). It
never increases the edge count, and each iteration halves the length of a chain.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, greatest, least, when

from tallyhouse.operators.frames import estimate_partition_count
from tallyhouse.operators.joins import lookup_join
from tallyhouse.sources.scratch import checkpoint_iteration, materialize


def build_edges_by_shared_value(
    df: DataFrame, node_column: str, value_column: str
) -> DataFrame:
    """Build edges that connect all nodes sharing a non-null value in `value_column`.

    Each node is linked only to the smallest node with the same value, so n nodes need n - 1 edges.
    """
    node_values = df.select(node_column, value_column).dropna()
    hubs = (
        node_values.groupBy(value_column)
        .agg(F.min(node_column).alias("_hub"), F.max(node_column).alias("_last"))
        .filter(col("_hub") < col("_last"))
    )
    return lookup_join(node_values, hubs, [value_column]).select(node_column, "_hub")


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each `node` in a two-column edge list to its `root`, the smallest node in its component.

    Root nodes and isolated nodes are omitted from the result.
    """
    endpoints = greatest(*edge_list.columns).alias("node"), least(
        *edge_list.columns
    ).alias("root")
    edges = materialize(edge_list.select(*endpoints).filter("node > root").distinct())
    num_partitions = estimate_partition_count(edges)
    edges = checkpoint_iteration(edges, edges.coalesce(num_partitions))
    while not _is_star_forest(edges, num_partitions):
        edges = checkpoint_iteration(edges, _large_star(edges).coalesce(num_partitions))
        edges = checkpoint_iteration(edges, _small_star(edges).coalesce(num_partitions))
    return edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to its smallest neighbour."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("_lowest"))
    joined = lookup_join(edges, min_neighbours, {"root": "node"}, "left")
    return joined.select("node", coalesce("_lowest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of those neighbours."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("_lowest"))
    source_node = when(col("root") == col("_lowest"), col("node")).otherwise(
        col("root")
    )
    return (
        lookup_join(edges, min_neighbours, ["node"])
        .select(source_node, "_lowest")
        .toDF("node", "root")
        .distinct()
    )


def _is_star_forest(edges: DataFrame, num_partitions: int) -> bool:
    """Return whether every node has exactly one root and no root points to another node."""
    endpoints = edges.selectExpr("stack(2, node, true, root, false) AS (id, has_root)")
    node_stats = endpoints.groupBy("id").agg(
        bool_or("has_root").alias("has_root"), count("*").alias("n")
    )
    return node_stats.filter("has_root AND n > 1").coalesce(num_partitions).isEmpty()
