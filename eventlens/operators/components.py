"""Connected components by star contraction (Kiveris et al., SoCC 2014).

The number of iterations grows with the logarithm of a component's size, not with its diameter.
No step collects a node's adjacency list: minima are aggregated map-side and joined back.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.functions.columns import skew_join_aggregate
from eventlens.storage import Location, materialize


def connected_components(edges: DataFrame, scratch: Location) -> DataFrame:
    """Label every ``node`` of a two-column edge table with its ``component``'s smallest node."""
    node_cols = edges.columns
    graph = edges.select(
        F.greatest(*node_cols).alias("high"), F.least(*node_cols).alias("low")
    )
    graph = graph.where(F.col("high") != F.col("low")).distinct()
    for iteration in count():
        graph = materialize(graph, scratch / f"links-{iteration}")
        if _is_star_forest(graph):
            break
        graph = _small_star(_large_star(graph))
    leaves = graph.select(F.col("high").alias("node"), F.col("low").alias("component"))
    return leaves.union(graph.select("low", "low").distinct())


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node is either a star centre or a leaf with exactly one edge."""
    leaves = edges.select(F.col("high").alias("node"), F.lit(True).alias("is_leaf"))
    roles_by_node = leaves.union(edges.select("low", F.lit(False))).groupBy("node")
    is_mixed = F.bool_or("is_leaf") & (F.count("*") > 1)
    return roles_by_node.agg(is_mixed.alias("is_mixed")).where("is_mixed").isEmpty()


def _min_neighbours(edges: DataFrame, node_col: str) -> DataFrame:
    return edges.groupBy(F.col("high").alias(node_col)).agg(
        F.min("low").alias("lowest")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined_df = skew_join_aggregate(edges, _min_neighbours(edges, "low"), "low", "left")
    return joined_df.select("high", F.coalesce("lowest", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined_df = skew_join_aggregate(edges, _min_neighbours(edges, "high"), "high")
    new_high = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    return joined_df.select(
        new_high.alias("high"), F.col("lowest").alias("low")
    ).distinct()
