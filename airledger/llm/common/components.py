"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

Convergence takes a roughly logarithmic number of iterations, even on long chains. Each step is a ``min`` with
partial aggregation and a join that AQE splits on skew, so no task has to collect all of a node's neighbours.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airledger.operators.joins import prepare_for_skew_join
from airledger.sources.scratch import Workspace


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return prepare_for_skew_join(
        edges.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("least"))
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = edges.join(_min_neighbours(edges), F.col("low") == F.col("node"), "left")
    return joined.select("high", F.coalesce("least", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined = edges.join(_min_neighbours(edges), F.col("high") == F.col("node"))
    new_high = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(
        F.col("low")
    )
    return joined.select(new_high.alias("high"), F.col("least").alias("low")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_leaf)")
    node_checks = endpoints.groupBy("node").agg(
        (F.bool_or("is_leaf") & (F.count("*") > 1)).alias("is_faulty")
    )
    return node_checks.filter("is_faulty").count() == 0


def connected_components(edge_list: DataFrame, workspace: Workspace) -> DataFrame:
    """Map each ``node`` of a two-column edge list to its ``component_id``, the minimum node id in its component.

    The minimum node of each component is omitted. Self-loops, duplicate edges and nulls are ignored.
    """
    pairs = edge_list.select(
        F.greatest(*edge_list.columns).alias("high"),
        F.least(*edge_list.columns).alias("low"),
    )
    edges = workspace.stage(pairs.filter("high > low").distinct())
    while not _is_star_forest(edges):
        previous_edges = edges
        large_star_edges = workspace.stage(_large_star(edges))
        edges = workspace.stage(_small_star(large_star_edges))
        workspace.release(previous_edges, large_star_edges)
    return edges.toDF("node", "component_id")
