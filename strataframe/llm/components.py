"""Distributed connected components for graphs too large for a single machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr

from strataframe.workspace import Materializer


def connected_components(edge_list: DataFrame, materialize: Materializer) -> DataFrame:
    """Map each `node` in `edge_list` to its `component`, the smallest node ID it can reach.

    The root (smallest node) of each component is omitted. In each iteration, a node selects its
    smallest neighbour as its parent and is relinked to its grandparent, while its other edges are
    relinked to the parents of their endpoints. The iteration count is logarithmic in component
    size, and no task collects a node's full adjacency list.
    """
    edges = materialize(_canonicalize_edges(edge_list.toDF("a", "b")))
    while not _is_star_forest(edges):
        parents = materialize(edges.groupBy("high").agg(F.min("low").alias("parent")))
        edges_with_parents = edges.join(parents, "high").join(
            parents.toDF("low", "above"), "low", "left"
        )
        relinked_edges = edges_with_parents.selectExpr(
            "if(low = parent, high, parent) a", "coalesce(above, low) b"
        )
        edges = materialize(_canonicalize_edges(relinked_edges))
    return edges.toDF("node", "component")


def with_component(nodes: DataFrame, components: DataFrame) -> DataFrame:
    """Add `component` by joining on `node`, defaulting to the node's own ID when unmatched."""
    joined_df = nodes.join(components, "node", "left")
    return joined_df.withColumn("component", coalesce("component", "node"))


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("a != b")
        .selectExpr("greatest(a, b) high", "least(a, b) low")
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one neighbour."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) as (node, is_high)")
    node_flags = endpoints.groupBy("node").agg(
        expr("any(is_high) and count(*) > 1").alias("is_inner")
    )
    return node_flags.filter("is_inner").isEmpty()
