"""Connected components of a graph whose nodes are 64-bit integers."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapelens.operators.joins import lookup_join
from tapelens.session import stored


def build_star_forest(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce in-memory edges to one per non-root node, pointing to its component's minimum node."""
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    left, right = endpoints[: len(left)], endpoints[len(left) :]
    parent = np.arange(len(nodes))
    while len(left):
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while ((grandparent := parent[parent]) != parent).any():
            parent = grandparent
        roots_differ = parent[left] != parent[right]
        left = parent[left[roots_differ]]
        right = parent[right[roots_differ]]
    is_leaf = parent != np.arange(len(nodes))
    return nodes[is_leaf], nodes[parent[is_leaf]]


def connected_components(edges: DataFrame) -> DataFrame:
    """Given edges ``(a, b)``, return ``(node, root)`` for all but each component's minimum node.

    Alternates large-star and small-star steps until the graph is a star forest (Kiveris et al.,
    2014). The edge count never grows and long chains halve with each iteration. High-degree nodes
    only go through a partial aggregation and a join whose skewed partitions Spark can split.
    """
    directed_edges = edges.filter("a != b").selectExpr(
        "greatest(a, b) AS node", "least(a, b) AS root"
    )
    while True:
        directed_edges = stored(directed_edges.distinct(), "links")
        if _is_star_forest(directed_edges):
            return directed_edges
        directed_edges = _small_star(_large_star(directed_edges))


def _is_star_forest(edges: DataFrame) -> bool:
    endpoints = edges.selectExpr("stack(2, node, 1, root, 0) AS (node, upward)")
    degrees = endpoints.groupBy("node").agg(
        F.max("upward").alias("upward"), F.count("*").alias("n")
    )
    return degrees.filter("upward = 1 AND n > 1").count() == 0


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if smaller."""
    root_neighbours = _min_neighbours(edges).withColumnRenamed("node", "root")
    return lookup_join(edges, root_neighbours, ["root"]).selectExpr(
        "node", "coalesce(least, root) AS root"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    return lookup_join(edges, _min_neighbours(edges), ["node"], "inner").selectExpr(
        "IF(root = least, node, root) AS node", "least AS root"
    )
