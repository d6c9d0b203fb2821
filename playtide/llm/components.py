"""Connected components of a graph of documents."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtide.llm.execution import checkpoint, skew_join_aggregate


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each ``node`` to ``root``, the smallest id in its component, given ``node`` and ``other`` edges.

    Roots themselves have no row. Large-star and small-star steps (Kiveris et al., 2014) alternate
    until the graph is a star forest. They never increase the edge count, converge in few iterations
    even on long chains, and aggregate with a minimum instead of collecting a node's neighbours.
    """
    oriented_edges = input_edges.select(
        F.greatest("node", "other").alias("node"),
        F.least("node", "other").alias("other"),
    )
    edges = checkpoint(oriented_edges.filter("node != other").distinct())
    while not _is_star_forest(edges):
        edges = _reset_size_estimate(checkpoint(_small_star(_large_star(edges))))
    return edges.withColumnRenamed("other", "root")


def spanning_forest_edges(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce an in-memory edge list to at most one edge per node, preserving its connected components."""
    nodes, endpoints = np.unique(np.stack([left, right]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    root = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while (root[root] != root).any():
            root = root[root]
        endpoints = root[endpoints]
    is_non_root = root != np.arange(len(nodes))
    return nodes[is_non_root], nodes[root[is_non_root]]


def _reset_size_estimate(edges: DataFrame) -> DataFrame:
    """Return the same rows without the plan's size estimate.

    A checkpoint retains the estimate, and each join doubles its number of digits.
    """
    spark = edges.sparkSession
    return DataFrame(
        spark._jsparkSession.createDataFrame(edges._jdf.rdd(), edges._jdf.schema()),
        spark,
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Check that every node with an edge to a smaller node has no other edges."""
    endpoints = edges.selectExpr("stack(2, node, true, other, false) AS (node, points)")
    has_extra_edges = F.expr("bool_or(points) AND count(*) > 1").alias("is_tangled")
    return (
        endpoints.groupBy("node").agg(has_extra_edges).filter("is_tangled").count() == 0
    )


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("other").alias("smallest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the smallest node in its neighbourhood."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("node", "other")
    joined = skew_join_aggregate(edges, min_neighbours, "other", "left")
    return joined.select("node", F.coalesce("smallest", "other").alias("other"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node and its smaller neighbours to the smallest of them."""
    joined = skew_join_aggregate(edges, _min_neighbours(edges), "node")
    return joined.selectExpr(
        "if(other = smallest, node, other) AS node", "smallest AS other"
    ).distinct()
