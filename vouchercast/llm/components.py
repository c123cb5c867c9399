"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from vouchercast.llm.frames import look_up, settle


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each ``node`` in a (``node``, ``other``) edge list to its ``root``, the smallest node in its component.

    The roots themselves are omitted from the result. The number of iterations is logarithmic in the longest path.
    No step increases the edge count or collects a node's neighbours, so components can be arbitrarily large.
    """
    edges = _canonicalize_edges(input_edges)
    while not _is_star_forest(edges):
        edges = _small_star(_large_star(edges))
    return edges.withColumnRenamed("other", "root")


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    """Orient edges from the larger node to the smaller, drop self-loops and duplicates, and materialize the result."""
    oriented_edges = edges.selectExpr(
        "greatest(node, other) AS node", "least(node, other) AS other"
    )
    return settle(oriented_edges.filter("node > other").distinct())


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select("other", "node"))


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    return look_up(
        edges,
        edges.groupBy("node").agg(F.min("other").alias("lowest")),
        "node",
        spread_by="other",
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood, including itself."""
    edges_to_larger = _with_min_neighbour(_symmetrize_edges(edges)).filter(
        "other > node"
    )
    return _canonicalize_edges(
        edges_to_larger.selectExpr("other AS node", "least(node, lowest) AS other")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of those neighbours."""
    source_expr = "if(other = lowest, node, other) AS node"
    return _canonicalize_edges(
        _with_min_neighbour(edges).selectExpr(source_expr, "lowest AS other")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a smaller neighbour has no other neighbours."""
    node_stats = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(count("*").alias("degree"), F.min("other").alias("lowest"))
    )
    return node_stats.filter("lowest < node AND degree > 1").count() == 0


def merge_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Add edges to a task-local union-find forest, where ``roots[i]`` is the smallest node in the tree of ``i``."""
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        roots = roots.copy()
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots
