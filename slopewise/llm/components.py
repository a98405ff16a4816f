"""Connected components, using union-find within a task and alternating star contraction across tasks.

The contraction follows Kiveris, Lattanzi, Mirrokni, Rastogi and Vassilvitskii (2014). It never increases the edge
count, and the number of iterations is roughly logarithmic in the length of the longest path.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, least

from slopewise.llm.frames import build_lookup_table
from slopewise.sources.workspace import materialize


def union_edges(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge edges into `roots` in place. `roots` maps each node to the smallest node in its component."""
    while (needs_union := roots[left] != roots[right]).any():
        left = roots[left[needs_union]]
        right = roots[right[needs_union]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots[:] = roots[roots]


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Return `(node, root)` for each non-root node, where `root` is the smallest node in its component.

    `edge_list` has two integer columns. Self-loops, duplicate edges and edges with a null endpoint are ignored.
    """
    edges = materialize(_canonicalize_edges(edge_list.toDF("node", "other")))
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges.toDF("node", "root")


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    endpoints = greatest("node", "other").alias("node"), least("node", "other").alias(
        "other"
    )
    return edges.filter("node != other").select(*endpoints).distinct()


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, node, other, other, node) AS (node, other)")


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    """Add the minimum of each node and its neighbours as `smallest`.

    Materialized edges keep Spark's earlier size estimate, so a merge hint stops it from triggering a broadcast.
    """
    min_neighbours = build_lookup_table(
        edges, ["node"], F.min(least("node", "other")).alias("smallest")
    )
    return edges.join(min_neighbours.hint("merge"), "node")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    return (
        _with_min_neighbour(_symmetrize_edges(edges))
        .filter("other > node")
        .selectExpr("other AS node", "smallest AS other")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    rewired = _with_min_neighbour(edges).selectExpr(
        "if(other = smallest, node, other) AS node", "smallest AS other"
    )
    return rewired.distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has no other neighbours."""
    bounds = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(F.min("other").alias("low"), F.max("other").alias("high"))
    )
    return bounds.filter("low < node AND low < high").isEmpty()
