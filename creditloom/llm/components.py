"""Connected components of an edge list, using hooking and pointer jumping (Liu and Tarjan, 2019)."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, greatest, least

from creditloom.runtime import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column integer edge list to its ``root``, the smallest node in its component.

    Roots have no row of their own. In each iteration, every node hooks to its smallest neighbour and
    then jumps to that neighbour's parent; all other edges are rewired to their endpoints' parents. The
    edge count never grows, and the number of iterations is roughly logarithmic in the longest path.

    Adjacency lists are never collected: minima are aggregated map-side, and both sides of each
    join are materialized so that adaptive query execution can split skewed partitions.
    """
    edges = _canonicalize_edges(edges, *map(col, edges.columns))
    checksum = _checksum(edges)
    while True:
        parents = materialize(
            edges.groupBy("node").agg(F.min("anchor").alias("parent")),
            "component-parents",
        )
        joined = edges.join(parents, "node").join(
            parents.toDF("anchor", "anchor_parent"), "anchor", "left"
        )
        edges = _canonicalize_edges(
            joined,
            expr("IF(anchor = parent, node, parent)"),
            coalesce("anchor_parent", "anchor"),
        )
        if checksum == (checksum := _checksum(edges)):
            return edges.toDF("node", "root")


def _canonicalize_edges(df: DataFrame, src: Column, dst: Column) -> DataFrame:
    """Orient each edge from the larger ``node`` to the smaller ``anchor``, dropping self-loops and duplicates."""
    edges = df.select(greatest(src, dst).alias("node"), least(src, dst).alias("anchor"))
    return materialize(edges.filter("node > anchor").distinct(), "component-links")


def _checksum(edges: DataFrame) -> Row:
    """Return the edge count and the sum of all endpoints.

    An iteration only drops edges or lowers their endpoints, so an unchanged checksum means convergence.
    """
    return edges.selectExpr(
        "count(*)", "sum(CAST(node AS DECIMAL(28)) + anchor)"
    ).first()


def merge_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Apply new edges to a local union-find array in place, mapping each index to the smallest in its component."""
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents
