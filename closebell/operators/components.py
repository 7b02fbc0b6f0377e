"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge count
never increases, and the number of iterations is logarithmic in the path length.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebell.operators.skew import Groups
from closebell.sources.scratch import materialize


def connected_components(edges: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Set the ``parent`` of each connected ``node`` to the smallest node in its component.

    Each input edge goes from a ``node`` to a smaller ``parent`` with the same values in the
    ``scope`` columns. Root nodes have no row in the output.
    """
    edges = materialize(edges.distinct())
    while not _is_star_forest(edges, scope):
        edges = _small_star(_large_star(edges, scope), scope)
    return edges


def find_local_roots(num_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the smallest node ID in each node's component, for a graph that fits in one task."""
    roots = np.arange(num_nodes)
    while (unmerged := roots[left] != roots[right]).any():
        endpoint_roots = roots[left[unmerged]], roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(*endpoint_roots), np.minimum(*endpoint_roots))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def _is_star_forest(edges: DataFrame, scope: Sequence[str]) -> bool:
    """Return whether every node with a parent has degree one."""
    nodes = (
        _symmetrize_edges(edges, scope)
        .groupBy(*scope, "node")
        .agg(F.count("*").alias("degree"), F.min("parent").alias("lowest"))
    )
    return nodes.filter(
        (F.col("degree") > 1) & (F.col("lowest") < F.col("node"))
    ).isEmpty()


def _large_star(edges: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Link each node's larger neighbours to the minimum of the node and its neighbours."""
    larger = _with_min_neighbour(_symmetrize_edges(edges, scope), scope).filter(
        F.col("parent") > F.col("node")
    )
    relinked = larger.select(*scope, "parent", F.least("node", "lowest"))
    return materialize(relinked.toDF(*scope, "node", "parent").distinct())


def _small_star(edges: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of those neighbours."""
    child = F.when(F.col("parent") == F.col("lowest"), F.col("node")).otherwise(
        F.col("parent")
    )
    relinked = _with_min_neighbour(edges, scope).select(*scope, child, "lowest")
    return materialize(relinked.toDF(*scope, "node", "parent").distinct())


def _symmetrize_edges(edges: DataFrame, scope: Sequence[str]) -> DataFrame:
    return edges.select(*scope, "node", "parent").union(
        edges.select(*scope, "parent", "node")
    )


def _with_min_neighbour(edges: DataFrame, scope: Sequence[str]) -> DataFrame:
    join_keys = [*scope, "node"]
    min_neighbours = edges.groupBy(*join_keys).agg(F.min("parent").alias("lowest"))
    return Groups.measure(edges, join_keys).join(edges, min_neighbours, ["parent"])
