"""Connected components for distributed edge tables and for small adjacency matrices within a task."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furrow.operators.joins import join_lookup
from furrow.workspace import materialize


def find_component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Return the smallest index in each node's component, given a symmetric boolean adjacency matrix."""
    roots = np.arange(len(adjacency))
    unvisited = adjacency.any(axis=1)
    while unvisited.any():
        start = unvisited.argmax()
        frontier = np.array([start])
        while len(frontier):
            roots[frontier], unvisited[frontier] = start, False
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & unvisited)
    return roots


def connected_components(edges: DataFrame, by: Sequence[str]) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its connected component.

    ``edges`` connects ``node`` and ``other`` within each ``by`` group. Root nodes are omitted from
    the result. Large-star and small-star steps alternate as in Kiveris et al., "Connected
    Components in MapReduce and Beyond" (2014): long chains converge in few iterations, and the
    edge count never grows.
    """
    node, other = F.col("node"), F.col("other")
    oriented_edges = edges.select(
        *by, F.greatest(node, other).alias("node"), F.least(node, other).alias("other")
    )
    edges = materialize(oriented_edges.filter(node != other).distinct())
    while not _is_star_forest(edges, by):
        edges = materialize(_small_star(materialize(_large_star(edges, by)), by))
    return edges.withColumnRenamed("other", "root")


def _symmetrize_edges(edges: DataFrame, by: Sequence[str]) -> DataFrame:
    return edges.unionByName(
        edges.select(*by, F.col("other").alias("node"), F.col("node").alias("other"))
    )


def _with_min_neighbor(edges: DataFrame, by: Sequence[str]) -> DataFrame:
    min_neighbor_df = edges.groupBy(*by, "node").agg(
        F.least("node", F.min("other")).alias("smallest")
    )
    return join_lookup(edges, min_neighbor_df, [*by, "node"])


def _large_star(edges: DataFrame, by: Sequence[str]) -> DataFrame:
    """Connect each node's larger neighbors to the minimum of the node and its neighbors."""
    larger_neighbors_df = _with_min_neighbor(_symmetrize_edges(edges, by), by).filter(
        F.col("other") > F.col("node")
    )
    return larger_neighbors_df.select(
        *by, F.col("other").alias("node"), F.col("smallest").alias("other")
    ).distinct()


def _small_star(edges: DataFrame, by: Sequence[str]) -> DataFrame:
    """Connect each node and its smaller neighbors to its minimum neighbor."""
    source_node = F.when(F.col("other") == F.col("smallest"), F.col("node")).otherwise(
        F.col("other")
    )
    neighbors_df = _with_min_neighbor(edges, by)
    return neighbors_df.select(
        *by, source_node.alias("node"), F.col("smallest").alias("other")
    ).distinct()


def _is_star_forest(edges: DataFrame, by: Sequence[str]) -> bool:
    """Return whether every node with a smaller neighbor has degree one."""
    degrees_df = (
        _symmetrize_edges(edges, by)
        .groupBy(*by, "node")
        .agg(
            F.count("*").alias("neighbours"),
            F.bool_or(F.col("other") < F.col("node")).alias("has_smaller"),
        )
    )
    return degrees_df.filter(F.col("has_smaller") & (F.col("neighbours") > 1)).isEmpty()
