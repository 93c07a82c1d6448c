"""Distributed connected components for graphs of any size."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlex.operators.lookup import Lookup, fits_broadcast
from ledgerlex.sources.scratch import stage_and_release_shuffles


def find_connected_components(edges_df: DataFrame) -> DataFrame:
    """Return each ``node`` that has an edge with its ``root``, the smallest node in its component.

    ``edges_df`` has the columns ``high`` and ``low``, with ``high > low``. The algorithm alternates
    large-star and small-star steps (Kiveris et al. 2014), and the number of iterations is roughly
    logarithmic in the longest path. Minimum neighbours are aggregated and joined back, so no task
    holds a node's full adjacency list.
    """
    edges_df = stage_and_release_shuffles(edges_df.distinct())
    # Check the size once: no step adds edges, and each lookup table has at most one row per edge.
    can_broadcast = fits_broadcast(edges_df)
    while not _is_star_forest(edges_df):
        edges_df = _small_star(_large_star(edges_df, can_broadcast), can_broadcast)
    roots_df = edges_df.select("low").distinct().select("low", "low")
    return edges_df.select("high", "low").union(roots_df).toDF("node", "root")


def union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Run local union-find on node pairs in place; ``roots`` maps each node to its set minimum."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def _with_min_neighbour(
    edges_df: DataFrame, endpoint_col: str, can_broadcast: bool
) -> DataFrame:
    """Add ``lowest``, the minimum of the smaller neighbours of the given endpoint, if any."""
    min_neighbours_df = (
        edges_df.groupBy("high").agg(F.min("low")).toDF(endpoint_col, "lowest")
    )
    return Lookup(min_neighbours_df, [endpoint_col], can_broadcast).join(edges_df)


def _large_star(edges_df: DataFrame, can_broadcast: bool) -> DataFrame:
    """Replace each edge's ``low`` endpoint with that node's minimum neighbour, if it is smaller."""
    joined_df = _with_min_neighbour(edges_df, "low", can_broadcast)
    return stage_and_release_shuffles(
        joined_df.select("high", F.coalesce("lowest", "low").alias("low"))
    )


def _small_star(edges_df: DataFrame, can_broadcast: bool) -> DataFrame:
    """Reconnect each node and its smaller neighbours to the minimum of those neighbours."""
    joined_df = _with_min_neighbour(edges_df, "high", can_broadcast)
    high = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    return stage_and_release_shuffles(
        joined_df.select(high, "lowest").toDF("high", "low").distinct()
    )


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node that appears as a ``high`` endpoint has degree one."""
    endpoints_df = edges_df.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    degrees_df = endpoints_df.groupBy("node").agg(
        F.max("is_high").alias("is_high"), F.count("*").alias("links")
    )
    return degrees_df.filter((F.col("is_high") == 1) & (F.col("links") > 1)).isEmpty()
