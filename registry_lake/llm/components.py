"""Cluster near-duplicates into connected components and assign one id to each.

Each task reduces its matching pairs to a spanning forest instead of emitting them all, so a dense
cluster of n nodes produces about n edges. Spark then merges the forests into components.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from registry_lake.operators.graph import connected_components
from registry_lake.operators.skew import salted_lookup_join
from registry_lake.scratch import Workspace


class DisjointSets:
    """Union-find over ``range(size)``. ``roots`` maps each element to the minimum of its set."""

    def __init__(self, size: int) -> None:
        self.roots = np.arange(size)

    def join(self, left: np.ndarray, right: np.ndarray) -> None:
        """Merge the sets containing each ``(left, right)`` pair."""
        while (is_disjoint := self.roots[left] != self.roots[right]).any():
            left = self.roots[left[is_disjoint]]
            right = self.roots[right[is_disjoint]]
            np.minimum.at(self.roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(
                grandparents := self.roots[self.roots], self.roots
            ):
                self.roots = grandparents


def least_reachable(
    nodes: DataFrame, edges: DataFrame, workspace: Workspace
) -> DataFrame:
    """Replace each node's ``least`` with the minimum over its connected component.

    ``nodes`` has one row per ``node``, and ``edges`` has the columns ``node`` and ``other``.
    """
    labelled_df = workspace.stage(
        nodes.join(connected_components(edges), "node", "left").withColumn(
            "component", F.coalesce("component", "node")
        )
    )
    component_min = F.min("least").alias("lowest")
    components_df = labelled_df.groupBy("component").agg(
        component_min, F.count("*").alias("n")
    )
    non_singletons_df = workspace.stage(components_df.filter(F.col("n") > 1).drop("n"))
    return (
        salted_lookup_join(labelled_df, non_singletons_df, ["component"])
        .withColumn("least", F.coalesce("lowest", "least"))
        .drop("component", "lowest")
    )
