"""Connected components using the large-star/small-star algorithm of Kiveris et al. (2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from registry_lake.operators.graph.passes import IterationResult
from registry_lake.operators.skew import salted_lookup_join


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)``, labeling each component with its minimum node.

    The minimum node itself is omitted. ``edges`` holds undirected ``(node, other)`` pairs. Edges
    are rewired towards smaller nodes until each component is a star; the edge count never grows.
    """
    state = IterationResult.first(
        edges.filter(F.col("node") != F.col("other"))
        .select(
            F.greatest("node", "other").alias("node"),
            F.least("node", "other").alias("lesser"),
        )
        .distinct()
    )
    while True:
        rewired_edges = _small_star(_large_star(state), state.hot("node"))
        state = state.then(rewired_edges, moved=F.count_if("moved"))
        if not state.gauges.moved:
            return state.rows.select("node", F.col("lesser").alias("component"))


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("lesser").alias("least"))


def _large_star(state: IterationResult) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if smaller."""
    return state.with_next("lesser", _find_min_neighbours(state.rows)).select(
        "node",
        F.coalesce("next.least", "lesser").alias("lesser"),
        F.col("next").isNotNull().alias("moved"),
    )


def _small_star(edges: DataFrame, hot_keys: list[int]) -> DataFrame:
    """Connect each node and its other smaller neighbours to its minimum neighbour."""
    needs_rewiring = F.col("lesser") != F.col("least")
    return (
        salted_lookup_join(
            edges, _find_min_neighbours(edges), ["node"], "inner", hot_keys
        )
        .groupBy(
            F.when(needs_rewiring, F.col("lesser"))
            .otherwise(F.col("node"))
            .alias("node"),
            F.col("least").alias("lesser"),
        )
        .agg(F.max(F.col("moved") | needs_rewiring).alias("moved"))
    )
