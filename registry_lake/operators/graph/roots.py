"""Find each node's nearest root by computing shortest paths with iterative shortcutting."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from registry_lake.operators.graph.passes import IterationResult, join_node_row

# Nodes with more active edges than this are not bypassed, as it would multiply their children's.
_MAX_BYPASS_LINKS = 16


def nearest_roots(edges: DataFrame) -> DataFrame:
    """Return ``(node, depth, root)`` per non-root node, with nulls if no root is reachable.

    ``edges`` holds distinct ``(node, parent)`` pairs. A root is a node with no parents, and ties go
    to the smallest root. Each iteration relaxes the edges, prunes those that can no longer improve
    a result, and replaces each edge to a bypassed node with that node's own edges. A constant
    fraction of nodes is bypassed, including multi-parent nodes, so both chains and ladder graphs
    converge in a logarithmic number of iterations.
    """
    edge_state = IterationResult.first(edges)
    parent_is_root = F.col("next").isNull()
    one_hop = F.lit(1).cast("long")
    state = edge_state.then(
        edge_state.with_next(
            "parent", edge_state.rows.select("node").distinct()
        ).select(
            "node",
            F.when(~parent_is_root, F.col("parent")).alias("parent"),
            one_hop.alias("hops"),
            F.when(parent_is_root, _root_candidate(one_hop, F.col("parent"))).alias(
                "best"
            ),
        )
    )
    while True:
        updated_edges = _run_iteration(state, longest=edge_state.gauges.size)
        state = state.then(
            updated_edges, improved=F.count_if("improved"), open=F.count("parent")
        )
        if not (state.gauges.improved and state.gauges.open):
            best_roots = state.rows.groupBy("node").agg(F.min("best").alias("best"))
            return best_roots.select("node", "best.*")


def _root_candidate(depth: Column, root: Column) -> Column:
    return F.when(root.isNotNull(), F.struct(depth.alias("depth"), root.alias("root")))


def _run_iteration(state: IterationResult, longest: int) -> DataFrame:
    """Relax, shortcut and prune the edges once. A null parent marks an edge as inactive."""
    hot_nodes = state.hot("node")
    hot_parents = state.hot("parent")
    out_degree = F.count("parent")
    bypass_priority = F.when(
        out_degree.between(2, _MAX_BYPASS_LINKS),
        F.struct(out_degree, F.hash("node", F.lit(state.number))),
    )
    nodes = state.rows.groupBy("node").agg(
        F.min("best").alias("best"),
        out_degree.alias("ways"),
        bypass_priority.alias("turn"),
    )
    edges = join_node_row(state.rows, "node", nodes, hot_nodes, "own")
    node_updates = _compute_node_updates(
        join_node_row(edges, "parent", nodes, hot_parents)
    )

    candidate = _root_candidate(
        F.col("next.best.depth") + F.col("hops"), F.col("next.best.root")
    )
    unchanged_edge = F.array(F.struct("parent", F.lit(0).cast("long").alias("hops")))
    expanded_edges = join_node_row(edges, "parent", node_updates, hot_parents).select(
        "node",
        "hops",
        F.col("own.best").alias("known"),
        F.least("own.best", candidate).alias("best"),
        F.explode_outer(F.coalesce("next.bypass", unchanged_edge)).alias("way"),
    )
    total_hops = F.col("hops") + F.col("way.hops")
    is_active = (F.col("way.parent") != F.col("node")) & (
        total_hops < F.nvl("best.depth", F.lit(longest))
    )
    return expanded_edges.groupBy(
        "node", F.when(is_active, F.col("way.parent")).alias("parent")
    ).agg(
        F.min(total_hops).alias("hops"),
        F.min("best").alias("best"),
        F.max(~F.col("best").eqNullSafe(F.col("known"))).alias("improved"),
    )


def _compute_node_updates(edges: DataFrame) -> DataFrame:
    """Return each node's ``best`` root and, if bypassed in this iteration, its edges as ``bypass``.

    A node with one active edge is always bypassed. A multi-parent node within the degree limit is
    bypassed if its priority (lowest out-degree, then hash) beats that of every such parent.
    """
    is_low_degree = F.col("own.ways") <= _MAX_BYPASS_LINKS
    has_priority = F.coalesce(F.col("own.turn") < F.col("next.turn"), F.lit(True))
    bypass_edge = F.when(
        is_low_degree & F.col("parent").isNotNull(), F.struct("parent", "hops")
    )
    return edges.groupBy("node").agg(
        F.min("own.best").alias("best"),
        F.when(
            F.every(is_low_degree & has_priority), F.collect_list(bypass_edge)
        ).alias("bypass"),
    )
