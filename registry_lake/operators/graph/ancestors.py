"""Sum weights over each node's distinct ancestors without materializing the transitive closure.

Uses the tree cover of Agrawal, Borgida and Jagadish (1989). Each node selects one heavy child,
forming a forest in which a node's subtree consists of its ancestors. Subtrees are labeled with
intervals, so a node's ancestors are a few intervals whose weights are differences of prefix sums.
Chains, ladders of merges and the parents of a hub each need one or two intervals at any size.
"""

from __future__ import annotations

from functools import reduce
from itertools import cycle, zip_longest

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from registry_lake import scratch
from registry_lake.operators.graph.forests import (
    build_jump_tables,
    compute_subtree_intervals,
)
from registry_lake.operators.graph.passes import IterationResult
from registry_lake.operators.skew import SkewAwareWindow

_NODE_TREE_KEY = ["node", "tree"]


def ancestor_totals(edges: DataFrame, weights: DataFrame) -> DataFrame:
    """Sum the weights of each node's distinct ancestors, excluding the node itself.

    ``edges`` must hold distinct ``(node, parent)`` pairs with no self-loops. ``weights`` must have
    one row per node, with ``node`` and any integer columns. The result has the same columns.
    """
    edge_state, weights = IterationResult.first(edges), scratch.checkpoint(weights)
    parent_jump_tables = build_jump_tables(_select_primary_parents(edge_state))
    heavy_children = scratch.checkpoint(
        _select_heavy_children(edge_state, parent_jump_tables)
    )
    child_jump_tables = build_jump_tables(heavy_children)
    cycle_leaders = child_jump_tables[-1].filter(F.col("node") == F.col("least"))
    intervals = compute_subtree_intervals(
        heavy_children.join(cycle_leaders, "node", "left_anti"), weights
    )

    # Build (node, ancestor) pairs per level: the direct edges plus that level's jump pointers.
    parent_jumps = (table.select("node", "to") for table in parent_jump_tables[1:])
    child_jumps = (table.select("to", "node") for table in child_jump_tables[1:])
    direct_edges = edge_state.rows.select("node", F.col("parent").alias("source"))
    jumps_by_level = (
        filter(None, pair) for pair in zip_longest(parent_jumps, child_jumps)
    )
    edges_by_level = [
        reduce(DataFrame.union, jumps, direct_edges) for jumps in jumps_by_level
    ]

    weight_cols = [name for name in weights.columns if name != "node"]
    interval_sums = (F.col("high")[name] - F.col("low")[name] for name in weight_cols)
    contributions = weights.select(
        "node", *((-F.col(name)).alias(name) for name in weight_cols)
    )
    contributions = contributions.union(
        _propagate_intervals(intervals, edges_by_level).select("node", *interval_sums)
    )
    return contributions.groupBy("node").agg(
        *(F.sum(name).alias(name) for name in weight_cols)
    )


def _select_primary_parents(edge_state: IterationResult) -> DataFrame:
    """Select one parent per node by hash, preferring non-root parents. Return ``(node, to)``."""
    candidates = edge_state.with_next(
        "parent", edge_state.rows.select("node").distinct()
    )
    priority = F.struct(
        F.col("next").isNotNull(), F.xxhash64("node", "parent"), "parent"
    )
    return candidates.groupBy("node").agg(F.max(priority)["parent"].alias("to"))


def _select_heavy_children(
    edge_state: IterationResult, parent_jump_tables: list[DataFrame]
) -> DataFrame:
    """Select each node's child with the most estimated descendants. Return ``(node, to, rank)``.

    Any child gives correct sums; this choice keeps the interval count low. The rank makes nodes
    with the same heavy children adjacent, so two hubs can share their parents as one interval.
    """
    jump_targets = (
        table.select("to", F.lit(2.0**level))
        for level, table in enumerate(parent_jump_tables)
    )
    jumps_by_target = (
        reduce(DataFrame.union, jump_targets).toDF("node", "stride").groupBy("node")
    )
    weighted_edges = edge_state.with_next(
        "node", jumps_by_target.agg(F.sum("stride").alias("descendants"))
    )
    weight = F.nvl("next.descendants", F.lit(0.0)) + 1
    return (
        weighted_edges.groupBy("parent")
        .agg(
            F.max(F.struct(weight, "node"))["node"],
            F.sum(weight) + F.hash("parent") / 2**32,
        )
        .toDF("node", "to", "rank")
    )


def _propagate_intervals(
    intervals: DataFrame, edges_by_level: list[DataFrame]
) -> DataFrame:
    """Propagate intervals from ancestors and merge overlaps until no node gains an ancestor.

    The direct edges alone determine the result. Jump pointers only speed up convergence, avoiding
    one iteration per edge on long paths.
    """
    start = F.col("low.position").alias("start")
    covered_length = F.sum(
        (F.col("high.position") - F.col("low.position")).cast("decimal(38, 0)")
    )
    state = IterationResult.first(intervals, covered=covered_length)

    def get_inherited_intervals(edges: DataFrame) -> DataFrame:
        # Both sides are read directly from checkpoints, so AQE can split skew on either side.
        return edges.join(
            state.rows.withColumnRenamed("node", "source"), "source"
        ).drop("source")

    key_distribution = get_inherited_intervals(
        reduce(DataFrame.union, edges_by_level)
    ).select(*_NODE_TREE_KEY, start)
    window = SkewAwareWindow(key_distribution, _NODE_TREE_KEY, ["start"])
    island_start = F.when(
        F.nvl(F.col("start") > F.col("reached"), F.lit(True)), F.col("low")
    )
    for edges in cycle(edges_by_level):
        combined = state.rows.unionByName(get_inherited_intervals(edges))
        widest = combined.groupBy(*_NODE_TREE_KEY, "low").agg(
            F.max("high").alias("high")
        )
        with_previous_end = window.preceding_max(
            widest.select("*", start), "reached", F.col("high.position")
        )
        islands = window.running_max(with_previous_end, "opened", island_start).groupBy(
            *_NODE_TREE_KEY, "opened"
        )
        previous_length = state.gauges.covered
        state = state.then(
            islands.agg(F.max("high")).toDF(*intervals.columns), covered=covered_length
        )
        if state.gauges.covered == previous_length:
            break
    return state.rows
