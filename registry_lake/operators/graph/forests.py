"""Pointer jumping for ``(node, to)`` graphs in which each node has at most one outgoing edge."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from registry_lake import scratch
from registry_lake.operators.graph.passes import IterationResult
from registry_lake.operators.skew import SkewAwareWindow


def build_jump_tables(edges: DataFrame) -> list[DataFrame]:
    """Build tables mapping each ``node`` ``to`` the node 1, 2, 4... hops away, or its chain's end.

    The last table follows each chain to its end, or once around the cycle it leads into. In that
    table, ``least`` equals ``node`` for exactly one node per cycle.
    """
    target_count = F.count_distinct("to")
    tables = [
        IterationResult.first(
            edges.select("node", "to", F.col("to").alias("least")), targets=target_count
        )
    ]
    while True:
        previous = tables[-1]
        doubled = previous.with_next("to", previous.rows).select(
            "node",
            F.coalesce("next.to", "to").alias("to"),
            F.least("least", "next.least").alias("least"),
            (F.col("next.least") < F.col("least")).alias("lowered"),
        )
        tables.append(
            previous.then(doubled, targets=target_count, lowered=F.count_if("lowered"))
        )
        # The set of targets shrinks until only chain ends and cycle nodes remain.
        if (
            tables[-1].gauges.targets == previous.gauges.targets
            and not tables[-1].gauges.lowered
        ):
            return [table.rows for table in tables]


def compute_subtree_intervals(tree_edges: DataFrame, weights: DataFrame) -> DataFrame:
    """Label each subtree with its Euler tour interval. Return ``(node, tree, low, high)``.

    ``tree_edges`` maps each ``node`` ``to`` its parent in a forest, with a numeric ``rank`` that
    orders siblings. ``weights`` has one row per node. ``low`` and ``high`` hold the ``position``
    and the prefix sum of each weight at the interval's endpoints.
    """
    weight_cols = [name for name in weights.columns if name != "node"]
    tree_edges = scratch.checkpoint(tree_edges)
    siblings = SkewAwareWindow(tree_edges, ["to"], ["rank", "node"]).previous(
        tree_edges, "sibling"
    )
    last_children = tree_edges.groupBy("to").agg(
        F.max(F.struct("rank", "node"))["node"]
    )
    tree_nodes = weights.join(siblings, "node", "left")
    tree_nodes = tree_nodes.join(last_children.toDF("node", "last"), "node", "left")

    def build_event_key(node_col: str, is_exit: bool) -> Column:
        event_key = F.struct(
            F.col(node_col).alias("node"), F.lit(is_exit).alias("leaving")
        )
        return F.when(F.col(node_col).isNotNull(), event_key)

    def build_tour_event(is_exit: bool, *predecessors: Column) -> Column:
        increments = {
            "position": F.lit(1).cast("long"),
            **{name: F.col(name) for name in weight_cols},
        }
        return F.struct(
            build_event_key("node", is_exit).alias("node"),
            F.coalesce(*predecessors).alias("to"),
            F.col("node").alias("end"),
            *(
                (increment * int(is_exit)).alias(name)
                for name, increment in increments.items()
            ),
        )

    enter_event = build_tour_event(
        False, build_event_key("sibling.node", True), build_event_key("to", False)
    )
    exit_event = build_tour_event(
        True, build_event_key("last", True), build_event_key("node", False)
    )
    tour = _compute_suffix_sums(
        tree_nodes.select(F.inline(F.array(enter_event, exit_event)))
    )
    prefix_sums = F.struct("position", *weight_cols)
    return tour.groupBy(
        F.col("node.node").alias("node"), F.col("end").alias("tree")
    ).agg(F.min(prefix_sums).alias("low"), F.max(prefix_sums).alias("high"))


def _compute_suffix_sums(linked_lists: DataFrame) -> DataFrame:
    """Compute suffix sums along each linked list and propagate the tail's ``end`` to every node."""
    value_cols = [
        name for name in linked_lists.columns if name not in ("node", "to", "end")
    ]
    sums = {
        name: F.col(name) + F.coalesce(F.col("next")[name], F.lit(0))
        for name in value_cols
    }
    jump_updates = {
        "to": F.col("next.to"),
        "end": F.coalesce("next.end", "end"),
        **sums,
    }
    state = IterationResult.first(linked_lists, unfinished=F.count("to"))
    while state.gauges.unfinished:
        doubled = (
            state.with_next("to", state.rows)
            .withColumns(jump_updates)
            .select(linked_lists.columns)
        )
        state = state.then(doubled, unfinished=F.count("to"))
    return state.rows
