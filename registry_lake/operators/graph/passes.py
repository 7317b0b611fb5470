"""The state that an iterative algorithm carries from one pass to the next."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from registry_lake import scratch
from registry_lake.operators.skew import (
    get_hot_key_threshold,
    find_hot_keys,
    salted_lookup_join,
)

# A checkpoint is quicker than a table, but keeps the optimizer's size estimate, which every
# self-join squares. A table every few passes resets that, before planning itself gets slow.
_ITERATIONS_PER_TABLE = 4


@dataclass(frozen=True)
class IterationResult:
    """The saved rows of one pass, and ``gauges`` of them: ``size`` and any named aggregates."""

    rows: DataFrame
    gauges: Row
    number: int

    @classmethod
    def first(cls, rows: DataFrame, **gauges: Column) -> IterationResult:
        """Save the starting state."""
        return cls._save(rows, gauges, number=1)

    def then(self, rows: DataFrame, **gauges: Column) -> IterationResult:
        """Save the state that follows this one."""
        return self._save(rows, gauges, self.number + 1)

    @classmethod
    def _save(
        cls, rows: DataFrame, gauges: dict[str, Column], number: int
    ) -> IterationResult:
        if number % _ITERATIONS_PER_TABLE:
            saved = scratch.checkpoint(rows)
        else:
            with scratch.Workspace(rows.sparkSession, "graph") as work:
                saved = scratch.checkpoint(work.stage(rows))
        named = (
            gauge.alias(name)
            for name, gauge in {"size": F.count("*"), **gauges}.items()
        )
        return cls(saved, saved.agg(*named).first(), number)

    def hot(self, key: str) -> list[int]:
        """The hot values of a column. With too few rows for there to be one, no job is run."""
        too_small = self.gauges.size < get_hot_key_threshold(self.rows.sparkSession)
        return [] if too_small else find_hot_keys(self.rows, [key])

    def with_next(self, key: str, nodes: DataFrame) -> DataFrame:
        """Add ``next``: the row of ``nodes`` that the ``key`` column points at, or null."""
        return join_node_row(self.rows, key, nodes, self.hot(key))


def join_node_row(
    rows: DataFrame, key: str, nodes: DataFrame, hot: list[int], name: str = "next"
) -> DataFrame:
    """Add the row of ``nodes`` that a ``key`` column with these ``hot`` values points at."""
    lookup = nodes.select(F.col("node").alias(key), F.struct("*").alias(name))
    return salted_lookup_join(rows, lookup, [key], hot=hot)
