"""Iterative, join-based graph algorithms. The iteration count is logarithmic in path length.

Each iteration is checkpointed to the shared scratch directory, which keeps query plans short and
tolerates executor loss between iterations. Joins are salted to handle the skew that arises when
many nodes point to the same node.
"""

from registry_lake.operators.graph.ancestors import ancestor_totals
from registry_lake.operators.graph.components import connected_components
from registry_lake.operators.graph.roots import nearest_roots

__all__ = ["ancestor_totals", "connected_components", "nearest_roots"]
