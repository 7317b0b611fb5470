"""Epsilon grid order join of two sorted blocks of vectors (Böhm et al., SIGMOD 2001).

Vectors are sorted by their cell in a grid with side length epsilon, so a contiguous block spans
few cells in the leading dimensions. The join recursively splits the larger of two blocks in half
and prunes any pair of blocks whose bounding boxes are more than epsilon apart.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

# Blocks with at most this many rows are compared with a single matrix multiplication.
LEAF_ROWS = 128

# Added to epsilon so that rounding error in a projection never prunes a pair at the threshold.
_TOLERANCE = 1e-6


def cosine_to_distance(min_cosine: float) -> float:
    """Return epsilon, the maximum distance between unit vectors with this cosine similarity."""
    return math.sqrt(2 - 2 * min_cosine) + _TOLERANCE


def rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Cast to float64 and scale each row exactly, by a power of two, so squares cannot overflow."""
    vectors = vectors.astype(np.float64)
    _, exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))
    return np.ldexp(vectors, -exponents)


def to_unit_vectors(vectors: np.ndarray, num_dims: int) -> np.ndarray:
    """L2-normalize, then truncate or zero-pad to ``num_dims``, which never increases distances."""
    vectors = rescale_vectors(vectors)
    normalized = (vectors / np.linalg.norm(vectors, axis=1, keepdims=True))[
        :, :num_dims
    ]
    return np.pad(normalized, ((0, 0), (0, num_dims - normalized.shape[1])))


@dataclass(frozen=True)
class VectorBlock:
    """A slice of the sorted vectors from index ``start``, with their projections in ``places``."""

    start: int
    vectors: np.ndarray
    squares: np.ndarray
    places: np.ndarray

    @classmethod
    def of(cls, start: int, vectors: np.ndarray, axes: np.ndarray) -> VectorBlock:
        """Build a block by projecting raw vectors onto orthonormal ``axes``."""
        scaled = rescale_vectors(vectors)
        return cls(
            start,
            scaled,
            (scaled**2).sum(axis=1),
            to_unit_vectors(vectors, len(axes)) @ axes,
        )

    def __len__(self) -> int:
        return len(self.vectors)

    def halves(self) -> Iterator[VectorBlock]:
        """Yield the first and second halves of the block."""
        for half in (slice(0, len(self) // 2), slice(len(self) // 2, None)):
            start = self.start + half.start
            yield VectorBlock(
                start, self.vectors[half], self.squares[half], self.places[half]
            )

    def gap(self, other: VectorBlock) -> float:
        """Return the distance between bounding boxes, a lower bound on unit vector distances."""
        gap_above = self.places.min(axis=0) - other.places.max(axis=0)
        gap_below = other.places.min(axis=0) - self.places.max(axis=0)
        return float(np.linalg.norm(np.maximum(np.maximum(gap_above, gap_below), 0)))


def find_similar_pairs(
    left: VectorBlock, right: VectorBlock, min_cosine: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the indices of all pairs with similarity >= ``min_cosine`` and left < right index."""
    if left.start >= right.start + len(right) or left.gap(right) > cosine_to_distance(
        min_cosine
    ):
        return
    if max(len(left), len(right)) <= LEAF_ROWS:
        cosines = (
            left.vectors
            @ right.vectors.T
            / np.sqrt(np.outer(left.squares, right.squares))
        )
        rows, columns = np.nonzero(cosines >= min_cosine)
        left_idx = rows + left.start
        right_idx = columns + right.start
        yield left_idx[left_idx < right_idx], right_idx[left_idx < right_idx]
    elif len(left) >= len(right):
        for half in left.halves():
            yield from find_similar_pairs(half, right, min_cosine)
    else:
        for half in right.halves():
            yield from find_similar_pairs(left, half, min_cosine)
