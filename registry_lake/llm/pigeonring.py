"""The pigeonring filter for Hamming distance (Qin and Xiao, "Pigeonring", VLDB 2018).

Partition the bits into m segments arranged in a ring. If two values differ in at most d bits, there
is a starting segment from which every chain of l consecutive segments contains at most l * d / m
differing bits. Chains with a threshold below one bit must match exactly, so they serve as a
grouping key. Longer chains prune the candidates within each group.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

_POPCOUNT_TABLE = np.array([bin(value).count("1") for value in range(256)], np.uint8)


def popcount(values: np.ndarray) -> np.ndarray:
    """Count the set bits in each 64-bit value."""
    byte_counts = _POPCOUNT_TABLE[values.view(np.uint8)].view(np.uint64)
    return byte_counts * np.uint64(0x0101010101010101) >> np.uint64(56)


@dataclass(frozen=True)
class Ring:
    """A ring over the bits set in the ``free`` mask, for values that match on all other bits."""

    free: int
    max_distance: int

    @property
    def segments(self) -> int:
        """The minimum segment count for which a two-segment chain must match exactly."""
        return 2 * self.max_distance + 1

    def chains(self, start: int) -> dict[int, int]:
        """Map each distance threshold to the bitmask of its longest chain from ``start``."""
        bits = [
            1 << bit if bit < 63 else -(1 << 63)
            for bit in range(64)
            if self.free >> bit & 1
        ]
        masks, mask = {}, 0
        for length in range(1, self.segments + 1):
            mask |= sum(bits[(start + length - 1) % self.segments :: self.segments])
            masks[length * self.max_distance // self.segments] = mask
        return masks

    def close_pairs(
        self, start: int, values: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield index pairs of same-bucket values within every chain threshold from ``start``.

        ``offsets`` delimit the buckets. The last chain spans the whole ring, so it checks the full
        Hamming distance.
        """
        chains = [
            (threshold, mask)
            for threshold, mask in self.chains(start).items()
            if threshold
        ]
        left_idx = np.arange(len(values))
        remaining_in_bucket = np.repeat(offsets[1:], np.diff(offsets)) - left_idx - 1
        for step in range(1, remaining_in_bucket.max(initial=0) + 1):
            candidates = left_idx = left_idx[remaining_in_bucket[left_idx] >= step]
            for threshold, mask in chains:
                diff_bits = (values[candidates] ^ values[candidates + step]) & mask
                candidates = candidates[popcount(diff_bits) <= threshold]
            yield candidates, candidates + step
