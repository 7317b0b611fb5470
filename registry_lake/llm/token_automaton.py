"""A token-level DFA that accepts exactly the sequences produced by BPE.

The construction follows Berglund, Martens and van der Merwe, "Constructing a BPE Tokenization
DFA" (2024). It starts from a single state that accepts every byte sequence and applies one gadget
per merge, in rank order. Encoding a word finds the unique accepted path whose labels concatenate
to that word; decoding emits the labels along a path.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Mapping, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from registry_lake.llm.arrays import (
    from_byte_buffer,
    to_byte_buffer,
    to_list_array,
    sizes_to_offsets,
    owners,
)

START_STATE = 0
NONE = -1


class TokenAutomaton:
    """The compiled DFA for a byte-level BPE vocabulary.

    All arcs for a token lead to the same state, ``_targets[token]``. A state's outgoing arcs form
    one row of the transition table, run-length encoded as the boundaries of runs of missing arcs.
    """

    def __init__(
        self,
        ids: Mapping[bytes, int],
        merges: Sequence[tuple[bytes, bytes]],
        special_tokens: Sequence[bytes] = (),
    ) -> None:
        """Compile ``merges``. ``special_tokens`` do not come from merges and match atomically."""
        labels = [b""] * (max(ids.values()) + 1)
        for label, token in ids.items():
            labels[token] = label
        self._labels = pa.array(labels, pa.large_binary())
        self._lengths = np.array([len(label) for label in labels])
        merge_ids = [
            (ids[left], ids[right], ids[left + right]) for left, right in merges
        ]
        alphabet = [ids[bytes([byte])] for byte in range(256)] + [
            ids[label] for label in special_tokens
        ]
        columns, rows = _apply_gadgets(alphabet, merge_ids, len(labels))

        states = {(): START_STATE}
        self._columns = np.array(columns)
        self._targets = np.zeros(len(labels), np.int64)
        self._targets[list(rows)] = [
            states.setdefault(row, len(states)) for row in rows.values()
        ]
        self._row_width = len(labels) + 1
        row_starts = (
            owners(sizes_to_offsets([len(row) for row in states])) * self._row_width
        )
        table = row_starts + np.fromiter(chain.from_iterable(states), np.int64)
        self._table = table.astype(np.min_scalar_type(len(states) * self._row_width))
        self._trie = _LabelTrie({labels[token]: token for token in rows}, len(labels))

    def has_arc(self, states: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """Return whether each state has an outgoing arc for the corresponding token."""
        flat_indices = (states * self._row_width + self._columns[tokens]).astype(
            self._table.dtype
        )
        return np.searchsorted(self._table, flat_indices, side="right") % 2 == 0

    def accepts(self, tokens: Sequence[int]) -> bool:
        """Return whether ``tokens`` is the BPE encoding of the word it decodes to."""
        path = np.array(tokens, np.int64)
        states = np.append(START_STATE, self._targets[path])[:-1]
        return bool(self._trie.holds(path).all() and self.has_arc(states, path).all())

    def encode(self, words: pa.Array) -> pa.ListArray:
        """Encode each non-empty word as token ids, vectorizing each transition across all words.

        The search tries the arcs matching the next bytes, longest first, and backtracks at a dead
        end. Only one accepted path reaches any byte position, so no position is visited twice.
        """
        data, offsets = to_byte_buffer(words)
        longest_match = np.append(self._trie.longest_labels(data, offsets), NONE)
        token_ending_at = np.full(len(data) + 1, NONE, np.int32)
        start, end = offsets[:-1], offsets[1:]
        pos, token = start.copy(), longest_match[start]
        while len(pos):
            prev_token = token_ending_at[pos]
            state = np.where(pos == start, START_STATE, self._targets[prev_token])
            must_backtrack = token == NONE
            can_advance = ~must_backtrack & self.has_arc(state, token)
            token_ending_at[pos[must_backtrack]] = NONE
            token = np.where(must_backtrack, prev_token, token)
            pos += (can_advance.astype(np.int8) - must_backtrack) * self._lengths[token]
            token_ending_at[pos[can_advance]] = token[can_advance]
            token = np.where(can_advance, longest_match[pos], self._trie.shorter[token])
            active = pos < end
            if not active.all():
                start = start[active]
                end = end[active]
                pos = pos[active]
                token = token[active]
        token_ends = np.flatnonzero(token_ending_at != NONE)
        return to_list_array(
            token_ending_at[token_ends],
            np.searchsorted(token_ends, offsets, side="right"),
        )

    def decode(self, token_lists: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to bytes, skipping null and unknown tokens."""
        tokens = token_lists.flatten().fill_null(NONE).to_numpy()
        is_known = (tokens >= 0) & (tokens < len(self._labels))
        sizes = pc.list_value_length(token_lists).fill_null(0).to_numpy()
        data, offsets = to_byte_buffer(self._labels.take(tokens[is_known]))
        return from_byte_buffer(
            data, offsets[sizes_to_offsets(is_known)[sizes_to_offsets(sizes)]]
        )


def _apply_gadgets(
    alphabet: Sequence[int], merges: Sequence[tuple[int, int, int]], size: int
) -> tuple[list[int], dict[int, tuple[int, ...]]]:
    """Return each token's table column and, for tokens with arcs, the row of their target state.

    The gadget for merging u and v adds an arc uv parallel to every path u, v, and redirects the
    arcs for u to a copy of their target state with no arc for v. That copy also lacks every token
    that later merges derive from v. Columns are ordered so that those tokens and v are contiguous.
    """
    subtree_sizes = [1] * size
    for left, _, merged in reversed(merges):
        subtree_sizes[left] += subtree_sizes[merged]
    next_free_column: dict[int, int] = {}
    columns, width = [0] * size, 0
    for token in alphabet:
        next_free_column[token], width = width, width + subtree_sizes[token]
        columns[token] = width - 1

    rows: dict[int, tuple[int, ...]] = dict.fromkeys(alphabet, ())
    for left, right, merged in merges:
        if (
            left not in next_free_column
            or right not in next_free_column
            or merged in next_free_column
        ):
            raise ValueError(
                "each token must come from one merge, after the merges of its parts"
            )
        if (
            left in rows
            and right in rows
            and bisect_right(rows[left], columns[right]) % 2 == 0
        ):
            rows[merged] = rows[right]
            rows[left] = _clear_arcs(
                rows[left], next_free_column[right], columns[right] + 1
            )
        next_free_column[merged] = next_free_column[left]
        next_free_column[left] += subtree_sizes[merged]
        columns[merged] = next_free_column[left] - 1
    return columns, rows


def _clear_arcs(row: tuple[int, ...], start: int, end: int) -> tuple[int, ...]:
    """Return a copy of ``row`` with the arcs in columns ``[start, end)`` removed."""
    lo = bisect_left(row, start)
    hi = bisect_right(row, end)
    start_boundary = () if lo % 2 else (start,)
    end_boundary = () if hi % 2 else (end,)
    return row[:lo] + start_boundary + end_boundary + row[hi:]


class _LabelTrie:
    """A trie for longest-prefix matching of token labels; ``shorter`` links to the next match."""

    def __init__(self, token_ids: Mapping[bytes, int], size: int) -> None:
        children: list[dict[int, int]] = [{}]
        longest_match = [NONE]
        self.shorter = np.full(size, NONE)
        for label in sorted(token_ids):
            node = 0
            for byte in label:
                if byte not in children[node]:
                    children[node][byte] = len(children)
                    children.append({})
                    longest_match.append(longest_match[node])
                node = children[node][byte]
            self.shorter[token_ids[label]], longest_match[node] = (
                longest_match[node],
                token_ids[label],
            )
        self._longest = np.array(longest_match, np.int32)

        # A node's cells span only its min to max byte; lookups outside that fail the parent check.
        bases = []
        cells = [0] * 256
        parents = [NONE] * len(children)
        for node, edges in enumerate(children):
            min_byte, max_byte = min(edges, default=0), max(edges, default=-1)
            bases.append(len(cells) - min_byte)
            cells.extend(edges.get(byte, 0) for byte in range(min_byte, max_byte + 1))
            for child in edges.values():
                parents[child] = node
        self._bases = np.array(bases, np.int32)
        self._cells = np.array(cells + [0] * 256, np.int32)
        self._parents = np.array(parents, np.int32)

    def holds(self, tokens: np.ndarray) -> np.ndarray:
        """Return whether each token labels at least one arc."""
        return np.isin(tokens, self._longest)

    def longest_labels(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the longest token starting at each byte that does not cross a word boundary."""
        current_nodes = np.zeros(len(data), np.int32)
        start = np.arange(len(data))
        remaining_bytes = np.repeat(offsets[1:], np.diff(offsets)) - start
        depth = 0
        while len(start):
            node = current_nodes[start]
            child = self._cells[self._bases[node] + data[start + depth]]
            has_child = self._parents[child] == node
            start = start[has_child]
            current_nodes[start] = child[has_child]
            depth += 1
            start = start[remaining_bytes[start] > depth]
        return self._longest[current_nodes]
