"""A word-level suffix automaton, serialized as flat arrays so that it can be sent to other tasks."""

from __future__ import annotations

import io
from bisect import bisect_left
from collections.abc import Mapping, Sequence
from itertools import chain, repeat

import numpy as np
import zstandard

from registry_lake.llm.arrays import sizes_to_offsets, owners

# Excluding its text, a word adds at most two 32-byte states and three 16-byte transitions.
BYTES_PER_WORD = 112

_ROOT = 0
_SEPARATOR = b""


def compile_automaton(passages: Mapping[int, Sequence[bytes]], window: int) -> bytes:
    """Build and serialize an automaton that records where each ``window``-word sequence first ends.

    Passage ids must follow corpus order. Passages may overlap, but by less than a full window.
    """
    passage_ids = sorted(passages)
    stride = max(map(len, passages.values())) + 1
    vocabulary = {_SEPARATOR: 0}
    symbols, positions = [], []
    for rank, words in enumerate(map(passages.get, passage_ids)):
        symbols += [
            vocabulary.setdefault(word, len(vocabulary))
            for word in (*words, _SEPARATOR)
        ]
        positions.append(rank * stride + np.arange(len(words) + 1))
    transitions, links, depths, prefix_states = _build_automaton(symbols)

    # Map each state to its window state: the state on its suffix link path that represents its last
    # `window` words. All prefixes of the text that end in those words share that window state.
    links = np.array(links, np.int32)
    depths = np.array(depths, np.int32)
    window_states = np.where(
        depths[np.maximum(links, 0)] >= window, links, np.arange(len(links))
    )
    while not np.array_equal(ancestors := window_states[window_states], window_states):
        window_states = ancestors
    first_ends = np.full(len(links), len(passage_ids) * stride)
    np.minimum.at(first_ends, window_states[prefix_states], np.concatenate(positions))

    return _serialize(
        b" ".join(vocabulary),
        sizes=[window, stride],
        numbers=passage_ids,
        arc_counts=list(map(len, transitions)),
        arc_symbols=list(chain.from_iterable(transitions)),
        arc_targets=list(chain.from_iterable(map(dict.values, transitions))),
        links=links,
        depths=depths,
        first_ends=first_ends[window_states],
    )


class SuffixAutomaton:
    """Matches passages against an automaton serialized by ``compile_automaton``."""

    def __init__(self, serialized: bytes) -> None:
        vocabulary, arrays = _deserialize(serialized)
        self._window, self._stride = arrays["sizes"].tolist()
        self._numbers = arrays["numbers"].tolist()
        self._links = arrays["links"].tolist()
        self._depths = arrays["depths"].tolist()
        self._first_ends = arrays["first_ends"].tolist()
        # Transitions are keyed by `word index * num_states + source state`.
        num_states = len(self._links)
        words = vocabulary.split(b" ")
        self._symbols = dict(zip(words, range(0, len(words) * num_states, num_states)))
        keys = arrays["arc_symbols"] * num_states
        keys += owners(sizes_to_offsets(arrays["arc_counts"]))
        self._arcs = dict(zip(keys.tolist(), arrays["arc_targets"].tolist()))

    def matching_statistics(
        self, words: Sequence[bytes]
    ) -> tuple[list[int], list[int]]:
        """Return the length and automaton state of the longest match ending at each word."""
        get_transition = self._arcs.get
        links = self._links
        depths = self._depths
        lengths, states = [], []
        state, length = _ROOT, 0
        for symbol in map(self._symbols.get, words, repeat(-len(links))):
            while (target := get_transition(symbol + state)) is None and state != _ROOT:
                state = links[state]
                length = depths[state]
            if target is not None:
                state, length = target, length + 1
            lengths.append(length)
            states.append(state)
        return lengths, states

    def repeated_spans(
        self, passage_id: int, words: Sequence[bytes]
    ) -> list[list[int]]:
        """Return the maximal spans of a passage covered by windows that also occur earlier."""
        lengths, states = self.matching_statistics(words)
        rank = bisect_left(self._numbers, passage_id)
        is_indexed = self._numbers[rank : rank + 1] == [passage_id]
        window = self._window
        first_ends = self._first_ends
        passage_start = rank * self._stride
        spans: list[list[int]] = []
        for position, (length, state) in enumerate(
            zip(*self.matching_statistics(words))
        ):
            if (
                length >= window
                and first_ends[state] < passage_start + is_indexed * position
            ):
                if spans and spans[-1][1] + window > position:
                    spans[-1][1] = position + 1
                else:
                    spans.append([position + 1 - window, position + 1])
        return spans


def _serialize(vocabulary: bytes, **arrays: Sequence[int]) -> bytes:
    """Delta-encode and compress the arrays. Most are nearly sequential, so deltas compress well."""
    deltas = {
        name: np.diff(np.array(values, np.int64), prepend=0)
        for name, values in arrays.items()
    }
    buffer = io.BytesIO()
    np.savez(buffer, vocabulary=np.frombuffer(vocabulary, np.uint8), **deltas)
    return zstandard.compress(buffer.getvalue(), 1)


def _deserialize(serialized: bytes) -> tuple[bytes, dict[str, np.ndarray]]:
    deltas = dict(np.load(io.BytesIO(zstandard.decompress(serialized))))
    vocabulary = deltas.pop("vocabulary").tobytes()
    return vocabulary, {name: values.cumsum() for name, values in deltas.items()}


def _build_automaton(
    symbols: list[int],
) -> tuple[list[dict[int, int]], list[int], list[int], list[int]]:
    """Build a suffix automaton with the online algorithm of Blumer et al. (1985).

    Returns the transitions, suffix link and depth of each state, and the state of each prefix.
    """
    transitions: list[dict[int, int]] = [{}]
    links, depths, prefix_states = [-1], [0], []
    last = _ROOT
    for symbol in symbols:
        state, last = last, len(transitions)
        transitions.append({})
        links.append(_ROOT)
        depths.append(depths[state] + 1)
        prefix_states.append(last)
        while state >= 0 and symbol not in transitions[state]:
            transitions[state][symbol] = last
            state = links[state]
        if state < 0:
            continue
        target = transitions[state][symbol]
        if depths[target] == depths[state] + 1:
            links[last] = target
            continue
        clone = len(transitions)
        transitions.append(transitions[target].copy())
        links.append(links[target])
        depths.append(depths[state] + 1)
        links[target] = links[last] = clone
        while state >= 0 and transitions[state][symbol] == target:
            transitions[state][symbol] = clone
            state = links[state]
    return transitions, links, depths, prefix_states
