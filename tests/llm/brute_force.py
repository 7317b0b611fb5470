"""Brute-force reference implementations of the operators in plain Python."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Callable, Sequence
from itertools import combinations

from xxhash import xxh64_intdigest


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def groups(
    items: dict[int, object], is_linked: Callable
) -> tuple[dict[int, int], Counter]:
    """Return each id's connected component, labelled by its minimum id, and each id's degree."""
    components, degrees = {node: node for node in items}, Counter()
    for left, right in combinations(items, 2):
        if is_linked(items[left], items[right]):
            degrees.update((left, right))
            low, high = sorted((components[left], components[right]))
            if low != high:
                components = {
                    key: low if value == high else value
                    for key, value in components.items()
                }
    return components, degrees


def simhash(text: str | None) -> int:
    tokens = words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = [
        tokens[i : i + 3] for i in range(max(len(tokens) - 2, min(len(tokens), 1)))
    ]
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def cosine_similarity(
    left: Sequence[float] | None, right: Sequence[float] | None
) -> float:
    """Return the cosine similarity of two vectors, or NaN if it is undefined."""
    if not left or not right or len(left) != len(right) or None in (*left, *right):
        return math.nan
    if not all(map(math.isfinite, (*left, *right))) or not any(left) or not any(right):
        return math.nan
    left_norm = math.hypot(*left)
    right_norm = math.hypot(*right)
    return sum(a / left_norm * (b / right_norm) for a, b in zip(left, right))


def deduplicate_words(
    texts: dict[int, str | None], window: int
) -> dict[int, list[str]]:
    seen, deduplicated = set(), {}
    for doc_id in sorted(texts):
        tokens, removed = words(texts[doc_id]), set()
        for start in range(len(tokens) - window + 1):
            ngram = tuple(tokens[start : start + window])
            if ngram in seen:
                removed.update(range(start, start + window))
            seen.add(ngram)
        deduplicated[doc_id] = [
            word for i, word in enumerate(tokens) if i not in removed
        ]
    return deduplicated


def compute_mix_targets(sizes: dict[str | None, int]) -> dict[str | None, float]:
    """Return each source's target size for cyclic weights 1, 2, 3, capped at 3x upsampling."""
    sources = sorted(sizes, key=lambda name: (name is None, name))
    weights = {name: 1 + rank % 3 for rank, name in enumerate(sources)}
    targets: dict[str | None, float] = {}
    while weights:
        scale = (sum(sizes.values()) - sum(targets.values())) / sum(weights.values())
        capped = [name for name in weights if scale * weights[name] > 3 * sizes[name]]
        if not capped:
            return targets | {name: scale * weight for name, weight in weights.items()}
        for name in capped:
            targets[name] = 3.0 * sizes[name]
            del weights[name]
    return targets


def find_pattern_secrets(
    text: str | None, whole_matches: bool = False
) -> list[tuple[str, int, int]]:
    keyword_pattern = "(password|passwd|secret|token|api_?key)"
    assignment_pattern = (
        keyword_pattern + r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    )
    rules = (
        ("assign", re.compile(assignment_pattern, re.ASCII | re.IGNORECASE), 2, 6),
        ("access", re.compile("AKIA[A-Z0-9]+"), 0, 20),
        ("hex", re.compile("[0-9a-f]+"), 0, 24),
    )
    spans = [
        (kind, *match.span(0 if whole_matches else group))
        for kind, pattern, group, min_length in rules
        for match in pattern.finditer(text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])
