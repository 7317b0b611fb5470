"""Statistical tests of whether a token is uniformly random in its inferred encoding."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase, digits

# Character classes for each encoding, ordered from the smallest alphabet to the largest.
ENCODINGS = {
    "hex": (digits, "abcdef"),
    "upper hex": (digits, "ABCDEF"),
    "base32": ("234567", ascii_uppercase),
    "base36": (digits, ascii_lowercase),
    "upper base36": (digits, ascii_uppercase),
    "base62": (digits, ascii_uppercase, ascii_lowercase),
    "base64": (digits + "+/", ascii_uppercase, ascii_lowercase),
    "base64url": (digits + "-_", ascii_uppercase, ascii_lowercase),
}


def infer_encoding(token: str) -> str | None:
    """Return the encoding with the smallest alphabet that covers the token, or None.

    The token must contain at least two of digits, uppercase letters and lowercase letters.
    Otherwise it is treated as a plain word or number.
    """
    chars = set(token)
    if sum(not chars.isdisjoint(char_class) for char_class in ENCODINGS["base62"]) < 2:
        return None
    return next(
        (name for name, classes in ENCODINGS.items() if chars <= set("".join(classes))),
        None,
    )


def randomness(token: str) -> float | None:
    """Return the p-value for the token being uniformly random, or None if no encoding matches.

    Combines four tests with Fisher's method: symbol uniformity, character class uniformity, a runs
    test on the two halves of the alphabet, and serial correlation.
    """
    encoding = infer_encoding(token)
    if encoding is None:
        return None
    classes = ENCODINGS[encoding]
    alphabet = "".join(classes)
    counts = Counter(token)
    values = list(map(alphabet.index, token))
    p_values = (
        uniformity_p_value(
            [counts[symbol] for symbol in alphabet], [1] * len(alphabet)
        ),
        uniformity_p_value(
            [sum(counts[s] for s in chars) for chars in classes],
            list(map(len, classes)),
        ),
        runs_p_value([2 * value >= len(alphabet) for value in values]),
        serial_correlation_p_value(values, len(alphabet)),
    )
    if not all(p_values):
        return 0.0
    return chi_squared_tail(-2 * sum(map(math.log, p_values)), 2 * len(p_values))


def uniformity_p_value(counts: Sequence[int], weights: Sequence[int]) -> float:
    """Return Pearson's chi-squared p-value for ``counts`` being proportional to ``weights``."""
    scale = sum(counts) / sum(weights)
    statistic = sum((n - scale * w) ** 2 / (scale * w) for n, w in zip(counts, weights))
    return chi_squared_tail(statistic, len(counts) - 1)


def runs_p_value(bits: Sequence[bool]) -> float:
    """Return the two-sided p-value of a runs test, assuming independent, unbiased bits."""
    num_pairs = len(bits) - 1
    transitions = sum(prev != curr for prev, curr in zip(bits, bits[1:]))
    return _two_sided_p_value(
        max(abs(2 * transitions - num_pairs) - 1, 0) / math.sqrt(num_pairs)
    )


def serial_correlation_p_value(values: Sequence[int], alphabet_size: int) -> float:
    """Return the two-sided p-value for lag-1 correlation of uniform values below ``alphabet_size``."""
    mean = (alphabet_size - 1) / 2
    variance = (alphabet_size**2 - 1) / 12
    product_sum = sum(
        (prev - mean) * (curr - mean) for prev, curr in zip(values, values[1:])
    )
    return _two_sided_p_value(product_sum / variance / math.sqrt(len(values) - 1))


def chi_squared_tail(statistic: float, degrees_of_freedom: int) -> float:
    """Return the chi-squared survival function, ``P(X >= statistic)``."""
    half = statistic / 2
    if degrees_of_freedom % 2:
        tail = math.erfc(math.sqrt(half))
        term = 2 * math.sqrt(half / math.pi)
        order = 1.5
    else:
        tail, term, order = 0.0, 1.0, 1.0
    term *= math.exp(-half)
    for step in range(degrees_of_freedom // 2):
        tail += term
        term *= half / (order + step)
    return min(tail, 1.0)


def _two_sided_p_value(z_score: float) -> float:
    return math.erfc(abs(z_score) / math.sqrt(2))
