"""Detect and redact credentials using known patterns and randomness tests on long tokens.

The null hypothesis is that a long token is a random key. It is only considered safe if the tests in
``randomness`` reject that hypothesis. A false rejection is the costly error because it leaves a key
in the corpus, so the Benjamini-Hochberg procedure bounds the expected fraction of random keys among
the tokens considered safe. The procedure runs over the whole corpus, separately for each length
bucket, because statistical power increases with token length.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from registry_lake.llm.frames import (
    Columns,
    flat_map_batches,
    sanitize_text,
    with_arrow_columns,
)
from registry_lake.llm.randomness import randomness

FALSE_DISCOVERY_RATE = 0.01
PLACEHOLDER = "<SECRET>"

# Maps each kind to a regex whose first group captures the secret, and that group's minimum length.
PATTERNS = {
    "assign": (
        r"""(?i)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([a-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 20),
    "hex": (r"([0-9a-f]{24,})", 24),
}
RANDOM = "random"

# Tokens under 20 characters are too short to be strong keys or to test reliably.
_TOKEN_PATTERN = r"[A-Za-z0-9+/_-]{20,}"
_TOKEN_PART_PATTERN = re.compile(r"[A-Za-z0-9]{20,}")

# Histogram bins per halving of the p-value. P-values are rounded up, which errs towards flagging.
_STEPS_PER_HALVING = 8
_MIN_P_VALUE = 2.0**-64


class Span(NamedTuple):
    """The location of a secret as code point offsets, with ``end`` exclusive."""

    kind: str
    start: int
    end: int


@dataclass(frozen=True)
class SecretScanner:
    """Detects secrets using known patterns and calibrated p-value thresholds.

    ``cleared_up_to`` maps each length bucket to the largest p-value at which a token is considered
    safe. Buckets not seen during calibration fall back to ``rate``, the threshold for a single test.
    """

    cleared_up_to: Mapping[int, float]
    rate: float = FALSE_DISCOVERY_RATE

    def spans(
        self, texts: pa.Array, *, whole_matches: bool = False
    ) -> list[list[Span]]:
        """Return the secret spans in each text, ordered by start offset and then by kind.

        A random token is omitted if another span already covers it. An assignment's span covers
        only the value, or the full match including the name if ``whole_matches`` is set.
        """
        spans_by_row: list[list[Span]] = [[] for _ in range(len(texts))]
        for kind, (pattern, min_length) in PATTERNS.items():
            for row, match in _iter_matches(texts, pattern):
                if len(match[1]) >= min_length:
                    spans_by_row[row].append(
                        Span(kind, *match.span(0 if whole_matches else 1))
                    )
        for row, token in _iter_candidate_tokens(texts):
            p_value = randomness(token[0]) or 0.0
            if p_value > self.cleared_up_to.get(
                length_bucket(len(token[0])), self.rate
            ):
                spans_by_row[row].append(Span(RANDOM, *token.span()))
        return list(map(_sort_spans, spans_by_row))


def length_bucket(length: int) -> int:
    """Return the log-scale bucket for a token length, with two buckets per doubling."""
    return (length * length).bit_length()


def calibrate(
    docs: DataFrame, rate: float = FALSE_DISCOVERY_RATE, *, text: str = "text"
) -> SecretScanner:
    """Build a scanner with p-value thresholds calibrated on all distinct long tokens.

    Only one threshold per length bucket is collected to the driver.
    """

    def score_tokens(batch: pa.RecordBatch) -> Iterator[Columns]:
        tokens = list({token[0] for _, token in _iter_candidate_tokens(batch["text"])})
        yield {
            "token": [xxh3_64_intdigest(token.encode()) >> 1 for token in tokens],
            "length_class": [length_bucket(len(token)) for token in tokens],
            "p_value": list(map(randomness, tokens)),
        }

    texts = docs.select(sanitize_text(text).alias("text"))
    tokens = flat_map_batches(
        texts, score_tokens, "token long, length_class int, p_value double"
    )
    bin_index = F.ceil(
        F.log2(F.greatest("p_value", F.lit(_MIN_P_VALUE))) * _STEPS_PER_HALVING
    )
    upper_bound = F.pow(2.0, bin_index / _STEPS_PER_HALVING).alias("bound")
    window = Window.partitionBy("length_class")
    rank_fraction = F.sum("count").over(window.orderBy("bound")) / F.sum("count").over(
        window
    )
    thresholds = (
        tokens.dropna()
        .distinct()
        .groupBy("length_class", upper_bound)
        .count()
        .withColumn("passes", F.col("bound") <= rate * rank_fraction)
        .groupBy("length_class")
        .agg(F.max(F.when(F.col("passes"), F.col("bound")).otherwise(0.0)))
    )
    return SecretScanner(dict(thresholds.collect()), rate)


def scan(
    docs: DataFrame,
    scanner: SecretScanner,
    *,
    text: str = "text",
    whole_matches: bool = False,
) -> DataFrame:
    """Add a ``secrets`` column with the sorted ``(kind, start, end)`` spans found in the full text.

    Null and empty texts produce an empty array. Spans of different kinds may overlap. With
    ``whole_matches``, an assignment's span starts at the name instead of the value.
    """

    def scan_batch(texts: pa.Array) -> Columns:
        return {"secrets": scanner.spans(texts, whole_matches=whole_matches)}

    schema = "secrets array<struct<kind: string, start: long, end: long>>"
    return with_arrow_columns(docs, scan_batch, [sanitize_text(text)], schema)


def redact(
    docs: DataFrame,
    scanner: SecretScanner,
    *,
    text: str = "text",
    placeholder: str = PLACEHOLDER,
) -> DataFrame:
    """Replace each secret in the ``text`` column with ``placeholder``, merging overlapping spans.

    Nulls and texts without secrets are preserved.
    """

    def redact_batch(texts: pa.Array) -> Columns:
        rows = zip(texts.to_pylist(), scanner.spans(texts))
        return {
            text: [
                _mask_spans(doc, spans, placeholder) if spans else doc
                for doc, spans in rows
            ]
        }

    return with_arrow_columns(
        docs, redact_batch, [F.make_valid_utf8(text)], f"`{text}` string"
    )


def _iter_matches(texts: pa.Array, pattern: str) -> Iterator[tuple[int, re.Match[str]]]:
    """Yield ``(row index, match)`` pairs, prefiltering rows with Arrow's much faster regex engine."""
    for row in pc.indices_nonzero(pc.match_substring_regex(texts, pattern)).to_pylist():
        yield from (
            (row, match) for match in re.finditer(pattern, texts[row].as_py(), re.ASCII)
        )


def _iter_candidate_tokens(texts: pa.Array) -> Iterator[tuple[int, re.Match[str]]]:
    """Yield long tokens and their long parts, since a key may have a prefix or be part of a path."""
    for row, token in _iter_matches(texts, _TOKEN_PATTERN):
        yield row, token
        if not token[0].isalnum():
            yield from (
                (row, part)
                for part in _TOKEN_PART_PATTERN.finditer(token.string, *token.span())
            )


def _sort_spans(found: list[Span]) -> list[Span]:
    spans, max_end = [], 0
    for span in sorted(found, key=lambda span: span.start):
        if span.kind != RANDOM or span.end > max_end:
            spans.append(span)
            max_end = max(max_end, span.end)
    return spans


def _mask_spans(text: str, spans: list[Span], placeholder: str) -> str:
    parts, cursor = [], 0
    for span in spans:
        if span.start >= cursor:
            parts += [text[cursor : span.start], placeholder]
        cursor = max(cursor, span.end)
    return "".join(parts) + text[cursor:]
