"""Vectorized, language-agnostic text quality statistics for a batch of texts."""

from __future__ import annotations

import unicodedata

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from registry_lake.llm.arrays import (
    TokenizedBatch,
    classify_code_points,
    to_code_points,
    owners,
    split_lines,
    split_words,
)

_CHAR_CLASSES = (
    "lower",
    "upper",
    "digit",
    "blank",
    "full_stop",
    "pause",
    "emphasis",
    "symbol",
    "other",
)


def text_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Return statistics over each full text, keyed by name. Ratios and means of no items are 0."""
    return {
        **_word_statistics(split_words(texts)),
        **_line_statistics(split_lines(texts)),
        **_character_statistics(texts),
    }


def _character_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    code_points, offsets = to_code_points(texts)
    bin_indices = owners(offsets) * len(_CHAR_CLASSES)
    bin_indices += classify_code_points(
        code_points, lambda char: _CHAR_CLASSES.index(_classify_char(char))
    )
    counts = np.bincount(
        bin_indices, minlength=len(texts) * len(_CHAR_CLASSES)
    ).reshape(-1, len(_CHAR_CLASSES))
    ratios = counts / np.maximum(np.diff(offsets), 1)[:, None]
    return {f"{name}_share": ratio for name, ratio in zip(_CHAR_CLASSES, ratios.T)}


def _word_statistics(words: TokenizedBatch) -> dict[str, np.ndarray]:
    aggregator = _PerTextAggregator(words)
    lengths = pc.utf8_length(words.vocabulary).to_numpy()[words.codes].astype(float)
    mean_length = aggregator.mean(lengths)
    distinct_word_ratio, top_word_ratio = aggregator.distinct_and_top_share(words.codes)
    next_codes = np.roll(words.codes, -1) + 1
    next_codes[np.diff(aggregator.owner, append=-1) != 0] = 0
    bigrams = pa.array(
        words.codes.astype(np.int64) << 32 | next_codes
    ).dictionary_encode()
    distinct_bigram_ratio, top_bigram_ratio = aggregator.distinct_and_top_share(
        bigrams.indices.to_numpy()
    )
    return {
        "words": np.diff(words.offsets),
        "mean_word_length": mean_length,
        "word_length_variance": aggregator.mean(lengths**2) - mean_length**2,
        "short_word_share": aggregator.mean(lengths <= 3),
        "long_word_share": aggregator.mean(lengths > 20),
        "lettered_word_share": aggregator.share_matching(r"\pL"),
        "capitalised_word_share": aggregator.share_matching(r"^\p{Lu}"),
        "distinct_word_share": distinct_word_ratio,
        "top_word_share": top_word_ratio,
        "distinct_pair_share": distinct_bigram_ratio,
        "top_pair_share": top_bigram_ratio,
        "stutter_share": aggregator.mean(next_codes == words.codes + 1),
    }


def _line_statistics(lines: TokenizedBatch) -> dict[str, np.ndarray]:
    aggregator = _PerTextAggregator(lines)
    lengths = pc.utf8_length(lines.vocabulary).to_numpy()[lines.codes]
    return {
        "mean_line_length": aggregator.mean(lengths),
        "short_line_share": aggregator.mean(lengths < 30),
        "finished_line_share": aggregator.share_matching(r"[.!?。][\"')»”]?\s*$"),
        "distinct_line_share": aggregator.distinct_and_top_share(lines.codes)[0],
    }


class _PerTextAggregator:
    """Computes aggregates over the words or lines of each text."""

    def __init__(self, tokens: TokenizedBatch) -> None:
        self._pieces = tokens
        self._sizes = np.maximum(np.diff(tokens.offsets), 1)
        self.owner = owners(tokens.offsets)

    def mean(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.owner, values, len(self._sizes)) / self._sizes

    def share_matching(self, pattern: str) -> np.ndarray:
        matches = pc.match_substring_regex(self._pieces.vocabulary, pattern)
        return self.mean(matches.to_numpy(zero_copy_only=False)[self._pieces.codes])

    def distinct_and_top_share(
        self, codes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        keys, counts = np.unique(self.owner << 32 | codes, return_counts=True)
        max_counts = np.zeros(len(self._sizes), np.int64)
        np.maximum.at(max_counts, keys >> 32, counts)
        return (
            np.bincount(keys >> 32, minlength=len(max_counts)) / self._sizes,
            max_counts / self._sizes,
        )


def _classify_char(char: str) -> str:
    category = unicodedata.category(char)
    if char.isspace():
        return "blank"
    if char in ".。":
        return "full_stop"
    if char in ",;:、，":
        return "pause"
    if char in "!?¡¿":
        return "emphasis"
    if category[0] in "LM":
        return "upper" if category == "Lu" else "lower"
    return {"N": "digit", "P": "symbol", "S": "symbol"}.get(category[0], "other")
