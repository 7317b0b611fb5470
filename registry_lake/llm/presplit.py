r"""Pre-tokenize texts into the words that byte-level BPE encodes independently.

The words are the matches of the following pattern, computed for a whole batch at once by comparing
the classes of adjacent characters::

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from tokenizers.pre_tokenizers import ByteLevel

from registry_lake.llm.arrays import (
    TokenizedBatch,
    from_byte_buffer,
    to_byte_buffer,
    classify_code_points,
    to_code_points,
)

_LETTER, _NUMBER, _SPACE, _OTHER = range(4)

# Contraction suffixes that form a single word with the preceding apostrophe.
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")


def pretokenize(texts: pa.Array, special_tokens: Sequence[str] = ()) -> TokenizedBatch:
    """Split each text into UTF-8 words. A special token is always a word of its own."""
    code_points, offsets = to_code_points(texts)
    special_spans = _find_special_token_spans(texts, offsets, special_tokens)
    is_boundary = np.zeros(len(code_points) + 1, bool)
    is_boundary[offsets] = True
    is_boundary[special_spans.ravel()] = True
    is_word_start = _find_word_starts(code_points, is_boundary)
    for start, end in special_spans.tolist():
        is_word_start[start + 1 : end] = False

    data, _ = to_byte_buffer(texts)
    byte_offsets = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
    word_starts = np.flatnonzero(is_word_start)
    words = from_byte_buffer(data, byte_offsets[word_starts]).dictionary_encode()
    return TokenizedBatch(
        words.indices.to_numpy(),
        np.searchsorted(word_starts, offsets),
        words.dictionary,
    )


def _find_word_starts(code_points: np.ndarray, is_boundary: np.ndarray) -> np.ndarray:
    """Return a mask of word starts. The pattern never matches or looks ahead across a boundary."""
    char_classes = classify_code_points(code_points, _classify_char)
    is_last_space = (
        (char_classes[:-1] == _SPACE)
        & (char_classes[1:] != _SPACE)
        & ~is_boundary[1:-1]
    )
    is_word_start = is_boundary.copy()
    is_word_start[1:-1] |= (char_classes[1:] != char_classes[:-1]) & (
        code_points[:-1] != ord(" ")
    )
    is_word_start[:-2] |= is_last_space

    apostrophes = np.flatnonzero((code_points == ord("'")) & is_word_start[:-1])
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[~is_boundary[matches + offset]]
            matches = matches[code_points[matches + offset] == ord(letter)]
        is_word_start[matches + 1] = False
        is_word_start[matches + 1 + len(suffix)] = True
    return is_word_start


def _find_special_token_spans(
    texts: pa.Array, offsets: np.ndarray, special_tokens: Sequence[str]
) -> np.ndarray:
    spans = []
    if special_tokens:
        pattern = re.compile(
            "|".join(map(re.escape, sorted(special_tokens, key=len, reverse=True)))
        )
        for text, offset in zip(texts.to_pylist(), offsets.tolist()):
            spans += [
                (offset + match.start(), offset + match.end())
                for match in pattern.finditer(text)
            ]
    return np.array(spans, np.int64).reshape(-1, 2)


def _classify_char(character: str) -> int:
    category = unicodedata.category(character)
    if category == "Cn":
        return _classify_unassigned_char(character)
    if category[0] == "Z" or character in "\t\n\v\f\r\x85":
        return _SPACE
    return {"L": _LETTER, "N": _NUMBER}.get(category[0], _OTHER)


def _classify_unassigned_char(character: str) -> int:
    """Classify using ``tokenizers``, which may support a newer Unicode version than Python."""
    pre_tokenizer = ByteLevel(add_prefix_space=False)
    for probe_char, char_class in (("a", _LETTER), ("1", _NUMBER)):
        if len(pre_tokenizer.pre_tokenize_str(probe_char + character)) == 1:
            return char_class
    return _OTHER
