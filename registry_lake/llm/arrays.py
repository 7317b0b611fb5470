"""Represent text batches as flat NumPy arrays, with ``offsets`` marking each text's segment."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


class TokenizedBatch(NamedTuple):
    """The words or lines of a batch, dictionary-encoded as ``codes`` into a ``vocabulary``."""

    codes: np.ndarray
    offsets: np.ndarray
    vocabulary: pa.Array


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the final end offset."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def owners(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = sizes_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def to_list_array(values: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array with one list per segment."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_byte_buffer(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of a string or binary array."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffer(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from bytes and offsets. This is the inverse of ``to_byte_buffer``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated Unicode code points of all texts, and their offsets."""
    joined = to_byte_buffer(texts)[0].tobytes().decode()
    code_points = np.frombuffer(joined.encode("utf-32-le"), "<i4")
    return code_points, sizes_to_offsets(pc.utf8_length(texts).to_numpy())


def classify_code_points(
    code_points: np.ndarray, classify: Callable[[str], int]
) -> np.ndarray:
    """Return the class of each code point, calling ``classify`` once per distinct character."""
    lookup = np.zeros(code_points.max(initial=0) + 1, np.uint8)
    lookup[code_points] = 1
    distinct = np.flatnonzero(lookup)
    lookup[distinct] = [classify(chr(code_point)) for code_point in distinct.tolist()]
    return lookup[code_points]


def split_words(texts: pa.Array) -> TokenizedBatch:
    """Split each text into words on ASCII whitespace."""
    return _pieces(pc.ascii_split_whitespace(texts))


def split_lines(texts: pa.Array) -> TokenizedBatch:
    """Split each text into non-empty lines."""
    return _pieces(pc.split_pattern(texts, "\n"))


def _pieces(token_lists: pa.ListArray) -> TokenizedBatch:
    tokens = token_lists.flatten()
    is_non_empty = pc.binary_length(tokens).to_numpy() > 0
    encoded = tokens.filter(is_non_empty).dictionary_encode()
    offsets = sizes_to_offsets(is_non_empty)[token_lists.offsets.to_numpy()]
    return TokenizedBatch(encoded.indices.to_numpy(), offsets, encoded.dictionary)
