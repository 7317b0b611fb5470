"""Find passages that may contain a duplicate window of words, and the passage pairs to compare.

Winnowing (Schleimer, Wilkerson and Aiken, 2003) selects an anchor for each window: its n-gram with
the minimum hash. Identical windows select identical anchors, and adjacent windows usually share
one. The index therefore needs one row per run of windows with the same anchor, about one row per
seven words, and runs with a unique anchor are pruned. Hashes only select candidates; they never
confirm a match.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from registry_lake.llm.arrays import (
    TokenizedBatch,
    to_list_array,
    sizes_to_offsets,
    owners,
    concat_ranges,
    split_words,
)
from registry_lake.llm.frames import Columns, flat_map_batches, with_row_index
from registry_lake.scratch import Workspace

# Anchor length relative to the window. Shorter anchors give longer runs but more chance matches.
_ANCHOR_FRACTION = 0.4
# Odd, so that multiplication modulo 2**64 is invertible and loses no information.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_32_BITS_MASK = np.uint64(2**32 - 1)
_NO_WINDOW = -1


def find_candidate_passages(
    texts: DataFrame, window_size: int, max_windows: int, workspace: Workspace
) -> DataFrame:
    """Return passages of the ``(id, text)`` rows that cover every window occurring more than once.

    Each passage spans up to about ``max_windows`` windows. Its columns are a ``passage`` index in
    corpus order, the source text's ``id`` and ``digest``, the ``start`` offset in that text, the
    ``size`` in words, the ``words`` themselves, and ``keys``. Two passages that contain the same
    window share a key representing that window.
    """

    def extract_passages(batch: pa.RecordBatch) -> Iterator[Columns]:
        yield _merge_runs_into_passages(
            batch, _AnchorRuns(batch["text"], window_size), max_windows
        )

    schema = (
        "id long, digest long, start long, size long, words string, keys array<long>"
    )
    with Workspace(texts.sparkSession, "passages") as temp_workspace:
        candidate_texts = texts.join(
            _find_shared_runs(texts, window_size, temp_workspace), "id"
        )
        passages = flat_map_batches(
            candidate_texts.withColumn("digest", F.xxhash64("text")),
            extract_passages,
            schema,
        )
        # Materialize first so that the texts' shuffle files are freed before the next shuffle.
        ordered = with_row_index(
            temp_workspace.stage(passages).distinct(),
            ["id", "digest", "start"],
            workspace,
        )
    return ordered.withColumnRenamed("position", "passage")


def find_first_occurrences(passages: DataFrame, workspace: Workspace) -> DataFrame:
    """Return ``(passage, source)``, where ``source`` first contains a key ``passage`` repeats."""
    keys = passages.select("passage", F.explode(F.array_distinct("keys")).alias("key"))
    first_seen = keys.groupBy("key").agg(
        F.min("passage").alias("source"), F.count("*").alias("n")
    )
    # Both join sides come directly from a scan, so adaptive query execution can split skewed keys.
    duplicate_keys = keys.join(
        workspace.stage(first_seen.filter(F.col("n") > 1).drop("n")), "key"
    )
    cross_matches = duplicate_keys.filter(F.col("passage") != F.col("source")).select(
        "passage", "source"
    )
    self_matches = passages.filter(F.size(F.array_distinct("keys")) < F.size("keys"))
    return workspace.stage(
        cross_matches.distinct().union(self_matches.select("passage", "passage"))
    )


def _find_shared_runs(
    texts: DataFrame, window_size: int, workspace: Workspace
) -> DataFrame:
    """Collect each ``id``'s ``runs`` with a repeated anchor, flagged if the anchor's runs ``vary``."""

    def index_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
        yield _build_index_entries(
            batch["id"].to_numpy(), _AnchorRuns(batch["text"], window_size)
        )

    with Workspace(texts.sparkSession, "anchors") as index_workspace:
        schema = "id long, start long, anchor long, content long"
        runs = index_workspace.stage(flat_map_batches(texts, index_batch, schema))
        content_varies = (F.min("content") != F.max("content")).alias("vary")
        anchor_stats = runs.groupBy("anchor").agg(
            content_varies, F.count("*").alias("runs")
        )
        shared_anchors = index_workspace.stage(
            anchor_stats.filter(F.col("runs") > 1).drop("runs")
        )
        # Both join sides come directly from a scan, so adaptive query execution can split skewed keys.
        runs_by_id = runs.join(shared_anchors, "anchor").groupBy("id")
        collected_runs = F.collect_set(F.struct("start", "vary")).alias("runs")
        return workspace.stage(runs_by_id.agg(collected_runs))


class _AnchorRuns:
    """Runs of consecutive windows that share an anchor, for one batch of texts.

    A window is identified by the index of its first word in the batch. For each run, ``heads``
    holds the first window, ``lengths`` the window count, ``owners`` the row index of its text, and
    ``starts`` the word offset within that text.
    """

    def __init__(self, texts: pa.Array, window_size: int) -> None:
        self.window = window_size
        self.words = split_words(texts)
        self._span = max(1, int(window_size * _ANCHOR_FRACTION))
        self._hashes = _hash_ngrams(self.words, self._span)
        anchor_positions = _sliding_argmin(
            self._hashes, window_size - self._span + 1, len(self.words.codes)
        )
        tail_lengths = np.minimum(np.diff(self.words.offsets), window_size - 1)
        anchor_positions[
            concat_ranges(self.words.offsets[1:] - tail_lengths, tail_lengths)
        ] = _NO_WINDOW

        bounds = np.flatnonzero(np.diff(anchor_positions, prepend=_NO_WINDOW))
        run_indices = np.flatnonzero(anchor_positions[bounds] != _NO_WINDOW)
        self.heads = bounds[run_indices]
        self.lengths = np.diff(bounds)[run_indices]
        self.anchors = self._hashes[anchor_positions[self.heads]].view(np.int64)
        self.owners = owners(np.searchsorted(self.heads, self.words.offsets))
        self.starts = self.heads - self.words.offsets[self.owners]

    def hashes_of(self, windows: np.ndarray) -> np.ndarray:
        """Hash each given window by combining the hashes of the n-grams that cover it."""
        offsets = (
            *range(0, self.window - self._span, self._span),
            self.window - self._span,
        )
        return _combine_hashes(self._hashes[windows + offset] for offset in offsets)


def _hash_ngrams(words: TokenizedBatch, ngram_size: int) -> np.ndarray:
    vocabulary = words.vocabulary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    return _combine_hashes(_shifted_slices(word_hashes[words.codes], ngram_size))


def _sliding_argmin(
    hashes: np.ndarray, window_size: int, output_size: int
) -> np.ndarray:
    """Return the index of the leftmost minimum of each sliding window, padded to ``output_size``."""
    packed = hashes & ~_LOW_32_BITS_MASK
    packed |= np.arange(len(hashes), dtype=np.uint64)
    positions = np.full(output_size, ~np.uint64(0))
    for shifted in _shifted_slices(packed, window_size):
        np.minimum(positions[: len(shifted)], shifted, out=positions[: len(shifted)])
    positions &= _LOW_32_BITS_MASK
    return positions.view(np.int64)


def _combine_hashes(parts: Iterator[np.ndarray]) -> np.ndarray:
    hashes = next(parts).copy()
    for part in parts:
        hashes *= _HASH_MULTIPLIER
        hashes ^= part
    return hashes


def _shifted_slices(values: np.ndarray, window_size: int) -> Iterator[np.ndarray]:
    """Yield ``window_size`` slices, where slice i holds element i of every sliding window."""
    num_windows = max(len(values) - window_size + 1, 0)
    return (values[offset : offset + num_windows] for offset in range(window_size))


def _build_index_entries(ids: np.ndarray, runs: _AnchorRuns) -> Columns:
    # A run's first and last windows overlap, so together with its length they determine its words.
    first_hashes = runs.hashes_of(runs.heads)
    last_hashes = runs.hashes_of(runs.heads + runs.lengths - 1)
    content_hashes = (first_hashes * _HASH_MULTIPLIER + last_hashes).view(
        np.int64
    ) + runs.lengths
    location = {"id": ids[runs.owners], "start": runs.starts}
    return location | {"anchor": runs.anchors, "content": content_hashes}


def _merge_runs_into_passages(
    batch: pa.RecordBatch, runs: _AnchorRuns, max_windows: int
) -> Columns:
    """Merge adjacent runs without splitting any. A run that never varies gets a single key."""
    shared_runs = batch["runs"].flatten()
    row_indices = pc.list_parent_indices(batch["runs"]).to_numpy()
    shared_heads = (
        runs.words.offsets[row_indices] + shared_runs.field("start").to_numpy()
    )
    # Texts with the same id receive each other's shared runs, which at worst adds more candidates.
    candidates = np.flatnonzero(np.isin(runs.heads, shared_heads))
    heads = runs.heads[candidates]
    lengths = runs.lengths[candidates]
    varies = np.isin(
        heads, shared_heads[shared_runs.field("vary").to_numpy(zero_copy_only=False)]
    )

    follows_gap = heads != np.append(-1, heads + lengths)[:-1]
    starts_block = np.diff(runs.starts[candidates] // max_windows, prepend=-1) != 0
    passage_starts = np.flatnonzero(follows_gap | starts_block)
    first_runs = candidates[passage_starts]
    bounds = np.append(passage_starts, len(heads))
    sizes = np.diff(sizes_to_offsets(lengths)[bounds]) + runs.window - 1
    codes = runs.words.codes[concat_ranges(heads[passage_starts], sizes)]
    words = to_list_array(
        runs.words.vocabulary.cast(pa.string()).take(codes), sizes_to_offsets(sizes)
    )
    key_counts = np.where(varies, lengths, 1)
    keys = runs.hashes_of(concat_ranges(heads, key_counts)).view(np.int64)
    return {
        "id": batch["id"].take(runs.owners[first_runs]),
        "digest": batch["digest"].take(runs.owners[first_runs]),
        "start": runs.starts[first_runs],
        "size": sizes,
        "words": pc.binary_join(words, " "),
        "keys": to_list_array(keys, sizes_to_offsets(key_counts)[bounds]),
    }
