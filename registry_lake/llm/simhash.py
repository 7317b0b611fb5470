"""SimHash near-duplicate detection, using the pigeonring filter to avoid an all-pairs comparison."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from registry_lake.llm.components import DisjointSets, least_reachable
from registry_lake.llm.frames import (
    Columns,
    flat_map_batches,
    sanitize_text,
    with_arrow_columns,
)
from registry_lake.llm.pigeonring import Ring
from registry_lake.operators.skew import salted_lookup_join
from registry_lake.scratch import Workspace, checkpoint

SEED = 42

_ALL_BITS = -1
_SHINGLE_BATCH_SIZE = 2**15
_BUCKET_COLUMNS = ["free", "start", "agreed"]


@dataclass(frozen=True)
class SimHashOptions:
    """Near-duplicate criteria. ``bucket_size`` limits work per task and does not affect results."""

    shingle_words: int = 3
    max_distance: int = 2
    bucket_size: int = 512

    def fingerprint(self, text: bytes) -> int:
        """Return the signed 64-bit SimHash: the bits set in more than half of the shingle hashes.

        Lowercasing and whitespace tokenization are ASCII-only. A text shorter than one shingle is
        treated as a single shingle, and a text with no words returns 0.
        """
        words = text.lower().split()
        shingle_size = min(self.shingle_words, len(words))
        shingles = map(
            b" ".join,
            zip(*(islice(words, offset, None) for offset in range(shingle_size))),
        )
        hashes = map(xxh64_intdigest, shingles, repeat(SEED))
        bit_counts = np.zeros(64, np.int64)
        num_shingles = 0
        while len(batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), np.uint64)):
            bit_counts += (
                np.unpackbits(batch.view(np.uint8))
                .reshape(-1, 64)
                .sum(axis=0, dtype=np.uint16)
            )
            num_shingles += len(batch)
        return int(np.packbits(2 * bit_counts > num_shingles).view(np.int64)[0])


def near_duplicates(
    docs: DataFrame,
    options: SimHashOptions = SimHashOptions(),
    *,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return the id, ``fingerprint`` and ``component_id`` of every input row.

    ``component_id`` is the minimum id in the row's connected component. It is null only if all ids
    in the component are null. Null and empty texts have fingerprint 0, which is matched like any
    other value. Duplicate rows belong to the same component.
    """
    return _assign_components(docs, options, doc_id, text).select(
        F.col("member.id").alias(doc_id),
        "fingerprint",
        F.col("least.id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    options: SimHashOptions = SimHashOptions(),
    *,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep exactly one row per component, the one with the minimum id, with all its columns."""
    # A scalar key lets the window and the join reuse a single shuffle of the rows.
    join_key = F.to_json("member").alias("key")
    representatives = _assign_components(docs, options, doc_id, text).filter(
        F.col("member") == F.col("least")
    )
    dedup_window = Window.partitionBy("key").orderBy(F.xxhash64(F.to_json("row")))
    return (
        _add_member_keys(docs, doc_id, text)
        .select(join_key, "row")
        .withColumn("repeat", F.row_number().over(dedup_window))
        .filter(F.col("repeat") == 1)
        .join(representatives.select(join_key), "key", "left_semi")
        .select("row.*")
    )


def link_similar_fingerprints(
    fingerprints: DataFrame, options: SimHashOptions, workspace: Workspace
) -> DataFrame:
    """Return ``(node, other)`` edges connecting distinct fingerprints within ``max_distance``.

    Oversized buckets are split recursively instead of compared pairwise. All members of a bucket
    share its key bits, so a new ring over the remaining bits subdivides it. No matches are lost, and
    the recursion terminates because each round leaves fewer bits.
    """
    pending = fingerprints.select(
        "fingerprint", F.lit(_ALL_BITS).cast("long").alias("free")
    )
    num_segments = Ring(_ALL_BITS, options.max_distance).segments
    is_oversized = (F.col("count") > options.bucket_size) & (
        F.bit_count("free") >= num_segments
    )
    finalized_entries = []
    while True:
        entries = workspace.stage(_build_ring_entries(pending, options.max_distance))
        oversized = workspace.stage(
            entries.groupBy(_BUCKET_COLUMNS).count().filter(is_oversized)
        )
        if oversized.isEmpty():
            break
        finalized_entries.append(entries.join(oversized, _BUCKET_COLUMNS, "left_anti"))
        pending = entries.join(oversized, _BUCKET_COLUMNS, "left_semi")
        pending = pending.select("fingerprint", F.col("rest").alias("free")).distinct()
    buckets = (
        reduce(DataFrame.unionByName, finalized_entries, entries)
        .groupBy(_BUCKET_COLUMNS)
        .agg(F.collect_list("fingerprint").alias("members"))
        .filter(F.size("members") > 1)
    )
    return _build_spanning_edges(buckets, options.max_distance)


def _add_member_keys(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """Return each ``row`` as a struct with a ``member`` sort key: id (nulls last), then text hash."""
    member = F.struct(
        F.col(doc_id).isNull().alias("unnamed"),
        F.col(doc_id).alias("id"),
        F.xxhash64(text).alias("digest"),
    )
    return docs.select(member.alias("member"), F.struct("*").alias("row"))


def _assign_components(
    docs: DataFrame, options: SimHashOptions, doc_id: str, text: str
) -> DataFrame:
    def compute_fingerprints(texts: pa.Array) -> Columns:
        encoded = texts.cast(pa.large_binary()).to_pylist()
        return {"fingerprint": [options.fingerprint(data) for data in encoded]}

    rows = _add_member_keys(docs, doc_id, text)
    texts = sanitize_text(F.col("row")[text])
    with Workspace(docs.sparkSession, "simhash") as workspace:
        members = workspace.stage(
            with_arrow_columns(
                rows, compute_fingerprints, [texts], "fingerprint long"
            ).drop("row")
        )
        fingerprints = members.groupBy("fingerprint").agg(
            F.min("member").alias("least")
        )
        edges = link_similar_fingerprints(fingerprints, options, workspace)
        nodes = least_reachable(
            fingerprints.withColumnRenamed("fingerprint", "node"), edges, workspace
        )
        components = workspace.stage(nodes.withColumnRenamed("node", "fingerprint"))
        return checkpoint(salted_lookup_join(members, components, ["fingerprint"]))


def _build_ring_entries(pending: DataFrame, max_distance: int) -> DataFrame:
    """Return one row per fingerprint and ring start position.

    ``agreed`` holds the bits that must match exactly, and ``rest`` masks the remaining bits.
    """

    def generate_entries(batch: pa.RecordBatch) -> Iterator[Columns]:
        fingerprints = batch["fingerprint"].to_numpy()
        masks = batch["free"].to_numpy()
        unique_masks, mask_indices = np.unique(masks, return_inverse=True)
        rings = [Ring(mask, max_distance) for mask in unique_masks.tolist()]
        for start in range(rings[0].segments):
            remaining_masks = (
                masks
                & ~np.array([ring.chains(start)[0] for ring in rings])[mask_indices]
            )
            yield {
                "free": masks,
                "start": np.full(len(masks), start),
                "agreed": fingerprints & ~remaining_masks,
                "rest": remaining_masks,
                "fingerprint": fingerprints,
            }

    schema = "free long, start int, agreed long, rest long, fingerprint long"
    return flat_map_batches(pending, generate_entries, schema)


def _build_spanning_edges(buckets: DataFrame, max_distance: int) -> DataFrame:
    def generate_edges(batch: pa.RecordBatch) -> Iterator[Columns]:
        nodes = np.unique(batch["members"].flatten().to_numpy())
        components = DisjointSets(len(nodes))
        masks = batch["free"].to_numpy()
        starts = batch["start"].to_numpy()
        for mask, start in set(zip(masks.tolist(), starts.tolist())):
            members = batch["members"].filter((masks == mask) & (starts == start))
            values = members.flatten().to_numpy()
            offsets = members.offsets.to_numpy()
            node_indices = np.searchsorted(nodes, values)
            for left, right in Ring(mask, max_distance).close_pairs(
                start, values, offsets
            ):
                components.join(node_indices[left], node_indices[right])
        roots = nodes[components.roots]
        yield {"node": nodes[nodes != roots], "other": roots[nodes != roots]}

    return flat_map_batches(buckets, generate_edges, "node long, other long")
