"""Find near-duplicate embeddings with an exact epsilon grid order join.

Exact duplicates are collapsed first. Spark sorts the distinct vectors by their grid cells on the
leading principal axes and splits them into blocks. It then recursively narrows the full range down
to candidate block pairs using only bounding boxes, and tasks continue the same recursion within
each pair. No task holds more than two blocks at a time, however many vectors share a label.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from registry_lake.llm.arrays import to_list_array
from registry_lake.llm.components import DisjointSets, least_reachable
from registry_lake.llm.frames import (
    Columns,
    flat_map_batches,
    with_row_index,
    with_arrow_columns,
)
from registry_lake.llm.grid_join import (
    VectorBlock,
    to_unit_vectors,
    cosine_to_distance,
    find_similar_pairs,
)
from registry_lake.operators.skew import salted_lookup_join
from registry_lake.scratch import Workspace, checkpoint

# Fit the axes on at most this many leading dimensions to bound the covariance matrix size. Any
# orthonormal axes give the same matches; better axes only improve pruning.
_MAX_AXIS_WIDTH = 1024

# Each recursion step splits an interval of blocks into 2**3 subintervals.
_BITS_PER_STEP = 3


@dataclass(frozen=True)
class GridJoinOptions:
    """Similarity threshold and tuning options. ``axes`` and ``block_rows`` affect only performance."""

    min_cosine: float = 0.98
    axes: int = 16
    block_rows: int = 2048


def find_near_duplicates(
    embeddings: DataFrame,
    options: GridJoinOptions = GridJoinOptions(),
    *,
    vec_id: str = "vec_id",
    vector: str = "embedding",
    label: str | None = "label",
) -> DataFrame:
    """Return each input row's id, ``n_links`` and ``component_id`` (the minimum reachable id).

    Two rows match if their labels and vector lengths are equal and their cosine similarity, in
    double precision, is at least ``min_cosine``. With ``label=None`` all rows are compared. A row
    never matches if its label is null, or if its vector is null, empty, all zeros, or contains a
    null or non-finite value. Exact duplicates match each other. A null id is never used as the
    ``component_id`` if the component has a non-null id.
    """
    keyed_df = _add_vector_keys(embeddings, vec_id, vector, label)
    with Workspace(embeddings.sparkSession, "grid-join") as workspace:
        distinct_df = workspace.stage(
            keyed_df.filter(F.col("key").isNotNull())
            .groupBy("key", "kind", "vector")
            .agg(F.min("id").alias("least"), F.count("*").alias("copies"))
        )
        axes = _compute_principal_axes(distinct_df, options.axes)
        sorted_df = _sort_by_grid_order(distinct_df, axes, options, workspace)
        matches_df = workspace.stage(_join_blocks(sorted_df, axes, options, workspace))
        match_counts_df = matches_df.groupBy("node").agg(F.sum("links").alias("links"))
        nodes_df = sorted_df.join(match_counts_df, "node", "left").select(
            "node",
            "key",
            "least",
            (F.nvl("links", F.lit(0)) + F.col("copies") - 1).alias("links"),
        )
        components_df = workspace.stage(
            least_reachable(nodes_df, matches_df, workspace)
        )
        id_keys_df = workspace.stage(keyed_df.select("id", "key"))
        valid_df = salted_lookup_join(
            id_keys_df.filter(F.col("key").isNotNull()), components_df, ["key"], "inner"
        )
        invalid_df = id_keys_df.filter(F.col("key").isNull()).select(
            "id", F.lit(0), "id"
        )
        result_df = valid_df.select("id", "links", "least").union(invalid_df)
        return checkpoint(result_df.toDF(vec_id, "n_links", "component_id"))


def _add_vector_keys(
    embeddings: DataFrame, vec_id: str, vector: str, label: str | None
) -> DataFrame:
    """Add the blocking key ``kind`` (label and length) and, for valid rows, a 128-bit hash ``key``."""
    vector_col = F.col(vector)
    label_col = F.col(label) if label else F.lit(0)
    if embeddings.select(vector).dtypes[0][1] != "array<float>":
        vector_col = vector_col.cast("array<double>")
    is_finite = F.forall(vector_col, lambda value: F.abs(value) < float("inf"))
    is_valid = (
        label_col.isNotNull()
        & is_finite
        & F.exists(vector_col, lambda value: value != 0)
    )
    key = F.struct(
        F.xxhash64(label_col, vector_col).alias("high"),
        F.xxhash64(vector_col, label_col).alias("low"),
    )
    return embeddings.select(
        F.col(vec_id).alias("id"),
        F.when(is_valid, key).alias("key"),
        F.struct(label_col.alias("label"), F.size(vector_col).alias("length")).alias(
            "kind"
        ),
        vector_col.alias("vector"),
    )


def _to_unit_matrix(vectors: pa.ListArray, width: int) -> np.ndarray:
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.empty((len(vectors), width))
    for length in np.unique(lengths):
        same_length_vectors = (
            vectors.filter(lengths == length).flatten().to_numpy().reshape(-1, length)
        )
        matrix[lengths == length] = to_unit_vectors(same_length_vectors, width)
    return matrix


def _compute_principal_axes(distinct_df: DataFrame, n_axes: int) -> np.ndarray:
    """Return the leading eigenvectors of the unit vectors' covariance matrix, one per column."""
    width = min(distinct_df.agg(F.max("kind.length")).first()[0] or 1, _MAX_AXIS_WIDTH)
    augmented_width = width + 1

    def sum_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((augmented_width, augmented_width))
        for batch in batches:
            augmented = np.insert(_to_unit_matrix(batch["vector"], width), 0, 1, axis=1)
            sums += augmented.T @ augmented
        flat_indices = np.flatnonzero(np.tril(sums))
        yield pa.record_batch(
            {"cell": flat_indices, "part": sums.ravel()[flat_indices]}
        )

    partial_sums_df = distinct_df.select("vector").mapInArrow(
        sum_moments, "cell long, part double"
    )
    totals = partial_sums_df.groupBy("cell").agg(F.sum("part").alias("total")).toArrow()
    moments = np.zeros((augmented_width, augmented_width))
    moments.flat[totals["cell"].to_numpy()] = totals["total"].to_numpy()
    moments /= max(moments[0, 0], 1)
    _, eigenvectors = np.linalg.eigh(
        moments[1:, 1:] - np.outer(moments[1:, 0], moments[1:, 0]), "L"
    )
    return eigenvectors[:, ::-1][:, :n_axes].copy()


def _sort_by_grid_order(
    distinct_df: DataFrame,
    axes: np.ndarray,
    options: GridJoinOptions,
    workspace: Workspace,
) -> DataFrame:
    """Add each vector's projection (``place``), index in grid order (``node``) and ``block``."""

    def project_batch(vectors: pa.Array) -> Columns:
        projections = _to_unit_matrix(vectors, len(axes)) @ axes
        return {
            "place": to_list_array(
                projections.ravel(), np.arange(len(projections) + 1) * axes.shape[1]
            )
        }

    projected_df = with_arrow_columns(
        distinct_df, project_batch, [F.col("vector")], "place array<double>"
    )
    cell = F.transform(
        "place", lambda value: F.floor(value / cosine_to_distance(options.min_cosine))
    )
    sorted_df = with_row_index(projected_df, ["kind", cell, "key"], workspace)
    block = F.expr(f"position div {options.block_rows:d}")
    return sorted_df.withColumn("block", block).withColumnRenamed("position", "node")


def _merge_bounding_boxes(
    boxes_df: DataFrame, interval: Column, dimensions: int
) -> DataFrame:
    """Merge the boxes of each ``kind`` and interval into one bounding box, ``low`` to ``high``."""
    return boxes_df.groupBy("kind", interval.alias("interval")).agg(
        F.expr(
            f"array({', '.join(f'min(low[{i}])' for i in range(dimensions))})"
        ).alias("low"),
        F.expr(
            f"array({', '.join(f'max(high[{i}])' for i in range(dimensions))})"
        ).alias("high"),
    )


def _find_candidate_block_pairs(
    boxes_df: DataFrame, dimensions: int, epsilon: float
) -> DataFrame:
    """Return ``(kind, left, right)`` for block pairs that bounding-box distance cannot prune."""
    n_steps = -(
        -(boxes_df.agg(F.max("interval")).first()[0] or 0).bit_length()
        // _BITS_PER_STEP
    )
    root_interval = F.lit(0).cast("long")
    pairs_df = boxes_df.select(
        "kind", root_interval.alias("left"), root_interval.alias("right")
    ).distinct()
    gaps = F.zip_with(
        F.zip_with("a.low", "b.high", lambda low, high: low - high),
        F.zip_with("b.low", "a.high", lambda low, high: low - high),
        lambda gap_above, gap_below: F.greatest(gap_above, gap_below, F.lit(0.0)),
    )
    is_within_epsilon = (
        F.aggregate(gaps, F.lit(0.0), lambda acc, gap: acc + gap * gap) <= epsilon**2
    )
    for step in reversed(range(n_steps)):
        merged_df = _merge_bounding_boxes(
            boxes_df, F.shiftright("interval", step * _BITS_PER_STEP), dimensions
        )
        parent = F.shiftright("interval", _BITS_PER_STEP)
        box = F.struct("interval", "low", "high")
        for side, alias in (("left", "a"), ("right", "b")):
            children_df = merged_df.select("kind", parent.alias(side), box.alias(alias))
            pairs_df = pairs_df.join(children_df, ["kind", side])
        pairs_df = pairs_df.filter(
            (F.col("a.interval") <= F.col("b.interval")) & is_within_epsilon
        ).select(
            "kind",
            F.col("a.interval").alias("left"),
            F.col("b.interval").alias("right"),
        )
    return pairs_df


def _join_blocks(
    sorted_df: DataFrame,
    axes: np.ndarray,
    options: GridJoinOptions,
    workspace: Workspace,
) -> DataFrame:
    """Return each matched ``node`` per block pair, with its match count ``links`` and root ``other``."""

    def match_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
        for left, right in zip(batch["left_rows"], batch["right_rows"]):
            yield _match_block_pair(left.values, right.values, axes, options.min_cosine)

    dimensions = axes.shape[1]
    points_df = sorted_df.withColumns({"low": F.col("place"), "high": F.col("place")})
    boxes_df = workspace.stage(
        _merge_bounding_boxes(points_df, F.col("block"), dimensions)
    )
    block_rows = F.sort_array(F.collect_list(F.struct("node", "copies", "vector")))
    blocks_df = sorted_df.groupBy("kind", "block").agg(block_rows)
    pairs_df = _find_candidate_block_pairs(
        boxes_df, dimensions, cosine_to_distance(options.min_cosine)
    )
    for side in ("left", "right"):
        pairs_df = pairs_df.join(
            blocks_df.toDF("kind", side, f"{side}_rows"), ["kind", side]
        )
    return flat_map_batches(
        pairs_df.drop("kind"), match_batch, "node long, links long, other long"
    )


def _match_block_pair(
    left: pa.StructArray, right: pa.StructArray, axes: np.ndarray, min_cosine: float
) -> Columns:
    is_self_join = left.field("node")[0] == right.field("node")[0]
    rows = left if is_self_join else pa.concat_arrays([left, right])
    nodes = rows.field("node").to_numpy()
    copies = rows.field("copies").to_numpy()
    vectors = rows.field("vector").flatten().to_numpy().reshape(len(rows), -1)
    left_block = VectorBlock.of(0, vectors[: len(left)], axes)
    right_block = (
        left_block
        if is_self_join
        else VectorBlock.of(len(left), vectors[len(left) :], axes)
    )
    match_counts = np.zeros(len(rows), np.int64)
    components = DisjointSets(len(rows))
    for left_indices, right_indices in find_similar_pairs(
        left_block, right_block, min_cosine
    ):
        np.add.at(match_counts, left_indices, copies[right_indices])
        np.add.at(match_counts, right_indices, copies[left_indices])
        components.join(left_indices, right_indices)
    has_match = match_counts > 0
    return {
        "node": nodes[has_match],
        "links": match_counts[has_match],
        "other": nodes[components.roots[has_match]],
    }
