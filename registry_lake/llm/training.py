"""Sampling of labelled texts for classifier training."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from registry_lake.functions.columns import ColumnOrName, as_column, coalesce_false
from registry_lake.llm.frames import sanitize_text

MAX_TRAINING_ROWS = 200_000

# Labels sampled per requested example, since some refer to duplicates or missing documents.
_OVERSAMPLING_FACTOR = 4


def in_fold(doc_id: ColumnOrName, fold: int, num_folds: int) -> Column:
    """Return whether the id string's CRC-32 modulo ``num_folds`` is ``fold``; false if null."""
    return coalesce_false(
        F.crc32(as_column(doc_id).cast("string").cast("binary")) % num_folds == fold
    )


def sample_labelled_texts(
    docs: DataFrame,
    labels: DataFrame,
    label: str,
    max_rows: int,
    doc_id: str,
    text: str,
) -> DataFrame:
    """Return ``(example, text, label)`` for up to ``max_rows`` distinct examples, sampled by hash.

    Labels other than 0 and 1 are ignored. Duplicate texts with the same label count as one example
    so that they cannot dominate the sample. Only ids and hashes are shuffled; the sampled keys,
    bounded by ``max_rows``, are broadcast to a second scan.
    """
    texts = docs.select(F.col(doc_id).alias("id"), sanitize_text(text).alias("text"))
    texts = texts.withColumn("digest", F.xxhash64("text"))
    valid_labels = labels.select(
        F.col(doc_id).alias("id"), F.col(label).cast("int").alias("label")
    )
    valid_labels = valid_labels.filter(F.col("label").isin(0, 1)).distinct()
    # Downsample first so that the task applying the final limit does not grow with the label count.
    stride = max(valid_labels.count() // (_OVERSAMPLING_FACTOR * max_rows), 1)
    sampled_keys = (
        texts.join(valid_labels.filter(F.xxhash64("id") % stride == 0), "id")
        .groupBy("digest", "label")
        .agg(F.min("id").alias("id"))
        .orderBy("digest", "label")
        .limit(max_rows)
    )
    examples = texts.join(F.broadcast(sampled_keys), ["id", "digest"])
    return examples.select(
        F.xxhash64("digest", "label").alias("example"), "text", "label"
    )
