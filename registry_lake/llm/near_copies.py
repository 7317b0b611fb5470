"""Remove near-duplicate training examples using MinHash LSH over word bigrams.

Duplicates are not independent samples: counted separately, all their words appear to predict the
label.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from registry_lake.llm.frames import Columns, with_arrow_columns
from registry_lake.llm.lexicon import normalize_variants
from registry_lake.operators.graph import connected_components
from registry_lake.scratch import Workspace

# Minimum Jaccard similarity of word bigrams for two texts to count as near-duplicates.
_SIMILARITY_THRESHOLD = 0.7
_BANDS, _BAND_WIDTH = 16, 4
_NUM_HASHES = _BANDS * _BAND_WIDTH
_MULTIPLIERS = np.array(
    [xxh64_intdigest(b"", seed) | 1 for seed in range(_NUM_HASHES)], np.uint64
)
_PAIR_BATCH_SIZE = 2**12


def deduplicate_examples(examples: DataFrame, workspace: Workspace) -> DataFrame:
    """Keep the row with the smallest ``example`` in each cluster of same-label near-duplicates.

    The input has columns ``(example, text, label)``. Each text is compared only with the smallest
    example in each of its LSH buckets, so a cluster of n texts takes O(n) comparisons, not O(n^2).
    """

    def compute_signatures(texts: pa.Array) -> Columns:
        return {"signature": [_minhash_signature(text) for text in texts.to_pylist()]}

    signatures = workspace.stage(
        with_arrow_columns(
            examples, compute_signatures, [F.col("text")], "signature array<int>"
        ).drop("text")
    )
    band_hashes = (
        F.xxhash64("label", F.lit(start), F.slice("signature", start, _BAND_WIDTH))
        for start in range(1, _NUM_HASHES, _BAND_WIDTH)
    )
    band_entries = signatures.select("example", F.explode(F.array(*band_hashes))).toDF(
        "node", "band"
    )
    buckets = band_entries.groupBy("band").agg(
        F.min("node").alias("other"), F.count("*").alias("n")
    )
    candidate_pairs = workspace.stage(
        band_entries.join(workspace.stage(buckets.filter(F.col("n") > 1)), "band")
        .filter(F.col("node") != F.col("other"))
        .select("node", "other")
        .distinct()
    )
    signature_lookup = signatures.select("example", "signature")
    hash_matches = F.filter(
        F.zip_with("own", "others", lambda a, b: a == b), lambda is_equal: is_equal
    )
    edges = workspace.stage(
        candidate_pairs.join(signature_lookup.toDF("node", "own"), "node")
        .join(signature_lookup.toDF("other", "others"), "other")
        .filter(F.size(hash_matches) >= _SIMILARITY_THRESHOLD * _NUM_HASHES)
        .select("node", "other")
    )
    duplicates = connected_components(edges).select(F.col("node").alias("example"))
    return examples.join(workspace.stage(duplicates), "example", "left_anti")


def _minhash_signature(text: str) -> np.ndarray:
    """Compute the MinHash signature of the text's normalized word bigrams."""
    bigrams = map(" ".join, pairwise(["", *normalize_variants(text)[0], ""]))
    hashes = np.fromiter(map(xxh64_intdigest, map(str.encode, bigrams)), np.uint64)
    batch_minima = [
        np.outer(_MULTIPLIERS, hashes[start : start + _PAIR_BATCH_SIZE]).min(axis=1)
        for start in range(0, len(hashes), _PAIR_BATCH_SIZE)
    ]
    return (np.min(batch_minima, axis=0) >> 32).astype(np.int32)
