import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from registry_lake.llm.embedding_dedup import GridJoinOptions, find_near_duplicates
from registry_lake.llm.grid_join import LEAF_ROWS, VectorBlock, find_similar_pairs
from tests.llm import brute_force

SCHEMA = "vec_id long, embedding array<double>, label int"


def unit_vector(angle: float) -> list[float]:
    return [math.cos(angle), math.sin(angle)]


def test_prunes_distant_blocks_without_missing_pairs():
    vectors = np.array(
        [unit_vector(angle) for angle in np.linspace(0, 3, 16 * LEAF_ROWS)]
    )
    block = VectorBlock.of(0, vectors, np.eye(2))
    leaves = list(find_similar_pairs(block, block, 0.999))
    pairs = {pair for left, right in leaves for pair in zip(left, right)}
    assert pairs == set(zip(*np.nonzero(np.triu(vectors @ vectors.T >= 0.999, 1))))
    assert len(leaves) == 16 + 15


@pytest.mark.parametrize(
    "options", [GridJoinOptions(), GridJoinOptions(axes=2, block_rows=5)]
)
def test_degrees_and_components_match_brute_force(spark, as_at_scale, options):
    rng = np.random.default_rng(3)
    vectors = [(row.tolist(), n % 2) for n, row in enumerate(rng.normal(size=(330, 3)))]
    vectors += [(unit_vector(0.19 * step), 0) for step in range(25)]
    vectors += [([1.0, 2.0, 3.0], 0)] * 60 + [([1.0, 2.0, 3.0], None)] * 2
    vectors += [([1e300, 2e300, 3e300], 0), ([1e-300, 2e-300, 3e-300], 0)]
    invalid_vectors = [
        None,
        [],
        [0.0] * 3,
        [1.0, None, 3.0],
        [1.0, math.nan, 3.0],
        [1.0, math.inf, 3.0],
    ]
    vectors += [(vector, 0) for vector in invalid_vectors * 2]
    items = dict(zip(rng.permutation(len(vectors)).tolist(), vectors))

    def is_near_duplicate(left, right):
        has_same_label = left[1] == right[1] and left[1] is not None
        return (
            has_same_label and brute_force.cosine_similarity(left[0], right[0]) >= 0.98
        )

    components, degrees = brute_force.groups(items, is_near_duplicate)
    df = spark.createDataFrame([(key, *value) for key, value in items.items()], SCHEMA)
    df = df.withColumns({name: F.lit(0) for name in ("id", "key", "vector", "n_links")})
    actual = sorted(map(tuple, find_near_duplicates(df, options).collect()))
    assert actual == [(key, degrees[key], components[key]) for key in sorted(items)]


def test_includes_rows_with_duplicate_or_null_ids(spark):
    rows = [(5, [1.0], 0), (5, [1.0], 1), (None, [2.0], None)]
    actual = find_near_duplicates(
        spark.createDataFrame(rows, SCHEMA), label=None
    ).collect()
    assert sorted(map(tuple, actual), key=repr) == [(5, 2, 5), (5, 2, 5), (None, 2, 5)]


def test_empty_input(spark):
    assert find_near_duplicates(spark.createDataFrame([], SCHEMA)).collect() == []
