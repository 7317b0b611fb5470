import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from registry_lake.llm import simhash
from registry_lake.llm.pigeonring import Ring
from registry_lake.llm.simhash import SimHashOptions
from registry_lake.scratch import Workspace
from tests.llm import brute_force
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    make_documents,
    generate_prose,
)
from tests.support.plans import steps


def hamming_distance(a: int, b: int) -> int:
    return ((a ^ b) % 2**64).bit_count()


@given(st.text("aAbÉé \t\v\xa0\x1c", max_size=30))
def test_fingerprints_match_brute_force(text):
    assert SimHashOptions().fingerprint(text.encode()) % 2**64 == brute_force.simhash(
        text
    )


@given(st.sets(st.integers(0, 63), max_size=6), st.integers(0, 4))
def test_viable_chain_exists_iff_within_max_distance(bits, max_distance):
    ring = Ring(-1, max_distance)
    diff_bits = sum(1 << bit for bit in bits)
    has_viable_chain = any(
        all(
            hamming_distance(diff_bits & mask, 0) <= budget
            for budget, mask in ring.chains(start).items()
        )
        for start in range(ring.segments)
    )
    assert has_viable_chain == (len(bits) <= max_distance)


def test_pair_pruned_by_over_budget_chain_is_found_from_another_start():
    values = np.array([0, 1 << 2 | 1 << 3])
    offsets = np.array([0, 2])
    pair_counts = [
        sum(len(a) for a, _ in Ring(-1, 2).close_pairs(s, values, offsets))
        for s in (0, 4)
    ]
    assert pair_counts == [0, 1]


@pytest.mark.parametrize("bucket_size", [512, 25])
def test_connected_components_match_brute_force(spark, as_at_scale, bucket_size):
    rng = random.Random(2)
    cluster_centres = [rng.getrandbits(64) - 2**63 for _ in range(2)] + [0]
    values = {
        rng.choice(cluster_centres)
        ^ sum(1 << bit for bit in rng.sample(range(0, 63, 3), num_flips))
        for num_flips in rng.choices(range(7), k=400)
    }
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in values], "fingerprint long"
    )
    with Workspace(spark, "test") as workspace:
        edges_df = simhash.link_similar_fingerprints(
            fingerprints_df, SimHashOptions(bucket_size=bucket_size), workspace
        )
        edges = set(map(frozenset, edges_df.collect()))
    vertices = {value: value for value in values}
    expected, _ = brute_force.groups(vertices, lambda a, b: hamming_distance(a, b) <= 2)
    assert (
        brute_force.groups(vertices, lambda *pair: frozenset(pair) in edges)[0]
        == expected
    )


def test_groups_match_brute_force_and_dedup_keeps_one_row_per_group(spark, as_at_scale):
    texts = {
        n: f"{generate_prose(n % 3, 300)} {generate_prose(n, n % 9)}" for n in range(60)
    }
    texts |= {
        n: generate_prose(99).upper() if n % 2 else generate_prose(99)
        for n in range(60, 100)
    }
    texts |= {
        100: None,
        101: "",
        102: " \n",
        103: "two words",
        104: generate_prose(7, 40_000),
    }
    fingerprints = {doc_id: brute_force.simhash(text) for doc_id, text in texts.items()}
    component_ids, _ = brute_force.groups(
        fingerprints, lambda a, b: hamming_distance(a, b) <= 2
    )
    docs = make_documents(
        spark, [*texts.items(), (60, texts[60]), (None, texts[60]), (None, "alone")]
    )

    rows = simhash.near_duplicates(docs).collect()
    rows_with_id = [row for row in rows if row.doc_id is not None]
    assert {row.doc_id: row.fingerprint % 2**64 for row in rows_with_id} == fingerprints
    assert {row.doc_id: row.component_id for row in rows_with_id} == component_ids
    assert {row.component_id for row in rows if row.doc_id is None} == {60, None}
    assert len(rows) == len(texts) + 3

    deduplicated_df = simhash.drop_near_duplicates(docs)
    ids = [row.doc_id for row in deduplicated_df.collect()]
    assert sorted(ids, key=repr) == sorted({*component_ids.values(), None}, key=repr)
    assert deduplicated_df.columns == docs.columns
    assert_extra_columns_preserved(deduplicated_df)
    assert (
        sum("row#" in node for node in steps(deduplicated_df.select("*"), "Exchange"))
        == 1
    )


def test_handles_empty_input(spark):
    assert simhash.drop_near_duplicates(make_documents(spark, [])).collect() == []
