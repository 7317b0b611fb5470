import math
import random
from collections import Counter

import pytest

from registry_lake.llm import mixing
from tests.llm import brute_force
from tests.llm.corpus import assert_extra_columns_preserved, make_documents
from tests.support.plans import get_physical_plan, steps


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(0)
    counts = {"hot": 600, "b": 150, "Z": 90, "é": 4, "😀": 170, None: 130, "～": 60}
    sources = [source for source, count in counts.items() for _ in range(count)]
    regular_rows = [
        (n, "w " * int(rng.lognormvariate(4, 1)), name)
        for n, name in enumerate(sources)
    ]
    edge_cases = [
        (None, "w", "b"),
        (-1, None, "b"),
        (-2, "", "void"),
        (-3, "w\v" * 50_000, "hot"),
    ]
    return regular_rows + edge_cases + [(-4, "the same row", "hot")] * 400


@pytest.fixture(scope="module")
def planned(spark, rows):
    docs = make_documents(spark, rows)
    return mixing.with_copies(docs, mixing.assign_cyclic_weights(docs, (1, 2, 3)))


def test_each_source_is_within_tolerance_of_capped_target(planned, rows):
    actual, sizes = planned.collect(), Counter()
    for _, text, source in rows:
        sizes[source] += len(brute_force.words(text))
    assert len(actual) == len(rows)
    for source, target in brute_force.compute_mix_targets(sizes).items():
        source_mixes = [row.mix for row in actual if row.source == source]
        assert {mix.source_size for mix in source_mixes} == {sizes[source]}
        assert all(mix.target == pytest.approx(target) for mix in source_mixes)
        assert sum(mix.size * mix.rate for mix in source_mixes) == pytest.approx(
            target, abs=0.51
        )
        abs_error = abs(sum(mix.size * mix.copies for mix in source_mixes) - target)
        assert abs_error <= min(
            0.01 * target, max(mix.size for mix in source_mixes) / 2
        )
    assert_extra_columns_preserved(planned)


def test_rates_use_one_exponential_tilt_per_source_and_round_to_copies(planned):
    tilts = {}
    for row in planned.collect():
        assert (
            math.floor(row.mix.rate) <= row.mix.copies <= math.ceil(row.mix.rate) <= 3
        )
        if 1e-100 < row.mix.rate < 3:
            tilt = math.log(row.mix.rate) / row.mix.size
            assert tilts.setdefault(row.source, tilt) == pytest.approx(tilt)
    assert min(tilts.values()) < 0 < max(tilts.values())


def test_plan_has_no_python_udfs(planned):
    assert not any(
        operator in get_physical_plan(planned)
        for operator in ("EvalPython", "InArrow", "InPandas")
    )


def test_text_column_is_shuffled_once_and_only_when_selected(planned, as_at_scale):
    def count_text_shuffles(rows):
        return sum("text#" in exchange for exchange in steps(rows, "Exchange"))

    assert count_text_shuffles(planned.select("text", "mix")) == 1
    assert count_text_shuffles(planned.select("doc_id", "mix")) == 0


def test_resampling_is_independent_of_partitioning(spark, planned, rows, as_at_scale):
    docs = make_documents(spark, reversed(rows)).repartition(5)
    mixed = mixing.resample_documents(
        docs, mixing.assign_cyclic_weights(docs, (1, 2, 3))
    )
    expected = Counter(
        row.doc_id for row in planned.collect() for _ in range(row.mix.copies)
    )
    assert mixed.columns == docs.columns
    assert Counter(row.doc_id for row in mixed.collect()) == expected


def test_custom_weights_and_budget(spark):
    docs = make_documents(spark, [(n, "one two", "abc"[n % 3]) for n in range(120)])
    weights = spark.createDataFrame([("a", 3), ("b", 1)], "source string, weight int")
    mixed = mixing.resample_documents(docs, weights, mixing.MixOptions(budget=0.5))
    assert Counter(row.source for row in mixed.collect()) == {"a": 45, "b": 15}


def test_empty_input(spark):
    docs = make_documents(spark, [])
    assert (
        mixing.resample_documents(
            docs, mixing.assign_cyclic_weights(docs, (1, 2))
        ).collect()
        == []
    )
