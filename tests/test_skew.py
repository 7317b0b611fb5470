"""Test salted joins, skew-aware windows and as-of joins for correctness and hot key distribution."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from registry_lake.operators.as_of import as_of_join
from registry_lake.operators.skew import (
    SkewAwareWindow,
    find_hot_keys,
    range_partition,
    salted_lookup_join,
)
from registry_lake.session import overriding
from tests.support.rows import at, columns, to_sorted_tuples

pytestmark = pytest.mark.usefixtures("as_at_scale")

NUM_ROWS = 3000


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where half the keys are identical, a sixth are null and the rest are nearly unique."""
    return spark.range(NUM_ROWS, numPartitions=32).selectExpr(
        "CASE WHEN id % 2 = 0 THEN 'hot' WHEN id % 3 > 0 THEN string(id div 4) END AS key",
        "id * id AS position",
        "IF(id % 7 = 0, NULL, hash(id) % 1000) AS value",
    )


def max_task_row_fraction(spark, df):
    with overriding(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        partition_ids = df.select(F.spark_partition_id().alias("task"), "*").toArrow()[
            "task"
        ]
    return (
        max(entry["counts"].as_py() for entry in partition_ids.value_counts())
        / NUM_ROWS
    )


def test_find_hot_keys_returns_only_frequent_keys(skewed):
    assert len(find_hot_keys(skewed, ["key"])) == 2


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, how):
    lookup_df = columns(
        spark, key=["hot", "hot", "1", None, "unused"], label=[1, 2, 3, 4, 5]
    )
    salted_df = salted_lookup_join(skewed, lookup_df, ["key"], how)
    assert to_sorted_tuples(salted_df) == to_sorted_tuples(
        skewed.join(lookup_df, "key", how)
    )


def test_salted_join_distributes_duplicate_rows(spark, skewed):
    duplicates_df = skewed.select("key")
    lookup_df = duplicates_df.distinct().withColumn("label", F.length("key"))
    assert (
        max_task_row_fraction(spark, duplicates_df.join(lookup_df, "key", "left"))
        >= 0.5
    )
    assert (
        max_task_row_fraction(
            spark, salted_lookup_join(duplicates_df, lookup_df, ["key"])
        )
        < 0.3
    )


def test_salted_join_rejects_full_outer_join(skewed):
    with pytest.raises(ValueError):
        salted_lookup_join(skewed, skewed, ["key"], "full")


def test_skew_aware_window_matches_standard_window(skewed):
    value = F.col("value")
    skew_window = SkewAwareWindow(skewed, ["key"], ["position"])
    standard_window = Window.partitionBy("key").orderBy("position")
    preceding_window = standard_window.rowsBetween(Window.unboundedPreceding, -1)
    for result_df, expected_col in [
        (
            skew_window.running_max(skewed, "x", value),
            F.max(value).over(standard_window),
        ),
        (
            skew_window.running_min(skewed, "x", value),
            F.min(value).over(standard_window),
        ),
        (
            skew_window.running_count(skewed, "x", value > 0),
            F.count_if(value > 0).over(standard_window),
        ),
        (
            skew_window.preceding_max(skewed, "x", value),
            F.max(value).over(preceding_window),
        ),
        (
            skew_window.previous(skewed, "x", "value"),
            F.lag(F.struct("position", value)).over(standard_window),
        ),
    ]:
        assert to_sorted_tuples(result_df) == to_sorted_tuples(
            skewed.withColumn("x", expected_col)
        )


def test_skew_aware_window_distributes_hot_key(spark, skewed):
    running_max_df = SkewAwareWindow(skewed, ["key"], ["position"]).running_max(
        skewed, "x", F.col("value")
    )
    assert max_task_row_fraction(spark, running_max_df) < 0.3


def test_range_partition_distributes_hot_key(spark, skewed):
    assert (
        max_task_row_fraction(spark, range_partition(skewed.select("key"), ["key"], 8))
        < 0.3
    )


def test_as_of_join_distributes_probes_with_same_key_and_timestamp(spark):
    probes_df = spark.range(NUM_ROWS).select(
        "id", F.lit("hot").alias("key"), F.lit(at()).alias("at")
    )
    events_df = columns(
        spark, key=["hot"] * 4, at=[at(-1), at(), at(), at(1)], value=[1, 3, 2, 4]
    )
    joined_df = as_of_join(probes_df, events_df, ["key"], "at", "value")
    assert to_sorted_tuples(joined_df, "value") == [(3,)] * NUM_ROWS
    assert max_task_row_fraction(spark, joined_df) < 0.3


@pytest.mark.parametrize("forward", [False, True])
def test_as_of_join_matches_brute_force_search(spark, forward):
    rng = random.Random(1)

    def make_random_columns(count):
        keys = rng.choices(["hot", "a", "b", "c", None], [20, 1, 1, 1, 2], k=count)
        times = rng.choices([None, *map(at, range(40))], k=count)
        return {"key": keys, "at": times, "n": rng.sample(range(count), count)}

    probes = make_random_columns(300)
    events = make_random_columns(60)

    def find_expected_match(key, time):
        candidates = [
            n
            for event_key, event_time, n in zip(*events.values())
            if None not in (key, time, event_time)
            and event_key == key
            and (event_time >= time if forward else event_time <= time)
        ]
        return (min if forward else max)(candidates, default=None)

    events_df = columns(spark, **events).withColumnRenamed("n", "value")
    joined_df = as_of_join(
        columns(spark, **probes), events_df, ["key"], "at", "value", forward=forward
    )
    expected = sorted(
        (n, find_expected_match(key, time)) for key, time, n in zip(*probes.values())
    )
    assert to_sorted_tuples(joined_df, "n", "value") == expected
