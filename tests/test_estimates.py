"""Tests that sketch and sample estimates stay within their error bounds of the exact results."""

import math
from collections import defaultdict
from datetime import timedelta

from pyspark.sql import functions as F

from registry_lake.functions import keys, times
from registry_lake.operators import membership, sketches
from registry_lake.plans import demand, quality, sql
from registry_lake.sources.snapshot import Snapshot
from registry_lake.sources.tables import Table
from tests.support import duck
from tests.support.rows import read_files, to_sorted_tuples


def test_approx_distinct_ids_per_day_and_week(spark, data_dir):
    ids_by_day = defaultdict(set)
    requests_by_day = defaultdict(set)
    for row in duck.run_query(
        data_dir, "FROM lookup_requests WHERE partida IS NOT NULL"
    ).to_pylist():
        day = times.as_utc(row["requested_at"]).date()
        ids_by_day[day].add(row["partida"])
        requests_by_day[day].add(row["request_id"])
    result = demand.approx_distinct_requests(spark, data_dir).collect()
    assert {row.request_date: row.requests for row in result} == {
        day: len(request_ids) for day, request_ids in requests_by_day.items()
    }
    for row in result:
        week_ids = set().union(
            *(ids_by_day[row.request_date - timedelta(days)] for days in range(7))
        )
        for estimate, exact_ids in [
            (row.ids_day, ids_by_day[row.request_date]),
            (row.ids_week, week_ids),
        ]:
            assert abs(estimate - len(exact_ids)) <= 0.02 * len(exact_ids)


def test_approx_membership_has_no_false_negatives(spark, data_dir):
    result = demand.approx_id_membership(spark, data_dir)
    expected = duck.run_query(data_dir, sql.select("metadata_exists"))
    duck.assert_same_rows(
        result.select("partida", F.col("is_stored").alias("has_metadata")), expected
    )
    outcomes = to_sorted_tuples(result, "is_stored", "maybe_stored")
    assert (True, False) not in outcomes
    assert outcomes.count((False, True)) <= 0.02 * outcomes.count((False, False)) + 1


def test_bloom_filter_is_compact_with_low_false_positive_rate(spark, tmp_path):
    num_stored = 200_000
    ids_df = spark.range(2 * num_stored).selectExpr(
        "lpad(id, 8, '0') AS partida", "id % 2 = 0 AS stored"
    )
    bloom_table = Table(spark, str(tmp_path), membership.BLOOM_FILTER_SCHEMA)
    version_dir = bloom_table.publish(
        membership.build_bloom_filter(ids_df.filter("stored"))
    )
    assert sum(map(len, read_files(version_dir).values())) < 3 * num_stored
    hits_df = membership.with_maybe_stored(ids_df, bloom_table.read()).filter(
        "maybe_stored"
    )
    hit_counts = dict(hits_df.groupBy("stored").count().collect())
    assert hit_counts[True] == num_stored and hit_counts[False] < 0.005 * num_stored


def test_invalid_fraction_is_exact_when_all_ids_are_sampled(spark, data_dir):
    exact_query = """
        SELECT count(*) AS legacy_count, count(*) AS sampled,
               count(*) FILTER (verdict <> 'ok') AS sample_failed,
               sample_failed / sampled AS est_share
        FROM judged WHERE save_seq IS NULL
    """
    duck.assert_same_rows(
        quality.estimate_invalid_share(spark, data_dir),
        duck.run_query(data_dir, exact_query),
    )


def test_smaller_sample_is_deterministic_and_within_error_bound(spark, sample_dir):
    bucket = Snapshot(spark, sample_dir).bucket()
    fraction = sketches.estimate_invalid_fraction(bucket).first().est_share
    first, second = (
        sketches.estimate_invalid_fraction(bucket, 150).first() for _ in range(2)
    )
    assert first == second and first.sampled == 150
    assert abs(first.est_share - fraction) <= 4 * math.sqrt(
        fraction * (1 - fraction) / 150
    )
