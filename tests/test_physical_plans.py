"""Tests for physical plan properties that determine whether a query scales."""

import pytest
from registry_lake.operators import payloads, records
from registry_lake.plans import curated
from registry_lake.plans.index import get_named_queries
from registry_lake.sources import catalog
from registry_lake.sources.snapshot import Snapshot
from tests.support.plans import get_scanned_fields, get_physical_plan, steps


def test_lookup_pushes_down_id_filter(spark, sample_dir):
    result_df = records.lookup(Snapshot(spark, sample_dir).records(), ["1", "2"])
    assert "PushedFilters: [In(partida_registral, [1,2])]" in get_physical_plan(
        result_df
    )


@pytest.mark.parametrize(
    "name",
    ["validate_records"],
)
def test_content_and_payload_columns_are_not_shuffled(
    spark, sample_dir, as_at_scale, name
):
    exchanges = steps(get_named_queries()[name](spark, sample_dir), "Exchange")
    assert exchanges and not any(
        "content#" in node or "payload#" in node for node in exchanges
    )


def test_entries_by_office_and_act_prunes_nested_fields(spark, sample_dir):
    curated.sql_query(spark, sample_dir)
    sql = curated.ENTRIES_BY_OFFICE_AND_ACT
    database = curated.SNAPSHOT_DATABASE
    expected_fields = {
        "partida_registral",
        "oficina_registral",
        "asientos",
        "codActo",
        "numPag",
    }
    assert (
        get_scanned_fields(catalog.run_sql(spark, sql, database=database))
        == expected_fields
    )


def test_validation_parses_json_once_in_jvm_without_shuffle(spark, sample_dir):
    plan = get_physical_plan(
        payloads.parse_valid_saves(Snapshot(spark, sample_dir).table("record_saves"))
    )
    assert plan.count("from_json(StructField(partida_registral") == 1
    assert not any(keyword in plan for keyword in ("Exchange", "Python", "Arrow"))


def test_ranking_applies_partial_limit_before_shuffle(spark, sample_dir):
    plan = get_physical_plan(
        get_named_queries()["most_transferred_records"](spark, sample_dir)
    )
    assert "row_number(), 10, Partial" in plan


def test_small_upsert_does_not_shuffle_target_table(spark, sample_dir):
    target_df = Snapshot(spark, sample_dir).records()
    assert "hashpartitioning" not in get_physical_plan(
        records.upsert(target_df, records.filter_by_ids(target_df, "1"))
    )
