"""Tests for SQL queries over the curated table and CSV export of their results."""

import itertools
import uuid

import pytest
from registry_lake.schema import RECORD_SCHEMA
from registry_lake.sources import catalog
from registry_lake.sources.tables import MissingTableError, Table
from tests.support.rows import (
    columns,
    make_dataframe,
    read_files,
    record,
    to_sorted_tuples,
)

EDGE_CASE_STRINGS = [None, "", " ", "null", ' "a", b ', "a\r\nb", "\r", "\n"]
EDGE_CASE_STRINGS += ["\\", '\\"', "#", "\0", "ñ😀"]


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "it's [100%] here"), RECORD_SCHEMA)


@pytest.fixture
def database():
    return f"db_{uuid.uuid4().hex}"


def test_reregistering_uses_current_version_and_preserves_files(spark, table, database):
    def register_and_query_ids():
        catalog.register_table(table, database)
        result = catalog.run_sql(
            spark, "SELECT partida_registral FROM partidas", database=database
        )
        return to_sorted_tuples(result)

    first_version_dir = table.publish(
        make_dataframe(spark, "partidas", record("a"), record("a"))
    )
    files_before = read_files(first_version_dir)
    assert register_and_query_ids() == register_and_query_ids() == [("a",), ("a",)]
    table.publish(make_dataframe(spark, "partidas", record("b")))
    assert register_and_query_ids() == [("b",)]
    assert read_files(first_version_dir) == files_before
    assert (
        spark.table(f"{database}.partidas").schema.simpleString()
        == RECORD_SCHEMA.simpleString()
    )
    assert spark.catalog.currentDatabase() == "default"


def test_registering_missing_table_raises(table, database):
    with pytest.raises(MissingTableError):
        catalog.register_table(table, database)


def test_registering_does_not_replace_managed_table(spark, table, database):
    table.publish(make_dataframe(spark, "partidas"))
    spark.sql(f"CREATE DATABASE {database}")
    spark.range(3).write.saveAsTable(f"{database}.partidas")
    with pytest.raises(ValueError, match="not an external table"):
        catalog.register_table(table, database)
    assert spark.table(f"{database}.partidas").count() == 3


def test_existing_output_path_is_not_overwritten(spark, tmp_path):
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        catalog.run_sql(
            spark, "SELECT 1 AS n", database="default", output=str(tmp_path)
        )


def test_query_is_cancelled_on_timeout(spark, tmp_path):
    slow_query = "SELECT max(xxhash64(id)) AS n FROM range(1000000000000)"
    output = str(tmp_path / "result")
    with pytest.raises(TimeoutError):
        catalog.run_sql(
            spark, slow_query, database="default", output=output, timeout_seconds=0.5
        )


def test_csv_casts_values_to_strings_and_keeps_duplicate_column_names(spark, tmp_path):
    result = spark.sql(
        "SELECT 1 a, true a, array(named_struct('k', NULL), NULL) `b.c`, NULL A"
    )
    saved_df = catalog.save_csv(result, str(tmp_path / "result"))
    assert saved_df.columns == result.columns
    assert to_sorted_tuples(saved_df) == [("1", "true", '[{"k":null},null]', None)]


@pytest.mark.parametrize("width", [1, 2])
def test_csv_round_trips_edge_case_strings(spark, tmp_path, width):
    column_values = zip(*itertools.product(EDGE_CASE_STRINGS, repeat=width))
    result = columns(spark, **dict(zip("ab", map(list, column_values))))
    assert to_sorted_tuples(
        catalog.save_csv(result, str(tmp_path / "result"))
    ) == to_sorted_tuples(result)
