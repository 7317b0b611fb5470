"""Tests for the record schema and schema pruning."""

import pytest

from registry_lake.schema import (
    CARD_SCHEMA,
    ENTRY_SCHEMA,
    LEAF_SCHEMA,
    RECORD_SCHEMA,
    RECORD_ID,
    prune_schema,
)


def test_schema_field_counts_and_only_id_is_required():
    assert [
        len(schema)
        for schema in (RECORD_SCHEMA, ENTRY_SCHEMA, CARD_SCHEMA, LEAF_SCHEMA)
    ] == [12, 25, 5, 5]
    assert [field.name for field in RECORD_SCHEMA if not field.nullable] == [RECORD_ID]


def test_record_schema_matches_stored_table(spark, sample_dir):
    stored_df = spark.read.parquet(f"{sample_dir}/partidas.parquet")
    assert stored_df.schema.simpleString() == RECORD_SCHEMA.simpleString()


def test_prune_schema_preserves_field_order_and_prunes_nested_arrays():
    schema = prune_schema(["fichas.listPag.pagina", "total_pages", "fichas.numPag"])
    assert schema.simpleString() == (
        "struct<total_pages:int,fichas:array<struct<numPag:int,"
        "listPag:array<struct<pagina:string>>>>>"
    )


@pytest.mark.parametrize("path", ["nothing", "asientos.CODACTO", "total_pages.inner"])
def test_prune_schema_rejects_unknown_fields(path):
    with pytest.raises(ValueError, match="not in the record schema"):
        prune_schema([path])
