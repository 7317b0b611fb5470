"""Normalization, validation and profiling queries for raw records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from registry_lake.functions.conform import as_json_text
from registry_lake.operators import layout, pages, payloads, profiling, sketches
from registry_lake.schema import RECORD_ID
from registry_lake.sources.snapshot import Snapshot


def _load_legacy_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return layout.filter_metadata_files(
        Snapshot(spark, data_dir).table("bucket_objects")
    )


def _load_saves(spark: SparkSession, data_dir: str) -> DataFrame:
    return Snapshot(spark, data_dir).table("record_saves")


def normalize_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize valid saves to the record schema, filling defaults and dropping unknown keys."""
    normalized_df = payloads.normalize_saves(_load_saves(spark, data_dir))
    return normalized_df.select(
        "save_seq",
        RECORD_ID,
        "busqueda_id",
        "oficina_registral",
        "area_registral",
        "total_pages",
        *payloads.section_sizes(),
        "raw_form",
        "raw_response",
        "scraped_at",
        "is_sarp",
        "sarp_source",
        "dropped_keys",
    ).distinct()


def conform_nested(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each entry, card and leaf of the valid saves, cast to the schema, pages included."""
    valid_saves_df = payloads.parse_valid_saves(_load_saves(spark, data_dir))
    return pages.summarize_elements(valid_saves_df, "save_seq").distinct()


def encode_raw_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize the typed export's raw responses to the JSON strings stored in the table."""
    export_df = Snapshot(spark, data_dir).table("typed_scrapes")
    response_json = as_json_text(
        F.col("raw_response"), export_df.schema["raw_response"].dataType
    )
    return export_df.select("export_seq", response_json.alias("raw_response"))


def validate_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each legacy record against the schema and report the reason for any failure."""
    return payloads.summarize_validation(
        layout.validate_legacy_records(Snapshot(spark, data_dir).bucket())
    )


def diagnose_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every value that causes a legacy record to fail schema validation."""
    return payloads.explode_schema_mismatches(
        layout.validate_legacy_files(_load_legacy_files(spark, data_dir))
    )


def estimate_invalid_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate from a random sample the fraction of legacy records that would fail to migrate."""
    return sketches.estimate_invalid_fraction(Snapshot(spark, data_dir).bucket())


def nested_field_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the keys and value types found in the legacy records and their sections."""
    return profiling.profile_key_types(_load_legacy_files(spark, data_dir), "content")


def first_record_with_fichas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the schema of the first card in the first legacy record that has one."""
    return profiling.get_first_card_schema(
        _load_legacy_files(spark, data_dir), "content"
    )


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fields present in saves but not in the schema, and when each was first seen."""
    return profiling.find_unknown_keys(_load_saves(spark, data_dir))


def profile_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scalar values, sizes and null column count of each stored row."""
    return profiling.profile_rows(Snapshot(spark, data_dir).records())


def column_fill_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile null and empty values for every field in the table, including nested fields."""
    return profiling.compute_fill_rates(Snapshot(spark, data_dir).records())
