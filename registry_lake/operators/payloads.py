"""Parse raw JSON into records: validate payloads, report errors and normalise the valid ones."""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from registry_lake.functions import conform, json_limits, json_values
from registry_lake.functions.columns import let, with_column_no_pushdown
from registry_lake.functions.misfits import (
    may_have_non_string_values,
    find_type_mismatches,
)
from registry_lake.schema import RECORD_SCHEMA, RECORD_ID, SECTION_SCHEMAS

# Payload validation verdicts, in the order in which they are checked.
MISSING = "missing"
BAD_UTF8 = "bad_utf8"
BAD_JSON = "bad_json"
NOT_OBJECT = "not_object"
SCHEMA_MISMATCH = "misfit"
OK = "ok"

# Verdicts that do not depend on the payload.
NO_ID = "no_id"
READ_ERROR = "read_error"


def validate_payloads(df: DataFrame, payload: str) -> DataFrame:
    """Validate the JSON text or bytes in the ``payload`` column. No shuffle; supports streaming.

    Adds ``verdict``; ``misfits``, the type mismatches, null for an unreadable payload; ``detail``,
    the mismatched paths, or the parser limit that a ``bad_json`` payload exceeds; and ``record``,
    the twelve record columns with the row's ``partida`` as the id, if the verdict is ``ok``.
    """
    return _with_validation_columns(df, payload).drop("_findings")


def _with_validation_columns(df: DataFrame, payload: str) -> DataFrame:
    parsed_df = with_column_no_pushdown(df, "_findings", _parse_payload(payload))
    return parsed_df.withColumns(_validation_columns(payload))


# Cached: these two expressions take half a second to build and are needed for every micro-batch.
@cache
def _parse_payload(payload: str) -> Column:
    """Parse the payload into a struct holding either a ``problem`` or the parsed ``content``.

    A payload that may exceed the parser's limits is ``rewritten`` to fit them before validation.
    """
    text = F.col(payload).cast("string")

    def build_parse_result(rewritten: Column) -> Column:
        bounded_text = F.coalesce(rewritten, text)

        def with_mismatches(parsed: Column) -> Column:
            needs_type_check = parsed[
                conform.TYPE_ERROR
            ].isNotNull() | may_have_non_string_values(bounded_text)
            mismatches = F.when(
                needs_type_check,
                find_type_mismatches(json_values.checked_json(bounded_text)),
            ).otherwise(F.array())
            return F.struct(parsed.alias("parsed"), mismatches.alias("misfits"))

        def with_content(parse_error: Column) -> Column:
            content = F.when(
                parse_error.isNull(), let(conform.parse_record(text), with_mismatches)
            )
            fields = {
                "problem": parse_error,
                "content": content,
                "rewritten": rewritten,
            }
            return F.struct(*(value.alias(name) for name, value in fields.items()))

        parse_error = (
            F.when(text.isNull(), MISSING)
            .when(~F.is_valid_utf8(text), BAD_UTF8)
            .when(~json_values.is_strict_json(bounded_text), BAD_JSON)
            .when(~json_values.starts_with_object(text), NOT_OBJECT)
        )
        return let(parse_error, with_content)

    return let(
        F.when(json_limits.may_exceed_limits(text), json_limits.shrink_to_limits(text)),
        build_parse_result,
    )


@cache
def _validation_columns(payload: str) -> dict[str, Column]:
    text = F.col(payload).cast("string")
    partida = F.col("partida")
    mismatches = F.col("_findings.content.misfits")
    verdict = F.coalesce(
        F.when(partida.isNull(), NO_ID),
        F.col("_findings.problem"),
        F.when(F.array_size(mismatches) > 0, SCHEMA_MISMATCH).otherwise(OK),
    )
    parsed = F.col("_findings.content.parsed")
    rewritten = F.col("_findings.rewritten")
    record_cols = conform.normalized_columns(text, parsed, rewritten, partida)
    paths = F.when(F.array_size(mismatches) > 0, F.array_join(mismatches["path"], ", "))
    return {
        "verdict": verdict,
        "misfits": mismatches,
        "detail": paths.when(
            verdict == BAD_JSON, json_limits.get_exceeded_limit(F.nvl(rewritten, text))
        ),
        "record": F.when(verdict == OK, F.struct(*record_cols)),
    }


def select_valid(validated: DataFrame, *extra_cols: str | Column) -> DataFrame:
    """Return valid :func:`validate_payloads` rows: ``extra_cols``, then the record's columns."""
    return validated.filter(F.col("verdict") == OK).select(*extra_cols, "record.*")


def select_rejected(validated: DataFrame, *extra_cols: str | Column) -> DataFrame:
    """Return invalid :func:`validate_payloads` rows: ``extra_cols``, ``reason`` and ``detail``."""
    rejected = validated.filter(F.col("verdict") != OK)
    return rejected.select(*extra_cols, F.col("verdict").alias("reason"), "detail")


def parse_valid_saves(saves: DataFrame) -> DataFrame:
    """Return ``save_seq``, ``saved_at`` and the record of each save with an id and a valid payload.

    Duplicate saves are kept; deduplicate after projecting to fewer columns.
    """
    with_id = saves.filter(F.col("partida").isNotNull())
    return select_valid(validate_payloads(with_id, "payload"), "save_seq", "saved_at")


def normalize_saves(saves: DataFrame) -> DataFrame:
    """Like :func:`parse_valid_saves`, but also report how each save was normalised.

    ``raw_form`` is the original form of ``raw_response``, and ``dropped_keys`` counts the top-level
    keys that are not in the schema.
    """
    keys = F.json_object_keys(F.coalesce("_findings.rewritten", "payload"))
    raw_form = (
        F.when(~F.array_contains(keys, "raw_response"), "absent")
        .when(F.col("record.raw_response").isNull(), "null")
        .when(conform.has_raw_response_object(F.col("payload")), "object")
        .otherwise("string")
    )
    return select_valid(
        _with_validation_columns(saves, "payload"),
        "save_seq",
        raw_form.alias("raw_form"),
        F.array_size(F.array_except(keys, F.lit(RECORD_SCHEMA.names))).alias(
            "dropped_keys"
        ),
    )


def summarize_validation(validated: DataFrame) -> DataFrame:
    """Return each record's verdict, its number of type mismatches and whether it is valid."""
    return validated.select(
        "partida",
        "verdict",
        F.array_size("misfits").alias("misfits"),
        (F.col("verdict") == OK).alias("is_valid"),
    )


def explode_schema_mismatches(
    validated: DataFrame, payload: str = "payload"
) -> DataFrame:
    """Return one row per type mismatch: its path, expected and actual types, and raw JSON value."""
    mismatches = F.col("misfits")
    raw_values = json_values.get_json_at_paths(
        F.col(payload).cast("string"), mismatches["path"]
    )
    with_values = F.zip_with(
        mismatches,
        raw_values,
        lambda mismatch, text: mismatch.withField("value_json", text),
    )
    return validated.select(
        "partida", F.inline(F.when(F.array_size(mismatches) > 0, with_values))
    ).select(
        "partida",
        F.col("path").alias("json_path"),
        F.substring_index("path", "[", 1).alias("column_name"),
        F.col("expected").alias("expected_type"),
        json_values.json_type(F.col("value")).alias("actual_type"),
        "value_json",
    )


def validate_typed_export(export: DataFrame, *extra_cols: str) -> DataFrame:
    """Like :func:`validate_payloads`, for a typed table whose fields map to the schema by name.

    The verdict is ``no_id``, ``overflow`` for an integer that does not fit in 32 bits, or ``ok``.
    """
    record = F.struct(*conform.conformed_columns(export.schema))
    verdict = (
        F.when(record[RECORD_ID].isNull(), NO_ID)
        .when(conform.has_integer_overflow(export.schema), "overflow")
        .otherwise(OK)
    )
    return export.select(
        *extra_cols,
        record[RECORD_ID].alias("partida"),
        verdict.alias("verdict"),
        F.lit(None).cast("string").alias("detail"),
        F.when(verdict == OK, record).alias("record"),
    )


def section_sizes(*sections: str) -> list[Column]:
    """Return an array length column per section, such as ``n_asientos``; null for a null array.

    Each length is taken from a single nested field, so that the scan can prune the others.
    """
    return [
        F.array_size(F.col(section)[SECTION_SCHEMAS[section].names[0]]).alias(
            f"n_{section}"
        )
        for section in sections or SECTION_SCHEMAS
    ]
