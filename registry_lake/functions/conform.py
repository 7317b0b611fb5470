"""Conform JSON text and typed data with other schemas to the record schema."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    IntegerType,
    IntegralType,
    LongType,
    MapType,
    NullType,
    StringType,
    StructField,
    StructType,
)

from registry_lake.functions import json_values
from registry_lake.functions.columns import any_of, coalesce_false, let
from registry_lake.schema import RECORD_SCHEMA, RECORD_ID, SECTION_SCHEMAS

# Defaults for top-level fields missing from the source. Explicit nulls are preserved, and all
# other missing fields default to null.
DEFAULTS = {"raw_response": "{}", **{section: [] for section in SECTION_SCHEMAS}}

# Corrupt-record field, set by `parse_record` if a numeric, boolean, array or object field has the
# wrong type.
TYPE_ERROR = "_type_error"


def parse_record(text: Column) -> Column:
    """Parse a JSON object into a record struct, dropping unknown keys at every nesting level."""
    schema = StructType([*RECORD_SCHEMA.fields, StructField(TYPE_ERROR, StringType())])
    return json_values.parse_with_schema(
        text, schema, columnNameOfCorruptRecord=TYPE_ERROR
    )


def normalized_columns(
    text: Column, parsed: Column, shrunk_text: Column, record_id: Column
) -> list[Column]:
    """Return the twelve record columns for a valid JSON record, keyed by ``record_id``.

    ``parsed`` is ``parse_record(text)``. ``shrunk_text`` is the text shrunk to the parser's limits
    if it may exceed them, and null otherwise. The text is reparsed only in the rare cases where
    the parsed value is ambiguous, e.g. to distinguish a missing field from an explicit null.
    """
    values = {name: parsed[name] for name in RECORD_SCHEMA.names}
    values[RECORD_ID] = record_id
    values["busqueda_id"] = _extract_search_id(
        text, values["busqueda_id"], shrunk_text.isNotNull()
    )
    values["raw_response"] = _extract_raw_response(
        text, values["raw_response"], shrunk_text.isNotNull()
    )
    present_keys = F.json_object_keys(F.coalesce(shrunk_text, text))
    for name, default in DEFAULTS.items():
        default_if_missing = F.when(
            ~F.array_contains(present_keys, name), F.lit(default)
        )
        values[name] = F.coalesce(values[name], default_if_missing)
    return [value.alias(name) for name, value in values.items()]


def has_raw_response_object(text: Column) -> Column:
    """Check whether ``raw_response`` is a JSON object, which parsing serializes to a string."""
    return json_values.parse_with_schema(text, "raw_response struct<_: string>")[
        "raw_response"
    ].isNotNull()


def _extract_search_id(
    text: Column, parsed: Column, may_exceed_limits: Column
) -> Column:
    # from_json rewrites 12345678.5 as 1.23456785E7.
    needs_reparse = may_exceed_limits | parsed.rlike(r"\A-?\d\.\d+E")
    return F.when(
        needs_reparse, json_values.get_field_text(text, "busqueda_id")
    ).otherwise(parsed)


def _extract_raw_response(
    text: Column, parsed: Column, may_exceed_limits: Column
) -> Column:
    def unescape_response(response: Column) -> Column:
        # A response that was already a string is left unchanged, including its escape sequences.
        was_escaped = json_values.has_escaped_surrogates(
            response
        ) & has_raw_response_object(text)
        return F.when(was_escaped, json_values.unescape_surrogates(response)).otherwise(
            response
        )

    raw_response = F.when(
        may_exceed_limits, json_values.get_field_text(text, "raw_response")
    ).otherwise(parsed)
    return let(raw_response, unescape_response)


def as_json_text(value: Column, data_type: DataType) -> Column:
    """Serialize complex types to JSON, keeping order, nulls and non-ASCII; cast others to string."""
    if isinstance(data_type, (StructType, ArrayType, MapType)):
        return F.to_json(value, {"ignoreNullFields": "false"})
    return value.cast("string")


def conformed_columns(source_schema: StructType) -> list[Column]:
    """Return the twelve record columns for a typed table, matched by exact name at every level.

    Integers of any width are accepted, but values that overflow 32 bits become null: detect them
    first with :func:`has_integer_overflow`. Any other type mismatch raises a ``TypeError``.
    """
    columns = []
    for field in RECORD_SCHEMA:
        name = field.name
        source_type = (
            source_schema[name].dataType if name in source_schema.names else None
        )
        if source_type is None:
            value = F.lit(DEFAULTS.get(name)).cast(field.dataType)
        elif name == "busqueda_id" or (
            name == "raw_response" and _is_struct_or_map(source_type)
        ):
            value = as_json_text(F.col(name), source_type)
        else:
            value = _conform_value(F.col(name), source_type, field.dataType, name)
        columns.append(value.alias(name))
    return columns


def _is_struct_or_map(data_type: DataType) -> bool:
    return isinstance(data_type, (StructType, MapType))


def _conform_value(
    value: Column, source_type: DataType, target_type: DataType, path: str
) -> Column:
    if isinstance(source_type, NullType):
        return F.lit(None).cast(target_type)
    if source_type == target_type:
        return value
    if isinstance(source_type, IntegralType) and isinstance(target_type, IntegerType):
        return value.try_cast(target_type)
    if isinstance(source_type, ArrayType) and isinstance(target_type, ArrayType):
        return F.transform(
            value,
            lambda element: _conform_value(
                element, source_type.elementType, target_type.elementType, path
            ),
        )
    if isinstance(source_type, StructType) and isinstance(target_type, StructType):
        fields = []
        for name in target_type.names:
            field_type = (
                source_type[name].dataType if name in source_type.names else NullType()
            )
            conformed = _conform_value(
                value[name], field_type, target_type[name].dataType, f"{path}.{name}"
            )
            fields.append(conformed.alias(name))
        return F.when(value.isNotNull(), F.struct(*fields))
    raise TypeError(
        f"{path} is {source_type.simpleString()}, but records hold {target_type.typeName()}"
    )


def has_integer_overflow(source_schema: StructType) -> Column:
    """Check whether a row of a typed table has an integer that overflows its record field."""
    common_names = [name for name in RECORD_SCHEMA.names if name in source_schema.names]
    checks = (
        _value_overflows(F.col(n), source_schema[n].dataType, RECORD_SCHEMA[n].dataType)
        for n in common_names
    )
    return coalesce_false(any_of(checks))


def _value_overflows(
    value: Column, source_type: DataType, target_type: DataType
) -> Column:
    if isinstance(source_type, LongType) and isinstance(target_type, IntegerType):
        return value.isNotNull() & value.try_cast(target_type).isNull()
    if isinstance(source_type, ArrayType) and isinstance(target_type, ArrayType):
        return F.exists(
            value,
            lambda element: _value_overflows(
                element, source_type.elementType, target_type.elementType
            ),
        )
    if isinstance(source_type, StructType) and isinstance(target_type, StructType):
        common_names = [name for name in target_type.names if name in source_type.names]
        return any_of(
            _value_overflows(value[n], source_type[n].dataType, target_type[n].dataType)
            for n in common_names
        )
    return F.lit(False)
