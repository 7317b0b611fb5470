"""Strict JSON parsing, type inspection and extraction without coercion, built on Spark variants.

Strict JSON is exactly one value in standard syntax, with no duplicate keys within an object.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from registry_lake.functions import json_limits
from registry_lake.functions.columns import ColumnOrName, as_column, let

_WHITESPACE = " \t\r\n"
_SURROGATE_PAIR = r"\\uD[89AB]\p{XDigit}{2}\\uD[C-F]\p{XDigit}{2}"


def is_strict_json(text: ColumnOrName) -> Column:
    """Check whether text within the parser's limits is strict JSON of any type; false for null."""
    return _checksum_matches(_parse_with_checksum(text), text)


def parse_strict_json(
    text: ColumnOrName, max_digits: int = json_limits.MAX_DOUBLE_DIGITS
) -> Column:
    """Parse text into a variant, or return null if it is not strict JSON.

    Values that a variant cannot represent are replaced as in :func:`json_limits.shrink_to_limits`.
    """

    def parse_and_verify(sanitized: Column) -> Column:
        return let(
            _parse_with_checksum(sanitized),
            lambda wrapped: F.when(
                _checksum_matches(wrapped, sanitized), get_variant(wrapped, "$[0]")
            ),
        )

    text = as_column(text)
    shrunk_text = F.when(
        json_limits.may_exceed_limits(text),
        json_limits.shrink_to_limits(text, max_digits),
    )
    return let(let(shrunk_text.otherwise(text), _sanitize_keys), parse_and_verify)


def parse_json_structure(text: ColumnOrName) -> Column:
    """Parse like :func:`parse_strict_json`, truncating long numbers to preserve their JSON type."""
    return parse_strict_json(text, json_limits.MAX_INTEGER_DIGITS)


def checked_json(text: Column) -> Column:
    """Parse text into a variant, assuming it is strict JSON within the parser's limits."""
    return F.try_parse_json(_sanitize_keys(text))


def parse_with_schema(text: Column, schema: StructType | str, **options: str) -> Column:
    """Apply ``from_json`` to strict JSON with strings, keys and numbers of any length."""
    with_short_keys = json_limits.encode_long_keys(
        text, json_limits.make_sentinel(text)
    )
    return F.from_json(
        with_short_keys, schema, json_limits.RELAXED_PARSER_OPTIONS | options
    )


def get_field_text(text: Column, key: str) -> Column:
    """Extract a field: strings as is, other values as JSON with key order and numbers preserved."""

    def extract_field(sentinel: Column) -> Column:
        with_short_keys = json_limits.encode_long_keys(text, sentinel)
        quoted = json_limits.quote_numbers(with_short_keys, sentinel)
        field_text = F.from_json(
            quoted, f"{key} string", json_limits.RELAXED_PARSER_OPTIONS
        )[key]
        return json_limits.undo_rewrites(field_text, sentinel)

    return let(json_limits.make_sentinel(text), extract_field)


def get_json_at_paths(text: Column, paths: Column) -> Column:
    """Extract values at paths such as ``a[0].b`` from strict JSON, as JSON with numbers verbatim."""

    def extract_values(sentinel: Column) -> Column:
        def resolve_paths(document: Column) -> Column:
            values = F.transform(
                paths, lambda path: get_variant(document, F.concat(F.lit("$."), path))
            )
            return F.transform(
                values,
                lambda value: json_limits.undo_rewrites(F.to_json(value), sentinel),
            )

        quoted = json_limits.shrink_to_limits(json_limits.quote_numbers(text, sentinel))
        return let(let(quoted, checked_json), resolve_paths)

    return let(json_limits.make_sentinel(text), extract_values)


def _sanitize_keys(text: Column) -> Column:
    # Spark stores an unpaired surrogate as "?" and raises an error if that makes two keys collide.
    # Replace unpaired surrogates in keys with their hex digits.
    lone_surrogate_in_key = r'\\u(D[89A-F]\p{XDigit}{2})(?=(?:[^"\\]|\\.)*+"\s*+:)'
    sanitized = F.regexp_replace(
        text, rf"(?i)(\\\\|{_SURROGATE_PAIR})|{lone_surrogate_in_key}", "$1$2"
    )
    return F.when(text.contains("\\ud") | text.contains("\\uD"), sanitized).otherwise(
        text
    )


def _parse_with_checksum(text: ColumnOrName) -> Column:
    # Spark stops after the first JSON value and ignores trailing content. When parsing
    # "[text,checksum]", the checksum is the second element only if the text is a single value.
    checksum = F.xxhash64(text).cast("string")
    return F.try_parse_json(
        F.concat(F.lit("["), text, F.lit(","), checksum, F.lit("]"))
    )


def _checksum_matches(wrapped: Column, text: ColumnOrName) -> Column:
    return F.try_variant_get(wrapped, "$[1]", "bigint").eqNullSafe(F.xxhash64(text))


def starts_with_object(text: ColumnOrName) -> Column:
    """Check whether JSON text is an object, based only on its first token."""
    return F.ltrim(text, F.lit(_WHITESPACE)).startswith("{")


def starts_with_array(text: ColumnOrName) -> Column:
    """Check whether JSON text is an array, based only on its first token."""
    return F.ltrim(text, F.lit(_WHITESPACE)).startswith("[")


def get_variant(value: ColumnOrName, path: Column | str) -> Column:
    """Return the variant at a path such as ``$.a[0].b``, or null if the path does not exist."""
    return F.try_variant_get(value, path, "variant")


def object_entries(value: ColumnOrName) -> Column:
    """Return an object's ``(key, value)`` pairs, or null for any other type."""
    return F.map_entries(as_column(value).try_cast("map<string,variant>"))


def array_elements(value: ColumnOrName) -> Column:
    """Return an array's elements, or null for any other type."""
    return as_column(value).try_cast("array<variant>")


def variant_type(value: Column) -> Column:
    """Return a variant's Spark type name, with a bare ``OBJECT`` or ``ARRAY`` for containers.

    ``schema_of_variant`` alone would infer the full nested schema, which is slow and overflows
    the executor's stack on deeply nested values.
    """
    return (
        F.when(value.try_cast("struct<>").isNotNull(), "OBJECT")
        .when(value.try_cast("array<struct<>>").isNotNull(), "ARRAY")
        .otherwise(F.schema_of_variant(value))
    )


def json_type(value: Column) -> Column:
    """Return ``null``, ``boolean``, ``integer``, ``float``, ``string``, ``array`` or ``object``.

    A number is an integer if it was written without a fraction or exponent. A variant loses this
    distinction beyond 64 bits, so the value must come from :func:`parse_json_structure`.
    """
    type_mapping = F.str_to_map(
        F.lit(
            "STRING:string,VOID:null,BIGINT:integer,BOOLEAN:boolean,ARRAY:array,OBJECT:object"
        )
    )
    type_name = F.try_element_at(type_mapping, variant_type(value))
    return F.coalesce(type_name, F.when(value.isNotNull(), "float"))


def get_string(value: ColumnOrName, path: str) -> Column:
    """Return the string at a path, or null for any other type."""
    return _get_typed_value(value, path, "string", "STRING")


def get_integer(value: ColumnOrName, path: str) -> Column:
    """Return the 64-bit integer at a path, or null for ``"7"``, ``7.0`` and any other type."""
    return _get_typed_value(value, path, "bigint", "BIGINT")


def get_number(value: ColumnOrName, path: str) -> Column:
    """Return the number at a path as a double, or null for any other type."""
    return _get_typed_value(value, path, "double", "BIGINT", "DECIMAL", "DOUBLE")


def _get_typed_value(
    value: ColumnOrName, path: str, target_type: str, *allowed_types: str
) -> Column:
    actual_type = F.substring_index(variant_type(get_variant(value, path)), "(", 1)
    return F.when(
        actual_type.isin(*allowed_types), F.try_variant_get(value, path, target_type)
    )


def has_escaped_surrogates(text: Column) -> Column:
    """Check whether Spark-serialized JSON may need :func:`unescape_surrogates`."""
    return text.contains("\\uD")


def unescape_surrogates(text: Column) -> Column:
    """Decode the escaped surrogate pairs that ``from_json`` writes for characters such as emoji."""
    tokens = F.regexp_extract_all(text, F.lit(rf"{_SURROGATE_PAIR}|\\.|[^\\]+"), 0)

    def unescape_token(token: Column) -> Column:
        character = F.parse_json(F.concat(F.lit('"'), token, F.lit('"'))).cast("string")
        return F.when(token.rlike(_SURROGATE_PAIR), character).otherwise(token)

    return F.array_join(F.transform(tokens, unescape_token), "")
