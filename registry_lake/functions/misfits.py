"""Find values in a JSON record whose types do not match the record schema.

No type coercion is applied: ``"7"``, ``7.0`` and ``2147483648`` are all mismatches for a 32-bit
integer. Null is valid for every type, and unknown keys are ignored regardless of their values.

Traversing a document costs several times as much as parsing it, so callers apply a pre-filter and
traverse only the few records that may contain a mismatch. The pre-filter can return false
positives; only the full traversal is authoritative.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

from registry_lake.functions.columns import ColumnOrName, as_column
from registry_lake.functions.json_values import (
    array_elements,
    object_entries,
    variant_type,
)
from registry_lake.schema import RECORD_SCHEMA, RECORD_ID

# Any value is valid: the caller's id overwrites the first, and the second is cast to string.
_UNCHECKED_FIELDS = (RECORD_ID, "busqueda_id")
# Stored as a string, but may also arrive as an object.
_RAW_RESPONSE_PATH = "$.raw_response"


def _iter_expected_types(
    schema_path: str, data_type: DataType
) -> Iterator[tuple[str, str]]:
    """Yield each schema path, such as ``$.fichas[].numPag``, with its expected JSON type."""
    if isinstance(data_type, StructType):
        yield schema_path, "object"
        for field in data_type:
            if field.name not in _UNCHECKED_FIELDS:
                yield from _iter_expected_types(
                    f"{schema_path}.{field.name}", field.dataType
                )
    elif isinstance(data_type, ArrayType):
        yield schema_path, "array"
        yield from _iter_expected_types(f"{schema_path}[]", data_type.elementType)
    else:
        yield schema_path, data_type.typeName()


_EXPECTED_TYPES = dict(_iter_expected_types("$", RECORD_SCHEMA))
_MAX_SCHEMA_DEPTH = 1 + max(
    path.count(".") + path.count("[") for path in _EXPECTED_TYPES
)

# A key has the same type wherever it appears in the schema.
_KEY_TYPES = {
    path.rpartition(".")[2]: dtype
    for path, dtype in _EXPECTED_TYPES.items()
    if path != _RAW_RESPONSE_PATH
}
_STRING_KEYS = [key for key, dtype in _KEY_TYPES.items() if dtype == "string"]
_NON_STRING_KEYS = [key for key, dtype in _KEY_TYPES.items() if dtype != "string"]


def may_have_non_string_values(text: ColumnOrName) -> Column:
    """Return false only if every string field of a strict JSON record holds a string or null.

    This is the only kind of mismatch that ``from_json`` hides, by coercing the value to a string.
    """
    string_keys = "|".join(_STRING_KEYS)
    non_string_pattern = rf"""(?x)
        :(?!\s*+["n])                             # a value that is no string and not null,
        (?: (?<="(?:{string_keys})"\s?:)            # after the key of a text field,
          | (?<="raw_response"\s?:)(?!\s*+\{{)    # or after the reply's key, and no object,
          | (?<=\s\s:) )                          # or too far from its key to tell
    """
    # A Unicode-escaped letter in a key could prevent the first pattern from matching.
    escaped_letter_pattern = r"\\u00[4-7]"
    return as_column(text).rlike(non_string_pattern) | as_column(text).rlike(
        escaped_letter_pattern
    )


def find_type_mismatches(document: Column) -> Column:
    """Return an array of ``(path, expected, value)``, one per type mismatch in a variant object.

    Paths look like ``asientos[0].listPag[2].pagina``. The traversal is breadth-first: valid values
    are dropped, and mismatched values are not expanded, so their children are never reported.
    """
    expected_types = F.str_to_map(
        F.lit(",".join(f"{path}:{dtype}" for path, dtype in _EXPECTED_TYPES.items()))
    )

    def build_node(schema_path: Column, path: Column, value: Column) -> Column:
        expected_type = F.try_element_at(expected_types, schema_path)
        return F.struct(
            schema_path.alias("place"),
            path.alias("path"),
            expected_type.alias("expected"),
            value.alias("value"),
        )

    def expand_node(parent: Column) -> Column:
        schema_path, path, expected_type, value = (
            parent[name] for name in ("place", "path", "expected", "value")
        )

        def build_field_node(pair: Column) -> Column:
            # Mask path delimiters so that a key named "fichas[]" is not mistaken for a schema path.
            segment = F.concat(F.lit("."), F.translate(pair["key"], ".[", "??"))
            return build_node(
                F.concat(schema_path, segment), F.concat(path, segment), pair["value"]
            )

        def build_element_node(element: Column, index: Column) -> Column:
            element_path = F.concat(path, F.lit("["), index.cast("string"), F.lit("]"))
            return build_node(F.concat(schema_path, F.lit("[]")), element_path, element)

        children = (
            F.when(expected_type.isNull() | F.is_variant_null(value), F.array())
            .when(
                expected_type == "object",
                F.transform(
                    F.filter(object_entries(value), _needs_type_check), build_field_node
                ),
            )
            .when(
                expected_type == "array",
                F.transform(array_elements(value), build_element_node),
            )
            .when(_scalar_matches_type(value, expected_type, schema_path), F.array())
        )
        return F.coalesce(children, F.array(parent))

    mismatches = F.aggregate(
        F.sequence(F.lit(1), F.lit(_MAX_SCHEMA_DEPTH)),
        F.array(build_node(F.lit("$"), F.lit("$"), document)),
        lambda nodes, _: F.flatten(F.transform(nodes, expand_node)),
    )
    return F.transform(
        mismatches,
        lambda mismatch: F.struct(
            F.substr(mismatch["path"], F.lit(len("$.") + 1)).alias("path"),
            mismatch["expected"].alias("expected"),
            mismatch["value"].alias("value"),
        ),
    )


def _needs_type_check(pair: Column) -> Column:
    """Return false for nulls and valid strings, which make up most entries and can be skipped."""
    is_valid_string = ~pair["key"].isin(_NON_STRING_KEYS) & (
        variant_type(pair["value"]) == "STRING"
    )
    return ~(F.is_variant_null(pair["value"]) | is_valid_string)


def _scalar_matches_type(
    value: Column, expected_type: Column, schema_path: Column
) -> Column:
    actual_type = variant_type(value)
    return (
        F.when(
            expected_type == "integer",
            (actual_type == "BIGINT") & value.try_cast("int").isNotNull(),
        )
        .when(expected_type == "boolean", actual_type == "BOOLEAN")
        .otherwise(
            (actual_type == "STRING")
            | ((schema_path == _RAW_RESPONSE_PATH) & (actual_type == "OBJECT"))
        )
    )
