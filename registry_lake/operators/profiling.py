"""Data profiling: field-level statistics for stored rows and key-level statistics for raw JSON."""

from __future__ import annotations

from collections.abc import Callable, Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from registry_lake.functions import json_values, keys
from registry_lake.functions.columns import let, sum_or_zero, with_column_no_pushdown
from registry_lake.operators.payloads import section_sizes
from registry_lake.schema import RECORD_SCHEMA, SECTION_SCHEMAS

# The raw JSON sections that are scanned for keys, and the expected schema of each.
_SCHEMAS_BY_SECTION = {"record": RECORD_SCHEMA, **SECTION_SCHEMAS}

_NULL, _EMPTY, _FILLED = "n", "e", "f"


def profile_rows(records: DataFrame) -> DataFrame:
    """Return each row's scalar columns, raw response length, array sizes and null column count."""
    scalar_cols = [
        name
        for name in RECORD_SCHEMA.names
        if name not in (*SECTION_SCHEMAS, "raw_response")
    ]
    profile_df = records.select(
        *scalar_cols, F.length("raw_response").alias("raw_chars"), *section_sizes()
    )
    null_count = sum(F.col(name).isNull().cast("int") for name in profile_df.columns)
    return profile_df.withColumn("null_columns", null_count)


def compute_fill_rates(records: DataFrame) -> DataFrame:
    """Compute null counts, empty counts and fill rates for all fields, including nested ones.

    Uses a single scan. Each struct is encoded as a pattern with one character per field. There
    are few distinct patterns, so they are counted first and only then exploded into fields.
    """
    pattern_counts = (
        records.select(
            F.inline(_fill_patterns(F.struct(*RECORD_SCHEMA.names), RECORD_SCHEMA, ""))
        )
        .groupBy("holder", "pattern")
        .count()
    )
    fields_by_parent = dict(_iter_fields_by_parent(RECORD_SCHEMA, ""))
    field_map = F.create_map(
        *(F.lit(item) for pair in fields_by_parent.items() for item in pair)
    )
    state_counts = pattern_counts.select(
        "*", F.posexplode(field_map[F.col("holder")])
    ).select(
        F.concat("holder", "col").alias("field_path"),
        F.substring("pattern", F.col("pos") + 1, 1).alias("state"),
        "count",
    )
    field_paths = [
        prefix + name for prefix, names in fields_by_parent.items() for name in names
    ]
    all_fields_df = records.sparkSession.range(1).select(
        F.explode(F.lit(field_paths)).alias("field_path")
    )

    def count_in_state(state: str) -> Column:
        return sum_or_zero(F.when(F.col("state") == state, F.col("count")))

    return (
        state_counts.unionByName(all_fields_df, allowMissingColumns=True)
        .groupBy("field_path")
        .agg(
            sum_or_zero("count").alias("holders"),
            count_in_state(_NULL).alias("null_values"),
            count_in_state(_EMPTY).alias("empty_values"),
            F.try_divide(count_in_state(_FILLED), sum_or_zero("count")).alias(
                "fill_rate"
            ),
        )
    )


def _get_nested_schemas(schema: StructType) -> dict[str, StructType]:
    array_fields = (field for field in schema if isinstance(field.dataType, ArrayType))
    return {field.name: field.dataType.elementType for field in array_fields}


def _iter_fields_by_parent(
    schema: StructType, prefix: str
) -> Iterator[tuple[str, list[str]]]:
    yield prefix, schema.names
    for name, element_schema in _get_nested_schemas(schema).items():
        yield from _iter_fields_by_parent(element_schema, f"{prefix}{name}.")


def _fill_patterns(struct: Column, schema: StructType, prefix: str) -> Column:
    """Return an array of ``(holder, pattern)`` for a struct and its non-null nested structs."""

    def encode_fill_state(field: StructField) -> Column:
        value = struct[field.name]
        state = F.when(value.isNull(), _NULL)
        if isinstance(field.dataType, StringType):
            state = state.when(value == "", _EMPTY)
        elif isinstance(field.dataType, ArrayType):
            state = state.when(F.array_size(value) == 0, _EMPTY)
        return state.otherwise(_FILLED)

    def get_nested_patterns(name: str, element_schema: StructType) -> Column:
        element_patterns = F.transform(
            F.array_compact(struct[name]),
            lambda element: _fill_patterns(element, element_schema, f"{prefix}{name}."),
        )
        return F.coalesce(F.flatten(element_patterns), F.array())

    root = F.struct(
        F.lit(prefix).alias("holder"),
        F.concat(*map(encode_fill_state, schema)).alias("pattern"),
    )
    return F.concat(
        F.array(root),
        *(
            get_nested_patterns(*nested)
            for nested in _get_nested_schemas(schema).items()
        ),
    )


def _parse_json_objects(df: DataFrame, payload_col: str) -> DataFrame:
    """Keep rows whose payload is a strict UTF-8 JSON object; add its structure as ``document``."""
    text = F.col(payload_col).cast("string")
    candidates = df.filter(F.is_valid_utf8(text) & json_values.starts_with_object(text))
    parsed = with_column_no_pushdown(
        candidates, "document", json_values.parse_json_structure(text)
    )
    return parsed.filter(F.col("document").isNotNull())


def _key_occurrences(key_filter: Callable[[str, Column], Column]) -> Column:
    """Return a ``section:type:key`` label for each key that matches ``key_filter``.

    Covers the document's top-level keys and the keys of each section's elements.
    """

    def label_object_keys(section: str, value: Column) -> Column:
        pairs = F.filter(
            json_values.object_entries(value),
            lambda pair: key_filter(section, pair["key"]),
        )
        labels = F.transform(
            pairs,
            lambda pair: F.concat_ws(
                ":", F.lit(section), json_values.json_type(pair["value"]), pair["key"]
            ),
        )
        return F.coalesce(labels, F.array())

    def label_section_keys(section: str) -> Column:
        elements = json_values.array_elements(
            json_values.get_variant("document", f"$.{section}")
        )
        element_labels = F.transform(
            elements, lambda element: label_object_keys(section, element)
        )
        return F.coalesce(F.flatten(element_labels), F.array())

    return F.concat(
        label_object_keys("record", F.col("document")),
        *map(label_section_keys, SECTION_SCHEMAS),
    )


def _key_occurrence_columns() -> list[Column]:
    parts = F.split("sighting", ":", 3)
    return [
        parts[0].alias("section"),
        parts[2].alias("field_name"),
        parts[1].alias("json_type"),
    ]


def profile_key_types(df: DataFrame, payload_col: str) -> DataFrame:
    """Count the keys and value types in raw records, whether or not they match the schema.

    Expects one raw record per row. Keys are deduplicated within each record, so records can be
    counted without shuffling ids.
    """

    def prepend_distinct(occurrences: Column) -> Column:
        distinct = F.array_distinct(occurrences)
        return F.struct(
            F.concat(distinct, occurrences).alias("both"),
            F.array_size(distinct).alias("distinct"),
        )

    all_keys = _key_occurrences(lambda section, key: F.lit(True))
    is_first = F.col("pos") < F.col("distinct")
    key_counts = (
        with_column_no_pushdown(
            _parse_json_objects(df, payload_col),
            "tallies",
            let(all_keys, prepend_distinct),
        )
        .select(
            "tallies.distinct", F.posexplode("tallies.both").alias("pos", "sighting")
        )
        .groupBy("sighting")
        .agg(
            F.count_if(~is_first).alias("occurrences"),
            F.count_if(is_first).alias("records"),
        )
        .select(*_key_occurrence_columns(), "occurrences", "records")
    )
    known_keys = [
        f"{section}:{name}"
        for section, schema in _SCHEMAS_BY_SECTION.items()
        for name in schema.names
    ]
    return key_counts.withColumn(
        "in_schema", F.concat_ws(":", "section", "field_name").isin(known_keys)
    )


def find_unknown_keys(saves: DataFrame) -> DataFrame:
    """Find payload keys missing from the schema, with save counts and first and last seen times."""
    unknown_keys = _key_occurrences(
        lambda section, key: ~key.isin(_SCHEMAS_BY_SECTION[section].names)
    )
    return (
        _parse_json_objects(saves, "payload")
        .select(
            "save_seq",
            "saved_at",
            F.explode(F.array_distinct(unknown_keys)).alias("sighting"),
        )
        .groupBy("sighting")
        .agg(
            F.count_distinct("save_seq").alias("saves"),
            F.min("saved_at").alias("first_seen"),
            F.max("saved_at").alias("last_seen"),
        )
        .select(*_key_occurrence_columns(), "saves", "first_seen", "last_seen")
    )


def get_first_card_schema(df: DataFrame, payload_col: str) -> DataFrame:
    """Return the keys and value types of the first card (``fichas[0]``) of one raw record.

    Uses the first record, in listing order, whose first card is a non-empty object.
    """
    # The key appears either literally or with Unicode escapes, so skip parsing all other payloads.
    text = F.col(payload_col).cast("string")
    candidates = df.filter(
        text.rlike(r'"fichas"\s*:\s*\[\s*\{') | text.rlike(r"\\u00[67]")
    )
    cards = json_values.array_elements(json_values.get_variant("document", "$.fichas"))
    first_card = json_values.object_entries(
        json_values.get_variant("document", "$.fichas[0]")
    )
    return (
        _parse_json_objects(candidates, payload_col)
        .select(
            "partida", F.array_size(cards).alias("n_fichas"), first_card.alias("card")
        )
        .filter(F.array_size("card") > 0)
        .orderBy(keys.listing_sort_key("partida"))
        .limit(1)
        .select("partida", "n_fichas", F.inline("card"))
        .select(
            "partida",
            "n_fichas",
            F.col("key").alias("field_name"),
            json_values.json_type(F.col("value")).alias("json_type"),
        )
    )
