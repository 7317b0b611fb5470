"""Tests for validating and normalising raw records. All payloads, even corrupt ones, are synthetic."""

import json

import pytest
from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    IntegerType,
    StringType,
    StructType,
)

from registry_lake.operators import payloads, profiling
from registry_lake.schema import ENTRY_SCHEMA, RECORD_SCHEMA, RECORD_ID, SECTION_SCHEMAS
from tests.support.rows import columns, to_sorted_tuples


def inspect_payloads(spark, *raw_payloads):
    ids = [f"{i:04d}" for i in range(len(raw_payloads))]
    return payloads.validate_payloads(
        columns(spark, partida=ids, payload=list(raw_payloads)), "payload"
    )


def normalize_documents(spark, *documents):
    valid_df = payloads.select_valid(
        inspect_payloads(spark, *map(json.dumps, documents))
    )
    return valid_df.orderBy(RECORD_ID).toArrow().to_pylist()


def test_missing_fields_get_defaults_and_explicit_nulls_are_preserved(spark):
    missing_row, null_row = normalize_documents(
        spark, {}, {"asientos": None, "raw_response": None}
    )
    defaults = (
        dict.fromkeys(RECORD_SCHEMA.names)
        | dict.fromkeys(SECTION_SCHEMAS, [])
        | {"raw_response": "{}"}
    )
    assert missing_row == defaults | {RECORD_ID: "0000"}
    assert null_row == defaults | {
        RECORD_ID: "0001",
        "asientos": None,
        "raw_response": None,
    }


def test_caller_id_overrides_payload_id_and_unknown_keys_are_dropped_case_sensitively(
    spark,
):
    (row,) = normalize_documents(
        spark, {RECORD_ID: 7, "Total_Pages": 2, "asientos": [{"monto": 1}, None]}
    )
    assert list(row) == RECORD_SCHEMA.names
    assert (row[RECORD_ID], row["total_pages"]) == ("0000", None)
    assert row["asientos"] == [dict.fromkeys(ENTRY_SCHEMA.names), None]


def test_search_id_of_any_type_is_cast_to_string(spark):
    input_ids = [12, "1.5E3", True, 500000002.0, [1], None]
    rows = normalize_documents(spark, *({"busqueda_id": value} for value in input_ids))
    normalized_ids = [row["busqueda_id"] for row in rows]
    assert normalized_ids == ["12", "1.5E3", "true", "500000002.0", "[1]", None]


def test_raw_response_preserves_key_order_nulls_unicode_and_plain_strings(spark):
    responses = [{"z": "ñ😀\\uD83D", "a": None}, "not json \\uD83D\\uDE00"]
    rows = normalize_documents(
        spark, *({"raw_response": response} for response in responses)
    )
    assert [row["raw_response"] for row in rows] == [
        '{"z":"ñ😀\\\\uD83D","a":null}',
        responses[1],
    ]


def test_validation_reports_first_matching_verdict(spark):
    raw_payloads = [
        None,
        b'{"a":"\xff"}',
        b"",
        b"{} {}",
        b"[1]",
        b'{"is_sarp":0,"folios":1}',
        b"{}",
    ]
    summary_df = payloads.summarize_validation(inspect_payloads(spark, *raw_payloads))
    assert [row[1:] for row in to_sorted_tuples(summary_df)] == [
        ("missing", None, False),
        ("bad_utf8", None, False),
        ("bad_json", None, False),
        ("bad_json", None, False),
        ("not_object", None, False),
        ("misfit", 2, False),
        ("ok", 0, True),
    ]


def test_schema_mismatches_are_reported_without_recursing_into_them(spark):
    payload = '{"total_pages":7.0,"fichas":[{"listPag":[null,{"\\u0070agina":[{"numPag":"1"}]}]}]}'
    assert [
        row[1:]
        for row in to_sorted_tuples(
            payloads.explode_schema_mismatches(inspect_payloads(spark, payload))
        )
    ] == [
        (
            "fichas[0].listPag[1].pagina",
            "fichas",
            "string",
            "array",
            '[{"numPag":"1"}]',
        ),
        ("total_pages", "total_pages", "integer", "float", "7.0"),
    ]


def test_deeply_nested_json_is_validated_without_stack_overflow(spark):
    def make_nested_json(key, depth):
        return f'{{"{key}":' + '{"a":' * depth + "1" + "}" * (depth + 1)

    raw_payloads = [
        make_nested_json("raw_response", 990),
        make_nested_json("total_pages", 990),
        make_nested_json("x", 5000),
    ]
    validated_df = inspect_payloads(spark, *raw_payloads).repartition(1)
    assert [
        row[1] for row in to_sorted_tuples(payloads.summarize_validation(validated_df))
    ] == ["ok", "misfit", "bad_json"]
    assert (
        to_sorted_tuples(validated_df, "partida", "detail")[2][1] == "over 999 levels"
    )
    assert to_sorted_tuples(
        payloads.explode_schema_mismatches(validated_df), "actual_type"
    ) == [("object",)]
    assert (
        to_sorted_tuples(
            profiling.profile_key_types(validated_df, "payload"), "json_type"
        )
        == [("object",)] * 2
    )


def test_numeric_literals_preserve_type_and_value(spark):
    numbers = {
        "1" + "0" * 39: "integer",
        "100000000000000000000.0": "float",
        "1e400": "float",
    }
    numbers |= {"12345678901234567.89": "float", "-" + "7" * 2000: "integer"}
    invalid_df = inspect_payloads(
        spark, *(f'{{"total_pages": {number}}}' for number in numbers)
    )
    mismatches = to_sorted_tuples(
        payloads.explode_schema_mismatches(invalid_df), "value_json", "actual_type"
    )
    assert dict(mismatches) == numbers
    type_counts = to_sorted_tuples(
        profiling.profile_key_types(invalid_df, "payload"), "json_type", "records"
    )
    assert type_counts == [("float", 3), ("integer", 2)]

    response_template = '{"z":[%s,"1e400 \\"7"],"a":true}'
    raw_payloads = (
        f'{{"busqueda_id": {number}, "raw_response": {response_template % number}}}'
        for number in numbers
    )
    valid_rows = to_sorted_tuples(
        payloads.select_valid(inspect_payloads(spark, *raw_payloads)),
        "busqueda_id",
        "raw_response",
    )
    assert dict(valid_rows) == {
        number: response_template % number for number in numbers
    }


def test_long_strings_and_keys_are_valid_and_not_truncated(spark):
    key = "k" * 60_000
    long_response = "ñ" + "x" * 21_000_000
    raw_payloads = [
        json.dumps({"raw_response": long_response}),
        json.dumps(
            {key: 1, "total_pages": 2, "raw_response": {key: [1.5], f"{key}2": "😀"}}
        ),
        json.dumps({key: 1, "total_pages": "2"}),
        f'{{"{key}": 1, "\\u006b{key[1:]}" : 2}}',
        f'{{"{key}\t": 1}}',
    ]
    result = (
        inspect_payloads(spark, *raw_payloads)
        .select("verdict", "record")
        .toArrow()
        .to_pydict()
    )
    assert result["verdict"] == ["ok", "ok", "misfit", "bad_json", "bad_json"]
    first, second = result["record"][:2]
    assert (
        first["raw_response"] == long_response
        and first["folios"] == second["folios"] == []
    )
    assert second["raw_response"] == f'{{"{key}":[1.5],"{key}2":"😀"}}'


def test_handles_unpaired_surrogates_in_keys(spark):
    surrogate_fields = r'"\ud800":1,"\uDC01":"\ud83d\ude00","\\ud800":2'
    validated_df = inspect_payloads(
        spark,
        f'{{{surrogate_fields},"is_sarp":0}}',
        f'{{"raw_response":{{{surrogate_fields}}}}}',
    )
    assert to_sorted_tuples(validated_df, "verdict", "detail") == [
        ("misfit", "is_sarp"),
        ("ok", None),
    ]
    response = payloads.select_valid(validated_df).first().raw_response
    assert json.loads(response) == json.loads(f"{{{surrogate_fields}}}")
    keys = [
        key
        for (key,) in to_sorted_tuples(
            profiling.profile_key_types(validated_df, "payload"), "field_name"
        )
    ]
    assert keys == ["DC01", "\\ud800", "d800", "is_sarp", "raw_response"]


ANY_VALUE_STRATEGY = st.sampled_from(
    [
        None,
        True,
        0,
        2**31,
        -(2**31) - 1,
        1.0,
        1e30,
        "",
        "7",
        [],
        [1],
        [{}],
        {},
        {"codActo": 1},
    ]
)
SCALAR_STRATEGIES = {
    StringType(): st.text('a ñ😀:,{["\\\n', max_size=4),
    IntegerType(): st.integers(-(2**31), 2**31 - 1),
    BooleanType(): st.booleans(),
}


def mostly_valid_values(data_type):
    if isinstance(data_type, StructType):
        fields = [
            st.tuples(st.just(f.name), mostly_valid_values(f.dataType))
            for f in data_type
        ]
        array_fields = [
            field
            for field, f in zip(fields, data_type)
            if isinstance(f.dataType, ArrayType)
        ]
        extra_field = st.tuples(
            st.sampled_from(["x", "numPag", "CODACTO", "fichas[]"]), ANY_VALUE_STRATEGY
        )
        field = st.sampled_from([*fields, *array_fields * 4, extra_field]).flatmap(
            lambda strategy: strategy
        )
        typed_strategy = st.lists(field, max_size=4).map(dict)
    elif isinstance(data_type, ArrayType):
        typed_strategy = st.lists(
            mostly_valid_values(data_type.elementType), max_size=2
        )
    else:
        typed_strategy = SCALAR_STRATEGIES[data_type]
    return st.integers(0, 5).flatmap(
        lambda n: ANY_VALUE_STRATEGY if n == 5 else typed_strategy
    )


def find_schema_mismatch_paths(value, data_type, path=""):
    """Return the paths of schema mismatches in a decoded value (recursive reference implementation)."""
    if value is None or path in (RECORD_ID, "busqueda_id"):
        return []
    if isinstance(data_type, StructType) and isinstance(value, dict):
        children = [
            (value.get(f.name), f.dataType, f"{path}.{f.name}".lstrip("."))
            for f in data_type
        ]
    elif isinstance(data_type, ArrayType) and isinstance(value, list):
        children = [
            (item, data_type.elementType, f"{path}[{n}]")
            for n, item in enumerate(value)
        ]
    else:
        matches_type = {
            "string": isinstance(value, (str, dict) if path == "raw_response" else str),
            "integer": type(value) is int and -(2**31) <= value < 2**31,
            "boolean": isinstance(value, bool),
        }
        return [] if matches_type.get(data_type.typeName()) else [path]
    return [
        mismatch
        for child in children
        for mismatch in find_schema_mismatch_paths(*child)
    ]


def test_schema_mismatches_match_reference_implementation_on_generated_records(spark):
    documents = []

    @settings(
        max_examples=1500,
        derandomize=True,
        database=None,
        phases=[Phase.generate],
        suppress_health_check=list(HealthCheck),
    )
    @given(
        mostly_valid_values(RECORD_SCHEMA).filter(lambda value: isinstance(value, dict))
    )
    def collect_documents(document):
        documents.append(document)

    collect_documents()
    separator_styles = [(",", ":"), (" , ", " : "), (",\n", "\n\t:\n")]
    raw_payloads = [
        json.dumps(doc, separators=separator_styles[n % 3])
        for n, doc in enumerate(documents)
    ]
    rows = to_sorted_tuples(
        inspect_payloads(spark, *raw_payloads), "partida", "misfits.path"
    )
    actual = [sorted(paths) for _, paths in rows]
    expected = [
        sorted(find_schema_mismatch_paths(document, RECORD_SCHEMA))
        for document in documents
    ]
    assert 100 < sum(map(bool, expected)) < len(expected) - 100
    assert actual == expected


def test_typed_export_matches_fields_by_name_and_preserves_null_elements(spark):
    export_df = spark.sql("""
        SELECT 'a' AS partida_registral, 12L AS busqueda_id, 3S AS total_pages, 1 AS extra,
               array(named_struct('numPag', 2L, 'x', 1, 'numFicha', 'f'), NULL) AS fichas,
               map('k', NULL) AS raw_response, NULL AS asientos
    """)
    valid_df = payloads.select_valid(payloads.validate_typed_export(export_df))
    assert valid_df.schema.simpleString() == RECORD_SCHEMA.simpleString()
    row = valid_df.first()
    assert (row.busqueda_id, row.total_pages, row.raw_response) == (
        "12",
        3,
        '{"k":null}',
    )
    assert (row.asientos, row.fichas, row.folios) == (
        None,
        [("f", None, None, 2, None), None],
        [],
    )


def test_typed_export_rejects_wrong_column_type_instead_of_casting(spark):
    export_df = spark.sql(
        "SELECT 'a' partida_registral, array(named_struct('numPag', '2')) fichas"
    )
    with pytest.raises(TypeError, match="fichas.numPag is string"):
        payloads.validate_typed_export(export_df)
