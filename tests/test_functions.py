"""Table-driven tests for the object key, timestamp and JSON column functions."""

from datetime import date, datetime, timezone

import pytest
from pyspark.sql import functions as F

from registry_lake.functions import json_values, keys, pdf, times
from tests.support.rows import at, columns

pytestmark = pytest.mark.usefixtures("as_at_scale")


@pytest.fixture
def check(spark):
    def assert_cases(column_fn, cases):
        result = (
            columns(spark, x=list(cases)).select("x", column_fn(F.col("x"))).toArrow()
        )
        assert dict(zip(*(column.to_pylist() for column in result.columns))) == cases

    return assert_cases


def test_object_keys_embed_ids_verbatim_and_propagate_null(check):
    check(keys.document_key, {" 07ñ": "documents/partida_ 07ñ.pdf", None: None})
    check(keys.legacy_pdf_key, {"7P-": "7P-/partida_7P-.pdf", None: None})
    linked_cases = {"": "linked/linked_ocr_.json", None: None}
    check(lambda partida: keys.output_key(F.lit("linked"), partida), linked_cases)


def test_only_unreserved_folders_are_legacy_ids(check):
    cases = {
        "7/a/b": "7",
        "Runs/x": "Runs",
        "7": None,
        "runs/x": None,
        "linked/x": None,
    }
    check(keys.legacy_id, cases)


def test_listed_document_id_is_parsed_from_file_name(check):
    cases = {
        "documents/partida_.pdf": "",
        "documents/partida_x/partida_y.pdf": "y",
        "documents/partida_1.PDF": None,
        "documents/sub/partida_1.pdf": None,
    }
    check(keys.listed_document_id, cases)
    check(
        keys.document_id, {**cases, "documents/partida_x/partida_y.pdf": "x/partida_y"}
    )


def test_ttl_boundary_is_inclusive_at_microsecond_precision(check):
    cases = {at(-60): True, at(-60, -1): False, at(5): True, None: False}
    check(
        lambda modified_at: times.within_ttl(
            modified_at, times.timestamp_literal(at()), 60
        ),
        cases,
    )


def test_within_ttl_handles_extreme_and_null_ttls(check):
    def is_fresh(ttl):
        return times.within_ttl(
            times.timestamp_literal(at(-times.YEAR)), times.timestamp_literal(at()), ttl
        )

    check(
        is_fresh, {None: True, times.YEAR - 1: False, 2**63 - 1: True, -(2**63): False}
    )


def test_parse_instant_rejects_invalid_timestamps_and_defaults_to_utc(check):
    cases = {
        "2025-01-01T00:00:00": at(),
        "2025-01-01T00:00:00.25Z": at(0.25),
        "2024-12-31T19:00:00-05:00": at(),
        "2025-01-01T23:59:00+23:59": at(),
        "2025-01-01T00:00:00+24:00": None,
        "2025-02-30T00:00:00Z": None,
        "2025-01-01T00:00:00Z ": None,
        "0000-01-01T00:00:00Z": None,
    }
    check(times.parse_instant, cases)


def test_naive_datetime_is_treated_as_utc():
    assert times.as_utc(datetime(2025, 1, 1)) == at()


def test_parse_entry_date(check):
    leap_day = date(2020, 2, 29)
    cases = {
        "29/02/2020 10:00": leap_day,
        "2020-02-29": leap_day,
        "29/02/2021": None,
        "x": None,
    }
    check(times.parse_entry_date, cases)


def test_utc_date_handles_day_boundaries_and_pre_epoch_timestamps(check):
    pre_epoch = datetime(1969, 12, 31, 23, 59, 59, 999999, timezone.utc)
    cases = {
        at(): date(2025, 1, 1),
        at(0, -1): date(2024, 12, 31),
        pre_epoch: pre_epoch.date(),
    }
    check(times.utc_date, cases)


def test_strict_json_requires_exactly_one_standard_value(check):
    # The malformed inputs are synthetic.
    valid = ["{}", " [1] \n", "null", '"a"', '{"a":{"a":1}}']
    invalid = [
        None,
        "",
        "{} x",
        "{}]",
        "1,2",
        "{'a':1}",
        "NaN",
        '{"a":1,"\\u0061":2}',
        '"\t"',
    ]
    check(
        json_values.is_strict_json,
        dict.fromkeys(valid, True) | dict.fromkeys(invalid, False),
    )


def test_json_type_classifies_numbers_by_literal_syntax(check):
    cases = {
        "7": "integer",
        str(2**64): "integer",
        "7.0": "float",
        "7e0": "float",
        "null": "null",
    }
    cases |= {
        "[7]": "array",
        '{"a":7.0}': "object",
        "true": "boolean",
        '""': "string",
        "x": None,
    }
    check(
        lambda text: json_values.json_type(json_values.parse_json_structure(text)),
        cases,
    )


def test_page_count_uses_first_numeric_count_entry(check):
    # Synthetic byte strings, not real PDFs.
    cases = {
        b"\xff/Count x/Count 012 /Count 3": 12,
        b"/Count 1234567890": None,
        b"": None,
    }
    check(pdf.page_count, cases)
