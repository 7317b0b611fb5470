"""Tests for secret scanning. All credentials are synthetic and grant no access."""

import hashlib
import random

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from registry_lake.llm import queries, randomness, secret_scan
from registry_lake.llm.secret_scan import RANDOM, SecretScanner
from tests.llm import brute_force
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    make_documents,
    generate_prose,
)

TEXT_FRAGMENTS = [
    "token",
    "API_KEY",
    "ſecret",
    "=",
    ":",
    " ",
    '"',
    "AKIA",
    "A1B2C3D4",
    "0a1b2c3d4e5f",
    "x",
]


def key(seed: int, encoding: str = "base62", length: int = 32) -> str:
    return "".join(
        random.Random(seed).choices("".join(randomness.ENCODINGS[encoding]), k=length)
    )


def generate_identifier(seed: int) -> str:
    return "".join(
        word.strip(".").title()
        for word in generate_prose(seed).split()
        if len(word) > 6
    )[:32]


@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=20).map("".join))
def test_pattern_spans_match_brute_force(text):
    spans = [
        span
        for span in SecretScanner({}).spans(pa.array([text]))[0]
        if span.kind != RANDOM
    ]
    assert spans == brute_force.find_pattern_secrets(text)


@pytest.mark.parametrize(
    "statistic, freedom", [(3.841, 1), (15.507, 8), (24.996, 15), (82.529, 63)]
)
def test_chi_squared_tail_matches_published_critical_values(statistic, freedom):
    assert randomness.chi_squared_tail(statistic, freedom) == pytest.approx(
        0.05, abs=1e-4
    )


@pytest.mark.parametrize("encoding", randomness.ENCODINGS)
def test_random_key_rejection_rate_is_near_significance_level(encoding):
    p_values = [randomness.randomness(key(seed, encoding)) or 0 for seed in range(1000)]
    assert sum(p_value <= 0.01 for p_value in p_values) <= 35


@pytest.mark.parametrize(
    "token",
    [
        "abcdefghijklmnopqrstuvwxyz0123456789",
        "A1A1A1A1A1A1A1A1A1A1A1A1",
        "Donaudampfschifffahrtsgesellschaft",
        "internationalisation_and_localisation",
        "12345678901234567890",
    ],
)
def test_non_random_tokens_are_not_flagged(token):
    assert SecretScanner({}).spans(pa.array([f"see {token} here"])) == [[]]


def test_calibrated_thresholds_match_benjamini_hochberg(spark):
    keys = [key(n) for n in range(200)]
    identifiers = [generate_identifier(n) for n in range(600)]
    docs = make_documents(
        spark,
        enumerate(keys + identifiers + identifiers[:1] * 500 + [key(0, length=90)]),
    )
    scanner = secret_scan.calibrate(docs)
    p_values = sorted(map(randomness.randomness, keys + identifiers))
    exact_threshold = max(
        p for rank, p in enumerate(p_values, 1) if p <= 0.01 * rank / len(p_values)
    )
    assert scanner.cleared_up_to[secret_scan.length_bucket(32)] == pytest.approx(
        exact_threshold, rel=0.2
    )
    assert scanner.cleared_up_to[secret_scan.length_bucket(90)] == 0
    assert sum(map(bool, scanner.spans(pa.array(keys)))) >= 0.97 * len(keys)
    assert sum(map(bool, scanner.spans(pa.array(identifiers)))) <= 0.03 * len(
        identifiers
    )


def test_scans_and_redacts_edge_case_rows(spark):
    long_text = generate_prose(0, 100_000)
    digest = key(1, "hex", 40)
    cases = [
        (f'😀 Token = "{digest}"', '😀 Token = "<SECRET>"'),
        (f"{long_text} https://a.test/hooks/new-hook/{key(2)}", None),
        *[("password: hunter2, passwd=no", "password: <SECRET>, passwd=no")] * 2,
        *[(text, text) for text in (None, "", generate_prose(1))],
    ]
    cases[1] = (cases[1][0], cases[1][0].replace(key(2), "<SECRET>"))
    docs = make_documents(spark, [(None, text) for text, _ in cases])
    scanner = secret_scan.calibrate(docs)
    first_row_secrets = secret_scan.scan(docs, scanner).first().secrets
    assert list(map(tuple, first_row_secrets)) == [("assign", 11, 51), ("hex", 11, 51)]
    redacted_df = secret_scan.redact(docs, scanner)
    assert [row.text for row in redacted_df.collect()] == [text for _, text in cases]
    assert redacted_df.columns == docs.columns
    assert_extra_columns_preserved(redacted_df)


def test_secret_spans_reports_whole_matches_but_filters_on_value_length(
    spark, tmp_path
):
    text = f'😀 Token = "{"0a" * 12}" password=short api_key:AKIA{"A" * 16}'
    make_documents(spark, [(1, text)]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    expected_spans = "assign:2:35,hex:11:35,assign:52:80,access:60:80"
    expected = (
        1,
        2,
        1,
        1,
        hashlib.sha256(expected_spans.encode()).hexdigest(),
        expected_spans,
    )
    assert tuple(queries.secret_spans(spark, str(tmp_path)).first()) == expected


def test_handles_empty_input(spark):
    docs = make_documents(spark, [])
    assert secret_scan.scan(docs, secret_scan.calibrate(docs)).collect() == []
