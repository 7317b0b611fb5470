"""Test each report on a small synthetic dataset against hand-computed results."""

import hashlib
import json
from collections import Counter
from datetime import date

import pytest

from registry_lake.functions.times import DAY, HOUR, YEAR
from registry_lake.plans import (
    analytics,
    curated,
    demand,
    freshness,
    history,
    quality,
    streams,
)
from tests.support.rows import (
    at,
    record,
    make_request_row,
    save,
    make_object_row,
    make_upload_row,
    write_snapshot,
)

PDF_A = "documents/partida_a.pdf"
PDF_B = "documents/partida_b.pdf"
LINKED_A = "linked/linked_ocr_a.json"
LINKED_B = "linked/linked_ocr_b.json"


@pytest.fixture
def check(spark, tmp_path):
    """Return a helper that runs a query on the given tables and compares rows, ignoring order."""

    def assert_query_result(query, expected, **tables):
        result = query(spark, write_snapshot(tmp_path, tables)).toArrow()
        assert Counter(zip(*result.to_pydict().values())) == Counter(expected)

    return assert_query_result


def make_record_with_entries(partida, *entries, **fields):
    return record(partida, asientos=list(entries), **fields)


def make_act(code, registration_date, **fields):
    return {"codActo": code, "fechaInscripcion": registration_date, **fields}


def title(number, **fields):
    return {
        "regPubId": "1",
        "oficRegId": "2",
        "aaTitu": "2020",
        "numTitu": number,
        **fields,
    }


def pages(*numbers):
    return {"listPag": [number and {"nroPagRef": number} for number in numbers]}


def make_legacy_metadata_object(partida, content):
    return make_object_row(f"{partida}/metadata.json", json.dumps(content).encode())


def test_open_charges_excludes_charges_released_in_any_row_of_the_record(check):
    def make_charge(number, code=None, registration_date=None):
        return make_act(code, registration_date, letraRubro="D", nsAsiento=number)

    rows = [
        make_record_with_entries(
            "a", make_charge("1"), make_charge("2", "y", "2020-01-05"), make_charge("")
        ),
        make_record_with_entries(
            "a", {"letraRubro": "E", "numRef": "1"}, make_charge("2", "x", "01/02/2020")
        ),
        make_record_with_entries(
            "b",
            make_charge("1", registration_date="31/02/2020"),
            {"letraRubro": "E", "numRef": "2"},
        ),
    ]
    expected = [("a", "2", "x", date(2020, 1, 5)), ("b", "1", None, None)]
    check(analytics.open_charges, expected, partidas=rows)


def test_page_gaps_returns_maximal_ranges_of_unlisted_pages(check):
    rows = [
        make_record_with_entries("a", pages("02", "x", "99", None), total_pages=3),
        record("a", total_pages=8, fichas=[pages("5")], folios=[{"nroPagRef": "6"}]),
        make_record_with_entries("whole", pages("1"), total_pages=1),
        record("bare", total_pages=2),
        record("unknown"),
    ]
    expected = [("a", 1, 1, 1), ("a", 3, 4, 2), ("a", 7, 8, 2), ("bare", 1, 2, 2)]
    check(analytics.page_gaps, expected, partidas=rows)


def test_act_transitions_orders_by_date_then_code(check):
    rows = [
        make_record_with_entries(
            "a",
            make_act("y", "2020-01-04"),
            make_act("x", "2020-01-01"),
            make_act("x", "01/01/2020"),
        ),
        make_record_with_entries(
            "b",
            make_act("x", "2020-01-01"),
            make_act("y", "2020-01-01"),
            make_act("z", "never"),
        ),
        make_record_with_entries(
            "c", *(make_act("x", f"2020-01-0{day}") for day in (1, 2, 9))
        ),
    ]
    expected = [("x", "y", 2, 0.5, 1.5), ("x", "x", 2, 0.5, 4.0)]
    check(analytics.act_transitions, expected, partidas=rows)


def test_latest_entry_per_rubric_breaks_ties_by_title(check):
    tied_entries = [
        make_act("x", "2021-03-01", aaTitu=None),
        make_act("y", "01/03/2021 10:00", aaTitu="2020"),
    ]
    entries = [
        entry | {"letraRubro": "C"}
        for entry in [*tied_entries, make_act("z", "2020-12-31", aaTitu="9")]
    ]
    expected = [("a", "C", date(2021, 3, 1), "2020", None, "y")]
    rows = [make_record_with_entries("a", *entries, make_act("w", "2024-01-01"))]
    check(analytics.latest_entries, expected, partidas=rows)


def test_trailing_year_window_spans_twelve_calendar_months(check):
    dates = ["2020-01-31", "2020-01-01", "2020-12-01", "2021-01-15", None]
    expected = [
        (None, date(2020, 1, 1), 2, 1, 2, 0),
        (None, date(2020, 12, 1), 1, 1, 3, 0),
        (None, date(2021, 1, 1), 1, 1, 2, 2),
    ]
    rows = [make_record_with_entries("a", *(make_act("x", day) for day in dates))]
    check(analytics.monthly_registrations, expected, partidas=rows)


def test_most_transferred_records_returns_top_ten_by_distinct_titles(check):
    first_transfer = title("1", letraRubro="C")
    second_transfer = title("2", letraRubro="C")
    rows = [
        make_record_with_entries(partida, first_transfer, first_transfer, title("3"))
        for partida in "abcdefghijk"
    ]
    expected = [
        (None, 1, "z", 2),
        *((None, rank, partida, 1) for rank, partida in enumerate("abcdefghi", 2)),
    ]
    rows.append(make_record_with_entries("z", first_transfer, second_transfer))
    check(analytics.most_transferred_records, expected, partidas=rows)


def test_shared_titles_link_records_into_connected_components(check):
    rows = [
        make_record_with_entries("c", title("1", codActo="y"), title("")),
        make_record_with_entries("b", title("1", codActo="x"), title("2")),
        make_record_with_entries("d", title("2")),
        *[make_record_with_entries("a", title("3"), title(""))] * 2,
    ]
    expected_titles = [
        ("1", "2", "2020", "1", 2, "b", "c", "x,y"),
        ("1", "2", "2020", "2", 2, "b", "d", ""),
    ]
    check(analytics.shared_titles, expected_titles, partidas=rows)
    expected_components = [("a", "a", 1), ("b", "b", 3), ("c", "b", 3), ("d", "b", 3)]
    check(analytics.title_components, expected_components, partidas=rows)


def test_page_reports_preserve_array_positions_with_null_elements(check):
    entry = pages(None, "007", "x") | {"idImgAsiento": 5}
    rows = [
        make_record_with_entries("a", None, pages(), entry, folios=[{"nroPagRef": "3"}])
    ]
    expected_index = [
        ("a", "asientos", 2, 1, 5, None, 7),
        ("a", "asientos", 2, 2, 5, None, None),
        ("a", "folios", 0, None, None, None, 3),
    ]
    check(analytics.page_index, expected_index, partidas=rows)
    expected_first_pages = [("a", "asientos", 2, 3, None, None, "007,x")]
    check(analytics.first_nonempty_pages, expected_first_pages, partidas=rows)


def test_lineage_handles_merges_and_cycles(check):
    parents_by_id = {"c": "ab", "b": "a", "a": "az", "x": "y", "y": "x"}
    rows = [
        make_record_with_entries(
            partida, *({"numPartida": parent} for parent in parents)
        )
        for partida, parents in parents_by_id.items()
    ]
    expected_roots = [("a", "z", 1, False), ("b", "z", 2, False), ("c", "z", 2, False)]
    expected_cycle = [("x", None, None, None), ("y", None, None, None)]
    check(analytics.record_lineage, expected_roots + expected_cycle, partidas=rows)
    incomplete_closures = [("a", 1, 1, 1, 1), ("b", 2, 1, 1, 1), ("c", 3, 1, 2, 2)]
    incomplete_closures += [("x", 1, 0, 1, 1), ("y", 1, 0, 1, 1)]
    objects = [make_object_row(PDF_A), make_object_row(LINKED_A)]
    expected = [(*row, False) for row in incomplete_closures]
    check(analytics.linked_ocr_closure, expected, partidas=rows, bucket_objects=objects)


def test_record_history_creates_new_version_for_reverted_state(check):
    states = [{"total_pages": 1}, {"total_pages": 1, "x": 0}, {"total_pages": "2"}, {}]
    saves = [
        save(seq, "a", state, 10 * seq)
        for seq, state in enumerate([*states, states[0]])
    ]
    expected = [
        ("a", 1, None, 1, 0, 0, 2, at(0), at(30)),
        ("a", 2, None, None, 0, 3, 1, at(30), at(40)),
        ("a", 3, None, 1, 0, 4, 1, at(40), None),
    ]
    check(history.record_history, expected, record_saves=saves + saves[:1])


def test_change_feeds_compare_saves_with_all_stored_rows(check):
    empty_sections = {"fichas": [], "folios": []}
    rows = [
        make_record_with_entries("a", title("1"), **empty_sections),
        make_record_with_entries("b", **empty_sections),
    ]
    saves = [
        save(
            1, "a", {"asientos": [title("1"), title("2", codActo="x"), title("2")]}, 5
        ),
        save(2, "a", {"asientos": [title("2")], "total_pages": 1}),
        save(3, "b"),
        save(4, "c", {"asientos": [title("3")]}),
    ]
    expected_changes = [
        ("a", 2, "update", "total_pages,asientos"),
        ("b", 3, "unchanged", ""),
    ]
    expected_changes.append(("c", 4, "insert", None))
    check(
        history.upsert_change_feed, expected_changes, partidas=rows, record_saves=saves
    )
    expected_new_entries = [("a", "2020", "2", 1, at(5), "x")]
    check(
        history.new_entries_feed,
        expected_new_entries,
        partidas=rows,
        record_saves=saves,
    )


def test_lookup_as_of_returns_highest_sequence_save_at_request_time(check):
    check(
        history.lookup_as_of,
        [
            (1, "table", None, 4),
            *((n, "save", 2, None) for n in (2, 3)),
            (4, "none", None, None),
        ],
        partidas=[record("a", total_pages=3), record("a", total_pages=4)],
        record_saves=[save(1, "a", {"total_pages": 9}, 20), save(2, "a", {}, 10)],
        lookup_requests=[
            make_request_row(1, "a", 9),
            make_request_row(2, "a", 10),
            make_request_row(3, "a", 30),
            make_request_row(4),
        ],
    )


def test_demand_reports_completeness_backlog_and_hot_ids(check):
    requests = [
        make_request_row(1, "a"),
        make_request_row(2, "b", 1),
        make_request_row(3, "b", 2),
        make_request_row(4, "c"),
        make_request_row(5),
    ]
    tables = {
        "lookup_requests": requests + requests[1:2],
        "partidas": [record("a"), record("a")],
        "bucket_objects": [make_object_row(PDF_A, b""), make_object_row(PDF_B)],
        "record_saves": [save(1, "b", "[]"), save(2, "c")],
        "document_uploads": [make_upload_row(1, "c", pdf_bytes=None)],
    }
    expected_completeness = [("a", 1, True, True, True), ("b", 2, False, True, False)]
    check(
        demand.record_complete,
        [*expected_completeness, ("c", 1, False, False, False)],
        **tables,
    )
    expected_backlog = [
        ("b", "metadata", 2, at(1), at(2)),
        ("c", "document", 1, at(), at()),
    ]
    check(demand.scrape_backlog, expected_backlog, **tables)
    check(demand.approx_hot_ids, [("a", 1), ("b", 2), ("c", 1)], **tables)


def test_ttl_boundary_is_inclusive_with_microsecond_precision(check):
    requests = [
        make_request_row(1, "a", 60, ttl_seconds=60),
        make_request_row(2, "a", 60.000001, ttl_seconds=60),
    ]
    requests += [
        make_request_row(3, "b", 99),
        make_request_row(4, "b", 100),
        make_request_row(5),
    ]
    tables = {
        "lookup_requests": requests,
        "key_requests": [row | {"object_key": LINKED_A} for row in requests[:2]]
        + requests[4:],
        "bucket_objects": [make_object_row(LINKED_A)],
        "ocr_uploads": [
            make_upload_row(1, "b", 100),
            make_upload_row(2, "a", 30, body=None),
        ],
    }
    expected_found = [(1, LINKED_A, True, at(), True), (2, LINKED_A, True, at(), False)]
    check(
        demand.object_last_modified,
        [*expected_found, (5, None, False, None, False)],
        **tables,
    )
    expected_recent = [
        (1, LINKED_A, at(), True),
        (2, LINKED_A, at(), False),
        (5, None, None, False),
    ]
    check(
        demand.recent_outputs,
        expected_recent + [(n, LINKED_B, None, False) for n in (3, 4)],
        **tables,
    )
    check(
        freshness.ocr_cache_hits,
        [(date(2025, 1, 1), "linked", 4, 2, 1, 1, 0.5)],
        **tables,
    )


def test_freshness_reports_detect_missing_expired_and_outdated_outputs(check):
    primary_key = "primary/primary_ocr_a.json"
    objects = [
        make_object_row(PDF_A),
        make_object_row(PDF_B),
        make_object_row(primary_key, seconds=1),
    ]
    objects += [
        make_object_row(LINKED_A, seconds=-YEAR),
        make_object_row(LINKED_B, seconds=-YEAR - 1),
    ]
    tables = {
        "partidas": [record(partida) for partida in "aabcd"],
        "bucket_objects": objects,
    }
    expected_backlog = [
        ("a", "linked", "outdated", PDF_A, LINKED_A, 1),
        ("b", "linked", "expired", PDF_B, LINKED_B, 1),
        ("b", "primary", "missing", PDF_B, "primary/primary_ocr_b.json", 1),
    ]
    check(freshness.ocr_backlog, expected_backlog, **tables)
    expected_calendar = [
        ("linked", date(2024, 12, 31), 1, 1, 1),
        ("linked", date(2025, 1, 1), 1, 1, 0),
    ]
    expected_calendar.append(("primary", date(2026, 1, 1), 1, 1, 0))
    check(freshness.ocr_expiry_calendar, expected_calendar, **tables)
    check(freshness.coverage_by_office, [(None, 4, 2, 2, 1, 1, 0.25)], **tables)


def test_rescrape_due_compares_timestamps_across_time_zones(check):
    scrapes = [("old", "2024-01-02T04:00:00+05:00"), ("old", "2024-01-01T23:30:00")]
    scrapes += [("just in time", "2024-01-02T00:00:00Z"), ("junk", "yesterday")]
    expected = [("old", "old", at(-YEAR - 1800), 365), ("junk", "unknown", None, None)]
    rows = [record(partida, scraped_at=timestamp) for partida, timestamp in scrapes]
    check(freshness.rescrape_due, expected, partidas=rows)


def test_profiles_and_decoded_responses_distinguish_null_from_empty(check):
    response = '{"estado":7,"totalPag":2,"sitio":{"v\\u00eda":"x","áreaM2":3}}'
    rows = [record("a", raw_response=response, asientos=[None], fichas=[])]
    rows.append(record("b", raw_response="😀"))
    nulls = (None,) * 7
    expected_profiles = [
        ("a", *nulls, len(response), 1, 0, None, 8),
        ("b", *nulls, 1, None, None, None, 10),
    ]
    check(quality.profile_records, expected_profiles, partidas=rows)
    expected_responses = [
        ("a", "object", None, 3, None, 2, "x", 3.0),
        ("b", "text", "😀", *nulls[:5]),
    ]
    check(curated.decode_raw_response, expected_responses, partidas=rows)


def test_conforms_nested_elements_and_reports_schema_drift(check):
    card = pages("1", None, "3") | {"numPag": 3, "NumPag": 10**39}
    saves = [
        save(1, "a", {"fichas": [None, card]}),
        save(2, None, {"fichas": [card]}, 9),
    ]
    expected_elements = [
        (1, "fichas", 0, True, *[None] * 6),
        (1, "fichas", 1, False, 2, None, 3, 3, 1, "3"),
    ]
    check(quality.conform_nested, expected_elements, record_saves=saves)
    expected_drift = [("fichas", "NumPag", "integer", 2, at(), at(9))]
    check(quality.schema_drift, expected_drift, record_saves=saves)
    objects = [
        make_legacy_metadata_object("7", {"fichas": [{"x": 1}]}),
        make_legacy_metadata_object("7-", {"fichas": [{"y": 10**39}, 1]}),
    ]
    check(
        quality.first_record_with_fichas,
        [("7-", 2, "y", "integer")],
        bucket_objects=objects,
    )


def test_streaming_reports_deduplicate_events(check):
    late_save = save(2, "a", {"folios": 1}, 1) | {"logged_at": at(HOUR + 2)}
    saves = [
        save(1, "a", seconds=5),
        late_save,
        late_save,
        save(3, None),
        save(4, "b", None, HOUR),
    ]
    expected_hourly = [(at(), 3, 1, 0, 1, 1, 1), (at(HOUR), 1, 0, 1, 0, 0, 0)]
    check(streams.stream_save_quality, expected_hourly, record_saves=saves)
    uploads = [
        make_upload_row(1, "a", 3),
        make_upload_row(2, "a", 1, pdf_bytes=None),
        make_upload_row(3, "b"),
    ]
    expected_completions = [("a", at(5), at(3), at(5))]
    check(
        streams.stream_record_completion,
        expected_completions,
        record_saves=saves,
        document_uploads=uploads,
    )
    expected_windows = [(at(start), 2, 1, 1, 0) for start in range(0, -DAY, -6 * HOUR)]
    requests = [
        make_request_row(1, "a"),
        make_request_row(1, "a"),
        make_request_row(2, "b", 6 * HOUR - 1),
        make_request_row(3),
    ]
    check(
        streams.stream_request_misses,
        expected_windows,
        lookup_requests=requests,
        partidas=[record("a")],
    )
