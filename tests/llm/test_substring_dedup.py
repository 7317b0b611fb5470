import random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from registry_lake.llm.substring_dedup import SubstringDedupOptions, remove_repeats
from registry_lake.llm.suffix_automaton import SuffixAutomaton, compile_automaton
from tests.llm import brute_force
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    make_documents,
    generate_prose,
)

LETTER_LISTS = st.lists(st.sampled_from([b"a", b"b", b"c"]), max_size=25)


@given(st.lists(LETTER_LISTS, min_size=1, max_size=3), LETTER_LISTS)
def test_matching_statistics_returns_longest_match_lengths(passages, query):
    compiled = compile_automaton(dict(enumerate(passages)), 3)
    lengths, _ = SuffixAutomaton(compiled).matching_statistics(query)
    reference = b" ".join(map(b"".join, passages))
    text = b"".join(query)
    assert lengths == [
        max(size for size in range(end + 1) if text[end - size : end] in reference)
        for end in range(1, len(text) + 1)
    ]


def assert_equals_brute_force(spark, texts, options):
    docs = make_documents(spark, texts.items()).repartition(3)
    expected_words = brute_force.deduplicate_words(texts, options.window)
    actual = remove_repeats(docs, options).collect()
    assert {
        row.doc_id: brute_force.words(row.kept_text) for row in actual
    } == expected_words
    for row in actual:
        assert row.n_words == len(brute_force.words(row.text))
        assert row.n_removed == row.n_words - len(expected_words[row.doc_id])
        assert row.n_removed == sum(span.end - span.start for span in row.removed)


@pytest.mark.parametrize("broadcast_bytes", [0, 2**25])
def test_finds_all_duplicates_across_many_small_shards(
    spark, as_at_scale, broadcast_bytes
):
    rng = random.Random(1)
    ids = [-(2**63), 2**63 - 1, *rng.sample(range(-99, 99), 70)]
    texts = {
        doc_id: " ".join(rng.choices("abcdé", k=rng.randrange(60))) for doc_id in ids
    }
    assert_equals_brute_force(
        spark, texts, SubstringDedupOptions(5, 7, 9, 6, broadcast_bytes)
    )


def test_injected_duplicates_and_edge_cases_match_brute_force(spark):
    passage = generate_prose(0, 55)
    long_text = generate_prose(1, 120_000)
    texts = {
        n: f"{generate_prose(n + 10, 230 + n)} {passage}\n{generate_prose(n + 99)}"
        for n in range(40)
    }
    texts |= {
        50: long_text,
        51: long_text.replace(" ", "\t\r "),
        52: "ha " * 3000,
        53: None,
        54: "",
        55: " ",
    }
    texts |= {
        60: generate_prose(2, 19),
        61: generate_prose(2, 19),
        62: generate_prose(3, 20),
        63: generate_prose(3, 20),
    }
    texts |= {
        64: generate_prose(3, 20).upper(),
        65: generate_prose(3, 20).replace(" ", "\xa0", 1),
    }
    assert_equals_brute_force(spark, texts, SubstringDedupOptions())


def test_removes_exactly_the_windows_seen_in_earlier_near_duplicates(spark):
    rng = random.Random(2)
    words = generate_prose(5, 400).split()

    def make_near_duplicate():
        edited = [word if rng.random() > 0.04 else rng.choice("xy") for word in words]
        return " ".join(edited[rng.randrange(90) :])

    texts = {doc_id: make_near_duplicate() for doc_id in range(60)}
    assert_equals_brute_force(
        spark, texts, SubstringDedupOptions(passage_windows=30, shard_passages=3)
    )


def test_removes_shared_passage_from_one_of_two_texts_with_same_id(spark):
    rows = [
        (1, f"{generate_prose(6, 70)} x {generate_prose(7, 25)}"),
        (1, f"y {generate_prose(7, 25)}"),
    ]
    actual = remove_repeats(make_documents(spark, rows)).collect()
    assert sorted(row.n_removed for row in actual) == [0, 25]


def test_treats_duplicate_rows_as_one_document_and_skips_null_ids(spark):
    text = generate_prose(4, 30)
    result_df = remove_repeats(
        make_documents(spark, [(None, text), (1, text), (1, text), (2, text)] * 2)
    )
    removed_counts = sorted(
        (row.doc_id or 0, row.n_removed) for row in result_df.collect()
    )
    assert removed_counts == [(0, 0)] * 2 + [(1, 0)] * 4 + [(2, 30)] * 2
    assert_extra_columns_preserved(result_df)


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "too short")]])
def test_removes_nothing_when_input_has_no_full_window(spark, rows):
    actual = remove_repeats(make_documents(spark, rows)).collect()
    assert [row.n_removed for row in actual] == [0] * len(rows)
