"""Tests for toxicity scoring. The insults and obfuscated spellings are synthetic test data."""

import random
from itertools import islice, product
from string import ascii_lowercase

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from registry_lake.llm import toxicity
from registry_lake.llm.lexicon import TermMatcher, normalize_variants
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    make_documents,
    generate_prose,
)

LABELS_SCHEMA = "doc_id long, toxic int"
MATCHER = TermMatcher(["idiot", "loser", "trash", "shut up", "moron*"])


def generate_short_words(count):
    """Return ``count`` three-letter words, which are too short to produce stems."""
    return list(map("".join, islice(product(ascii_lowercase, repeat=3), count)))


def fit_model(
    spark, toxic_texts, clean_texts, options=toxicity.LexiconTrainingOptions()
):
    texts = [*toxic_texts, *clean_texts]
    labels = spark.createDataFrame(
        [(n, int(n < len(toxic_texts))) for n in range(len(texts))], LABELS_SCHEMA
    )
    return toxicity.fit(make_documents(spark, enumerate(texts)), labels, options)


@pytest.mark.parametrize(
    "text, expected",
    [
        ("You IDIOT, idiot!", {"idiot": 2}),
        ("1d10t!! and 1o$er", {"idiot": 1, "loser": 1}),
        ("іdіоt ｌｏｓｅｒ tr\u200bash", {"idiot": 1, "loser": 1, "trash": 1}),
        ("idiot$$$ stop!loser trash99", {"idiot": 1, "loser": 1, "trash": 1}),
        ("shut,\n up", {"shut up": 1}),
        ("m0r0nic oxymoron, Moron", {"moron*": 2}),
        ("closer idiots 10537", {}),
        ("the tr4sh can, you trash", {"trash": 1}),
    ],
)
def test_matcher_normalizes_obfuscated_terms_and_skips_exceptions(text, expected):
    assert MATCHER.hits(text)[0] == expected


@given(st.lists(st.sampled_from(["idiot", "trash", "can", "idiotic", "a"])))
def test_hits_match_naive_word_count(words):
    counts, length = MATCHER.hits(" ".join(words))
    exception_count = list(zip(words, words[1:])).count(("trash", "can"))
    assert counts["idiot"] == words.count("idiot")
    assert counts["trash"] == words.count("trash") - exception_count
    assert length == len(words)


WORDS = [
    "trash",
    "tr4sh",
    "can",
    "cannon",
    "Idiot",
    "1diotically",
    "proof",
    "1oser",
    "!",
]


@given(st.lists(st.lists(st.sampled_from(WORDS)).map(" ".join), min_size=1))
def test_training_and_scoring_compute_same_term_rates(texts):
    exceptions = ["trash can", "can trash", "proof idiot*", "loser"]
    training_rates = [{} for _ in texts]
    for (
        vocabulary,
        term_indices,
        row_indices,
        rates,
    ) in toxicity._compute_all_term_rates(pa.array(texts), TermMatcher((), exceptions)):
        for term, row_index, rate in zip(
            vocabulary.take(term_indices).to_pylist(), row_indices, rates
        ):
            training_rates[row_index][term] = rate
    for text, rates in zip(texts, training_rates):
        words = set().union(*normalize_variants(text))
        stems = {
            f"{word[:n]}*" for word in words for n in range(4, min(len(word), 8) + 1)
        }
        expected = dict(
            toxicity._compute_term_rates(TermMatcher(words | stems, exceptions), text)
        )
        assert {term: rate for term, rate in rates.items() if rate} == expected


def test_score_increases_with_term_weight_and_decreases_with_length(spark):
    lexicon = toxicity.Lexicon({"idiot": 1.0, "trash": 0.3})
    texts = [
        "idiot",
        "idiot",
        "trash",
        f"{generate_prose(0, 200_000)} idiot",
        generate_prose(0),
        "",
        None,
    ]
    scored_df = toxicity.score(
        make_documents(spark, [(None, text) for text in texts]), lexicon
    )
    high_score, duplicate_score, mild_score, long_text_score, *clean_scores = [
        row.score for row in scored_df.collect()
    ]
    assert 1 > high_score == duplicate_score > 0.5 > mild_score > long_text_score > 0
    assert clean_scores == [0, 0, 0]
    assert_extra_columns_preserved(scored_df)


def test_fitted_lexicon_flags_unseen_toxic_texts(spark):
    insults = ("grumf", "zonk", "blerg")
    texts = {n: generate_prose(n, 60 + n % 50) for n in range(300)}
    for n in range(0, 300, 7):
        texts[n] += f" {insults[n % 3]} and {insults[(n + 1) % 3]}"
    labels = [(n, int(n % 7 == 0)) for n in range(200)] + [
        (300, 0),
        (3, None),
        (None, 1),
    ]
    docs = make_documents(spark, [*texts.items(), (300, None), (7, texts[7])])
    lexicon = toxicity.fit(docs, spark.createDataFrame(labels, LABELS_SCHEMA))
    assert {term for term, weight in lexicon.weights.items() if weight > 0.5} == set(
        insults
    )
    flagged_ids = {
        row.doc_id
        for row in toxicity.score(docs, lexicon).filter("score >= 0.5").collect()
    }
    assert flagged_ids == set(range(0, 300, 7))


def test_fitted_stem_matches_unseen_word_forms(spark):
    suffixes = [
        word.strip(".") for word in generate_prose(0, 200).split() if len(word) > 3
    ]
    texts = [
        generate_prose(n) + f" grumf{suffixes[n // 5]}" * 2 * (n % 5 == 0)
        for n in range(200)
    ]
    labels = spark.createDataFrame(
        [(n, int(n % 5 == 0)) for n in range(200)], LABELS_SCHEMA
    )
    lexicon = toxicity.fit(make_documents(spark, enumerate(texts)), labels)
    unseen_docs = make_documents(
        spark,
        enumerate([f"{generate_prose(300)} grumfest GRUMF0X", "a grumpy grumble"]),
    )
    assert [
        row.score >= 0.5 for row in toxicity.score(unseen_docs, lexicon).collect()
    ] == [True, False]


def test_near_duplicates_do_not_mask_insults_or_make_benign_words_toxic(spark):
    insults = ("grumf", "zonk", "blerg")
    words = generate_short_words(2500)
    near_duplicates = [
        " ".join(words[:n] + words[n + 1 :] + ["zonk"] * 30) for n in range(60)
    ]
    toxic_texts = [f"{generate_prose(n, 60)} {insults[n % 3]}" for n in range(30)]
    lexicon = fit_model(
        spark,
        toxic_texts + near_duplicates,
        [generate_prose(n, 60) for n in range(30, 300)],
    )
    assert {term for term, weight in lexicon.weights.items() if weight > 0.5} == set(
        insults
    )
    benign_docs = make_documents(spark, [(1, " ".join(words))])
    assert toxicity.score(benign_docs, lexicon).first().score < 0.01


def test_fit_learns_thousands_of_toxic_terms(spark):
    insults = generate_short_words(2100)
    toxic_texts = [
        f"{prefix} {insult}" for insult in insults for prefix in ("you", "what a")
    ]
    clean_texts = [
        f"what a morning you have {a}{b}"
        for a, b in product(generate_short_words(30), repeat=2)
    ]
    assert set(insults) <= set(
        fit_model(
            spark, toxic_texts, clean_texts, toxicity.LexiconTrainingOptions(steps=2)
        ).weights
    )


def test_fit_learns_rare_toxic_term_among_millions_of_other_occurrences(spark):
    words = generate_short_words(1500)
    shuffled_texts = [
        " ".join(random.Random(n).sample(words, len(words))) for n in range(2700)
    ]
    rare_term_texts = [f"{generate_prose(n, 20)} zonk" for n in range(10)]
    clean_texts = [generate_prose(n, 20) for n in range(10, 500)]
    assert (
        fit_model(
            spark,
            shuffled_texts + rare_term_texts,
            clean_texts,
            toxicity.LexiconTrainingOptions(steps=2),
        ).weights["zonk"]
        > 0.5
    )


def test_handles_empty_input(spark):
    lexicon = toxicity.fit(
        make_documents(spark, []), spark.createDataFrame([], LABELS_SCHEMA)
    )
    assert toxicity.score(make_documents(spark, []), lexicon).collect() == []
    assert (
        toxicity.score(make_documents(spark, [(1, "idiot")]), lexicon).first().score
        == 0
    )
