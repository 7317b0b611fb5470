import os
import random
from itertools import product
from pathlib import Path

import pyarrow as pa
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from registry_lake.llm import bpe
from registry_lake.llm.token_automaton import TokenAutomaton
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    make_documents,
    generate_prose,
)

BYTE_VOCAB = {bytes([byte]): byte for byte in range(256)}
TEXT_FRAGMENTS = [
    "a",
    "s",
    "re",
    "ll",
    "'",
    " ",
    "\n",
    "\xa0",
    "\x1c",
    "7",
    "!",
    "é",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def tokenizer():
    return bpe.Tokenizer.from_file()


@pytest.fixture(scope="module")
def library():
    return tokenizers.Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], bpe.DEFAULT_TOKENIZER_FILE))
    )


def apply_merges(word: bytes, merges: list[tuple[bytes, bytes]]) -> list[bytes]:
    tokens = [bytes([byte]) for byte in word]
    for pair in merges:
        i = 0
        while i < len(tokens):
            if tuple(tokens[i : i + 2]) == pair:
                tokens[i : i + 2] = [b"".join(pair)]
            i += 1
    return tokens


@pytest.mark.parametrize("seed", range(20))
def test_automaton_accepts_exactly_the_canonical_tokenizations(seed):
    rng = random.Random(seed)
    tokens = [b"a", b"b"]
    merges = []
    while len(merges) < 7:
        pair = (rng.choice(tokens), rng.choice(tokens))
        if b"".join(pair) not in tokens:
            merges.append(pair)
            tokens.append(b"".join(pair))
    vocab = BYTE_VOCAB | {token: 256 + rank for rank, token in enumerate(tokens[2:])}
    automaton = TokenAutomaton(vocab, merges)
    for sequence in product(tokens, repeat=3):
        is_canonical = apply_merges(b"".join(sequence), merges) == list(sequence)
        assert automaton.accepts([vocab[token] for token in sequence]) == is_canonical
    words = [bytes(word) for word in product(b"ab", repeat=9)]
    expected = [
        [vocab[token] for token in apply_merges(word, merges)] for word in words
    ]
    assert automaton.encode(pa.array(words)).to_pylist() == expected


@settings(max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=3)).map("".join),
        min_size=1,
    )
)
def test_encode_matches_reference_tokenizer_and_round_trips(tokenizer, library, texts):
    encoded = tokenizer.encode(pa.array(texts))
    assert encoded.to_pylist() == [library.encode(text).ids for text in texts]
    assert tokenizer.decode(encoded) == texts


def test_edge_case_rows_round_trip(spark, tokenizer, library):
    rows = [
        (1, None),
        (2, ""),
        (None, "x"),
        (3, generate_prose(1, 100_000)),
        *[(4, "=" * 9000)] * 2,
    ]
    result = bpe.decode(bpe.encode(make_documents(spark, rows), tokenizer), tokenizer)
    actual = result.collect()
    assert [row.token_ids for row in actual] == [
        library.encode(text or "").ids for _, text in rows
    ]
    assert [row.decoded for row in actual] == [text or "" for _, text in rows]
    assert_extra_columns_preserved(result)
    assert bpe.encode(make_documents(spark, []), tokenizer).collect() == []


def test_decoding_invalid_ids_matches_reference_tokenizer(spark, tokenizer, library):
    partial_ids = library.encode("😀漢").ids[::2]
    df = spark.createDataFrame(
        [(partial_ids,), (None,), ([64, None, 99_999, 65],)], "ids array<int>"
    )
    decoded = [row.decoded for row in bpe.decode(df, tokenizer, ids="ids").collect()]
    assert decoded == [library.decode(partial_ids), "", "ab"]


def test_rejects_unsupported_tokenizers():
    with pytest.raises(ValueError, match="no plain byte-level"):
        bpe.Tokenizer.from_file(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    with pytest.raises(ValueError, match="after the merges of its parts"):
        TokenAutomaton(
            BYTE_VOCAB | {b"ab": 256, b"abc": 257}, [(b"ab", b"c"), (b"a", b"b")]
        )
