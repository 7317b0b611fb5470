"""Byte-level BPE encoding and decoding using a tokenization automaton. No shuffle is required."""

from __future__ import annotations

import json
import os
from dataclasses import dataclass
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from registry_lake.llm.arrays import to_list_array
from registry_lake.llm.frames import Columns, sanitize_text, with_arrow_columns
from registry_lake.llm.presplit import pretokenize
from registry_lake.llm.token_automaton import TokenAutomaton

DEFAULT_TOKENIZER_FILE = "byte_bpe_50k.json"

# Tokenizer options that would change the token ids but are not implemented by the automaton.
_UNSUPPORTED_MODEL_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "end_of_word_suffix",
    "ignore_merges",
)
_UNSUPPORTED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip")


@dataclass(frozen=True)
class Tokenizer:
    """A compiled vocabulary. It is copied to every task; its size is independent of the corpus."""

    automaton: TokenAutomaton
    special: tuple[str, ...] = ()

    @classmethod
    def from_file(cls, path: str | os.PathLike | None = None) -> Tokenizer:
        """Compile a ``tokenizers`` JSON file, by default ``DEFAULT_TOKENIZER_FILE`` in ``$TOKENIZER_DIR``."""
        path = (
            Path(path)
            if path
            else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE)
        )
        config = json.loads(path.read_text("utf-8"))
        if not _is_plain_byte_level(config):
            raise ValueError(f"{path} is no plain byte-level BPE tokenizer")
        model = config["model"]
        unicode_to_byte = _unicode_to_byte_map()
        added_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        token_bytes = {
            token: token.translate(unicode_to_byte).encode("latin-1")
            for token in model["vocab"].keys() - added_tokens.keys()
        }
        ids = {
            raw_bytes: model["vocab"][token] for token, raw_bytes in token_bytes.items()
        }
        special_ids = {
            token.encode(): token_id for token, token_id in added_tokens.items()
        }
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        merges = [(token_bytes[left], token_bytes[right]) for left, right in pairs]
        return cls(
            TokenAutomaton(ids | special_ids, merges, list(special_ids)),
            tuple(added_tokens),
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text, encoding each distinct word once per batch."""
        words = pretokenize(texts, self.special)
        tokens = self.automaton.encode(words.vocabulary).take(words.codes)
        return to_list_array(tokens.flatten(), tokens.offsets.to_numpy()[words.offsets])

    def decode(self, token_ids: pa.ListArray) -> list[str]:
        """Decode each list of token ids to text, replacing invalid UTF-8 with U+FFFD."""
        return [
            data.decode(errors="replace")
            for data in self.automaton.decode(token_ids).to_pylist()
        ]


def encode(docs: DataFrame, tokenizer: Tokenizer, *, text: str = "text") -> DataFrame:
    """Add ``token_ids`` for each text, without truncation. Null or empty text gives an empty array.

    No special tokens are inserted, but any that appear literally in the text are encoded as such.
    """

    def encode_batch(texts: pa.Array) -> Columns:
        return {"token_ids": tokenizer.encode(texts)}

    return with_arrow_columns(
        docs, encode_batch, [sanitize_text(text)], "token_ids array<int>"
    )


def decode(df: DataFrame, tokenizer: Tokenizer, *, ids: str = "token_ids") -> DataFrame:
    """Add ``decoded``, keeping special tokens. Null lists and null or unknown ids yield no text."""

    def decode_batch(token_ids: pa.Array) -> Columns:
        return {"decoded": tokenizer.decode(token_ids)}

    return with_arrow_columns(df, decode_batch, [F.col(ids)], "decoded string")


def round_trip(
    docs: DataFrame, tokenizer: Tokenizer, *, text: str = "text"
) -> DataFrame:
    """Apply ``encode`` and then ``decode``, using one Python worker per task instead of two."""

    def round_trip_batch(texts: pa.Array) -> Columns:
        token_ids = tokenizer.encode(texts)
        return {"token_ids": token_ids, "decoded": tokenizer.decode(token_ids)}

    return with_arrow_columns(
        docs,
        round_trip_batch,
        [sanitize_text(text)],
        "token_ids array<int>, decoded string",
    )


def _is_plain_byte_level(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    added_tokens = config["added_tokens"]
    return (
        model.get("type") == "BPE"
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not config.get("normalizer")
        and not any(model.get(option) for option in _UNSUPPORTED_MODEL_OPTIONS)
        and not any(
            token.get(option)
            for token in added_tokens
            for option in _UNSUPPORTED_TOKEN_OPTIONS
        )
    )


def _unicode_to_byte_map() -> dict[int, int]:
    """Map code points from U+0100 on to the non-printable bytes they encode in tokenizer files."""
    non_printable_bytes = [*range(0x00, 0x21), *range(0x7F, 0xA1), 0xAD]
    return dict(enumerate(non_printable_bytes, 0x100))
