"""Aho-Corasick matching of weighted terms in text, robust to obfuscated spellings."""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterable, Mapping
from itertools import accumulate

import ahocorasick

# Maps each Latin letter to its lookalikes in Cyrillic, Greek and other scripts.
HOMOGLYPHS = {
    "a": "аАαΑɑ",
    "b": "ВΒЬ",
    "c": "сСϲ",
    "d": "ԁ",
    "e": "еЕΕε",
    "g": "ɡ",
    "h": "һНΗ",
    "i": "іІιΙıİ",
    "j": "јЈ",
    "k": "кКκΚ",
    "l": "ӏ",
    "m": "мМΜ",
    "n": "Νηո",
    "o": "оОοΟօ",
    "p": "рРρΡ",
    "q": "ԛ",
    "s": "ѕЅ",
    "t": "тТτΤ",
    "u": "υս",
    "v": "νѵ",
    "w": "ԝω",
    "x": "хХχΧ",
    "y": "уУΥγ",
    "z": "Ζ",
}
# Non-printing characters: the soft hyphen, zero-width spaces and joiners.
INVISIBLE_CHARS = "\xad\u200b\u200c\u200d\u2060\ufeff"
# Maps each letter to the digits and symbols that replace it in leetspeak. "1" can also mean "l".
LEET_SUBSTITUTIONS = {
    "a": "4@",
    "b": "8",
    "e": "3",
    "g": "69",
    "i": "1!",
    "o": "0",
    "s": "5$",
    "t": "7",
}

# A term with this suffix matches any word that starts with the term.
WILDCARD = "*"

# Benign phrases containing a word that is an insult on its own.
EXCEPTION_PHRASES = (
    "circus clown",
    "clown fish",
    "garbage can",
    "garbage collection",
    "garbage collector",
    "idiot proof",
    "pathetic fallacy",
    "pond scum",
    "soap scum",
    "take out the trash",
    "trash bag",
    "trash bin",
    "trash can",
)


def _build_translation_table(substitutions: Mapping[str, str]) -> dict[int, str]:
    return {
        ord(char): letter for letter, chars in substitutions.items() for char in chars
    }


_DEOBFUSCATION_TABLE = _build_translation_table({**HOMOGLYPHS, "": INVISIBLE_CHARS})
_OBFUSCATION_PATTERN = re.compile(f"[{''.join(map(chr, _DEOBFUSCATION_TABLE))}]")
_LEET_TABLES = (
    _build_translation_table(LEET_SUBSTITUTIONS),
    _build_translation_table({**LEET_SUBSTITUTIONS, "l": "1"}),
)
_LEET_RUN_PATTERN = re.compile(f"[{''.join(LEET_SUBSTITUTIONS.values())}]+")
_NON_LETTER_PATTERN = re.compile(r"[\W\d_]")


def normalize_variants(text: str) -> list[list[str]]:
    """Return the normalized words of the text as written, then of each leetspeak decoding.

    The undecoded variant lets a word match when it merely has digits or symbols attached.
    """
    text = unicodedata.normalize("NFKC", text)
    if _OBFUSCATION_PATTERN.search(text):
        text = text.translate(_DEOBFUSCATION_TABLE)
    text = text.lower()
    variants = [text]
    if _LEET_RUN_PATTERN.search(text):
        variants += [_decode_leetspeak(text, table) for table in _LEET_TABLES]
    return [_extract_words(variant) for variant in dict.fromkeys(variants)]


class TermMatcher:
    """Matches all ``terms`` and ``exceptions`` with a single Aho-Corasick automaton.

    Each entry is one or more whole words. A trailing ``WILDCARD`` makes its last word a prefix.
    """

    def __init__(
        self, terms: Iterable[str], exceptions: Iterable[str] = EXCEPTION_PHRASES
    ) -> None:
        self._automaton = ahocorasick.Automaton()
        for phrase, term in {
            **{term: term for term in terms},
            **dict.fromkeys(exceptions),
        }.items():
            if words := normalize_variants(phrase)[0]:
                pattern = _join_with_padding(words)[
                    : -1 if phrase.endswith(WILDCARD) else None
                ]
                self._automaton.add_word(pattern, (term, len(pattern)))
        self._automaton.make_automaton()

    def hits(self, text: str) -> tuple[Counter[str], int]:
        """Return each term's match count outside exception phrases, and the text's word count."""
        variants = normalize_variants(text)
        counts: Counter[str] = Counter()
        for words in variants if len(self._automaton) else ():
            matches = list(self._automaton.iter(_join_with_padding(words)))
            excluded: set[int] = set()
            for end, (term, length) in matches:
                if term is None:
                    excluded.update(range(end - length + 1, end + 1))
            counts |= Counter(
                term
                for end, (term, length) in matches
                if end not in excluded
                or not excluded.issuperset(range(end - length + 1, end))
            )
        return counts, min(map(len, variants))

    def excused(self, words: list[str]) -> dict[int, int]:
        """Map each word index within an exception phrase to the phrase length from that word on."""
        matches = (
            self._automaton.iter(_join_with_padding(words))
            if len(self._automaton)
            else ()
        )
        spans = [
            (end - length + 1, end) for end, (term, length) in matches if term is None
        ]
        space_offsets = (
            list(accumulate((len(word) + 1 for word in words), initial=0))
            if spans
            else []
        )
        return {
            index: end - space_offsets[index]
            for start, end in spans
            for index in range(
                bisect_left(space_offsets, start), bisect_left(space_offsets, end)
            )
        }


def _decode_leetspeak(text: str, table: Mapping[int, str]) -> str:
    """Decode runs of leetspeak adjacent to a letter. A word-final "!" is treated as punctuation."""

    def decode_run(match: re.Match[str]) -> str:
        if text[match.end() : match.end() + 1].isalpha():
            return match[0].translate(table)
        if text[max(match.start() - 1, 0) : match.start()].isalpha():
            return match[0].rstrip("!").translate(table) + " "
        return match[0]

    return _LEET_RUN_PATTERN.sub(decode_run, text)


def _extract_words(text: str) -> list[str]:
    """Split the text into runs of letters and combining marks."""
    for char in _NON_LETTER_PATTERN.findall("".join(set(text))):
        if not char.isspace() and unicodedata.category(char)[0] != "M":
            text = text.replace(char, " ")
    return text.split()


def _join_with_padding(words: list[str]) -> str:
    return f" {' '.join(words)} "
