"""Rewrite JSON text so that Spark's parsers neither reject valid input nor lose precision.

The parsers reject very long strings, keys and numbers, and limit numbers to double or decimal
precision. Few texts are affected: pre-filter with :func:`may_exceed_limits` and rewrite only those.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from registry_lake.functions.columns import let

# Limits that can be raised through from_json options.
RELAXED_PARSER_OPTIONS = {"maxStringLen": str(2**31 - 1), "maxNumLen": str(2**31 - 1)}

# Hard limits that rewriting cannot work around.
MAX_DEPTH = 999
MAX_VALUES_BYTES = 128 * 2**20

# MAX_INTEGER_DIGITS digits always fit in 64 bits; MAX_DOUBLE_DIGITS digits cover everything a
# double can represent.
MAX_INTEGER_DIGITS = 18
MAX_DOUBLE_DIGITS = 330

_MAX_KEY_LENGTH = 50_000
_MAX_STRING_LENGTH = 20_000_000
_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'


def may_exceed_limits(text: Column) -> Column:
    """Return false only if all strings are within limits and all numbers fit a double losslessly."""
    return (F.octet_length(text) > _MAX_KEY_LENGTH) | text.rlike(
        r"\d(?:[\d.]{15}|[eE][-+]?\d{3})"
    )


def shrink_to_limits(text: Column, max_digits: int = MAX_INTEGER_DIGITS) -> Column:
    """Shrink text to the parser's limits, preserving its structure, types and strict JSON validity.

    Oversized strings and keys are replaced with their digests, and digit sequences are truncated
    to ``max_digits``. The result is strict JSON if and only if the input is.
    """

    def shrink_token(token: Column) -> Column:
        colon = F.when(token.endswith(":"), ":").otherwise("")
        max_length = F.when(token.endswith(":"), _MAX_KEY_LENGTH).otherwise(
            _MAX_STRING_LENGTH
        )
        array_json = F.concat(F.lit("["), F.rtrim(token, F.lit(":")), F.lit("]"))

        def hash_if_oversized(value: Column) -> Column:
            placeholder = F.concat(
                F.lit('"sha256:'), F.sha2(value, 256), F.lit('"'), colon
            )
            return F.when(F.octet_length(value) > max_length, placeholder).otherwise(
                token
            )

        return (
            F.when(
                ~token.startswith('"'),
                F.regexp_replace(token, rf"(\d{{{max_digits}}})\d++", "$1"),
            )
            .when(F.octet_length(token) <= max_length, token)
            .otherwise(
                let(
                    F.get(
                        F.from_json(
                            array_json, "array<string>", RELAXED_PARSER_OPTIONS
                        ),
                        0,
                    ),
                    hash_if_oversized,
                )
            )
        )

    tokens = F.regexp_extract_all(
        text, F.lit(rf'(?s){_STRING_PATTERN}(?:[ \t\r\n]*+:)?|[^"]++|".*'), 0
    )
    return F.array_join(F.transform(tokens, shrink_token), "")


def get_exceeded_limit(text: Column) -> Column:
    """Describe the hard limit, if any, that makes the parser reject the text even if it is valid."""

    def update_depth(depth: Column, bracket: Column) -> Column:
        delta = (
            F.when(depth > MAX_DEPTH, 0).when(bracket.isin("[", "{"), 1).otherwise(-1)
        )
        return depth + delta

    brackets = F.split(
        F.regexp_replace(text, rf'{_STRING_PATTERN}|[^\[\]{{}}"]++', ""), ""
    )
    return F.coalesce(
        F.when(
            F.octet_length(text) > MAX_VALUES_BYTES, f"over {MAX_VALUES_BYTES} bytes"
        ),
        F.when(
            F.aggregate(brackets, F.lit(0), update_depth) > MAX_DEPTH,
            f"over {MAX_DEPTH} levels",
        ),
    )


def make_sentinel(text: Column) -> Column:
    """Build a sentinel that cannot occur in the text, so that rewrites can be identified later."""
    return F.concat(F.lit("#"), F.md5(text))


def quote_numbers(text: Column, sentinel: Column) -> Column:
    """Turn each number in strict JSON into a sentinel-prefixed string, which parsers keep verbatim."""
    number_pattern = rf'\G((?:{_STRING_PATTERN}|[^"\d-]++)*+)([-+.\deE]++)'
    return F.regexp_replace(
        text, F.lit(number_pattern), F.concat(F.lit('$1"'), sentinel, F.lit('$2"'))
    )


def encode_long_keys(text: Column, sentinel: Column) -> Column:
    """Split each strict JSON member whose key may be too long into separate key and value members."""
    # A character takes at most two of the code units that the limit counts.
    short_string = rf'"(?:[^"\\]|\\.){{0,{_MAX_KEY_LENGTH // 2}}}+"'
    long_key_pattern = rf'\G((?:[^"]++|{short_string}|{_STRING_PATTERN}(?!\s*+:))*+)({_STRING_PATTERN})'
    replacement = F.concat(
        F.lit('$1"'), sentinel, F.lit('key":$2,"'), sentinel, F.lit('value"')
    )
    is_short = F.octet_length(text) <= _MAX_KEY_LENGTH
    return F.when(is_short, text).otherwise(
        F.regexp_replace(text, F.lit(long_key_pattern), replacement)
    )


def undo_rewrites(compact_json: Column, sentinel: Column) -> Column:
    """Revert number quoting and long-key encoding in Spark-serialized JSON or a bare number."""
    sentinel_pattern = F.format_string(
        '"%1$skey":|,"%1$svalue"|"%1$s([^"]*+)"|%1$s', sentinel
    )
    return F.regexp_replace(compact_json, sentinel_pattern, F.lit("$1"))
