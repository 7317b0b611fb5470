"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column names that the operators use internally, plus one that needs backtick quoting.
CONFLICTING_COLUMN_NAMES = (
    *(
        "id",
        "row",
        "count",
        "node",
        "digest",
        "label",
        "key",
        "size",
        "fingerprint",
        "position",
    ),
    *("_computed", "_key", "_size", "_MIX", "a.b"),
)


def generate_prose(seed: int, num_words: int = 120) -> str:
    """Generate sentences of stop words and random pseudo-words."""
    rng = random.Random(seed)
    syllables = (
        "ka",
        "lo",
        "mi",
        "ter",
        "sun",
        "ba",
        "ri",
        "dol",
        "ve",
        "nu",
        "pa",
        "shi",
    )

    def generate_word() -> str:
        if rng.random() < 0.3:
            return rng.choice(("the", "of", "and", "to", "a", "in"))
        return "".join(rng.choices(syllables, k=rng.randint(1, 4)))

    return " ".join(generate_word() + "." * (i % 11 == 10) for i in range(num_words))


def make_documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text[, source])`` rows, with conflicting extra columns."""
    padded_rows = [(*row, "web")[:3] for row in rows]
    df = spark.createDataFrame(
        padded_rows, "doc_id long, text string, source string"
    ).coalesce(2)
    extra_cols = {name: F.lit("mine") for name in CONFLICTING_COLUMN_NAMES}
    return df.withColumns({"n_chars": F.length("text").cast("long"), **extra_cols})


def assert_extra_columns_preserved(result: DataFrame) -> None:
    """Assert that each extra column is present exactly once and unchanged."""
    distinct_rows = (
        result.select(*(f"`{name}`" for name in CONFLICTING_COLUMN_NAMES))
        .distinct()
        .collect()
    )
    assert [set(row) for row in distinct_rows] == [{"mine"}]
