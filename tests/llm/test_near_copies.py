"""Tests for near-duplicate removal in training examples. All texts and edits are synthetic."""

from registry_lake.llm.near_copies import deduplicate_examples
from registry_lake.scratch import Workspace
from tests.llm.corpus import generate_prose


def test_removes_only_near_duplicates_with_same_label(spark, as_at_scale):
    words = generate_prose(0).split()
    near_duplicates = [
        (n, " ".join(words[:n] + words[n + 1 :]), n % 2) for n in range(100)
    ]
    partial_overlaps = [
        (n, f"{generate_prose(1, 60)} {generate_prose(n, 60)}", 1)
        for n in range(100, 200)
    ]
    rows = [
        *near_duplicates,
        *partial_overlaps,
        (200, "", 1),
        (201, "zonk", 1),
        (202, generate_prose(2, 9000), 1),
    ]
    examples = spark.createDataFrame(rows, "example long, text string, label int")
    with Workspace(spark, "test") as workspace:
        retained_ids = sorted(
            row.example for row in deduplicate_examples(examples, workspace).collect()
        )
    assert retained_ids == [0, 1, *range(100, 203)]
