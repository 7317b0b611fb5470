import numpy as np
import pyarrow as pa
import pytest

from registry_lake.llm import quality
from registry_lake.llm.boosting import BoostingOptions, train_forest
from registry_lake.llm.text_statistics import text_statistics
from registry_lake.llm.training import sample_labelled_texts
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    make_documents,
    generate_prose,
)

LABELS_SCHEMA = "doc_id long, quality int"


def generate_corrupted_text(seed: int) -> str:
    """Generate prose corrupted in one of three ways, selected by the seed."""
    words = generate_prose(seed).split()
    return ("!! ".join(words).upper(), "### ".join(words), " ".join(words[:1] * 90))[
        seed % 3
    ]


def test_forest_learns_xor_and_predictions_match_tree_traversal():
    samples = np.random.default_rng(0).normal(size=(4000, 3))
    labels = (samples[:, 0] > 0.3) ^ (samples[:, 1] > -0.2)
    forest = train_forest(
        samples[:3000], labels[:3000].astype(int), BoostingOptions(feature_share=1)
    )
    predictions = forest.predict(samples[3000:])
    assert np.mean((predictions > 0.5) == labels[3000:]) > 0.96

    for sample, probability in zip(samples[3000:3020], predictions):
        margin = forest.bias
        for features, thresholds, leaves in zip(
            forest.features, forest.thresholds, forest.leaves
        ):
            node = 0
            while node < len(features):
                node = 2 * node + (
                    2 if sample[features[node]] > thresholds[node] else 1
                )
            margin += leaves[node - len(features)]
        assert probability == pytest.approx(1 / (1 + np.exp(-margin)))


def test_statistics_are_computed_per_text():
    stats = text_statistics(pa.array(["AA", "AA b b\nAA b b", "", "b"]))
    assert stats["words"].tolist() == [1, 6, 0, 1]
    assert stats["top_word_share"].tolist() == [1, 4 / 6, 0, 1]
    assert stats["stutter_share"].tolist() == [0, 2 / 6, 0, 0]
    assert stats["distinct_line_share"].tolist() == [1, 0.5, 0, 1]
    assert stats["upper_share"].tolist() == [1, 4 / 13, 0, 0]


def test_scores_unseen_and_edge_case_rows(spark):
    train_rows = [
        (n, generate_corrupted_text(n) if n % 4 == 0 else generate_prose(n, 20 + 5 * n))
        for n in range(120)
    ]
    labels = [(n, int(n % 4 != 0)) for n in range(120)] + [
        (1, None),
        (None, 0),
        (2, 1),
        (999, 0),
    ]
    forest = quality.fit(
        make_documents(spark, train_rows + train_rows[:9]),
        spark.createDataFrame(labels, LABELS_SCHEMA),
    )
    long_text = generate_prose(500, 100_000)
    texts = [
        generate_prose(501),
        generate_prose(501),
        long_text,
        generate_corrupted_text(501),
        generate_corrupted_text(502),
        generate_corrupted_text(503),
        None,
        "",
        " \n",
    ]
    scored = quality.score(
        make_documents(spark, [(None, text) for text in texts]), forest
    )
    scores = [row.score for row in scored.collect()]
    assert [score >= quality.THRESHOLD for score in scores] == [True] * 3 + [False] * 6
    assert scores[0] == scores[1] and scores[6:] == [0, 0, 0]
    assert_extra_columns_preserved(scored)


def test_training_sample_is_bounded_and_deduplicated(spark):
    docs = make_documents(spark, [(n, generate_prose(n % 10)) for n in range(50)])
    labels = spark.createDataFrame([(n, 1) for n in range(50)], LABELS_SCHEMA)
    sizes = [
        sample_labelled_texts(docs, labels, "quality", n, "doc_id", "text").count()
        for n in (4, 99)
    ]
    assert sizes == [4, 10]


def test_empty_input(spark):
    forest = quality.fit(
        make_documents(spark, []), spark.createDataFrame([], LABELS_SCHEMA)
    )
    assert quality.score(make_documents(spark, []), forest).collect() == []
    assert (
        quality.score(make_documents(spark, [(1, "word")]), forest).first().score == 0.5
    )
