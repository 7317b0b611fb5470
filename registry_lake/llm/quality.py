"""Quality classifier using gradient-boosted trees on document-level text statistics."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from registry_lake.llm.boosting import BoostingOptions, Forest, train_forest
from registry_lake.llm.frames import Columns, sanitize_text, with_arrow_columns
from registry_lake.llm.text_statistics import text_statistics
from registry_lake.llm.training import MAX_TRAINING_ROWS, sample_labelled_texts

# Minimum score for a document to be accepted.
THRESHOLD = 0.7


def fit(
    docs: DataFrame,
    labels: DataFrame,
    *,
    label: str = "quality",
    max_rows: int = MAX_TRAINING_ROWS,
    boosting: BoostingOptions = BoostingOptions(),
    doc_id: str = "doc_id",
    text: str = "text",
) -> Forest:
    """Train on up to ``max_rows`` labelled documents to predict ``label`` (1 good, 0 low quality).

    Features are computed on the executors, so the texts are never collected to the driver. Null
    labels are ignored and duplicate rows count once. With no labelled rows, the model scores every
    text that contains words as 0.5.
    """
    feature_names = list(text_statistics(pa.array([""])))
    examples = sample_labelled_texts(docs, labels, label, max_rows, doc_id, text)
    schema = ", ".join(f"{name} double" for name in feature_names)
    features_df = with_arrow_columns(
        examples, text_statistics, [examples["text"]], schema
    )
    table = features_df.drop("text").distinct().toArrow().sort_by("example")
    feature_matrix = np.column_stack([table[name].to_numpy() for name in feature_names])
    return train_forest(feature_matrix, table["label"].to_numpy(), boosting)


def score(
    docs: DataFrame, forest: Forest, *, text: str = "text", into: str = "score"
) -> DataFrame:
    """Add the probability that each document is high quality, without a shuffle.

    A text that is null or has no words scores 0. Identical texts get identical scores.
    """

    def score_batch(texts: pa.Array) -> Columns:
        features = text_statistics(texts)
        scores = forest.predict(np.column_stack(list(features.values())))
        return {into: np.where(features["words"] > 0, scores, 0.0)}

    return with_arrow_columns(
        docs, score_batch, [sanitize_text(text)], f"`{into}` double"
    )
