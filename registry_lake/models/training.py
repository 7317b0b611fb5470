"""Shared model utilities: the holdout split, the prediction result type and a token classifier."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from registry_lake import scratch
from registry_lake.schema import RECORD_ID

logger = logging.getLogger(__name__)

# Ids ending in one of these characters are excluded from training and used for evaluation.
HOLDOUT_ID_SUFFIXES = ("0", "5")


@dataclass(frozen=True)
class Predictions:
    """A model's predictions for all rows, with evaluation ``scores`` on the holdout set."""

    rows: DataFrame
    scores: dict[str, float | None]

    @classmethod
    def scored(cls, df: DataFrame, label_col: str, **metrics: Column) -> Predictions:
        """Checkpoint ``df`` and compute ``metrics`` over holdout rows with a non-null label."""
        df = scratch.checkpoint(df)
        holdout_df = df.filter(F.col("held_out") & F.col(label_col).isNotNull())
        metric_cols = [metric.alias(name) for name, metric in metrics.items()]
        scores = (
            holdout_df.agg(F.count("*").alias("held_out_rows"), *metric_cols)
            .first()
            .asDict()
        )
        logger.info("held-out scores for %s: %s", label_col, scores)
        return cls(df, scores)


def with_holdout_flag(df: DataFrame) -> DataFrame:
    """Add a ``held_out`` flag. It depends only on the id, so no record leaks across the split."""
    return df.withColumn(
        "held_out", F.right(RECORD_ID, F.lit(1)).isin(*HOLDOUT_ID_SUFFIXES)
    )


def accuracy(label_col: str, prediction_col: str) -> Column:
    """Return the fraction of rows whose prediction matches the label."""
    return F.avg(F.col(label_col).eqNullSafe(F.col(prediction_col)).cast("int"))


def classify(
    train_df: DataFrame,
    df: DataFrame,
    prediction_col: str,
    *,
    features: int,
    smoothing: float,
) -> DataFrame:
    """Add the label predicted from ``tokens`` to ``df``, or null if ``train_df`` is empty.

    ``train_df`` has ``label``, ``tokens`` and an integer ``weight``. Multinomial naive Bayes trains
    in a single aggregation of exact counts, so the model does not depend on row order. Its size
    (labels times hashed ``features``) does not grow with the row count.
    """
    train_df = scratch.checkpoint(train_df)
    label_indexer = StringIndexer(inputCol="label", outputCol="label_index").fit(
        train_df
    )
    if not label_indexer.labels:
        return df.withColumn(prediction_col, F.lit(None).cast("string"))
    hashing_tf = HashingTF(
        inputCol="tokens", outputCol="features", numFeatures=features
    )
    estimator = NaiveBayes(
        labelCol="label_index", weightCol="weight", smoothing=smoothing
    )
    model = estimator.fit(hashing_tf.transform(label_indexer.transform(train_df)))
    label_decoder = IndexToString(
        inputCol="prediction", outputCol=prediction_col, labels=label_indexer.labels
    )
    return label_decoder.transform(model.transform(hashing_tf.transform(df))).select(
        *df.columns, prediction_col
    )
