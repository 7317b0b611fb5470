"""Impute missing act codes from act descriptions, which may be misspelled or abbreviated."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from registry_lake import scratch
from registry_lake.functions.columns import all_non_empty
from registry_lake.models.training import (
    Predictions,
    accuracy,
    classify,
    with_holdout_flag,
)
from registry_lake.operators.entries import explode_entry_fields
from registry_lake.operators.skew import salted_lookup_join
from registry_lake.schema import RECORD_ID

_NUM_FEATURES = 2**14
_SMOOTHING = 0.01


def predict_act_codes(records: DataFrame) -> Predictions:
    """Return a ``predicted_code`` for each distinct ``(desc_acto, cod_acto)`` pair per record.

    Most entries share a few descriptions, so training and inference run on deduplicated texts.
    """
    described_acts = (
        explode_entry_fields(records, "descActo", "codActo")
        .filter(all_non_empty("descActo"))
        .select(
            RECORD_ID,
            F.col("descActo").alias("desc_acto"),
            F.col("codActo").alias("cod_acto"),
        )
        .distinct()
    )
    dataset = scratch.checkpoint(
        with_holdout_flag(described_acts).withColumn(
            "text", F.lower(F.trim("desc_acto"))
        )
    )
    train_df = (
        dataset.filter(F.col("cod_acto").isNotNull() & ~F.col("held_out"))
        .groupBy("text", F.col("cod_acto").alias("label"))
        .agg(F.count("*").alias("weight"))
        .withColumn("tokens", _char_trigrams("text"))
    )
    distinct_texts = (
        dataset.select("text").distinct().withColumn("tokens", _char_trigrams("text"))
    )
    text_predictions = classify(
        train_df,
        distinct_texts,
        "predicted_code",
        features=_NUM_FEATURES,
        smoothing=_SMOOTHING,
    )
    predictions = salted_lookup_join(
        dataset, text_predictions.drop("tokens"), ["text"]
    ).drop("text")
    return Predictions.scored(
        predictions, "cod_acto", accuracy=accuracy("cod_acto", "predicted_code")
    )


def _char_trigrams(text_col: str) -> Column:
    """Return all character trigrams. A typo affects only the few trigrams that overlap it."""
    padded = F.concat(F.lit("  "), text_col, F.lit(" "))
    return F.regexp_extract_all(padded, F.lit("(?s)(?=(...))"), 1)
