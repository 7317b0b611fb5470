"""Impute missing registry areas from each record's act codes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from registry_lake import scratch
from registry_lake.models.training import (
    Predictions,
    accuracy,
    classify,
    with_holdout_flag,
)
from registry_lake.schema import RECORD_ID

_NUM_FEATURES = 2**12
_SMOOTHING = 0.05


def predict_areas(records: DataFrame) -> Predictions:
    """Return ``known_area`` and ``predicted_area`` for each record id.

    The only features are the act codes, taken from the id's row that has the most of them.
    """
    act_codes = F.sort_array(F.coalesce(F.array_compact("asientos.codActo"), F.array()))
    most_complete = F.max(F.struct(F.array_size(act_codes), act_codes.alias("acts")))
    per_record = records.groupBy(RECORD_ID).agg(
        F.min("area_registral").alias("known_area"),
        most_complete["acts"].alias("tokens"),
    )
    dataset = scratch.checkpoint(with_holdout_flag(per_record))
    train_df = dataset.filter(
        F.col("known_area").isNotNull() & ~F.col("held_out")
    ).select(F.col("known_area").alias("label"), "tokens", F.lit(1).alias("weight"))
    predictions = classify(
        train_df,
        dataset,
        "predicted_area",
        features=_NUM_FEATURES,
        smoothing=_SMOOTHING,
    )
    return Predictions.scored(
        predictions.drop("tokens"),
        "known_area",
        accuracy=accuracy("known_area", "predicted_area"),
    )
