"""Models trained on the snapshot. Each logs its holdout score and returns all its predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from registry_lake.models.act_code import predict_act_codes
from registry_lake.models.area import predict_areas
from registry_lake.models.document_size import predict_document_sizes
from registry_lake.sources.snapshot import Snapshot


def predict_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's actual registry area and the area predicted from its acts."""
    return predict_areas(Snapshot(spark, data_dir).records()).rows


def predict_act_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each act description's actual code and the code predicted from its text."""
    return predict_act_codes(Snapshot(spark, data_dir).records()).rows


def predict_document_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's actual PDF size and the size predicted from page and entry counts."""
    snapshot = Snapshot(spark, data_dir)
    return predict_document_sizes(snapshot.records(), snapshot.listing()).rows
