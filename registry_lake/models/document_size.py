"""Predict PDF size from a record's counts, to estimate download sizes and flag undersized files."""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from registry_lake import scratch
from registry_lake.functions.columns import coalesce_false
from registry_lake.models.training import Predictions, with_holdout_flag
from registry_lake.operators import inventory
from registry_lake.schema import RECORD_ID

_FEATURE_COLUMNS = ("claimed_pages", "counted_pages", "entries", "cards", "leaves")
_IRLS_ITERATIONS = 3


def predict_document_sizes(records: DataFrame, listing: DataFrame) -> Predictions:
    """Return ``actual_bytes`` and ``predicted_bytes`` for each record id.

    Files under half their predicted size are flagged as ``too_small``.
    """
    sizes = inventory.filter_documents(listing).select(
        F.col("partida").alias(RECORD_ID), F.col("size_bytes").alias("actual_bytes")
    )
    dataset = scratch.checkpoint(
        with_holdout_flag(_build_features(records).join(sizes, RECORD_ID, "left"))
    )
    train_df = scratch.checkpoint(
        dataset.filter(F.col("actual_bytes").isNotNull() & ~F.col("held_out"))
        .groupBy(*_FEATURE_COLUMNS, "actual_bytes")
        .count()
    )
    # Round to two decimals to mask run-to-run noise from floating-point summation order.
    prediction_expr = (
        None
        if train_df.isEmpty()
        else F.round(F.greatest(_fit_lad_regression(train_df), F.lit(0.0)), 2)
    )
    actual = F.col("actual_bytes")
    predicted = F.col("predicted_bytes")
    predictions = dataset.select(
        RECORD_ID,
        actual,
        "held_out",
        F.lit(prediction_expr).cast("double").alias("predicted_bytes"),
    ).withColumn("too_small", coalesce_false(actual < predicted / 2))
    median_error = F.percentile_approx(F.abs(actual - predicted), 0.5)
    return Predictions.scored(
        predictions, "actual_bytes", median_absolute_error=median_error
    )


def _build_features(records: DataFrame) -> DataFrame:
    """Return the maximum of each feature per record id. Values are never null or negative."""

    def size_or_zero(field: str) -> Column:
        return F.coalesce(F.array_size(field), F.lit(0))

    def sum_pages(section: str) -> Column:
        page_counts = F.coalesce(F.array_compact(f"{section}.numPag"), F.array())
        return F.aggregate(
            page_counts, F.lit(0).cast("long"), lambda acc, pages: acc + pages
        )

    counted_pages = (
        sum_pages("asientos") + sum_pages("fichas") + size_or_zero("folios.nsCade")
    )
    feature_exprs = (
        F.coalesce("total_pages", counted_pages),
        counted_pages,
        size_or_zero("asientos.numPag"),
        size_or_zero("fichas.numPag"),
        size_or_zero("folios.nsCade"),
    )
    return records.groupBy(RECORD_ID).agg(
        *(
            F.greatest(F.max(expr), F.lit(0)).alias(name)
            for name, expr in zip(_FEATURE_COLUMNS, feature_exprs)
        )
    )


def _fit_lad_regression(train_df: DataFrame) -> Column:
    """Fit a least absolute deviations regression by iteratively reweighted least squares.

    Empty and truncated files would bias an ordinary least squares fit downward. Residuals are also
    scaled by record size so that a single very large record cannot dominate the coefficients.
    """
    scale = 1.0 + F.greatest(*_FEATURE_COLUMNS)
    prediction_expr = _fit_weighted_least_squares(
        train_df, F.col("count") / scale / scale
    )
    for _ in range(_IRLS_ITERATIONS):
        abs_residual = F.greatest(
            F.abs(F.col("actual_bytes") - prediction_expr), F.lit(1.0)
        )
        prediction_expr = _fit_weighted_least_squares(
            train_df, F.col("count") / scale / abs_residual
        )
    return prediction_expr


def _fit_weighted_least_squares(train_df: DataFrame, weight: Column) -> Column:
    features = array_to_vector(F.array(*_FEATURE_COLUMNS).cast("array<double>"))
    estimator = LinearRegression(
        labelCol="actual_bytes", weightCol="weight", solver="normal", regParam=1e-6
    )
    model = estimator.fit(
        train_df.withColumns({"features": features, "weight": weight})
    )
    coefficients = zip(_FEATURE_COLUMNS, model.coefficients.toArray().tolist())
    return sum(
        (F.col(name) * coef for name, coef in coefficients), F.lit(model.intercept)
    )
