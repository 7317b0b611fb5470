"""Tests that the models beat a constant baseline on held-out ids, avoid leakage and score every row."""

import math
from statistics import median, mode

from registry_lake.models.act_code import predict_act_codes
from registry_lake.models.area import predict_areas
from registry_lake.models.document_size import predict_document_sizes
from registry_lake.plans import predictions
from registry_lake.schema import RECORD_ID
from registry_lake.sources.snapshot import Snapshot
from tests.support.rows import make_dataframe, record, to_sorted_tuples


def split(df, label_col):
    labelled = [row for row in df.collect() if row[label_col] is not None]
    return [row for row in labelled if not row.held_out], [
        row for row in labelled if row.held_out
    ]


def listing(spark, sizes):
    rows = [
        {"object_key": f"documents/partida_{k}.pdf", "size_bytes": n}
        for k, n in sizes.items()
    ]
    return make_dataframe(spark, "bucket_objects", *rows)


def test_area_model_beats_majority_baseline_and_is_deterministic(spark, sample_dir):
    result = predict_areas(Snapshot(spark, sample_dir).records().repartition(5))
    training, held_out = split(result.rows, "known_area")
    majority_area = mode(row.known_area for row in training)
    accuracy = sum(row.known_area == row.predicted_area for row in held_out) / len(
        held_out
    )
    assert (
        accuracy
        >= sum(row.known_area == majority_area for row in held_out) / len(held_out)
        + 0.1
    )
    assert result.scores == {"held_out_rows": len(held_out), "accuracy": accuracy}
    assert to_sorted_tuples(result.rows) == to_sorted_tuples(
        predictions.predict_area(spark, sample_dir)
    )


def test_act_code_model_meets_accuracy_threshold(spark, sample_dir):
    _, held_out = split(predictions.predict_act_code(spark, sample_dir), "cod_acto")
    assert len(held_out) > 300
    assert sum(row.cod_acto == row.predicted_code for row in held_out) >= 0.95 * len(
        held_out
    )


def test_size_model_beats_median_baseline_and_is_deterministic(spark, sample_dir):
    snapshot = Snapshot(spark, sample_dir)
    result = predict_document_sizes(
        snapshot.records().repartition(5), snapshot.listing()
    ).rows
    training, held_out = split(result, "actual_bytes")
    baseline = median(row.actual_bytes for row in training)
    median_abs_error = median(
        abs(row.actual_bytes - row.predicted_bytes) for row in held_out
    )
    assert median_abs_error <= 0.4 * median(
        abs(row.actual_bytes - baseline) for row in held_out
    )
    assert to_sorted_tuples(result) == to_sorted_tuples(
        predictions.predict_document_size(spark, sample_dir)
    )


def test_act_code_model_ignores_held_out_labels_case_and_surrounding_spaces(spark):
    acts = {
        "1": ("VENTA TOTAL", "sale"),
        "2": ("HIPOTECA", "charge"),
        "3": ("  hipoteca ", None),
        "5": ("VNTA TOTAL", "leak"),
    }
    rows = [
        record(k, asientos=[{"descActo": text, "codActo": code}])
        for k, (text, code) in acts.items()
    ]
    result = predict_act_codes(make_dataframe(spark, "partidas", *rows)).rows
    predicted_codes = dict(to_sorted_tuples(result, RECORD_ID, "predicted_code"))
    assert predicted_codes == {"1": "sale", "2": "charge", "3": "charge", "5": "sale"}


def test_area_model_predicts_only_training_label_even_without_entries(spark):
    rows = [
        record("1", area_registral="A"),
        record("2"),
        record("10", area_registral="leak"),
    ]
    result = predict_areas(make_dataframe(spark, "partidas", *rows)).rows
    assert to_sorted_tuples(result, "predicted_area") == [("A",)] * 3


def test_predictions_are_null_without_training_rows(spark):
    row = record("5", area_registral="A", asientos=[{"descActo": "x", "codActo": "1"}])
    held_out_df = make_dataframe(spark, "partidas", row)
    assert predict_areas(held_out_df).rows.first().predicted_area is None
    assert predict_act_codes(held_out_df).rows.first().predicted_code is None
    sizes_df = predict_document_sizes(held_out_df, listing(spark, {"5": 1})).rows
    assert to_sorted_tuples(sizes_df, "predicted_bytes", "too_small") == [(None, False)]


def test_size_model_is_robust_to_truncated_files(spark):
    page_counts = {f"{n}x": n for n in range(1, 40)} | {"hugex": 5000}
    sizes = {key: 200 + 50 * n for key, n in page_counts.items()} | {
        "7x": 0,
        "30x": 9,
        "hugex": 0,
    }
    records_df = make_dataframe(
        spark, "partidas", *(record(k, total_pages=n) for k, n in page_counts.items())
    )
    result = predict_document_sizes(records_df, listing(spark, sizes)).rows
    assert to_sorted_tuples(result.filter("too_small"), RECORD_ID) == [
        ("30x",),
        ("7x",),
        ("hugex",),
    ]
    for key, predicted in to_sorted_tuples(result, RECORD_ID, "predicted_bytes"):
        assert math.isclose(predicted, 200 + 50 * page_counts[key], rel_tol=0.02)


def test_size_model_fits_single_training_document_of_any_size(spark):
    records_df = make_dataframe(
        spark, "partidas", record("1"), record("2", total_pages=9)
    )
    for size in (0, 7):
        result = predict_document_sizes(records_df, listing(spark, {"1": size})).rows
        assert to_sorted_tuples(result, "predicted_bytes") == [(size,), (size,)]


def test_every_edge_case_row_gets_a_prediction(spark, awkward_dir, as_at_scale):
    areas = predictions.predict_area(spark, awkward_dir).collect()
    assert {row.predicted_area for row in areas} <= {"A", "B"}
    codes = predictions.predict_act_code(spark, awkward_dir).collect()
    assert {row.predicted_code for row in codes} <= {"a", "B", "c", ""}
    sizes = predictions.predict_document_size(spark, awkward_dir).collect()
    assert all(0 <= row.predicted_bytes < math.inf for row in sizes)
