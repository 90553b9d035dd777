"""Tests for metrics, confidence intervals and temperature scaling against slower references."""

import numpy as np
import pytest
from pyspark.ml.evaluation import MulticlassClassificationEvaluator

from gradewood.operators import metrics
from gradewood.operators.temperature import fit_temperature
from gradewood.plans import evaluation
from gradewood.plans.inputs import prediction_log
from gradewood.sources.tables import create_local_df
from tests.by_hand import weighted_f1
from tests.compare import assert_rows

# A confusion matrix with known metrics, as (label, prediction, row_count). Three of its labels are
# never predicted.
KNOWN_MATRIX = [
    (3, 6.0, 1),
    (4, 5.0, 1),
    (4, 6.0, 1),
    (5, 5.0, 47),
    (5, 6.0, 15),
    (5, 7.0, 4),
    (6, 5.0, 21),
    (6, 6.0, 35),
    (6, 7.0, 9),
    (7, 5.0, 4),
    (7, 6.0, 9),
    (7, 7.0, 9),
    (8, 6.0, 2),
    (8, 7.0, 2),
]


def test_weighted_scores_match_known_values(spark):
    confusion_df = create_local_df(
        spark, KNOWN_MATRIX, "label int, prediction double, row_count bigint"
    )
    scores_df = metrics.weighted_scores(confusion_df).select(
        "row_count", "correct_rows", *metrics.SCORES
    )
    expected = (160, 91, 0.5549291511084611, 0.56875, 0.5428391362252664, 0.56875)
    assert tuple(scores_df.first()) == pytest.approx(expected, abs=1e-15)


def test_metrics_match_mllib(spark, small_dir):
    df = metrics.filter_evaluable(prediction_log(spark, small_dir)).select(
        "label", "prediction"
    )
    metric_names = ["f1", "accuracy", "weightedPrecision", "weightedRecall"]
    expected = [
        MulticlassClassificationEvaluator(metricName=name).evaluate(df)
        for name in metric_names
    ]
    assert_rows(metrics.evaluate(df).select(*metrics.SCORES), [expected])


@pytest.mark.parametrize("tables", ["small_dir", "awkward_dir"])
def test_f1_interval_matches_row_level_bootstrap(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    rng = np.random.default_rng(7)
    log_pdf = metrics.filter_evaluable(prediction_log(spark, data_dir)).toPandas()
    intervals = evaluation.f1_bootstrap_interval(spark, data_dir).collect()
    assert {row.model_tag for row in intervals} == set(log_pdf.model_tag)
    for row in intervals:
        pairs = log_pdf[log_pdf.model_tag == row.model_tag][
            ["label", "prediction"]
        ].to_numpy()
        bootstrap_scores = [
            weighted_f1(rng.choice(pairs, len(pairs))) for _ in range(2000)
        ]
        low, high = np.quantile(bootstrap_scores, [0.025, 0.975])
        assert (row.row_count, row.f1) == (
            len(pairs),
            pytest.approx(weighted_f1(pairs)),
        )
        tolerance = 0.1 * (high - low) + 1e-9
        assert (row.f1_low, row.f1_high) == pytest.approx((low, high), abs=tolerance)
    assert_rows(evaluation.f1_bootstrap_interval(spark, data_dir), intervals)


def reference_log_loss(rows, temperature: float) -> float:
    weights = np.array([row.probability for row in rows]) ** (1 / temperature)
    true_class_weights = weights[np.arange(len(rows)), [row.label for row in rows]]
    return -np.log(true_class_weights / weights.sum(axis=1)).mean()


def reference_min_log_loss(rows) -> float:
    low, high = 0.05, 20.0
    for _ in range(80):
        a, b = (2 * low + high) / 3, (low + 2 * high) / 3
        low, high = (
            (low, b)
            if reference_log_loss(rows, a) <= reference_log_loss(rows, b)
            else (a, high)
        )
    return low


@pytest.mark.parametrize("tables", ["small_dir", "awkward_dir"])
def test_temperature_matches_ternary_search(spark, request, settings, tables):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": 50})
    data_dir = request.getfixturevalue(tables)
    log_rows = prediction_log(spark, data_dir).where("label BETWEEN 0 AND 8").collect()
    log_rows = [
        row for row in log_rows if row.probability and row.probability[row.label] > 0
    ]
    fits = evaluation.temperature_calibration(spark, data_dir).collect()
    assert {fit.model_tag for fit in fits} == {row.model_tag for row in log_rows}
    for fit in fits:
        rows = [row for row in log_rows if row.model_tag == fit.model_tag]
        best_temperature = (
            1 if fit.model_tag == "perfect" else reference_min_log_loss(rows)
        )
        assert (fit.row_count, fit.temperature) == (
            len(rows),
            pytest.approx(best_temperature, rel=1e-6),
        )
        assert fit.loss_before == pytest.approx(reference_log_loss(rows, 1), abs=1e-12)
        assert fit.loss_after == pytest.approx(
            reference_log_loss(rows, best_temperature), abs=1e-10
        )


def test_temperature_is_clamped_and_defaults_to_one_for_flat_loss(spark):
    rows = [
        ("right", 0, [0.99, 0.01, 0]),
        ("wrong", 1, [0.9, 0.1, 0]),
        ("flat", 1, [0.5, 0.5, 0]),
    ]
    log_df = create_local_df(
        spark, rows, "tag string, label int, probability array<double>"
    )
    fits_df = fit_temperature(log_df, "tag").select("tag", "temperature")
    assert_rows(fits_df, [("right", 0.05), ("wrong", 20.0), ("flat", 1.0)])


def test_empty_log_returns_no_intervals_or_temperatures(spark, empty_dir):
    assert evaluation.f1_bootstrap_interval(spark, empty_dir).collect() == []
    assert evaluation.temperature_calibration(spark, empty_dir).collect() == []
