"""Tests on small synthetic tables with expected results computed by hand, independently of SQL."""

from datetime import date, timedelta
from math import log, nan, sqrt

import pytest

from gradewood.plans import evaluation, samples, scoring
from gradewood.schema import FEATURES
from tests import made_up
from tests.compare import assert_rows

DAY = made_up.MONTH_END
MARCH, APRIL = date(2024, 3, 1), date(2024, 4, 1)


def shares(**values_by_grade):
    return [float(values_by_grade.get(f"g{grade}", 0)) for grade in range(9)]


def make_node(node_no, counts, feature_no=-1, left_no=-1, right_no=-1):
    node = {
        "node_no": node_no,
        "feature_no": feature_no,
        "left_no": left_no,
        "right_no": right_no,
    }
    return node | {
        "model_id": 1,
        "tree_no": 0,
        "threshold": 0.0,
        "class_counts": counts,
    }


# Decision stump: P(grade 5) = 3/4 when alcohol <= 10, and P(grade 6) = 1 when alcohol > 10.
STUMP_TABLES = {
    "saved_models": [
        {"model_id": 1, "saved_at": DAY, "num_trees": 1, "max_depth": 1}
        | {"scaler_mean": [10.0] * 11, "scaler_std": [2.0] * 11}
    ],
    "model_nodes": [
        make_node(0, shares(g5=3, g6=5), feature_no=10, left_no=1, right_no=2),
        make_node(1, shares(g5=3, g6=1)),
        make_node(2, shares(g6=4)),
    ],
}


def make_wine_samples(alcohol_values, grades=None, **overrides):
    """Build sample rows whose measurements differ only in alcohol and grade."""
    return [
        dict.fromkeys(FEATURES, 1.0)
        | {"sample_id": i, "measured_at": DAY, "alcohol": alcohol, "quality": grade}
        | overrides
        for i, (alcohol, grade) in enumerate(
            zip(alcohol_values, grades or [5] * len(alcohol_values))
        )
    ]


def make_prediction_log(*rows):
    """Build prediction log rows from (label, prediction[, column overrides]) tuples."""
    return [
        {"prediction_id": i, "model_tag": "m", "sample_id": i, "scored_at": DAY}
        | {"label": label, "prediction": prediction}
        | dict(*overrides)
        for i, (label, prediction, *overrides) in enumerate(rows)
    ]


def make_grade_five_probability(probability):
    return {"probability": shares(g5=probability, g6=1 - probability)}


@pytest.fixture
def run(spark, tmp_path):
    return lambda query, **tables: query(
        spark, made_up.write_tables(tmp_path, STUMP_TABLES | tables)
    )


def test_roc_auc_counts_ties_as_half(run):
    predictions = make_prediction_log(
        (5, 5, make_grade_five_probability(0.9)),
        (5, 5, make_grade_five_probability(0.5)),
        (6, 5, make_grade_five_probability(0.5)),
        (6, 6, make_grade_five_probability(0.1)),
    )
    # Of the four positive-negative pairs, three are ranked correctly and one is tied.
    # The precision values are 1/1 and 2/3.
    expected = [("m", grade, 2, 2, 3.5 / 4, 5 / 6) for grade in (5, 6)]
    assert_rows(run(evaluation.class_roc_auc, prediction_log=predictions), expected)


def test_coverage_increases_as_confidence_threshold_decreases(run):
    predictions = make_prediction_log(
        (5, 5, make_grade_five_probability(0.92)),
        (6, 5, make_grade_five_probability(0.61)),
        (5, 5, make_grade_five_probability(0.62)),
        (5, 5, make_grade_five_probability(0.63)),
    )
    expected = [("m", 0.9, 1, 0.25, 1.0), ("m", 0.6, 4, 1.0, 0.75)]
    assert_rows(
        run(evaluation.confidence_coverage, prediction_log=predictions), expected
    )


def test_rolling_window_spans_28_days(run):
    days = [{"scored_at": DAY + timedelta(days=offset)} for offset in (0, 27, 28)]
    predictions = make_prediction_log((5, 5, days[0]), (5, 6, days[1]), (6, 6, days[2]))
    expected = [
        ("m", date(2024, 3, 31), 1, 1.0, 1.0),
        ("m", date(2024, 4, 27), 2, 0.5, 2 / 3),
        ("m", date(2024, 4, 28), 2, 0.5, 1 / 3),
    ]
    assert_rows(run(evaluation.rolling_metrics, prediction_log=predictions), expected)


def test_grade_distance_metrics_and_quadratic_weighted_kappa(run):
    # The errors are 0, 1 and -2. Squared differences over all nine label-prediction pairs sum to 9.
    result_df = run(
        evaluation.grade_distance_metrics,
        prediction_log=make_prediction_log((6, 6), (6, 7), (7, 5)),
    )
    assert_rows(
        result_df, [("m", 3, -1 / 3, 1.0, sqrt(5 / 3), 2 / 3, 1 - (5 / 3) / (9 / 9))]
    )


def test_regraded_metrics_reflect_corrected_and_withdrawn_grades(run):
    late_grades = [
        {
            "grade_id": sample_id,
            "sample_id": sample_id,
            "quality": quality,
            "graded_at": DAY,
        }
        for sample_id, quality in [(1, 6.0), (2, None)]
    ]
    predictions = make_prediction_log((5, 5), (5, 6), (5, 6))
    result_df = run(
        evaluation.regraded_metrics, prediction_log=predictions, late_grades=late_grades
    )
    assert_rows(
        result_df, [("m", "logged", 3, 1 / 3, 0.5), ("m", "current", 2, 1.0, 1.0)]
    )


def test_best_gini_split_and_resulting_tree(run):
    rows = make_wine_samples([1, 2, 3, 4, 5], [5, 5, 6, 6, 5])
    # Splitting at 2.5 gives a pure two-row child and a three-row child with Gini impurity 4/9.
    splits_df = run(samples.best_gini_splits, training_samples=rows)
    assert_rows(splits_df, [("alcohol", 2.5, 4 / 15, 2, 3)])
    expected = [
        (1, 0, 5, 12 / 25, 5.0, "alcohol", 2.5),
        (2, 1, 2, 0.0, 5.0, None, None),
        (3, 1, 3, 4 / 9, 6.0, "alcohol", 4.5),
        (6, 2, 2, 0.0, 6.0, None, None),
        (7, 2, 1, 0.0, 5.0, None, None),
    ]
    assert_rows(run(samples.gini_tree_grow, training_samples=rows), expected)


def test_detects_outer_bin_drift_and_misplaced_decimal_point(run):
    tables = {
        "training_samples": make_wine_samples(range(1, 11)),
        "test_samples": make_wine_samples([1, 500]),
    }
    expected_psi = 2 * (0.5 - 0.1) * log(5) + 8 * (0.0001 - 0.1) * log(0.001)
    drift_df = run(samples.feature_drift, **tables).filter("stability_index > 0")
    assert_rows(drift_df, [("alcohol", MARCH, 2, expected_psi)])
    assert_rows(
        run(samples.suspect_readings, **tables), [(1, "alcohol", 500.0, 5.0, 2)]
    )


@pytest.mark.parametrize("huge", [1e200, 1.7e308])
def test_correlation_does_not_overflow_on_extreme_values(run, huge):
    result_df = run(
        samples.feature_correlation,
        training_samples=make_wine_samples([huge, 2, 3, 4], [1, 5, 4, 6]),
    )
    # The readings effectively scale to (1, 0, 0, 0), whose co-moment with the labels is -3.
    expected = [("alcohol", "label", 4, -3 / sqrt(0.75 * 14))]
    assert_rows(result_df.dropna(), expected)


def test_partial_dependence_increases_above_split_threshold(run):
    result_df = run(
        scoring.partial_dependence, validation_samples=make_wine_samples([9, 11])
    )
    expected = [
        ("alcohol", z, 10.0 + 2 * z, 2, 5.25 if z <= 0 else 6.0) for z in range(-2, 3)
    ]
    assert_rows(result_df.filter("feature = 'alcohol'"), expected)
    assert {
        row.expected_grade for row in result_df.filter("feature <> 'alcohol'").collect()
    } == {5.625}


def test_only_split_feature_contributes_to_prediction(run):
    result_df = run(
        scoring.prediction_contributions, validation_samples=make_wine_samples([10, 11])
    )
    contributions = [0.0] * 10 + [3 / 8]
    assert_rows(
        result_df,
        [(0, 5.0, 0.75, 3 / 8, contributions), (1, 6.0, 1.0, 5 / 8, contributions)],
    )


def test_each_month_is_scored_independently(run):
    rows = make_wine_samples([9, 11], [5, 5]) + make_wine_samples(
        [11], [6], measured_at=DAY + timedelta(seconds=1)
    )
    expected = [(MARCH, 2, 0.5, 2 / 3), (APRIL, 1, 1.0, 1.0)]
    assert_rows(run(scoring.monthly_forest_scores, test_samples=rows), expected)


def test_imputes_missing_values_with_lower_median(run):
    tables = {
        "training_samples": make_wine_samples([8, 9, 12, 13, nan]),
        "test_samples": make_wine_samples([None, 11]) * 2,
    }
    expected = [
        (0, [1.0] * 10 + [9.0], 1, 5.0, 0.75),
        (1, [1.0] * 10 + [11.0], 0, 6.0, 1.0),
    ]
    assert_rows(run(scoring.impute_then_score, **tables), expected)
    unimputed_df = run(scoring.impute_then_score, test_samples=make_wine_samples([nan]))
    assert_rows(unimputed_df, [(0, [1.0] * 10 + [None], 1, None, None)])


def test_conformal_cutoff_is_second_smallest_of_19_validation_scores(run):
    validation_rows = make_wine_samples([9] * 19, [6] + [5] * 18)
    test_rows = make_wine_samples([9, 11, 11], [6, 6, None])
    result_df = run(
        scoring.conformal_grade_sets,
        validation_samples=validation_rows,
        test_samples=test_rows,
    )
    assert_rows(
        result_df, [(0, 0.75, [5], False), (1, 0.75, [6], True), (2, 0.75, [6], None)]
    )
    small_tables = {
        "validation_samples": validation_rows[:8],
        "test_samples": test_rows[:1],
    }
    assert_rows(
        run(scoring.conformal_grade_sets, **small_tables),
        [(0, 0.0, list(range(9)), True)],
    )
