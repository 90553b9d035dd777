"""Tests for scoring and explaining saved forests via full broadcast, tree groups and joins."""

import math
from collections import Counter

import numpy as np
import pytest

from gradewood import forest
from gradewood.operators.features import filter_usable
from gradewood.operators.scoring import score
from gradewood.plans import scoring, scoring_sql, updates, updates_sql
from gradewood.schema import FEATURES, STORED_CLASSES
from gradewood.sources.catalog import ForestCatalog, NoUsableModelError
from gradewood.sources.folders import materialise
from gradewood.sources.tables import read_table
from tests import by_hand, made_up
from tests.compare import assert_matches_sql, assert_rows, get_physical_plan


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        pytest.param(scoring.forest_score, scoring_sql.FOREST_SCORE, id="votes"),
        pytest.param(
            scoring.forest_size_curve, scoring_sql.FOREST_SIZE_CURVE, id="cuts"
        ),
        pytest.param(
            scoring.holdout_eval, scoring_sql.HOLDOUT_EVAL, id="several forests"
        ),
        pytest.param(
            scoring.partial_dependence, scoring_sql.PARTIAL_DEPENDENCE, id="dependence"
        ),
        pytest.param(
            scoring.prediction_contributions,
            scoring_sql.PREDICTION_CONTRIBUTIONS,
            id="credits",
        ),
        pytest.param(
            updates.stream_score, updates_sql.STREAM_SCORE, id="incomplete rows"
        ),
    ],
)
def test_forest_over_broadcast_limit_matches_reference_sql(
    spark, awkward_dir, monkeypatch, query, sql
):
    """The largest tree alone exceeds the broadcast limit; the others are broadcast in groups."""
    nodes = made_up.make_model_tables()["model_nodes"]
    max_nodes = max(
        Counter((node["model_id"], node["tree_no"]) for node in nodes).values()
    )
    monkeypatch.setattr(
        forest, "MAX_BROADCAST_BYTES", max_nodes * (STORED_CLASSES + 4) * 8 - 1
    )
    groups = ForestCatalog.read(spark, awkward_dir).newest().groups.values()
    assert {group.is_broadcastable for group in groups} == {True, False}
    assert_matches_sql(query(spark, awkward_dir), sql, awkward_dir)


def test_tree_levels_over_broadcast_limit_match_reference(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr(forest, "MAX_BROADCAST_BYTES", 500)
    model = ForestCatalog.read(spark, awkward_dir).newest().first_trees(2)
    rows = score(
        filter_usable(read_table(spark, awkward_dir, "test_samples")), model
    ).collect()
    assert [row.prediction for row in rows] == list(
        map(by_hand.make_reference_predictor(model), rows)
    )


def test_tree_groups_do_not_shuffle_or_duplicate_rows(spark, awkward_dir, monkeypatch):
    monkeypatch.setattr(forest, "MAX_BROADCAST_BYTES", 20_000)
    materialise_calls = []

    def record_and_materialise(df):
        materialise_calls.append((get_physical_plan(df), df.count()))
        return materialise(df)

    monkeypatch.setattr(
        "gradewood.operators.scoring.materialise", record_and_materialise
    )
    model = ForestCatalog.read(spark, awkward_dir).newest()
    samples_df = read_table(spark, awkward_dir, "test_samples")
    scored_df = score(samples_df, model)
    assert (
        1 < len(model.groups) == len(materialise_calls) + 1 < model.size.num_trees / 2
    )
    for plan, count in [
        *materialise_calls,
        (get_physical_plan(scored_df), scored_df.count()),
    ]:
        assert "Exchange" not in plan and count == samples_df.count()
    for name in ("forest_score", "forest_size_curve", "prediction_contributions"):
        result_df = getattr(scoring, name)(spark, awkward_dir)
        assert_matches_sql(result_df, getattr(scoring_sql, name.upper()), awkward_dir)


def test_catalog_orders_by_time_then_id_and_skips_models_without_nodes(
    spark, awkward_dir
):
    catalog = ForestCatalog.read(spark, awkward_dir)
    assert [model.model_id for model in catalog.forests()] == [7, 5, 3]
    with pytest.raises(NoUsableModelError):
        catalog.get(9)


def test_scoring_fails_and_comparisons_are_empty_without_nodes(spark, tmp_path):
    data_dir = made_up.write_tables(
        tmp_path, made_up.make_edge_case_tables() | {"model_nodes": []}
    )
    with pytest.raises(NoUsableModelError, match="No saved model has nodes"):
        scoring.score_job(spark, data_dir)
    for query in (
        scoring.model_disagreement,
        scoring.holdout_eval,
        scoring.metrics_text,
        scoring.sampled_accuracy,
        scoring.feature_importance,
    ):
        assert query(spark, data_dir).collect() == []


def test_permuted_accuracy_approximates_mean_over_all_pairs(spark, tmp_path):
    data_dir = made_up.write_tables(tmp_path, made_up.make_model_tables())
    predict = by_hand.make_reference_predictor(
        ForestCatalog.read(spark, data_dir).newest()
    )
    rows = [
        row | {"quality": predict(row)}
        for row in made_up.make_clean_samples(1200, seed=8)
    ]
    invalid_overrides = [
        {"sample_id": -1, "ph": math.nan},
        {"sample_id": -2, "quality": None},
    ]
    validation_rows = rows + [rows[0] | override for override in invalid_overrides]
    made_up.write_table(
        tmp_path / "validation_samples.parquet", "validation_samples", validation_rows
    )

    importances = {
        row.feature: row
        for row in scoring.permutation_importance(spark, data_dir).collect()
    }
    assert {(row.row_count, row.base_accuracy) for row in importances.values()} == {
        (len(rows), 1)
    }
    for name in ("alcohol", "volatile_acidity"):
        values, counts = np.unique([row[name] for row in rows], return_counts=True)
        accuracies = [
            np.mean([predict(r | {name: v}) == r["quality"] for r in rows])
            for v in values
        ]
        expected = pytest.approx(
            np.average(accuracies, weights=counts), abs=2 / math.sqrt(len(rows))
        )
        assert (
            importances[name].shuffled_accuracy == expected
            and importances[name].accuracy_drop > 0.1
        )
    informative_features = {
        name for name in FEATURES if importances[name].accuracy_drop
    }
    assert informative_features == {"alcohol", "volatile_acidity"}
    assert_rows(scoring.permutation_importance(spark, data_dir), importances.values())


@pytest.mark.parametrize("sample_rows", [2000, 10_000])
def test_sampled_accuracy_samples_duplicates_independently(
    spark, tmp_path, monkeypatch, sample_rows
):
    monkeypatch.setattr(scoring, "ACCURACY_SAMPLE_ROWS", sample_rows)
    rows = (
        made_up.make_clean_samples(4000, seed=9)
        + made_up.make_edge_case_tables()["test_samples"]
    )
    rows += [rows[0] | {"sample_id": -1, "quality": 0.0}] * 3000
    data_dir = made_up.write_tables(
        tmp_path, made_up.make_model_tables() | {"test_samples": rows}
    )
    labelled_rows = filter_usable(read_table(spark, data_dir, "test_samples")).collect()

    estimates = {
        row.model_id: row for row in scoring.sampled_accuracy(spark, data_dir).collect()
    }
    for model in ForestCatalog.read(spark, data_dir).forests():
        predict, estimate = by_hand.make_reference_predictor(model), estimates.pop(
            model.model_id
        )
        accuracy = np.mean([predict(row) == row.label for row in labelled_rows])
        tolerance = 0.025 if sample_rows < len(labelled_rows) else 1e-12
        assert estimate.total_rows == len(labelled_rows)
        assert estimate.sampled_rows == min(sample_rows, len(labelled_rows))
        assert estimate.accuracy_estimate == pytest.approx(accuracy, abs=tolerance)
    assert not estimates


def test_empty_input_returns_no_estimates(spark, empty_dir):
    assert scoring.sampled_accuracy(spark, empty_dir).collect() == []
    assert scoring.permutation_importance(spark, empty_dir).collect() == []
