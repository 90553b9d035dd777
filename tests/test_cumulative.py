"""Tests that running totals are unchanged when groups are partitioned into slices."""

import pytest

from gradewood.operators import cumulative
from gradewood.plans import evaluation, evaluation_sql, samples, samples_sql
from tests.compare import assert_matches_sql, assert_rows


@pytest.fixture(autouse=True)
def many_slices(monkeypatch, settings):
    monkeypatch.setattr(cumulative, "MAX_UNSLICED_VALUES", 1)
    settings({"spark.sql.adaptive.coalescePartitions.enabled": False})


def test_large_group_is_sliced_and_accumulated_in_order(spark):
    rows = [(int(value % 10 == 0), float(value), value % 4) for value in range(300)]
    counts_df = spark.createDataFrame(rows, "kind int, value double, n bigint")
    totals_df = cumulative.running_totals(counts_df, ["kind"], ["n"])

    def compute_expected_row(kind, value, _):
        group = [(v, n) for k, v, n in rows if k == kind]
        next_value = min((v for v, _ in group if v > value), default=None)
        return (
            kind,
            value,
            sum(n for v, n in group if v <= value),
            sum(n for _, n in group),
            next_value,
        )

    expected = [compute_expected_row(*row) for row in rows]
    assert_rows(
        totals_df.select("kind", "value", "n_up_to", "n_total", "next_value"), expected
    )
    assert (
        max(row["count"] for row in totals_df.groupBy("slice_no").count().collect())
        < 60
    )


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        pytest.param(
            samples.class_feature_profile,
            samples_sql.CLASS_FEATURE_PROFILE,
            id="median",
        ),
        pytest.param(samples.feature_drift, samples_sql.FEATURE_DRIFT, id="deciles"),
        pytest.param(samples.best_gini_splits, samples_sql.BEST_GINI_SPLITS, id="cuts"),
        pytest.param(samples.gini_tree_grow, samples_sql.GINI_TREE_GROW, id="tree"),
        pytest.param(
            evaluation.class_roc_auc, evaluation_sql.CLASS_ROC_AUC, id="areas"
        ),
    ],
)
def test_sliced_query_matches_reference_sql(spark, awkward_dir, query, sql):
    assert_matches_sql(query(spark, awkward_dir), sql, awkward_dir)
