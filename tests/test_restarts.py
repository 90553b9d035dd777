"""Tests that batch jobs give the same result for single, incremental, repeated and resumed runs."""

import pytest
from gradewood.jobs.upserts import CurrentPredictions, GradedSamples
from gradewood.plans import updates_sql
from gradewood.schema import FEATURES
from gradewood.sources.catalog import ForestCatalog
from gradewood.sources.tables import read_table
from tests.compare import assert_matches_sql, assert_rows


@pytest.fixture
def table(spark, awkward_dir):
    return lambda name: read_table(spark, awkward_dir, name)


@pytest.fixture
def catalog(spark, awkward_dir):
    return ForestCatalog.read(spark, awkward_dir)


def test_grade_upsert_is_independent_of_arrival_order(
    spark, awkward_dir, table, tmp_path
):
    samples_df = table("test_samples")
    grades_df = table("late_grades")
    store = GradedSamples(spark, str(tmp_path))
    store.add_samples(samples_df.filter("sample_id < 20"))
    store.apply_grades(grades_df.filter("grade_id >= 40"))
    store.add_samples(samples_df)
    for _ in range(2):
        store.apply_grades(grades_df.filter("grade_id < 50"))

    current_df = store.table.read()
    outcome_df = current_df.select("sample_id", "quality", "grade_id", "outcome")
    assert_matches_sql(outcome_df, updates_sql.GRADE_UPSERT, awkward_dir)
    sample_columns = ["sample_id", *FEATURES]
    assert_rows(
        current_df.filter("outcome <> 'inserted'")[sample_columns],
        samples_df[sample_columns].distinct(),
    )
    assert (
        current_df.filter("outcome = 'inserted'")
        .dropna("all", subset=FEATURES)
        .isEmpty()
    )


def test_stored_samples_are_not_rescored(spark, awkward_dir, table, catalog, tmp_path):
    log_df = table("prediction_log")
    samples_df = table("test_samples")
    store = CurrentPredictions(spark, str(tmp_path))
    store.score_missing(samples_df.filter("sample_id < 300"), catalog.newest())
    store.merge_log(log_df.filter("prediction_id >= 200"))
    store.merge_log(log_df.filter("prediction_id < 250"))
    store.score_missing(samples_df, catalog.newest())
    store.score_missing(samples_df, catalog.get(3))
    current_df = store.table.read().drop("scored_at")
    assert_matches_sql(current_df, updates_sql.PREDICTION_UPSERT, awkward_dir)
