"""Tests for the physical plan properties that queries need to scale to large tables."""

import re

import pytest
from gradewood.operators.scoring import score
from gradewood.plans import deliveries, evaluation, samples, scoring
from gradewood.sources.tables import read_table
from tests.compare import get_physical_plan


@pytest.mark.parametrize(
    ("query", "columns"),
    [
        (evaluation.weighted_metrics, "model_tag:string,label:int,prediction:double"),
        (samples.class_distribution, "quality:double"),
        (samples.label_cast, "sample_id:bigint,quality:double"),
    ],
)
def test_scan_prunes_unused_columns(spark, small_dir, query, columns):
    plan = get_physical_plan(query(spark, small_dir))
    assert set(re.findall("ReadSchema: struct<(.*)>", plan)) == {columns}


def test_header_audit_pushes_down_first_line_filter(spark, small_dir):
    assert "EqualTo(line_no,1)" in get_physical_plan(
        deliveries.csv_header_audit(spark, small_dir)
    )


def test_sample_predictions_avoids_global_sort(spark, small_dir):
    plan = get_physical_plan(scoring.sample_predictions(spark, small_dir))
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan
    assert "LessThanOrEqual(sample_id" in plan


def test_confident_misses_applies_partial_limit_before_shuffle(spark, small_dir):
    plan = get_physical_plan(evaluation.confident_misses(spark, small_dir))
    assert plan.index("20, Partial") < plan.index("hashpartitioning")
