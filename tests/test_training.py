"""Tests for training forests and the linear baseline."""

import math

import numpy as np
import pytest
from gradewood.forest import ForestSizeParams
from gradewood.operators.baseline import fit_linear
from gradewood.operators.features import with_fold
from gradewood.operators.scoring import score
from gradewood.plans.inputs import read_usable_training, read_usable_validation
from gradewood.schema import FEATURES

FOREST_SIZE = ForestSizeParams(num_trees=8, max_depth=4)
OUTPUT_COLUMNS = ["probability", "prediction"]


@pytest.fixture(scope="module")
def labelled(spark, small_dir):
    return read_usable_training(spark, small_dir)


@pytest.fixture(scope="module")
def unseen(spark, medium_dir):
    return read_usable_validation(spark, medium_dir).select("sample_id", *FEATURES)


def test_baseline_log_odds_are_linear_in_features(spark, awkward_dir):
    training_df = read_usable_training(spark, awkward_dir)
    scored_rows = (
        fit_linear(training_df).score(training_df.filter("density < 10")).collect()
    )
    assert all(
        len(row.probability) == 100 and row.probability[50] == 0 for row in scored_rows
    )
    log_odds = [
        math.log(row.probability[5] / row.probability[6]) for row in scored_rows
    ]
    design_matrix = np.array(
        [[1, *(row[name] for name in FEATURES)] for row in scored_rows]
    )
    assert design_matrix @ np.linalg.lstsq(design_matrix, log_odds)[0] == pytest.approx(
        log_odds, abs=1e-8
    )
