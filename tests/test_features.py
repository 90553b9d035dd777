"""Tests for feature assembly, fold assignment, sampling and binning."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.errors import SparkRuntimeException

from gradewood.cluster import has_at_most_rows
from gradewood.functions.scaler import Scaler
from gradewood.operators import features
from gradewood.operators.sampling import draw_sample, take_lowest_by_key
from gradewood.plans import samples
from gradewood.plans.inputs import read_usable_training
from gradewood.schema import FEATURES
from gradewood.sources.tables import create_local_df
from tests.compare import assert_rows


def test_assemble_skips_keeps_or_raises_on_invalid_values(spark):
    df = create_local_df(
        spark, [(0.0, 1.0), (None, 1.0), (math.inf, 1.0)], "a double, b double"
    )

    def collect_vectors(input_df, mode):
        return [
            row[-1] for row in features.assemble(input_df, mode, ["a", "b"]).collect()
        ]

    assert (
        collect_vectors(df, "skip") == collect_vectors(df.limit(1), "error") == [[0, 1]]
    )
    assert_rows(
        collect_vectors(df, "keep"), [[0.0, 1.0], [math.nan, 1.0], [math.inf, 1.0]]
    )
    with pytest.raises(SparkRuntimeException, match='"a":null'):
        collect_vectors(df, "error")
    with pytest.raises(ValueError, match="on_invalid"):
        collect_vectors(df, "ignore")


@pytest.mark.parametrize("by_reciprocal", [False, True])
def test_column_and_matrix_scaling_match_exactly(spark, by_reciprocal):
    scaler = Scaler((0.1, -1e-7, 3.0), (0.3, 7e-5, 0.0), by_reciprocal)
    feature_matrix = np.random.default_rng(1).normal(size=(200, 3))
    df = create_local_df(spark, feature_matrix.tolist(), "a double, b double, c double")
    scaled = [row[0] for row in df.select(scaler.column(df.columns)).collect()]
    assert scaled == scaler.matrix(feature_matrix).tolist()


@pytest.mark.parametrize("step", [1, 3, 2**32])
def test_folds_are_balanced_regardless_of_id_pattern(spark, step):
    fold_counts_df = (
        features.with_fold(spark.range(0, 9000 * step, step), ["id"])
        .groupBy("fold")
        .count()
    )
    sizes = dict(map(tuple, fold_counts_df.collect()))
    assert sorted(sizes) == [0, 1, 2]
    assert all(abs(size - 3000) <= 2 * math.sqrt(9000) for size in sizes.values())


def test_fold_assignment_is_stable_after_filter_and_repartition(spark, awkward_dir):
    subset_df = (
        read_usable_training(spark, awkward_dir).where("alcohol > 5").repartition(5)
    )
    assignments = (
        features.with_fold(subset_df, ["sample_id"])
        .select("sample_id", "label", "fold")
        .collect()
    )
    assert assignments and set(assignments) < set(
        samples.kfold_assign(spark, awkward_dir).collect()
    )


def test_draw_sample_has_exact_size_and_is_uniform(spark):
    def draw_ids(total, num_partitions):
        df = spark.range(0, total, 1, num_partitions)
        return sorted(row.id for row in draw_sample(df, ["id"], 2000, total).collect())

    ids = draw_ids(200_000, 4)
    assert len(set(ids)) == 2000 and ids == draw_ids(200_000, 7)
    assert all(
        140 < count < 260 for count in Counter(i // 20_000 for i in ids).values()
    )
    assert draw_ids(50, 2) == list(range(50))


@pytest.mark.parametrize("ids", [(0, 1000, 1), (999, -1, -1)])
def test_take_lowest_by_key_is_independent_of_input_order(spark, ids):
    assert_rows(
        take_lowest_by_key(spark.range(*ids), "id", 3), [(0, 1), (1, 2), (2, 3)]
    )


@pytest.mark.parametrize("tables", ["medium_dir", "awkward_dir"])
def test_bin_edges_match_quantiles(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    training_pdf = read_usable_training(spark, data_dir).select(*FEATURES).toPandas()
    edges = samples.feature_bin_edges(spark, data_dir).collect()
    total = len(training_pdf)
    assert len(edges) == 31 * len(FEATURES)
    for feature, edge_no, edge, row_count in edges:
        values = training_pdf[feature]
        quantile = edge_no / 32
        assert row_count == total and (values == edge).any()
        assert (values < edge).sum() <= (quantile + 0.001) * total + 1
        assert (values <= edge).sum() >= (quantile - 0.001) * total - 1


def test_empty_input_returns_no_bin_edges(spark, empty_dir):
    assert samples.feature_bin_edges(spark, empty_dir).isEmpty()


def test_has_at_most_rows_is_exact_at_boundary(spark):
    assert has_at_most_rows(spark.range(100), 100) and not has_at_most_rows(
        spark.range(101), 100
    )
