"""Score samples with random forest models.

A forest within the size limit is broadcast and applied to Arrow batches in each partition, without
a shuffle. A larger forest is scored the same way, one tree group at a time. Rows with a missing or
non-finite feature value get null outputs.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradewood.forest import Forest, ForestSizeParams, can_broadcast_nodes, argmax_class
from gradewood.functions.arrow import (
    matrix_to_list_array,
    columns_to_matrix,
    find_equal_row_runs,
)
from gradewood.functions.samples import (
    is_complete,
    is_correct_prediction,
    valid_label_or_null,
    row_count,
)
from gradewood.functions.trees import Trees, argmax_classes
from gradewood.operators.join_walk import sum_along_paths
from gradewood.sources.folders import materialise

OUTPUT_TYPES = {
    "raw_prediction": "array<double>",
    "probability": "array<double>",
    "prediction": "double",
    "confidence": "double",
}
DISAGREEMENT_SCHEMA = (
    "old_prediction double, new_prediction double, row_count bigint, graded_rows bigint, "
    "old_correct bigint, new_correct bigint"
)


class TreeAggregator(NamedTuple):
    """Per-row values summed across trees, defined for both broadcast and join-based traversal.

    Attributes:
        of_batch: computes the sums for a tree group on one batch; see :func:`forest_column`.
        of_visit: SQL expressions for each visited node's contribution; see :func:`sum_along_paths`.
    """

    of_batch: Callable[..., np.ndarray]
    of_visit: Sequence[str]


def forest_column(
    forest: Forest,
    batch_fn: Callable[..., Mapping[str, np.ndarray]],
    fields: Mapping[str, str],
    extra_cols: Sequence[str] = (),
) -> Column:
    """Return a struct column of ``fields`` computed by ``batch_fn`` in an Arrow UDF.

    ``batch_fn`` receives the trees, the standardised feature batch and the values of any
    ``extra_cols``, which must be double columns.
    """
    broadcast_trees = forest.broadcast
    scaler = forest.scaler
    num_features = len(forest.features)

    @F.arrow_udf(", ".join(f"{name} {data_type}" for name, data_type in fields.items()))
    def apply_forest(*columns: pa.Array) -> pa.Array:
        inputs = columns_to_matrix(columns)
        null_mask = pa.array(~np.isfinite(inputs).all(axis=1))
        # Consecutive duplicates compress well, so an input split can hold a very large number of
        # them. Score each run of duplicates only once.
        deduplicated, run_index = find_equal_row_runs(inputs)
        z = scaler.matrix(deduplicated[:, :num_features])
        results = batch_fn(
            Trees(*broadcast_trees.value), z, *deduplicated[:, num_features:].T
        )
        values = [results[name][run_index] for name in fields]
        arrays = [
            matrix_to_list_array(v) if v.ndim == 2 else pa.array(v) for v in values
        ]
        return pa.StructArray.from_arrays(arrays, list(fields), mask=null_mask)

    return apply_forest(*forest.features, *extra_cols)


def sum_over_tree_groups(
    df: DataFrame,
    forest: Forest,
    make_aggregator: Callable[[int], TreeAggregator],
    extra_cols: Sequence[str] = (),
) -> DataFrame:
    """Add the ``_sums`` array column for a forest of any size, using one pass per tree group.

    Rows and partial sums are materialised between passes, so a task holds one group at a time.

    Args:
        make_aggregator: returns the aggregator for a group, given the index of its first tree.
    """
    for first_tree, group in forest.groups.items():
        if first_tree:
            df = _with_sums(
                materialise(df), group, make_aggregator(first_tree), extra_cols, "_more"
            )
            df = df.withColumn(
                "_sums", F.zip_with("_sums", "_more", lambda a, b: a + b)
            )
            df = df.drop("_more")
        else:
            df = _with_sums(df, group, make_aggregator(first_tree), extra_cols, "_sums")
    return df


def score_batch(trees: Trees, z: np.ndarray) -> dict[str, np.ndarray]:
    """Compute every output in ``OUTPUT_TYPES`` for one standardised batch."""
    votes = trees.votes(z)
    probability = votes / trees.num_trees
    prediction = argmax_classes(probability)
    return {
        "raw_prediction": votes,
        "probability": probability,
        "prediction": prediction.astype(float),
        "confidence": probability[np.arange(len(z)), prediction],
    }


def score(
    df: DataFrame, forest: Forest, output_cols: Sequence[str] = ("prediction",)
) -> DataFrame:
    """Score the rows with a forest and add the requested output columns.

    ``raw_prediction`` is the sum of the class probabilities at the leaves reached, and
    ``probability`` is their mean. ``prediction`` is the most probable class (the lowest on ties)
    and ``confidence`` is its probability.
    """
    return _with_score(df, forest, output_cols).select(
        *df.columns, *[f"_score.{name}" for name in output_cols]
    )


def with_prediction_columns(df: DataFrame, forests: Mapping[str, Forest]) -> DataFrame:
    """Add one prediction column per forest, named after its key in ``forests``."""
    for name, forest in forests.items():
        scored_df = _with_score(df, forest, ["prediction"])
        df = scored_df.withColumn(name, F.col("_score.prediction")).drop("_score")
    return df


def predict_with_each_forest(df: DataFrame, forests: Sequence[Forest]) -> DataFrame:
    """Return one row per input row and forest, with ``model_id`` and ``prediction`` columns.

    Forests that fit within the broadcast limit together are scored in a single pass.
    """
    if not forests:
        return df.selectExpr("*", "0L AS model_id", "0D AS prediction").filter(
            F.lit(False)
        )
    prediction_dfs = []
    for batch in _batch_forests_by_size(forests):
        wide_df = with_prediction_columns(
            df, {f"_by_{i}": forest for i, forest in enumerate(batch)}
        )
        stack_args = ", ".join(
            f"{forest.model_id}L, _by_{i}" for i, forest in enumerate(batch)
        )
        unpivot_expr = f"stack({len(batch)}, {stack_args}) AS (model_id, prediction)"
        prediction_dfs.append(wide_df.selectExpr(*df.columns, unpivot_expr))
    return reduce(DataFrame.union, prediction_dfs)


def predict_with_truncated_forests(
    df: DataFrame, forest: Forest, sizes: Sequence[ForestSizeParams]
) -> DataFrame:
    """Return one prediction per input row and size, using the forest truncated to that size.

    A truncated forest uses the first ``num_trees`` trees and stops after ``max_depth`` splits.
    """
    size_limits = [tuple(size) for size in sizes]
    num_classes = forest.num_classes
    tree_counts = [
        min(num_trees, forest.size.num_trees) for num_trees, _ in size_limits
    ]

    def predict(trees: Trees, z: np.ndarray) -> dict[str, np.ndarray]:
        predictions = [
            argmax_classes(votes / n)
            for votes, n in zip(trees.cut_votes(z, size_limits), tree_counts)
        ]
        return {"predictions": np.column_stack(predictions).astype(float)}

    if forest.is_broadcastable:
        result = forest_column(forest, predict, {"predictions": "array<double>"})
        predicted_df = df.withColumn("_predictions", result["predictions"])
    else:
        votes_df = sum_over_tree_groups(
            df,
            forest,
            lambda first_tree: _truncated_vote_aggregator(
                size_limits, num_classes, first_tree
            ),
        )
        predictions = [
            argmax_class(
                f"transform(slice(_sums, {i * num_classes + 1}, {num_classes}), v -> v / {n})"
            )
            for i, n in enumerate(tree_counts)
        ]
        predicted_df = votes_df.withColumn("_predictions", F.array(*predictions))
    stack_args = ", ".join(
        f"{t}, {d}, _predictions[{i}]" for i, (t, d) in enumerate(size_limits)
    )
    unpivot_expr = (
        f"stack({len(size_limits)}, {stack_args}) AS (num_trees, max_depth, prediction)"
    )
    return predicted_df.selectExpr(*df.columns, unpivot_expr)


def compare_predictions(
    samples_df: DataFrame, old_forest: Forest, new_forest: Forest
) -> DataFrame:
    """Count rows and each forest's correct predictions per (old, new) prediction pair."""
    complete_df = samples_df.filter(is_complete()).withColumn(
        "label", valid_label_or_null()
    )
    predicted_df = with_prediction_columns(
        complete_df, {"old_prediction": old_forest, "new_prediction": new_forest}
    )
    return predicted_df.groupBy("old_prediction", "new_prediction").agg(
        row_count(),
        F.count("label").alias("graded_rows"),
        F.count_if(is_correct_prediction("old_prediction")).alias("old_correct"),
        F.count_if(is_correct_prediction("new_prediction")).alias("new_correct"),
    )


def _with_score(df: DataFrame, forest: Forest, output_cols: Sequence[str]) -> DataFrame:
    if forest.is_broadcastable:
        fields = {name: OUTPUT_TYPES[name] for name in output_cols}
        return df.withColumn("_score", forest_column(forest, score_batch, fields))
    leaf_vote_exprs = [
        f"if(is_leaf, shares[{label}], 0)" for label in range(forest.num_classes)
    ]
    votes_df = sum_over_tree_groups(
        df, forest, lambda _: TreeAggregator(Trees.votes, leaf_vote_exprs)
    )
    probability = f"transform(_sums, v -> v / {forest.size.num_trees})"
    prediction = argmax_class(probability)
    score_struct = F.struct(
        F.col("_sums").alias("raw_prediction"),
        F.expr(probability).alias("probability"),
        prediction.alias("prediction"),
        F.get(F.expr(probability), prediction.cast("int")).alias("confidence"),
    )
    return votes_df.withColumn("_score", score_struct).drop("_sums")


def _with_sums(
    df: DataFrame,
    group: Forest,
    aggregator: TreeAggregator,
    extra_cols: Sequence[str],
    output_col: str,
) -> DataFrame:
    if not group.is_broadcastable:
        return sum_along_paths(df, group, aggregator.of_visit, extra_cols, output_col)
    fields = {"sums": "array<double>"}
    result = forest_column(
        group, lambda *args: {"sums": aggregator.of_batch(*args)}, fields, extra_cols
    )
    return df.withColumn(output_col, result["sums"])


def _truncated_vote_aggregator(
    size_limits: Sequence[tuple[int, int]], num_classes: int, first_tree: int
) -> TreeAggregator:
    """Build an aggregator that concatenates a tree group's votes for each size limit."""
    group_limits = [(num_trees - first_tree, depth) for num_trees, depth in size_limits]
    stop_conditions = [
        f"{trees} > 0 AND (depth = {d} OR depth < {d} AND is_leaf)"
        for trees, d in group_limits
    ]
    return TreeAggregator(
        lambda trees, z: np.hstack(trees.cut_votes(z, group_limits)),
        [
            f"if({condition}, shares[{label}], 0)"
            for condition in stop_conditions
            for label in range(num_classes)
        ],
    )


def _batch_forests_by_size(forests: Sequence[Forest]) -> list[list[Forest]]:
    max_classes = max(forest.num_classes for forest in forests)
    batches = [[forests[0]]]
    for forest in forests[1:]:
        if can_broadcast_nodes(
            sum(member.node_bound for member in [*batches[-1], forest]), max_classes
        ):
            batches[-1].append(forest)
        else:
            batches.append([forest])
    return batches
