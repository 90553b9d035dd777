"""Forest explainability: per-sample feature contributions and partial dependence."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradewood.forest import Forest
from gradewood.functions.arrow import columns_to_matrix
from gradewood.functions.samples import index_to_name
from gradewood.functions.scaler import Scaler
from gradewood.functions.trees import Trees
from gradewood.operators.scoring import (
    TreeAggregator,
    forest_column,
    score,
    score_batch,
    sum_over_tree_groups,
)
from gradewood.sources.folders import materialise

# Memory budget, in nodes times samples, for one chunk of the partial dependence computation.
_CELLS_PER_STEP = 2**26


def with_feature_contributions(rows: DataFrame, forest: Forest) -> DataFrame:
    """Add ``prediction`` and ``confidence``, decomposed into ``baseline`` and ``contributions``.

    The baseline is the predicted class's mean probability at the root nodes. Each split on the
    decision path attributes the change in that probability to the split feature.
    """

    def explain_batch(trees: Trees, z: np.ndarray) -> dict[str, np.ndarray]:
        scores = score_batch(trees, z)
        classes = scores["prediction"].astype(np.int64)
        return scores | {
            "baseline": trees.shares[: trees.num_trees].mean(axis=0)[classes],
            "contributions": trees.credits(z, classes) / trees.num_trees,
        }

    if not forest.is_broadcastable:
        return _contributions_by_tree_group(rows, forest)
    fields = dict.fromkeys(["prediction", "confidence", "baseline"], "double")
    explanation = forest_column(
        forest, explain_batch, fields | {"contributions": "array<double>"}
    )
    return rows.withColumn("_explanation", explanation).select(
        *rows.columns, "_explanation.*"
    )


def partial_dependence(
    complete_df: DataFrame, forest: Forest, z_values: Sequence[float]
) -> DataFrame:
    """Compute the mean ``expected_grade`` with one ``feature`` set to a ``z_value`` in every row."""
    sum_grades = (
        _grade_sums_by_leaf_conditions
        if forest.is_broadcastable
        else _grade_sums_by_scoring
    )
    totals = (
        sum_grades(complete_df.select(*forest.features), forest, z_values)
        .groupBy("feature_no", "z_no")
        .agg(F.sum("rows").alias("row_count"), F.sum("grade_sum").alias("grade_sum"))
    )
    mean, std, z_value = (
        F.get(F.lit(list(values)), index_col)
        for values, index_col in [
            (forest.scaler.mean, "feature_no"),
            (forest.scaler.std, "feature_no"),
            (z_values, "z_no"),
        ]
    )
    return totals.select(
        index_to_name("feature_no", forest.features).alias("feature"),
        z_value.alias("z_value"),
        (mean + z_value * std).alias("raw_value"),
        "row_count",
        (F.col("grade_sum") / F.col("row_count")).alias("expected_grade"),
    )


def _contributions_by_tree_group(rows: DataFrame, forest: Forest) -> DataFrame:
    """Predict with the whole forest, then sum each tree group's contributions to the prediction."""

    def sum_batch(trees: Trees, z: np.ndarray, prediction: np.ndarray) -> np.ndarray:
        classes = np.nan_to_num(prediction).astype(np.int64)
        baseline_sums = trees.shares[: trees.num_trees].sum(axis=0)[classes]
        return np.column_stack([baseline_sums, trees.credits(z, classes)])

    num_features = len(forest.features)
    num_trees = forest.size.num_trees
    delta = "shares[int(prediction)] - parent_shares[int(prediction)]"
    node_exprs = ["if(depth = 0, shares[int(prediction)], 0)"]
    node_exprs += [
        f"if(parent_feature_no = {n}, {delta}, 0)" for n in range(num_features)
    ]
    scored = materialise(score(rows, forest, ["prediction", "confidence"]))
    summed = sum_over_tree_groups(
        scored, forest, lambda _: TreeAggregator(sum_batch, node_exprs), ["prediction"]
    )
    return summed.selectExpr(
        *scored.columns,
        f"_sums[0] / {num_trees} AS baseline",
        f"transform(slice(_sums, 2, {num_features}), credit -> credit / {num_trees}) AS contributions",
    )


def _grade_sums_by_leaf_conditions(
    rows: DataFrame, forest: Forest, z_values: Sequence[float]
) -> DataFrame:
    """Sum expected grades without scoring the modified rows.

    A row with one feature replaced reaches a leaf if it meets the leaf's conditions on the other
    features and the new value meets those on that feature. So a task only counts, for each feature
    and leaf, the rows that meet the other conditions, and reuses the counts for every grid value.
    """
    broadcast_trees = forest.broadcast
    scaler = forest.scaler
    num_features = len(forest.features)
    grid = np.repeat(np.array(z_values, float)[:, None], num_features, axis=1)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = Trees(*broadcast_trees.value)
        feature_masks = np.eye(num_features, dtype=bool)
        grades = np.arange(trees.shares.shape[1])
        leaf_grades = trees.shares[trees.leaves()] @ grades / trees.num_trees
        chunk_size = 64 * max(1, _CELLS_PER_STEP // 64 // len(trees.left))
        leaf_counts, num_rows = np.zeros((num_features, len(leaf_grades))), 0
        for batch in batches:
            z = scaler.matrix(columns_to_matrix(batch.columns))
            num_rows += len(z)
            for start in range(0, len(z), chunk_size):
                for n, bits in enumerate(
                    trees.reach(z[start : start + chunk_size], feature_masks)
                ):
                    leaf_counts[n] += np.bitwise_count(bits).sum(axis=1)
        if not num_rows:
            return
        for n, bits in enumerate(trees.reach(grid, ~feature_masks)):
            grid_mask = np.unpackbits(
                bits.view(np.uint8), axis=1, count=len(grid), bitorder="little"
            )
            yield pa.RecordBatch.from_pylist(
                [
                    {
                        "feature_no": n,
                        "z_no": z_no,
                        "rows": num_rows,
                        "grade_sum": grade_sum,
                    }
                    for z_no, grade_sum in enumerate(
                        (leaf_counts[n] * leaf_grades) @ grid_mask
                    )
                ]
            )

    schema = "feature_no bigint, z_no bigint, rows bigint, grade_sum double"
    return rows.mapInArrow(sum_partition, schema)


def _grade_sums_by_scoring(
    rows: DataFrame, forest: Forest, z_values: Sequence[float]
) -> DataFrame:
    features = forest.features
    num_features = len(forest.features)
    variants = (
        rows.select(forest.scaler.column(features).alias("z"))
        .select("z", F.posexplode(F.lit(list(z_values))).alias("z_no", "z_value"))
        .selectExpr("*", f"explode(sequence(0, {num_features - 1})) AS feature_no")
        .selectExpr(
            "feature_no",
            "z_no",
            *[
                f"if(feature_no = {n}, z_value, z[{n}]) AS `{f}`"
                for n, f in enumerate(features)
            ],
        )
    )
    identity_scaler = Scaler((0.0,) * num_features, (1.0,) * num_features)
    z_score_forest = Forest(
        forest.nodes, identity_scaler, forest.size, forest.num_classes, features
    )
    expected_grade = "aggregate(transform(probability, (p, class) -> p * class), 0D, (a, b) -> a + b)"
    scored = score(variants, z_score_forest, ["probability"])
    return scored.selectExpr(
        "feature_no", "z_no", "1L AS rows", f"{expected_grade} AS grade_sum"
    )
