"""Classification metrics over rows that have a ``label`` and a ``prediction``.

Rows are scanned once and partially aggregated into confusion matrix cells before the shuffle.
Everything else is derived from the cells, so a skewed group costs no more than any other.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradewood.cluster import can_broadcast
from gradewood.functions.draws import SEED
from gradewood.functions.samples import is_correct_prediction, row_count
from gradewood.schema import MAX_CLASSES
from gradewood.sources.folders import materialise

SCORES = ("f1", "accuracy", "weighted_precision", "weighted_recall")

_CLASS_COUNTS = ("label_rows", "predicted_rows", "correct_rows", "unjudged_rows")
_RESAMPLES_PER_DRAW = 1_000


def filter_evaluable(predictions: DataFrame) -> DataFrame:
    """Return the rows that have both a label and a prediction."""
    return predictions.filter("label IS NOT NULL AND prediction IS NOT NULL")


def round_score(score: Column | str) -> Column:
    """Round off floating-point error caused by summation order, so that equal scores tie."""
    return F.round(score, 12)


def confusion_cells(
    predictions: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the ``row_count`` of every (label, prediction) pair that occurs in each group."""
    return predictions.groupBy(*group_cols, "label", "prediction").agg(row_count())


def compute_accuracy(
    predictions: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Count correct, evaluable and non-evaluable rows per group, and add the percentage correct."""
    flagged = predictions.withColumn("hit", is_correct_prediction())
    counts = flagged.groupBy(*group_cols).agg(
        F.expr("count_if(hit) AS correct_rows"),
        F.expr("count(hit) AS total_rows"),
        F.expr("count_if(hit IS NULL) AS unjudged_rows"),
    )
    return counts.withColumn(
        "hit_percent", F.expr("try_divide(100 * correct_rows, total_rows)")
    )


def class_scores(cells: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute counts, precision, recall and F1 per ``class_no``; a zero denominator gives 0."""
    return _with_class_scores(_class_counts(cells, group_cols))


def weighted_scores(cells: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Return one row per group with its counts and the class scores weighted by label frequency.

    Cells missing a label or a prediction count as ``unjudged_rows``. A group with only such cells
    has a ``row_count`` of 0 and null scores.
    """
    return _aggregate_weighted_scores(class_scores(cells, group_cols), group_cols)


def evaluate(predictions: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute :func:`weighted_scores` directly from row-level predictions."""
    return weighted_scores(confusion_cells(predictions, group_cols), group_cols)


def segment_scores(
    predictions: DataFrame, group_col: str, segment_col: str
) -> DataFrame:
    """Compute weighted scores per group and segment, along with the group's ``overall_accuracy``.

    A window would send all segments of a group to one task, as would joining the aggregate
    directly. Materialising the aggregate allows a broadcast join, or else skew join handling.
    """
    accuracy = F.avg(is_correct_prediction().cast("int")).alias("overall_accuracy")
    overall = materialise(predictions.groupBy(group_col).agg(accuracy))
    if can_broadcast(overall):
        overall = F.broadcast(overall)
    return evaluate(predictions, [group_col, segment_col]).join(overall, group_col)


def rolling_scores(
    cells: DataFrame, group_cols: Sequence[str], date_col: str, days: int
) -> DataFrame:
    """Compute weighted scores over each date that has cells and the preceding ``days - 1`` days."""
    keys = [*group_cols, date_col]
    exploded = (
        _class_counts(cells, keys)
        .withColumn("age", F.expr(f"explode(sequence(0, {days - 1}))"))
        .withColumn(date_col, F.date_add(date_col, "age"))
    )
    rolling_counts = exploded.groupBy(*keys, "class_no").agg(
        *_class_count_aggregates(), F.min("age").alias("age")
    )
    scores = _aggregate_weighted_scores(
        _with_class_scores(rolling_counts), keys, F.min("age").alias("age")
    )
    return scores.filter(F.col("age") == 0).drop("age")


def ordinal_scores(predictions: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute ordinal error metrics and the quadratic weighted kappa of evaluable predictions.

    The kappa's chance term, the mean squared difference over all pairings of a prediction with a
    label, is the sum of both variances and the squared mean error. This avoids a cross join.
    """
    moments = (
        predictions.withColumn("error", F.col("prediction") - F.col("label"))
        .groupBy(*group_cols)
        .agg(
            row_count(),
            F.expr("avg(error) AS mean_error"),
            F.expr("avg(abs(error)) AS mean_absolute_error"),
            F.expr("avg(error * error) AS squared_error"),
            F.expr("avg(int(abs(error) <= 1)) AS within_one"),
            F.expr("var_pop(prediction) + var_pop(label) AS variances"),
            F.expr("min(label) < max(label) AS labels_vary"),
        )
    )
    return moments.selectExpr(
        *group_cols,
        "row_count",
        "mean_error",
        "mean_absolute_error",
        "sqrt(squared_error) AS root_mean_squared_error",
        "within_one",
        """CASE WHEN labels_vary OR squared_error > 0
                THEN 1 - squared_error / (variances + mean_error * mean_error)
           END AS quadratic_kappa""",
    )


def f1_interval(
    cells: DataFrame,
    group_cols: Sequence[str],
    confidence_level: float = 0.95,
    num_resamples: int = 20_000,
) -> DataFrame:
    """Compute weighted scores of evaluable cells, with bootstrap bounds ``f1_low`` and ``f1_high``.

    Sampling rows with replacement is equivalent to sampling cell counts from a multinomial
    distribution, so the cost of a resample is independent of the row count.
    """

    @F.arrow_udf("array<double>")
    def compute_bounds(groups: pa.Array) -> pa.Array:
        bounds = [
            _bootstrap_f1_bounds(np.array(group), confidence_level, num_resamples)
            for group in groups.to_pylist()
        ]
        return pa.array(bounds, pa.list_(pa.float64()))

    # Out-of-range labels are never predicted correctly, so they can share one row of the matrix.
    # That bounds the cells of a group by the square of the number of classes.
    label = F.when(
        F.col("label").between(0, MAX_CLASSES - 1), F.col("label")
    ).otherwise(-1)
    bounded_cells = cells.groupBy(*group_cols, label.alias("label"), "prediction").agg(
        F.sum("row_count").alias("row_count")
    )
    matrix = F.expr(
        "sort_array(collect_list(array(label, bigint(prediction), row_count)))"
    )
    bounds = bounded_cells.groupBy(*group_cols).agg(
        compute_bounds(matrix).alias("ends")
    )
    bounds = bounds.selectExpr(*group_cols, "ends[0] AS f1_low", "ends[1] AS f1_high")
    return weighted_scores(cells, group_cols).join(bounds, list(group_cols))


def _bootstrap_f1_bounds(
    cells: np.ndarray, confidence_level: float, num_resamples: int
) -> list[float]:
    label, prediction, count = cells.T
    classes = np.unique(label)
    label_mask = (label[:, None] == classes).astype(float)
    prediction_mask = (prediction[:, None] == classes).astype(float)
    rng = np.random.default_rng(SEED)
    total = count.sum()
    scores = []
    for _ in range(0, num_resamples, _RESAMPLES_PER_DRAW):
        resampled = rng.multinomial(total, count / total, _RESAMPLES_PER_DRAW).astype(
            float
        )
        support = resampled @ label_mask
        true_positives = resampled @ (label_mask * prediction_mask)
        class_f1 = (
            2 * true_positives / np.maximum(support + resampled @ prediction_mask, 1)
        )
        scores.append((support * class_f1).sum(axis=1) / total)
    tail = (1 - confidence_level) / 2
    return np.quantile(np.concatenate(scores), [tail, 1 - tail]).clip(0, 1).tolist()


def _class_counts(cells: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    # Repartition so this aggregation and the averaging that usually follows share one shuffle.
    cells = cells.repartition(*group_cols) if group_cols else cells
    cell_counts = cells.selectExpr(
        "*",
        "if(label IS NULL OR prediction IS NULL, 0, row_count) AS judged",
        "if(prediction = label, row_count, 0) AS hits",
    )
    # Each cell counts once for its true class and once for its predicted class.
    stacked = cell_counts.selectExpr(
        *group_cols,
        f"""stack(2,
                label,           judged, 0L,     hits, row_count - judged,
                int(prediction), 0L,     judged, 0L,   0L
            ) AS (class_no, {", ".join(_CLASS_COUNTS)})""",
    )
    return stacked.groupBy(*group_cols, "class_no").agg(*_class_count_aggregates())


def _class_count_aggregates() -> list[Column]:
    return [F.expr(f"sum({name}) AS {name}") for name in _CLASS_COUNTS]


def _with_class_scores(counts: DataFrame) -> DataFrame:
    return counts.selectExpr(
        "*",
        "correct_rows / greatest(predicted_rows, 1) AS class_precision",
        "correct_rows / greatest(label_rows, 1) AS class_recall",
        "2 * correct_rows / greatest(label_rows + predicted_rows, 1) AS class_f1",
    )


def _aggregate_weighted_scores(
    scores: DataFrame, group_cols: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    aggregates = [
        "coalesce(sum(label_rows), 0) AS row_count",
        "coalesce(sum(unjudged_rows), 0) AS unjudged_rows",
        "coalesce(sum(correct_rows), 0) AS correct_rows",
        "try_divide(sum(label_rows * class_f1), sum(label_rows)) AS f1",
        "try_divide(sum(correct_rows), sum(label_rows)) AS accuracy",
        "try_divide(sum(label_rows * class_precision), sum(label_rows)) AS weighted_precision",
        "try_divide(sum(correct_rows), sum(label_rows)) AS weighted_recall",
    ]
    return scores.groupBy(*group_cols).agg(*map(F.expr, aggregates), *extra_aggs)
