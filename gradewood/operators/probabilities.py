"""Evaluate logged predictions using their ``probability`` arrays, which are indexed by class."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gradewood.functions.samples import is_correct_prediction, row_count
from gradewood.operators.cumulative import running_totals
from gradewood.operators.metrics import filter_evaluable

# The true class's probability is clipped to this minimum when computing log loss.
_MIN_PROBABILITY = 1e-15


def calibration_bins(
    predictions: DataFrame, group_col: str, num_bins: int = 10
) -> DataFrame:
    """Compute accuracy and mean confidence per equal-width bin, and calibration error per group."""
    bins = _confidence_bins(predictions, group_col, num_bins)
    group_window = Window.partitionBy(group_col)
    weighted_gaps = F.sum(F.expr("row_count * abs(accuracy - mean_confidence)")).over(
        group_window
    )
    return bins.withColumn(
        "calibration_error", weighted_gaps / F.sum("row_count").over(group_window)
    )


def coverage_curve(
    predictions: DataFrame, group_col: str, num_bins: int = 20
) -> DataFrame:
    """Compute the count, coverage and accuracy of predictions at or above each ``min_confidence``.

    A threshold is included only if it covers more rows than the next higher one.
    """
    group_window = Window.partitionBy(group_col)
    running_window = group_window.orderBy(F.desc("bin_no"))
    covered = F.sum("row_count").over(running_window)
    return _confidence_bins(predictions, group_col, num_bins).select(
        group_col,
        (F.col("bin_no") / num_bins).alias("min_confidence"),
        covered.alias("covered_rows"),
        (covered / F.sum("row_count").over(group_window)).alias("coverage"),
        (F.sum(F.expr("row_count * accuracy")).over(running_window) / covered).alias(
            "accuracy"
        ),
    )


def losses(predictions: DataFrame, group_col: str) -> DataFrame:
    """Compute log loss and Brier score per group. Out-of-range labels have probability 0."""
    scored = _filter_labelled(predictions).selectExpr(
        group_col,
        "coalesce(get(probability, label), 0) AS p",
        "aggregate(probability, 0D, (total, entry) -> total + entry * entry) AS squares",
    )
    return scored.groupBy(group_col).agg(
        row_count(),
        F.expr("count_if(p = 0) AS zero_rows"),
        F.expr(f"avg(-ln(greatest(p, {_MIN_PROBABILITY}))) AS log_loss"),
        F.expr("avg(1 - 2 * p + squares) AS brier_score"),
    )


def ranking_scores(predictions: DataFrame, group_col: str) -> DataFrame:
    """Compute exact one-vs-rest ROC AUC and average precision for each class seen in the labels.

    Both use the row counts at, below and above each distinct score, avoiding pairwise comparisons.
    """
    labelled_df = _filter_labelled(predictions)
    keys = [group_col, "class_no"]
    counts = (
        labelled_df.select(
            group_col, "label", F.posexplode("probability").alias("class_no", "value")
        )
        .groupBy(*keys, "value")
        .agg(
            F.expr("count_if(label = class_no) pos"),
            F.expr("count_if(label <> class_no) neg"),
        )
    )
    threshold_counts = (
        running_totals(counts, keys, ["pos", "neg"])
        .filter("pos > 0")
        .withColumn("pos_from", F.expr("pos_total - pos_up_to + pos"))
        .withColumn("neg_from", F.expr("neg_total - neg_up_to + neg"))
    )
    return threshold_counts.groupBy(keys).agg(
        F.expr("sum(pos) AS positive_rows"),
        F.expr("max(neg_total) AS negative_rows"),
        F.expr(
            "try_divide(sum(pos * (neg_up_to - neg / 2)) / sum(pos), max(neg_total)) roc_auc"
        ),
        F.expr(
            "sum(pos * (pos_from / (pos_from + neg_from))) / sum(pos) AS average_precision"
        ),
    )


def top_confident_errors(
    predictions: DataFrame, group_col: str, count: int
) -> DataFrame:
    """Return the ``count`` highest-confidence misclassifications for each group and label.

    The top rows of each input partition are selected first, which Spark does before the shuffle.
    Only those candidates are deduplicated and ranked across partitions.
    """

    def select_top_n(df: DataFrame, *partition_cols: str) -> DataFrame:
        window = Window.partitionBy(*partition_cols).orderBy(
            F.desc("confidence"), "prediction_id"
        )
        ranked = df.withColumn("miss_rank", F.dense_rank().over(window))
        return ranked.filter(F.col("miss_rank") <= count)

    columns = [
        group_col,
        "label",
        "prediction_id",
        "sample_id",
        "prediction",
        "confidence",
    ]
    errors = (
        _with_confidence(predictions).filter(~is_correct_prediction()).select(columns)
    )
    candidates = select_top_n(
        errors.withColumn("split", F.spark_partition_id()), "split", group_col, "label"
    )
    return select_top_n(candidates.select(columns).distinct(), group_col, "label")


def _confidence_bins(
    predictions: DataFrame, group_col: str, num_bins: int
) -> DataFrame:
    return (
        _with_confidence(predictions)
        .withColumn(
            "bin_no",
            F.expr(f"int(least(floor({num_bins} * confidence), {num_bins - 1}))"),
        )
        .groupBy(group_col, "bin_no")
        .agg(
            row_count(),
            F.avg("confidence").alias("mean_confidence"),
            F.avg(is_correct_prediction().cast("int")).alias("accuracy"),
        )
    )


def _filter_labelled(predictions: DataFrame) -> DataFrame:
    return predictions.filter("label IS NOT NULL AND probability IS NOT NULL")


def _with_confidence(predictions: DataFrame) -> DataFrame:
    return filter_evaluable(_filter_labelled(predictions)).withColumn(
        "confidence", F.array_max("probability")
    )
