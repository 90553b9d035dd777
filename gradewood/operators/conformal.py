"""Split conformal prediction: prediction sets that cover the true grade at a target rate."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradewood.forest import Forest
from gradewood.functions.trees import TIE_TOLERANCE
from gradewood.operators.cumulative import running_totals
from gradewood.operators.scoring import score


def calibrate_threshold(
    held_out: DataFrame, forest: Forest, miscoverage_percent: int = 10
) -> float:
    """Calibrate the probability threshold for the target miscoverage rate.

    Returns the exact k-th smallest true-label probability among the n labelled rows, where
    k = floor((n + 1) * miscoverage_percent / 100). With too few rows, returns 0, so prediction sets
    include every grade.
    """
    true_label_prob = F.expr("coalesce(get(probability, label), 0) AS value")
    counts = (
        score(held_out, forest, ["probability"])
        .select(true_label_prob)
        .groupBy("value")
        .count()
    )
    totals = running_totals(counts.withColumn("all", F.lit(0)), ["all"], ["count"])
    rank = f"(count_total + 1) * {int(miscoverage_percent)} DIV 100"
    at_or_above_rank = totals.filter(f"{rank} BETWEEN 1 AND count_up_to")
    return at_or_above_rank.agg(F.min("value")).first()[0] or 0.0


def with_prediction_sets(
    complete_rows: DataFrame, forest: Forest, threshold: float
) -> DataFrame:
    """Add a ``grades`` column with the sorted classes whose probability meets the threshold."""
    classes = F.sequence(F.lit(0), F.lit(forest.num_classes - 1))
    prediction_set = F.filter(
        classes, lambda c: F.get("probability", c) >= threshold - TIE_TOLERANCE
    )
    scored = score(complete_rows, forest, ["probability"])
    return scored.withColumn("grades", prediction_set).drop("probability")
