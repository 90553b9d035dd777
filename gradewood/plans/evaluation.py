"""Queries that evaluate the models in the prediction log.

Model tags are case- and whitespace-sensitive. Log rows are not deduplicated unless a query says
otherwise.
"""

from pyspark.sql import DataFrame, SparkSession

from gradewood.functions.dates import utc_day
from gradewood.functions.samples import is_correct_prediction
from gradewood.jobs import export
from gradewood.operators import metrics, probabilities, reports
from gradewood.operators.grades import latest_grades, regraded_scores
from gradewood.operators.temperature import fit_temperature
from gradewood.plans.inputs import prediction_log
from gradewood.sources.folders import resolve_job_dir
from gradewood.sources.tables import read_table

_TAG = "model_tag"


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per model, label and prediction.

    Only rows with both a label and a prediction are counted, and only observed pairs are returned.
    """
    return metrics.confusion_cells(
        metrics.filter_evaluable(prediction_log(spark, data_dir)), [_TAG]
    )


def class_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-class precision, recall and F1 to show performance on rare grades.

    A grade is included if it occurs as a label or as a prediction.
    """
    return metrics.class_scores(confusion_matrix(spark, data_dir), [_TAG]).drop(
        "unjudged_rows"
    )


def weighted_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy and weighted precision, recall and F1 per model; null if it has no labels."""
    scores_df = metrics.evaluate(prediction_log(spark, data_dir), [_TAG])
    return scores_df.select(_TAG, "row_count", *metrics.SCORES)


def hit_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each model's correct predictions and format the report's accuracy summary line."""
    accuracy_df = metrics.compute_accuracy(prediction_log(spark, data_dir), [_TAG])
    return accuracy_df.withColumn(
        "line_text", reports.hit_line("correct_rows", "total_rows")
    )


def correct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the logged predictions that match their label."""
    correct_df = prediction_log(spark, data_dir).filter(is_correct_prediction())
    return correct_df.select("prediction_id", _TAG, "sample_id", "label", "prediction")


def winery_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's per-winery metrics and overall accuracy to identify weak segments.

    Rows with a null ``winery_id`` form a separate group.
    """
    evaluable_df = metrics.filter_evaluable(prediction_log(spark, data_dir))
    return metrics.segment_scores(evaluable_df, _TAG, "winery_id").selectExpr(
        _TAG,
        "winery_id",
        "row_count",
        "accuracy",
        "f1",
        "overall_accuracy AS model_accuracy",
    )


def rolling_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's metrics over a rolling 28-day window ending on each day it scored.

    Rows are pooled across the window, so days with more predictions carry more weight.
    """
    evaluable_df = metrics.filter_evaluable(prediction_log(spark, data_dir))
    dated_df = evaluable_df.withColumn("scored_day", utc_day("scored_at"))
    confusion_df = metrics.confusion_cells(dated_df, [_TAG, "scored_day"])
    scores_df = metrics.rolling_scores(confusion_df, [_TAG], "scored_day", days=28)
    return scores_df.select(_TAG, "scored_day", "row_count", "accuracy", "f1")


def grade_distance_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ordinal error metrics. Grades are ordered, so the size of an error matters.

    Error is prediction minus label. ``quadratic_kappa`` is 1 for a perfect model and 0 for one
    that does no better than chance.
    """
    return metrics.ordinal_scores(
        metrics.filter_evaluable(prediction_log(spark, data_dir)), [_TAG]
    )


def f1_bootstrap_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 95% bootstrap confidence interval for each model's weighted F1.

    The interval helps distinguish real differences from sampling noise. Its bounds are percentiles
    over resamples of the model's rows. Resampling is seeded, so results are reproducible.
    """
    scores_df = metrics.f1_interval(confusion_matrix(spark, data_dir), [_TAG])
    return scores_df.select(_TAG, "row_count", "f1", "f1_low", "f1_high")


def regraded_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each model against both its logged labels and the current grades.

    A sample's most recent late-arriving grade overrides the logged label. If that grade is a
    withdrawal or is not a valid label, the sample is excluded from the current metrics.
    """
    grades_df = latest_grades(read_table(spark, data_dir, "late_grades"))
    scores_df = regraded_scores(prediction_log(spark, data_dir), grades_df, _TAG)
    return scores_df.select(_TAG, "labels", "row_count", "accuracy", "f1")


def confident_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most confident misclassifications per model and label, for tasters to review.

    Log rows are deduplicated. Ties are broken by lowest ``prediction_id``.
    """
    errors_df = probabilities.top_confident_errors(
        prediction_log(spark, data_dir), _TAG, count=20
    )
    return errors_df.select(
        _TAG,
        "label",
        "miss_rank",
        "prediction_id",
        "sample_id",
        "prediction",
        "confidence",
    )


def calibration_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model's accuracy with its mean confidence in ten confidence bins.

    ``calibration_error`` is their absolute difference, averaged over a model's bins and weighted by
    row count.
    """
    return probabilities.calibration_bins(prediction_log(spark, data_dir), _TAG)


def confidence_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's coverage and accuracy by confidence threshold.

    This shows how much grading could be automated if tasters handled low-confidence samples.
    """
    return probabilities.coverage_curve(prediction_log(spark, data_dir), _TAG)


def probability_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute log loss and Brier score, which evaluate probabilities beyond just the top class.

    ``zero_rows`` counts the rows whose label was assigned zero probability.
    """
    return probabilities.losses(prediction_log(spark, data_dir), _TAG)


def class_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ranking metrics per model and class, including classes the model never predicts.

    ROC AUC and average precision are one-vs-rest. Both are exact, not binned.
    """
    return probabilities.ranking_scores(prediction_log(spark, data_dir), _TAG)


def temperature_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the temperature that best corrects each model's over- or underconfidence.

    Probabilities are raised to the power 1 / temperature and renormalised, leaving the predicted
    class unchanged. A temperature above 1 means the model was overconfident.
    """
    return fit_temperature(prediction_log(spark, data_dir), _TAG)


def score_report_text(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write each model's scoring report, and return its lines by section.

    The sections are the row count, label distribution, four summary metrics, first predictions,
    confusion matrix and accuracy summary. Existing reports are overwritten.
    """
    predictions_df = prediction_log(spark, data_dir)
    path = resolve_job_dir(spark, work_dir, "reports")
    return export.write_score_reports(predictions_df, path)


def predictions_fixed_width(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Export all logged predictions as fixed-width text, and return the lines.

    A header is written but not returned. Any existing export is overwritten.
    """
    predictions_df = prediction_log(spark, data_dir)
    path = resolve_job_dir(spark, work_dir, "listing")
    return export.write_prediction_listing(predictions_df, path).select(
        "prediction_id", "line_text"
    )
