"""Queries that apply and explain saved forests. Models saved without nodes are never used."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradewood.cluster import run_concurrently, repartition_small_input
from gradewood.forest import argmax_class
from gradewood.functions.dates import utc_month
from gradewood.functions.samples import (
    is_complete,
    is_correct_prediction,
    valid_label_or_null,
)
from gradewood.jobs import holdout
from gradewood.jobs.export import write_pipelines
from gradewood.jobs.predict import predict
from gradewood.jobs.score import score_and_report, score_samples
from gradewood.jobs.score_files import FileScores
from gradewood.operators import conformal, explain, importance, imputing, scoring
from gradewood.operators.features import filter_usable
from gradewood.operators.metrics import evaluate
from gradewood.operators.reports import SAMPLE_ROWS
from gradewood.operators.sampling import draw_sample, take_lowest_by_key
from gradewood.operators.tuning import parameter_grid
from gradewood.plans.inputs import (
    read_complete_validation,
    read_delivered_lines,
    read_usable_validation,
)
from gradewood.schema import FEATURES
from gradewood.sources.catalog import ForestCatalog
from gradewood.sources.folders import resolve_job_dir
from gradewood.sources.mllib import score_with_mllib
from gradewood.sources.tables import create_local_df, read_table

ACCURACY_SAMPLE_ROWS = 10_000

_EXPORT_SCHEMA = (
    "model_id bigint, sample_id bigint, tree_count int, node_count bigint, prediction double, "
    "probability array<double>"
)


def score_job(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Score all test files together, write the report, and return the confusion matrix and totals.

    Returns one row per observed (label, prediction) pair, each with the run's totals and metrics.
    Unusable lines are quarantined and counted. Fails if no saved model has nodes.
    """
    forest = ForestCatalog.read(spark, data_dir).newest()
    run = score_and_report(
        read_delivered_lines(spark, data_dir, "test"),
        forest,
        report_path=f"{resolve_job_dir(spark, work_dir, 'scoring')}/report",
        model_name=f"saved model {forest.model_id}",
        input_name=f"test files of {data_dir}",
    )
    return run.summary()


def predict_job(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Predict a grade for every line of the test files, labelled or not.

    A line with a missing or non-finite feature gets no prediction and reports its first
    ``bad_feature``. Each run overwrites the previous predictions and quarantine output.
    """
    forest = ForestCatalog.read(spark, data_dir).newest()
    lines = read_delivered_lines(spark, data_dir, "test")
    return predict(
        lines, forest, resolve_job_dir(spark, work_dir, "predictions")
    ).select(
        "file_id",
        "line_no",
        forest.id_column(),
        "prediction",
        "confidence",
        "bad_feature",
    )


def score_each_file(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Compute the latest forest's counts and metrics per test file, including empty files.

    Results are stored by file and model, so later runs score only files without a stored result.
    """
    return FileScores(spark, resolve_job_dir(spark, work_dir, "file-scores")).update(
        read_table(spark, data_dir, "csv_files").filter("dataset = 'test'"),
        read_delivered_lines(spark, data_dir),
        ForestCatalog.read(spark, data_dir).newest(),
    )


def forest_score(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return the raw prediction, probabilities and predicted grade for every complete test row.

    Rows with a missing or non-finite feature are quarantined in the job directory.
    """
    forest = ForestCatalog.read(spark, data_dir).newest()
    samples = read_table(spark, data_dir, "test_samples")
    return score_samples(
        samples, forest, resolve_job_dir(spark, work_dir, "unscorable")
    ).select(
        "sample_id", forest.id_column(), "raw_prediction", "probability", "prediction"
    )


def impute_then_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing features with training medians, then score every test sample.

    ``filled_count`` is the number of ``features`` that were null, NaN or infinite.
    """
    medians = imputing.lower_medians(read_table(spark, data_dir, "training_samples"))
    imputed = imputing.impute(_read_distinct_test_samples(spark, data_dir), medians)
    output_cols = ["prediction", "confidence"]
    scored = scoring.score(
        imputed, ForestCatalog.read(spark, data_dir).newest(), output_cols
    )
    features = F.array(*FEATURES).alias("features")
    return scored.select("sample_id", features, "filled_count", *output_cols)


def conformal_grade_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build conformal prediction sets with 90% target coverage for the complete test samples.

    Each set contains the grades whose probability reaches ``cutoff``, which is calibrated on the
    validation samples. ``is_covered`` is null for samples without a valid grade.
    """
    forest = ForestCatalog.read(spark, data_dir).newest()
    cutoff = conformal.calibrate_threshold(
        read_usable_validation(spark, data_dir), forest
    )
    complete_samples = _read_distinct_test_samples(spark, data_dir).filter(
        is_complete()
    )
    return conformal.with_prediction_sets(complete_samples, forest, cutoff).select(
        "sample_id",
        F.lit(cutoff).alias("cutoff"),
        "grades",
        F.array_contains("grades", valid_label_or_null()).alias("is_covered"),
    )


def export_saved_models(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Export every forest as an MLlib pipeline and score the validation samples with each export.

    Pipelines are reloaded and applied using only MLlib, as an external consumer would.
    ``tree_count`` and ``node_count`` come from the reloaded model and show that nothing was pruned.
    """
    catalog = ForestCatalog.read(spark, data_dir)
    samples = read_complete_validation(spark, data_dir)
    pipeline_dirs = write_pipelines(
        catalog, resolve_job_dir(spark, work_dir, "pipelines")
    )
    empty_df = create_local_df(spark, [], _EXPORT_SCHEMA)

    def load_and_score(model_id: int) -> DataFrame:
        output_cols = {
            "model_id": F.lit(model_id),
            "prediction": argmax_class("probability"),
        }
        return score_with_mllib(samples, pipeline_dirs[model_id]).withColumns(
            output_cols
        )[empty_df.columns]

    return reduce(
        DataFrame.union,
        run_concurrently(spark, load_and_score, list(pipeline_dirs)),
        empty_df,
    )


def sample_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview predictions by scoring only the few complete test rows with the lowest ids."""
    complete_samples = read_table(spark, data_dir, "test_samples").filter(is_complete())
    preview_rows = take_lowest_by_key(complete_samples, "sample_id", SAMPLE_ROWS)
    scored = scoring.score(preview_rows, ForestCatalog.read(spark, data_dir).newest())
    return scored.select("row_no", "sample_id", "quality", "prediction")


def sampled_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate every forest's accuracy from one uniform sample of the usable test rows.

    All forests score the same 10,000 rows, for a standard error of at most 0.5 percentage points.
    """
    # Duplicate rows share an id but must be sampled independently, so also key on file and row index.
    location_cols = {
        "file": F.col("_metadata.file_name"),
        "position": F.col("_metadata.row_index"),
    }
    usable_rows = filter_usable(
        read_table(spark, data_dir, "test_samples").withColumns(location_cols)
    )
    total_rows = usable_rows.count()
    sample = draw_sample(
        usable_rows, ["sample_id", *location_cols], ACCURACY_SAMPLE_ROWS, total_rows
    )
    predictions = scoring.predict_with_each_forest(
        sample, ForestCatalog.read(spark, data_dir).forests()
    )
    return predictions.groupBy("model_id").agg(
        F.lit(total_rows).cast("bigint").alias("total_rows"),
        F.count("*").alias("sampled_rows"),
        F.avg(is_correct_prediction().cast("int")).alias("accuracy_estimate"),
    )


def monthly_forest_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the latest forest on each month's labelled test rows to show the impact of drift."""
    timestamped = read_table(spark, data_dir, "test_samples").dropna(
        subset="measured_at"
    )
    usable_rows = filter_usable(repartition_small_input(timestamped)).withColumn(
        "month_start", utc_month("measured_at")
    )
    predictions = scoring.score(
        usable_rows, ForestCatalog.read(spark, data_dir).newest()
    )
    metrics = evaluate(predictions, ["month_start"])
    return metrics.select("month_start", "row_count", "accuracy", "f1")


def holdout_eval(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Evaluate every forest on the validation samples and rank the forests by F1.

    Also writes a report with their confusion matrices and a list of models saved without nodes.
    """
    ranked = holdout.rank_forests(
        read_usable_validation(spark, data_dir),
        ForestCatalog.read(spark, data_dir),
        resolve_job_dir(spark, work_dir, "holdout-report"),
    )
    metric_cols = ["row_count", "accuracy", "weighted_precision", "f1"]
    return ranked.select(
        "model_id", "num_trees", "max_depth", *metric_cols, "model_rank"
    )


def metrics_text(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write a three-line metrics summary for every forest and return the lines.

    Each ``<model_id>_metrics`` output lists the validation F1, accuracy and hyperparameters.
    """
    return holdout.write_metrics_texts(
        read_usable_validation(spark, data_dir),
        ForestCatalog.read(spark, data_dir),
        resolve_job_dir(spark, work_dir, "models"),
    )


def model_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the two latest forests' test predictions and count how often each is correct.

    Returns one row per (old, new) prediction pair, including agreements. The result is empty if
    fewer than two forests have nodes.
    """
    forests = ForestCatalog.read(spark, data_dir).forests(newest=2)
    if len(forests) < 2:
        return create_local_df(spark, [], scoring.DISAGREEMENT_SCHEMA)
    new, old = forests
    return scoring.compare_predictions(
        repartition_small_input(read_table(spark, data_dir, "test_samples")), old, new
    )


def forest_size_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the latest forest on the validation samples with fewer or shallower trees.

    The forest is truncated, not refitted: only the first trees are used, down to the depth limit.
    """
    predictions = scoring.predict_with_truncated_forests(
        read_usable_validation(spark, data_dir),
        ForestCatalog.read(spark, data_dir).newest(),
        parameter_grid(num_trees=(1, 10, 25, 50), max_depths=(5, 8, 10)),
    )
    param_cols = ["num_trees", "max_depth"]
    return evaluate(predictions, param_cols).select(
        *param_cols, "row_count", "accuracy", "f1"
    )


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each forest's features by Gini importance (mean decrease in impurity)."""
    catalog = ForestCatalog.read(spark, data_dir)
    ranked = importance.gini_importance(catalog.nodes, ["model_id"])
    return ranked.join(catalog.models, "model_id", "semi")


def prediction_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's contribution to the probability of each validation prediction.

    ``baseline`` is the predicted grade's probability before any split. Adding the eleven
    ``contributions`` to it gives the ``confidence``.
    """
    forest = ForestCatalog.read(spark, data_dir).newest()
    explained = explain.with_feature_contributions(
        read_complete_validation(spark, data_dir), forest
    )
    return explained.select(
        "sample_id", "prediction", "confidence", "baseline", "contributions"
    )


def partial_dependence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the latest forest's expected grade as each feature's z-score varies from -2 to 2.

    The feature is overridden in every complete validation sample; the other ten are unchanged.
    """
    forest = ForestCatalog.read(spark, data_dir).newest()
    return explain.partial_dependence(
        read_complete_validation(spark, data_dir), forest, range(-2, 3)
    )


def permutation_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the drop in the latest forest's validation accuracy when each feature is permuted.

    Unlike Gini importance, this is measured on held-out rows.
    """
    forest = ForestCatalog.read(spark, data_dir).newest()
    usable_rows = filter_usable(read_table(spark, data_dir, "validation_samples"))
    return importance.permutation_importance(usable_rows, forest, ["sample_id"])


def _read_distinct_test_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "test_samples").dropDuplicates(["sample_id"])
