"""Queries that update tables incrementally, by upserting or by streaming all available input."""

from pyspark.sql import DataFrame, SparkSession

from gradewood.jobs.upserts import CurrentPredictions, GradedSamples
from gradewood.plans.inputs import prediction_log
from gradewood.sources.catalog import ForestCatalog
from gradewood.sources.folders import resolve_job_dir
from gradewood.sources.tables import read_table, stream_table
from gradewood.streaming.grades import PredictionGradeJoiner
from gradewood.streaming.ingest import LineIngest
from gradewood.streaming.monitoring import DailyMetrics, FeatureMonitor
from gradewood.streaming.scoring import SampleScorer


def grade_upsert(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Merge late grades, corrections and withdrawals, and return each test sample's current grade.

    The latest grade by event time wins, regardless of arrival order. ``outcome`` is ``kept``
    (original grade), ``updated``, or ``inserted`` (a grade with no matching sample).
    """
    samples = GradedSamples(spark, resolve_job_dir(spark, work_dir, "graded-samples"))
    samples.add_samples(read_table(spark, data_dir, "test_samples"))
    samples.apply_grades(read_table(spark, data_dir, "late_grades"))
    return samples.table.read().select("sample_id", "quality", "grade_id", "outcome")


def prediction_upsert(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Upsert each sample's latest logged prediction, then score the rest with the latest forest.

    Logged predictions have a ``prediction_id`` and new ones have a ``model_id``. Stored samples are
    never rescored, and a failed prediction never overwrites an existing one.
    """
    forest = ForestCatalog.read(spark, data_dir).newest()
    predictions = CurrentPredictions(
        spark, resolve_job_dir(spark, work_dir, "current-predictions")
    )
    predictions.merge_log(prediction_log(spark, data_dir))
    predictions.score_missing(read_table(spark, data_dir, "test_samples"), forest)
    return predictions.table.read().select(
        "sample_id", "prediction", "prediction_id", "model_id"
    )


def stream_csv_ingest(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Ingest and validate all CSV lines as a stream, and return the running class distribution.

    Usable lines are appended to a typed table. The rest are quarantined and counted under a null
    label.
    """
    files = read_table(spark, data_dir, "csv_files")
    job = LineIngest(spark, resolve_job_dir(spark, work_dir, "ingest"), files)
    job.catch_up(stream_table(spark, data_dir, "csv_lines"))
    return job.distribution.read()


def stream_score(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Score each streamed test sample once, when its first row arrives.

    Incomplete samples get nulls. The stream is pinned to the latest forest as of its first start.
    """
    catalog = ForestCatalog.read(spark, data_dir)
    job = SampleScorer(spark, resolve_job_dir(spark, work_dir, "scorer"), catalog)
    job.catch_up(stream_table(spark, data_dir, "test_samples"))
    return job.predictions.read()


def stream_daily_metrics(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Update each model's daily accuracy and weighted F1 from the prediction log stream.

    Predictions are deduplicated and counted toward the day they were made, however late they arrive.
    """
    job = DailyMetrics(spark, resolve_job_dir(spark, work_dir, "daily-metrics"))
    job.catch_up(stream_table(spark, data_dir, "prediction_log"))
    return job.metrics.read()


def stream_feature_monitor(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Compare weekly feature statistics with the latest forest's scaler statistics.

    ``mean_shift`` is the z-score of the weekly mean under that scaler, so it stays near 0 when
    there is no drift.
    """
    catalog = ForestCatalog.read(spark, data_dir)
    job = FeatureMonitor(spark, resolve_job_dir(spark, work_dir, "monitor"), catalog)
    job.catch_up(stream_table(spark, data_dir, "test_samples"))
    return job.weeks.read()


def stream_grade_join(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Join streamed predictions to the grades assigned within the following two weeks.

    Each match is emitted once, regardless of which side arrives first. Later corrections add
    matches but never retract them.
    """
    job = PredictionGradeJoiner(
        spark, resolve_job_dir(spark, work_dir, "grade-matches")
    )
    job.catch_up(
        stream_table(spark, data_dir, "prediction_log"),
        stream_table(spark, data_dir, "late_grades"),
    )
    return job.matches.read()
