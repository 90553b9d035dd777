"""Streaming interval join of predictions with subsequent grades."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradewood.cluster import can_broadcast
from gradewood.functions.samples import (
    grade_to_label,
    has_valid_grade,
    is_correct_prediction,
)
from gradewood.sources.folders import materialise
from gradewood.streaming.job import StreamJob, deduplicate_stream

# Times are stored as epoch microseconds, which are unaffected by DST and have Parquet statistics.
_PREDICTION = (
    "prediction_id",
    "model_tag",
    "sample_id",
    "prediction",
    "scored_us",
    "period",
)
_GRADE = ("grade_id", "sample_id", "label", "graded_us", "period")
_ARRIVAL_SCHEMA = (
    "sample_id bigint, prediction_id bigint, model_tag string, prediction double, "
    "scored_us bigint, grade_id bigint, label int, graded_us bigint, side string, period bigint"
)
_MATCH_SCHEMA = (
    "prediction_id bigint, grade_id bigint, model_tag string, sample_id bigint, "
    "prediction double, label int, is_correct boolean"
)
_PARTITIONS = ("side", "period")
_JOIN_KEY = ["sample_id", "period"]

# Join keys (sample and period) with more predictions than this are salted to mitigate skew.
MAX_PREDICTIONS_PER_PART = 1_000


class PredictionGradeJoiner(StreamJob):
    """Joins each prediction to its sample's grades given within ``patience`` after scoring.

    Takes two streams, the prediction log and the grades. Rows on either side may arrive first,
    late or more than once. They are stored partitioned by side and by period of length
    ``patience``, and each micro-batch reads only the partitions it can match. Batch joins are used
    because a stream-stream join would keep all rows of a hot key in one task indefinitely.

    Attributes:
        matches: one row per matched pair, with the grade's ``label`` and ``is_correct``.
    """

    def __init__(
        self, spark: SparkSession, path: str, patience: timedelta = timedelta(days=14)
    ):
        super().__init__(spark, path)
        self.patience_us = patience // timedelta(microseconds=1)
        self.arrivals = self._table(
            "arrivals", _ARRIVAL_SCHEMA, partition_by=_PARTITIONS
        )
        self.matches = self._table("matches", _MATCH_SCHEMA)

    def transform(self, prediction_log: DataFrame, late_grades: DataFrame) -> DataFrame:
        predictions = (
            prediction_log.filter("prediction IS NOT NULL")
            .withColumn("scored_us", F.unix_micros("scored_at"))
            .withColumn("period", F.expr(f"scored_us DIV {self.patience_us}"))
            .select(*_PREDICTION, F.lit("prediction").alias("side"))
        )
        grades = (
            late_grades.filter(has_valid_grade())
            .withColumns(
                {"label": grade_to_label(), "graded_us": F.unix_micros("graded_at")}
            )
            .withColumn("period", F.expr(f"graded_us DIV {self.patience_us}"))
            .select(*_GRADE, F.lit("grade").alias("side"))
        )
        return deduplicate_stream(predictions, "prediction_id").unionByName(
            deduplicate_stream(grades, "grade_id"), allowMissingColumns=True
        )

    def store(self, batch_df: DataFrame, token: str) -> None:
        new_arrivals = self.arrivals.append(batch_df, token)
        predictions, grades = _split_predictions_and_grades(new_arrivals)
        if self.arrivals.exists(before=token):
            prior_arrivals = _prune_partitions(
                self.arrivals.read(before=token), new_arrivals
            )
            prior_predictions, prior_grades = _split_predictions_and_grades(
                prior_arrivals
            )
            pairs = self._pairs(predictions, grades.union(prior_grades))
            pairs = pairs.union(self._pairs(prior_predictions, grades))
        else:
            pairs = self._pairs(predictions, grades)
        self.matches.append(pairs, token)

    def _pairs(self, predictions: DataFrame, grades: DataFrame) -> DataFrame:
        """Join predictions to grades. A grade can match only its own or the previous period."""
        grades = grades.withColumn(
            "period", F.expr("explode(array(period, period - 1))")
        )
        hot_keys = predictions.join(grades, _JOIN_KEY, "semi").groupBy(_JOIN_KEY)
        hot_keys = hot_keys.agg(
            F.ceil(F.count("*") / MAX_PREDICTIONS_PER_PART).alias("parts")
        )
        hot_keys = materialise(hot_keys.filter("parts > 1"))
        if hot_keys.isEmpty():
            pairs = predictions.join(grades, _JOIN_KEY)
        else:
            pairs = _salted_join(predictions, grades, hot_keys)
        pairs = pairs.filter(f"graded_us - scored_us BETWEEN 0 AND {self.patience_us}")
        return pairs.withColumn("is_correct", is_correct_prediction())


def _prune_partitions(prior_arrivals: DataFrame, new_arrivals: DataFrame) -> DataFrame:
    """Filter prior arrivals to the partitions that the new arrivals can match."""
    new_partitions = new_arrivals.select(*_PARTITIONS).distinct().collect()
    grade_periods = {
        p + offset
        for side, p in new_partitions
        if side == "prediction"
        for offset in (0, 1)
    }
    prediction_periods = {
        p - offset for side, p in new_partitions if side == "grade" for offset in (0, 1)
    }
    is_grade = F.col("side") == "grade"
    period = F.col("period")
    return prior_arrivals.filter(
        is_grade & period.isin(grade_periods)
        | ~is_grade & period.isin(prediction_periods)
    )


def _split_predictions_and_grades(arrivals: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split stored arrivals into predictions and grades."""
    return (
        arrivals.filter("side = 'prediction'").select(*_PREDICTION),
        arrivals.filter("side = 'grade'").select(*_GRADE),
    )


def _salted_join(
    predictions: DataFrame, grades: DataFrame, hot_keys: DataFrame
) -> DataFrame:
    """Salt each hot key's predictions into ``parts`` buckets, replicate its grades, and join."""
    hot_keys, num_buckets_expr = (
        F.broadcast(hot_keys) if can_broadcast(hot_keys) else hot_keys
    ), "coalesce(parts, 1)"
    predictions, grades = (
        df.join(hot_keys, _JOIN_KEY, "left")
        .withColumn("part", F.expr(salt_expr))
        .drop("parts")
        for df, salt_expr in [
            (predictions, f"pmod(xxhash64(prediction_id), {num_buckets_expr})"),
            (grades, f"explode(sequence(0, {num_buckets_expr} - 1))"),
        ]
    )
    return predictions.join(grades, [*_JOIN_KEY, "part"]).drop("part")
