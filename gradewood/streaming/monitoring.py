"""Streaming aggregations that monitor model performance and feature drift.

Late rows are counted in their event-time period. Only the periods affected by a micro-batch are
rewritten.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradewood.functions.dates import utc_day, utc_week
from gradewood.functions.samples import is_finite, index_to_name
from gradewood.operators.features import unpivot_features
from gradewood.operators.metrics import (
    confusion_cells,
    filter_evaluable,
    weighted_scores,
)
from gradewood.schema import FEATURES
from gradewood.sources.catalog import ForestCatalog
from gradewood.streaming.job import StreamJob, deduplicate_stream

_DAILY_KEY_COLUMNS = ["model_tag", "scored_day"]
_CONFUSION_SCHEMA = (
    "model_tag string, scored_day date, label int, prediction double, row_count bigint"
)
_METRICS_SCHEMA = (
    "model_tag string, scored_day date, row_count bigint, correct_rows bigint, "
    "accuracy double, f1 double"
)
_WEEKLY_STATS_SCHEMA = (
    "week_start date, feature string, value_count bigint, mean double, std double, "
    "mean_shift double"
)


class DailyMetrics(StreamJob):
    """Maintains each model's daily confusion matrix and evaluation metrics.

    Attributes:
        cells: confusion counts per ``model_tag`` and ``scored_day``, each prediction counted once.
        metrics: row counts, ``accuracy`` and ``f1`` for the same keys.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.cells = self._table(
            "cells", _CONFUSION_SCHEMA, [*_DAILY_KEY_COLUMNS, "label", "prediction"]
        )
        self.metrics = self._table("metrics", _METRICS_SCHEMA, _DAILY_KEY_COLUMNS)

    def transform(self, prediction_log: DataFrame) -> DataFrame:
        day = utc_day("scored_at").alias("scored_day")
        evaluable_df = filter_evaluable(prediction_log).select(
            "prediction_id", "model_tag", day, "label", "prediction"
        )
        return confusion_cells(
            deduplicate_stream(evaluable_df, "prediction_id"), _DAILY_KEY_COLUMNS
        )

    def store(self, batch_df: DataFrame, token: str) -> None:
        updated_cells = self.cells.upsert(batch_df, token)
        affected_day_cells = self.cells.matching(updated_cells, _DAILY_KEY_COLUMNS)
        self.metrics.upsert(
            weighted_scores(affected_day_cells, _DAILY_KEY_COLUMNS), token
        )


class FeatureMonitor(StreamJob):
    """Monitors weekly feature drift relative to the data the saved scaler was fitted on.

    Attributes:
        weeks: count, mean and standard deviation of the finite values per week and ``feature``,
            plus ``mean_shift``, the weekly mean standardised by the scaler.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, path: str, catalog: ForestCatalog):
        super().__init__(spark, path)
        self.scaler = self._pinned_forest(catalog).scaler
        self.weeks = self._table(
            "weeks", _WEEKLY_STATS_SCHEMA, ["week_start", "feature"]
        )

    def transform(self, samples: DataFrame) -> DataFrame:
        week = utc_week("measured_at").alias("week_start")
        dated_samples = samples.filter("measured_at IS NOT NULL").select(
            "sample_id", week, *FEATURES
        )
        weekly_stats = (
            unpivot_features(
                deduplicate_stream(dated_samples, "sample_id"), ["week_start"]
            )
            .filter(is_finite(F.col("value")))
            .groupBy("week_start", "feature_no")
            .agg(
                F.count("*").alias("value_count"),
                F.avg("value").alias("mean"),
                F.expr("stddev(value) * int(min(value) < max(value)) AS std"),
            )
        )
        fitted_mean = F.get(F.lit(list(self.scaler.mean)), "feature_no")
        fitted_std = F.get(F.lit(list(self.scaler.std)), "feature_no")
        mean_shift = F.coalesce(
            F.try_divide(F.col("mean") - fitted_mean, fitted_std), F.lit(0.0)
        )
        return weekly_stats.withColumns(
            {"feature": index_to_name("feature_no"), "mean_shift": mean_shift}
        )

    def store(self, batch_df: DataFrame, token: str) -> None:
        self.weeks.upsert(batch_df, token)
