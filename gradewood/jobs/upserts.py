"""Tables with one current row per sample. Changes may be rebatched, reordered or replayed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradewood.forest import Forest
from gradewood.functions.samples import is_complete
from gradewood.operators.grades import GRADE_ORDER, last_per_sample, latest_grades
from gradewood.operators.scoring import score
from gradewood.schema import SAMPLE_SCHEMA
from gradewood.sources.versioned import VersionedTable

_KEY = "sample_id"
_LOG_ORDER = ("scored_at", "prediction_id")


class GradedSamples:
    """Samples with their current grade.

    ``outcome`` is ``kept`` while a sample has its original grade, ``updated`` once a later grade
    has replaced it, and ``inserted`` for a grade whose sample has not arrived.
    """

    def __init__(self, spark: SparkSession, path: str):
        schema = (
            f"{SAMPLE_SCHEMA}, grade_id bigint, graded_at timestamp, outcome string"
        )
        self.table = VersionedTable(spark, path, schema, [_KEY])

    def add_samples(self, samples: DataFrame) -> None:
        """Insert new samples, preserving any grade that arrived before its sample."""
        deduplicated = samples.dropDuplicates([_KEY])
        existing = self.table.matching(deduplicated, _KEY).selectExpr(
            _KEY, "quality AS late_quality", "grade_id", "graded_at", "outcome"
        )
        new_samples = (
            deduplicated.join(existing, _KEY, "left")
            .filter("outcome IS NULL OR outcome = 'inserted'")
            .withColumn(
                "quality", F.expr("if(grade_id IS NULL, quality, late_quality)")
            )
            .withColumn("outcome", F.expr("if(grade_id IS NULL, 'kept', 'updated')"))
        )
        self.table.upsert(new_samples)

    def apply_grades(self, grades: DataFrame) -> None:
        """Upsert each sample's latest grade, by grading time and then id. Null clears the grade."""
        updates = _merge_newer_changes(latest_grades(grades), self.table, GRADE_ORDER)
        outcome = F.expr("if(outcome IN ('kept', 'updated'), 'updated', 'inserted')")
        self.table.upsert(updates.withColumn("outcome", outcome))


class CurrentPredictions:
    """Each sample's latest prediction: logged (``prediction_id``) or backfilled (``model_id``)."""

    def __init__(self, spark: SparkSession, path: str):
        schema = (
            "sample_id bigint, prediction double, prediction_id bigint, scored_at timestamp, "
            "model_id bigint"
        )
        self.table = VersionedTable(spark, path, schema, [_KEY])

    def merge_log(self, log: DataFrame) -> None:
        """Upsert each sample's latest logged prediction, ignoring failed (null) predictions."""
        latest = last_per_sample(
            log.dropna(subset="prediction"), _LOG_ORDER, ["prediction"]
        )
        updates = _merge_newer_changes(latest, self.table, _LOG_ORDER)
        self.table.upsert(updates.withColumn("model_id", F.lit(None).cast("bigint")))

    def score_missing(self, samples: DataFrame, forest: Forest) -> None:
        """Score only the complete samples that have no stored prediction."""
        complete = samples.filter(is_complete(forest.features)).select(
            _KEY, *forest.features
        )
        unscored = complete.dropDuplicates([_KEY]).join(self.table.read(), _KEY, "anti")
        null_exprs = [
            "bigint(NULL) AS prediction_id",
            "CAST(NULL AS timestamp) AS scored_at",
        ]
        scored = score(unscored, forest).select(
            "*", forest.id_column(), *map(F.expr, null_exprs)
        )
        self.table.append(scored)


def _merge_newer_changes(
    changes: DataFrame, table: VersionedTable, order: Sequence[str]
) -> DataFrame:
    """Merge changes (one per sample) onto stored rows, returning only inserts and newer updates."""
    columns = changes.drop(_KEY).columns
    incoming = changes.select(_KEY, F.struct(*columns).alias("new"))
    is_newer = F.struct(*[f"new.{name}" for name in order]) > F.struct(*order)
    return (
        incoming.join(table.matching(incoming, _KEY), _KEY, "left")
        .filter(F.col(order[-1]).isNull() | is_newer)
        .withColumns({name: F.col(f"new.{name}") for name in columns})
    )
