"""Evaluate a forest on each delivered file, resuming after an interrupted run."""

import logging
import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradewood.forest import Forest
from gradewood.jobs.score import predict_lines
from gradewood.operators import parsing
from gradewood.operators.metrics import evaluate
from gradewood.sources.versioned import VersionedTable

_log = logging.getLogger(__name__)

_KEY = ("file_id", "model_id")
_LINE_SCHEMA = (
    "file_id bigint, model_id bigint, line_no bigint, label int, prediction double, "
    f"{parsing.FAULT_SCHEMA}, status string"
)
_RESULT_SCHEMA = (
    "file_id bigint, model_id bigint, row_count bigint, rejected_rows bigint, "
    "correct_rows bigint, accuracy double, f1 double"
)

# Cap the batch count: unless the lines are clustered by file, each batch needs a full scan.
_MAX_BATCHES = 8


class FileScores:
    """Stores one result per file and model, plus the underlying predicted or quarantined lines."""

    def __init__(self, spark: SparkSession, path: str):
        self.results = VersionedTable(spark, f"{path}/results", _RESULT_SCHEMA)
        self.lines = VersionedTable(
            spark, f"{path}/lines", _LINE_SCHEMA, _KEY, ["status"]
        )

    def update(
        self,
        files: DataFrame,
        lines: DataFrame,
        forest: Forest,
        files_per_batch: int = 1_000_000,
    ) -> DataFrame:
        """Score the files that have no result for this forest, and return all of its results.

        Files are processed in batches by id range, so an interruption loses at most one batch.
        """
        if forest.model_id is None:
            raise ValueError("Results are kept by model id, so the forest needs one.")
        pending = files.select("file_id").join(
            self.of_model(forest.model_id), "file_id", "anti"
        )
        for min_id, max_id in _plan_file_batches(pending, files_per_batch):
            _log.info(
                "Scoring the files from id %d to %d that have no result.",
                min_id,
                max_id,
            )
            in_range = F.col("file_id").between(min_id, max_id)
            self._score(pending.filter(in_range), lines.filter(in_range), forest)
        return self.of_model(forest.model_id)

    def of_model(self, model_id: int) -> DataFrame:
        """Return the stored results for one model."""
        return self.results.read().filter(F.col("model_id") == model_id)

    def quarantine(self) -> DataFrame:
        """Return the lines that could not be evaluated, with their rejection reasons."""
        return parsing.rejected(self.lines.read())

    def _score(self, files: DataFrame, lines: DataFrame, forest: Forest) -> None:
        predictions = predict_lines(parsing.join_files(lines, files), forest)
        # Upsert, because an interrupted run may have written these lines but not their results.
        stored_lines = self.lines.upsert(predictions.select("*", forest.id_column()))
        results = (
            files.join(evaluate(stored_lines, ["file_id"]), "file_id", "left")
            .withColumnRenamed("unjudged_rows", "rejected_rows")
            .fillna(0, ["row_count", "rejected_rows", "correct_rows"])
        )
        self.results.append(results.select("*", forest.id_column()))


def _plan_file_batches(
    pending: DataFrame, files_per_batch: int
) -> list[tuple[int, int]]:
    """Split the pending files into inclusive ``file_id`` ranges with similar file counts."""
    total, min_id, max_id = pending.agg(
        F.count("*"), F.min("file_id"), F.max("file_id")
    ).first()
    if not total:
        return []
    num_batches, upper_bounds = min(math.ceil(total / files_per_batch), _MAX_BATCHES), [
        max_id
    ]
    if num_batches > 1:
        quantiles = F.percentile_approx(
            "file_id", [n / num_batches for n in range(1, num_batches)]
        )
        upper_bounds = sorted({*pending.agg(quantiles).first()[0], max_id})
    return list(zip([min_id, *(bound + 1 for bound in upper_bounds)], upper_bounds))
