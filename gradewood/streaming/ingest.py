"""Streaming ingestion that parses and validates delimited lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradewood.cluster import repartition_small_input
from gradewood.functions.samples import row_count
from gradewood.operators import parsing
from gradewood.schema import ANALYSIS_SCHEMA
from gradewood.streaming.job import StreamJob

_LINE_SCHEMA = (
    f"file_id bigint, line_no bigint, dataset string, {ANALYSIS_SCHEMA}, label int, "
    f"{parsing.FAULT_SCHEMA}, status string"
)


class LineIngest(StreamJob):
    """Appends valid lines to a typed table and quarantines invalid ones.

    Attributes:
        distribution: running ``row_count`` per ``dataset`` and ``label``. Invalid lines are counted
            under a null label, and lines with no match in ``files`` under a null dataset.
    """

    def __init__(self, spark: SparkSession, path: str, files: DataFrame):
        super().__init__(spark, path)
        self.files = files.select("file_id", "dataset")
        self.lines = self._table("lines", _LINE_SCHEMA, partition_by=["status"])
        self.distribution = self._table(
            "distribution", "dataset string, label int, row_count bigint"
        )

    def transform(self, lines: DataFrame) -> DataFrame:
        return lines.select(*parsing.LINE_KEY, "line_text")

    def store(self, batch_df: DataFrame, token: str) -> None:
        lines = parsing.join_files(
            repartition_small_input(batch_df), self.files, "left"
        )
        appended_lines = self.lines.append(parsing.validate_lines(lines), token)
        counts = appended_lines.groupBy("dataset", "label").agg(row_count())
        counts = counts.union(self.distribution.read(before=token))
        totals = counts.groupBy("dataset", "label").agg(
            F.sum("row_count").alias("row_count")
        )
        self.distribution.replace(totals, token)

    def analyses(self) -> DataFrame:
        """Return the valid lines ingested so far as typed, labelled rows."""
        return parsing.accepted(self.lines.read())

    def quarantine(self) -> DataFrame:
        """Return the data lines rejected so far, each with its rejection reason."""
        return parsing.rejected(self.lines.read())
