"""Streaming inference on incoming samples."""

from pyspark.sql import DataFrame, SparkSession

from gradewood.operators.scoring import score
from gradewood.sources.catalog import ForestCatalog
from gradewood.streaming.job import StreamJob, deduplicate_stream

_PREDICTION_SCHEMA = (
    "sample_id bigint, model_id bigint, prediction double, confidence double"
)


class SampleScorer(StreamJob):
    """Scores every sample exactly once, using a forest pinned for the lifetime of the stream.

    Attributes:
        predictions: one row per sample; null ``prediction`` and ``confidence`` if it is incomplete.
    """

    def __init__(self, spark: SparkSession, path: str, catalog: ForestCatalog):
        super().__init__(spark, path)
        self.forest = self._pinned_forest(catalog)
        self.predictions = self._table("predictions", _PREDICTION_SCHEMA)

    def transform(self, samples: DataFrame) -> DataFrame:
        return deduplicate_stream(
            samples.select("sample_id", *self.forest.features), "sample_id"
        )

    def store(self, batch_df: DataFrame, token: str) -> None:
        scored_df = score(batch_df, self.forest, ["prediction", "confidence"])
        self.predictions.append(scored_df.select("*", self.forest.id_column()), token)
