"""Logistic regression baseline for evaluating forest models."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame

from gradewood.forest import argmax_class
from gradewood.functions.scaler import Scaler
from gradewood.operators.training_set import indexed_by_label, training_set
from gradewood.schema import FEATURES

# Each iteration does so little work per row that overhead would dominate smaller tasks.
_ROWS_PER_TASK = 50_000


@dataclass(frozen=True)
class LinearModel:
    """A fitted logistic regression over the labels seen in training."""

    model: LogisticRegressionModel
    scaler: Scaler
    labels: Sequence[int]

    def score(self, complete_rows: DataFrame) -> DataFrame:
        """Add ``probability`` (indexed by label) and ``prediction`` columns."""
        vectors = complete_rows.withColumn(
            "features", array_to_vector(self.scaler.column(FEATURES))
        )
        predictions = self.model.transform(vectors).withColumn(
            "by_rank", vector_to_array("probability")
        )
        probability = indexed_by_label("by_rank", self.labels).alias("probability")
        scored = predictions.select(*complete_rows.columns, probability)
        return scored.withColumn("prediction", argmax_class("probability"))


def fit_linear(labelled: DataFrame, reg_param: float = 1e-4) -> LinearModel:
    """Fit a multinomial logistic regression.

    A small L2 penalty keeps the coefficients of rare classes finite.
    """
    classifier = LogisticRegression(family="multinomial", regParam=reg_param)
    with training_set(labelled, _ROWS_PER_TASK) as training:
        return LinearModel(
            classifier.fit(training.instances()), training.scaler, training.labels
        )
