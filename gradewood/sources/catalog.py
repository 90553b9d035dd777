"""Model catalog backed by two tables: ``saved_models`` (one row per forest) and ``model_nodes``."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from gradewood.forest import Forest, ForestSizeParams
from gradewood.functions.scaler import Scaler
from gradewood.schema import STORED_CLASSES
from gradewood.sources.folders import glob_paths
from gradewood.sources.tables import read_table


class NoUsableModelError(LookupError):
    """Raised when no matching saved model has the tree data required for scoring."""


@dataclass(frozen=True)
class ForestCatalog:
    """Catalog of saved forests. Models without nodes are incomplete and are never loaded."""

    models: DataFrame
    nodes: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> "ForestCatalog":
        """Read the catalog tables from ``data_dir``."""
        return cls(
            *(
                read_table(spark, data_dir, name)
                for name in ("saved_models", "model_nodes")
            )
        )

    @staticmethod
    def is_in(spark: SparkSession, directory: str) -> bool:
        """Return whether the directory contains a catalog."""
        return bool(glob_paths(spark, directory, "saved_models.parquet"))

    def saves(self) -> DataFrame:
        """Return all saved models with a ``has_nodes`` flag."""
        ids_with_nodes = (
            self.nodes.select("model_id")
            .distinct()
            .withColumn("has_nodes", F.lit(True))
        )
        return self.models.join(ids_with_nodes, "model_id", "left").fillna(
            False, "has_nodes"
        )

    def usable_saves(self) -> DataFrame:
        """Return the saved models that have nodes and can be used for scoring."""
        return self.saves().filter("has_nodes").drop("has_nodes")

    def forests(self, newest: int | None = None) -> list[Forest]:
        """Load the usable forests, latest first, limited to ``newest`` models if given."""
        models = self.usable_saves()
        if newest is not None:
            models = models.orderBy(F.desc("saved_at"), F.desc("model_id")).limit(
                newest
            )
        model_rows = models.withColumn("saved_at", F.unix_micros("saved_at")).collect()
        model_rows.sort(key=lambda row: (row.saved_at, row.model_id), reverse=True)
        return [self._forest(row) for row in model_rows]

    def newest(self) -> Forest:
        """Load the latest usable forest for scoring, breaking ties by highest model id."""
        forests = self.forests(newest=1)
        if not forests:
            raise NoUsableModelError(
                "No saved model has nodes, so there is nothing to score with."
            )
        return forests[0]

    def get(self, model_id: int) -> Forest:
        """Load the forest with the given model id."""
        model_row = self.usable_saves().filter(F.col("model_id") == model_id).first()
        if model_row is None:
            raise NoUsableModelError(f"Model {model_id} is not saved, or has no nodes.")
        return self._forest(model_row)

    def _forest(self, model_row: Row) -> Forest:
        return Forest(
            nodes=self.nodes.filter(F.col("model_id") == model_row.model_id).drop(
                "model_id"
            ),
            scaler=Scaler(tuple(model_row.scaler_mean), tuple(model_row.scaler_std)),
            size=ForestSizeParams(model_row.num_trees, model_row.max_depth),
            num_classes=STORED_CLASSES,
            model_id=model_row.model_id,
        )
