"""Retrain a model and promote it only if it outperforms the serving model on the holdout set."""

import logging
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradewood.forest import Forest
from gradewood.operators.metrics import round_score, evaluate
from gradewood.operators.scoring import with_prediction_columns
from gradewood.operators.training import fit_forest
from gradewood.schema import FEATURES
from gradewood.sources.catalog import ForestCatalog
from gradewood.sources.folders import glob_paths
from gradewood.sources.model_folder import load_forest, save_forest
from gradewood.sources.tables import create_local_df
from gradewood.sources.versioned import VersionedTable

_log = logging.getLogger(__name__)

_DECISION_SCHEMA = (
    "version int, decided_at timestamp, incumbent string, incumbent_f1 double, "
    "challenger_f1 double, promoted boolean, newest_saved_us bigint, newest_model_id bigint"
)


class ModelRegistry:
    """Tracks retrained versions of the catalog's latest forest and their promotion decisions.

    The most recently promoted version serves until a newer model is saved to the catalog. A
    decision is recorded only after its version has been saved and reloaded, so a failure at any
    point still leaves a usable serving model.
    """

    def __init__(self, spark: SparkSession, path: str, catalog: ForestCatalog):
        self.spark = spark
        self.path = path
        self.catalog = catalog
        self.decisions = VersionedTable(spark, f"{path}/decisions", _DECISION_SCHEMA)

    def model_path(self, version: int) -> str:
        """Return the model directory for a version."""
        return f"{self.path}/version={version}/model"

    def serving(self) -> tuple[str, Forest]:
        """Return the name and forest of the current serving model."""
        last_promotion = (
            self.decisions.read().filter("promoted").orderBy(F.desc("version")).first()
        )
        if (
            last_promotion
            and (last_promotion.newest_saved_us, last_promotion.newest_model_id)
            >= self._newest_save()
        ):
            return f"version {last_promotion.version}", load_forest(
                self.spark, self.model_path(last_promotion.version)
            )
        forest = self.catalog.newest()
        return f"saved model {forest.model_id}", forest

    def challenge(self, training_df: DataFrame, validation_df: DataFrame) -> DataFrame:
        """Fit a forest of the serving model's size, and promote it if its F1 is higher.

        Returns the validation rows without their feature columns, adding ``incumbent_prediction``,
        ``challenger_prediction`` and the decision as ``promoted``.
        """
        latest_save_key, (incumbent_name, incumbent) = (
            self._newest_save(),
            self.serving(),
        )
        version = self._next_version()
        save_forest(fit_forest(training_df, incumbent.size), self.model_path(version))
        challenger = load_forest(self.spark, self.model_path(version))

        models_by_col = {
            "incumbent_prediction": incumbent,
            "challenger_prediction": challenger,
        }
        predictions_df = with_prediction_columns(validation_df, models_by_col).drop(
            *FEATURES
        )
        holdout_path = f"{self.path}/version={version}/holdout"
        predictions_df.write.parquet(holdout_path)
        predictions_df = self.spark.read.schema(predictions_df.schema).parquet(
            holdout_path
        )

        unpivoted_df = predictions_df.unpivot(
            "label", list(models_by_col), "rival", "prediction"
        )
        f1_scores = dict(
            evaluate(unpivoted_df, ["rival"])
            .select("rival", round_score("f1"))
            .collect()
        )
        incumbent_f1, challenger_f1 = map(f1_scores.get, models_by_col)
        promoted = bool(f1_scores) and challenger_f1 > incumbent_f1
        now = datetime.now(timezone.utc)
        decision = (
            version,
            now,
            incumbent_name,
            incumbent_f1,
            challenger_f1,
            promoted,
            *latest_save_key,
        )
        self.decisions.append(create_local_df(self.spark, [decision], _DECISION_SCHEMA))
        _log.info(
            "Version %d %s %s.",
            version,
            "replaces" if promoted else "does not beat",
            incumbent_name,
        )
        return predictions_df.withColumn("promoted", F.lit(promoted))

    def _newest_save(self) -> tuple[int, ...]:
        """Return the save time and id of the catalog's latest usable model, or an empty tuple."""
        sort_key = F.struct(F.unix_micros("saved_at"), "model_id")
        return tuple(self.catalog.usable_saves().agg(F.max(sort_key)).first()[0] or ())

    def _next_version(self) -> int:
        version_dirs = glob_paths(self.spark, self.path, "version=*")
        return 1 + max(
            (int(version_dir.rsplit("=", 1)[1]) for version_dir in version_dirs),
            default=0,
        )
