"""Batch job that predicts grades for new samples in delimited text. Labels are not required."""

import logging
from collections.abc import Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradewood.forest import Forest, IncompleteModelError
from gradewood.functions.samples import is_complete
from gradewood.operators import parsing
from gradewood.operators.scoring import score
from gradewood.schema import ANALYSIS_COLUMNS, FEATURES
from gradewood.sources.model_folder import load_forest
from gradewood.sources.tables import create_local_df
from gradewood.sources.versioned import VersionedTable

_log = logging.getLogger(__name__)

_BY_SAVE_SCHEMA = "save_id bigint, file_id bigint, line_no bigint, prediction double, probability array<double>"


class SavedModelPredictions(NamedTuple):
    """Predictions from each complete saved model, with errors for skipped models in ``refused``."""

    predictions: DataFrame
    refused: dict[int, str]


def predict(
    lines_df: DataFrame,
    forest: Forest,
    path: str,
    output_cols: Sequence[str] = ("prediction", "confidence"),
) -> DataFrame:
    """Score every data line, overwrite the previous run's predictions and return the new ones.

    A line is ``accepted`` if all features used by the forest are finite, regardless of its twelfth
    field (the grade). Other lines are ``rejected`` and keep their ``line_text`` along with the first
    ``bad_feature``. The table is partitioned by ``status`` and is updated only when a run
    completes.
    """
    feature_cols = [
        name for name in FEATURES if name in map(str.lower, forest.features)
    ]
    bad_feature = F.coalesce(
        *[F.when(~is_complete([name]), name) for name in feature_cols]
    )
    scored_df = score(parsing.parse_lines(lines_df), forest, output_cols).withColumns(
        {
            "bad_feature": bad_feature,
            "line_text": F.when(~is_complete(feature_cols), F.col("line_text")),
            "status": F.when(is_complete(feature_cols), parsing.ACCEPTED).otherwise(
                parsing.REJECTED
            ),
        }
    )
    scored_df = scored_df.drop(*ANALYSIS_COLUMNS)
    schema = ", ".join(f"`{name}` {dtype}" for name, dtype in scored_df.dtypes)
    return VersionedTable(
        lines_df.sparkSession, path, schema, partition_by=["status"]
    ).replace(scored_df)


def predict_with_saved_models(
    lines_df: DataFrame, model_dirs: Mapping[int, str], path: str
) -> SavedModelPredictions:
    """Predict with each saved model or pipeline, writing the results to ``<path>/save-<id>``.

    Incomplete models are skipped and their errors recorded; the remaining models still run.
    """
    spark, load_errors = lines_df.sparkSession, {}
    result_dfs = [create_local_df(spark, [], _BY_SAVE_SCHEMA)]
    for save_id, model_dir in model_dirs.items():
        try:
            forest = load_forest(spark, model_dir)
        except IncompleteModelError as error:
            _log.warning("Save %d is refused. %s", save_id, error)
            load_errors[save_id] = str(error)
            continue
        predictions_df = predict(
            lines_df, forest, f"{path}/save-{save_id}", ["prediction", "probability"]
        )
        accepted_df = parsing.accepted(predictions_df).withColumn(
            "save_id", F.lit(save_id)
        )
        result_dfs.append(accepted_df.select(result_dfs[0].columns))
    return SavedModelPredictions(reduce(DataFrame.union, result_dfs), load_errors)
