"""Export the prediction log as text and saved forests as MLlib pipelines."""

import logging

from pyspark.sql import DataFrame

from gradewood.functions.text import fixed_width, heading
from gradewood.operators import reports
from gradewood.operators.metrics import confusion_cells, filter_evaluable
from gradewood.sources.catalog import ForestCatalog
from gradewood.sources.folders import materialise
from gradewood.sources.mllib_export import write_pipeline
from gradewood.sources.text import write_listing, write_pages

_log = logging.getLogger(__name__)

LISTED_COLUMNS = ("prediction_id", "model_tag", "label", "prediction")

# Logged labels can be any integer, so cap the labels and confusion matrix cells reported per tag.
REPORT_LABELS, REPORT_CELLS = 10, 50


def write_score_reports(log_df: DataFrame, path: str) -> DataFrame:
    """Write a scoring report per model tag, overwriting earlier reports, and return their lines."""
    group_cols = ["model_tag"]
    evaluable_df = filter_evaluable(log_df)
    confusion_df = materialise(confusion_cells(evaluable_df, group_cols))
    lines_df = reports.score_report(
        confusion_df,
        evaluable_df,
        group_cols,
        ["label", "prediction"],
        ["prediction_id"],
        REPORT_LABELS,
        REPORT_CELLS,
    )
    lines_df = materialise(lines_df)
    write_pages(
        lines_df, "model_tag", reports.reading_order(reports.SCORE_SECTIONS), path
    )
    return lines_df


def write_prediction_listing(log_df: DataFrame, path: str) -> DataFrame:
    """Overwrite the fixed-width text export of the log and return the log with ``line_text``."""
    lines_df = log_df.withColumn("line_text", fixed_width(LISTED_COLUMNS))
    write_listing(lines_df, heading(LISTED_COLUMNS), path)
    return lines_df


def write_pipelines(catalog: ForestCatalog, path: str) -> dict[int, str]:
    """Export each forest to ``<path>/model-<id>`` and return the directories keyed by model id.

    Logs a warning for each saved model that has no nodes.
    """
    for saved_model in (
        catalog.saves().filter("NOT has_nodes").select("model_id").collect()
    ):
        _log.warning(
            "Saved model %d has no nodes and cannot be exported.", saved_model.model_id
        )
    export_dirs = {}
    for forest in catalog.forests():
        export_dirs[forest.model_id] = f"{path}/model-{forest.model_id}"
        write_pipeline(forest, export_dirs[forest.model_id])
    return export_dirs
