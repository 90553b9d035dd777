"""Evaluate every saved forest on the validation set."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gradewood.cluster import run_concurrently
from gradewood.operators import reports
from gradewood.operators.metrics import (
    round_score,
    confusion_cells,
    evaluate,
    weighted_scores,
)
from gradewood.operators.scoring import predict_with_each_forest
from gradewood.sources.catalog import ForestCatalog
from gradewood.sources.folders import materialise
from gradewood.sources.text import write_page

_CANNOT_SCORE_MESSAGE = "Model %d has no nodes and cannot score."
_MATRIX_TITLE = "Confusion matrix of model %d:"


def rank_forests(
    validation_df: DataFrame, catalog: ForestCatalog, report_path: str
) -> DataFrame:
    """Return each usable model's size, metrics and ``model_rank`` (highest F1, then lowest id).

    Also writes a report with each model's confusion matrix, noting any models that cannot score.
    """
    group_cols = ["model_id"]
    confusion_df = materialise(
        confusion_cells(
            predict_with_each_forest(validation_df, catalog.forests()), group_cols
        )
    )

    title_format = F.when(F.col("has_nodes"), _MATRIX_TITLE).otherwise(
        _CANNOT_SCORE_MESSAGE
    )
    titles_df = reports.text_sections(
        catalog.saves(), group_cols, {"title": [F.printf(title_format, "model_id")]}
    )
    sort_cols = [*group_cols, *reports.reading_order(["title", "confusion"])]
    write_page(
        titles_df.union(reports.confusion_section(confusion_df, group_cols)),
        sort_cols,
        report_path,
    )

    metrics_df = weighted_scores(confusion_df, group_cols).join(
        catalog.models, group_cols
    )
    # All forests are evaluated on the same rows, so this is one partition with a row per forest.
    rank_window = Window.partitionBy("row_count").orderBy(
        round_score("f1").desc(), "model_id"
    )
    return metrics_df.withColumn("model_rank", F.row_number().over(rank_window))


def write_metrics_texts(
    validation_df: DataFrame, catalog: ForestCatalog, output_dir: str
) -> DataFrame:
    """Write and return three metric lines per usable model, at ``<output_dir>/<model_id>_metrics``."""
    group_cols = ["model_id"]
    forests = catalog.forests()
    metrics_df = evaluate(predict_with_each_forest(validation_df, forests), group_cols)
    lines_df = materialise(
        reports.metrics_text(
            catalog.usable_saves().join(metrics_df, group_cols, "left"), group_cols
        )
    )

    def write_model_metrics(model_id: int) -> None:
        model_lines_df = lines_df.filter(F.col("model_id") == model_id)
        write_page(model_lines_df, ["line_no"], f"{output_dir}/{model_id}_metrics")

    run_concurrently(
        validation_df.sparkSession,
        write_model_metrics,
        [forest.model_id for forest in forests],
    )
    return lines_df
