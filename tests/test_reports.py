"""Tests for the text reports written by jobs."""

from gradewood.jobs import export, holdout
from gradewood.plans import evaluation
from gradewood.plans.inputs import prediction_log, read_usable_validation
from gradewood.sources.catalog import ForestCatalog
from tests.by_hand import read_part_lines
from tests.compare import assert_rows


def test_listing_has_header_and_fixed_width_rows(spark, awkward_dir, tmp_path):
    def format_row(*cells):
        return "".join(
            ("null" if cell is None else str(cell)).ljust(15) for cell in cells
        )

    log_df = prediction_log(spark, awkward_dir)
    expected = [
        (row[0], format_row(*row))
        for row in log_df.select(*export.LISTED_COLUMNS).collect()
    ]
    assert_rows(evaluation.predictions_fixed_width(spark, awkward_dir), expected)
    for _ in range(2):
        export.write_prediction_listing(log_df.repartition(3), str(tmp_path))
    header, separator, *lines = read_part_lines(tmp_path)
    assert header == format_row("prediction_id", "model_tag", "label", "prediction")
    assert separator == "-" * 60
    assert sorted(lines) == sorted(line for _, line in expected)


def test_metrics_text_is_written_per_model_and_overwritten(
    spark, awkward_dir, tmp_path
):
    catalog = ForestCatalog.read(spark, awkward_dir)
    validation_df = read_usable_validation(spark, awkward_dir)
    holdout.write_metrics_texts(validation_df.limit(0), catalog, str(tmp_path))
    assert read_part_lines(tmp_path / "7_metrics") == [
        "F1 Score: null",
        "Accuracy: null",
        "Best Parameters: numTrees=12, maxDepth=6",
    ]
    rows = sorted(
        holdout.write_metrics_texts(validation_df, catalog, str(tmp_path)).collect()
    )
    written_lines = [
        line
        for metrics_dir in sorted(tmp_path.iterdir())
        for line in read_part_lines(metrics_dir)
    ]
    assert written_lines == [row.line_text for row in rows]


def test_holdout_report_sorts_matrices_and_lists_models_without_nodes(
    spark, awkward_dir, tmp_path
):
    catalog = ForestCatalog.read(spark, awkward_dir)
    validation_df = read_usable_validation(spark, awkward_dir)
    holdout.rank_forests(validation_df, catalog, str(tmp_path))
    report = read_part_lines(tmp_path)
    assert report[-1] == "Model 9 has no nodes and cannot score."
    matrix_lines = report[report.index("Confusion matrix of model 7:") + 3 : -1]
    cells = [list(map(float, line.split())) for line in matrix_lines]
    assert (
        cells == sorted(cells)
        and sum(count for *_, count in cells) == validation_df.count()
    )
