"""CLI tests for built-in queries and the train and score jobs, which share only a model path."""

from itertools import takewhile

import pytest
from pyspark.ml import PipelineModel

from gradewood.cli import main, get_builtin_queries
from gradewood.sources.catalog import ForestCatalog
from tests import made_up
from tests.by_hand import make_reference_predictor, read_part_lines
from tests.compare import assert_rows


def write_delivery(path, count, seed):
    # The last two lines are deliberately malformed.
    lines = [
        made_up.HEADER,
        *map(made_up.line_of, made_up.make_clean_samples(count, seed)),
        "7;x",
        "?",
    ]
    path.write_bytes("\r\n".join(lines).encode())
    return str(path)


@pytest.mark.parametrize(
    "arguments",
    [[], ["train", "a", "b"], ["score", "m"], ["predict", "m", "a"], ["run"]],
)
def test_missing_argument_exits_with_usage_error(arguments, capsys):
    with pytest.raises(SystemExit) as exc_info:
        main(arguments)
    assert exc_info.value.code != 0 and "usage: gradewood" in capsys.readouterr().err


def test_score_reports_missing_model(spark, tmp_path, capsys):
    assert (
        main(
            ["score", str(tmp_path / "model"), write_delivery(tmp_path / "t.csv", 5, 1)]
        )
        == 1
    )
    assert "lacks its metadata" in capsys.readouterr().err


def test_train_reports_missing_input(spark, tmp_path, capsys):
    assert (
        main(["train", f"{tmp_path}/a.csv", f"{tmp_path}/b.csv", f"{tmp_path}/model"])
        == 1
    )
    assert "Path does not exist" in capsys.readouterr().err


def test_train_and_score_end_to_end_with_rerun(spark, tmp_path, capsys):
    training_path = write_delivery(tmp_path / "training.csv", 300, seed=1)
    validation_path = write_delivery(tmp_path / "validation.csv", 80, seed=2)
    model_dir = str(tmp_path / "model")

    stump_args = ["--trees", "2", "--depths", "1", "--as-pipeline"]
    assert main(["train", validation_path, training_path, model_dir, *stump_args]) == 0
    assert PipelineModel.load(model_dir).stages[-1].getNumTrees == 2
    assert (
        main(["score", model_dir, write_delivery(tmp_path / "none.csv", 0, seed=3)])
        == 0
    )
    assert "Number of test samples: 0" in read_part_lines(f"{model_dir}_results")

    assert (
        main(
            [
                "train",
                training_path,
                validation_path,
                model_dir,
                "--trees",
                "12",
                "--depths",
                "1",
                "6",
            ]
        )
        == 0
    )
    f1, accuracy, parameters = read_part_lines(f"{model_dir}_metrics")
    assert parameters == "Best Parameters: numTrees=12, maxDepth=6"
    assert [
        line for line in read_part_lines(f"{model_dir}_report") if line.endswith(":")
    ] == [
        "Training Data Class Distribution:",
        "Validation Data Class Distribution:",
        "Confusion Matrix:",
    ]
    assert read_part_lines(f"{model_dir}_report")[0] == "Rejected training lines: 2"
    _, second_run_dir = sorted(tmp_path.glob("model_lines/run=*"))
    quarantine_df = spark.read.parquet(
        f"{second_run_dir}/status=rejected/dataset=training"
    )
    assert sorted(row.line_no for row in quarantine_df.collect()) == [302, 303]

    assert main(["score", model_dir, validation_path]) == 0
    report = read_part_lines(f"{model_dir}_results")
    assert "\n".join(report) in capsys.readouterr().out
    assert report[0].startswith("Scoring started at 20")
    assert report[1:6] == [
        f"Model: {model_dir}",
        f"Test input: {validation_path}",
        "Rejected lines: 2",
        "Number of test samples: 80",
        "Test Data Class Distribution:",
    ]
    assert f"F1 score on test data: {f1.split()[-1]}" in report
    assert f"Accuracy on test data: {accuracy.split()[-1]}" in report
    sample_lines = report[
        report.index("Sample predictions:") + 3 : report.index("Confusion Matrix:")
    ]
    grades = [sample["quality"] for sample in made_up.make_clean_samples(15, seed=2)]
    assert [float(line.split()[0]) for line in sample_lines] == grades
    importance_lines = report[report.index("Feature Importance Analysis:") + 3 :]
    assert len(importance_lines) == 11
    assert {line.split()[-1] for line in importance_lines[:2]} == {
        "alcohol",
        "volatile_acidity",
    }


def test_help_lists_all_queries(capsys):
    with pytest.raises(SystemExit):
        main(["run", "--help"])
    assert set(get_builtin_queries()) <= set(capsys.readouterr().out.split())


def test_run_prints_or_writes_query_result(spark, awkward_dir, tmp_path, capsys):
    assert main(["run", "hit_rate", awkward_dir]) == 0
    assert "Correct predictions: 49 out of 49 (100.00%)" in capsys.readouterr().out
    assert (
        main(["run", "scaler_stats", awkward_dir, "--output", f"{tmp_path}/result"])
        == 0
    )
    assert spark.read.parquet(f"{tmp_path}/result").count() == 11


def test_job_resumes_from_work_dir(spark, tmp_path):
    for day in range(2):
        samples = made_up.make_clean_samples(10, seed=day, first_id=day)
        data_dir = made_up.write_tables(
            tmp_path / f"day{day}", {"test_samples": samples}
        )
        dir_args = ["--work", f"{tmp_path}/work", "--output", f"{data_dir}/result"]
        assert main(["run", "grade_upsert", data_dir, *dir_args]) == 0
        assert spark.read.parquet(f"{data_dir}/result").count() == 10 * (day + 1)


def test_scores_files_with_latest_saved_model(spark, awkward_dir, tmp_path):
    test_path = write_delivery(tmp_path / "test.csv", 20, seed=1)
    report_dir = f"{tmp_path}/report"
    assert main(["score", awkward_dir, test_path, "--report", report_dir]) == 0
    assert "Number of test samples: 20" in read_part_lines(report_dir)
    assert main(["score", made_up.write_tables(tmp_path / "empty", {}), test_path]) == 1


def test_predict_handles_unlabelled_file(spark, awkward_dir, tmp_path, capsys):
    predict = make_reference_predictor(ForestCatalog.read(spark, awkward_dir).newest())
    for count in (30, 10):
        samples = made_up.make_clean_samples(count, seed=count)
        labelled_lines = [made_up.HEADER, *map(made_up.line_of, samples)]
        lines = [line.rsplit(";", 1)[0] for line in labelled_lines]
        # The last line is deliberately malformed.
        (tmp_path / "new.csv").write_text("\n".join([*lines, "7;0.5;x"]))
        assert (
            main(["predict", awkward_dir, f"{tmp_path}/new.csv", f"{tmp_path}/graded"])
            == 0
        )

        summary, *path_lines = capsys.readouterr().out.splitlines()
        accepted_df, rejected_df = (
            spark.read.parquet(line.split()[-1]) for line in path_lines
        )
        assert summary == f"Predicted {count} lines and rejected 1."
        assert_rows(
            accepted_df["line_no", "prediction"],
            enumerate(map(predict, samples), start=2),
        )
        assert accepted_df.filter("confidence > 0").count() == count
        assert_rows(
            rejected_df["bad_feature", "line_text"], [("citric_acid", "7;0.5;x")]
        )


def test_scoring_report_includes_full_distribution_and_matrix(
    spark, awkward_dir, tmp_path
):
    samples = [
        s | {"quality": n % 25}
        for n, s in enumerate(made_up.make_clean_samples(1000, seed=1))
    ]
    (tmp_path / "test.csv").write_text(
        "\n".join([made_up.HEADER, *map(made_up.line_of, samples)])
    )
    assert (
        main(
            ["score", awkward_dir, f"{tmp_path}/test.csv", "--report", f"{tmp_path}/r"]
        )
        == 0
    )
    report = read_part_lines(tmp_path / "r")
    for title, min_rows in [
        ("Test Data Class Distribution:", 25),
        ("Confusion Matrix:", 51),
    ]:
        rows = list(
            takewhile(lambda line: line[0].isdigit(), report[report.index(title) + 3 :])
        )
        assert (
            len(rows) >= min_rows and sum(int(row.split()[-1]) for row in rows) == 1000
        )
