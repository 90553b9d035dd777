"""Train a forest on delimited files, score or grade such files, or run a built-in query."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from gradewood.forest import Forest, IncompleteModelError
from gradewood.jobs.predict import predict
from gradewood.jobs.score import score_and_report
from gradewood.jobs.train import train
from gradewood.operators.features import NUM_FOLDS
from gradewood.operators.parsing import ACCEPTED, REJECTED
from gradewood.operators.training_set import NoTrainingRowsError
from gradewood.operators.tuning import STANDARD_GRID, parameter_grid
from gradewood.plans import deliveries, evaluation, samples, scoring, training, updates
from gradewood.sources.catalog import ForestCatalog, NoUsableModelError
from gradewood.sources.folders import get_sibling_path
from gradewood.sources.model_folder import load_forest
from gradewood.sources.text import read_lines, read_page

_TEXT = "a file, folder or glob of semicolon-delimited text with a header line"
_MODEL = "a model folder, a pipeline that MLlib saved, or a folder with the tables of saved models"

# Input errors, such as a missing path, that are reported without a stack trace.
_EXPECTED_ERRORS = (
    AnalysisException,
    IncompleteModelError,
    NoTrainingRowsError,
    NoUsableModelError,
)


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command, print its results and return the exit status."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("gradewood").setLevel(logging.INFO)
    existing_session = SparkSession.getActiveSession()
    spark = (
        existing_session
        or SparkSession.builder.appName(f"gradewood {arguments.command}").getOrCreate()
    )
    try:
        arguments.run(spark, arguments)
    except _EXPECTED_ERRORS as error:
        print(f"gradewood: {error}", file=sys.stderr)
        return 1
    finally:
        if existing_session is None:
            spark.stop()
    return 0


def get_builtin_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of the query modules, keyed by name."""
    return {
        name: function
        for module in (deliveries, samples, training, scoring, evaluation, updates)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _train(spark: SparkSession, arguments: argparse.Namespace) -> None:
    train(
        read_lines(spark, arguments.training),
        read_lines(spark, arguments.validation),
        arguments.model,
        parameter_grid(arguments.trees, arguments.depths),
        arguments.folds,
        arguments.as_pipeline,
    )
    _print_report(spark, get_sibling_path(arguments.model, "_report"))
    _print_report(spark, get_sibling_path(arguments.model, "_metrics"))
    print(f"Model saved to: {arguments.model}")


def _score(spark: SparkSession, arguments: argparse.Namespace) -> None:
    report_path = arguments.report or get_sibling_path(arguments.model, "_results")
    forest = _load_forest_from_path(spark, arguments.model)
    lines_df = read_lines(spark, arguments.test)
    score_and_report(
        lines_df,
        forest,
        report_path,
        model_name=arguments.model,
        input_name=arguments.test,
    )
    _print_report(spark, report_path)


def _predict(spark: SparkSession, arguments: argparse.Namespace) -> None:
    forest = _load_forest_from_path(spark, arguments.model)
    predictions_df = predict(
        read_lines(spark, arguments.samples), forest, arguments.output
    )
    status_counts = dict(predictions_df.groupBy("status").count().collect())
    print(
        f"Predicted {status_counts.get(ACCEPTED, 0)} lines and rejected {status_counts.get(REJECTED, 0)}."
    )
    for partition_dir in sorted(
        {file.rsplit("/", 1)[0] for file in predictions_df.inputFiles()}
    ):
        print(f"Saved to: {partition_dir}")


def _load_forest_from_path(spark: SparkSession, path: str) -> Forest:
    if ForestCatalog.is_in(spark, path):
        return ForestCatalog.read(spark, path).newest()
    return load_forest(spark, path)


def _run(spark: SparkSession, arguments: argparse.Namespace) -> None:
    options = {"work_dir": arguments.work} if "work" in arguments else {}
    result_df = get_builtin_queries()[arguments.query](
        spark, arguments.tables, **options
    )
    if arguments.output:
        result_df.write.parquet(arguments.output)
    else:
        result_df.show(arguments.rows, truncate=False)


def _print_report(spark: SparkSession, path: str) -> None:
    print(*read_page(spark, path), f"Saved to: {path}", sep="\n")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="gradewood", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    _configure_train_parser(
        subparsers.add_parser("train", help="tune, validate and save a forest")
    )
    _configure_score_parser(
        subparsers.add_parser("score", help="predict, evaluate and write a report")
    )
    _configure_predict_parser(
        subparsers.add_parser("predict", help="grade new samples")
    )
    _configure_run_parser(
        subparsers.add_parser(
            "run", help="run a ready-made query over the input tables"
        )
    )
    return parser


def _configure_train_parser(parser: argparse.ArgumentParser) -> None:
    tree_counts, depths = (sorted(set(values)) for values in zip(*STANDARD_GRID))
    parser.add_argument("training", help=_TEXT)
    parser.add_argument("validation", help=_TEXT)
    parser.add_argument(
        "model", help="the folder to save the model in; replaced if it exists"
    )
    parser.add_argument(
        "--trees", type=int, nargs="+", default=tree_counts, help="tree counts to try"
    )
    parser.add_argument(
        "--depths", type=int, nargs="+", default=depths, help="depths to try"
    )
    parser.add_argument(
        "--folds", type=int, default=NUM_FOLDS, help="cross-validation folds"
    )
    parser.add_argument(
        "--as-pipeline", action="store_true", help="save in MLlib's own format"
    )
    parser.set_defaults(run=_train)


def _configure_score_parser(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("model", help=_MODEL)
    parser.add_argument("test", help=_TEXT)
    parser.add_argument(
        "--report",
        help="the report's folder, replaced if it exists; by default <model>_results",
    )
    parser.set_defaults(run=_score)


def _configure_predict_parser(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("model", help=_MODEL)
    parser.add_argument("samples", help=f"{_TEXT}; it needs no column of grades")
    parser.add_argument(
        "output", help="the table of predictions, of which a run is a new version"
    )
    parser.set_defaults(run=_predict)


def _configure_run_parser(parser: argparse.ArgumentParser) -> None:
    subparsers = parser.add_subparsers(dest="query", metavar="query", required=True)
    for name, function in get_builtin_queries().items():
        description = inspect.getdoc(function)
        summary = description.splitlines()[0].replace("%", "%%")
        query_parser = subparsers.add_parser(
            name, help=summary, description=description
        )
        query_parser.add_argument(
            "tables", help="the folder that holds the input tables"
        )
        query_parser.add_argument(
            "--output", help="write the result as Parquet to this new folder"
        )
        query_parser.add_argument(
            "--rows", type=int, default=20, help="rows to print without --output"
        )
        if "work_dir" in inspect.signature(function).parameters:
            query_parser.add_argument(
                "--work", help="where to keep what is stored, for later runs too"
            )
    parser.set_defaults(run=_run)
