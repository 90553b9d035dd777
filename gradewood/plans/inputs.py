"""Input readers shared by several queries."""

from pyspark.sql import DataFrame, SparkSession

from gradewood.cluster import repartition_small_input
from gradewood.functions.samples import is_complete
from gradewood.operators.features import filter_usable
from gradewood.operators.parsing import lines_of_dataset
from gradewood.sources.tables import read_table


def read_usable_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the training samples with finite feature values and a valid label."""
    return filter_usable(read_table(spark, data_dir, "training_samples"))


def read_usable_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the validation samples with finite feature values and a valid label."""
    return filter_usable(
        repartition_small_input(read_table(spark, data_dir, "validation_samples"))
    )


def read_complete_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the validation samples with finite feature values, including unlabelled ones."""
    return repartition_small_input(
        read_table(spark, data_dir, "validation_samples")
    ).filter(is_complete())


def read_delivered_lines(
    spark: SparkSession, data_dir: str, dataset: str | None = None
) -> DataFrame:
    """Read the raw lines of the delivered files, optionally filtered to one dataset."""
    lines_df = repartition_small_input(read_table(spark, data_dir, "csv_lines"))
    if dataset is None:
        return lines_df
    return lines_of_dataset(lines_df, read_table(spark, data_dir, "csv_files"), dataset)


def prediction_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the logged predictions of all models."""
    return read_table(spark, data_dir, "prediction_log")
