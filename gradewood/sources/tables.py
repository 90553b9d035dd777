"""Table I/O. Each input table is a ``<name>.parquet`` file or directory in the data directory."""

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gradewood.schema import TABLE_SCHEMAS

DATASETS = ("training", "validation", "test")

# Per-core input limit for a micro-batch, so that a backlog is processed incrementally.
_STREAM_MEGABYTES_PER_CORE = 512


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_all_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the three sample tables, adding a ``dataset`` column that identifies the source."""
    tables = [
        read_table(spark, data_dir, f"{dataset}_samples").withColumn(
            "dataset", F.lit(dataset)
        )
        for dataset in DATASETS
    ]
    return reduce(DataFrame.union, tables)


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read an input table as a file stream with its declared schema."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    else:
        max_megabytes = (
            _STREAM_MEGABYTES_PER_CORE * spark.sparkContext.defaultParallelism
        )
        reader = reader.option("maxBytesPerTrigger", max_megabytes * 2**20)
    # The file stream source rejects a single-file path but accepts a glob that matches one file.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")


def get_overwrite_writer(df: DataFrame) -> DataFrameWriter:
    """Return a writer that replaces the whole target, even if dynamic partition overwrite is on."""
    return df.write.mode("overwrite").option("partitionOverwriteMode", "static")


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from Python values, via Arrow so scans need no Python workers."""
    struct_type = StructType.fromDDL(schema)
    columns = list(zip(*rows)) or [()] * len(struct_type)
    return spark.createDataFrame(
        pa.table([pa.array(c) for c in columns], struct_type.names), struct_type
    )
