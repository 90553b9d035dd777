"""Intermediate tables materialized to shared storage so they survive executor loss."""

from itertools import count

from pyspark.sql import DataFrame, SparkSession

from gradewood.sources.folders import make_unique_path

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# A single row can hold a whole text or table chunk, so use small row groups and check their size
# from the first row.
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": 16 * 2**20,
    "parquet.page.size.row.check.min": 1,
}


def write_table(df: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Write a DataFrame to a new Parquet directory and read it back.

    Upstream shuffle files are cleaned up immediately, so a job only needs enough disk for its
    largest step rather than for all steps combined.
    """
    spark = df.sparkSession
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, True)
    try:
        df.write.options(**_PARQUET_OPTIONS).partitionBy(*partition_by).parquet(path)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)
    return spark.read.schema(df.schema).parquet(path)


class Scratch:
    """Context manager for the temporary tables of one operator run. Deletes them on exit."""

    def __init__(self, spark: SparkSession, purpose: str):
        self.spark = spark
        self._purpose = purpose
        self._folder = make_unique_path(spark, purpose)
        self._numbers = count()
        self._paths: dict[DataFrame, str] = {}

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *exc_info) -> None:
        self._remove(self._folder)

    def table(self, df: DataFrame) -> DataFrame:
        """Materialize a DataFrame as a temporary table that is valid until the context exits."""
        path = f"{self._folder}/{next(self._numbers)}"
        materialized = write_table(df, path)
        self._paths[materialized] = path
        return materialized

    def result(self, df: DataFrame) -> DataFrame:
        """Materialize a DataFrame as a result table that outlives the context."""
        return write_table(df, make_unique_path(self.spark, f"{self._purpose}-result"))

    def drop(self, *tables: DataFrame) -> None:
        """Delete temporary tables before the context exits."""
        for table in tables:
            self._remove(self._paths.pop(table))

    def _remove(self, scratch_dir: str) -> None:
        sc = self.spark.sparkContext
        path = sc._jvm.org.apache.hadoop.fs.Path(scratch_dir)
        path.getFileSystem(sc._jsc.hadoopConfiguration()).delete(path, True)
