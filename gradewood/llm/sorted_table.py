"""Parquet tables that are bucketed and sorted by a key for shuffle-free joins."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from gradewood.sources.folders import create_marker, glob_paths


def get_or_init_bucket_count(
    spark: SparkSession, path: str, requested_buckets: int | None
) -> int:
    """Return the bucket count recorded at ``path``.

    For a new store, record ``requested_buckets``, defaulting to the number of shuffle partitions.
    """
    for marker in glob_paths(spark, path, "_buckets-*"):
        return int(marker.rpartition("-")[2])
    n_buckets = requested_buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    create_marker(spark, f"{path}/_buckets-{n_buckets}")
    return n_buckets


@dataclass(frozen=True)
class SortedTable:
    """A Parquet directory that is bucketed and sorted by its first column.

    Spark only reads bucketing metadata from its catalog. The directory is registered there just
    long enough to build a plan, so it needs no persistent metastore and works from any session.
    """

    spark: SparkSession
    path: str
    schema: str
    buckets: int

    def read(self) -> DataFrame:
        """Read the table's current contents."""
        with self._in_catalog() as name:
            return self.spark.table(name)

    def append(self, df: DataFrame) -> None:
        """Append rows, writing one sorted file per affected bucket."""
        columns = StructType.fromDDL(self.schema).names
        create_marker(self.spark, f"{self.path}/_buckets-{self.buckets}")
        with self._in_catalog() as name:
            df.select(columns).repartition(self.buckets, columns[0]).write.insertInto(
                name
            )

    @contextmanager
    def _in_catalog(self) -> Iterator[str]:
        name = f"sorted_{uuid.uuid4().hex}"
        key = StructType.fromDDL(self.schema).names[0]
        location = self.path.replace("\\", "\\\\").replace("'", "\\'")
        self.spark.sql(
            f"CREATE TABLE {name} ({self.schema}) USING parquet "
            f"CLUSTERED BY ({key}) SORTED BY ({key}) INTO {self.buckets} BUCKETS "
            f"LOCATION '{location}'"
        )
        try:
            yield name
        finally:
            # The table is external, so dropping it does not delete the data files.
            self.spark.sql(f"DROP TABLE {name}")
