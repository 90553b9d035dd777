"""Base class and shared helpers for streaming jobs.

Spark's state store tracks seen ids and running aggregates, so the cost of a micro-batch depends on
its size rather than on the stream's history. Rows may be arbitrarily late, so there is no
watermark: the state retains one id per row, on disk in RocksDB.

Each write is tagged with the micro-batch's idempotency token. When a batch is replayed after a
restart, committed writes are skipped and the remaining ones are executed.
"""

import logging
from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from gradewood.forest import Forest
from gradewood.sources.catalog import ForestCatalog
from gradewood.sources.folders import create_marker, glob_paths
from gradewood.sources.versioned import VersionedTable

_log = logging.getLogger(__name__)

_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


class StreamJob(ABC):
    """Base streaming job. Its tables and checkpoint share a directory and must be kept together."""

    output_mode = "append"

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        self._tables: list[VersionedTable] = []

    @abstractmethod
    def transform(self, *streams: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations, including any stateful operators."""

    @abstractmethod
    def store(self, batch_df: DataFrame, token: str) -> None:
        """Update the job's tables from a transformed micro-batch, reading it only once."""

    def start(
        self,
        *streams: DataFrame,
        trigger_interval: str | None = None,
        state_partitions: int | None = None,
    ) -> StreamingQuery:
        """Start the streaming query.

        Args:
            trigger_interval: processing-time interval such as ``"5 minutes"``. If omitted, the
                query processes all available data and stops.
            state_partitions: number of state store partitions, fixed at the first start. Defaults
                to the session's ``spark.sql.shuffle.partitions``. Allow one per 100 million rows
                over the lifetime of the stream.
        """
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        writer = (
            self.transform(*streams)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self._store_once)
            .option("checkpointLocation", f"{self.path}/checkpoint")
            .trigger(**trigger)
        )
        with _configure_state_store(self.spark, state_partitions):
            return writer.start()

    def catch_up(
        self, *streams: DataFrame, state_partitions: int | None = None
    ) -> None:
        """Process everything that has arrived since the last run, then return."""
        self.start(*streams, state_partitions=state_partitions).awaitTermination()

    def _store_once(self, batch_df: DataFrame, batch_id: int) -> None:
        token = f"batch{batch_id}"
        if any(table.has_write(token) for table in self._tables):
            # A replay skips the write that consumes this batch, so evaluate it to advance the state.
            batch_df.write.format("noop").mode("append").save()
        self.store(batch_df, token)
        _log.info("%s has stored batch %d.", type(self).__name__, batch_id)

    def _table(
        self,
        name: str,
        schema: str,
        key: Sequence[str] = (),
        partition_by: Sequence[str] = (),
    ) -> VersionedTable:
        table = VersionedTable(
            self.spark, f"{self.path}/{name}", schema, key, partition_by
        )
        self._tables.append(table)
        return table

    def _pinned_forest(self, catalog: ForestCatalog) -> Forest:
        """Pin the latest forest on the first start and return the same one after every restart."""
        markers = glob_paths(self.spark, self.path, "model_id=*")
        if markers:
            return catalog.get(int(markers[0].rsplit("=", 1)[1]))
        forest = catalog.newest()
        create_marker(self.spark, f"{self.path}/model_id={forest.model_id}")
        return forest


def deduplicate_stream(stream: DataFrame, key: str) -> DataFrame:
    """Deduplicate a stream on a non-null key, regardless of how late duplicates arrive.

    Streaming ``dropDuplicates`` has no partial aggregation before the shuffle and would send all
    duplicates of a row to one task, so each Arrow batch is first deduplicated map-side.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, first_indices = np.unique(batch[key].to_numpy(), return_index=True)
            yield batch.take(first_indices)

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates([key])


@contextmanager
def _configure_state_store(
    spark: SparkSession, partitions: int | None
) -> Iterator[None]:
    """Temporarily set the configuration that a streaming query locks in at its first start.

    State store options already set on the session take precedence.
    """
    store_defaults = {
        "spark.sql.streaming.stateStore.providerClass": _ROCKSDB,
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": True,
        "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": False,
    }
    overrides = {
        name: value
        for name, value in store_defaults.items()
        if spark.conf.get(name, None) is None
    }
    if partitions:
        overrides["spark.sql.shuffle.partitions"] = partitions
    original_conf = {name: spark.conf.get(name, None) for name in overrides}
    for name, value in overrides.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
