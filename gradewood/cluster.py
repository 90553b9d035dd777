"""Utilities for size checks, repartitioning, caching and concurrent Spark jobs."""

from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from statistics import median_low
from threading import Condition
from typing import TypeVar

from pyspark import StorageLevel, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

# Maximum row count for broadcasting a narrow table (a few short columns).
MAX_BROADCAST_ROWS = 500_000

_reserved_bytes: list[int] = []
_reservation_condition = Condition()


def has_at_most_rows(rows: DataFrame, limit: int) -> bool:
    """Return whether there are at most ``limit`` rows, stopping the scan once it is exceeded."""
    return not rows.select().offset(limit).take(1)


def can_broadcast(rows: DataFrame) -> bool:
    """Return whether a narrow table has few enough rows to broadcast."""
    return has_at_most_rows(rows, MAX_BROADCAST_ROWS)


def repartition_small_input(df: DataFrame) -> DataFrame:
    """Repartition a small input across all cores before expensive per-row work.

    Inputs that already have enough partitions, as large ones do, are not shuffled.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if 2 * df.rdd.getNumPartitions() <= parallelism
        else df
    )


def run_concurrently(
    spark: SparkSession,
    job: Callable[[Item], Result],
    items: Sequence[Item],
    max_workers: int = 8,
) -> list[Result]:
    """Run independent Spark jobs concurrently to reduce executor idle time."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        return [future.result() for future in futures]


@contextmanager
def cached_on_disk(rows: DataFrame) -> Iterator[None]:
    """Eagerly persist a DataFrame for a ``with`` block, on disk only to keep memory free."""
    rows.persist(StorageLevel.DISK_ONLY)
    try:
        rows.count()
        yield
    finally:
        rows.unpersist()


def get_cache_capacity(spark: SparkSession) -> int:
    """Estimate the total storage memory of the current executors, in bytes."""
    executor_infos = spark.sparkContext._jsc.sc().statusTracker().getExecutorInfos()
    storage_bytes = [info.totalOnHeapStorageMemory() for info in executor_infos] or [0]
    # Assume identical executors. The list includes the driver, which runs tasks only in local mode.
    return median_low(storage_bytes) * max(len(storage_bytes) - 1, 1)


@contextmanager
def reserved_cache(spark: SparkSession, size: int) -> Iterator[None]:
    """Reserve ``size`` bytes of cache, blocking until they fit with other threads' reservations.

    A workload larger than the whole cache runs once no other reservations remain and spills to disk.
    """

    def has_capacity() -> bool:
        return not _reserved_bytes or sum(_reserved_bytes) + size <= get_cache_capacity(
            spark
        )

    with _reservation_condition:
        _reservation_condition.wait_for(has_capacity)
        _reserved_bytes.append(size)
    try:
        yield
    finally:
        with _reservation_condition:
            _reserved_bytes.remove(size)
            _reservation_condition.notify_all()
