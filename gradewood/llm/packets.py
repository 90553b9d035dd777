"""Shuffle large numbers of small records by packing them into one row per task and destination.

Shuffling a record of a few small integers as its own row takes four times the bytes, and far more
time, than shuffling it in a compressed array.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, SparkSession

from gradewood.llm.words import run_starts

PACKET_SCHEMA = "shard bigint, records bigint, packet binary"

# Approximate number of records a task processes at a time.
CHUNK_RECORDS = 2**19

# Maximum number of destinations per task. Higher shard counts use a multi-stage shuffle so that
# packets stay large.
FAN_OUT = 2**12


def pack(records: np.ndarray) -> bytes:
    """Compress an array by byte plane, storing constant bytes only once."""
    rows = (
        np.ascontiguousarray(records)
        .view(np.uint8)
        .reshape(len(records), records.itemsize)
    )
    first_row = rows[:1].max(axis=0, initial=0)
    # Record sizes are multiples of four bytes, and 32-bit words compare faster than single bytes.
    words = zip(rows.view("<u4").T, first_row.view("<u4"))
    diff_mask = np.array(
        [np.bitwise_or.reduce(word ^ base) for word, base in words]
    ).view(np.uint8)
    planes = np.ascontiguousarray(rows.T[np.flatnonzero(diff_mask)])
    header = (
        len(records).to_bytes(8, "little") + first_row.tobytes() + diff_mask.tobytes()
    )
    return header + zstandard.compress(planes.ravel(), 1)


def unpack(packet: bytes, dtype: np.dtype) -> np.ndarray:
    """Decompress an array serialised by ``pack``."""
    count = int.from_bytes(packet[:8], "little")
    width = dtype.itemsize
    first_row, diff_mask = np.frombuffer(packet, np.uint8, 2 * width, 8).reshape(
        2, width
    )
    planes = np.frombuffer(zstandard.decompress(packet[8 + 2 * width :]), np.uint8)
    rows = np.frombuffer(bytearray(first_row) * count, np.uint8)
    for i, offset in enumerate(np.flatnonzero(diff_mask)):
        rows[offset::width] = planes[i * count : (i + 1) * count]
    return rows.view(dtype)


def broadcast(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast a value with its class definitions, since executors may not have this package."""

    class CloudpickleWrapper:
        def __reduce__(self):
            return cloudpickle.loads, (cloudpickle.dumps(value),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())


def iter_chunks(
    arrays: Iterable[np.ndarray], size: int = CHUNK_RECORDS
) -> Iterator[np.ndarray]:
    """Rebatch arrays into non-empty chunks of approximately ``size`` records."""
    buffer, count = [], 0
    for array in arrays:
        buffer.append(array)
        count += len(array)
        if count >= size:
            yield from np.array_split(concat_records(buffer), count // size)
            buffer, count = [], 0
    if count:
        yield concat_records(buffer)


def concat_records(arrays: list[np.ndarray]) -> np.ndarray:
    """Concatenate arrays of the same dtype, copying raw bytes rather than individual fields."""
    return np.concatenate([array.view(np.uint8) for array in arrays]).view(
        arrays[0].dtype
    )


@dataclass(frozen=True)
class ShuffleChannel:
    """The record dtype and hash partitioning scheme for a shuffle.

    Attributes:
        hash_of: computes the 64-bit hash that determines each record's shard.
    """

    dtype: np.dtype
    shards: int
    hash_of: Callable[[np.ndarray], np.ndarray]

    def send(self, records: np.ndarray, hop: int = 0) -> pa.RecordBatch:
        """Partition records by destination and pack them into rows matching ``PACKET_SCHEMA``."""
        span = self._spans()[hop]
        partition_ids = ((self.hash_of(records) >> 32) * self.shards >> 32) // span
        partition_ids = partition_ids.astype(np.min_scalar_type(self.shards // span))
        sort_indices = np.argsort(partition_ids, kind="stable")
        starts = run_starts(partition_ids[sort_indices])
        partitions = np.split(records.take(sort_indices), starts)[1:]
        return pa.record_batch(
            {
                "shard": partition_ids[sort_indices[starts]].astype(np.int64) * span,
                "records": np.diff(starts, append=len(records)),
                "packet": pa.array(
                    [pack(partition) for partition in partitions], pa.binary()
                ),
            }
        )

    def receive(self, packets: pa.Table) -> np.ndarray:
        """Unpack zero or more packets into a single array of records."""
        arrays = [
            unpack(packet, self.dtype) for packet in packets["packet"].to_pylist()
        ]
        return concat_records(arrays or [np.empty(0, self.dtype)])

    def relay(self, packets: DataFrame) -> DataFrame:
        """Shuffle and repack packets until each one targets a single shard."""
        for hop in range(1, len(self._spans())):
            shuffled = packets.hint("rebalance", "shard").sortWithinPartitions("shard")
            packets = shuffled.mapInArrow(
                partial(self._forward, hop=hop), PACKET_SCHEMA
            )
        return packets

    def _forward(
        self, batches: Iterator[pa.RecordBatch], hop: int
    ) -> Iterator[pa.RecordBatch]:
        packets = (packet.as_py() for batch in batches for packet in batch["packet"])
        for records in iter_chunks(unpack(packet, self.dtype) for packet in packets):
            yield self.send(records, hop)

    def _spans(self) -> list[int]:
        """Return the number of shards covered by one packet at each hop."""
        spans = [1]
        while spans[0] * FAN_OUT < self.shards:
            spans.insert(0, spans[0] * FAN_OUT)
        return spans
