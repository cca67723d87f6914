"""Which keys may occur often: one counter a key hash, packed for the shuffle and reduced to one bit.

Tasks count the cells that their keys fall in and send each cell in two bytes, so counting costs a fraction of the keys
themselves.  Counts of different keys in a cell add up: a key that is said to be rare is rare, while a few rare keys may
look frequent.  The result has 2**28 bits, whatever the size of the corpus; with far more distinct keys than cells it only
rules out less.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession

from clickweave.llm.sketch import CELL_BITS, reach


class Bits:
    """A bit for each cell, which travels compressed: over a small corpus nearly all bits are 0."""

    def __init__(self, data: bytes):
        self.data = data

    def __getstate__(self) -> bytes:
        return zlib.compress(self.data, 1)

    def __setstate__(self, state: bytes) -> None:
        self.data = zlib.decompress(state)


#: Keys that a task holds before it sends their cells.
HELD = 1 << 21
_LOW = 16
_PACKED = "bucket int, cells binary, counts binary"


def _pack(keys: list[np.ndarray]) -> pa.RecordBatch:
    cells, counts = np.unique(np.concatenate(keys) >> np.uint64(64 - CELL_BITS), return_counts=True)
    bucket = (cells >> np.uint64(_LOW)).astype(np.int32)
    first = np.flatnonzero(np.diff(bucket, prepend=-1))
    ends = [*first[1:].tolist(), len(bucket)]
    low, many = cells.astype("<u2"), np.minimum(counts, 65535).astype("<u2")
    parts = list(zip(first.tolist(), ends, strict=True))
    return pa.RecordBatch.from_arrays([pa.array(bucket[first]), pa.array([low[a:b].tobytes() for a, b in parts], pa.binary()), pa.array([many[a:b].tobytes() for a, b in parts], pa.binary())], ["bucket", "cells", "counts"])


def frequent_bits(rows: DataFrame, keys: Callable[[pa.RecordBatch], Iterator[np.ndarray]], at_least: int) -> Broadcast:
    """Bits for ``holds`` of the cells that ``at_least`` (65,535 at most) of the keys fall in.

    ``keys`` gives well mixed unsigned 64-bit keys for each Arrow batch of ``rows``, in arrays of any length.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for some in keys(batch):
                held.append(some)
                size += len(some)
                if size >= HELD:
                    yield _pack(held)
                    held, size = [], 0
        if size:
            yield _pack(held)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bucket, sums = None, np.zeros(1 << _LOW, np.int64)

        def row() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([bucket], pa.int32()), pa.array([zlib.compress(np.packbits(sums >= at_least, bitorder="little").tobytes(), 1)], pa.binary())], ["bucket", "bits"])

        for batch in batches:
            for b, cells, counts in zip(*(batch.column(i) for i in range(3)), strict=True):
                if b.as_py() != bucket:
                    if bucket is not None:
                        yield row()
                    bucket = b.as_py()
                    sums[:] = 0
                sums[np.frombuffer(cells.as_buffer(), "<u2")] += np.frombuffer(counts.as_buffer(), "<u2")
        if bucket is not None:
            yield row()

    packed = rows.mapInArrow(pack, _PACKED).repartition("bucket").sortWithinPartitions("bucket")
    bits = np.zeros(1 << CELL_BITS - 3, np.uint8)
    for found in packed.mapInArrow(add, "bucket int, bits binary").collect():  # 4,096 rows of 8 KB at most
        bits[found["bucket"] << _LOW - 3 : found["bucket"] + 1 << _LOW - 3] = np.frombuffer(zlib.decompress(found["bits"]), np.uint8)
    return rows.sparkSession.sparkContext.broadcast(Bits(bits.tobytes()))


def holds(bits: Broadcast, keys: np.ndarray) -> np.ndarray:
    """Whether each key may have reached the count that ``bits`` stands for."""
    return reach(bits.value.data, keys, rows=1)


def release_shuffles(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files of tables that nothing refers to any more.

    It does so when the driver's JVM collects garbage, which a large heap can put off until long after the job.
    """
    spark.sparkContext._jvm.System.gc()
