"""A count-min sketch of keys, reduced to the cells that were hit often enough to matter.

Spark merges the sketches of all partitions: each key adds one to a cell in every row of the sketch, partitions sum
their cells first, and the sums meet by cell.  An estimate is never below the true count, so a key that the sketch
calls rare is rare, while a few rare keys may look frequent.  What tasks receive is one bit per cell, whatever the size
of the corpus; beyond about one key per cell the sketch only becomes less selective.
"""

from __future__ import annotations

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bits of a cell number: 2**28 cells are 32 MB of bits for each row.
CELL_BITS = 28


def frequent_cells(keys: DataFrame, at_least: list[int], rows: int = 2, bits: int = CELL_BITS) -> list[Broadcast]:
    """For each count in ``at_least``, the cells of a sketch of column ``key`` (well mixed longs) that reach it.

    Each result is a broadcast bit array of ``rows * 2**bits`` bits for ``reach``.
    """
    spark = keys.sparkSession
    cells = F.explode(F.array(*(F.shiftrightunsigned("key", 64 - bits - r * bits).bitwiseAND((1 << bits) - 1) + (r << bits) for r in range(rows))))
    sums = keys.select(cells.alias("cell")).groupBy("cell").count().where(F.col("count") >= min(at_least))
    level = F.explode(F.filter(F.array(*map(F.lit, at_least)), lambda n: n <= F.col("count"))).alias("level")
    place = F.col("cell") + 1  # Spark's bitmaps count from 1
    packed = sums.select(place.alias("place"), level).groupBy("level", F.bitmap_bucket_number("place").alias("bucket"))
    arrays = {n: np.zeros((rows << bits) // 8, np.uint8) for n in at_least}
    for row in packed.agg(F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits")).collect():
        start = (row["bucket"] - 1) * 4096
        arrays[row["level"]][start : start + 4096] = np.frombuffer(row["bits"], np.uint8)
    return [spark.sparkContext.broadcast(arrays[n].tobytes()) for n in at_least]


def reach(cells: bytes, keys: np.ndarray, rows: int = 2, bits: int = CELL_BITS) -> np.ndarray:
    """Whether every row of the sketch estimates each key at the count that ``cells`` stands for, or above."""
    table, found = np.frombuffer(cells, np.uint8), np.ones(len(keys), bool)
    for r in range(rows):
        cell = (keys >> np.uint64(64 - bits - r * bits)) & np.uint64((1 << bits) - 1) | np.uint64(r << bits)
        found &= table[(cell >> np.uint64(3)).astype(np.int64)] >> (cell & np.uint64(7)).astype(np.uint8) & 1 > 0
    return found
