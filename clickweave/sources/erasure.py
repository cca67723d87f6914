"""Erasing visitors from a partitioned table.

Only partitions that hold a requested visitor are written anew, from their own remaining rows.  Spark's partition
overwrite skips partitions that get no row, so one that would be empty gets a single row of NULLs, which readers leave out.
A run that stopped midway is simply repeated: what is done already has no requested visitor left.

A list of requests that fits in each task's memory is sent to the rows.  These then stay with the files they come from, so
they are written to their partitions again without a shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickweave.sources.store import rebalanced

#: Requested visitors that are sent to every task; longer lists are joined by a shuffle.
SENT = 500_000


def erase_visitors(spark: SparkSession, path: str, schema: T.StructType, keys: list[str], visitor: Column, requests: DataFrame, sent: int = SENT) -> int:
    """Delete the rows whose ``visitor`` is in ``requests`` (one column); returns how many partitions were written."""
    rows = spark.read.schema(schema).parquet(path).withColumn("_visitor", visitor)
    asked = requests.select(F.col(requests.columns[0]).alias("_visitor")).where("_visitor is not null").distinct()
    few = asked.count() <= sent
    flagged = asked.withColumn("_asked", F.lit(1))
    if few:
        asked, flagged = F.broadcast(asked), F.broadcast(flagged)
    marked = rows.select(*keys, "_visitor").join(flagged, "_visitor", "left")
    counts = marked.groupBy(*keys).agg(F.count("_asked").alias("_gone"), F.count("*").alias("_held")).where("_gone > 0")
    # One row per partition folder at most, and Spark's driver lists these folders to read the table at all.
    touched = counts.collect()
    if not touched:
        return 0
    parts = spark.createDataFrame(touched, counts.schema)
    named = parts.select(*(F.col(k).alias(f"_{k}") for k in keys))
    here = reduce(Column.__and__, (F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys))
    # The first key is also compared with a list, so that other partitions are not read.
    first = {r[keys[0]] for r in touched}
    near = F.col(keys[0]).isin(*(v for v in first if v is not None))
    near = near | F.col(keys[0]).isNull() if None in first else near
    left = rows.where(near).join(F.broadcast(named), here, "left_semi").join(asked, "_visitor", "left_anti").drop("_visitor")
    emptied = parts.where("_gone = _held").select(*keys)
    kept = left.unionByName(emptied, allowMissingColumns=True)
    (kept if few else rebalanced(kept, keys)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*keys).parquet(path)
    return len(touched)
