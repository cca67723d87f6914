"""Where jobs keep the tables they write.

Jobs write intermediate and result tables (the stored clickstream,
session and feature tables, fitted parameters, saved models) under the
shared folder the cluster names in ``spark.checkpoint.dir``.  Every job
run takes a fresh sub-folder, so concurrent runs never collide and a
rerun never reads another run's half-written output.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session.

    Read from ``spark.checkpoint.dir``.  Only a local-mode session without
    that setting gets a private folder of its own; on a cluster the setting
    is required, because a machine-local folder is not visible to the
    executors.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="clickweave-")
        spark.conf.set(CHECKPOINT_CONF, root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


class Workspace:
    """A run folder under the checkpoint root for the tables of one job run."""

    def __init__(self, spark: SparkSession, job: str, root: str | None = None):
        self.spark = spark
        base = (root or checkpoint_root(spark)).rstrip("/")
        self.path = f"{base}/clickweave/{job}-{uuid.uuid4().hex[:12]}"
        self._written: set[str] = set()

    def table_path(self, name: str) -> str:
        return f"{self.path}/{name}"

    def write(self, df: DataFrame, name: str, partition_by: list[str] | None = None, file_rows: int = 0) -> str:
        """Write ``df`` as parquet under this run and return its path; ``file_rows`` limits the rows of a file."""
        path = self.table_path(name)
        self._written.add(name)
        if partition_by:
            rebalanced(df, partition_by).write.mode("overwrite").option("maxRecordsPerFile", file_rows).partitionBy(*partition_by).parquet(path)
        else:
            df.write.mode("overwrite").option("maxRecordsPerFile", file_rows).parquet(path)
        return path

    def save(self, df: DataFrame, name: str, partition_by: list[str] | None = None, file_rows: int = 0) -> DataFrame:
        """Write ``df`` and read it back, cutting its lineage."""
        path = self.write(df, name, partition_by, file_rows)
        return self.spark.read.schema(df.schema).parquet(path) if not partition_by else self.spark.read.parquet(path)

    def drop(self, *names: str) -> None:
        """Delete tables that this run wrote and no longer reads; any other name is an error."""
        for name in names:
            self._written.remove(name)
            store, path = _located(self.spark, self.table_path(name))
            store.delete(path, True)


def rebalanced(df: DataFrame, keys: list[str]) -> DataFrame:
    """Group rows by the partition columns of a write, with task sizes left to AQE.

    Without it every task writes one file per partition value it holds
    (tasks x values small files).  The rebalance hint lets adaptive
    execution split a large value over several tasks and merge small ones.
    """
    return df.hint("rebalance", *keys)


def _located(spark: SparkSession, path: str) -> tuple:
    """The Hadoop file system that serves ``path``, and the path as it takes it."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, asked of the Hadoop file system that serves it."""
    store, hpath = _located(spark, path)
    return bool(store.exists(hpath))
