"""Token totals by source, language and tokenizer version, kept current by signed changes.

A batch of changes holds +1 document and its tokens for an insert, the negative of both for a delete, and one row of
each for a revised count.  Every batch is reduced to signed sums and written to a folder of its own; the totals are
the sum over the committed batches, so nothing stored is ever rewritten and a batch sent twice counts once.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweave.llm.chunks import library_ids
from clickweave.sources.store import path_exists

KEYS = ["source", "lang", "tokenizer"]


def tokenizer_version(path: str) -> str:
    """File name and the start of the content's SHA-256, so that a changed vocabulary is another version."""
    with open(path, "rb") as f:
        return f"{os.path.basename(path)}@{hashlib.sha256(f.read()).hexdigest()[:12]}"


def token_count(spark: SparkSession, text: Column, tokenizer_file: str) -> Column:
    """Tokens of each whole text by a byte-level BPE of the tokenizers library; 0 for NULL and ''."""
    with open(tokenizer_file, encoding="utf-8") as f:
        tokenizer = spark.sparkContext.broadcast(f.read())

    @F.arrow_udf("long")
    def count(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        ids = library_ids(tokenizer.value)
        for batch in texts:
            yield pa.array([len(ids.text(t.as_py())) // 4 for t in batch], pa.int64())

    return count(text)


def signed_changes(before: DataFrame | None, after: DataFrame | None) -> DataFrame:
    """Changes that lead from one state of documents to another.

    Both have ``source``, ``lang``, ``tokenizer`` and ``n_tokens`` per document; None stands for no documents.  Give
    only the documents that were deleted or revised as ``before`` and those inserted or revised as ``after``.
    """
    sides = [
        side.select(*KEYS, F.lit(sign).cast("long").alias("n_docs"), (sign * F.coalesce("n_tokens", F.lit(0))).alias("n_tokens"))
        for side, sign in ((before, -1), (after, 1))
        if side is not None
    ]
    return sides[0].unionByName(sides[1]) if len(sides) == 2 else sides[0]


class TokenTotals:
    """Totals stored under ``path``, in any file system that Spark can write to."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def commit(self, batch: str, changes: DataFrame) -> bool:
        """Add a batch of signed changes; False, and no effect, if a batch of that name is already in.

        A batch counts once Spark has marked its folder as complete.  What a stopped attempt left is overwritten by
        the next one.  One writer at a time may commit a given batch name.
        """
        if not batch or "/" in batch:
            raise ValueError("a batch name must be usable as a folder name")
        folder = f"{self.path}/{batch}"
        if path_exists(self.spark, f"{folder}/_SUCCESS"):
            return False
        sums = changes.groupBy(*KEYS).agg(F.sum("n_docs").alias("n_docs"), F.sum("n_tokens").alias("n_tokens"))
        sums.coalesce(1).write.mode("overwrite").parquet(folder)
        return True

    def batches(self) -> list[str]:
        """Folders of the committed batches."""
        if not path_exists(self.spark, self.path):
            return []
        jvm = self.spark.sparkContext._jvm
        root = jvm.org.apache.hadoop.fs.Path(self.path)
        files = root.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        names = sorted(s.getPath().getName() for s in files.listStatus(root))
        return [f"{self.path}/{n}" for n in names if path_exists(self.spark, f"{self.path}/{n}/_SUCCESS")]

    def totals(self) -> DataFrame:
        """Documents and tokens by source, language and tokenizer version; groups without documents are left out."""
        schema = "source string, lang string, tokenizer string, n_docs long, n_tokens long"
        batches = self.batches()
        rows = self.spark.read.schema(schema).parquet(*batches) if batches else self.spark.createDataFrame([], schema)
        sums = rows.groupBy(*KEYS).agg(F.sum("n_docs").alias("n_docs"), F.sum("n_tokens").alias("n_tokens"))
        return sums.where("n_docs <> 0 or n_tokens <> 0")
