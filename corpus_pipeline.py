"""From raw documents to token ids: five stages, each over all that the one before kept.

Every stage takes ``(spark, docs, folder)``, where ``folder`` also holds ``labels`` and ``benchmark``, and returns the
columns of ``documents``; the last one returns token ids.  ``run`` stores each stage's result under the session's
checkpoint folder, so a lost executor costs a stage's tasks at most.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweave.llm.benchmark_leaks import find_leaks
from clickweave.llm.bpe import bpe_encode
from clickweave.llm.fuzzy_lines import long_enough, remove_repeated_lines
from clickweave.llm.near_copies import near_copy_groups
from clickweave.llm.quality import fit_rules, score_quality
from clickweave.llm.words import spaced, word_count
from clickweave.sources.store import Workspace


#: Benchmark items of fewer words say what any document may say.
ITEM_WORDS = 5


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that fail the fixed limits or a rule learnt from the labelled documents.

    Each row is judged by its own text, also where ids repeat or are missing.
    """
    rules = fit_rules(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("doc_id"), "text")
    return score_quality(rows, rules).where("kept").select("doc_id.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop lines that nearly repeat an earlier one, and documents of which nothing is left.

    Lines that are too short to be compared do not count as left where others were dropped.
    """
    cut = remove_repeated_lines(docs.withColumn("before", F.length("text"))).where(F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    left = F.exists(F.split("text", "\n", -1), lambda line: long_enough(line))
    return cut.where((F.length("text") == F.col("before")) | left).drop("before").withColumn("n_chars", F.length("text").cast("long"))


def keep_one_copy(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of each group of near copies, keep the document with the smallest id.

    Copies share 80% of their five-word shingles, so one changed passage in ten does not make another document.  Rows that
    share an id are versions of one document, of which one stays; rows without an id are not compared and all stay.
    """
    groups = near_copy_groups(docs.where("doc_id is not null"), percent=80, size=5).where("doc_id = component_id")
    versions = groups.groupBy(F.col("doc_id").alias("kept_id")).agg(F.count("*").alias("kept_versions"))
    rows = docs.join(versions, F.col("doc_id") == F.col("kept_id"))
    one = F.min_by(F.struct(*(F.col(f"`{c}`") for c in docs.columns)), F.xxhash64("text")).alias("one")
    several = rows.where("kept_versions > 1").groupBy("kept_id").agg(one).select("one.*")
    return rows.where("kept_versions = 1").select(docs.columns).unionByName(several).unionByName(docs.where("doc_id is null"))


def drop_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item of ``ITEM_WORDS`` words or more.

    Each row is judged by its own text, also where ids repeat or are missing.
    """
    items = spark.read.parquet(f"{folder}/benchmark.parquet").where(word_count(spaced(F.col("text"))) >= ITEM_WORDS)
    row = F.struct("doc_id", F.xxhash64("text").alias("content"))
    leaking = find_leaks(docs.select(row.alias("doc_id"), "text"), items).where("n_hit > 0").select(F.col("doc_id").alias("leaking")).distinct()
    return docs.join(leaking, row == F.col("leaking"), "left_anti")


def encode(spark: SparkSession, docs: DataFrame, folder: str, ranks_file: str | None = None) -> DataFrame:
    """Token ids of every document, as little-endian 32-bit integers, next to its id, language and source."""
    ranks = ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    ids = docs.select("doc_id", "lang", "source", bpe_encode(spark, F.col("text"), ranks).alias("ids"))
    return ids.withColumn("n_tokens", (F.octet_length("ids") / 4).cast("long"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality rules", keep_good),
    ("line dedup", drop_repeated_lines),
    ("near-copy groups", keep_one_copy),
    ("benchmark leaks", drop_leaks),
    ("token ids", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs, space = spark.read.parquet(f"{folder}/documents.parquet"), Workspace(spark, "corpus-pipeline")
    for name, stage in STAGES:
        docs = space.save(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
