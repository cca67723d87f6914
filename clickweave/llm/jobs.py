"""Corpus jobs over a folder of tables: ``job(spark, folder) -> DataFrame``.

``documents`` holds doc_id, text, lang, source and n_chars, ``benchmark`` item_id and text, ``labels`` doc_id and
quality, ``embeddings`` vec_id and embedding.  Tokenizer files lie in the folder that the environment variable TOKENIZER_DIR names, unless another one is
given.  Jobs that change or encode texts return digests of what they made, next to the counts.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweave.llm import bpe
from clickweave.llm.benchmark_leaks import find_leaks
from clickweave.llm.byte_repeats import remove_repeated_bytes
from clickweave.llm.licenses import scan_licenses
from clickweave.llm.near_copies import near_copy_groups
from clickweave.llm.passages import remove_repeated_passages
from clickweave.llm.fuzzy_lines import remove_repeated_lines
from clickweave.llm.personal_data import FORMATS, find_personal_data, fit_spans, labelled_spans
from clickweave.llm.phrases import collocations
from clickweave.llm.quality import fit_rules, score_quality
from clickweave.llm.token_counts import TokenTotals, signed_changes, token_count, tokenizer_version
from clickweave.llm.token_files import read_token_files, write_token_files
from clickweave.llm.whitening import whiten
from clickweave.sources.store import Workspace

END_ID = 2


def _table(spark: SparkSession, folder: str, name: str = "documents") -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _tokenizer(name: str, tokenizer_dir: str | None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def _sha256(value: str | Column) -> Column:
    return F.sha2(F.col(value).cast("binary") if isinstance(value, str) else value.cast("binary"), 256)


def bpe_round_trip(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode every document, decode its ids, and return digests of both."""
    ranks = _tokenizer("byte_bpe_multi_50k.tiktoken", tokenizer_dir)
    both = _table(spark, folder).select("doc_id", bpe.bpe_round_trip(spark, F.col("text"), ranks).alias("both")).select("doc_id", "both.*")
    n_tokens = (F.octet_length("ids") / 4).cast("long").alias("n_tokens")
    return both.select("doc_id", n_tokens, _sha256("ids").alias("ids_sha256"), _sha256("decoded").alias("decoded_sha256"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove the words of passages of 20 words and more that occur before."""
    cut = remove_repeated_passages(_table(spark, folder))
    return cut.select("doc_id", "n_words", "n_removed", _sha256("kept").alias("kept_sha256"))


def token_totals(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Count the tokens of every document, bring stored totals to that state in several batches, and return them.

    One document in eight comes in as its first half and is revised, another one is deleted and comes back, and a third
    is new in the last batch.  The batch of revisions is sent twice.
    """
    path, space = _tokenizer("byte_bpe_50k.json", tokenizer_dir), Workspace(spark, "token-totals")
    part, text = F.pmod(F.xxhash64("doc_id"), F.lit(8)), F.col("text")
    draft = F.when(part == 0, F.left(text, F.floor(F.length(text) / 2).cast("int")))
    version = F.lit(tokenizer_version(path)).alias("tokenizer")
    counts = _table(spark, folder).select("source", "lang", version, part.alias("part"), token_count(spark, text, path).alias("n_tokens"), token_count(spark, draft, path).alias("draft"))
    counts = space.save(counts, "counts")

    drafts, whole = counts.where("part = 0").withColumn("n_tokens", F.col("draft")), counts.where("part = 0")
    revised = signed_changes(drafts, whole)
    totals = TokenTotals(spark, space.table_path("totals"))
    totals.commit("first", signed_changes(None, drafts.unionByName(counts.where("part between 1 and 6"))))
    totals.commit("revised", revised)
    totals.commit("deleted", signed_changes(counts.where("part = 1"), None))
    totals.commit("revised", revised)
    totals.commit("last", signed_changes(None, counts.where("part in (1, 7)")))
    return totals.totals()


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Find e-mail addresses, IP addresses, card and phone numbers, and spans that a model takes for personal data."""
    found = find_personal_data(_table(spark, folder), fit_spans(labelled_spans(spark)))
    listed = lambda *columns: F.array_join(F.transform(F.concat(*columns), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    counts = [F.size(kind).cast("long").alias(f"n_{kind}") for kind in FORMATS]
    return found.select("doc_id", *counts, _sha256(listed(*FORMATS)).alias("base_sha256"), listed(*FORMATS, "more").alias("spans"))


def fuzzy_line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """The documents without lines that nearly repeat an earlier line."""
    return remove_repeated_lines(_table(spark, folder))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Find passages of ten words and more that documents share with benchmark items."""
    found = find_leaks(_table(spark, folder), _table(spark, folder, "benchmark"))
    n_items = F.size("items").cast("long").alias("n_items")
    return found.select("doc_id", "n_words", "n_hit", n_items, _sha256(F.array_join("items", ",")).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def token_file_index(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the token ids of every document to files, read them back, and return where each document lies."""
    path = Workspace(spark, "token-files").table_path("ids")
    write_token_files(_table(spark, folder), _tokenizer("byte_bpe_50k.json", tokenizer_dir), path, END_ID)
    n_tokens = (F.octet_length("ids") / 4).cast("long").alias("n_tokens")
    return read_token_files(spark, path).select("doc_id", "start", n_tokens, F.crc32("ids").alias("ids_crc32"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents whose sets of four-word shingles have a Jaccard similarity of 0.85 or more."""
    return near_copy_groups(_table(spark, folder))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Learn quality rules from the labelled documents and apply them, with the fixed limits, to all."""
    docs = _table(spark, folder)
    scored = score_quality(docs, fit_rules(docs, _table(spark, folder, "labels")))
    return scored.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Find documents that name or quote a license."""
    return scan_licenses(_table(spark, folder))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Project every embedding on the four leading components, scaled to variance 1; a deviation beyond a long is NULL."""
    return whiten(_table(spark, folder, "embeddings")).withColumn("deviation", F.col("deviation").try_cast("long"))


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Remove the bytes of strings of 50 bytes and more that a document before holds."""
    return remove_repeated_bytes(_table(spark, folder)).withColumn("kept_sha256", _sha256("kept")).drop("kept")


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return collocations(_table(spark, folder))
