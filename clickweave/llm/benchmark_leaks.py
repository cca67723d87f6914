"""Passages of benchmark items in documents, by a prefix-filtered set join.

Each run of ``size`` words of an item is a window.  A document that holds a window holds its rarest word, so that word is
the whole prefix the join needs.  Words are ranked by how often the documents use them; an equality join finds where a
window's rarest word stands in a document, the bounds of the text drop places where the window would not fit, and the
words around the rest are compared one by one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickweave.llm.words import lowered_word, piece_count, pieces, spaced
from clickweave.sources.store import Workspace

#: Windows that are sent to all executors at a time: about 20 MB.
BLOCK = 100_000


def item_windows(items: DataFrame, size: int) -> DataFrame:
    """Every run of ``size`` words of each item; all words of an item that has fewer."""
    words = items.select(F.col("item_id").cast("string").alias("item_id"), F.split(spaced(F.col("text")), " ", -1).alias("all")).where("all[0] <> ''")
    length = F.least(F.size("all"), F.lit(size))
    starts = words.select("item_id", "all", length.alias("length"), F.explode(F.sequence(F.lit(1), F.size("all") - length + 1)).alias("start"))
    return starts.select("item_id", F.slice("all", F.col("start"), F.col("length")).alias("window")).distinct()


def find_leaks(docs: DataFrame, items: DataFrame, size: int = 10) -> DataFrame:
    """Words of each document that lie in a window of an item, and the items found.

    Words consist of letters, digits and non-ASCII characters, with A-Z in lower case.  Returns doc_id, n_words, n_hit
    (words inside any occurrence of a window), and ``items``, the sorted distinct ids as strings.  A NULL or empty text,
    or one without words, has no hits, and an item like that has no windows; an item without an id is left out.  Each
    row of ``docs`` is judged by its own text, also where ids repeat.  Only doc_id and text of ``docs`` and item_id and
    text of ``items`` are read.
    """
    space = Workspace(docs.sparkSession, "benchmark-leaks")
    windows = space.save(item_windows(items.where("item_id is not null"), size), "windows")
    # Dealt by hash to blocks that are nine tenths full on average, so that none exceeds BLOCK.
    total = windows.count()
    blocks = -(-total * 10 // (BLOCK * 9)) if total > BLOCK else min(total, 1)
    windows = windows.withColumn("block", F.pmod(F.xxhash64("item_id", "window"), F.lit(max(blocks, 1))))
    texts = docs.select("doc_id", pieces(F.col("text")).alias("words"))

    found = None
    for block in range(blocks):
        mine = windows.where(F.col("block") == block)
        known = mine.select(F.explode("window").alias("word")).distinct()
        counts = space.save(texts.select(F.explode("words").alias("piece")).select(lowered_word(F.col("piece")).alias("word")).join(F.broadcast(known), "word").groupBy("word").count(), f"counts-{block}")
        placed = mine.select("item_id", "window", F.posexplode("window").alias("place", "word")).join(F.broadcast(counts), "word")
        rarest = placed.groupBy("item_id", "window").agg(F.min(F.struct("count", "word", "place")).alias("rare"), F.count("*").alias("n")).where(F.col("n") == F.size("window"))
        tokens = rarest.select(F.col("rare.word").alias("word"), F.col("rare.place").alias("place"), "item_id", "window")
        at = texts.select("doc_id", F.size("words").alias("n"), F.posexplode("words").alias("at", "piece")).withColumn("word", lowered_word(F.col("piece")))
        start = F.col("at") - F.col("place")
        fits = at.join(F.broadcast(tokens), "word").where((start >= 0) & (start + F.size("window") <= F.col("n")))
        part = fits.select("doc_id", F.struct((start + 1).alias("start"), "window", "item_id").alias("place"))
        found = part if found is None else found.unionByName(part)
    if found is None:
        found = docs.select("doc_id", F.lit(None).cast("struct<start int, window array<string>, item_id string>").alias("place")).where("false")
    places = space.save(found.groupBy("doc_id").agg(F.collect_list("place").alias("places")), "places").withColumnRenamed("doc_id", "id")
    both = docs.select("doc_id", "text").join(places, F.col("doc_id").eqNullSafe(F.col("id")), "left").select("doc_id", pieces(F.col("text")).alias("words"), "places")
    there = lambda p: F.transform(F.slice("words", p["start"], F.size(p["window"])), lowered_word) == p["window"]
    held = both.select("doc_id", piece_count(F.col("words")).alias("n_words"), F.coalesce(F.filter("places", there), F.array()).alias("places"))
    covered = F.array_distinct(F.flatten(F.transform("places", lambda p: F.sequence(p["start"], p["start"] + F.size(p["window"]) - 1))))
    return held.select("doc_id", "n_words", F.size(covered).cast("long").alias("n_hit"), F.array_sort(F.array_distinct("places.item_id")).alias("items"))
