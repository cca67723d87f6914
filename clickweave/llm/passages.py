"""Removal of passages that occur before: every word in a window of words that also starts earlier in the corpus.

A first pass counts windows in a count-min sketch.  Neighbouring windows mostly share their least word shingle, so only
these shingles are counted: a window cannot occur more often than its least shingle does.  A second pass groups, by
their exact content, the windows whose shingle is estimated to repeat, and finds where each starts first.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickweave.llm.hashing import groups, least, mixed, shingles, word_hashes
from clickweave.llm.sketch import frequent_cells, reach
from clickweave.sources.store import Workspace


class _Windows:
    """The windows of a group of texts, as arrays over all their words."""

    def __init__(self, texts: list[str | None], size: int):
        words, self.counts = word_hashes(texts)
        self.ends = np.cumsum(self.counts)
        text_of = np.repeat(np.arange(len(texts)), self.counts)
        within = np.arange(len(words)) - (self.ends - self.counts)[text_of]
        starts = np.flatnonzero(within + size <= self.counts[text_of]) if len(words) else np.empty(0, np.int64)
        #: For each window: the text it is in, its first word's place there, and a hash of its words.
        self.text, self.start, self.at = text_of[starts], within[starts], starts
        self.hash = shingles(words, size)[starts] if len(starts) else np.empty(0, np.uint64)
        part = max(1, size // 2 - 2)
        self.inner = mixed(shingles(words, part), 1)
        self.span = size - part + 1
        self.least = least(self.inner, self.span)[starts] if len(starts) else self.hash

    def counted(self) -> np.ndarray:
        """The least shingle of some window, once for each place where one is."""
        lowest = np.zeros(len(self.inner) + self.span - 1, np.uint64)
        lowest[self.at + self.span - 1] = self.least
        # A shingle is counted if it is the least of one of the windows around it.
        around = ~least(~lowest, self.span) if len(self.at) else lowest[:0]
        return self.inner[around[: len(self.inner)] == self.inner[: len(around)]] if len(self.at) else self.hash


def _counted(docs: DataFrame, size: int) -> DataFrame:
    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(0).to_pylist()
            for a, b in groups(texts):
                yield pa.RecordBatch.from_arrays([pa.array(_Windows(texts[a:b], size).counted().view(np.int64))], ["key"])

    return docs.select("text").mapInArrow(keys, "key long")


def _candidates(docs: DataFrame, size: int, cells: Broadcast) -> DataFrame:
    """The first start in each document of every window that may repeat, with a 128-bit hash of its words."""

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts = batch.column(0), batch.column(1).to_pylist()
            for a, b in groups(texts):
                w = _Windows(texts[a:b], size)
                may = np.flatnonzero(reach(cells.value, w.least))
                order = np.lexsort((w.start[may], w.hash[may], w.text[may]))
                may = may[order]
                new = np.ones(len(may), bool)
                new[1:] = (w.hash[may][1:] != w.hash[may][:-1]) | (w.text[may][1:] != w.text[may][:-1])
                may = np.sort(may[new])
                # The least shingle is part of the window, so both hashes together are as good as a longer one.
                columns = [mixed(w.hash[may], 2).view(np.int64), w.least[may].view(np.int64)]
                yield pa.RecordBatch.from_arrays([*map(pa.array, columns), ids.take(pa.array(w.text[may] + a)), pa.array(w.start[may].astype(np.int32))], ["hash", "inner", "doc_id", "start"])

    return docs.select("doc_id", "text").mapInArrow(windows, "hash long, inner long, doc_id long, start int")


def remove_repeated_passages(docs: DataFrame, size: int = 20) -> DataFrame:
    """Remove each word covered by a window of ``size`` words that also starts earlier.

    Words lie between ASCII white space.  Earlier means a smaller doc_id, or the same document and an earlier start;
    windows are judged on the input, not on what is left.  Returns doc_id, n_words, n_removed and ``kept``, the
    remaining words joined by one space.  A NULL or empty text has no words.  Only doc_id (a long) and text of ``docs``
    are read.  A NULL id counts as the smallest.  Rows that share an id count as copies of one document: a window at
    the same place in them stays in each.
    """
    space = Workspace(docs.sparkSession, "passages")
    docs = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63))).alias("doc_id"), F.col("text").cast("string").alias("text"))
    (cells,) = frequent_cells(_counted(docs, size), [2])
    first = _candidates(docs, size, cells).groupBy("hash", "inner").agg(F.min("doc_id").alias("doc_id"), F.min_by("start", "doc_id").alias("start"))
    starts = space.save(first.groupBy("doc_id").agg(F.collect_list("start").alias("starts")), "first-starts")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, firsts = batch.column(1).to_pylist(), batch.column(2)
            for a, b in groups(texts):
                w = _Windows(texts[a:b], size)
                again = reach(cells.value, w.least)
                offset = w.ends - w.counts
                known = [f.values.to_numpy() + o for f, o in zip(firsts[a:b], offset.tolist(), strict=True) if f.is_valid]
                again &= ~np.isin(w.at, np.concatenate([w.at[:0], *known]))
                edges = np.zeros(int(w.ends[-1]) + size + 1, np.int64)
                edges[w.at[again]] += 1
                edges[w.at[again] + size] -= 1
                gone = np.cumsum(edges) > 0
                kept, removed = [], []
                for text, s, e in zip(texts[a:b], offset.tolist(), w.ends.tolist(), strict=True):
                    words, out = (text or "").encode().split(), gone[s:e]
                    removed.append(int(out.sum()))
                    kept.append(b" ".join([x for x, g in zip(words, out.tolist(), strict=True) if not g] if removed[-1] else words).decode())
                yield pa.RecordBatch.from_arrays([batch.column(0)[a:b], pa.array(w.counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())], ["doc_id", "n_words", "n_removed", "kept"])

    both = docs.join(starts, "doc_id", "left").select("doc_id", "text", "starts")
    done = both.mapInArrow(cut, "doc_id long, n_words long, n_removed long, kept string")
    return done.withColumn("doc_id", F.nullif("doc_id", F.lit(-(2**63))))
