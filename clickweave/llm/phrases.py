"""Collocations: phrases whose words occur together far more often than apart, from a partitioned suffix tree of words.

Every word starts a suffix, cut to as many words as can still occur often.  The distinct suffixes and their counts are the
leaves of a suffix tree, which is built in parts that share nothing: the prefixes that suffixes start with are put into
groups within a memory budget, a prefix that is too large for it is first made longer by a word, and each group's subtrees
are built by itself.  The count of a phrase is the total of the leaves below it.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickweave.llm.cells import frequent_bits, holds
from clickweave.llm.hashing import LOWER, mixed
from clickweave.sources.store import Workspace

#: Leaves that a group of prefixes has at most, and a prefix that is not made longer.
BUDGET, LARGE = 500_000, 30_000
DEPTH = 4
#: Bytes of text that are split into words at a time.
PART = 1 << 21
_PLAIN = LOWER.translate(bytes.maketrans(b".,;:!?\v\f\r", b"\n" * 9))
_BLANK = np.isin(np.arange(256), [9, 10, 32])


class _Words(NamedTuple):
    """The words of a part: a number for each, what the numbers stand for, their languages, and whether the next word follows on."""

    codes: np.ndarray
    known: pa.Array
    lang: np.ndarray
    joined: np.ndarray


def _read(batch: pa.RecordBatch) -> Iterator[tuple[_Words, pa.Array]]:
    """The words of all texts part by part, with the names of the languages; ``batch`` has lang and text."""
    langs = pc.fill_null(batch.column(0), "und").dictionary_encode()
    texts = pc.binary_join_element_wise(pc.fill_null(batch.column(1), "").cast(pa.large_string()), pa.scalar("", pa.large_string()), pa.scalar("\n", pa.large_string()))
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2].to_pybytes()[offsets[0] : offsets[-1]].translate(_PLAIN)
    ends, at = offsets[1:] - offsets[0], 0
    while at < len(data):
        end = data.find(b"\n", min(at + PART, len(data) - 1)) + 1  # no phrase goes on after a line
        part = np.frombuffer(data, np.uint8, end - at, at)
        blank = _BLANK[part]
        change = np.flatnonzero(np.diff(blank, prepend=True))
        first, last = change[::2], change[1::2]
        if len(first):
            places = np.concatenate([[0], np.cumsum(last - first)])
            words = pa.Array.from_buffers(pa.large_string(), len(first), [None, pa.py_buffer(places), pa.py_buffer(part[~blank])]).dictionary_encode()
            line = np.cumsum(part == 10, dtype=np.int32)[first]
            text = np.searchsorted(ends, first + at, side="right")
            yield _Words(words.indices.to_numpy().astype(np.int64), words.dictionary, langs.indices.to_numpy()[text].astype(np.int64), np.append(line[1:] == line[:-1], False)), langs.dictionary
        at = end


def _keys(words: _Words, langs: pa.Array) -> list[np.ndarray]:
    """For each word keys of the phrases of one, two and up to DEPTH words that start with it, by language."""
    hashes = [np.array([xxhash.xxh3_64_intdigest(w) for w in names.to_pylist()], np.uint64) for names in (words.known, langs)]
    word = hashes[0][words.codes]
    keys = [mixed(word + mixed(hashes[1], 1)[words.lang])]
    for k in range(1, DEPTH):
        keys.append(mixed(mixed(keys[-1], k) + np.roll(word, -k), 2))
    return keys


def _follow(on: np.ndarray) -> np.ndarray:
    """Whether a phrase and the one that starts a word later are both ``on``."""
    return on & np.append(on[1:], False)


def _leaves(rows: DataFrame, at_least: int) -> DataFrame:
    """``lang``, ``suffix`` and ``n``, how often each suffix of up to DEPTH words occurs.

    A suffix is as long as it can occur ``at_least`` times; all words that cannot are counted as one empty suffix.
    """

    def keys(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for words, langs in _read(batch):
            word, pair, *_ = _keys(words, langs)
            once, counts = np.unique(word, return_counts=True)
            yield np.concatenate([np.repeat(once, np.minimum(counts, at_least)), pair[words.joined]])

    often = frequent_bits(rows, keys, min(at_least, 65_535))

    def longer_keys(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for words, langs in _read(batch):
            _, pair, *more = _keys(words, langs)
            on = words.joined.copy()
            on[on] = holds(often, pair[on])
            for longer in more:
                on = _follow(on)
                yield longer[on]

    often_longer = frequent_bits(rows, longer_keys, min(at_least, 65_535))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words, langs in _read(batch):
                known = pa.concat_arrays([words.known, pa.array([""], words.known.type)])  # the last one stands for all rare words
                on, (word, pair, *more) = words.joined.copy(), _keys(words, langs)
                on[on] = holds(often, pair[on])
                goes = [on]
                for longer in more:
                    goes.append(_follow(goes[-1]))
                    goes[-1][goes[-1]] = holds(often_longer, longer[goes[-1]])
                n, v = len(on), len(known)
                first = np.where(on | holds(often, word), words.codes, v - 1) + words.lang * v
                alone = np.bincount(first[~on], minlength=1)
                for depth_codes, counts in ((np.flatnonzero(alone)[:, None], alone[alone > 0]), _deep(first, words.codes, goes, v, n)):
                    if len(counts):
                        lang, code = np.divmod(depth_codes[:, 0], v)
                        names = [known.take(pa.array(c, mask=c < 0)) for c in (code, *depth_codes[:, 1:].T)]
                        suffix = pc.binary_join_element_wise(*names, pa.scalar(" ", pa.large_string()), null_handling="skip")
                        yield pa.RecordBatch.from_arrays([langs.take(pa.array(lang)).cast(pa.string()), suffix.cast(pa.string()), pa.array(counts)], ["lang", "suffix", "n"])

    return rows.mapInArrow(cut, "lang string, suffix string, n long").groupBy("lang", "suffix").agg(F.sum("n").alias("n"))


def _deep(first: np.ndarray, codes: np.ndarray, goes: list[np.ndarray], v: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct suffixes of two words and more, as rows of word numbers (-1 after the end), and their counts.

    ``goes`` says for two, three and more words whether a suffix is that long.
    """
    deep = np.flatnonzero(goes[0])
    columns, group = [first[deep]], first[deep]
    for k, on in enumerate(goes, 1):
        columns.append(np.where(on[deep], codes[np.minimum(deep + k, n - 1)], -1))
        group = np.unique(group, return_inverse=True)[1] * (v + 1) + columns[-1] + 1
    _, place, counts = np.unique(group, return_index=True, return_counts=True)
    return np.stack(columns, 1)[place], counts


def _start(text: str | Column, words: int) -> Column:
    return F.substring_index(text, " ", words)


def _grouped(leaves: DataFrame, budget: int, large: int, space: Workspace) -> DataFrame:
    """Add ``group``, so that suffixes with a prefix in common are together and no group is expected beyond ``budget``.

    Prefixes with over ``large`` leaves are made longer by a word, up to all words but the last.
    """
    rows, groups = leaves.withColumn("prefix", _start("suffix", 1)), max(1, -(-2 * leaves.count() // budget))
    for words in range(2, DEPTH):
        heavy = space.save(rows.groupBy("lang", "prefix").agg(F.count("*").alias("held")).where(F.col("held") > large), f"large-{words - 1}")
        rows = rows.join(heavy, ["lang", "prefix"], "left").withColumn("prefix", F.when(F.col("held").isNull(), F.col("prefix")).otherwise(_start("suffix", words))).drop("held")
    return rows.withColumn("group", F.pmod(F.xxhash64("lang", "prefix"), F.lit(groups)))


def _subtrees(table: pa.Table) -> pa.Table:
    """Every node of the subtrees of one group: ``lang``, ``phrase``, its number of ``words`` and the total ``n`` of its leaves."""
    table = table.combine_chunks()
    lang, suffix = (table[c].chunk(0) for c in ("lang", "suffix"))
    words, n, langs = pc.split_pattern(suffix, " "), table["n"].to_numpy(), lang.dictionary_encode().indices.to_numpy()
    length, path, out = pc.list_value_length(words).to_numpy(), None, []
    for depth in range(1, int(length.max()) + 1):
        rows = np.flatnonzero(length >= depth)
        word = pc.list_element(words.filter(pa.array(length >= depth)), depth - 1)
        path = word if path is None else pc.binary_join_element_wise(path.filter(pa.array(length[reached] >= depth)), word, " ")
        reached = rows
        codes = path.dictionary_encode()
        key = codes.indices.to_numpy().astype(np.int64) + langs[rows].astype(np.int64) * (len(codes.dictionary) + 1)
        _, place, group = np.unique(key, return_index=True, return_inverse=True)
        total = np.zeros(len(place), np.int64)
        np.add.at(total, group, n[rows])
        out.append(pa.table([lang.take(pa.array(rows[place])), path.take(pa.array(place)), pa.array(np.full(len(place), depth, np.int32)), pa.array(total)], ["lang", "phrase", "words", "n"]))
    return pa.concat_tables(out)


def phrase_counts(docs: DataFrame, at_least: int = 30, budget: int = BUDGET, large: int = LARGE) -> tuple[DataFrame, DataFrame]:
    """Phrases of up to DEPTH words that occur ``at_least`` times in a language, and the number of all words by language.

    The first table has lang, phrase, words and n, the second lang and total.
    """
    space = Workspace(docs.sparkSession, "phrases")
    leaves = space.save(_leaves(docs.select(F.col("lang").cast("string"), F.col("text").cast("string")), at_least), "leaves")
    nodes = _grouped(leaves.where("suffix <> ''"), budget, large, space).select("group", "lang", "suffix", "n").groupBy("group").applyInArrow(lambda t: _subtrees(t.select(["lang", "suffix", "n"])), "lang string, phrase string, words int, n long")
    # A prefix that was made longer is the root of several subtrees.
    counts = nodes.groupBy("lang", "phrase", "words").agg(F.sum("n").alias("n")).where(F.col("n") >= at_least)
    return space.save(counts, "counts"), leaves.groupBy("lang").agg(F.sum("n").alias("total"))


def collocations(docs: DataFrame, at_least: int = 30, percent: int = 80, top: int = 2000, **options: int) -> DataFrame:
    """The ``top`` phrases of two to four words of each language, by how closely their words belong together.

    A-Z count as a-z.  Phrases do not go beyond ``. , ; : ! ?`` or a line; words lie between spaces and tabs.  A phrase
    that occurs a times and can be cut into parts that occur l and r times scores floor(2000000 * a / (l + r)) at its worst
    cut, the first one at equal scores.  Left out are phrases of under ``at_least`` occurrences and those that lie inside a
    longer one which occurs at least ``percent`` percent as often.  Returns lang, rank (from 1), phrase, a, l, r, n (all
    words of the language) and score; equal scores go by a, then by the phrase.  A NULL language is ``und``, and a NULL or
    empty text has no words.  Only lang and text of ``docs`` are read; repeated rows count each time.
    """
    counts, totals = phrase_counts(docs, at_least, **options)
    phrases, words = counts.where("words > 1"), F.split("phrase", " ")

    def part(start: Column | int, length: Column | int) -> Column:
        return F.array_join(F.slice(words, start, length), " ")

    inner = F.flatten(F.transform(F.sequence(F.lit(2), F.size(words) - 1), lambda k: F.transform(F.sequence(F.lit(1), F.size(words) - k + 1), lambda s: part(s, k))))
    longer = phrases.where("words > 2").select("lang", F.explode(F.array_distinct(inner)).alias("phrase"), "n").groupBy("lang", "phrase").agg(F.max("n").alias("longer"))
    free = phrases.join(longer, ["lang", "phrase"], "left").where(F.col("longer").isNull() | (F.lit(100).cast("decimal(20,0)") * F.col("longer") < F.lit(percent).cast("decimal(20,0)") * F.col("n")))

    cuts = free.select("lang", "phrase", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), F.size(words) - 1)).alias("cut"))
    cuts = cuts.withColumns({"left": part(1, F.col("cut")), "right": part(F.col("cut") + 1, F.size(words))})
    sides = (counts.select("lang", F.col("phrase").alias(side), F.col("n").alias(name)) for side, name in (("left", "l"), ("right", "r")))
    for side, name in zip(sides, ("left", "right"), strict=True):
        cuts = cuts.join(side, ["lang", name])
    score = F.expr("(2000000 * cast(a as decimal(20,0))) div (cast(l as decimal(20,0)) + r)")
    worst = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("worst")).select("lang", "phrase", "a", "worst.l", "worst.r", "worst.score")
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    best = worst.withColumn("rank", rank.cast("long")).where(F.col("rank") <= top)
    return best.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", F.col("total").alias("n"), "score")
