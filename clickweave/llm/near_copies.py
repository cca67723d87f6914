"""Groups of documents with nearly the same word shingles, by an exact similarity join.

Two sets that are similar enough share tokens in their prefixes, the first tokens in an order common to all documents.
Tokens are ordered by frequency class.  A token that occurs nowhere else only fills the prefix.  A rare one is an index
key by itself.  Frequent ones, which say little alone, are dealt into subclasses, the prefix is extended by one token
for each subclass, and pairs of tokens in a subclass are the keys.  Candidates are then verified on their whole sets.

What is wanted are groups, not pairs.  So the documents of a key are first compared with one of them, and only those
that are not in one group after that are compared with each other; no link between groups is lost.  There, a short
bitmap of each set rules out most pairs inside the join: two bitmaps never differ in more bits than the sets in tokens.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickweave.llm.components import components
from clickweave.llm.hashing import groups, mixed, shingles, word_hashes
from clickweave.llm.sketch import frequent_cells, reach
from clickweave.sources.store import Workspace

#: One in so many shingles, by hash, is counted.  The others come last in the order, where prefixes hardly get.
COUNTED = 4
#: Documents that must hold a shingle for it to count as frequent.
FREQUENT = 100
#: 64-bit words of a set's bitmap.
BITMAP = 8
LAST_ID = 2**63 - 1


def shingle_sets(texts: list[str | None], size: int) -> list[np.ndarray]:
    """The sorted distinct hashes of each text's shingles of ``size`` words; the whole text is one if it has fewer."""
    words, counts = word_hashes(texts, lower=True)
    ends, sums = np.cumsum(counts), mixed(shingles(words, size), size)
    out = []
    for start, end in zip((ends - counts).tolist(), ends.tolist(), strict=True):
        n = end - start
        out.append(np.unique(sums[start : end - size + 1]) if n >= size else mixed(shingles(words[start:end], n), n) if n else words[:0])
    return out


def _spread(n: int) -> int:
    """Subclasses of frequent tokens for a set of ``n``: about one for each 16 to 32 tokens."""
    return 1 << max(0, (n // 16).bit_length() - 1)


def index_keys(tokens: np.ndarray, kind: np.ndarray, percent: int) -> set[int]:
    """Keys such that two similar, unequal sets share one.

    ``kind`` is 0 for tokens of no other set, 1 for rare and 2 for frequent ones.  Similar sets differ in size by at
    most ``percent``, so keys for the subclasses of the own size and of the largest partner's meet those of any partner.
    """
    n = len(tokens)
    missing = n - (percent * n + 99) // 100  # tokens that a similar set can lack
    order = np.lexsort((tokens, kind))
    keys: set[int] = set()
    for spread in {_spread(n), _spread(100 * n // percent)}:
        certain, classes = 0, {}
        for token, k in zip(tokens[order].tolist(), kind[order].tolist(), strict=True):
            if k == 2:
                held = classes.setdefault(token // COUNTED % spread, [])
                keys.update(hash((token, other)) for other in held)
                certain += bool(held)
                held.append(token)
            else:
                certain += 1
                if k:
                    keys.add(hash((token,)))
            if certain > missing:
                break
    return keys


def parities(tokens: np.ndarray) -> np.ndarray:
    """A bitmap of a set: each bit says whether an odd number of tokens fall on it."""
    bits = 64 * BITMAP
    return np.packbits(np.bincount((tokens >> np.uint64(40)) % np.uint64(bits), minlength=bits).astype(np.uint8) & 1).view(np.int64)


def _signatures(docs: DataFrame, size: int, percent: int, repeated: Broadcast, frequent: Broadcast) -> DataFrame:
    """Of each document: the size and a 128-bit hash of its set, and keys, set and bitmap if it can have similar ones."""
    names = ["doc_id", "n", "one", "two", "keys", "tokens", "bitmap"]
    types = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), *[pa.list_(pa.int64())] * 3]

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            for a, b in groups(texts):
                rows = []
                for doc_id, tokens in zip(ids[a:b], shingle_sets(texts[a:b], size), strict=True):
                    n, counted = len(tokens), tokens % np.uint64(COUNTED) == 0
                    kind = np.full(n, 2)
                    kind[counted] = reach(repeated.value, tokens[counted], 1).astype(int) + reach(frequent.value, tokens[counted], 1)
                    alone = int((kind == 0).sum()) > n - (percent * n + 99) // 100
                    keys = [] if alone else sorted(index_keys(tokens, kind, percent))
                    one, two = (int(mixed(tokens, s).sum(dtype=np.uint64).view(np.int64)) for s in (11, 12))
                    rows.append((doc_id, n, one, two, keys, tokens.view(np.int64) if keys else None, parities(tokens) if keys else None))
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names)

    return docs.mapInArrow(sign, "doc_id long, n long, one long, two long, keys array<long>, tokens array<long>, bitmap array<long>")


def _similar(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose sets really are similar."""

    @F.arrow_udf("boolean")
    def holds(left: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for xs, ys in left:
            out = []
            for x, y in zip(xs, ys, strict=True):
                both = len(np.intersect1d(x.values.to_numpy(), y.values.to_numpy(), assume_unique=True))
                out.append(100 * both >= percent * (len(x) + len(y) - both))
            yield pa.array(out, pa.bool_())

    a, b = (sets.select(F.col("doc_id").alias(k), F.col("tokens").alias(f"{k}_tokens")) for k in "ab")
    return pairs.join(a, "a").join(b, "b").where(holds("a_tokens", "b_tokens")).select("a", "b")


def _fit(a: str, b: str) -> Column:
    """Whether two sets can be similar: what one shares with any other set leaves room for the size of the other."""
    return (F.col(f"{a}_room") >= F.col(f"{b}_n")) & (F.col(f"{b}_room") >= F.col(f"{a}_n"))


def _close(a: str, b: str, percent: int) -> Column:
    """Whether the bitmaps of two sets differ in no more bits than similar sets of these sizes can differ in tokens."""
    differ = sum((F.bit_count(F.col(f"{a}_bitmap")[i].bitwiseXOR(F.col(f"{b}_bitmap")[i])) for i in range(BITMAP)), F.lit(0))
    return differ * (100 + percent) <= (100 - percent) * (F.col(f"{a}_n") + F.col(f"{b}_n"))


def _pairs(rows: DataFrame) -> DataFrame:
    """Distinct pairs of ids whose sets can be similar."""
    return rows.where((F.col("a") != F.col("b")) & _fit("a", "b")).select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def near_copy_groups(docs: DataFrame, percent: int = 85, size: int = 4) -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of ``percent`` or more, and group them.

    Words lie between ASCII white space, with A-Z in lower case.  A set holds the distinct shingles of ``size`` words,
    or the whole text as one if it has fewer words.  Returns doc_id, n_shingles and component_id, the smallest doc_id
    that links lead to.  A NULL, empty or blank text has an empty set and no links.  Rows that share an id are one
    group; a NULL id comes after all others.  Only doc_id (a long) and text of ``docs`` are read.
    """
    space = Workspace(docs.sparkSession, "near-copies")
    docs = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST_ID)).alias("doc_id"), F.col("text").cast("string").alias("text"))

    def tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(0).to_pylist()
            for a, b in groups(texts):
                both = np.concatenate(shingle_sets(texts[a:b], size))
                yield pa.RecordBatch.from_arrays([pa.array(both[both % np.uint64(COUNTED) == 0].view(np.int64))], ["key"])

    repeated, frequent = frequent_cells(docs.select("text").mapInArrow(tokens, "key long"), [2, FREQUENT], rows=1)
    signed = space.save(_signatures(docs, size, percent, repeated, frequent), "signatures")

    # Equal sets are one node from here on: the smallest id that has the set.
    first = signed.where("n > 0").groupBy("one", "two").agg(F.min("doc_id").alias("first"))
    nodes = space.save(signed.select("doc_id", "n", "one", "two").join(first, ["one", "two"], "left").select("doc_id", "n", F.coalesce("first", "doc_id").alias("first")), "nodes")
    sets = signed.where("tokens is not null").join(nodes.where("doc_id = first").select("doc_id").distinct(), "doc_id", "left_semi")
    alone = sets.select("doc_id", F.explode("tokens").alias("token")).groupBy("token").agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("held")).where("held = 1")
    # A similar set has at most so many tokens: similarity asks for an overlap of percent / (100 + percent) of both sizes.
    room = F.floor(((100 + percent) * (F.col("n") - F.coalesce("own", F.lit(0))) - percent * F.col("n")) / percent)
    known = space.save(sets.join(alone.groupBy("doc_id").agg(F.count("*").alias("own")), "doc_id", "left").select("doc_id", "n", room.alias("room"), "keys"), "known")
    keyed = space.save(known.where(100 * F.col("room") >= percent * F.col("n")).select("doc_id", "n", "room", F.explode("keys").alias("key")), "keys")

    # The document with the fewest tokens of its own is most likely what the others were made from.
    own = F.col("n") - F.col("room")
    centre = keyed.groupBy("key").agg(*(F.min_by(c, own).alias(k) for c, k in (("doc_id", "b"), ("n", "b_n"), ("room", "b_room"))), F.count("*").alias("held")).where("held > 1")
    near = keyed.select("key", F.col("doc_id").alias("a"), F.col("n").alias("a_n"), F.col("room").alias("a_room")).join(centre, "key")
    links = space.save(_similar(_pairs(near), sets, percent), "links")

    # What is left to compare: under each key, the documents outside its largest group with all those of other groups.
    linked = sets.select("doc_id", "bitmap").join(components(links, space).withColumnRenamed("node", "doc_id"), "doc_id", "left")
    keyed = keyed.join(linked.withColumn("root", F.coalesce("root", "doc_id")), "doc_id")
    parts = keyed.groupBy("key", "root").count().groupBy("key").agg(F.max_by("root", "count").alias("largest"), F.count("*").alias("held"))
    split = keyed.join(parts.where("held > 1"), "key")
    split = space.save(split.select("key", "doc_id", "n", "room", "bitmap", "root", (F.col("root") == F.col("largest")).alias("main")), "split")
    left, right = (split.select("key", *(F.col(c).alias(k) for c, k in (("doc_id", side), *((c, f"{side}_{c}") for c in ("n", "room", "bitmap", "root", "main"))))) for side in "ab")
    across = left.where("not a_main").join(right, "key").where((F.col("a_root") != F.col("b_root")) & (F.col("b_main") | (F.col("a") < F.col("b"))) & _fit("a", "b") & _close("a", "b", percent))
    rest = space.save(_similar(_pairs(across), sets, percent), "more-links")

    same = nodes.where("doc_id <> first").select(F.col("doc_id").alias("a"), F.col("first").alias("b"))
    roots = components(links.unionByName(rest).unionByName(same), Workspace(docs.sparkSession, "near-copies"))
    found = nodes.join(roots.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    ids = [F.nullif(c, F.lit(LAST_ID)) for c in (F.col("doc_id"), F.coalesce("root", "doc_id"))]
    return found.select(ids[0].alias("doc_id"), F.col("n").alias("n_shingles"), ids[1].alias("component_id"))
