"""Removal of lines that nearly repeat another line of the corpus, by MinHash.

Each line gets a signature of its character shingles, and lines that agree in a band of it are candidates.  Lines that
are linked, also through others, form a component, of which the first line in the corpus stays.  So the lines of a band
are first compared with one of them, on their exact shingle sets, then those outside the band's largest component with a few
more, and only those that are not in one component after that are compared with each other; no link within a band is lost.
In a large family of similar lines most are linked before that last step, which so has few pairs.  A bitmap of each line's shingles rules out most pairs before
that, inside the join: two bitmaps never differ in more bits than the sets in shingles.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickweave.llm.components import components
from clickweave.llm.hashing import groups, mixed, shingles
from clickweave.sources.store import Workspace

#: Characters of a shingle.
SIZE = 7
SPACE = " \t\n\v\f\r"
BANDS, ROWS = 8, 4
#: 64-bit words of a line's bitmap.
BITMAP = 16
#: Lines of a band that the ones outside its largest component are compared with at a time, and how many times.
CENTRES, STEPS = 32, 2
LAST_ID = 2**63 - 1


def _shingles(lines: list[str], size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the shingles of ``size`` characters of all lines, and the line that each is from."""
    text = "".join(lines)
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    lengths = np.fromiter(map(len, lines), np.int64, len(lines))
    line_of = np.repeat(np.arange(len(lines)), lengths)
    hashes = mixed(shingles(mixed(points), size))
    inside = line_of[: len(hashes)] == line_of[size - 1 :]
    return hashes[inside], line_of[: len(inside)][inside]


def bitmaps(lines: list[str], size: int) -> tuple[np.ndarray, np.ndarray]:
    """For each line, the number of its distinct shingles, and bits that say whether an odd number of them fall on each."""
    hashes, line_of = _shingles(lines, size)
    order, bits = np.lexsort((hashes, line_of)), 64 * BITMAP
    hashes, line_of = hashes[order], line_of[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (line_of[1:] != line_of[:-1])
    hashes, line_of = hashes[new], line_of[new]
    places = line_of * bits + ((hashes >> np.uint64(40)) % np.uint64(bits)).astype(np.int64)
    odd = np.bincount(places, minlength=len(lines) * bits).astype(np.uint8) & 1
    return np.bincount(line_of, minlength=len(lines)), np.packbits(odd).view(np.int64).reshape(-1, BITMAP)


def signatures(lines: list[str], size: int) -> np.ndarray:
    """For each line, a hash of every band of a one-permutation MinHash of its shingles of ``size`` characters."""
    bins = BANDS * ROWS
    hashes, line_of = _shingles(lines, size)
    none = np.uint64(2**64 - 1)
    least = np.full(len(lines) * bins, none)
    np.minimum.at(least, line_of * bins + (hashes % np.uint64(bins)).astype(np.int64), hashes)
    least = least.reshape(-1, bins)
    for _ in range(bins):  # an empty bin takes the value of the next one that is not
        empty = least == none
        if not empty.any():
            break
        least = np.where(empty, np.roll(least, -1, axis=1), least)
    return np.stack([mixed(shingles(mixed(least[:, b * ROWS : (b + 1) * ROWS].ravel()), ROWS)[::ROWS], b) for b in range(BANDS)], axis=1)


def _lists(values: np.ndarray) -> pa.Array:
    """The rows of a matrix of 64-bit values."""
    return pa.FixedSizeListArray.from_arrays(pa.array(values.view(np.int64).ravel()), values.shape[1]).cast(pa.list_(pa.int64()))


def long_enough(line: Column, size: int = SIZE) -> Column:
    """Whether a line is compared with others: it has ``size`` characters or more without the white space around it."""
    return F.length(F.btrim(line, F.lit(SPACE))) >= size


def _lines(docs: DataFrame, size: int) -> DataFrame:
    """Place and 64-bit content hash (Spark's ``xxhash64``) of every ``long_enough`` line, and band hashes of each content."""
    names = ["doc_id", "at", "line", "bands"]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            for a, b in groups(texts):
                rows = [(i, at, line) for i, t in zip(ids[a:b], texts[a:b], strict=True) for at, line in enumerate((t or "").split("\n")) if len(line.strip(SPACE)) >= size]
                if rows:
                    docs_, at, lines = map(list, zip(*rows, strict=True))
                    hashes = np.array([xxhash.xxh64_intdigest(x, seed=42) for x in lines], np.uint64).view(np.int64)
                    # Bands are found once for each content; at its other places they are NULL.
                    first = np.unique(hashes, return_index=True)[1]
                    places = np.full(len(lines), -1)
                    places[first] = np.arange(len(first))
                    bands = _lists(signatures([lines[i] for i in first.tolist()], size)).take(pa.array(places, mask=places < 0))
                    yield pa.RecordBatch.from_arrays([pa.array(docs_, pa.int64()), pa.array(at, pa.int32()), pa.array(hashes), bands], names)

    return docs.mapInArrow(read, "doc_id long, at int, line long, bands array<long>")


def _measured(content: DataFrame, size: int) -> DataFrame:
    """``line`` and ``content`` with ``bitmaps`` of the content."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lines = batch.column(1).to_pylist()
            for a, b in groups(lines, 1 << 17):
                n, bits = bitmaps(lines[a:b], size)
                yield pa.RecordBatch.from_arrays([*batch.slice(a, b - a).columns, pa.array(n, pa.int64()), _lists(bits)], ["line", "content", "n", "bitmap"])

    return content.mapInArrow(measure, "line long, content string, n long, bitmap array<long>")


def _close(percent: int) -> Column:
    """Whether the bitmaps of two lines differ in no more bits than similar lines of these sizes can differ in shingles."""
    differ = sum((F.bit_count(F.col("bitmap")[i].bitwiseXOR(F.col("other_bitmap")[i])) for i in range(BITMAP)), F.lit(0))
    return differ * (100 + percent) <= (100 - percent) * (F.col("n") + F.col("other_n"))


def repeated_lines(docs: DataFrame, percent: int = 80, size: int = SIZE) -> DataFrame:
    """``id`` and ``repeats``, the places from 0 of the lines to remove, for each document that has any.

    Two lines are linked if the Jaccard similarity of their sets of ``size``-character shingles is ``percent`` or more;
    lines of under ``size`` characters, such as a closing bracket, repeat by chance and always stay.  Words do not count,
    as many scripts have no spaces between them.  Of linked lines the one with the smallest doc_id, and there the first, stays.  A missing id is returned as ``LAST_ID`` and comes last.
    """
    space = Workspace(docs.sparkSession, "fuzzy-lines")
    docs = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST_ID)).alias("doc_id"), F.col("text").cast("string").alias("text"))
    lines = space.save(_lines(docs, size), "lines")

    # Of each distinct line: where it is first, and its bands.
    once = lines.groupBy("line").agg(F.min("doc_id").alias("doc_id"), F.min_by("at", "doc_id").alias("at"), F.first("bands", ignorenulls=True).alias("bands"))
    once = space.save(once, "distinct-lines")
    banded = once.select("line", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min("line").alias("other"), F.count("*").alias("held")).where("held > 1").select("band", "other")
    banded = space.save(banded.join(shared, "band"), "bands")

    where = once.select("line", "doc_id", "at").join(banded.select("line").distinct(), "line")
    content = docs.join(where, "doc_id").select("line", F.split("text", "\n", -1)[F.col("at")].alias("content")).where(F.xxhash64("content") == F.col("line")).distinct()
    content = space.save(_measured(content, size), "contents")

    @F.arrow_udf("boolean")
    def similar(columns: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for xs, ys in columns:
            out = []
            for x, y in zip(xs.to_pylist(), ys.to_pylist(), strict=True):
                a, b = ({t[i : i + size] for i in range(len(t) - size + 1)} for t in (x, y))
                both = len(a & b)
                out.append(100 * both >= percent * (len(a) + len(b) - both))
            yield pa.array(out, pa.bool_())

    def links(pairs: DataFrame) -> DataFrame:
        second = content.select(F.col("line").alias("other"), F.col("content").alias("second"), F.col("n").alias("other_n"), F.col("bitmap").alias("other_bitmap"))
        both = pairs.distinct().join(content, "line").join(second, "other").where(_close(percent))
        return both.where(similar("content", "second")).select("line", "other")

    def outside(rows: DataFrame, near: DataFrame, name: str) -> DataFrame:
        """The lines of bands that still hold several components, with their component and whether it is the largest."""
        rooted = rows.join(near.withColumnRenamed("node", "line"), "line", "left").withColumn("root", F.coalesce("root", "line"))
        parts = rooted.groupBy("band", "root").count().groupBy("band").agg(F.max_by("root", "count").alias("largest"), F.count("*").alias("held"))
        split = rooted.join(parts.where("held > 1"), "band")
        return space.save(split.select("band", "line", "n", "bitmap", "root", (F.col("root") == F.col("largest")).alias("main")), name)

    fields = ("line", "n", "bitmap", "root", "main")
    near = components(links(banded.where("line <> other").select("line", "other")), space)
    split = outside(banded.select("band", "line").join(content.select("line", "n", "bitmap"), "line"), near, "split")
    for step in range(STEPS):
        order = F.xxhash64("line", F.lit(step))
        centres = split.groupBy("band", F.pmod(order, F.lit(CENTRES))).agg(F.min(F.struct(order.alias("order"), *fields)).alias("c"))
        centres = centres.select("band", *(F.col(f"c.{c}").alias("other" if c == "line" else f"other_{c}") for c in fields))
        pairs = split.where("not main").join(centres, "band").where((F.col("root") != F.col("other_root")) & _close(percent))
        near = components(near.union(links(pairs.select("line", "other"))), Workspace(docs.sparkSession, "fuzzy-lines"))
        split = outside(split.select("band", "line", "n", "bitmap"), near, f"split-{step}")

    # What is left to compare: in each band, the lines outside its largest component with all those of other components.
    others = split.select("band", *(F.col(c).alias("other" if c == "line" else f"other_{c}") for c in fields))
    across = split.where("not main").join(others, "band").where((F.col("root") != F.col("other_root")) & (F.col("other_main") | (F.col("line") < F.col("other"))) & _close(percent))
    rest = links(across.select("line", "other"))
    roots = components(near.union(rest), Workspace(docs.sparkSession, "fuzzy-lines"))

    places = lines.select("doc_id", "at", "line").join(roots.withColumnRenamed("node", "line"), "line", "left").select("doc_id", "at", F.coalesce("root", "line").alias("root"))
    first = places.groupBy("root", "doc_id").agg(F.min("at").alias("at"), F.count("*").alias("n")).groupBy("root")
    first = first.agg(F.min("doc_id").alias("first_id"), F.min_by("at", "doc_id").alias("first_at"), F.sum("n").alias("n")).where("n > 1")
    again = places.join(first, "root").where("doc_id <> first_id or at <> first_at")
    return again.groupBy(F.col("doc_id").alias("id")).agg(F.collect_set("at").alias("repeats"))


def remove_repeated_lines(docs: DataFrame, **options: int) -> DataFrame:
    """``docs`` with the text of each document without its ``repeated_lines``; all other columns stay as they are.

    A NULL or empty text stays as it is.  Rows that share an id lose the lines at the same places.
    """
    repeats = repeated_lines(docs, **options).alias("r")
    stays = F.filter(F.split(F.col("d.text"), "\n", -1), lambda _, i: ~F.array_contains("r.repeats", i))
    text = F.when(F.col("r.repeats").isNull(), F.col("d.text")).otherwise(F.array_join(stays, "\n"))
    joined = docs.alias("d").join(repeats, F.coalesce(F.col("d.doc_id").cast("long"), F.lit(LAST_ID)) == F.col("r.id"), "left")
    return joined.select(*(text.alias(c) if c == "text" else F.col(f"d.`{c}`") for c in docs.columns))
