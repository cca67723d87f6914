"""Files of token ids in Simple-8b blocks.

Each 64-bit word starts with a 4-bit selector that says how many ids share the other 60 bits; ids too wide for sharing
escape to a word of their own.  A file set is a Parquet data set with one row per block of whole documents: the words,
and the offsets of the block and its documents.  Spark's writer commits it, so lost executors leave nothing half
written, and any store that Spark reaches will do.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweave.llm.chunks import library_ids

#: Ids in a word by selector; each id gets 60 // count bits.  The first is the escape: one id of up to 60 bits.
COUNTS = np.array([1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])
BLOCK_IDS = 1 << 16
BLOCKS = "shard int, block int, start long, n_ids long, doc_ids array<long>, lengths array<long>, words binary"


def _room(ids: np.ndarray) -> np.ndarray:
    """How many ids as wide as each one fit in a word."""
    limits = np.array([1 << (60 // int(c)) for c in COUNTS[::-1]], np.uint64)
    return COUNTS[::-1][np.searchsorted(limits, ids.astype(np.uint64), side="right")].astype(np.int8)


#: The same for the ids of most vocabularies, to look up.
_ROOM = _room(np.arange(1 << 16))


def pack(ids: np.ndarray) -> np.ndarray:
    """Simple-8b words of unsigned 32-bit ids; each word takes as many of the next ids as fit."""
    n = len(ids)
    if not n:
        return np.empty(0, "<u8")
    padded = np.concatenate([ids.astype(np.uint64), np.zeros(60, np.uint64)])
    room = _ROOM[ids] if int(ids.max()) < len(_ROOM) else _room(ids)  # most ids that may share a word with it
    room = np.concatenate([room, np.full(60, 60, np.int8)])
    selector, least, done = np.zeros(n, np.int8), room[:n].copy(), 1
    for s, count in enumerate(COUNTS.tolist()):
        for k in range(done, count):
            np.minimum(least, room[k : k + n], out=least)
        done = count
        fits = least >= count
        if not fits.any():
            break
        selector[fits] = s
    after = (np.arange(n) + COUNTS[selector]).tolist()
    starts, i = [], 0
    while i < n:
        starts.append(i)
        i = after[i]
    first = np.array(starts)
    chosen = selector[first]
    words = chosen.astype(np.uint64) << np.uint64(60)
    for s in np.unique(chosen).tolist():
        mine, count = np.flatnonzero(chosen == s), int(COUNTS[s])
        for k in range(count):
            words[mine] |= padded[first[mine] + k] << np.uint64(k * (60 // count))
    return words.astype("<u8")


def unpack(words: np.ndarray, n: int) -> np.ndarray:
    """The ``n`` ids that Simple-8b words hold."""
    selector = (words >> np.uint64(60)).astype(np.int64)
    ends = np.cumsum(COUNTS[selector])
    out = np.zeros(int(ends[-1]) if len(ends) else 0, "<u4")
    for s in np.unique(selector).tolist():
        mine, count = np.flatnonzero(selector == s), int(COUNTS[s])
        width, begin = 60 // count, ends[mine] - count
        for k in range(count):
            out[begin + k] = (words[mine] >> np.uint64(k * width)) & np.uint64((1 << width) - 1)
    return out[:n]


def write_token_files(docs: DataFrame, tokenizer_file: str, path: str, end_id: int, id_column: str = "doc_id", text_column: str = "text") -> None:
    """Encode every whole text, end each with ``end_id``, and write the ids in ascending order of the document id.

    NULL and '' give just the end id; documents without an id come first.  Other columns of ``docs`` are not read.
    Blocks end with a document, so a very long text makes one larger block.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        tokenizer = docs.sparkSession.sparkContext.broadcast(f.read())
    schema = pa.schema([("shard", pa.int32()), ("block", pa.int32()), ("start", pa.int64()), ("n_ids", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())), ("words", pa.binary())])

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = library_ids(tokenizer.value), end_id.to_bytes(4, "little")
        shard, block, start, names, parts, size = TaskContext.get().partitionId(), 0, 0, [], [], 0

        def row() -> pa.RecordBatch:
            words = pack(np.frombuffer(b"".join(parts), "<u4")).tobytes()
            values = (shard, block, start, size, names, [len(p) // 4 for p in parts], words)
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(values, schema.types, strict=True)], schema=schema)

        for batch in batches:
            for name, text in zip(batch.column(0), batch.column(1), strict=True):
                names.append(name.as_py())
                parts.append(encode.text(text.as_py()) + end)
                size += len(parts[-1]) // 4
                if size >= BLOCK_IDS:
                    yield row()
                    block, start, names, parts, size = block + 1, start + size, [], [], 0
        if names:
            yield row()

    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    texts.repartitionByRange("id").sortWithinPartitions("id").mapInArrow(blocks, BLOCKS).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Documents of a file set: ``doc_id``, ``start`` (ids of all documents before it) and ``ids``.

    ``ids`` is a binary value of little-endian unsigned 32-bit integers.
    """

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                data = unpack(np.frombuffer(row["words"], "<u8"), row["n_ids"]).tobytes()
                ends = np.cumsum(row["lengths"])
                starts = ends - row["lengths"]
                ids = [data[4 * s : 4 * e] for s, e in zip(starts.tolist(), ends.tolist(), strict=True)]
                columns = [pa.array([row["shard"]] * len(ids), pa.int32()), pa.array(row["doc_ids"], pa.int64()), pa.array(starts + row["start"], pa.int64()), pa.array(ids, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["shard", "doc_id", "start", "ids"])

    blocks = spark.read.schema(BLOCKS).parquet(path)
    sizes = blocks.groupBy("shard").agg(F.sum("n_ids").alias("n")).orderBy("shard").collect()  # one row for each task that wrote
    before, bases = 0, []
    for size in sizes:
        bases.append((size["shard"], before))
        before += size["n"]
    base = spark.createDataFrame(bases, "shard int, base long")
    read = blocks.mapInArrow(documents, "shard int, doc_id long, start long, ids binary")
    return read.join(F.broadcast(base), "shard").select("doc_id", (F.col("base") + F.col("start")).alias("start"), "ids")
