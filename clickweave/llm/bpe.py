"""Byte-level BPE encoding by a table of last tokens, and decoding.

For every prefix of a word there is exactly one token that can end its encoding: the one that ends there and is
compatible with the last token of the prefix before it.  Keeping that token for each prefix gives the encoding of any
prefix by walking back, lets more bytes be appended without touching what is there, and limits the work after an edit
to the words around it.
"""

from __future__ import annotations

import base64
import struct
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from clickweave.llm.chunks import PATTERN, ChunkIds

_PIECES = regex.compile(PATTERN)
STEM = 7
#: A piece can depend on so many characters after its end.
_AHEAD = 3


class PrefixEncoder:
    """Encode and decode by the ranks of a byte-level BPE vocabulary (token bytes to id)."""

    def __init__(self, ranks: dict[bytes, int], pair_limit: int = 300_000):
        self.ranks = ranks
        self.tokens = {i: t for t, i in ranks.items()}
        #: By the last three bytes (fewer for shorter tokens): how long the tokens are that end so, longest first.
        lengths: dict[bytes, set[int]] = defaultdict(set)
        for token in ranks:
            lengths[token[-3:]].add(len(token))
        self.lengths = {end: sorted(sizes, reverse=True) for end, sizes in lengths.items()}
        self.pair_limit = pair_limit
        self._fits: dict[tuple[int, int], bool] = {}
        #: Tables of the first bytes of words; many words share them, and a table takes appended bytes as it is.
        self._stems: dict[bytes, list[int]] = {}

    def merged(self, data: bytes) -> list[int]:
        """Encode by merging the lowest-ranked neighbours first; only for data of a token or two."""
        parts = [data[i : i + 1] for i in range(len(data))]
        rank = self.ranks.get
        while len(parts) > 1:
            best, at = None, 0
            for i in range(len(parts) - 1):
                r = rank(parts[i] + parts[i + 1])
                if r is not None and (best is None or r < best):
                    best, at = r, i
            if best is None:
                break
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return [self.ranks[p] for p in parts]

    def fits(self, before: int, token: int) -> bool:
        """Whether ``token`` can follow ``before`` (-1: the start of a word) in an encoding."""
        known = self._fits.get((before, token))
        if known is None:
            both = [token] if before < 0 else [before, token]
            known = self.merged(b"".join(map(self.tokens.__getitem__, both))) == both
            if len(self._fits) >= self.pair_limit:
                self._fits.clear()
            self._fits[before, token] = known
        return known

    def extend(self, data: bytes, last: list[int]) -> list[int]:
        """Complete ``last``, which holds the last token of each prefix of ``data`` it covers (-1 for the empty one)."""
        rank, fits, known, lengths = self.ranks.get, self.fits, self._fits.get, self.lengths.get
        for end in range(len(last), len(data) + 1):
            sizes = (*lengths(data[end - 3 : end], ()), 2, 1) if end > 2 else range(end, 0, -1)
            for size in sizes:
                if size <= end and (token := rank(data[end - size : end])) is not None:
                    before = last[end - size]
                    fit = known((before, token))
                    if fit or fit is None and fits(before, token):
                        last.append(token)
                        break
            else:
                raise ValueError("the vocabulary lacks a single byte of the text")
        return last

    def walk_back(self, last: list[int]) -> list[int]:
        """The ids that a complete table of last tokens stands for."""
        ids, end = [], len(last) - 1
        while end > 0:
            ids.append(last[end])
            end -= len(self.tokens[last[end]])
        return ids[::-1]

    def piece(self, data: bytes) -> list[int]:
        """Ids of one match of the split pattern; a piece that is itself a token stays whole."""
        whole = self.ranks.get(data)
        if whole is not None:
            return [whole]
        stem = self._stems.get(data[:STEM])
        if stem is None:
            if len(self._stems) >= self.pair_limit:
                self._stems.clear()
            stem = self._stems[data[:STEM]] = self.extend(data[:STEM], [-1])
        return self.walk_back(self.extend(data, stem.copy()))

    def encode(self, text: str) -> list[int]:
        return [i for p in _PIECES.findall(text) for i in self.piece(p.encode())]

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


class EditableEncoding:
    """An encoded text that takes appended text and edits, encoding anew only the pieces they can change."""

    def __init__(self, encoder: PrefixEncoder, text: str = ""):
        self.encoder, self.text = encoder, ""
        self.starts: list[int] = []
        self.tables: list[list[int]] = []
        self.encoded = 0  # pieces encoded so far, to see what edits cost
        self.edit(0, 0, text)

    def append(self, text: str) -> None:
        self.edit(len(self.text), len(self.text), text)

    def edit(self, start: int, end: int, new: str) -> None:
        """Replace the characters from ``start`` to before ``end``."""
        old, moved = self.text, len(new) - (end - start)
        self.text = text = old[:start] + new + old[end:]
        ends = [*self.starts[1:], len(old)] if self.starts else []
        keep = bisect_left(ends, start - _AHEAD + 1)  # these pieces end too far before the edit to see it
        at = self.starts[keep] if keep < len(self.starts) else (ends[-1] if ends else 0)
        starts, tables = [], []
        rest = len(self.starts)
        for piece in _PIECES.finditer(text, at):
            if piece.start() >= start + len(new):
                same = bisect_left(self.starts, piece.start() - moved)
                if same < len(self.starts) and self.starts[same] == piece.start() - moved:
                    rest = same  # from here on the text is split as before
                    break
            data, table = piece[0].encode(), [-1]
            if not starts and keep < len(self.starts):  # the first piece may only have grown
                was = old[self.starts[keep] : ends[keep]].encode()
                common = next((i for i, (a, b) in enumerate(zip(was, data, strict=False)) if a != b), min(len(was), len(data)))
                table = self.tables[keep][: common + 1]
            starts.append(piece.start())
            tables.append(self.encoder.extend(data, table))
            self.encoded += 1
        self.tables[keep:rest] = tables
        self.starts = self.starts[:keep] + starts + [s + moved for s in self.starts[rest:]]

    def ids(self) -> list[int]:
        ends, whole = [*self.starts[1:], len(self.text)][: len(self.starts)], self.encoder.ranks.get
        out: list[int] = []
        for s, e, table in zip(self.starts, ends, self.tables, strict=True):
            token = whole(self.text[s:e].encode())
            out += [token] if token is not None else self.encoder.walk_back(table)
        return out


def read_ranks(data: bytes) -> dict[bytes, int]:
    """Ranks from the content of a rank file: a base64 token and its id on each line."""
    return {base64.b64decode(t): int(i) for t, i in (line.split() for line in data.splitlines() if line)}


@lru_cache(maxsize=2)
def _tokens(data: bytes) -> list[bytes]:
    """The bytes of each id."""
    ranks = read_ranks(data)
    tokens = [b""] * (max(ranks.values(), default=-1) + 1)
    for token, i in ranks.items():
        tokens[i] = token
    return tokens


def _decoded(tokens: list[bytes], ids: bytes | None) -> bytes:
    return b"".join(map(tokens.__getitem__, memoryview(ids or b"").cast("I")))


@lru_cache(maxsize=2)
def _encoder(data: bytes) -> tuple[PrefixEncoder, ChunkIds]:
    """One encoder for all tasks of a Python worker."""
    encoder = PrefixEncoder(read_ranks(data))

    def ids(chunk: str) -> bytes:
        found = encoder.encode(chunk)
        return struct.pack(f"<{len(found)}I", *found)

    return encoder, ChunkIds(ids)


#: Rows that are Python objects at a time.
_ROWS = 256


def bpe_encode(spark: SparkSession, text: Column, ranks_file: str) -> Column:
    """Ids of each text as little-endian unsigned 32-bit integers in a binary value; empty for NULL and ''.

    ``ranks_file`` is read on the driver and sent to the executors; a vocabulary has a few megabytes at most.
    """
    with open(ranks_file, "rb") as f:
        ranks = spark.sparkContext.broadcast(f.read())

    @F.arrow_udf("binary")
    def encode(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        ids = _encoder(ranks.value)[1]
        for batch in texts:
            parts = [pa.array([ids.text(t.as_py()) for t in batch[at : at + _ROWS]], pa.binary()) for at in range(0, len(batch), _ROWS)]
            yield pa.concat_arrays(parts or [pa.array([], pa.binary())])

    return encode(text)


def bpe_decode(spark: SparkSession, ids: Column, ranks_file: str) -> Column:
    """The bytes that ids as ``bpe_encode`` returns them stand for; empty for NULL."""
    with open(ranks_file, "rb") as f:
        ranks = spark.sparkContext.broadcast(f.read())

    @F.arrow_udf("binary")
    def decode(column: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokens = _tokens(ranks.value)
        for batch in column:
            yield pa.array([_decoded(tokens, i.as_py()) for i in batch], pa.binary())

    return decode(ids)


def bpe_round_trip(spark: SparkSession, text: Column, ranks_file: str) -> Column:
    """``ids`` as ``bpe_encode`` returns them and ``decoded``, the bytes that they stand for, in one Python step."""
    with open(ranks_file, "rb") as f:
        ranks = spark.sparkContext.broadcast(f.read())

    @F.arrow_udf("struct<ids: binary, decoded: binary>")
    def both(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encode, tokens = _encoder(ranks.value)[1], _tokens(ranks.value)
        for batch in texts:
            columns = [], []
            for at in range(0, max(len(batch), 1), _ROWS):
                ids = [encode.text(t.as_py()) for t in batch[at : at + _ROWS]]
                columns[0].append(pa.array(ids, pa.binary()))
                columns[1].append(pa.array([_decoded(tokens, i) for i in ids], pa.binary()))
            yield pa.StructArray.from_arrays([pa.concat_arrays(c) for c in columns], ["ids", "decoded"])

    return both(text)
