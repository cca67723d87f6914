"""Tokenise texts chunk by chunk, remembering the ids of chunks seen before.

A byte-level BPE with the usual split pattern never makes a token that holds white space after another character.
So a text may be cut before every white-space run and each chunk encoded by itself; most chunks of a corpus are words
that came before, whose ids a dictionary returns at once.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Callable
from functools import lru_cache

import regex
from tokenizers import Tokenizer

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# The characters with the Unicode property White_Space.
WHITE = "\t-\r \x85\xa0  -     　"
_SPACE_AFTER_WHITE = re.compile(f"[{WHITE}] ")
_CHUNKS = re.compile(f"[{WHITE}]*[^{WHITE}]+|[{WHITE}]+")


#: Letters of a word that the pattern takes as one piece.
_LETTERS = "A-Za-zÀ-ÖØ-öø-ɏ"
_WORD = re.compile(f"[{_LETTERS}]+")
#: A word, marks that the pattern takes as one more piece, and a line break with another word.
_PARTS = re.compile(f"([{_LETTERS}]+)([!-/:-@[-`{{-~]*)(?:\n([{_LETTERS}]+)([!-/:-@[-`{{-~]*))?")


class ChunkIds(dict):
    """Ids of each chunk, as little-endian 32-bit integers in bytes.  Keys are chunks without one leading space.

    ``encode`` turns a chunk into such bytes.  Only short chunks are kept, at most ``limit`` of them, so memory is
    bounded whatever the corpus holds.
    """

    def __init__(self, encode: Callable[[str], bytes], limit: int = 400_000, longest: int = 64):
        super().__init__()
        self.encode, self.limit, self.longest = encode, limit, longest
        #: Ids of marks, and of words that follow a line break.
        self.bare = lru_cache(maxsize=limit // 8)(encode)

    def __missing__(self, chunk: str) -> bytes:
        # Most new chunks that are no single word are known words with marks after them or a line break between them.
        if _WORD.fullmatch(chunk) or not (parts := _PARTS.fullmatch(chunk)):
            ids = self.encode(" " + chunk)
        else:
            word, marks, second, more = parts.groups()
            ids = self[word]
            if marks:
                ids += self.bare(marks)
            if second:
                ids += self.bare("\n") + self.bare(second)
                if more:
                    ids += self.bare(more)
        if len(chunk) <= self.longest:
            if len(self) >= self.limit:
                self.clear()
            self[chunk] = ids
        return ids

    def text(self, text: str | None) -> bytes:
        """Ids of a whole text; none for a missing or empty one."""
        if not text:
            return b""
        if _SPACE_AFTER_WHITE.search(text):
            chunks = _CHUNKS.findall(text)
            return b"".join([self[c[1:]] if c[0] == " " else self.encode(c) for c in chunks])
        first, *rest = text.split(" ")
        return (self.encode(first) if first else b"") + b"".join(map(self.__getitem__, rest))


_PIECES = regex.compile(PATTERN)


def _byte_letters() -> dict[int, str]:
    """The printable character that byte-level vocabularies write for each byte."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}


@lru_cache(maxsize=2)
def library_ids(tokenizer_json: str) -> ChunkIds:
    """Chunk ids by a byte-level BPE of the tokenizers library, shared by all tasks of a Python worker.

    Special tokens are never added, and their names in a text are ordinary text.
    """
    pre = json.loads(tokenizer_json).get("pre_tokenizer") or {}
    if pre.get("type") != "ByteLevel" or pre.get("add_prefix_space") or not pre.get("use_regex", True):
        raise ValueError("only byte-level BPE tokenizers with the usual split pattern can work chunk by chunk")
    tokenize, letters = Tokenizer.from_str(tokenizer_json).model.tokenize, _byte_letters()
    space = letters[32]

    def encode(chunk: str) -> bytes:
        if chunk.isascii() and chunk[1:].isalpha() and (chunk[0] == " " or chunk[0].isalpha()):  # one piece, and its bytes are letters
            return array("I", [t.id for t in tokenize(space + chunk[1:] if chunk[0] == " " else chunk)]).tobytes()
        pieces = [chunk] if _WORD.fullmatch(chunk, chunk[:1] == " ") else _PIECES.findall(chunk)
        ids = [t.id for p in pieces for t in tokenize(p.encode().decode("latin-1").translate(letters))]
        return array("I", ids).tobytes()

    return ChunkIds(encode)
