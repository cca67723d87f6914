"""Token ids and token files against the tokenizer libraries, on odd and on made-up texts."""

import os
import random
import time
import zlib

import numpy as np
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from clickweave.llm.bpe import bpe_round_trip, read_ranks
from clickweave.llm.chunks import PATTERN, ChunkIds, library_ids
from clickweave.llm.personal_data import certain_spans
from clickweave.llm.token_files import read_token_files, write_token_files

FOLDER = os.environ["TOKENIZER_DIR"]
R = random.Random(9)
PARTS = ["the", "word", "It's", "don't", "été", "中文", "a1b2", "42", ",", ".", "...", "\n", "\n\n", "\r\n", "\t", "  ", " ", " ", " ", "'s", "'", "x_y", "end.\nStart", "A\nB", "?\n!", " ", " ", "🙂", "<|endoftext|>", "I'll", "z\n"]
TEXTS = [None, "", " ", "\n", " a", "a ", "word," * 3, "long" * 20000, *("".join(R.choices(PARTS, k=R.randint(1, 60))) for _ in range(1500))]


def test_library_ids():
    path = os.path.join(FOLDER, "byte_bpe_50k.json")
    ours, library = library_ids(open(path, encoding="utf-8").read()), Tokenizer.from_file(path)
    library.encode_special_tokens = True
    for text in TEXTS:
        assert np.frombuffer(ours.text(text), "<u4").tolist() == library.encode(text or "", add_special_tokens=False).ids, text


def test_round_trip(spark):
    path = os.path.join(FOLDER, "byte_bpe_multi_50k.tiktoken")
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=read_ranks(open(path, "rb").read()), special_tokens={})
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    got = docs.select("doc_id", bpe_round_trip(spark, F.col("text"), path).alias("r")).select("doc_id", "r.*").collect()
    assert len(got) == len(TEXTS)
    for i, ids, decoded in got:
        assert np.frombuffer(ids, "<u4").tolist() == library.encode_ordinary(TEXTS[i] or "")
        assert bytes(decoded) == (TEXTS[i] or "").encode()
    assert docs.limit(0).select(bpe_round_trip(spark, F.col("text"), path)).collect() == []


def test_token_files(spark, tmp_path):
    path = os.path.join(FOLDER, "byte_bpe_50k.json")
    library, start, want = Tokenizer.from_file(path), 0, []
    library.encode_special_tokens = True
    for i, text in enumerate(TEXTS):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 2]
        want.append((3 * i, start, zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    docs = spark.createDataFrame([(t, 3 * i, "x") for i, t in enumerate(TEXTS)], "text string, doc_id long, shard string").repartition(5)
    write_token_files(docs, path, str(tmp_path / "ids"), 2)
    assert sorted(map(tuple, read_token_files(spark, str(tmp_path / "ids")).select("doc_id", "start", F.crc32("ids")).collect())) == want


def test_personal_data_in_a_very_long_word(spark):
    docs = spark.createDataFrame([("7" * 400_000,), ("a1" * 200_000,)], "text string")
    began = time.time()
    found = docs.select(*(F.size(c) for c in certain_spans(F.col("text")).values())).collect()
    assert [tuple(r) for r in found] == [(0, 0, 0, 0)] * 2
    assert time.time() - began < 60


def test_known_words_are_not_encoded_again():
    encoded = []
    ids = ChunkIds(lambda chunk: encoded.append(chunk) or chunk.encode())
    for text in (" wörd", " wörd$$$", " wörd.\nwörd,", " wörd"):
        assert ids.text(text) == text.encode()
    assert encoded == [" wörd", "$$$", ".", "\n", "wörd", ","]
