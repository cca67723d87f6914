"""Each corpus operator against a plain version, on made-up documents with odd rows."""

import base64
import os
import random

import numpy as np
import plain
import pytest
import tiktoken
from pyspark.sql import functions as F

from clickweave.llm.benchmark_leaks import find_leaks
from clickweave.llm.bpe import EditableEncoding, PrefixEncoder, bpe_encode, read_ranks
from clickweave.llm.chunks import PATTERN
from clickweave.llm.fuzzy_lines import remove_repeated_lines
from clickweave.llm.jobs import token_totals
from clickweave.llm.licenses import scan_licenses
from clickweave.llm.near_copies import near_copy_groups, parities
from clickweave.llm.passages import remove_repeated_passages
from clickweave.llm.personal_data import FORMATS, find_personal_data, fit_spans, labelled_spans, with_features
from clickweave.llm.quality import score_quality
from clickweave.llm.token_counts import TokenTotals, signed_changes, token_count
from clickweave.llm.token_files import pack, unpack

RANDOM = random.Random(5)
VOCABULARY = ["".join(RANDOM.choices("abcdefghé", k=RANDOM.randint(2, 9))) for _ in range(900)]


def prose(n):
    return " ".join(RANDOM.choices(VOCABULARY, k=n))


PASSAGE, BASE = prose(40), prose(150).split()
NEAR = [" ".join(w if RANDOM.random() > 0.015 else RANDOM.choice(VOCABULARY) for w in BASE) for _ in range(25)]
# Everything that looks like personal data here is made up.
TEXTS = [
    None, "", " \n\t ", "one", "la " * 400, prose(8000), f"{prose(30)} {PASSAGE} {prose(9)}", f"{PASSAGE}\n{PASSAGE}", PASSAGE.upper(), " ".join(BASE), " ".join(BASE), *NEAR,
    "a@b.c_d@e.fg 1.2.3.4.5.6.7.8 300.1.1.1 000001.02.3.4 é4737097684299439 +1 (743) 555-3824.", "4111 1111-1111 1111 " + "9" * 3000, "call (555) 123-4567, or jo555 at mail123 dot com",
    "MIT License. Apache\nlicense mit license, GNU General Public License", f"{prose(12)}\n{prose(12)}\n",
]
DOCS = list(enumerate(TEXTS, 1))
ITEMS = [("a", PASSAGE), ("b", "one"), ("c", None), ("d", "--"), (None, "la la la"), ("e", " ".join(BASE[5:30]))]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(text, i, "x", [1], "y") for i, text in DOCS]
    return spark.createDataFrame(rows, "text string, doc_id long, start string, keys array<int>, word string")


@pytest.fixture(scope="module")
def span_model(spark):
    return fit_spans(labelled_spans(spark))


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_repeated_passages(docs):
    got = [(i, n, removed, plain.sha(kept)) for i, n, removed, kept in rows(remove_repeated_passages(docs))]
    assert got == sorted(plain.repeated_passages(DOCS), key=repr)


def test_benchmark_leaks(spark, docs):
    items = spark.createDataFrame(ITEMS, "item_id string, text string")
    got = [(i, n, hit, len(found), plain.sha(",".join(found)), hit > 0) for i, n, hit, found in rows(find_leaks(docs, items))]
    assert got == sorted(plain.leaks(DOCS, [x for x in ITEMS if x[0]]), key=repr)
    assert {r[2] for r in rows(find_leaks(docs, items.limit(0)))} == {0}


def test_near_copy_groups(docs):
    got = rows(near_copy_groups(docs))
    assert got == sorted(plain.near_copies(DOCS), key=repr)
    assert len({r[2] for r in got}) < len(got) - 10


def test_certain_personal_data(docs, span_model):
    assert find_personal_data(docs.limit(0), span_model).count() == 0
    found = find_personal_data(docs, span_model)
    got = {r["doc_id"]: [(s["kind"], s["start"], s["end"]) for kind in FORMATS for s in r[kind]] for r in found.collect()}
    assert got == {i: plain.personal_data(text) for i, text in DOCS}


def test_span_model_on_other_forms(spark, span_model):
    # Made-up forms that the model has not learnt from.
    personal = [(["fax: ", "mobile no. "], ["(0##) ####-###", "## ## ## ## ##"]), (["my secret: ", "API_KEY=", "the token is: "], ["~" * 48, "pk_" + "*" * 30, "*" * 14])]
    ordinary = [(["on page ", "price ", "at no. "], ["#,###.##", "0#/1#/20##", "##.##.##"]), (["git commit ", "md5 "], ["~" * 32]), (["the key: "], ["@@@@@@@@@"])]
    fresh = labelled_spans(spark, personal, ordinary)
    scored = span_model.score(fresh).select("chance", "label").collect()
    reported = [r["label"] for r in scored if r["chance"] >= span_model.least]
    assert sum(reported) >= 0.8 * sum(r["label"] for r in scored)
    assert sum(reported) >= 0.9 * len(reported)
    assert with_features(fresh.limit(0)).count() == 0


def test_secrets_and_names_are_found(spark, span_model):
    # The key, the password and the person are invented for this test.
    key = "9f3ab07c51de4482b6a0c7719e5fd2384ab1c06e"
    texts = [f'so it goes token = "{key}" and on', f"in commit {key} we", "password: hunter2024!", "the key: whatever", "Patient name: Anna Berger.", "no data in version 1.2.3 of 2024-11-20", None, ""]
    found = find_personal_data(spark.createDataFrame([(7, t) for t in texts], "doc_id long, text string"), span_model).collect()
    assert sorted(sorted({s["found"] for s in r["more"]}) for r in found if r["more"]) == [[key], ["Anna Berger"], ["hunter2024!"]]
    assert len(found) == len(texts)


def test_personal_data_in_very_long_texts(spark, span_model):
    texts = ["7" * 300_000, "a1" * 150_000, "10.20.30.40 " * 9_000 + "x@y.zz"]
    found = find_personal_data(spark.createDataFrame([*enumerate(texts)], "doc_id long, text string"), span_model).orderBy("doc_id")
    got = found.select(F.size("ip"), F.size("email"), F.array_max("ip.start")).collect()
    assert [tuple(r) for r in got] == [(0, 0, None), (0, 0, None), (9_000, 1, 12 * 8_999)]


def test_quality_counts_and_fixed_limits(docs):
    got = score_quality(docs, []).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")
    assert rows(got) == sorted(((i, *plain.quality_counts(text)) for i, text in DOCS), key=repr)


def test_named_licenses(docs):
    got = scan_licenses(docs).select("doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels")
    assert rows(got) == sorted(((i, *plain.named_licenses(text)) for i, text in DOCS), key=repr)


def test_quoted_licenses_across_lines(spark):
    bsd = " * Redistribution and use in source and binary forms, with or without\n * modification, are permitted provided that the following conditions\n * are met:"
    mpl = "# This Source Code Form is subject to the terms of the Mozilla Public\n# License, v. 2.0."
    mit = "Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software and associated documentation files (the \"Software\"), to deal\nin the Software without restriction"
    far = f"The book was released {prose(30)} under the license of {prose(30)} MIT"
    texts = [bsd, mpl, mit, f"{prose(300)}\n{bsd}\n{prose(300)}\n{mit}", "Released under the Apache License", far, mpl.replace("Mozilla", "Eclipse"), "Released under the license of MIT"]
    got = scan_licenses(spark.createDataFrame([*enumerate(texts)], "doc_id long, text string"))
    assert [(r["labels"], r["score"]) for r in got.orderBy("doc_id").collect()] == [("bsd", 1), ("mpl", 1), ("mit", 1), ("bsd,mit", 1), ("apache", 1), ("", 0), ("", 0), ("mit", 1)]


def test_licenses_of_rows_without_an_id_of_their_own(spark):
    isc = "Permission to use, copy, modify, and/or distribute this software for any purpose\nwith or without fee is hereby granted"
    lgpl = "it under the terms of the GNU Lesser General Public\nLicense as published by the Free Software Foundation"
    texts = [(None, isc), (None, "nothing"), (1, "Distributed under the Boost Software License, Version 1.0."), (1, lgpl), (1, None)]
    got = scan_licenses(spark.createDataFrame(texts, "doc_id long, text string"))
    assert sorted((r["doc_id"] or 0, r["labels"]) for r in got.collect()) == [(0, ""), (0, "isc"), (1, ""), (1, "boost"), (1, "gpl,lgpl")]


def test_repeated_lines_keep_the_first(spark):
    line, other = "the quick brown fox jumps over the lazy dog near the river bank", "a quite different line of words stands here today"
    texts = [(1, f"{other}\n{line}"), (2, f"short\n{line}!\nshort"), (3, line), (4, None), (5, ""), (None, line)]
    got = remove_repeated_lines(spark.createDataFrame([(*t, 7) for t in texts], "doc_id long, text string, repeats int"))
    assert got.columns == ["doc_id", "text", "repeats"]
    assert {r[0]: r[1] for r in got.collect()} == {1: texts[0][1], 2: "short\nshort", 3: "", 4: None, 5: "", None: ""}


def test_repeated_lines_of_a_family_are_found(spark):
    # Invented lines: all start alike, and each one has a near copy with another word.
    shared, words = "this notice comes with every one of the pages that are printed for the members of the club and it says that", random.Random(0)
    texts = []
    for i in range(400):
        own = words.choices(VOCABULARY, k=14)
        texts.append((i, " ".join([shared, *own])))
        own[3] = words.choice(VOCABULARY)
        texts.append((1000 + i, " ".join([shared, *own])))
    got = remove_repeated_lines(spark.createDataFrame(texts, "doc_id long, text string"))
    assert {r[0] for r in got.collect() if r[1]} == set(range(400))


def test_repeated_lines_of_few_words_are_found(spark):
    texts = ["All rights reserved\n}", "我们昨天在河边看见了一只很大的白色的鸟", "          \nAll rights reserved\n}", "          \n我们昨天在河边看见了一只很大的白色的鸟"]
    got = remove_repeated_lines(spark.createDataFrame([*enumerate(texts)], "doc_id long, text string"))
    assert [r[1] for r in rows(got)] == [*texts[:2], "          \n}", "          "]


def test_empty_tables(spark, docs):
    none, items = docs.limit(0), spark.createDataFrame(ITEMS, "item_id string, text string")
    for result in (remove_repeated_passages(none), find_leaks(none, items), near_copy_groups(none), score_quality(none, []), scan_licenses(none), remove_repeated_lines(none)):
        assert result.count() == 0


def test_bpe_equals_the_library(spark, docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    with open(path, "rb") as f:
        ranks = read_ranks(f.read())
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    got = {r[0]: r[1] for r in docs.select("doc_id", bpe_encode(spark, docs["text"], path)).collect()}
    assert got == {i: plain.little_endian(library.encode_ordinary(text or "")) for i, text in DOCS}
    edited = EditableEncoding(PrefixEncoder(ranks), "The first words of a text")
    before = edited.encoded
    edited.edit(4, 9, "second")
    edited.append("s, and more")
    assert edited.ids() == library.encode_ordinary("The second words of a texts, and more")
    assert edited.encoded - before < 10
    assert base64.b64encode(edited.encoder.decode(edited.ids())) == base64.b64encode(edited.text.encode())


def test_packed_ids_round_trip():
    for ids in ([], [0] * 500, [2**32 - 1] * 3, [RANDOM.getrandbits(RANDOM.randint(1, 32)) for _ in range(5000)]):
        ids = np.array(ids, "<u4")
        assert (unpack(pack(ids), len(ids)) == ids).all()


def test_token_totals_take_a_batch_once(spark, tmp_path):
    schema = "source string, lang string, tokenizer string, n_tokens long"
    frame = lambda *r: spark.createDataFrame([*r], schema)
    totals = TokenTotals(spark, str(tmp_path / "totals"))
    assert totals.totals().count() == 0
    first = signed_changes(None, frame(("s", "en", "t", 5), ("s", "en", "t", 7), (None, "de", "t", None)))
    assert totals.commit("one", first) and not totals.commit("one", first)
    totals.commit("two", signed_changes(frame(("s", "en", "t", 5), (None, "de", "t", None)), frame(("s", "en", "t", 6))))
    assert rows(totals.totals()) == [("s", "en", "t", 2, 13)]


def test_token_totals_are_kept_through_changes(spark, docs, tmp_path, monkeypatch):
    docs.selectExpr("doc_id", "text", "if(doc_id % 3 = 0, null, 's') as source", "'en' as lang").write.parquet(str(tmp_path / "documents.parquet"))
    sent, commit = [], TokenTotals.commit

    def record(self, batch, changes):
        taken = commit(self, batch, changes)
        sent.append((taken, {r[0] for r in changes.select("n_docs").distinct().collect()}))
        return taken

    monkeypatch.setattr(TokenTotals, "commit", record)
    got = {r["source"]: (r["n_docs"], r["n_tokens"]) for r in token_totals(spark, str(tmp_path)).collect()}
    assert (True, {-1, 1}) in sent and (True, {-1}) in sent and (False, {-1, 1}) in sent
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    counts = docs.select("doc_id", token_count(spark, docs["text"], path)).collect()
    assert got == {s: (len(n), sum(n)) for s, n in ((s, [n for i, n in counts if (i % 3 == 0) == (s is None)]) for s in ("s", None))}


@pytest.mark.parametrize("n", [0, 1, 40, 3000])
def test_set_bitmaps_never_differ_more_than_the_sets(n):
    random = np.random.default_rng(n)
    for changed in (0, 1, n // 10, n):
        a = np.unique(random.integers(0, 2**63, n, dtype=np.uint64))
        b = np.unique(np.concatenate([a[changed:], random.integers(0, 2**63, changed, dtype=np.uint64)]))
        differ = sum(int(x).bit_count() for x in (parities(a) ^ parities(b)).view(np.uint64))
        assert differ <= len(np.setxor1d(a, b))
        assert (differ - len(np.setxor1d(a, b))) % 2 == 0
