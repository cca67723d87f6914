"""Repeated bytes, collocations and whitening against plain versions, on made-up rows with odd ones among them."""

import random
from decimal import Decimal

import numpy as np
import plain
import pytest
from clickweave.llm.phrases import collocations, phrase_counts
from clickweave.llm.whitening import Spectrum, whiten
from clickweave.sources.store import Workspace, path_exists

WORDS = ["alpha", "béta", "gamma", "delta", "x", "中文", "omega", "of", "the"]


def texts(n, seed):
    """Copies, near copies and parts of a few texts, with odd ones among them."""
    r = random.Random(seed)
    base = [" ".join(r.choices(WORDS, k=60)) for _ in range(6)]
    out = [None, "", " ", "ab" * 400, "ab" * 90, "é" * 60, "z" * 3000 + base[0], "y" + "z" * 3000 + base[0][:80]]
    while len(out) < n:
        t, kind = r.choice(base), r.random()
        if kind < 0.4:
            t = t[r.randrange(100) : r.randrange(120, 300)] + " " + r.choice(base)[r.randrange(50) :]
        elif kind < 0.7:
            at = r.randrange(200)
            t = t[:at] + "#" + t[at + 1 :]
        elif kind < 0.8:
            t = " ".join(r.choices(WORDS, k=50))
        out.append(t)
    r.shuffle(out)
    return out


def rows(df):
    return sorted((tuple(bytes(v) if isinstance(v, bytearray) else v for v in r) for r in df.collect()), key=repr)


def test_only_tables_of_the_same_run_are_dropped(spark, tmp_path):
    first, second = (Workspace(spark, "test", str(tmp_path)) for _ in range(2))
    path = first.write(spark.range(3), "numbers")
    second.path = first.path
    with pytest.raises(KeyError):
        second.drop("numbers")
    assert spark.read.parquet(path).count() == 3
    first.drop("numbers")
    assert not path_exists(spark, path)


@pytest.mark.parametrize(("at_least", "options"), [(3, {}), (8, {"budget": 40, "large": 5})])
def test_collocations(spark, at_least, options):
    r = random.Random(4)
    made = [("en" if i % 3 else r.choice(["fr", None]), (t or "").replace("x", r.choice(["x", "X,", ".\n", "\t", "a\x01"])) or t) for i, t in enumerate(texts(80, 3))]
    docs = spark.createDataFrame([(t, lang, 1, "p") for lang, t in made], "text string, lang string, n int, phrase string")
    want = plain.collocations(made, at_least, top=25)
    assert len(want) > 40
    assert rows(collocations(docs.repartition(4), at_least, top=25, **options)) == sorted(want, key=repr)


def test_collocations_of_nothing(spark):
    docs = spark.createDataFrame([(None, None), ("en", ""), ("en", " .. ")], "lang string, text string")
    assert rows(collocations(docs, 1)) == [] == rows(collocations(docs.limit(0)))
    assert phrase_counts(docs, 1)[1].count() == 0


def test_rank_one_updates_and_merges():
    r = np.random.default_rng(1)
    vectors = np.concatenate([r.normal(size=(80, 9)) * np.arange(9), np.repeat(r.normal(size=(1, 9)), 5, 0), np.zeros((2, 9))])
    parts = [Spectrum(9) for _ in range(3)]
    for i, v in enumerate(vectors):
        parts[i % 2].add(v)
    for other in parts[1:]:
        parts[0].merge(other)
    found, centred = parts[0], vectors - vectors.mean(0)
    assert np.allclose(found.vectors.T @ found.vectors, np.eye(9), atol=1e-10)
    assert np.allclose((found.vectors * found.values) @ found.vectors.T, centred.T @ centred, atol=1e-8)


def test_whitening(spark):
    r = np.random.default_rng(2)
    data = [(i, row) for i, row in enumerate((r.normal(size=(120, 6)) * [1, 0.8, 0.6, 0.4, 0, 0.1]).tolist())]
    odd = [(200, None), (201, [None] * 6), (202, [float("nan")] * 6), (203, [1.0, 2.0, float("inf"), 0.0, 0.0, 0.0]), (204, []), (205, [1.0]), (None, data[0][1]), (7, data[1][1])]
    table = spark.createDataFrame([(v, i, 3) for i, v in data + odd], "embedding array<double>, vec_id long, x int").repartition(20)
    x = {i: np.floor(np.array(v) * 256).astype(int) for i, v in data}
    fit = np.unique(np.array(list(x.values())), axis=0)
    values, vectors = np.linalg.eigh(np.cov(fit.T, bias=True))
    got = whiten(table).collect()
    assert len(got) == 4 * 122
    assert {r["n"] for r in got} == {len(fit)}
    assert max(r["identity_error"] for r in got) < 1e-9
    for k in range(1, 5):
        mine = {r["vec_id"]: r for r in got if r["component"] == k and r["vec_id"] != 7}
        want = {i: (v - fit.mean(0)) @ vectors[:, -k] / np.sqrt(values[-k]) for i, v in x.items() if i != 7}
        sign = np.sign(want[0] * mine[0]["whitened"])
        assert all(abs(mine[i]["whitened"] - sign * w) < 1e-8 for i, w in want.items())
        assert abs(mine[0]["explained"] - values[-k] / values.sum()) < 1e-9
        assert mine[3]["deviation"] == Decimal(int(((len(fit) * x[3] - fit.sum(0)) ** 2).sum()))


def test_whitening_of_equal_or_no_vectors(spark):
    table = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0]), (3, None)], "vec_id long, embedding array<float>")
    assert whiten(table).collect() == [] == whiten(table.where("vec_id = 3")).collect() == whiten(table.limit(0)).collect()
    big = spark.createDataFrame([(1, [3e9, 0.0]), (2, [-3e9, 1.0])], "vec_id long, embedding array<double>")
    assert {r["deviation"] for r in whiten(big).collect()} == {Decimal((2 * 768 * 10**9) ** 2 + 256**2)}
