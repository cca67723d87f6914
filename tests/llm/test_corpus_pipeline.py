"""What single stages of the corpus pipeline keep, on made-up documents."""

import random

import pytest

from corpus_pipeline import STAGES, drop_leaks, drop_repeated_lines, keep_good, keep_one_copy, run

RANDOM = random.Random(3)
WORDS = ["".join(RANDOM.choices("abcdefghijklm", k=RANDOM.randint(3, 9))) for _ in range(2000)]
COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def prose(n):
    return " ".join(RANDOM.choices(WORDS, k=n))


@pytest.fixture
def folder(spark, tmp_path):
    def write(docs, items=(), labels=()):
        spark.createDataFrame([(i, t, "en", None, len(t or "")) for i, t in docs], COLUMNS).write.parquet(f"{tmp_path}/documents.parquet")
        spark.createDataFrame([*items], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
        spark.createDataFrame([*labels], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
        return str(tmp_path)

    return write


def left(stage, spark, folder):
    result = stage(spark, spark.read.parquet(f"{folder}/documents.parquet"), folder)
    assert result.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    return sorted(((r["doc_id"], r["text"]) for r in result.collect()), key=repr)


def kept(stage, spark, texts):
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    return {r["doc_id"]: r["text"] for r in stage(spark, docs, "").collect()}


def test_no_stub_of_short_lines_stays(spark):
    text = "The river was high that spring\nOh!\nand nobody crossed it before May"
    assert kept(drop_repeated_lines, spark, [text, text, "Oh!", f"{text}\nbut one man did"]) == {0: text, 2: "Oh!", 3: "Oh!\nbut one man did"}


def test_a_copy_with_one_changed_passage_goes(spark):
    words = [f"word{i}" for i in range(1000)]
    changed, half = (words[:400] + [f"other{i}" for i in range(n)] + words[400 + n :] for n in (90, 500))
    assert set(kept(keep_one_copy, spark, [" ".join(x) for x in (words, changed, half)])) == {0, 2}


def test_rows_are_judged_one_by_one_where_ids_repeat(spark, folder):
    good, passage = [prose(80) for _ in range(3)], prose(12)
    docs = [(1, good[0]), (1, "too short"), (None, good[1]), (None, None), (2, ""), (3, f"{good[2]} {passage}"), (3, good[2])]
    path = folder(docs, [("a", passage), ("b", good[0].split()[4]), (None, good[1]), ("c", None)])
    assert left(keep_good, spark, path) == sorted((d for d in docs if len(d[1] or "") > 99), key=repr)
    assert left(drop_leaks, spark, path) == sorted((d for d in docs if not (d[1] or "").endswith(passage)), key=repr)


def test_one_version_of_a_repeated_id_stays(spark, folder):
    text, other, third = prose(90), prose(90), prose(90)
    path = folder([(4, text), (4, text), (2, other), (9, f"{other} again"), (None, third), (None, text), (5, None), (6, "")])
    assert left(keep_one_copy, spark, path) == sorted([(4, text), (2, other), (None, third), (None, text), (5, None), (6, "")], key=repr)


def test_all_stages_in_turn(spark, folder):
    clean, item = [prose(120) for _ in range(6)], prose(15)
    copy = clean[0].split()
    copy[50] = "changed"
    docs = [*enumerate(clean), (10, " ".join(copy)), (11, clean[1]), (12, f"{prose(60)} {item} {prose(60)}"), (13, "la " * 200), (14, None), (15, "")]
    got = run(spark, folder(docs, [("a", item)], [(0, 1, 0), (13, 0, 0), (None, None, 1)])).collect()
    assert {r["doc_id"] for r in got} == set(range(6))
    assert all(r["n_tokens"] * 4 == len(r["ids"]) > 0 for r in got)


def test_stages_take_empty_tables(spark, folder):
    path = folder([])
    for _, stage in STAGES:
        assert stage(spark, spark.read.parquet(f"{path}/documents.parquet"), path).count() == 0
