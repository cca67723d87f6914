"""Benchmark windows that are sent out in several blocks give the same hits as in one."""

from clickweave.llm import benchmark_leaks


def test_blocks_do_not_change_the_result(spark, monkeypatch):
    texts = [" ".join(f"w{(i * k) % 50}" for k in range(30)) for i in range(1, 9)]
    docs = spark.createDataFrame([(i, f"before {t} after") for i, t in enumerate(texts[:5])] + [(9, "clean text")], "doc_id long, text string")
    items = spark.createDataFrame([(f"i{i}", t) for i, t in enumerate(texts)], "item_id string, text string").repartition(5)
    found = lambda: sorted(map(tuple, benchmark_leaks.find_leaks(docs, items).collect()))
    whole = found()
    assert [r[2] for r in whole] == [30] * 5 + [0]
    monkeypatch.setattr(benchmark_leaks, "BLOCK", 60)
    assert found() == whole
