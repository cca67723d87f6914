"""Erased visitors leave every stored table, stay out of later loads, and nobody else's rows change."""

import os

import pytest

from clickweave.operators.sessions import session_summary
from clickweave.plans.inputs import clickstream
from clickweave.sources import clickstream_store, erasure
from clickweave.sources.clickstream_store import ClickstreamStore
from clickweave.sources.readers import Tables
from fixtures import event, frame
from helpers import rows_of
from pyspark.sql import functions as F


def _files(path):
    return {os.path.join(d, f) for d, _, names in os.walk(path) for f in names if f.endswith(".parquet")}


def _check(spark, store, all_rows, gone):
    want = all_rows.where(~all_rows.user_pseudo_id.isin(*gone))
    assert rows_of(store.read()) == rows_of(want.select(store.read().columns))
    assert rows_of(store.read_sessions()) == rows_of(session_summary(want))
    for table in (store.staging, store.table):
        assert spark.read.parquet(table).where(F.col("user_pseudo_id").isin(*gone)).isEmpty()


def test_erased_visitors_stay_away(spark, data_root, tmp_path):
    folder = os.path.join(data_root, "odd")
    raw, built = Tables(spark, folder).web_events(), clickstream(spark, folder).cache()
    store = ClickstreamStore(spark, str(tmp_path / "store"), with_sessions=True)
    store.add_batch(raw, "all")
    gone = [r[0] for r in built.groupBy("user_pseudo_id").count().orderBy("count", "user_pseudo_id").limit(3).collect()]
    dates = {str(r[0]) for r in built.where(built.user_pseudo_id.isin(*gone)).select("date").distinct().collect()}
    requests = spark.createDataFrame([(v,) for v in [*gone, "nobody", None]], "user_pseudo_id string")

    before = _files(store.table)
    store.erase(requests)
    changed = {f.split("date=")[1].split("/")[0] for f in before ^ _files(store.table)}
    assert changed == dates
    _check(spark, store, built, gone)

    after = _files(store.path)
    store.erase(requests)
    assert {f for f in after ^ _files(store.path) if store.requests not in f} == set()
    store.add_batch(raw, "all")
    _check(spark, store, built, gone)


def test_days_of_one_visitor_end_up_empty_and_fill_again(spark, tmp_path):
    store = ClickstreamStore(spark, str(tmp_path / "store"), with_sessions=True)
    alone = [event("2024-11-01 14:00:00", "page_view", "u1", 1), event("2024-11-01 14:01:00", "purchase", "u1", 1, items=1, revenue=5.0)]
    store.add_batch(frame(spark, alone), "first")
    store.erase(spark.createDataFrame([("u1",)], "user_pseudo_id string"))
    assert store.read().isEmpty() and store.read_sessions().isEmpty()
    store.add_batch(frame(spark, [*alone, event("2024-11-01 15:00:00", "page_view", "u2", 1)]), "second")
    assert [r.user_pseudo_id for r in store.read().collect()] == ["u2"]
    assert store.read_sessions().count() == 1


def test_an_erasure_that_stopped_midway_is_completed(spark, tmp_path, monkeypatch):
    store = ClickstreamStore(spark, str(tmp_path / "store"), with_sessions=True)
    rows = [event(f"2024-11-0{d} 14:00:00", "page_view", u, 1, title=u) for d in (1, 2) for u in ("u1", "u 2", "u3")]
    store.add_batch(frame(spark, rows), "first")
    real, calls = clickstream_store.erase_visitors, []

    def stops(*args):
        calls.append(args)
        if len(calls) == 2:
            raise RuntimeError("stopped")
        return real(*args)

    monkeypatch.setattr(clickstream_store, "erase_visitors", stops)
    requests = spark.createDataFrame([("u 2",)], "user_pseudo_id string")
    with pytest.raises(RuntimeError, match="stopped"):
        store.erase(requests)
    store.add_batch(frame(spark, rows[:2]), "again")  # a load in between does not bring the visitor back
    store.erase(requests.limit(0))
    assert {r.user_pseudo_id for r in store.read().collect()} == {"u1", "u3"}
    assert store.read_sessions().where("session_id like '%u 2 %'").isEmpty()


def test_rows_move_only_for_long_lists_of_requests(spark, tmp_path, monkeypatch):
    real, moved = erasure.rebalanced, []
    monkeypatch.setattr(erasure, "rebalanced", lambda rows, keys: moved.append(keys) or real(rows, keys))
    rows = spark.createDataFrame([(f"u{i % 7}", i, i % 3) for i in range(40)] + [("u1", 99, 5)], "user_pseudo_id string, n int, day int")
    asked = spark.createDataFrame([("u1",), ("u2",), (None,), ("nobody",)], "v string")
    for sent in (3, 2):
        path = str(tmp_path / f"rows-{sent}")
        rows.write.partitionBy("day").parquet(path)
        assert erasure.erase_visitors(spark, path, rows.schema, ["day"], F.col("user_pseudo_id"), asked, sent) == 4
        left = spark.read.schema(rows.schema).parquet(path).where("n is not null")
        assert rows_of(left) == rows_of(rows.where("user_pseudo_id not in ('u1', 'u2')"))
        assert moved == [["day"]] * (sent == 2)
