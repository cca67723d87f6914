"""The stored clickstream equals the full build, also where event dates lie far from the session's date."""

import os

from clickweave.operators.clickstream import build_clickstream
from clickweave.plans.clickstream_jobs import clickstream_build
from clickweave.sources import clickstream_store
from clickweave.sources.clickstream_store import ClickstreamStore
from clickweave.sources.readers import Tables
from pyspark.sql import functions as F


def _moved(spark, sf001, tmp_path):
    """A copy of the events in which some event dates are put 60 days off, as bad exports have it."""
    raw = Tables(spark, sf001).web_events()
    off = F.pmod(F.xxhash64("user_pseudo_id", "event_timestamp"), F.lit(10)) == 0
    date = F.date_format(F.date_add(F.to_date("event_date", "yyyyMMdd"), 60), "yyyyMMdd")
    folder = str(tmp_path / "moved")
    raw.withColumn("event_date", F.when(off, date).otherwise(F.col("event_date"))).write.parquet(f"{folder}/web_events.parquet")
    return folder


def test_batches_in_any_order_equal_the_build(spark, sf001, tmp_path):
    folder = _moved(spark, sf001, tmp_path)
    raw = Tables(spark, folder).web_events()
    store = ClickstreamStore(spark, str(tmp_path / "store"))
    part = F.pmod(F.xxhash64("event_timestamp", "event_name"), F.lit(3))
    for i in (0, 1, 2, 1):  # a batch that is sent twice changes nothing
        store.add_batch(raw.where(part == i), f"batch-{i}")
    got, want = store.read(), clickstream_build(spark, folder)
    assert got.count() == want.count() > 0
    assert got.exceptAll(want.select(got.columns)).count() == 0


def test_untouched_dates_keep_their_files(spark, sf001, tmp_path):
    raw = Tables(spark, sf001).web_events()
    store = ClickstreamStore(spark, str(tmp_path / "store"))
    store.add_batch(raw, "all")
    files = lambda: {os.path.join(d, f) for d, _, names in os.walk(store.table) for f in names if f.endswith(".parquet")}
    before = files()
    one = raw.where("event_name = 'purchase' and user_pseudo_id is not null").orderBy("event_timestamp", "user_pseudo_id").limit(1)
    dates = {str(d) for d in store.add_batch(one, "late")}
    changed = {f.split("date=")[1].split("/")[0] for f in before ^ files()}
    assert changed and changed <= dates


def test_only_what_is_not_derived_is_shuffled(spark, sf001, tmp_path, monkeypatch):
    real, moved = clickstream_store.rebalanced, []
    monkeypatch.setattr(clickstream_store, "rebalanced", lambda rows, keys: moved.extend(rows.columns) or real(rows, keys))
    store = ClickstreamStore(spark, str(tmp_path / "store"))
    store.add_batch(Tables(spark, sf001).web_events(), "all")
    assert "event_next" in moved and "transition" not in moved
    assert store.read().where("transition <> event_name || ' -> ' || event_next").isEmpty()


def test_a_batch_of_few_dates_is_staged_in_session_order_without_a_shuffle(spark, sf001, tmp_path, monkeypatch):
    real, shuffled = clickstream_store.rebalanced, []
    monkeypatch.setattr(clickstream_store, "rebalanced", lambda rows, keys: shuffled.append(keys) or real(rows, keys))
    raw = Tables(spark, sf001).web_events()
    days = [r[0] for r in raw.select("event_date").distinct().orderBy("event_date").limit(3).collect()]
    store = ClickstreamStore(spark, str(tmp_path / "store"))
    store.add_batch(raw.where(F.col("event_date").isin(days)), "few")
    assert shuffled == [["date"]]
    files = [os.path.join(d, f) for d, _, names in os.walk(store.staging) for f in names if f.endswith(".parquet")]
    orders = [[r["session_id"] or "" for r in spark.read.parquet(f).select("session_id").collect()] for f in files]
    assert max(map(len, orders)) > 1 and all(o == sorted(o) for o in orders)


def test_a_batch_without_kept_rows_changes_nothing(spark, sf001, tmp_path):
    raw = Tables(spark, sf001).web_events()
    store = ClickstreamStore(spark, str(tmp_path / "store"))
    assert store.add_batch(raw.where("event_name = 'none of these'"), "empty") == []
    assert not os.path.exists(store.table)


def test_a_new_batch_orders_only_the_sessions_it_touches(spark, sf001, tmp_path, monkeypatch):
    folder = _moved(spark, sf001, tmp_path)
    raw = Tables(spark, folder).web_events()
    late = raw.where("event_name = 'view_item' and user_pseudo_id is not null").where(F.pmod(F.xxhash64("user_pseudo_id", "event_timestamp"), F.lit(40)) == 1)
    visitors = {r[0] for r in late.select("user_pseudo_id").distinct().collect()}
    real, ordered = clickstream_store.with_next_event, []
    monkeypatch.setattr(clickstream_store, "with_next_event", lambda rows: ordered.append({r[0] for r in rows.select("user_pseudo_id").distinct().collect()}) or real(rows))
    store = ClickstreamStore(spark, str(tmp_path / "store"))
    store.add_batch(raw, "first")
    for _ in range(2):  # the second time, the batch is there already and its dates are built from all staged rows
        store.add_batch(late, "late")
        assert store.read().exceptAll(build_clickstream(raw.unionByName(late))).isEmpty()
        assert store.read().count() == build_clickstream(raw.unionByName(late)).count()
    assert ordered[1] == visitors < ordered[0]
    assert ordered[1] < ordered[2]
