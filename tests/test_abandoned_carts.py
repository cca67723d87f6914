"""Abandoned carts: late purchases settle them, and neither order nor batches change the result."""

import os

from clickweave.operators.clickstream import filter_events, flatten_events
from clickweave.plans.inputs import kept_events
from clickweave.sources.schemas import WEB_EVENTS
from clickweave.streaming.carts import ABANDONED_CARTS_SQL, abandoned_carts, open_carts, read_abandoned_carts, start_abandoned_carts_stream
from fixtures import event, frame, micros
from helpers import duck, rows_of, sql_rows
from pyspark.sql import functions as F

ADD, DROP = "add_to_cart", "remove_from_cart"
BATCHES = [
    [
        event("2024-11-01 14:00:00", ADD, "u1", 1, items=2, title="A"),
        event("2024-11-01 14:00:00", ADD, "u1", 1, items=2, title="A"),  # sent twice
        event("2024-11-01 14:01:00", ADD, "u1", 1, title="A"),
        event("2024-11-01 14:02:00", DROP, "u1", 1, items=1, title="A"),
        event("2024-11-01 14:00:00", ADD, "u2", 1, items=1, title="B"),
        event("2024-11-01 14:00:00", ADD, "u3", 1, items=1, title=None),
    ],
    [event("2024-11-03 14:02:00", "page_view", "u4", 1), event("2024-11-03 14:01:00", ADD, "u4", 1, items=1, title="A")],
    # Late: u2 had bought what was in the cart, and added another item after that.
    [event("2024-11-01 14:05:00", "purchase", "u2", 1, items=1, revenue=3.0), event("2024-11-01 14:06:00", ADD, "u2", 1, items=4, title="C")],
]
LEFT = {("u1", "A", 2, micros("2024-11-01 14:01:00")), ("u2", "C", 4, micros("2024-11-01 14:06:00"))}


def _found(carts):
    return {(r.user_pseudo_id, r.page_title, r.units, r.last_added) for r in carts.collect()}


def test_stream_withdraws_settled_carts_and_restarts(spark, tmp_path):
    landing, table, checkpoint = (str(tmp_path / name) for name in ("landing", "table", "checkpoint"))

    def run():
        rows = spark.readStream.schema(WEB_EVENTS).parquet(landing)
        start_abandoned_carts_stream(rows, table, checkpoint, available_now=True, merge_every=2).awaitTermination()

    for batch in BATCHES:
        frame(spark, batch).coalesce(1).write.mode("append").parquet(landing)
        run()
        if batch is BATCHES[1]:
            assert ("u2", "B", 1, micros("2024-11-01 14:00:00")) in _found(read_abandoned_carts(spark, table))
    run()
    assert _found(read_abandoned_carts(spark, table)) == LEFT
    assert os.path.isdir(os.path.join(table, "merged"))


def test_reduced_batches_equal_all_rows(spark, data_root):
    folder = os.path.join(data_root, "odd")
    clicks = kept_events(spark, folder)
    want = sql_rows(duck(folder), ABANDONED_CARTS_SQL)
    assert want and rows_of(abandoned_carts(clicks)) == want
    first = F.pmod(F.xxhash64("event_timestamp"), F.lit(2)) == 0
    parts = open_carts(clicks.where(first)).unionByName(open_carts(clicks.where(~first)))
    assert rows_of(abandoned_carts(parts)) == want


def test_no_rows(spark):
    assert abandoned_carts(flatten_events(filter_events(frame(spark, [])))).isEmpty()
