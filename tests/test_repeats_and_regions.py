"""Hand-worked expectations for repeated purchase sends, sessions that change region and cart abandonment."""

import datetime
import math

from clickweave.operators.clickstream import filter_events, flatten_events
from clickweave.operators.quality import repeated_purchases
from clickweave.operators.sessions import cart_abandonment, region_changes
from fixtures import event, frame


def test_repeated_purchases(spark):
    rows = [
        # Sent three times, the last a day later by event date; the largest send counts once.
        event("2024-11-01 14:00:00", "purchase", "u1", 1, "Ohio", items=1, revenue=10.0, transaction="t1"),
        event("2024-11-01 14:00:03", "purchase", "u1", 1, "Ohio", items=1, revenue=10.0, transaction="t1"),
        event("2024-11-02 14:00:00", "purchase", "u1", 1, "Ohio", items=1, revenue=12.5, transaction="t1"),
        # Sent once.
        event("2024-11-01 15:00:00", "purchase", "u2", 2, "Utah", items=1, revenue=5.0, transaction="t2"),
        # The same id on another site is another purchase.
        event("2024-11-01 15:00:00", "purchase", "u2", 2, "Utah", items=1, revenue=5.0, transaction="t2", stream="s2"),
        event("2024-11-01 15:00:02", "purchase", "u2", 2, "Utah", items=1, revenue=float("nan"), transaction="t2",
              stream="s2"),
        # No transaction id, no visitor, or not a purchase: never matched.
        event("2024-11-01 16:00:00", "purchase", "u3", 3, "Utah", items=1, revenue=7.0),
        event("2024-11-01 16:00:00", "purchase", None, 3, "Utah", items=1, revenue=7.0, transaction="t3"),
        event("2024-11-01 16:00:01", "purchase", None, 3, "Utah", items=1, revenue=7.0, transaction="t3"),
        event("2024-11-01 16:00:02", "add_to_cart", "u3", 3, "Utah", items=1, transaction="t2"),
    ]
    got = {(r.stream_id, r.date): r.asDict() for r in repeated_purchases(frame(spark, rows)).collect()}
    assert set(got) == {("s1", datetime.date(2024, 11, 1)), ("s2", datetime.date(2024, 11, 1))}
    s1 = got[("s1", datetime.date(2024, 11, 1))]
    assert (s1["transactions"], s1["repeated_transactions"], s1["repeat_rows"]) == (2, 1, 2)
    assert math.isclose(s1["extra_revenue"], 20.0) and math.isclose(s1["max_gap_seconds"], 86400.0)
    s2 = got[("s2", datetime.date(2024, 11, 1))]
    assert (s2["transactions"], s2["repeated_transactions"], s2["repeat_rows"]) == (1, 1, 1)
    assert s2["extra_revenue"] == 0.0 and math.isclose(s2["max_gap_seconds"], 2.0)


def test_repeated_purchases_day_without_repeats(spark):
    rows = [event("2024-11-01 14:00:00", "purchase", "u1", 1, "Ohio", items=1, revenue=10.0, transaction="t1")]
    (r,) = repeated_purchases(frame(spark, rows)).collect()
    assert (r.transactions, r.repeated_transactions, r.repeat_rows, r.extra_revenue, r.max_gap_seconds) == (
        1, 0, 0, 0.0, None,
    )


def test_region_changes(spark):
    rows = [
        # Changes from Ohio to Utah.
        event("2024-11-01 14:00:00", "page_view", "u1", 1, "Ohio"),
        event("2024-11-01 14:00:05", "view_item", "u1", 1, "Utah"),
        # One region, with a row lacking it.
        event("2024-11-01 15:00:00", "page_view", "u2", 2, "Utah"),
        event("2024-11-01 15:00:05", "view_item", "u2", 2, None),
        # Never names a region.
        event("2024-11-01 16:00:00", "page_view", "u3", 3, None),
        # No session number: left out.
        event("2024-11-01 17:00:00", "page_view", "u4", None, "Ohio"),
        event("2024-11-01 17:00:01", "page_view", "u4", None, "Utah"),
        # Only site s2 session, one region.
        event("2024-11-01 18:00:00", "page_view", "u5", 5, "", stream="s2"),
    ]
    kept = flatten_events(filter_events(frame(spark, rows)))
    got = {r.stream_id: r for r in region_changes(kept).collect()}
    s1 = got["s1"]
    assert (s1.sessions, s1.sessions_with_region, s1.region_changing_sessions) == (3, 2, 1)
    assert s1.change_share == 0.5
    s2 = got["s2"]
    assert (s2.sessions, s2.sessions_with_region, s2.region_changing_sessions, s2.change_share) == (1, 1, 0, 0.0)


def test_cart_abandonment(spark):
    rows = [
        # Adds twice (one without a quantity) and buys.
        event("2024-11-01 14:00:00", "add_to_cart", "u1", 1, "Ohio", items=2),
        event("2024-11-01 14:00:05", "add_to_cart", "u1", 1, "Ohio"),
        event("2024-11-01 14:01:00", "purchase", "u1", 1, "Ohio", items=2, revenue=9.0),
        # Adds and leaves.
        event("2024-11-01 15:00:00", "add_to_cart", "u2", 2, "Utah", items=3),
        event("2024-11-01 15:00:09", "remove_from_cart", "u2", 2, "Utah", items=3),
        # Buys without a cart add: not counted.
        event("2024-11-01 16:00:00", "purchase", "u3", 3, "Utah", items=1, revenue=4.0),
        # Adds just after local midnight: the next session day.
        event("2024-11-02 04:30:00", "add_to_cart", "u4", 4, "Utah", items=1),
        # No session number: left out.
        event("2024-11-01 17:00:00", "add_to_cart", "u5", None, "Utah", items=5),
    ]
    kept = flatten_events(filter_events(frame(spark, rows)))
    got = {r.date: r for r in cart_abandonment(kept).collect()}
    assert set(got) == {datetime.date(2024, 11, 1), datetime.date(2024, 11, 2)}
    d1 = got[datetime.date(2024, 11, 1)]
    assert (d1.cart_sessions, d1.purchasing_cart_sessions, d1.abandoned_sessions, d1.abandoned_items) == (2, 1, 1, 3)
    assert d1.abandonment_rate == 0.5
    d2 = got[datetime.date(2024, 11, 2)]
    assert (d2.cart_sessions, d2.abandoned_sessions, d2.abandonment_rate, d2.abandoned_items) == (1, 1, 1.0, 1)
