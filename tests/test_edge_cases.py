"""Hand-worked expectations on the fifteen edge-case events."""

import datetime

import pytest
from pyspark.sql import functions as F

from clickweave.functions.events import STATES
from clickweave.operators import funnel as fn
from clickweave.operators import revenue as rv
from clickweave.operators import sessions as ss
from clickweave.operators import timeseries as ts
from clickweave.operators import transitions as tr
from clickweave.operators.clickstream import build_clickstream
from clickweave.operators.features import session_features
from fixtures import edge_case_rows, frame


@pytest.fixture(scope="module")
def clicks(spark):
    return build_clickstream(frame(spark, edge_case_rows())).cache()


def test_kept_rows_and_successors(clicks):
    rows = sorted(clicks.collect(), key=lambda r: (r.event_timestamp, STATES.index(r.event_name)))
    assert len(rows) == 13
    by = {(r.user_pseudo_id, r.event_timestamp, r.event_name): r for r in rows}
    u1 = [r for r in rows if r.user_pseudo_id == "u1"]
    assert [r.event_name for r in u1] == ["page_view", "view_item", "add_to_cart", "purchase"]
    assert [r.event_next for r in u1] == ["view_item", "add_to_cart", "purchase", "end_session"]
    u2 = [r for r in rows if r.user_pseudo_id == "u2"]
    assert [r.session_id for r in u2] == ["2024-11-01u2 7", "2024-11-02u2 7", "2024-11-02u2 7"]
    assert [r.event_next for r in u2] == ["end_session", "view_item", "end_session"]
    u3 = [r for r in rows if r.user_pseudo_id == "u3"]
    assert [r.event_next for r in u3] == ["page_view", "end_session"]
    u5 = [r for r in rows if r.user_pseudo_id == "u5"]
    assert u5[0].session_id is None and u5[0].event_next is None and u5[0].transition is None
    assert u1[0].logged_in is None and u1[0].transition == "page_view -> view_item"
    assert len(by) == 13


def test_session_summary(clicks):
    got = {r.session_id: (r.revenue, r.clicks, r.region, r.duration, r.items) for r in ss.session_summary(clicks).collect()}
    assert got == {
        "2024-11-01u1 1": (16.0, 4, "Ohio", 81.0, 1),
        "2024-11-01u2 7": (0.0, 1, "Utah", 0.0, 0),
        "2024-11-02u2 7": (0.0, 2, "Utah", 16.0, 2),
        "2024-11-03u3 3": (0.0, 2, "Ohio", 1.0, 1),
        "2024-11-04u4 4": (81.0, 3, "", 16.0, 0),
    }


def test_conversion_label(clicks):
    labels = {r.session_id: r.conversion for r in session_features(clicks).collect()}
    assert labels["2024-11-04u4 4"] == 2 and labels["2024-11-01u1 1"] == 1


def test_user_funnel(clicks):
    rows = fn.funnel(clicks).orderBy("step").collect()
    assert [r["count"] for r in rows] == [5, 3, 1, 1]
    assert [r.dropoff for r in rows] == [None, -2, -2, 0]
    assert [r.prop_last for r in rows][0] is None
    assert [round(r.prop_last, 6) for r in rows[1:]] == [0.6, round(1 / 3, 6), 1.0]
    assert [r.prop_tot for r in rows] == [1.0, 0.6, 0.2, 0.2]


def test_region_funnel(clicks):
    rows = fn.funnel(clicks, by=["region"]).collect()
    got = {}
    for r in rows:
        got.setdefault(r.region, [None] * 4)[r.step] = r["count"]
    assert got == {"Ohio": [2, 1, 1, 1], "Utah": [2, 1, 0, 0], "": [1, 0, 0, 0]}
    utah_last = [r for r in rows if r.region == "Utah" and r.step == 3][0]
    assert utah_last.prop_last is None


def test_kpis(clicks):
    k = rv.revenue_kpis(clicks).collect()[0]
    assert k.total_revenue == 97.0
    assert k.days_span == 3
    assert round(k.avg_daily_revenue, 2) == 32.33
    assert round(k.annual_run_rate, 2) == 11801.67
    assert round(k.avg_session_revenue, 2) == 19.40
    assert k.units_sold == 6


def test_series(clicks):
    daily = rv.daily_revenue(clicks).select("stream_id", F.col("date").alias("ds"), F.col("revenue").alias("y"))
    got = {r.ds: r.y for r in daily.collect()}
    assert got == {
        datetime.date(2024, 11, 1): 16.0,
        datetime.date(2024, 11, 2): 0.0,
        datetime.date(2024, 11, 3): 0.0,
        datetime.date(2024, 11, 4): 81.0,
    }
    weekly = {r.ds: r.y for r in ts.resample(daily, "weekly").collect()}
    assert weekly == {datetime.date(2024, 11, 3): 16.0, datetime.date(2024, 11, 10): 81.0}
    monthly = {r.ds: r.y for r in ts.resample(daily, "monthly").collect()}
    assert monthly == {datetime.date(2024, 11, 30): 97.0}


def test_markov_matrix(clicks):
    m = tr.transition_matrix(tr.clickstream_pair_counts(clicks), 6)
    p = {(r.source, r.target): r.probability for r in m.collect()}
    assert p[(0, 1)] == 0.5 and p[(0, 5)] == 0.5
    assert all(round(p[(1, j)], 6) == round(1 / 3, 6) for j in (0, 1, 2))
    assert p[(2, 5)] == 1.0 and p[(5, 5)] == 1.0
    assert all(p[(3, j)] is None and p[(4, j)] is None for j in range(6))
    assert len(p) == 36


def test_item_funnel(clicks):
    got = {r.page_title: tuple(r)[1:] for r in fn.item_funnel(clicks).collect()}
    assert got == {"A": (2, 1, 1, 0.5, 1.0), "B": (1, 0, 0, 0.0, None)}
