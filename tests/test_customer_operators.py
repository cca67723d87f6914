"""Customer, basket, intent and backtest operators on hand-made or generated rows.  All visitors and orders are made up."""

import datetime
import itertools
import random
from collections import Counter, defaultdict

import numpy as np
from clickweave.operators.baskets import items_added_together
from clickweave.operators.clickstream import build_clickstream
from clickweave.operators.intent import evidence_names, fit_intent_model, score_intent, session_evidence
from clickweave.operators.sessions import cluster_profile
from clickweave.operators.timeseries import reconcile_revenue
from clickweave.sources.export import read_flattened_export
from clickweave.sources.store import Workspace
from fixtures import event, frame
from helpers import rows_of

START = datetime.date(2023, 1, 1)


def test_pairs_of_a_large_basket(spark):
    """One basket holds every title and is paired in several blocks; case and blanks make titles different."""
    r = random.Random(2)
    titles = [f"item {i:02d}" for i in range(40)] + ["Mug", "mug", "mug ", "茶"]
    baskets = {"s0": set(titles)} | {f"s{i}": {*r.choices(titles, k=r.randint(1, 6)), "mug"} for i in range(1, 60)}
    added = [(s, t, "add_to_cart") for s, ts in baskets.items() for t in ts]
    rows = added + added[:30] + [(None, "mug", "add_to_cart"), ("s1", None, "add_to_cart"), ("s1", "other", "view_item"), ("s1", "mug", "remove_from_cart")]
    both, each = Counter(), Counter(t for ts in baskets.values() for t in ts)
    for ts in baskets.values():
        both.update(itertools.combinations(sorted(ts, key=str.encode), 2))
    want = sorted(((a, b, n, each[a], each[b], round(n * len(baskets) / each[a] / each[b], 6)) for (a, b), n in both.items()), key=repr)
    clicks = spark.createDataFrame(rows, "session_id string, page_title string, event_name string")
    assert rows_of(items_added_together(clicks, Workspace(spark, "pairs"), block=7)) == want
    assert rows_of(items_added_together(clicks.limit(0), Workspace(spark, "pairs"))) == []


def test_evidence_ends_before_the_purchase(spark):
    before = [event("2024-06-01 14:00:00", "page_view", "u", 1, logged_in="no"), event("2024-06-01 14:01:00", "view_item", "u", 1), event("2024-06-01 14:02:00", "add_to_cart", "u", 1)]
    after = [event("2024-06-01 14:02:00", "purchase", "u", 1), event("2024-06-01 14:03:00", "add_to_cart", "u", 1, logged_in="yes"), event("2024-06-01 14:04:00", "purchase", "u", 1)]
    only = [event("2024-06-01 14:00:00", "purchase", "v", 1)]
    names = evidence_names()
    whole, cut = (session_evidence(build_clickstream(frame(spark, rows))).collect() for rows in (before + after + only, before))
    assert len(whole) == len(cut) == 1
    assert [whole[0][n] for n in [*names, "logged_in"]] == [cut[0][n] for n in [*names, "logged_in"]]
    assert (whole[0]["bought"], cut[0]["bought"], whole[0]["logged_in"]) == (True, False, False)
    assert {n: cut[0][n] for n in names if cut[0][n]} == {"n0": 1, "n1": 1, "n2": 1, "n0_1": 1, "n1_2": 1}


def test_intent_scores(spark):
    """Sessions with more cart adds buy more often; equal features give equal scores."""
    r, names = random.Random(3), evidence_names()
    rows = []
    for i in range(600):
        adds = r.randrange(4)
        rows.append((f"s{i}", r.random() < 0.1 + 0.25 * adds, None, *(adds if n == "n2" else 1 for n in names)))
    table = spark.createDataFrame(rows, ", ".join(["session_id string, bought boolean, logged_in boolean", *(f"{n} long" for n in names)]))
    model = fit_intent_model(table, names, trees=20)
    scores = defaultdict(set)
    for row in score_intent(model, table, names).join(table.select("session_id", "n2"), "session_id").collect():
        scores[row["n2"]].add(row["score"])
    assert [len(scores[k]) for k in range(4)] == [1] * 4
    ordered = [scores[k].pop() for k in range(4)]
    assert ordered == sorted(ordered) and 0 <= ordered[0] < 0.3 < 0.6 < ordered[3] <= 1
    assert fit_intent_model(table.where("bought"), names) is None
    assert {r["score"] for r in score_intent(None, table, names, 0.25).collect()} == {0.25}


def test_reconciliation_counts_covered_days(spark):
    day = lambda s: datetime.date.fromisoformat(s)
    daily = "stream_id string, date date, revenue double"
    live = spark.createDataFrame([("a", day("2024-06-08"), 5.0), ("a", day("2024-06-09"), 0.0), ("a", day("2024-06-10"), float("nan"))], daily)
    history = spark.createDataFrame([("a", day("2024-06-09"), 2.5), ("a", day("2024-06-15"), 2.5), ("a", day("2024-06-20"), None)], daily)
    weekly = spark.createDataFrame([("a", day("2024-06-09"), 4.0), ("a", day("2024-06-30"), 1.0), ("a", day("2024-07-07"), None)], "stream_id string, week_start date, total_revenue double")
    got = {str(r["week_start"]): tuple(r)[2:] for r in reconcile_revenue(live, history, weekly).collect()}
    assert got == {"2024-06-02": (5.0, 1, None, 0, None, None), "2024-06-09": (0.0, 1, 5.0, 2, 4.0, 5.0), "2024-06-30": (None, 0, None, 0, 1.0, None)}


def test_flattened_export_keeps_every_character(spark, tmp_path):
    head = "date,user_pseudo_id,session_id,event_timestamp,event_name,event_next,region,num_items,revenue,page_title,logged_in\n"
    (tmp_path / "part.csv").write_text(
        head + '2024-06-01,100.50,s 1,12,page_view,purchase, Ohio ,,,"a ""b"", c\\\r\nd  ", True\n' + '2024-06-01,,,13,view_item,,,,,x,yes\n2024-06-02,7,,14,purchase,,"",2,1.5,茶,maybe\n', newline="", encoding="utf-8"
    )
    got = read_flattened_export(spark, str(tmp_path)).collect()
    assert sorted(map(tuple, got), key=lambda r: r[3]) == [
        (datetime.date(2024, 6, 1), "100.50", "s 1", 12, "page_view", "purchase", " Ohio ", None, None, 'a "b", c\\\r\nd  ', True, "page_view -> purchase"),
        (datetime.date(2024, 6, 2), "7", None, 14, "purchase", None, None, 2, 1.5, "茶", None, None),
    ]


def test_cluster_profile(spark):
    sessions = spark.createDataFrame([(1, 10.0, 2, 1, 5.0), (1, 0.0, 4, 2, 15.0), (0, 100.0, 9, 3, 0.0)], "cluster int, revenue double, clicks long, items long, duration double")
    assert list(map(tuple, cluster_profile(sessions).collect())) == [(0, 1, 100.0, 9.0, 3.0, 0.0), (1, 2, 5.0, 3.0, 1.5, 10.0)]
