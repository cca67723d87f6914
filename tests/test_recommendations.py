"""Recommended items against a plain version, and the order that two groups of visitors ask for."""

from collections import defaultdict
from math import sqrt

from clickweave.operators.recommend import UNIT, recommend_items, similar_unseen
from clickweave.sources.store import Workspace

SCHEMA = "stream_id string, user_pseudo_id string, event_name string, page_title string"


def _plain(rows, count=10):
    """Scores of every unseen item of every visitor, from all pairs of items."""
    seen, out = defaultdict(set), {}
    for site, visitor, name, title in rows:
        if name in ("view_item", "add_to_cart") and title is not None:
            seen[site, visitor].add(title)
    for (site, visitor), mine in seen.items():
        who = defaultdict(set)
        for (s, v), titles in seen.items():
            for t in titles if s == site else ():
                who[t].add(v)
        audience, scores = len(set().union(*who.values())), []
        for t in set(who) - mine:
            near = sum(round(len(who[t] & who[m]) / sqrt(len(who[t]) * len(who[m])) / UNIT) for m in mine)
            scores.append((-(near * UNIT if near else len(who[t]) / audience - 1), t))
        out[site, visitor] = [(i, t, -s) for i, (s, t) in enumerate(sorted(scores)[:count], 1)]
    return out


def _recommended(spark, rows, **options):
    found = defaultdict(list)
    for r in recommend_items(spark.createDataFrame(rows, SCHEMA), Workspace(spark, "test"), **options).orderBy("rank").collect():
        found[r.stream_id, r.user_pseudo_id].append((r["rank"], r.page_title, r.score))
    return found


def test_equals_the_plain_version(spark):
    rows = [("s1", f"u{i}", "view_item", f"t{i * k * k % 17}") for i in range(30) for k in range(1, 4)]
    rows += [("s2", f"u{i}", "add_to_cart", f"t{i % 4}") for i in range(9)] + rows[:20]
    rows += [("s1", "crawler", "view_item", f"t{i}") for i in range(15)]
    rows += [("s1", "u1", "page_view", "home"), ("s1", "u99", "view_item", None), ("s3", "only", "view_item", "t1")]
    want, got = _plain(rows), _recommended(spark, rows)
    assert {k for k, v in want.items() if v} == set(got)
    for key, items in got.items():
        assert [i[:2] for i in items] == [i[:2] for i in want[key]]
        assert all(abs(a[2] - b[2]) < 1e-9 for a, b in zip(items, want[key], strict=True))


def test_parts_and_wide_visitors_have_the_same_scores(spark):
    """However visitors are dealt to tasks, each gets the best of all items that are similar to theirs."""
    seen = {(s, f"u{i}"): {(i * k * k + len(s)) % 23 for k in range(1, 3 + i % 7)} for s in ("s1", "s22") for i in range(25)}
    near = {i: {j: (i * j) % 5 + 1 for j in range(23) if j != i and (i + j) % 3} for i in range(22)}
    want = set()
    for (site, visitor), mine in seen.items():
        scores = defaultdict(int)
        for i in mine:
            for j, similarity in near.get(i, {}).items():
                scores[j] += similarity
        best = sorted((-n, j) for j, n in scores.items() if j not in mine)[:4]
        want |= {(site, visitor, j, -n * UNIT) for n, j in best}
    items = spark.createDataFrame([(*v, i) for v, mine in seen.items() for i in mine], "stream_id string, user_pseudo_id string, item long")
    model = spark.createDataFrame([(i, j, n) for i, row in near.items() for j, n in row.items()], "item long, other long, similarity long")
    for part, wide in ((1000, 1000), (20, 1000), (20, 4), (1000, 0)):
        found = [tuple(r) for r in similar_unseen(items, model, 4, part, wide).collect()]
        assert len(found) == len(want) and set(found) == want


def test_unseen_items_of_the_own_group_come_first(spark):
    rows = [("s1", f"{g}{v}", "view_item", f"{g}-{i}") for g in "ab" for v in range(12) for i in range(12) if (i + v) % 6]
    for (_, visitor), items in _recommended(spark, rows).items():
        assert [t[0] == visitor[0] for _, t, _ in items] == [True] * 2 + [False] * 8
        scores = [s for _, _, s in items]
        assert scores == sorted(scores, reverse=True)


def test_without_rows_nothing_is_recommended(spark):
    assert not _recommended(spark, [])
