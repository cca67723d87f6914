"""Properties checked against brute-force versions on small generated inputs."""

import datetime as dt
import itertools
import random

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from clickweave.functions.events import FUNNEL_STEPS, STATES
from clickweave.operators import funnel as fn
from clickweave.operators import timeseries as ts
from clickweave.operators import transitions as tr
from clickweave.operators.clickstream import build_clickstream
from fixtures import event, frame

EVENTS = list(STATES) + ["scroll"]
SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))

rows_strategy = st.lists(
    st.tuples(
        st.sampled_from(["u1", "u2", "u3", None]),
        st.sampled_from([1, 2, None]),
        st.integers(0, 5),
        st.sampled_from(EVENTS),
        st.sampled_from(["Ohio", "Utah", "", None]),
    ),
    min_size=1,
    max_size=25,
)


def _raw(spark, items):
    # Made-up events on one day; repeated timestamps create ties on purpose.
    rows = [
        event(f"2024-11-01 15:00:0{sec}", name, user, session, region, title=f"T{sec % 2}")
        for user, session, sec, name, region in items
    ]
    return frame(spark, rows)


def _brute_funnel(items):
    kept = [(u, n) for u, s, sec, n, r in items if u is not None and n in STATES]
    sets = [{u for u, n in kept if n == step} for step in FUNNEL_STEPS]
    return [len(set.intersection(*sets[: i + 1])) for i in range(len(sets))]


@SETTINGS
@given(rows_strategy)
def test_funnel_equals_chained_intersection(spark, items):
    clicks = build_clickstream(_raw(spark, items))
    got = [r["count"] for r in fn.funnel(clicks).orderBy("step").collect()]
    assert got == _brute_funnel(items)
    assert all(b <= a for a, b in zip(got, got[1:]))


@SETTINGS
@given(rows_strategy)
def test_successors_match_brute_force_in_slices_of_any_length(spark, items):
    raw = _raw(spark, items)
    plain = build_clickstream(raw, slice_minutes=10**6)
    split = build_clickstream(raw, slice_minutes=1 / 60)
    key = lambda r: tuple("" if v is None else str(v) for v in r)
    assert sorted(plain.collect(), key=key) == sorted(split.collect(), key=key)
    rows = plain.collect()
    by_session = {}
    for r in rows:
        if r.session_id is not None:
            by_session.setdefault(r.session_id, []).append(r)
    ends = sum(1 for r in rows if r.event_next == "end_session")
    assert ends == len(by_session)


@SETTINGS
@given(rows_strategy)
def test_markov_rows_sum_to_one(spark, items):
    clicks = build_clickstream(_raw(spark, items))
    m = tr.transition_matrix(tr.clickstream_pair_counts(clicks), len(STATES)).collect()
    for src, cells in itertools.groupby(sorted(m, key=lambda r: r.source), key=lambda r: r.source):
        probs = [c.probability for c in cells]
        assert all(p is None for p in probs) or abs(sum(probs) - 1.0) < 1e-9


@SETTINGS
@given(st.dictionaries(st.integers(0, 120), st.integers(-500, 5000), min_size=1, max_size=30))
def test_resampling_keeps_the_total(spark, values):
    start = dt.date(2024, 1, 1)
    rows = [("s", start + dt.timedelta(days=k), v / 100.0) for k, v in values.items()]
    s = spark.createDataFrame(rows, "stream_id string, ds date, y double")
    total = round(sum(v for v in values.values()) / 100.0, 2)
    for freq in ("weekly", "monthly"):
        got = round(sum(r.y for r in ts.resample(s, freq).collect()), 2)
        assert got == total
