"""Small series and sequence cases with hand-worked answers."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from clickweave.operators import timeseries as ts
from clickweave.operators import transitions as tr

D = dt.date


def series(spark, pairs, key="s1"):
    return spark.createDataFrame([(key, d, y) for d, y in pairs], "stream_id string, ds date, y double")


def test_backfill_live_wins_even_at_zero(spark):
    live = spark.createDataFrame([("s", D(2024, 1, 2), 0.0), ("s", D(2024, 1, 3), 5.0)], "stream_id string, date date, revenue double")
    hist = spark.createDataFrame(
        [("s", D(2024, 1, 1), 7.0), ("s", D(2024, 1, 2), 9.0), ("s", D(2024, 1, 4), None)],
        "stream_id string, date date, revenue double",
    )
    got = {r.ds: r.y for r in ts.backfill(live, hist).collect()}
    assert got == {D(2024, 1, 1): 7.0, D(2024, 1, 2): 0.0, D(2024, 1, 3): 5.0}


def test_weekly_resample_labels_sundays_and_fills_gaps(spark):
    s = series(spark, [(D(2024, 1, 7), 1.0), (D(2024, 1, 8), 2.0), (D(2024, 1, 22), 4.0)])
    got = {r.ds: r.y for r in ts.resample(s, "weekly").collect()}
    assert got == {D(2024, 1, 7): 1.0, D(2024, 1, 14): 2.0, D(2024, 1, 21): 0.0, D(2024, 1, 28): 4.0}


def test_monthly_resample_labels_month_ends(spark):
    s = series(spark, [(D(2024, 1, 31), 1.0), (D(2024, 3, 1), 2.0)])
    got = {r.ds: r.y for r in ts.resample(s, "monthly").collect()}
    assert got == {D(2024, 1, 31): 1.0, D(2024, 2, 29): 0.0, D(2024, 3, 31): 2.0}


@pytest.mark.parametrize("fill", ["forward", "zero"])
def test_weekly_to_daily(spark, fill):
    weekly = spark.createDataFrame(
        [("s", "0001", 70.0), ("s", "0003", 140.0)], "stream_id string, nth_week string, total_revenue double"
    )
    loaded = ts.load_weekly_history(weekly, origin=D(2024, 1, 1))
    got = {r.date: r.revenue for r in ts.weekly_to_daily(loaded, D(2024, 1, 1), D(2024, 1, 27), fill).collect()}
    for d in range(1, 7):
        assert got[D(2024, 1, d)] is None
    for d in range(7, 14):
        assert got[D(2024, 1, d)] == 10.0
    for d in range(14, 21):
        assert got[D(2024, 1, d)] == (10.0 if fill == "forward" else 0.0)
    for d in range(21, 28):
        assert got[D(2024, 1, d)] == 20.0


def test_weekly_history_dates():
    assert ts.first_sunday_on_or_after(D(2023, 11, 6)) == D(2023, 11, 12)


def _flat_weekly(spark, last_sunday, weeks=30):
    return series(spark, [(last_sunday - dt.timedelta(days=7 * i), 70.0) for i in range(weeks)])


def test_sequence_pairs_and_matrix(spark):
    seqs = spark.createDataFrame([([0, 1, 1],), ([0, 2],), ([2],)], "states array<int>")
    pairs = tr.sequence_pair_counts(seqs)
    m = {(r.source, r.target): r.probability for r in tr.transition_matrix(pairs, 3).collect()}
    assert [m[(0, j)] for j in range(3)] == [0.0, 0.5, 0.5]
    assert [m[(1, j)] for j in range(3)] == [0.0, 1.0, 0.0]
    assert [m[(2, j)] for j in range(3)] == [None, None, None]


def test_rounding_half_to_even(spark):
    df = spark.createDataFrame([(0.5,), (1.5,), (2.5,)], "p double")
    assert [r[0] for r in df.select(F.bround("p", 0).cast("long")).collect()] == [0, 2, 2]
