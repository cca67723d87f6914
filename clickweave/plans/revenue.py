"""Revenue KPIs, daily sales and the revenue series built from events and history."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession

from clickweave.operators import revenue as rv
from clickweave.operators import timeseries as ts
from clickweave.plans.inputs import kept_events, with_clickstream
from clickweave.sources.readers import Tables


def revenue_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Per site: total, average daily and per-session revenue, run rate and units."""
    return rv.revenue_kpis(kept_events(spark, folder))


def daily_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue per site and active day."""
    return rv.daily_revenue(kept_events(spark, folder)).select("stream_id", "date", "revenue")


def units_sold_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Items sold per site and active day."""
    return rv.units_sold_daily(kept_events(spark, folder)).select("stream_id", "date", "units")


def sales_by_login(spark: SparkSession, folder: str) -> DataFrame:
    """Daily revenue and units split by login state, all sites together."""
    return rv.sales_over_time(kept_events(spark, folder)).select("date", "logged_in", "revenue", "units")


def weekday_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Mean and spread of login-split daily revenue per weekday."""
    return rv.weekday_profile(rv.sales_over_time(kept_events(spark, folder)))


def daily_history_load(spark: SparkSession, folder: str) -> DataFrame:
    """The daily revenue history export as a typed per-site daily table."""
    return ts.load_daily_history(Tables(spark, folder).revenue_by_date())


def weekly_history_load(spark: SparkSession, folder: str) -> DataFrame:
    """The weekly revenue export with integer weeks and week start dates."""
    return ts.load_weekly_history(Tables(spark, folder).weekly_revenue())


def revenue_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Daily series per site: live clickstream revenue, history where live data is missing."""
    live = rv.daily_revenue(kept_events(spark, folder))
    history = daily_history_load(spark, folder)
    return ts.backfill(live, history)


def weekly_to_daily(
    spark: SparkSession,
    folder: str,
    fill: str = "forward",
    start: datetime.date = ts.WEEK_ORIGIN,
    end: datetime.date = datetime.date(2024, 11, 5),
) -> DataFrame:
    """The weekly export spread over days, each week's daily average carried forward."""
    return ts.weekly_to_daily(weekly_history_load(spark, folder), start, end, fill)


def weekly_revenue_series(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly totals (weeks ending Sunday) of the backfilled daily series."""
    return ts.resample(revenue_backfill(spark, folder), "weekly")


def monthly_revenue_series(spark: SparkSession, folder: str) -> DataFrame:
    """Calendar-month totals of the backfilled daily series."""
    return ts.resample(revenue_backfill(spark, folder), "monthly")


def history_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Total past revenue and days with data per site."""
    return ts.history_totals(revenue_backfill(spark, folder))


# DuckDB statements of the jobs above.
_MONEY = "coalesce(sum(CAST({c} AS DECIMAL(18,2))), 0)::DOUBLE"
_UNITS = "CASE WHEN event_name = 'purchase' THEN coalesce(num_items, 0) ELSE 0 END"

DAILY_REVENUE_SQL = with_clickstream(f"""
SELECT stream_id, date, {_MONEY.format(c='revenue')} AS revenue FROM clickstream GROUP BY ALL
""")
UNITS_SOLD_DAILY_SQL = with_clickstream(f"""
SELECT stream_id, date, sum({_UNITS})::BIGINT AS units FROM clickstream GROUP BY ALL
""")
SALES_BY_LOGIN_SQL = with_clickstream(f"""
SELECT date, logged_in, {_MONEY.format(c='revenue')} AS revenue, sum({_UNITS})::BIGINT AS units
FROM clickstream WHERE logged_in IS NOT NULL GROUP BY ALL
""")
WEEKDAY_PROFILE_SQL = f"""
SELECT CAST(isodow(date) - 1 AS INTEGER) AS weekday, count(*)::BIGINT AS n,
       avg(revenue) AS mean_revenue, stddev_samp(revenue) AS std_revenue
FROM ({SALES_BY_LOGIN_SQL}) GROUP BY 1
"""
REVENUE_KPIS_SQL = with_clickstream(f"""
, per_session AS (
  SELECT stream_id, session_id, coalesce(sum(CAST(revenue AS DECIMAL(18,2))), 0) AS rev,
         sum({_UNITS}) AS units, min(date) AS first_day, max(date) AS last_day
  FROM clickstream GROUP BY ALL
), per_site AS (
  SELECT stream_id, sum(rev)::DOUBLE AS total_revenue,
         CAST(max(last_day) - min(first_day) AS INTEGER) AS days_span,
         (sum(rev) FILTER (WHERE session_id IS NOT NULL))::DOUBLE / count(session_id) AS avg_session_revenue,
         sum(units)::BIGINT AS units_sold
  FROM per_session GROUP BY stream_id
)
SELECT stream_id, total_revenue, days_span,
       CASE WHEN days_span <> 0 THEN total_revenue / days_span END AS avg_daily_revenue,
       365 * CASE WHEN days_span <> 0 THEN total_revenue / days_span END AS annual_run_rate,
       avg_session_revenue, units_sold
FROM per_site
""")
DAILY_HISTORY_LOAD_SQL = """
SELECT DISTINCT stream_id, CAST(try_strptime(date, '%Y-%m-%d') AS DATE) AS date, revenue
FROM revenue_by_date WHERE try_strptime(date, '%Y-%m-%d') IS NOT NULL
"""
WEEKLY_HISTORY_LOAD_SQL = """
SELECT stream_id, TRY_CAST(nth_week AS INTEGER) AS week,
       CAST(DATE '2023-11-12' + 7 * (TRY_CAST(nth_week AS INTEGER) - 1) AS DATE) AS week_start, total_revenue
FROM weekly_revenue
"""
REVENUE_BACKFILL_SQL = f"""
SELECT coalesce(l.stream_id, h.stream_id) AS stream_id, coalesce(l.date, h.date) AS ds,
       CASE WHEN l.stream_id IS NOT NULL THEN l.revenue ELSE h.revenue END AS y
FROM ({DAILY_REVENUE_SQL}) l FULL OUTER JOIN ({DAILY_HISTORY_LOAD_SQL}) h
  ON l.stream_id = h.stream_id AND l.date = h.date
WHERE (CASE WHEN l.stream_id IS NOT NULL THEN l.revenue ELSE h.revenue END) IS NOT NULL
"""
WEEKLY_TO_DAILY_SQL = f"""
WITH weeks AS ({WEEKLY_HISTORY_LOAD_SQL}),
days AS (SELECT s.stream_id, CAST(d AS DATE) AS date
         FROM (SELECT DISTINCT stream_id FROM weeks) s,
              generate_series(DATE '2023-11-06', DATE '2024-11-05', INTERVAL 1 DAY) g(d)),
placed AS (SELECT stream_id, week_start, total_revenue / 7 AS worth FROM weeks
           WHERE total_revenue IS NOT NULL AND week_start IS NOT NULL)
SELECT d.stream_id, d.date,
       (SELECT p.worth FROM placed p WHERE p.stream_id = d.stream_id AND p.week_start <= d.date
        ORDER BY p.week_start DESC LIMIT 1) AS revenue
FROM days d
"""
WEEKLY_REVENUE_SERIES_SQL = f"""
WITH s AS ({REVENUE_BACKFILL_SQL}),
b AS (SELECT stream_id, CAST(ds + CAST(7 - isodow(ds) AS INTEGER) AS DATE) AS wk, y FROM s),
sums AS (SELECT stream_id, wk, {_MONEY.format(c='y')} AS y FROM b GROUP BY ALL),
span AS (SELECT stream_id, min(wk) AS lo, max(wk) AS hi FROM sums GROUP BY ALL),
cal AS (SELECT stream_id, CAST(unnest(generate_series(lo, hi, INTERVAL 7 DAY)) AS DATE) AS wk FROM span)
SELECT c.stream_id, c.wk AS ds, coalesce(sums.y, 0)::DOUBLE AS y
FROM cal c LEFT JOIN sums ON c.stream_id = sums.stream_id AND c.wk = sums.wk
"""
MONTHLY_REVENUE_SERIES_SQL = f"""
WITH s AS ({REVENUE_BACKFILL_SQL}),
b AS (SELECT stream_id, CAST(date_trunc('month', ds) AS DATE) AS mo, y FROM s),
sums AS (SELECT stream_id, mo, {_MONEY.format(c='y')} AS y FROM b GROUP BY ALL),
span AS (SELECT stream_id, min(mo) AS lo, max(mo) AS hi FROM sums GROUP BY ALL),
cal AS (SELECT stream_id, CAST(unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS DATE) AS mo FROM span)
SELECT c.stream_id, last_day(c.mo) AS ds, coalesce(sums.y, 0)::DOUBLE AS y
FROM cal c LEFT JOIN sums ON c.stream_id = sums.stream_id AND c.mo = sums.mo
"""
HISTORY_TOTALS_SQL = f"""
SELECT stream_id, {_MONEY.format(c='y')} AS total_revenue, count(DISTINCT ds)::BIGINT AS days
FROM ({REVENUE_BACKFILL_SQL}) GROUP BY ALL
"""


def revenue_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Events, daily history and weekly export side by side per site and week, to see where they disagree."""
    live = rv.daily_revenue(kept_events(spark, folder))
    return ts.reconcile_revenue(live, daily_history_load(spark, folder), weekly_history_load(spark, folder))


REVENUE_RECONCILIATION_SQL = f"""
WITH l AS (SELECT stream_id, CAST(date - CAST(dayofweek(date) AS INTEGER) AS DATE) AS week_start, sum(CAST(revenue AS DECIMAL(18,2))) AS v, count(*) AS d
           FROM ({DAILY_REVENUE_SQL}) WHERE NOT isnan(revenue) GROUP BY ALL),
h AS (SELECT stream_id, CAST(date - CAST(dayofweek(date) AS INTEGER) AS DATE) AS week_start, sum(CAST(revenue AS DECIMAL(18,2))) AS v, count(*) AS d
      FROM ({DAILY_HISTORY_LOAD_SQL}) WHERE NOT isnan(revenue) GROUP BY ALL),
w AS (SELECT stream_id, week_start, CAST(total_revenue AS DECIMAL(18,2)) AS v FROM ({WEEKLY_HISTORY_LOAD_SQL}) WHERE NOT isnan(total_revenue)),
k AS (SELECT stream_id, week_start FROM l UNION SELECT stream_id, week_start FROM h UNION SELECT stream_id, week_start FROM w)
SELECT k.stream_id, k.week_start, l.v::DOUBLE AS live_revenue, coalesce(l.d, 0) AS live_days, h.v::DOUBLE AS history_revenue,
       coalesce(h.d, 0) AS history_days, w.v::DOUBLE AS weekly_revenue,
       CASE WHEN (l.v IS NOT NULL)::INT + (h.v IS NOT NULL)::INT + (w.v IS NOT NULL)::INT > 1
            THEN greatest(l.v::DOUBLE, h.v::DOUBLE, w.v::DOUBLE) - least(l.v::DOUBLE, h.v::DOUBLE, w.v::DOUBLE) END AS gap
FROM k LEFT JOIN l USING (stream_id, week_start) LEFT JOIN h USING (stream_id, week_start) LEFT JOIN w USING (stream_id, week_start)
"""
