"""Revenue series: typed history loads, backfill, resampling and the weekly spread.

Series are ``(keys..., ds, y)`` DataFrames holding many sites at once;
every operator works per key inside one distributed job.
"""

from __future__ import annotations

import datetime
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickweave.functions.dates import month_end, week_ending_sunday
from clickweave.functions.money import money_sum

# The weekly export numbers its weeks from the first Sunday on or after
# this day: week 1 starts 2023-11-12.
WEEK_ORIGIN = datetime.date(2023, 11, 6)


def load_daily_history(raw: DataFrame) -> DataFrame:
    """Typed ``(stream_id, date, revenue)``: ISO dates parsed, bad dates dropped, copies once."""
    typed = raw.select(
        "stream_id",
        F.try_to_date(F.col("date"), "yyyy-MM-dd").alias("date"),
        F.col("revenue").cast("double").alias("revenue"),
    )
    return typed.where(F.col("date").isNotNull()).dropDuplicates(["stream_id", "date", "revenue"])


def first_sunday_on_or_after(d: datetime.date) -> datetime.date:
    return d + datetime.timedelta(days=(6 - d.weekday()))


def load_weekly_history(raw: DataFrame, origin: datetime.date = WEEK_ORIGIN) -> DataFrame:
    """Typed ``(stream_id, week, week_start, total_revenue)``; week N starts on the N-th Sunday."""
    first = first_sunday_on_or_after(origin)
    week = F.expr("try_cast(nth_week AS INT)")
    return raw.select(
        "stream_id",
        week.alias("week"),
        F.date_add(F.lit(first), (week - 1) * 7).alias("week_start"),
        F.col("total_revenue").cast("double").alias("total_revenue"),
    )


def backfill(live: DataFrame, history: DataFrame, keys: Sequence[str] = ("stream_id",)) -> DataFrame:
    """Full outer join on (keys, date): the live value wins, even at 0; NULL results dropped.

    Both sides are already one row per (key, date), so the join moves
    aggregated rows only.
    """
    lv = live.select(*keys, "date", F.col("revenue").alias("_live"), F.lit(True).alias("_has_live"))
    hv = history.select(*keys, "date", F.col("revenue").alias("_hist"))
    joined = lv.join(hv, [*keys, "date"], "full")
    y = F.when(F.col("_has_live"), F.col("_live")).otherwise(F.col("_hist"))
    return joined.select(*keys, F.col("date").alias("ds"), y.alias("y")).where(F.col("y").isNotNull())


def resample(series: DataFrame, freq: str = "weekly", keys: Sequence[str] = ("stream_id",)) -> DataFrame:
    """Sum a daily series into weeks ending Sunday or calendar months.

    Every bucket between a key's first and last one appears, empty buckets
    as 0; partial edge buckets are not scaled.  ``daily`` returns the series
    unchanged.
    """
    if freq == "daily":
        return series.select(*keys, "ds", "y")
    if freq == "weekly":
        label = week_ending_sunday("ds")
        step = F.expr("INTERVAL 7 DAYS")
    elif freq == "monthly":
        label = F.trunc("ds", "month")
        step = F.expr("INTERVAL 1 MONTH")
    else:
        raise ValueError(f"unknown frequency {freq!r}")
    sums = series.groupBy(*keys, label.alias("_bucket")).agg(money_sum("y").alias("y"))
    spans = sums.groupBy(*keys).agg(F.min("_bucket").alias("_lo"), F.max("_bucket").alias("_hi"))
    calendar = spans.select(*keys, F.explode(F.sequence("_lo", "_hi", step)).alias("_bucket"))
    filled = calendar.join(sums, [*keys, "_bucket"], "left")
    ds = F.col("_bucket") if freq == "weekly" else month_end("_bucket")
    return filled.select(*keys, ds.alias("ds"), F.coalesce(F.col("y"), F.lit(0.0)).alias("y"))


def history_totals(series: DataFrame, keys: Sequence[str] = ("stream_id",)) -> DataFrame:
    """Total of ``y`` and number of distinct days per key."""
    return series.groupBy(*keys).agg(
        money_sum("y").alias("total_revenue"), F.count_distinct("ds").cast("long").alias("days")
    )


def weekly_to_daily(
    weekly: DataFrame,
    start: datetime.date = WEEK_ORIGIN,
    end: datetime.date = datetime.date(2024, 11, 5),
    fill: str = "forward",
    keys: Sequence[str] = ("stream_id",),
) -> DataFrame:
    """Daily revenue from weekly totals: each day takes total / 7 of the latest week started.

    A backward as-of join: calendar days and placed weeks are merged in one
    per-key window ordered by date, and each day carries the last placed
    week forward.  Missing weeks and NULL totals take the previous week's
    value (``fill='forward'``) or, with ``fill='zero'``, 0 once more than
    six days have passed since the latest week start.  Days before the
    first placed week are NULL.
    """
    if fill not in ("forward", "zero"):
        raise ValueError(f"unknown fill {fill!r}")
    placed = weekly.where(F.col("total_revenue").isNotNull() & F.col("week_start").isNotNull()).select(
        *keys,
        F.col("week_start").alias("date"),
        F.lit(0).alias("_kind"),
        (F.col("total_revenue") / F.lit(7.0)).alias("_worth"),
        F.col("week_start").alias("_start"),
    )
    calendar = (
        weekly.select(*keys)
        .distinct()
        .select(*keys, F.explode(F.sequence(F.lit(start), F.lit(end))).alias("date"))
        .select(
            *keys, "date", F.lit(1).alias("_kind"), F.lit(None).cast("double").alias("_worth"),
            F.lit(None).cast("date").alias("_start"),
        )
    )
    w = Window.partitionBy(*keys).orderBy("date", "_kind").rowsBetween(Window.unboundedPreceding, 0)
    carried = placed.unionByName(calendar).select(
        *keys,
        "date",
        "_kind",
        F.last("_worth", ignorenulls=True).over(w).alias("_carried"),
        F.last("_start", ignorenulls=True).over(w).alias("_latest"),
    )
    revenue = F.col("_carried")
    if fill == "zero":
        revenue = F.when(F.datediff("date", "_latest") > 6, F.lit(0.0)).otherwise(revenue)
    return carried.where(F.col("_kind") == 1).select(*keys, "date", revenue.alias("revenue"))


def reconcile_revenue(live: DataFrame, history: DataFrame, weekly: DataFrame, keys: Sequence[str] = ("stream_id",)) -> DataFrame:
    """The daily sales, the daily history and the weekly export side by side, per key and week from Sunday to Saturday.

    Each source counts the days it has a value for, so partly covered weeks can be told apart.  A NULL or NaN is no value,
    0 is one.  ``gap`` is how far apart the largest and the smallest revenue present are; NULL if there is only one.
    """

    def known(c: str) -> Column:
        return F.when(~F.isnan(c), F.col(c))

    def placed(df: DataFrame, date: Column, name: str, value: str) -> DataFrame:
        columns = [known(value) if c == name else F.lit(None).cast("double") for c in ("live", "history", "weekly")]
        return df.where(known(value).isNotNull()).select(*keys, date.alias("week_start"), *(c.alias(n) for c, n in zip(columns, ("live", "history", "weekly"))))

    sunday = F.date_sub("date", F.dayofweek("date") - 1)
    rows = placed(live, sunday, "live", "revenue").unionByName(placed(history, sunday, "history", "revenue")).unionByName(placed(weekly, F.col("week_start"), "weekly", "total_revenue"))
    weeks = rows.groupBy(*keys, "week_start").agg(
        money_sum("live", zero_if_empty=False).alias("live_revenue"), F.count("live").alias("live_days"),
        money_sum("history", zero_if_empty=False).alias("history_revenue"), F.count("history").alias("history_days"),
        money_sum("weekly", zero_if_empty=False).alias("weekly_revenue"),
    )
    present = [F.col(c) for c in ("live_revenue", "history_revenue", "weekly_revenue")]
    several = sum((c.isNotNull().cast("int") for c in present), F.lit(0)) > 1
    return weeks.withColumn("gap", F.when(several, F.greatest(*present) - F.least(*present)))
