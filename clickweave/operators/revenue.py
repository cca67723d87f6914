"""Revenue and units KPIs over the clickstream.

Money is summed exactly (as cents) and turned into a double at the end,
so results do not depend on how partial sums are combined.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickweave.functions.money import MONEY, money_sum


def units_sold_expr() -> Column:
    """Quantity on purchase rows, 0 elsewhere and for missing quantities."""
    return F.when(F.col("event_name") == "purchase", F.coalesce(F.col("num_items"), F.lit(0))).otherwise(F.lit(0))


def with_items_sold(df: DataFrame) -> DataFrame:
    return df.withColumn("items_sold", units_sold_expr())


def with_conversion(df: DataFrame, event: str = "purchase") -> DataFrame:
    """1 on rows of ``event``, otherwise 0."""
    return df.withColumn("conversion", F.when(F.col("event_name") == event, F.lit(1)).otherwise(F.lit(0)))


def daily_revenue(df: DataFrame, keys: Sequence[str] = ("stream_id",)) -> DataFrame:
    """Revenue per key and date; 0 on a date with rows but no sale."""
    return df.groupBy(*keys, "date").agg(money_sum("revenue").alias("revenue"))


def units_sold_daily(df: DataFrame, keys: Sequence[str] = ("stream_id",)) -> DataFrame:
    """Units sold per key and date, from purchase quantities."""
    return df.groupBy(*keys, "date").agg(F.sum(units_sold_expr()).cast("long").alias("units"))


def sales_over_time(df: DataFrame, by: str = "logged_in") -> DataFrame:
    """Revenue and units per (date, ``by``), rows with a NULL ``by`` left out."""
    return (
        df.where(F.col(by).isNotNull())
        .groupBy("date", by)
        .agg(money_sum("revenue").alias("revenue"), F.sum(units_sold_expr()).cast("long").alias("units"))
    )


def weekday_profile(sales: DataFrame) -> DataFrame:
    """Mean and sample standard deviation of revenue per weekday (Monday = 0)."""
    return sales.groupBy(F.weekday("date").cast("int").alias("weekday")).agg(
        F.count(F.lit(1)).cast("long").alias("n"),
        F.avg("revenue").alias("mean_revenue"),
        F.stddev_samp("revenue").alias("std_revenue"),
    )


def revenue_kpis(df: DataFrame, keys: Sequence[str] = ("stream_id",)) -> DataFrame:
    """Total, average daily and per-session revenue, annual run rate and units per key.

    Two aggregation levels: (key, session) first, then key.  The first one
    shrinks the rows to sessions before the second shuffle, and the
    per-session sums it produces are exactly what the session average needs.
    Rows without a session count in every figure but the session average.
    """
    per_session = df.groupBy(*keys, "session_id").agg(
        F.coalesce(F.sum(F.col("revenue").cast(MONEY)), F.lit(0).cast(MONEY)).alias("_rev"),
        F.sum(units_sold_expr()).alias("_units"),
        F.min("date").alias("_first"),
        F.max("date").alias("_last"),
    )
    kpis = per_session.groupBy(*keys).agg(
        F.sum("_rev").alias("_total"),
        F.datediff(F.max("_last"), F.min("_first")).cast("int").alias("days_span"),
        F.sum(F.when(F.col("session_id").isNotNull(), F.col("_rev"))).alias("_session_total"),
        F.count("session_id").alias("_sessions"),
        F.sum("_units").cast("long").alias("units_sold"),
    )
    total = F.col("_total").cast("double")
    avg_daily = F.try_divide(total, F.col("days_span").cast("double"))
    return kpis.select(
        *keys,
        total.alias("total_revenue"),
        "days_span",
        avg_daily.alias("avg_daily_revenue"),
        (F.lit(365.0) * avg_daily).alias("annual_run_rate"),
        F.try_divide(F.col("_session_total").cast("double"), F.col("_sessions").cast("double")).alias(
            "avg_session_revenue"
        ),
        "units_sold",
    )


def conversion_counts(df: DataFrame) -> DataFrame:
    """Rows per value of the purchase flag."""
    return with_conversion(df).groupBy("conversion").agg(F.count(F.lit(1)).cast("long").alias("n"))
