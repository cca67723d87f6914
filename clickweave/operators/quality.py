"""Defect counts of the raw export, per event date, and repeated purchase sends."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickweave.functions.money import MONEY


def event_quality_report(raw: DataFrame) -> DataFrame:
    """Per ``event_date``: raw rows and the defects the clickstream rules absorb.

    Exact copies are found by grouping on a SHA-256 digest of the whole
    row's JSON form, so the shuffle carries a digest per distinct row
    instead of the rows themselves.
    """
    params = F.col("event_params")
    revenue = F.col("ecommerce.purchase_revenue")
    digest = F.sha2(F.to_json(F.struct(*[F.col(c) for c in raw.columns])), 256)
    per_row = raw.select(
        "event_date",
        digest.alias("_digest"),
        F.col("user_pseudo_id").isNull().alias("_no_user"),
        (~F.exists(params, lambda p: (p["key"] == "ga_session_id") & p["value"]["int_value"].isNotNull())).alias(
            "_no_session_number"
        ),
        F.coalesce(F.isnan(revenue), F.lit(False)).alias("_nan"),
        F.coalesce(revenue < 0, F.lit(False)).alias("_negative"),
        (F.size(params) > F.size(F.array_distinct(F.transform(params, lambda p: p["key"])))).alias("_repeated"),
        F.coalesce(F.col("export_date") > F.try_to_date(F.col("event_date"), "yyyyMMdd"), F.lit(False)).alias(
            "_late"
        ),
    )
    per_copy = per_row.groupBy("event_date", "_digest").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count_if("_no_user").alias("_no_user"),
        F.count_if("_no_session_number").alias("_no_session_number"),
        F.count_if("_nan").alias("_nan"),
        F.count_if("_negative").alias("_negative"),
        F.count_if("_repeated").alias("_repeated"),
        F.count_if("_late").alias("_late"),
    )
    return per_copy.groupBy("event_date").agg(
        F.sum("_rows").cast("long").alias("rows"),
        F.sum("_no_user").cast("long").alias("no_user"),
        F.sum("_no_session_number").cast("long").alias("no_session_number"),
        (F.sum("_rows") - F.count(F.lit(1))).cast("long").alias("duplicate_rows"),
        F.sum("_nan").cast("long").alias("nan_revenue"),
        F.sum("_negative").cast("long").alias("negative_revenue"),
        F.sum("_repeated").cast("long").alias("repeated_param_key"),
        F.sum("_late").cast("long").alias("late_rows"),
    )


def repeated_purchases(raw: DataFrame) -> DataFrame:
    """Per site and day: purchases whose transaction id was sent more than once.

    A purchase is the set of kept purchase rows (identified visitor) of one
    ``(stream_id, transaction_id)``; rows without a transaction id cannot
    be matched and are left out.  Its day is the earliest event date among
    its sends.  The clickstream keeps every send, so revenue totals count a
    repeated purchase once per send; ``extra_revenue`` is what they add
    beyond the largest single send.  Returns ``stream_id, date,
    transactions, repeated_transactions, repeat_rows, extra_revenue,
    max_gap_seconds``, where the gap is from the first to the last send
    of a repeated purchase (NULL on a day without one).

    The first aggregation is keyed by transaction and combines partially,
    so a transaction id sent very many times still costs one row per map
    task.
    """
    revenue = F.col("ecommerce.purchase_revenue")
    sends = raw.where(
        (F.col("event_name") == F.lit("purchase"))
        & F.col("user_pseudo_id").isNotNull()
        & F.col("ecommerce.transaction_id").isNotNull()
    ).select(
        "stream_id",
        F.col("ecommerce.transaction_id").alias("transaction_id"),
        F.try_to_date(F.col("event_date"), "yyyyMMdd").alias("date"),
        "event_timestamp",
        F.coalesce(F.when(~F.isnan(revenue), revenue).cast(MONEY), F.lit(0).cast(MONEY)).alias("_v"),
    )
    per_purchase = sends.groupBy("stream_id", "transaction_id").agg(
        F.min("date").alias("date"),
        F.count(F.lit(1)).alias("_sends"),
        F.sum("_v").alias("_total"),
        F.max("_v").alias("_largest"),
        ((F.max("event_timestamp") - F.min("event_timestamp")) / F.lit(1_000_000.0)).alias("_gap"),
    )
    repeated = F.col("_sends") > 1
    return per_purchase.groupBy("stream_id", "date").agg(
        F.count(F.lit(1)).cast("long").alias("transactions"),
        F.count_if(repeated).cast("long").alias("repeated_transactions"),
        F.sum(F.col("_sends") - 1).cast("long").alias("repeat_rows"),
        F.sum(F.col("_total") - F.col("_largest")).cast("double").alias("extra_revenue"),
        F.max(F.when(repeated, F.col("_gap"))).cast("double").alias("max_gap_seconds"),
    )
