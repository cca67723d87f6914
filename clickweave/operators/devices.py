"""Session conversion split by device category.

A session's device is that of its earliest kept row with a device category
(timestamp, then state order, then the smaller category), the same rule the
session summary uses for the region.  Both steps are ``groupBy``
aggregations that combine partially before their shuffle, so a very long
session or a device holding most sessions costs one pre-aggregated row per
map task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickweave.functions.events import STATES, state_code
from clickweave.operators.clickstream import DEFAULT_TZ, filter_events, session_key


def session_devices(raw: DataFrame, states: Sequence[str] = STATES, tz: str = DEFAULT_TZ) -> DataFrame:
    """One row per (site, session): first device category and whether it bought.

    Returns ``(stream_id, session_id, device_category, purchased)``; rows
    without a session are left out.
    """
    kept = filter_events(raw, states).select(
        "stream_id",
        session_key(tz).alias("session_id"),
        "event_timestamp",
        "event_name",
        F.col("device.category").alias("device_category"),
    )
    first = F.min(
        F.when(
            F.col("device_category").isNotNull(),
            F.struct(
                F.col("event_timestamp").alias("t"),
                state_code("event_name", states).alias("c"),
                F.col("device_category").alias("d"),
            ),
        )
    )
    return (
        kept.where(F.col("session_id").isNotNull())
        .groupBy("stream_id", "session_id")
        .agg(
            first["d"].alias("device_category"),
            F.max((F.col("event_name") == F.lit("purchase")).cast("int")).alias("purchased"),
        )
    )


def conversion_by_device(sessions: DataFrame) -> DataFrame:
    """Per site and device category: sessions, buying sessions and their share.

    A NULL ``device_category`` collects the sessions that never named one.
    """
    return (
        sessions.groupBy("stream_id", "device_category")
        .agg(
            F.count(F.lit(1)).cast("long").alias("sessions"),
            F.sum("purchased").cast("long").alias("purchasing_sessions"),
        )
        .withColumn("conversion_rate", F.col("purchasing_sessions") / F.col("sessions"))
        .orderBy(F.col("stream_id"), F.col("device_category").asc_nulls_last())
    )
