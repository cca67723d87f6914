"""From the raw nested export to the flat clickstream.

The clickstream has one row per kept funnel event:

    date, stream_id, user_pseudo_id, session_id, event_timestamp,
    event_name, event_next, region, num_items, revenue, page_title,
    logged_in, transition

Rules:

* Kept rows are those whose ``event_name`` is one of the six states and
  whose ``user_pseudo_id`` is not NULL.  Filters run before the successor
  is computed, so ``event_next`` is the next *kept* event.
* ``session_id`` is the America/New_York date of the event instant,
  the visitor id, a space and the ``ga_session_id`` parameter, for example
  ``2024-11-01123.456 7``; NULL when any part is missing.  A visit that
  crosses local midnight therefore becomes two sessions.
* ``event_next`` orders a session's rows by timestamp, state order, then
  title, region, quantity, revenue and login flag (NULL first), with site
  and date as the last tie-breakers; the last row gets ``end_session``.
  Rows without a session get NULL and are never linked to other rows.

Skew: the successor is a per-session window.  A session holding a large
share of all rows would put all of it into one task, so sessions are cut
into fixed time slices that are window partitions of their own, stitched
at their edges.  Rows without a session are spread over many partitions,
since they are never linked.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickweave.functions.dates import epoch_micros_to_local_date
from clickweave.functions.events import END_SESSION, STATES, event_param, parse_flag, state_code
from clickweave.sources.schemas import CLICKSTREAM_COLUMNS

DEFAULT_TZ = "America/New_York"

# Window partitions that rows without a session are spread over.
NULL_SESSION_SPREAD = 1024


def filter_events(raw: DataFrame, states: Sequence[str] = STATES) -> DataFrame:
    """Keep funnel events of identified visitors.

    Both predicates are plain column tests, so they reach the Parquet scan
    as pushed filters.
    """
    return raw.where(F.col("event_name").isin(*states) & F.col("user_pseudo_id").isNotNull())


def session_key(tz: str = DEFAULT_TZ) -> Column:
    """Local date, visitor id, a space and the session number; NULL if any is missing."""
    local = epoch_micros_to_local_date("event_timestamp", tz)
    number = event_param("ga_session_id", "int_value")
    return F.concat(F.date_format(local, "yyyy-MM-dd"), F.col("user_pseudo_id"), F.lit(" "), number.cast("string"))


def flatten_events(raw: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """Project the nested export onto flat clickstream columns (without the successor)."""
    revenue = F.col("ecommerce.purchase_revenue")
    return raw.select(
        F.try_to_date(F.col("event_date"), "yyyyMMdd").alias("date"),
        F.col("stream_id"),
        F.col("user_pseudo_id"),
        session_key(tz).alias("session_id"),
        F.col("event_timestamp"),
        F.col("event_name"),
        F.col("geo.region").alias("region"),
        F.col("ecommerce.total_item_quantity").alias("num_items"),
        F.when(~F.isnan(revenue), revenue).alias("revenue"),
        event_param("page_title", "string_value").alias("page_title"),
        parse_flag(event_param("logged_in", "string_value")).alias("logged_in"),
    )


def successor_order(states: Sequence[str] = STATES) -> list[Column]:
    """Total order of a session's rows used to find each row's successor."""
    return [
        F.col("event_timestamp").asc_nulls_first(),
        state_code("event_name", states).asc_nulls_first(),
        F.col("page_title").asc_nulls_first(),
        F.col("region").asc_nulls_first(),
        F.col("num_items").asc_nulls_first(),
        F.col("revenue").asc_nulls_first(),
        F.col("logged_in").asc_nulls_first(),
        F.col("stream_id").asc_nulls_first(),
        F.col("date").asc_nulls_first(),
    ]


def with_next_event(df: DataFrame, states: Sequence[str] = STATES, default: str = END_SESSION, slice_minutes: float = 60) -> DataFrame:
    """Add ``event_next``: the next kept event of the same session.

    Sessions are cut into slices of ``slice_minutes``, so a session with a large share of all rows is spread over many
    tasks.  Only the last row of a slice looks further: it takes the first event of the session's next slice.
    """
    spread = F.pmod(F.xxhash64("event_timestamp", "user_pseudo_id", "event_name", "page_title"), F.lit(NULL_SESSION_SPREAD))
    place = F.when(F.col("session_id").isNull(), spread).otherwise(F.floor(F.col("event_timestamp") / F.lit(int(slice_minutes * 60_000_000))))
    inside = Window.partitionBy("session_id", "_slice").orderBy(*successor_order(states))
    keyed = F.col("session_id").isNotNull()
    rows = df.withColumn("_slice", place).withColumns({"event_next": F.when(keyed, F.lead("event_name").over(inside)), "_head": F.when(keyed, F.first("event_name").over(inside))})

    # Both filters need the window's result, so Spark shuffles the rows once for both.
    ends = F.col("_head").isNotNull() & F.col("event_next").isNull()
    linked, last = rows.where(~ends), rows.where(ends)
    following = F.lead("_head").over(Window.partitionBy("session_id").orderBy("_slice"))
    return linked.unionByName(last.withColumn("event_next", F.coalesce(following, F.lit(default)))).drop("_slice", "_head")


def with_transition(df: DataFrame) -> DataFrame:
    """Add ``transition = event_name || ' -> ' || event_next`` (NULL when the successor is)."""
    return df.withColumn("transition", F.concat(F.col("event_name"), F.lit(" -> "), F.col("event_next")))


def build_clickstream(
    raw: DataFrame,
    states: Sequence[str] = STATES,
    tz: str = DEFAULT_TZ,
    slice_minutes: float = 60,
) -> DataFrame:
    """The whole extract: filter, flatten, successor and transition label."""
    flat = flatten_events(filter_events(raw, states), tz)
    nexted = with_next_event(flat, states, slice_minutes=slice_minutes)
    return with_transition(nexted).select(*CLICKSTREAM_COLUMNS)


def order_clickstream(df: DataFrame, states: Sequence[str] = STATES) -> DataFrame:
    """Order for export: visitor, session (NULL last), timestamp, state order."""
    return df.orderBy(
        F.col("user_pseudo_id").asc_nulls_last(),
        F.col("session_id").asc_nulls_last(),
        F.col("event_timestamp").asc_nulls_last(),
        state_code("event_name", states).asc_nulls_last(),
    )
