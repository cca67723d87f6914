"""Abandoned carts, kept current from a stream of export rows.

A purchase settles everything that its visitor put into the cart before, and a later one settles more, never less.  So
of all rows only three kinds are needed: each visitor's last purchase, their last row, and the cart rows after that
purchase.  ``open_carts`` reduces rows to these, and reducing the results of two batches together gives the same as
reducing all their rows, in any order of arrival.

Each epoch writes its own reduced rows under ``updates/epoch=<n>``; a replayed epoch replaces them.  Every so many epochs
all rows so far are reduced to one set under ``merged/epoch=<n>``, so readers never go through the whole history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickweave.operators.clickstream import filter_events, flatten_events
from clickweave.plans.inputs import with_clickstream
from clickweave.sources.store import path_exists
from clickweave.streaming.aggregates import epoch_writer, write_epoch

CART_EVENTS = ("add_to_cart", "remove_from_cart")
#: Name of the rows that hold when a visitor was last seen.
LAST_SEEN = "last_seen"
VISITOR = ["stream_id", "user_pseudo_id"]
ROWS = "stream_id string, user_pseudo_id string, event_name string, event_timestamp long, page_title string, num_items long"
COLUMNS = [c.split()[0] for c in ROWS.split(", ")]
MERGE_EVERY = 32


def open_carts(rows: DataFrame) -> DataFrame:
    """Each visitor's last purchase and last row, and the distinct cart rows after the purchase."""
    bought = F.max(F.when(F.col("event_name") == "purchase", F.col("event_timestamp")))
    marks = rows.groupBy(*VISITOR).agg(bought.alias("purchase"), F.max("event_timestamp").alias(LAST_SEEN))
    carts = rows.where(F.col("event_name").isin(*CART_EVENTS) & F.col("page_title").isNotNull()).select(*COLUMNS).distinct()
    carts = carts.join(marks.select(*VISITOR, "purchase"), VISITOR).where("purchase is null or event_timestamp > purchase")
    times = F.explode(F.create_map(*(x for name in ("purchase", LAST_SEEN) for x in (F.lit(name), F.col(name)))))
    marks = marks.select(*VISITOR, times.alias("event_name", "event_timestamp")).where("event_timestamp is not null")
    return carts.select(*COLUMNS).unionByName(marks, allowMissingColumns=True)


def abandoned_carts(rows: DataFrame, idle_hours: float = 24) -> DataFrame:
    """Titles left in the carts of visitors who have been away for ``idle_hours`` before the latest row of all.

    ``rows`` are clickstream rows or what ``open_carts`` made of them.  ``units`` is what was added less what was removed,
    a missing quantity being 1.
    """
    kept = open_carts(rows)
    latest = rows.agg(F.max("event_timestamp")).first()[0]
    away = kept.where((F.col("event_name") == LAST_SEEN) & (F.col("event_timestamp") <= F.lit(latest) - int(idle_hours * 3_600_000_000)))
    added = F.col("event_name") == "add_to_cart"
    units = F.sum(F.when(added, 1).otherwise(-1) * F.coalesce("num_items", F.lit(1)))
    carts = kept.where(F.col("event_name").isin(*CART_EVENTS)).groupBy(*VISITOR, "page_title")
    carts = carts.agg(units.alias("units"), F.max(F.when(added, F.col("event_timestamp"))).alias("last_added"))
    return carts.where("units > 0").join(away, VISITOR, "left_semi")


def _stored(spark: SparkSession, table_path: str, before: int | None = None) -> DataFrame:
    """The last merged rows, of an epoch ``before`` if given, and those of all later epochs."""
    updates, merged = (f"{table_path.rstrip('/')}/{name}" for name in ("updates", "merged"))
    rows = spark.read.schema(f"{ROWS}, epoch long").parquet(updates)
    if not path_exists(spark, merged):
        return rows.drop("epoch")
    sets = spark.read.schema(f"{ROWS}, epoch long").parquet(merged)
    last = (sets if before is None else sets.where(F.col("epoch") < before)).agg(F.max("epoch")).first()[0]
    if last is None:
        return rows.drop("epoch")
    return sets.where(F.col("epoch") == last).unionByName(rows.where(F.col("epoch") > last)).drop("epoch")


def start_abandoned_carts_stream(
    events: DataFrame, table_path: str, checkpoint_path: str, available_now: bool = False, query_name: str | None = None,
    merge_every: int = MERGE_EVERY,
) -> StreamingQuery:
    """Keep the open carts current from a stream of raw export rows, in whatever order these arrive."""
    root = table_path.rstrip("/")

    def sink(batch: DataFrame, epoch_id: int) -> None:
        batch = batch.persist()
        try:
            write_epoch(open_carts(batch), f"{root}/updates", epoch_id)
        finally:
            batch.unpersist()
        if (epoch_id + 1) % merge_every == 0:
            write_epoch(open_carts(_stored(batch.sparkSession, root, epoch_id)), f"{root}/merged", epoch_id)

    rows = flatten_events(filter_events(events)).select(*COLUMNS)
    return epoch_writer(rows, sink, checkpoint_path, available_now, query_name).start()


def read_abandoned_carts(spark: SparkSession, table_path: str, idle_hours: float = 24) -> DataFrame:
    """The carts that are abandoned by now."""
    return abandoned_carts(_stored(spark, table_path), idle_hours)


# DuckDB statement of the abandoned carts after all rows have arrived.
ABANDONED_CARTS_SQL = with_clickstream("""
, visitors AS (
  SELECT stream_id, user_pseudo_id, max(event_timestamp) AS seen, max(event_timestamp) FILTER (WHERE event_name = 'purchase') AS bought
  FROM clickstream GROUP BY ALL
), carts AS (
  SELECT DISTINCT stream_id, user_pseudo_id, event_timestamp, event_name, page_title, num_items
  FROM clickstream WHERE event_name IN ('add_to_cart', 'remove_from_cart') AND page_title IS NOT NULL
)
SELECT stream_id, user_pseudo_id, page_title,
       sum(CASE event_name WHEN 'add_to_cart' THEN 1 ELSE -1 END * coalesce(num_items, 1))::BIGINT AS units,
       max(event_timestamp) FILTER (WHERE event_name = 'add_to_cart') AS last_added
FROM carts JOIN visitors USING (stream_id, user_pseudo_id)
WHERE (bought IS NULL OR event_timestamp > bought) AND seen <= (SELECT max(event_timestamp) FROM clickstream) - 86400000000
GROUP BY ALL HAVING units > 0
""")
