"""Continuous clickstream maintenance from a stream of export rows.

Each micro-batch is staged under its epoch number and the dates it
touches are rebuilt (see ``ClickstreamStore``).  Spark replays an
unfinished epoch after a restart with the same rows and the same number;
the replay rewrites the same staging partitions and the same dates, so
nothing is lost or doubled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from clickweave.sources.clickstream_store import ClickstreamStore


def epoch_batch_id(epoch_id: int) -> str:
    return f"epoch-{epoch_id:010d}"


def start_clickstream_stream(
    events: DataFrame,
    store_path: str,
    checkpoint_path: str,
    available_now: bool = False,
    processing_time: str | None = None,
    query_name: str | None = None,
) -> StreamingQuery:
    """Start maintaining the clickstream at ``store_path`` from a streaming DataFrame of raw rows."""
    store = ClickstreamStore(events.sparkSession, store_path)

    def apply(batch: DataFrame, epoch_id: int) -> None:
        store.add_batch(batch, epoch_batch_id(epoch_id))

    writer = events.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint_path)
    if query_name:
        writer = writer.queryName(query_name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def read_clickstream(spark, store_path: str) -> DataFrame:
    """The clickstream maintained at ``store_path``."""
    return ClickstreamStore(spark, store_path).read()
