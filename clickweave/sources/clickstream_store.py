"""A stored clickstream kept current as export batches arrive.

Layout under ``path``:

* ``staging/session_date=<s>/date=<d>/batch=<id>/`` the flattened kept
  rows of every batch, before successors are assigned.  A batch always
  rewrites exactly its own ``batch`` partitions, so applying a batch twice,
  or again after a stop midway, leaves staging unchanged.
* ``clickstream/date=<d>/`` the clickstream, partitioned by event date.
* ``sessions/session_date=<s>/`` if asked for, the summary of each session.
* ``erasure-requests/`` the visitors who asked to be erased.  They are
  deleted from all tables, and every later load leaves their rows out.

A late row changes the successor of earlier rows of its session, and these
can lie on any event date.  All rows of a session share its local date, so
each session lies whole in one ``session_date`` of the staging table.  A
batch rewrites the event dates on which the sessions it touches have rows;
all other dates are left as they are.  On the rewritten dates only the
touched sessions are put in order anew; the rows of all others are copied.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickweave.operators.clickstream import filter_events, flatten_events, with_next_event, with_transition
from clickweave.operators.sessions import session_summary
from clickweave.sources.erasure import SENT, erase_visitors
from clickweave.sources.schemas import CLICKSTREAM, CLICKSTREAM_COLUMNS
from clickweave.sources.store import path_exists, rebalanced

# Staged rows: the clickstream without successor and label, plus the session's date and the batch name.
_STAGED = T.StructType(
    [f for f in CLICKSTREAM.fields if f.name not in ("event_next", "transition")]
    + [T.StructField("session_date", T.DateType()), T.StructField("batch", T.StringType())]
)
_SESSIONS = T.StructType([
    T.StructField("session_id", T.StringType()),
    T.StructField("revenue", T.DoubleType()),
    T.StructField("clicks", T.LongType()),
    T.StructField("region", T.StringType()),
    T.StructField("duration", T.DoubleType()),
    T.StructField("items", T.LongType()),
    T.StructField("session_date", T.DateType()),
])

#: A batch of at most so many event dates goes to its partitions straight from the tasks that read it.
FEW_DATES = 32


def _session_date() -> Column:
    return F.to_date(F.substring("session_id", 1, 10))


def _among(column: str, values: list[datetime.date | None]) -> Column:
    """Whether a column holds one of a calendar-sized list of dates, NULL included."""
    known = F.col(column).isin(*(v for v in values if v is not None))
    return (known | F.col(column).isNull()) if None in values else known


class ClickstreamStore:
    def __init__(self, spark: SparkSession, path: str, with_sessions: bool = False):
        self.spark = spark
        self.path = path.rstrip("/")
        self.staging = f"{self.path}/staging"
        self.table = f"{self.path}/clickstream"
        self.sessions = f"{self.path}/sessions"
        self.requests = f"{self.path}/erasure-requests"
        self.with_sessions = with_sessions

    def add_batch(self, raw_batch: DataFrame, batch_id: str) -> list[datetime.date | None]:
        """Stage one batch of raw export rows and rebuild the dates it touches.

        Returns the rebuilt dates.  ``batch_id`` names the batch; reusing it
        replaces that batch's staged rows instead of adding them again.
        """
        kept = filter_events(raw_batch)
        n_dates = kept.select("event_date").distinct().limit(FEW_DATES + 1).count()
        if not n_dates:
            return []
        flat = self._without_erased(flatten_events(kept).withColumns({"session_date": _session_date(), "batch": F.lit(batch_id)}))
        keys = ["session_date", "date", "batch"]
        again = path_exists(self.spark, self.staging) and not self._staged().where(F.col("batch") == F.lit(batch_id)).isEmpty()
        moved = flat if n_dates <= FEW_DATES else rebalanced(flat, keys)
        (
            # Rows of a session side by side take less space, here and in the shuffles that read them.
            moved.sortWithinPartitions(*keys, "session_id", "event_timestamp").write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*keys)
            .parquet(self.staging)
        )
        staged = self._without_erased(self._staged())
        batch = staged.where(F.col("batch") == F.lit(batch_id))
        # This list and the next one have a few entries per day at most.
        parts = batch.select("session_date", "date").distinct().collect()
        if not parts:
            return []
        days, dates = list({p["session_date"] for p in parts}), list({p["date"] for p in parts})
        held = staged.where((F.col("batch") != F.lit(batch_id)) & _among("session_date", days))
        stored = held.select("session_date", "date").distinct().collect()
        # Sessions of other dates are new with this batch.
        mine = batch.where(_among("session_date", list({p["session_date"] for p in stored}))).where("session_id is not null").select("session_id").distinct()
        few = not stored or mine.count() <= SENT
        if few:
            mine = F.broadcast(mine)
        # Only the sessions' rows on other dates can add to these, and few partitions hold any.
        away = [p for p in stored if p["session_date"] is not None and p["date"] not in dates]
        if away:
            elsewhere = held.where(F.col("session_date").isin(*{p["session_date"] for p in away}) & _among("date", list({p["date"] for p in away})))
            dates += [r["date"] for r in elsewhere.join(mine, "session_id", "left_semi").select("date").distinct().collect()]
        if few and not again and path_exists(self.spark, self.table):
            self._update(batch, held, mine, dates)
        else:
            self._rebuild(staged, dates)
        days = [d for d in days if d is not None]
        if self.with_sessions and days:
            self._summarise(staged.where(F.col("session_date").isin(*days)))
        return dates

    def _staged(self) -> DataFrame:
        return self.spark.read.schema(_STAGED).parquet(self.staging).where("event_name is not null")

    def _summarise(self, rows: DataFrame) -> None:
        """Write the sessions of whole session dates anew."""
        sessions = session_summary(rows).withColumn("session_date", _session_date())
        (
            rebalanced(sessions, ["session_date"]).write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("session_date")
            .parquet(self.sessions)
        )

    def _erased(self) -> DataFrame | None:
        if not path_exists(self.spark, self.requests):
            return None
        return self.spark.read.schema("user_pseudo_id string").parquet(self.requests).distinct()

    def _without_erased(self, rows: DataFrame) -> DataFrame:
        erased = self._erased()
        return rows if erased is None else rows.join(erased, "user_pseudo_id", "left_anti").select(*rows.columns)

    def erase(self, requests: DataFrame) -> None:
        """Delete the visitors in ``requests.user_pseudo_id`` from every table and keep them out of later loads.

        The requests are stored first.  After a stop midway, calling it again, also without new requests, completes them.
        Visitors of whom nothing is stored are kept out too.
        """
        new = requests.select("user_pseudo_id").where("user_pseudo_id is not null").distinct()
        self._without_erased(new).write.mode("append").parquet(self.requests)
        erased = self._erased()
        visitor = F.col("user_pseudo_id")
        # A session's id is its date, the visitor, a space and a number.
        of_session = F.regexp_extract("session_id", r"(?s)^.{10}(.*) -?[0-9]+$", 1)
        for path, schema, keys, who in (
            (self.staging, _STAGED, ["session_date", "date", "batch"], visitor),
            (self.table, CLICKSTREAM, ["date"], visitor),
            (self.sessions, _SESSIONS, ["session_date"], of_session),
        ):
            if path_exists(self.spark, path):
                erase_visitors(self.spark, path, schema, keys, who, erased)

    def _rebuild(self, staged: DataFrame, dates: list[datetime.date | None]) -> None:
        """Write the event dates ``dates`` anew, from whole sessions."""
        here = _among("date", dates)
        days = [r["session_date"] for r in staged.where(here).select("session_date").distinct().collect()]
        context = staged.where(F.when(F.col("session_date").isNull(), here).otherwise(_among("session_date", days)))
        self._write(with_next_event(context.drop("batch", "session_date")).where(here))

    def _update(self, batch: DataFrame, held: DataFrame, sessions: DataFrame, dates: list[datetime.date | None]) -> None:
        """Write the event dates ``dates`` anew with a batch that was never staged before.

        ``held`` has the rows of earlier batches and ``sessions`` those sessions of the batch that may have some.  Other
        stored rows keep their successors, so they are copied and stay with the files they come from.
        """
        here = _among("date", dates)
        earlier = held.where(here).join(sessions, "session_id", "left_semi").select(*held.columns)
        others = self._without_erased(self.read().where(here)).join(sessions, "session_id", "left_anti")
        self._write(with_next_event(batch.unionByName(earlier).drop("batch", "session_date")), others)

    def _write(self, nexted: DataFrame, copied: DataFrame | None = None) -> None:
        """Replace the clickstream's partitions that get rows; ``copied`` has finished ones."""
        # The label follows from two other columns, so it is added after the shuffle.
        rows = with_transition(rebalanced(nexted, ["date"])).select(*CLICKSTREAM_COLUMNS)
        (
            (rows if copied is None else rows.unionByName(copied)).write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("date")
            .parquet(self.table)
        )

    def read(self) -> DataFrame:
        """The stored clickstream with its declared schema."""
        return self.spark.read.schema(CLICKSTREAM).parquet(self.table).where("event_name is not null").select(*CLICKSTREAM_COLUMNS)

    def read_sessions(self) -> DataFrame:
        """The stored session summaries."""
        return self.spark.read.schema(_SESSIONS).parquet(self.sessions).where("session_id is not null").drop("session_date")
