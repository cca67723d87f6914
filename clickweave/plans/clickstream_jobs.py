"""Clickstream jobs: build, refresh by export batch, export and the raw-data quality report."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweave.operators.clickstream import order_clickstream
from clickweave.operators.quality import event_quality_report as quality_report
from clickweave.operators.quality import repeated_purchases
from clickweave.plans.inputs import clickstream, store_clickstream
from clickweave.sources import export
from clickweave.sources.clickstream_store import ClickstreamStore
from clickweave.sources.readers import Tables
from clickweave.sources.schemas import CLICKSTREAM_COLUMNS
from clickweave.sources.store import Workspace

INITIAL_LOAD_THROUGH = datetime.date(2024, 9, 30)

#: Raw rows in a file of a batch, so that several tasks can read a large one.
BATCH_FILE_ROWS = 100_000


def clickstream_build(spark: SparkSession, folder: str) -> DataFrame:
    """Raw nested export to the flat clickstream, stored partitioned by date."""
    ws = Workspace(spark, "clickstream_build")
    return store_clickstream(ws, clickstream(spark, folder))


def clickstream_refresh(
    spark: SparkSession, folder: str, initial_through: datetime.date = INITIAL_LOAD_THROUGH
) -> DataFrame:
    """Load the export up to ``initial_through``, then apply each later export day in order.

    Each export day is one batch; a batch rewrites only the clickstream
    dates it touches.  The result is the stored clickstream after the
    last batch.
    """
    ws = Workspace(spark, "clickstream_refresh")
    store = ClickstreamStore(spark, ws.path)
    raw = Tables(spark, folder).web_events()
    store.add_batch(raw.where(F.col("export_date") <= F.lit(initial_through)), "initial")
    # Laid out by export day, so that each batch reads its own rows only.
    later = ws.save(raw.where(F.col("export_date") > F.lit(initial_through)), "batches", ["export_date"], BATCH_FILE_ROWS)
    # One row per export day: a calendar-sized list of batch names.
    days = [r[0] for r in later.select("export_date").distinct().orderBy("export_date").collect()]
    for day in days:
        store.add_batch(later.where(F.col("export_date") == F.lit(day)), f"export-{day.isoformat()}")
    return store.read()


def clickstream_export(spark: SparkSession, folder: str) -> DataFrame:
    """Write the clickstream as ordered CSV files and return the files read back."""
    ws = Workspace(spark, "clickstream_export")
    path = ws.table_path("clickstream_csv")
    export.write_csv(order_clickstream(clickstream(spark, folder)), path)
    return export.read_csv(spark, path).select(*CLICKSTREAM_COLUMNS)


def event_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per event day: raw rows and the defects the clickstream rules handle."""
    return quality_report(Tables(spark, folder).web_events())


def duplicate_purchase_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per site and day: purchases sent more than once and the revenue the repeats add."""
    return repeated_purchases(Tables(spark, folder).web_events())


# DuckDB statement of the quality report.
EVENT_QUALITY_REPORT_SQL = """
WITH r AS (SELECT * FROM web_events),
flags AS (
  SELECT event_date,
         user_pseudo_id IS NULL AS no_user,
         NOT coalesce(list_bool_or(list_transform(event_params, lambda p: p.key = 'ga_session_id' AND p.value.int_value IS NOT NULL)), FALSE) AS no_session_number,
         coalesce(isnan(ecommerce.purchase_revenue), FALSE) AS nan_revenue,
         coalesce(ecommerce.purchase_revenue < 0, FALSE) AS negative_revenue,
         len(event_params) > len(list_distinct(list_transform(event_params, lambda p: p.key))) AS repeated_param_key,
         coalesce(export_date > CAST(try_strptime(event_date, '%Y%m%d') AS DATE), FALSE) AS late
  FROM r
), dups AS (
  SELECT event_date, count(*) - count(DISTINCT r) AS duplicate_rows FROM r GROUP BY event_date
)
SELECT f.event_date, count(*)::BIGINT AS rows, count(*) FILTER (WHERE no_user)::BIGINT AS no_user,
       count(*) FILTER (WHERE no_session_number)::BIGINT AS no_session_number,
       any_value(d.duplicate_rows)::BIGINT AS duplicate_rows,
       count(*) FILTER (WHERE nan_revenue)::BIGINT AS nan_revenue,
       count(*) FILTER (WHERE negative_revenue)::BIGINT AS negative_revenue,
       count(*) FILTER (WHERE repeated_param_key)::BIGINT AS repeated_param_key,
       count(*) FILTER (WHERE late)::BIGINT AS late_rows
FROM flags f JOIN dups d ON f.event_date = d.event_date GROUP BY f.event_date
"""

# DuckDB statement of the repeated-purchase report.
DUPLICATE_PURCHASE_REPORT_SQL = """
WITH sends AS (
  SELECT stream_id, ecommerce.transaction_id AS transaction_id,
         CAST(try_strptime(event_date, '%Y%m%d') AS DATE) AS date, event_timestamp,
         coalesce(CAST(CASE WHEN isnan(ecommerce.purchase_revenue) THEN NULL ELSE ecommerce.purchase_revenue END
                       AS DECIMAL(18,2)), 0) AS v
  FROM web_events
  WHERE event_name = 'purchase' AND user_pseudo_id IS NOT NULL AND ecommerce.transaction_id IS NOT NULL
), per_purchase AS (
  SELECT stream_id, transaction_id, min(date) AS date, count(*) AS sends, sum(v) AS total, max(v) AS largest,
         (max(event_timestamp) - min(event_timestamp)) / 1000000.0 AS gap
  FROM sends GROUP BY stream_id, transaction_id
)
SELECT stream_id, date, count(*)::BIGINT AS transactions,
       count(*) FILTER (WHERE sends > 1)::BIGINT AS repeated_transactions,
       sum(sends - 1)::BIGINT AS repeat_rows,
       sum(total - largest)::DOUBLE AS extra_revenue,
       max(gap) FILTER (WHERE sends > 1)::DOUBLE AS max_gap_seconds
FROM per_purchase GROUP BY stream_id, date
"""
