"""Inputs shared by the jobs: the clickstream, built or stored."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickweave.operators.clickstream import build_clickstream, filter_events, flatten_events
from clickweave.sources.readers import Tables
from clickweave.sources.schemas import CLICKSTREAM
from clickweave.sources.store import Workspace


def clickstream(spark: SparkSession, folder: str) -> DataFrame:
    """The clickstream of ``folder``'s web_events, as a lazy plan."""
    return build_clickstream(Tables(spark, folder).web_events())


def kept_events(spark: SparkSession, folder: str) -> DataFrame:
    """The clickstream rows without successors, for jobs that never read them.

    Same rows and columns as ``clickstream`` except ``event_next`` and
    ``transition``; it skips the successor window and its hot-visitor check.
    """
    return flatten_events(filter_events(Tables(spark, folder).web_events()))


def store_clickstream(ws: Workspace, df: DataFrame, name: str = "clickstream") -> DataFrame:
    """Write the clickstream partitioned by date and return the stored table.

    Later reads prune on ``date`` and skip the build entirely.
    """
    path = ws.write(df, name, partition_by=["date"])
    return read_stored_clickstream(ws.spark, path)


def read_stored_clickstream(spark: SparkSession, path: str) -> DataFrame:
    """Read a stored clickstream with its declared schema and column order."""
    return spark.read.schema(CLICKSTREAM).parquet(path).select(*CLICKSTREAM.fieldNames())


# DuckDB statement of the clickstream over a view named web_events; tests
# compare the Spark build with it.  Other reference statements start from
# it as a common table expression named clickstream.
CLICKSTREAM_SQL = """
WITH kept AS (
  SELECT
    CAST(try_strptime(event_date, '%Y%m%d') AS DATE) AS date,
    stream_id,
    user_pseudo_id,
    strftime(CAST(timezone('America/New_York', timezone('UTC', make_timestamp(event_timestamp))) AS DATE), '%Y-%m-%d')
      || user_pseudo_id || ' '
      || CAST(list_filter(event_params, lambda p: p.key = 'ga_session_id')[1].value.int_value AS VARCHAR) AS session_id,
    event_timestamp,
    event_name,
    geo.region AS region,
    ecommerce.total_item_quantity AS num_items,
    CASE WHEN isnan(ecommerce.purchase_revenue) THEN NULL ELSE ecommerce.purchase_revenue END AS revenue,
    list_filter(event_params, lambda p: p.key = 'page_title')[1].value.string_value AS page_title,
    CASE
      WHEN lower(trim(list_filter(event_params, lambda p: p.key = 'logged_in')[1].value.string_value))
           IN ('true', 't', 'yes', 'y', '1') THEN TRUE
      WHEN lower(trim(list_filter(event_params, lambda p: p.key = 'logged_in')[1].value.string_value))
           IN ('false', 'f', 'no', 'n', '0') THEN FALSE
    END AS logged_in
  FROM web_events
  WHERE event_name IN ('page_view', 'view_item', 'add_to_cart', 'view_search_results', 'remove_from_cart', 'purchase')
    AND user_pseudo_id IS NOT NULL
), nexted AS (
  SELECT *,
    CASE WHEN session_id IS NOT NULL THEN coalesce(lead(event_name) OVER (
      PARTITION BY session_id
      ORDER BY event_timestamp NULLS FIRST,
               list_position(['page_view', 'view_item', 'add_to_cart', 'view_search_results',
                              'remove_from_cart', 'purchase'], event_name) NULLS FIRST,
               page_title NULLS FIRST, region NULLS FIRST, num_items NULLS FIRST,
               revenue NULLS FIRST, logged_in NULLS FIRST, stream_id NULLS FIRST, date NULLS FIRST
    ), 'end_session') END AS event_next
  FROM kept
)
SELECT date, stream_id, user_pseudo_id, session_id, event_timestamp, event_name, event_next,
       region, num_items, revenue, page_title, logged_in,
       event_name || ' -> ' || event_next AS transition
FROM nexted
"""


def with_clickstream(sql: str) -> str:
    """Prefix a DuckDB statement with the clickstream as a CTE named clickstream."""
    return f"WITH clickstream AS ({CLICKSTREAM_SQL})\n{sql}"
