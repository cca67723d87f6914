"""Funnel jobs: overall, per region, per site, per session, and the funnel page."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweave.operators import funnel as fn
from clickweave.plans.inputs import clickstream, kept_events, store_clickstream, with_clickstream
from clickweave.sources.store import Workspace

REGION_FUNNEL_COLUMNS = ["region", *fn.RATE_COLUMNS]
LABELLED_COLUMNS = ["step", "event", "label", "count", "last", "dropoff", "prop_last", "prop_tot"]

DEFAULT_REGIONS = ("California", "Texas", "Ohio")


def user_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Visitors through page view, item view, cart add and purchase, with labels."""
    return fn.label_steps(fn.funnel(kept_events(spark, folder))).select(*LABELLED_COLUMNS)


def session_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """The overall funnel counted over sessions rather than visitors."""
    df = kept_events(spark, folder)
    return fn.label_steps(fn.funnel(df, id_col="session_id")).select(*LABELLED_COLUMNS)


def region_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """An independent visitor funnel inside each region ('' is a region, NULL is not)."""
    return fn.funnel(kept_events(spark, folder), by=["region"]).select(*REGION_FUNNEL_COLUMNS)


def session_funnel_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Per region, sessions with a page view that went on to item view, cart add and purchase."""
    df = kept_events(spark, folder)
    return fn.funnel(df, id_col="session_id", by=["region"]).select(*REGION_FUNNEL_COLUMNS)


def stream_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """One visitor funnel per site, all sites in one job."""
    return fn.funnel(kept_events(spark, folder), by=["stream_id"]).select("stream_id", *fn.RATE_COLUMNS)


def selected_regions_funnel(
    spark: SparkSession, folder: str, regions: Sequence[str] = DEFAULT_REGIONS
) -> DataFrame:
    """Funnels of the picked regions; with no pick, the overall funnel (region NULL)."""
    df = kept_events(spark, folder)
    return fn.funnel_for_segments(df, list(regions), by="region").select(*REGION_FUNNEL_COLUMNS)


def active_regions(spark: SparkSession, folder: str) -> DataFrame:
    """Regions offered for selection: distinct values other than NULL and ''."""
    return fn.list_segments(kept_events(spark, folder), by="region")


def top_regions(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    """The k regions with the most funnel activity summed over all steps."""
    return fn.top_segments(region_funnel(spark, folder), by="region", k=k)


def top_region_funnels(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    """Full funnels of the k most active regions."""
    funnels = region_funnel(spark, folder)
    top = fn.top_segments(funnels, by="region", k=k)
    return fn.funnel_top_segments(funnels, top, by="region").select(*REGION_FUNNEL_COLUMNS)


def funnel_page(spark: SparkSession, folder: str) -> DataFrame:
    """The funnel page: the overall funnel (region NULL) and one funnel per region.

    The clickstream is stored first, and both funnels read the stored table.
    """
    clicks = store_clickstream(Workspace(spark, "funnel_page"), clickstream(spark, folder))
    both = fn.funnel_overall_and_by(clicks, by="region")
    return fn.label_steps(both).select("region", *LABELLED_COLUMNS)


def item_conversion(spark: SparkSession, folder: str) -> DataFrame:
    """Per item title: sessions that viewed it, put it in the cart, and put it in the cart and bought."""
    return fn.item_funnel(kept_events(spark, folder))


def funnel_sql(id_col: str = "user_pseudo_id", group: str | None = None, labelled: bool = False,
               where: str = "TRUE", group_alias: str | None = None) -> str:
    """DuckDB statement of a four-step funnel over the clickstream CTE."""
    steps = ["page_view", "view_item", "add_to_cart", "purchase"]
    labels = ["Page views", "Item views", "Cart adds", "Purchases"]
    g = f"{group}, " if group else ""
    gcond = f" AND {group} IS NOT NULL" if group else ""
    has = ", ".join(f"bool_or(event_name = '{s}') AS h{i}" for i, s in enumerate(steps))
    counts = ", ".join(
        f"count(*) FILTER (WHERE {' AND '.join(f'h{j}' for j in range(i + 1))}) AS c{i}" for i in range(4)
    )
    parts = []
    for i, s in enumerate(steps):
        last = f"c{i - 1}" if i else "NULL::BIGINT"
        label = f", '{labels[i]}' AS label" if labelled else ""
        parts.append(f"SELECT {g}{i} AS step, '{s}' AS event{label}, c{i} AS cnt, {last} AS last, c0 AS first FROM counts")
    out_group = f"{group_alias or group}, " if group else (f"NULL::VARCHAR AS {group_alias}, " if group_alias else "")
    label_col = "label, " if labelled else ""
    return with_clickstream(f"""
, per_id AS (
  SELECT {g}{id_col}, {has}
  FROM clickstream WHERE {id_col} IS NOT NULL{gcond} AND ({where})
  GROUP BY ALL
), counts AS (
  SELECT {g}{counts} FROM per_id {'GROUP BY ' + group if group else ''}
), steps AS (
  {' UNION ALL '.join(parts)}
)
SELECT {out_group}CAST(step AS INTEGER) AS step, event, {label_col}CAST(cnt AS BIGINT) AS count,
       CAST(last AS BIGINT) AS last, CAST(cnt - last AS BIGINT) AS dropoff,
       CASE WHEN last > 0 THEN cnt / last END AS prop_last,
       CASE WHEN first > 0 THEN cnt / first END AS prop_tot
FROM steps
""")


USER_FUNNEL_SQL = funnel_sql(labelled=True)
SESSION_FUNNEL_SQL = funnel_sql("session_id", labelled=True)
REGION_FUNNEL_SQL = funnel_sql(group="region")
SESSION_FUNNEL_BY_REGION_SQL = funnel_sql("session_id", group="region")
STREAM_FUNNEL_SQL = funnel_sql(group="stream_id")
SELECTED_REGIONS_FUNNEL_SQL = funnel_sql(group="region", where="region IN ('California', 'Texas', 'Ohio')")
ACTIVE_REGIONS_SQL = with_clickstream(
    "SELECT DISTINCT region FROM clickstream WHERE region IS NOT NULL AND region <> ''"
)
TOP_REGIONS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY total DESC, region) AS INTEGER) AS rank, region, total FROM (
  SELECT region, CAST(sum(count) AS BIGINT) AS total FROM ({REGION_FUNNEL_SQL}) GROUP BY region
  ORDER BY total DESC, region LIMIT 3
)
"""
TOP_REGION_FUNNELS_SQL = f"""
SELECT * FROM ({REGION_FUNNEL_SQL}) WHERE region IN (SELECT region FROM ({TOP_REGIONS_SQL}))
"""
FUNNEL_PAGE_SQL = f"""
SELECT * FROM ({funnel_sql(labelled=True, group_alias='region')})
UNION ALL
SELECT * FROM ({funnel_sql(group='region', labelled=True)})
"""

ITEM_CONVERSION_SQL = with_clickstream("""
SELECT page_title,
       count(*) FILTER (WHERE viewed)::BIGINT AS view_sessions,
       count(*) FILTER (WHERE carted)::BIGINT AS cart_sessions,
       count(*) FILTER (WHERE carted AND bought)::BIGINT AS purchase_sessions,
       CAST(count(*) FILTER (WHERE carted) AS DOUBLE) / nullif(count(*) FILTER (WHERE viewed), 0) AS cart_rate,
       CAST(count(*) FILTER (WHERE carted AND bought) AS DOUBLE) / nullif(count(*) FILTER (WHERE carted), 0)
         AS purchase_rate
FROM (
  SELECT page_title, session_id, bool_or(event_name = 'view_item') AS viewed,
         bool_or(event_name = 'add_to_cart') AS carted
  FROM clickstream
  WHERE session_id IS NOT NULL AND page_title IS NOT NULL AND event_name IN ('view_item', 'add_to_cart')
  GROUP BY page_title, session_id
) p
JOIN (
  SELECT session_id, bool_or(event_name = 'purchase') AS bought
  FROM clickstream WHERE session_id IS NOT NULL GROUP BY session_id
) s USING (session_id)
GROUP BY page_title
""")


def region_visitor_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Every region a user can choose, with its number of visitors who viewed a page."""
    viewed = F.when(F.col("event_name") == "page_view", F.col("user_pseudo_id"))
    return kept_events(spark, folder).where("region <> ''").groupBy("region").agg(F.count_distinct(viewed).alias("visitors"))


REGION_VISITOR_COUNTS_SQL = with_clickstream("""
SELECT region, count(DISTINCT user_pseudo_id) FILTER (WHERE event_name = 'page_view') AS visitors
FROM clickstream WHERE region <> '' GROUP BY region
""")
