"""Item rankings, transition graphs, state codes and Markov matrices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweave.functions.events import STATES
from clickweave.operators import ranking, revenue, transitions
from clickweave.plans.inputs import clickstream, kept_events, with_clickstream


def top_cart_items(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """The k titles most often added to the cart."""
    return ranking.top_cart_items(kept_events(spark, folder), k)


def most_viewed_items(spark: SparkSession, folder: str) -> DataFrame:
    """Every viewed title with its number of views, most viewed first."""
    return ranking.most_viewed_items(kept_events(spark, folder))


def transition_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Weighted event-to-event edges, one graph per login state."""
    return transitions.transition_edges(clickstream(spark, folder))


def transition_nodes(spark: SparkSession, folder: str) -> DataFrame:
    """Vertex list of each transition graph with in and out weights."""
    return transitions.transition_nodes(transitions.transition_edges(clickstream(spark, folder)))


def transition_edge_widths(spark: SparkSession, folder: str, scale: float = 0.02) -> DataFrame:
    """Edges with drawing widths proportional to weight."""
    return transitions.transition_widths(transitions.transition_edges(clickstream(spark, folder)), scale)


def event_state_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Each clickstream row with its state code, successor code and bigram."""
    coded = transitions.with_state_codes(clickstream(spark, folder))
    return coded.select("session_id", "event_timestamp", "event_name", "event_next", "code", "next_code", "bigram")


def bigram_counts(spark: SparkSession, folder: str) -> DataFrame:
    """How often each within-session state bigram occurs."""
    return transitions.bigram_counts(clickstream(spark, folder))


def session_state_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Each session's ordered sequence of state codes."""
    return transitions.session_state_sequences(kept_events(spark, folder))


def sequence_pair_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of adjacent state pairs within sessions."""
    return transitions.clickstream_pair_counts(clickstream(spark, folder))


def markov_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """First-order transition probabilities between the six states (36 cells)."""
    pairs = transitions.clickstream_pair_counts(clickstream(spark, folder))
    return transitions.transition_matrix(pairs, len(STATES))


def markov_table(spark: SparkSession, folder: str) -> DataFrame:
    """The transition matrix as a labelled current-by-next table."""
    return transitions.transition_table(markov_matrix(spark, folder))


def exit_markov_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Transition probabilities with end_session as an absorbing seventh state (49 cells)."""
    pairs = transitions.clickstream_pair_counts(clickstream(spark, folder), with_exit=True)
    return transitions.transition_matrix(pairs, len(STATES) + 1)


def conversion_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Clickstream rows that are purchases (1) and that are not (0)."""
    df = revenue.conversion_counts(kept_events(spark, folder))
    return df.select(F.col("conversion").cast("int").alias("conversion"), "n")


# DuckDB statements of the jobs above, over the clickstream CTE.
_CODE = "CAST(list_position(['page_view', 'view_item', 'add_to_cart', 'view_search_results', 'remove_from_cart', 'purchase'], {c}) - 1 AS INTEGER)"
_CODE7 = "CAST(list_position(['page_view', 'view_item', 'add_to_cart', 'view_search_results', 'remove_from_cart', 'purchase', 'end_session'], {c}) - 1 AS INTEGER)"

TOP_CART_ITEMS_SQL = with_clickstream("""
SELECT CAST(row_number() OVER (ORDER BY n DESC, page_title) AS INTEGER) AS rank, page_title, n FROM (
  SELECT page_title, count(*)::BIGINT AS n FROM clickstream
  WHERE event_name = 'add_to_cart' AND page_title IS NOT NULL GROUP BY page_title
  ORDER BY n DESC, page_title LIMIT 5)
""")
MOST_VIEWED_ITEMS_SQL = with_clickstream("""
SELECT CAST(row_number() OVER (ORDER BY n DESC, page_title) AS INTEGER) AS rank, page_title, n FROM (
  SELECT page_title, count(*)::BIGINT AS n FROM clickstream
  WHERE event_name = 'view_item' AND page_title IS NOT NULL GROUP BY page_title)
""")
TRANSITION_EDGES_SQL = with_clickstream("""
SELECT logged_in, event_name AS source, event_next AS target, count(*)::BIGINT AS weight
FROM clickstream WHERE session_id IS NOT NULL AND logged_in IS NOT NULL GROUP BY ALL
""")
TRANSITION_NODES_SQL = f"""
SELECT logged_in, node, sum(o)::BIGINT AS out_weight, sum(i)::BIGINT AS in_weight FROM (
  SELECT logged_in, source AS node, weight AS o, 0 AS i FROM ({TRANSITION_EDGES_SQL})
  UNION ALL
  SELECT logged_in, target AS node, 0 AS o, weight AS i FROM ({TRANSITION_EDGES_SQL})
) GROUP BY ALL
"""
TRANSITION_EDGE_WIDTHS_SQL = f"SELECT *, CAST(0.02 AS DOUBLE) * weight AS width FROM ({TRANSITION_EDGES_SQL})"
EVENT_STATE_CODES_SQL = with_clickstream(f"""
SELECT session_id, event_timestamp, event_name, event_next, code, next_code,
       CAST(code AS VARCHAR) || '_' || CAST(next_code AS VARCHAR) AS bigram
FROM (SELECT *, {_CODE.format(c='event_name')} AS code, {_CODE.format(c='event_next')} AS next_code FROM clickstream)
""")
BIGRAM_COUNTS_SQL = f"""
SELECT bigram, count(*)::BIGINT AS n FROM ({EVENT_STATE_CODES_SQL}) WHERE bigram IS NOT NULL GROUP BY bigram
"""
SESSION_STATE_SEQUENCES_SQL = with_clickstream(f"""
SELECT session_id, list({_CODE.format(c='event_name')} ORDER BY event_timestamp, {_CODE.format(c='event_name')}) AS states
FROM clickstream WHERE session_id IS NOT NULL GROUP BY session_id
""")
SEQUENCE_PAIR_COUNTS_SQL = f"""
SELECT states[i] AS source, states[i + 1] AS target, count(*)::BIGINT AS n
FROM ({SESSION_STATE_SEQUENCES_SQL}), range(1, len(states)) AS r(i)
GROUP BY ALL
"""
MARKOV_MATRIX_SQL = f"""
WITH grid AS (SELECT CAST(a.s AS INTEGER) AS source, CAST(b.s AS INTEGER) AS target FROM range(6) a(s), range(6) b(s)),
cells AS (SELECT g.source, g.target, coalesce(p.n, 0)::BIGINT AS n FROM grid g
          LEFT JOIN ({SEQUENCE_PAIR_COUNTS_SQL}) p ON g.source = p.source AND g.target = p.target)
SELECT source, target, n,
       CASE WHEN sum(n) OVER (PARTITION BY source) > 0 THEN n / sum(n) OVER (PARTITION BY source) END AS probability
FROM cells
"""
MARKOV_TABLE_SQL = f"""
SELECT ['page_view', 'view_item', 'add_to_cart', 'view_search_results', 'remove_from_cart', 'purchase'][source + 1] AS current,
  max(probability) FILTER (WHERE target = 0) AS page_view,
  max(probability) FILTER (WHERE target = 1) AS view_item,
  max(probability) FILTER (WHERE target = 2) AS add_to_cart,
  max(probability) FILTER (WHERE target = 3) AS view_search_results,
  max(probability) FILTER (WHERE target = 4) AS remove_from_cart,
  max(probability) FILTER (WHERE target = 5) AS purchase
FROM ({MARKOV_MATRIX_SQL}) GROUP BY source
"""
EXIT_MARKOV_MATRIX_SQL = with_clickstream(f"""
, pairs AS (
  SELECT {_CODE7.format(c='event_name')} AS source, {_CODE7.format(c='event_next')} AS target, count(*) AS n
  FROM clickstream WHERE session_id IS NOT NULL GROUP BY ALL
), grid AS (SELECT CAST(a.s AS INTEGER) AS source, CAST(b.s AS INTEGER) AS target FROM range(7) a(s), range(7) b(s)),
cells AS (SELECT g.source, g.target, coalesce(p.n, 0)::BIGINT AS n FROM grid g
          LEFT JOIN pairs p ON g.source = p.source AND g.target = p.target)
SELECT source, target, n,
       CASE WHEN sum(n) OVER (PARTITION BY source) > 0 THEN n / sum(n) OVER (PARTITION BY source) END AS probability
FROM cells
""")
CONVERSION_COUNTS_SQL = with_clickstream("""
SELECT CAST(CASE WHEN event_name = 'purchase' THEN 1 ELSE 0 END AS INTEGER) AS conversion, count(*)::BIGINT AS n
FROM clickstream GROUP BY 1
""")
