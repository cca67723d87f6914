"""Conversion funnels.

Step ``i`` counts the ids (visitors or sessions) that have at least one
row of *every* event among steps ``0..i``.  Time order does not matter
and the steps may fall in different sessions: the count is the size of
the intersection of the id sets of steps ``0..i``, so counts never rise.

The intersection is computed without building any id set: one
aggregation gives each (group, id) a flag per step, and a second one
counts, per group, the ids whose flags hold for every step of each
prefix.  Both aggregations combine partially before their shuffles, so a
visitor holding a large share of the rows costs no more than any other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickweave.functions.events import FUNNEL_STEPS, STEP_LABELS

RATE_COLUMNS = ["step", "event", "count", "last", "dropoff", "prop_last", "prop_tot"]


def _ratio(num: Column, den: Column) -> Column:
    return F.try_divide(num.cast("double"), den.cast("double"))


def funnel(
    df: DataFrame,
    steps: Sequence[str] = FUNNEL_STEPS,
    id_col: str = "user_pseudo_id",
    by: Sequence[str] = (),
    event_col: str = "event_name",
) -> DataFrame:
    """Funnel counts and rates, overall or per group.

    Returns ``[*by], step, event, count, last, dropoff, prop_last, prop_tot``:
    ``last`` is the previous step's count (NULL at step 0), ``dropoff``
    is ``count - last``, ``prop_last = count / last`` and
    ``prop_tot = count / count at step 0``, NULL where the divisor is NULL
    or 0.  Rows with a NULL id, or a NULL group value, are left out; every
    group present gets every step, even at count 0.
    """
    keys = list(by)
    return _rates(_step_flags(df, keys, steps, id_col, event_col), keys, steps)


def _step_flags(df: DataFrame, keys: list[str], steps: Sequence[str], id_col: str, event_col: str) -> DataFrame:
    """One row per (group, id) with a flag per step: the id has a row of that step."""
    kept = df.where(F.col(id_col).isNotNull())
    for k in keys:
        kept = kept.where(F.col(k).isNotNull())
    return kept.groupBy(*keys, id_col).agg(
        *[F.bool_or(F.col(event_col) == F.lit(s)).alias(f"_has{i}") for i, s in enumerate(steps)]
    )


def _rates(per_id: DataFrame, keys: list[str], steps: Sequence[str]) -> DataFrame:
    """Counts of each step prefix per group, with the rate columns."""
    prefixes = []
    cond = F.lit(True)
    for i in range(len(steps)):
        cond = cond & F.col(f"_has{i}")
        prefixes.append(F.count_if(cond).alias(f"_n{i}"))
    counts = per_id.groupBy(*keys).agg(*prefixes)
    arr = F.array(*[F.col(f"_n{i}") for i in range(len(steps))])
    exploded = counts.select(*keys, arr.alias("_counts")).select(
        *keys, "_counts", F.posexplode("_counts").alias("step", "count")
    )
    last = F.when(F.col("step") > 0, F.element_at("_counts", F.col("step")))
    first = F.element_at("_counts", 1)
    return exploded.select(
        *keys,
        F.col("step").cast("int").alias("step"),
        F.element_at(F.array(*[F.lit(s) for s in steps]), F.col("step") + 1).alias("event"),
        F.col("count").cast("long").alias("count"),
        last.cast("long").alias("last"),
        (F.col("count") - last).cast("long").alias("dropoff"),
        _ratio(F.col("count"), last).alias("prop_last"),
        _ratio(F.col("count"), first).alias("prop_tot"),
    )


def funnel_overall_and_by(
    df: DataFrame,
    by: str = "region",
    steps: Sequence[str] = FUNNEL_STEPS,
    id_col: str = "user_pseudo_id",
    event_col: str = "event_name",
) -> DataFrame:
    """The overall funnel (``by`` NULL) followed by one funnel per ``by`` value.

    Two column-pruned passes over the rows: sharing one (segment, id) flag
    table would cost a third shuffle for the overall funnel, and the
    per-segment pass gets its ``by IS NOT NULL`` filter pushed to the scan.
    """
    overall = funnel(df, steps, id_col, (), event_col)
    regional = funnel(df, steps, id_col, [by], event_col)
    return overall.select(F.lit(None).cast(df.schema[by].dataType).alias(by), *overall.columns).unionByName(regional)


def label_steps(funnel_df: DataFrame, labels: dict[str, str] | None = None, event_col: str = "event") -> DataFrame:
    """Add ``label``: the display name of each step; unknown events keep their name."""
    labels = labels or STEP_LABELS
    lookup = F.create_map(*[x for kv in labels.items() for x in (F.lit(kv[0]), F.lit(kv[1]))])
    return funnel_df.withColumn("label", F.coalesce(F.try_element_at(lookup, F.col(event_col)), F.col(event_col)))


def funnel_for_segments(
    df: DataFrame,
    segments: Sequence[str],
    by: str = "region",
    steps: Sequence[str] = FUNNEL_STEPS,
    id_col: str = "user_pseudo_id",
) -> DataFrame:
    """Funnels of the chosen segment values; with none chosen, the overall funnel.

    The segment filter is on the grouping column, so it is applied before
    the aggregation and, on a stored clickstream, at the scan.  The
    overall funnel comes back with the segment column NULL.
    """
    if segments:
        return funnel(df.where(F.col(by).isin(*segments)), steps, id_col, [by])
    overall = funnel(df, steps, id_col)
    return overall.select(F.lit(None).cast("string").alias(by), *overall.columns)


def list_segments(df: DataFrame, by: str = "region") -> DataFrame:
    """Distinct segment values other than NULL and ''."""
    return df.where(F.col(by).isNotNull() & (F.col(by) != F.lit(""))).select(by).distinct()


def top_segments(funnel_df: DataFrame, by: str = "region", k: int = 3) -> DataFrame:
    """The ``k`` segments with the largest count summed over all steps.

    Ties go to the smaller segment value.  ``rank`` starts at 1.  The
    ordering is a distributed top-k, so no partition ever holds more
    than ``k`` rows per task.
    """
    totals = funnel_df.groupBy(by).agg(F.sum("count").cast("long").alias("total"))
    top = totals.orderBy(F.col("total").desc(), F.col(by).asc()).limit(k)
    # At most k rows remain, so a single-partition numbering is bounded.
    w = Window.orderBy(F.col("total").desc(), F.col(by).asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), by, "total")


def funnel_top_segments(funnel_df: DataFrame, top: DataFrame, by: str = "region") -> DataFrame:
    """Funnel rows of the segments listed in ``top`` (a semi-join).

    ``top`` holds at most k rows, so it is broadcast.
    """
    return funnel_df.join(F.broadcast(top.select(by)), by, "left_semi")


def item_funnel(df: DataFrame, title_col: str = "page_title", id_col: str = "session_id") -> DataFrame:
    """Per item title: sessions that viewed it, added it to the cart, and added it and bought.

    Returns ``page_title, view_sessions, cart_sessions, purchase_sessions,
    cart_rate, purchase_rate``: ``purchase_sessions`` counts sessions that
    added the title to the cart and have a purchase (purchase rows name
    the checkout page, not the item), ``cart_rate = cart_sessions /
    view_sessions`` and ``purchase_rate = purchase_sessions /
    cart_sessions``, NULL where the divisor is 0.  Rows without a session
    or a title are left out.

    The (title, session) flags and the per-session purchase flag are both
    partial aggregations; they meet in a join on the session key, where
    the per-session side has one row per key, so a very long session
    never lands in one task as a whole.
    """
    keyed = df.where(F.col(id_col).isNotNull())
    bought = keyed.groupBy(id_col).agg(F.bool_or(F.col("event_name") == F.lit("purchase")).alias("_bought"))
    pairs = (
        keyed.where(F.col("event_name").isin("view_item", "add_to_cart") & F.col(title_col).isNotNull())
        .groupBy(title_col, id_col)
        .agg(
            F.bool_or(F.col("event_name") == F.lit("view_item")).alias("_viewed"),
            F.bool_or(F.col("event_name") == F.lit("add_to_cart")).alias("_carted"),
        )
    )
    per_title = pairs.join(bought, id_col).groupBy(title_col).agg(
        F.count_if("_viewed").cast("long").alias("view_sessions"),
        F.count_if("_carted").cast("long").alias("cart_sessions"),
        F.count_if(F.col("_carted") & F.col("_bought")).cast("long").alias("purchase_sessions"),
    )
    return per_title.select(
        title_col,
        "view_sessions",
        "cart_sessions",
        "purchase_sessions",
        _ratio(F.col("cart_sessions"), F.col("view_sessions")).alias("cart_rate"),
        _ratio(F.col("purchase_sessions"), F.col("cart_sessions")).alias("purchase_rate"),
    )
