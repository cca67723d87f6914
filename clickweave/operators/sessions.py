"""Per-session measures, clustering and pair-plot bins.

All per-session results are single ``groupBy('session_id')`` aggregations
that combine partially before the shuffle, so one very long session
costs a single pre-aggregated row per map task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickweave.functions.events import STATES, state_code
from clickweave.functions.money import money_sum

MEASURES: tuple[str, ...] = ("clicks", "items", "revenue_4root", "duration_4root")


def _keyed(df: DataFrame) -> DataFrame:
    return df.where(F.col("session_id").isNotNull())


def _duration() -> Column:
    return ((F.max("event_timestamp") - F.min("event_timestamp")) / F.lit(1_000_000.0)).cast("double")


def _items() -> Column:
    # Wrapping the title in a struct makes a missing title one more value
    # instead of being skipped by the distinct count.
    return F.count_distinct(F.when(F.col("event_name") == "view_item", F.struct(F.col("page_title")))).cast("long")


def _first_region(states: Sequence[str]) -> Column:
    first = F.min(
        F.when(
            F.col("region").isNotNull(),
            F.struct(
                F.col("event_timestamp").alias("t"),
                state_code("event_name", states).alias("c"),
                F.col("region").alias("r"),
            ),
        )
    )
    return first["r"]


def session_summary(df: DataFrame, states: Sequence[str] = STATES) -> DataFrame:
    """One row per session: revenue, clicks, first region, duration, distinct items.

    ``region`` is that of the earliest row with a region (timestamp, then
    state order, then the smaller region); ``items`` counts distinct titles
    of view_item rows, a missing title counting as one value.
    """
    return _keyed(df).groupBy("session_id").agg(
        money_sum("revenue").alias("revenue"),
        F.count(F.lit(1)).cast("long").alias("clicks"),
        _first_region(states).alias("region"),
        _duration().alias("duration"),
        _items().alias("items"),
    )


def session_duration(df: DataFrame) -> DataFrame:
    """Seconds from a session's first to its last kept event; 0 for one row."""
    return _keyed(df).groupBy("session_id").agg(_duration().alias("duration"))


def session_item_views(df: DataFrame) -> DataFrame:
    """Distinct titles among a session's view_item rows (a missing title counts once)."""
    return _keyed(df).groupBy("session_id").agg(_items().alias("items"))


def with_fourth_roots(sessions: DataFrame) -> DataFrame:
    """Sessions with complete, non-negative measures plus fourth roots of revenue and duration."""
    complete = sessions.where(
        F.col("revenue").isNotNull()
        & F.col("clicks").isNotNull()
        & F.col("duration").isNotNull()
        & F.col("items").isNotNull()
        & (F.col("revenue") >= 0)
    )
    return complete.withColumn("revenue_4root", F.pow("revenue", 0.25)).withColumn(
        "duration_4root", F.pow("duration", 0.25)
    )


def stable_order(df: DataFrame, key: str, partitions: int | None = None) -> DataFrame:
    """Fix partition contents and row order by ``key``.

    Iterative MLlib fits draw their random samples per partition, so a
    fixed layout makes a seeded fit give the same model on every run.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(n, key).sortWithinPartitions(key)


def fit_session_clusters(measures: DataFrame, k: int = 5, seed: int = 42, features: Sequence[str] = MEASURES):
    """Fit k-means on the unscaled session measures; returns the MLlib model."""
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    assembled = VectorAssembler(inputCols=list(features), outputCol="_features").transform(
        stable_order(measures, "session_id")
    )
    return KMeans(k=k, seed=seed, featuresCol="_features", predictionCol="_raw_cluster").fit(assembled)


def assign_clusters(model, measures: DataFrame, features: Sequence[str] = MEASURES) -> DataFrame:
    """Nearest-centre cluster of every session, renumbered by descending mean revenue.

    The renumbering table has one row per cluster, so it is broadcast.
    """
    from pyspark.ml.feature import VectorAssembler

    assembled = VectorAssembler(inputCols=list(features), outputCol="_features").transform(measures)
    raw = model.transform(assembled).drop("_features")
    order = raw.groupBy("_raw_cluster").agg(F.avg("revenue").alias("_mean"))
    order = order.select(
        "_raw_cluster",
        (F.row_number().over(Window.orderBy(F.col("_mean").desc(), F.col("_raw_cluster"))) - 1)
        .cast("int")
        .alias("cluster"),
    )
    return raw.join(F.broadcast(order), "_raw_cluster").drop("_raw_cluster")


def cluster_profile(clustered: DataFrame) -> DataFrame:
    """Sessions and mean revenue, clicks, items and duration per cluster."""
    return (
        clustered.groupBy("cluster")
        .agg(
            F.count(F.lit(1)).cast("long").alias("sessions"),
            F.avg("revenue").alias("mean_revenue"),
            F.avg("clicks").alias("mean_clicks"),
            F.avg("items").alias("mean_items"),
            F.avg("duration").alias("mean_duration"),
        )
        .orderBy("cluster")
    )


def measure_ranges(measures: DataFrame, cols: Sequence[str] = MEASURES) -> dict[str, tuple[float, float]]:
    """Minimum and maximum of each measure: one aggregate row brought to the driver."""
    row = measures.agg(*[x for c in cols for x in (F.min(c).alias(f"min_{c}"), F.max(c).alias(f"max_{c}"))]).first()
    return {c: (row[f"min_{c}"], row[f"max_{c}"]) for c in cols}


def bin_of(c: str, lo, hi, bins: int) -> Column:
    """Equal-width bin 1..bins of ``c`` between ``lo`` and ``hi``; the maximum is in the last bin."""
    if lo is None or hi is None or hi == lo:
        return F.lit(1)
    raw = F.floor((F.col(c).cast("double") - F.lit(float(lo))) * F.lit(float(bins)) / F.lit(float(hi) - float(lo)))
    return F.least(F.greatest(raw + 1, F.lit(1)), F.lit(bins)).cast("int")


def pair_distributions(
    measures: DataFrame,
    cols: Sequence[str] = MEASURES,
    bins: int = 10,
    by: Sequence[str] = (),
    ranges: dict[str, tuple[float, float]] | None = None,
) -> DataFrame:
    """Counts of sessions per bin of each measure and per bin pair of each measure pair.

    Each session emits one cell per measure and per ordered pair (x before
    y in ``cols``), then one aggregation counts the cells: linear in the
    sessions, with no join.  ``ranges`` fixes the bin edges (for example
    from all sessions when counting per cluster).
    """
    ranges = ranges or measure_ranges(measures, cols)
    binned = measures.select(*by, *[bin_of(c, *ranges[c], bins).alias(f"_b_{c}") for c in cols])
    cells = []
    for i, x in enumerate(cols):
        for y in cols[i:]:
            cells.append(
                F.struct(
                    F.lit(x).alias("measure_x"),
                    F.lit(y).alias("measure_y"),
                    F.col(f"_b_{x}").alias("bin_x"),
                    F.col(f"_b_{y}").alias("bin_y"),
                )
            )
    exploded = binned.select(*by, F.explode(F.array(*cells)).alias("_cell")).select(*by, "_cell.*")
    return exploded.groupBy(*by, "measure_x", "measure_y", "bin_x", "bin_y").agg(
        F.count(F.lit(1)).cast("long").alias("n")
    )


def region_changes(df: DataFrame) -> DataFrame:
    """Per site: sessions, sessions naming a region, and those naming more than one.

    Session tables take a session's first region; this sizes how many
    sessions that rule decides.  A session changes region exactly when the
    smallest and largest of its non-NULL regions differ, so one
    aggregation with partial combining finds it without counting distinct
    values.  Returns ``stream_id, sessions, sessions_with_region,
    region_changing_sessions, change_share``; the share is of the sessions
    naming a region, NULL for a site without any.
    """
    per_session = (
        _keyed(df)
        .groupBy("stream_id", "session_id")
        .agg(F.min("region").alias("_lo"), F.max("region").alias("_hi"))
    )
    per_site = per_session.groupBy("stream_id").agg(
        F.count(F.lit(1)).cast("long").alias("sessions"),
        F.count_if(F.col("_lo").isNotNull()).cast("long").alias("sessions_with_region"),
        F.count_if(F.col("_lo") != F.col("_hi")).cast("long").alias("region_changing_sessions"),
    )
    return per_site.withColumn(
        "change_share",
        F.try_divide(F.col("region_changing_sessions").cast("double"), F.col("sessions_with_region").cast("double")),
    )


def cart_abandonment(df: DataFrame) -> DataFrame:
    """Per site and session day: sessions that added to the cart and how many left without buying.

    A session's day is the local date its key starts with.  Returns
    ``stream_id, date, cart_sessions, purchasing_cart_sessions,
    abandoned_sessions, abandonment_rate, abandoned_items``, where
    ``abandoned_items`` sums the quantities of the cart adds of sessions
    without a purchase (a missing quantity counts 0).  Only sessions with a
    cart add are counted.  Both aggregations combine partially before
    their shuffles, so a very long session costs one row per map task.
    """
    per_session = (
        _keyed(df)
        .groupBy("stream_id", "session_id")
        .agg(
            F.count_if(F.col("event_name") == F.lit("add_to_cart")).alias("_adds"),
            F.sum(F.when(F.col("event_name") == F.lit("add_to_cart"), F.coalesce(F.col("num_items"), F.lit(0))))
            .alias("_items"),
            F.bool_or(F.col("event_name") == F.lit("purchase")).alias("_bought"),
        )
        .where(F.col("_adds") > 0)
    )
    day = F.to_date(F.substring("session_id", 1, 10), "yyyy-MM-dd")
    per_day = per_session.groupBy("stream_id", day.alias("date")).agg(
        F.count(F.lit(1)).cast("long").alias("cart_sessions"),
        F.count_if("_bought").cast("long").alias("purchasing_cart_sessions"),
        F.sum(F.when(~F.col("_bought"), F.col("_items")).otherwise(F.lit(0))).cast("long").alias("abandoned_items"),
    )
    abandoned = F.col("cart_sessions") - F.col("purchasing_cart_sessions")
    return per_day.select(
        "stream_id",
        "date",
        "cart_sessions",
        "purchasing_cart_sessions",
        abandoned.cast("long").alias("abandoned_sessions"),
        (abandoned / F.col("cart_sessions")).cast("double").alias("abandonment_rate"),
        "abandoned_items",
    )
