"""Items that are added to the cart in the same session."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickweave.sources.store import Workspace

#: Items of a basket that one task pairs with as many others; larger baskets are paired block by block.
BLOCK = 500


def pair_counts(baskets: DataFrame, basket: list[str], block: int = BLOCK) -> DataFrame:
    """``a``, ``b`` and ``both``: how many baskets hold each pair of items ``a < b``.

    ``baskets`` has one row per item number (``item``) of a basket, which the columns ``basket`` name.  Baskets of more
    than ``block`` items are paired block by block in several tasks, and pairs are summed before they are shuffled.
    """
    sizes = baskets.groupBy(*basket).agg(F.ceil(F.count("*") / block).alias("blocks"))
    numbered = baskets.join(sizes, basket).select(*basket, "item", "blocks", F.pmod(F.xxhash64("item"), F.col("blocks")).alias("own"))
    others = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    left = numbered.select(*basket, F.col("item").alias("a"), F.col("own").alias("row"), others.alias("column"))
    right = numbered.select(*basket, F.col("item").alias("b"), F.col("own").alias("column"), others.alias("row"))
    return left.join(right, [*basket, "row", "column"]).where("a < b").groupBy("a", "b").agg(F.count("*").alias("both"))


def items_added_together(clicks: DataFrame, space: Workspace, block: int = BLOCK) -> DataFrame:
    """For each pair of titles with a basket in common: how many have both, how many each, and the lift over chance.

    A basket holds the titles that a session added, each once.  Titles are compared exactly.  Each gets a number in title
    order first, so long titles are not sent along for every pair.
    """
    added = clicks.where((F.col("event_name") == "add_to_cart") & F.col("session_id").isNotNull() & F.col("page_title").isNotNull())
    baskets = space.save(added.select("session_id", "page_title").distinct(), "baskets")
    # Sorted partitions are numbered in order, so numbers compare as titles do.
    titles = baskets.groupBy("page_title").agg(F.count("*").alias("sessions")).orderBy("page_title").withColumn("item", F.monotonically_increasing_id())
    titles = space.save(titles, "titles")

    numbered = baskets.join(titles.select("page_title", "item"), "page_title")
    pairs = pair_counts(numbered, ["session_id"], block).withColumnRenamed("both", "sessions_both")

    total = baskets.agg(F.count_distinct("session_id")).first()[0]
    for side in "ab":
        pairs = pairs.join(titles.select(F.col("item").alias(side), F.col("page_title").alias(f"item_{side}"), F.col("sessions").alias(f"sessions_{side}")), side)
    lift = F.col("sessions_both").cast("double") * total / (F.col("sessions_a").cast("double") * F.col("sessions_b"))
    return pairs.select("item_a", "item_b", "sessions_both", "sessions_a", "sessions_b", lift.alias("lift"))
