"""Items that a visitor has not looked at yet and is likely to want.

Two items are similar if many visitors of a site are interested in both, for how many are in each (the cosine of their
visitors).  The fitted model is a table of each item's nearest neighbours.  A visitor's interest in an item is the sum of
its similarities to what they viewed or added.  Similarities are whole numbers of a small unit, so sums do not depend on
the order of rows, and a rerun returns the same scores.

Visitors of a site are scored in parts.  A part is sent the neighbours of the items that its visitors looked at, each item
once, and gives back the best items only, so the many scores in between are never shuffled.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickweave.operators.baskets import pair_counts
from clickweave.sources.store import Workspace

VISITOR = ["stream_id", "user_pseudo_id"]
#: Similar items that the model keeps of each item.
NEIGHBOURS = 200
UNIT = 2.0**-40
#: Viewed items of the visitors that are scored together in a task.
PART = 50_000
#: Viewed items of one visitor beyond which their scores are summed by several tasks.
WIDE = 5_000


def visited_items(clicks: DataFrame) -> DataFrame:
    """The titles that each visitor of a site viewed or added to the cart, each once."""
    looked = F.col("event_name").isin("view_item", "add_to_cart") & F.col("page_title").isNotNull()
    return clicks.where(looked).select(*VISITOR, "page_title").distinct()


def fit_neighbours(seen: DataFrame, items: DataFrame, neighbours: int = NEIGHBOURS) -> DataFrame:
    """``item``, ``other`` and ``similarity`` for the ``neighbours`` most similar items of each item.

    ``seen`` has the item numbers of each visitor, ``items`` the number of visitors of each item.
    """
    pairs = pair_counts(seen, VISITOR)
    for side in "ab":
        pairs = pairs.join(items.select(F.col("item").alias(side), F.col("visitors").alias(f"{side}_visitors")), side)
    cosine = F.col("both") / F.sqrt(F.col("a_visitors").cast("double") * F.col("b_visitors"))
    ways = F.explode(F.array(F.struct(F.col("a").alias("item"), F.col("b").alias("other")), F.struct(F.col("b").alias("item"), F.col("a").alias("other"))))
    similar = pairs.select(ways.alias("way"), F.round(cosine / UNIT).cast("long").alias("similarity")).select("way.*", "similarity")
    nearest = Window.partitionBy("item").orderBy(F.desc("similarity"), "other")
    return similar.withColumn("place", F.row_number().over(nearest)).where(F.col("place") <= neighbours).drop("place")


def _best(scores: DataFrame, count: int) -> DataFrame:
    """The ``count`` items of each visitor with the highest scores; item numbers are in title order."""
    order = Window.partitionBy(*VISITOR).orderBy(F.desc("score"), "item")
    return scores.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def _best_of_part(count: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Scores the visitors of a part, given what they have seen and the neighbours of these items, and keeps the best."""

    def best(seen: pa.Table, near: pa.Table) -> pa.Table:
        seen, near = seen.combine_chunks(), near.sort_by("known").combine_chunks()
        who = seen["user_pseudo_id"].combine_chunks().dictionary_encode(null_encoding="encode")
        order = np.argsort(who.indices.to_numpy(), kind="stable")
        visitor, item = who.indices.to_numpy()[order].astype(np.int64), seen["item"].to_numpy()[order]
        lists = near["near"].combine_chunks()
        ends = np.cumsum(lists.value_lengths().to_numpy()).astype(np.int64)
        known, other, similarity = near["known"].to_numpy(), *(lists.flatten().field(i).to_numpy() for i in (0, 1))
        others, other = np.unique(other, return_inverse=True)
        starts = np.concatenate([[0], ends])
        found = []
        first = np.flatnonzero(np.diff(visitor, prepend=-1))
        cuts = first[np.flatnonzero(np.diff(first // WIDE, prepend=-1))].tolist()
        for a, b in zip(cuts, [*cuts[1:], len(visitor)], strict=True):
            mine, at = visitor[a:b], np.searchsorted(known, item[a:b])
            has = np.append(known, -1)[at] == item[a:b]
            length = np.where(has, starts[np.minimum(at + 1, len(ends))] - starts[at], 0)
            if not length.sum():
                continue
            places = np.arange(length.sum()) + np.repeat(starts[at] - (np.cumsum(length) - length), length)
            keys = np.repeat(mine, length) * len(others) + other[places]
            by_key = np.argsort(keys, kind="stable")
            keys, sums = keys[by_key], similarity[places][by_key]
            new = np.flatnonzero(np.diff(keys, prepend=-1))
            keys, score = keys[new], np.add.reduceat(sums, new) * UNIT
            own = np.searchsorted(others, item[a:b])
            listed = np.append(others, -1)[own] == item[a:b]
            unseen = ~np.isin(keys, mine[listed] * len(others) + own[listed])
            keys, score = keys[unseen], score[unseen]
            ranked = np.lexsort((keys, -score, keys // len(others)))
            keys, score = keys[ranked], score[ranked]
            begin = np.flatnonzero(np.diff(keys // len(others), prepend=-1))
            rank = np.arange(len(keys)) - np.repeat(begin, np.diff(begin, append=len(keys)))
            found.append((keys[rank < count], score[rank < count]))
        keys, score = (np.concatenate(c) for c in zip(*found, strict=True)) if found else (np.empty(0, np.int64), np.empty(0))
        site = pa.repeat(seen["stream_id"][0], len(keys))
        names = who.dictionary.take(pa.array(keys // max(1, len(others))))
        return pa.table([site, names, pa.array(others[keys % max(1, len(others))]), pa.array(score)], [*VISITOR, "item", "score"])

    return best


def similar_unseen(seen: DataFrame, model: DataFrame, count: int, part: int = PART, wide: int = WIDE) -> DataFrame:
    """The ``count`` unseen items of each visitor that are most similar to what they have seen, with ``score``."""
    held = seen.groupBy(*VISITOR).agg(F.count("*").alias("held"))
    many = held.where(F.col("held") > wide).select(*VISITOR)
    parts = seen.groupBy("stream_id").agg(F.ceil(F.count("*") / part).alias("parts"))
    dealt = seen.join(many, VISITOR, "left_anti").join(parts, "stream_id")
    dealt = dealt.select(*VISITOR, "item", F.pmod(F.xxhash64("user_pseudo_id"), F.col("parts")).alias("part"))
    lists = model.groupBy("item").agg(F.collect_list(F.struct("other", "similarity")).alias("near"))
    needed = dealt.select("stream_id", "part", "item").distinct().join(lists, "item")
    needed = needed.select(F.col("stream_id").alias("site"), F.col("part").alias("of"), F.col("item").alias("known"), "near")
    together = dealt.groupBy("stream_id", "part").cogroup(needed.groupBy("site", "of"))
    best = together.applyInArrow(_best_of_part(count), "stream_id string, user_pseudo_id string, item long, score double")

    own = seen.join(many, VISITOR, "left_semi")
    scores = own.join(model, "item").groupBy(*VISITOR, F.col("other").alias("item")).agg((F.sum("similarity") * UNIT).alias("score"))
    return best.unionByName(_best(scores.join(own, [*VISITOR, "item"], "left_anti"), count).drop("rank"))


def recommend_items(clicks: DataFrame, space: Workspace, count: int = 10, neighbours: int = NEIGHBOURS) -> DataFrame:
    """The ``count`` best unseen items of every visitor who viewed or added one, with ``rank`` from 1 and ``score``.

    Where fewer items are similar to what a visitor has seen, the site's most popular unseen ones follow, with scores
    below 0.  The model is saved as ``model`` and the numbered titles as ``items`` in ``space``.
    """
    visited = space.save(visited_items(clicks), "visited")
    # Sorted partitions are numbered in order, so numbers compare as titles do.
    items = visited.groupBy("stream_id", "page_title").agg(F.count("*").alias("visitors")).orderBy("stream_id", "page_title")
    items = space.save(items.withColumn("item", F.monotonically_increasing_id()), "items")
    seen = space.save(visited.join(items, ["stream_id", "page_title"]).select(*VISITOR, "item"), "seen")
    model = space.save(fit_neighbours(seen, items, neighbours), "model")

    best = space.save(similar_unseen(seen, model, count), "similar")

    # Of the most popular items, as many as were seen and ``count`` more are enough to fill up a visitor's list.
    audience = seen.select(*VISITOR).distinct().groupBy("stream_id").agg(F.count("*").alias("audience"))
    by_visitors = Window.partitionBy("stream_id").orderBy(F.desc("visitors"), "item")
    popular = items.join(audience, "stream_id").select("stream_id", "item", (F.col("visitors") / F.col("audience") - 1).alias("score"), F.row_number().over(by_visitors).alias("place"))
    found = best.groupBy(*VISITOR).agg(F.count("*").alias("found"))
    short = seen.groupBy(*VISITOR).agg(F.count("*").alias("held")).join(found, VISITOR, "left").where(F.coalesce("found", F.lit(0)) < count)
    places = short.select(*VISITOR, F.explode(F.sequence(F.lit(1), (F.col("held") + count).cast("int"))).alias("place"))
    listed = seen.unionByName(best.select(*VISITOR, "item"))
    fill = places.join(popular, ["stream_id", "place"]).join(listed, [*VISITOR, "item"], "left_anti").select(*VISITOR, "item", "score")

    ranked = _best(best.select(*VISITOR, "item", "score").unionByName(fill), count)
    return ranked.join(items.select("item", "page_title"), "item").select(*VISITOR, "rank", "page_title", "score")
