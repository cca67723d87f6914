"""Connected components of links between long ids, by distributed union-find.

Every partition first joins its own links into trees that point at their smallest id.  Star steps then merge the trees:
each node hands its neighbours the smallest id it knows, until no link changes.  No step gathers a component in a task.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickweave.sources.store import Workspace

LINKS = "node long, root long"


def _trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Union-find over the links of one Arrow batch after another; each node is linked to its root."""
    for batch in batches:
        parent: dict[int, int] = {}

        def find(x: int, parent: dict[int, int] = parent) -> int:
            top = x
            while (up := parent.setdefault(top, top)) != top:
                top = up
            while x != top:
                parent[x], x = top, parent[x]
            return top

        for a, b in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            a, b = find(a), find(b)
            if a != b:
                parent[max(a, b)] = min(a, b)
        nodes = [x for x in parent if find(x) != x]
        yield pa.RecordBatch.from_arrays([pa.array(nodes, pa.int64()), pa.array([find(x) for x in nodes], pa.int64())], ["node", "root"])


def _lowest(links: DataFrame, extra: bool) -> DataFrame:
    """Link the neighbours of each node, and with ``extra`` the node, to the smallest of them."""
    least = links.groupBy("node").agg(F.min("root").alias("least"))
    moved = links.join(least, "node").select(F.col("root").alias("node"), F.col("least").alias("root"))
    return (moved.unionByName(least.select("node", F.col("least").alias("root"))) if extra else moved).where("node <> root").distinct()


def components(links: DataFrame, space: Workspace) -> DataFrame:
    """``node`` and ``root``, the smallest id of its component, for every linked id but the roots.

    The first two columns of ``links`` are the linked ids.  NULLs and links of an id with itself say nothing.
    """
    a, b = links.columns[:2]
    now = links.select(F.col(a).cast("long").alias("node"), F.col(b).cast("long").alias("root")).where("node <> root").mapInArrow(_trees, LINKS)
    now, before, step = space.save(now, "links-0"), None, 0
    while True:
        state = now.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return now
        before, step = state, step + 1
        # Large star: both ends of a link see each other; larger neighbours go to the smallest one.
        both = now.unionByName(now.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = both.groupBy("node").agg(F.least(F.min("root"), F.col("node")).alias("least"))
        large = both.join(least, "node").where("root > node").select(F.col("root").alias("node"), F.col("least").alias("root")).distinct()
        now = space.save(_lowest(large, extra=True), f"links-{step}")
