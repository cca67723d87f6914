"""Item rankings and a distributed consecutive numbering."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# monotonically_increasing_id keeps the row's position inside its
# partition in the lower 33 bits.
_POSITION_BITS = 33


def top_k(df: DataFrame, order: Sequence[Column], k: int, name: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with a 1-based rank.

    ``orderBy().limit()`` runs as a distributed top-k, so only ``k`` rows
    per task move; the numbering then runs over at most ``k`` rows.
    """
    top = df.orderBy(*order).limit(k)
    return top.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def consecutive_rank(df: DataFrame, order: Sequence[Column], name: str = "rank", partitions: int | None = None) -> DataFrame:
    """1-based position of every row in a total ``order``, without a one-partition window.

    Rows are range-partitioned and sorted on ``order``; each row's position
    inside its partition plus the number of rows in all earlier partitions
    gives its rank.  The per-partition counts form a table of at most
    ``partitions`` rows, which is broadcast.  The numbered rows are
    checkpointed so that both uses see the same numbering.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    from clickweave.sources.store import checkpoint_root

    checkpoint_root(spark)
    numbered = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
        .checkpoint()
    )
    counts = numbered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_pid",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_offset"),
    )
    position = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), _POSITION_BITS)
    return (
        numbered.join(F.broadcast(offsets), "_pid")
        .withColumn(name, (F.col("_offset") + position + 1).cast("int"))
        .drop("_pid", "_mid", "_offset")
    )


def title_counts(df: DataFrame, event: str) -> DataFrame:
    """Rows per non-null title among rows of ``event``; titles compare exactly."""
    return (
        df.where((F.col("event_name") == event) & F.col("page_title").isNotNull())
        .groupBy("page_title")
        .agg(F.count(F.lit(1)).cast("long").alias("n"))
    )


def _by_count() -> list[Column]:
    return [F.col("n").desc(), F.col("page_title").asc()]


def top_cart_items(df: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` titles most often added to the cart."""
    return top_k(title_counts(df, "add_to_cart"), _by_count(), k).select("rank", "page_title", "n")


def most_viewed_items(df: DataFrame) -> DataFrame:
    """Every viewed title with its views, ranked without gaps or shared ranks."""
    return consecutive_rank(title_counts(df, "view_item"), _by_count()).select("rank", "page_title", "n")
