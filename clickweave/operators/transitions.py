"""Transition graphs, state sequences and first-order Markov matrices.

Adjacent-state pairs of a session are exactly the (state, successor)
pairs of its clickstream rows, because the successor order refines the
(timestamp, state) order of the sequences.  Pair counts therefore come
from one aggregation over the rows, never from materialised sequences.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickweave.functions.events import END_SESSION, STATES, state_code


def transition_edges(df: DataFrame, by: str = "logged_in") -> DataFrame:
    """``(by, source, target, weight)`` over rows with a session and a non-null ``by``.

    Self loops and edges into ``end_session`` are kept.
    """
    return (
        df.where(F.col("session_id").isNotNull() & F.col(by).isNotNull())
        .groupBy(by, F.col("event_name").alias("source"), F.col("event_next").alias("target"))
        .agg(F.count(F.lit(1)).cast("long").alias("weight"))
    )


def transition_nodes(edges: DataFrame, by: str = "logged_in") -> DataFrame:
    """Vertices of each graph with their outgoing and incoming weight."""
    sides = F.array(
        F.struct(F.col("source").alias("node"), F.col("weight").alias("o"), F.lit(0).cast("long").alias("i")),
        F.struct(F.col("target").alias("node"), F.lit(0).cast("long").alias("o"), F.col("weight").alias("i")),
    )
    return (
        edges.select(by, F.explode(sides).alias("_s"))
        .groupBy(by, F.col("_s.node").alias("node"))
        .agg(F.sum("_s.o").cast("long").alias("out_weight"), F.sum("_s.i").cast("long").alias("in_weight"))
    )


def transition_widths(edges: DataFrame, scale: float = 0.02) -> DataFrame:
    """Edges with a drawing width proportional to weight."""
    return edges.withColumn("width", F.lit(float(scale)) * F.col("weight"))


def with_state_codes(df: DataFrame, states: Sequence[str] = STATES) -> DataFrame:
    """Add ``code``, ``next_code`` (NULL for end_session or none) and ``bigram`` ('i_j')."""
    return (
        df.withColumn("code", state_code("event_name", states))
        .withColumn("next_code", state_code("event_next", states))
        .withColumn("bigram", F.concat(F.col("code").cast("string"), F.lit("_"), F.col("next_code").cast("string")))
    )


def bigram_counts(df: DataFrame, states: Sequence[str] = STATES) -> DataFrame:
    """Rows per non-null bigram, most frequent first."""
    coded = with_state_codes(df, states)
    return (
        coded.where(F.col("bigram").isNotNull())
        .groupBy("bigram")
        .agg(F.count(F.lit(1)).cast("long").alias("n"))
        .orderBy(F.col("n").desc(), F.col("bigram"))
    )


def session_state_sequences(df: DataFrame, states: Sequence[str] = STATES) -> DataFrame:
    """Each session's codes ordered by timestamp, then code."""
    coded = df.where(F.col("session_id").isNotNull()).withColumn("code", state_code("event_name", states))
    seq = F.array_sort(F.collect_list(F.struct(F.col("event_timestamp").alias("t"), F.col("code").alias("c"))))
    return coded.groupBy("session_id").agg(F.transform(seq, lambda s: s["c"]).alias("states"))


def sequence_pairs(sequences: DataFrame, col: str = "states") -> DataFrame:
    """Adjacent ``(source, target)`` pairs of every sequence in an array column."""
    arr = F.col(col)
    n = F.size(arr)
    pairs = F.arrays_zip(F.slice(arr, 1, n - 1).alias("source"), F.slice(arr, 2, n - 1).alias("target"))
    return sequences.where(n >= 2).select(F.explode(pairs).alias("_p")).select("_p.source", "_p.target")


def sequence_pair_counts(sequences: DataFrame, col: str = "states") -> DataFrame:
    """Counts of adjacent pairs in state sequences of any length."""
    return sequence_pairs(sequences, col).groupBy("source", "target").agg(F.count(F.lit(1)).cast("long").alias("n"))


def clickstream_pair_counts(df: DataFrame, states: Sequence[str] = STATES, with_exit: bool = False) -> DataFrame:
    """Adjacent-state pair counts straight from the clickstream rows.

    Equal to ``sequence_pair_counts`` of the session sequences.  With
    ``with_exit`` the successor ``end_session`` is one more state, coded
    ``len(states)``.
    """
    codes = list(states) + ([END_SESSION] if with_exit else [])
    rows = df.where(F.col("session_id").isNotNull()).select(
        state_code("event_name", codes).alias("source"), state_code("event_next", codes).alias("target")
    )
    return (
        rows.where(F.col("source").isNotNull() & F.col("target").isNotNull())
        .groupBy("source", "target")
        .agg(F.count(F.lit(1)).cast("long").alias("n"))
    )


def state_grid(spark: SparkSession, n_states: int) -> DataFrame:
    """Every ``(source, target)`` cell of an n-state matrix."""
    return spark.range(n_states * n_states).select(
        (F.col("id") / n_states).cast("int").alias("source"), (F.col("id") % n_states).cast("int").alias("target")
    )


def transition_matrix(pairs: DataFrame, n_states: int) -> DataFrame:
    """Dense first-order Markov estimate: ``n / row total`` for every cell.

    Cells without pairs get n = 0; a source without any pair has NULL
    probabilities.  The grid has ``n_states ** 2`` rows and the pair
    counts at most as many, so both sides are small.
    """
    grid = state_grid(pairs.sparkSession, n_states)
    counts = pairs.groupBy("source", "target").agg(F.sum("n").alias("n"))
    cells = grid.join(F.broadcast(counts), ["source", "target"], "left").withColumn(
        "n", F.coalesce(F.col("n"), F.lit(0)).cast("long")
    )
    total = F.sum("n").over(Window.partitionBy("source"))
    return cells.select(
        "source",
        "target",
        "n",
        F.try_divide(F.col("n").cast("double"), total.cast("double")).alias("probability"),
    )


def transition_table(matrix: DataFrame, states: Sequence[str] = STATES) -> DataFrame:
    """The matrix as a labelled current-by-next table, one row per current state."""
    names = F.array(*[F.lit(s) for s in states])
    wide = matrix.groupBy("source").pivot("target", list(range(len(states)))).agg(F.first("probability"))
    return wide.select(
        F.element_at(names, F.col("source") + 1).alias("current"),
        *[F.col(str(i)).alias(s) for i, s in enumerate(states)],
        F.col("source").alias("_source"),
    ).orderBy("_source").drop("_source")
