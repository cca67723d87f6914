"""How likely a session is to end in a purchase, judged by what came before one.

A model trained on whole sessions sees the purchase it is to predict.  Here a session is cut at its first purchase, and
the features count only what is before the cut.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickweave.functions.events import STATES, state_code
from clickweave.operators.features import model_inputs
from clickweave.operators.sessions import stable_order


def evidence_names(states: Sequence[str] = STATES, goal: str = "purchase") -> list[str]:
    """Feature columns: rows of each state but the goal, then adjacent pairs of these states."""
    codes = [i for i, s in enumerate(states) if s != goal]
    return [f"n{i}" for i in codes] + [f"n{i}_{j}" for i in codes for j in codes]


def session_evidence(clicks: DataFrame, states: Sequence[str] = STATES, goal: str = "purchase") -> DataFrame:
    """One row for each session with rows before its first ``goal``: counts of these, ``logged_in`` and ``bought``.

    The goal must be the last of ``states``: of rows with one timestamp it then comes last, so all others up to the first
    goal's timestamp are before it.  ``logged_in`` is the earliest known flag before the cut.
    """
    if states[-1] != goal:
        raise ValueError("rows are ordered by state within a timestamp, so the goal must be the last state")
    code, following = state_code("event_name", states), state_code("event_next", states)
    rows = clicks.where(F.col("session_id").isNotNull()).select("session_id", "event_timestamp", code.alias("code"), following.alias("next"), "logged_in")
    last = len(states) - 1
    cuts = rows.where(F.col("code") == last).groupBy("session_id").agg(F.min("event_timestamp").alias("cut"))
    before = rows.where(F.col("code") != last).join(cuts, "session_id", "left").where("cut is null or event_timestamp <= cut")
    counts = []
    for name in evidence_names(states, goal):
        i, *j = map(int, name[1:].split("_"))
        counts.append(F.count_if((F.col("code") == i) & (F.col("next") == j[0]) if j else F.col("code") == i).alias(name))
    # Packed into one long, as in the session features: a struct would have all rows sorted to be aggregated.
    packed = F.col("event_timestamp") * 16 + F.col("code").cast("long") * 2 + F.col("logged_in").cast("long")
    first_login = F.pmod(F.min(F.when(F.col("logged_in").isNotNull(), packed)), F.lit(2)) == 1
    return before.groupBy("session_id").agg(*counts, first_login.alias("logged_in"), F.max("cut").isNotNull().alias("bought"))


def fit_intent_model(train: DataFrame, names: Sequence[str], trees: int = 100, seed: int = 42, max_depth: int = 10):
    """A forest that tells buyers from others, or None if ``train`` does not hold both."""
    if train.select("bought").distinct().count() < 2:
        return None
    # Sessions of like features go down the trees alike.  Side by side they update counts that are still in the processor's cache.
    ordered = stable_order(train, "session_id").sortWithinPartitions(*names, "logged_in", "session_id")
    data = model_inputs(ordered, names).select("features", F.col("bought").cast("double").alias("label"))
    return RandomForestClassifier(numTrees=trees, featureSubsetStrategy="all", maxDepth=max_depth, minInstancesPerNode=5, seed=seed).fit(data)


def score_intent(model, sessions: DataFrame, names: Sequence[str], otherwise: float = 0.0) -> DataFrame:
    """``session_id``, ``bought`` and ``score``, the estimated probability of a purchase; ``otherwise`` without a model."""
    if model is None:
        return sessions.select("session_id", "bought", F.lit(float(otherwise)).alias("score"))
    return model.transform(model_inputs(sessions, names)).select("session_id", "bought", vector_to_array("probability")[1].alias("score"))
