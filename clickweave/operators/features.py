"""Session features, the train/test split and the conversion model.

Features per session are counts of states and of state bigrams, the
earliest known login flag, and the label ``conversion``: the number of
purchase rows.  With the default baseline (page_view, code 0) dropped,
the purchase count ``s5`` is also a feature, so the label leaks into the
features by design; ``exclude=('purchase',)`` removes every column
touching the purchase state.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickweave.functions.events import STATES
from clickweave.operators.sessions import stable_order
from clickweave.operators.transitions import with_state_codes


def feature_names(states: Sequence[str] = STATES, baseline: str | None = None, exclude: Sequence[str] = ()) -> list[str]:
    """State columns ``s<i>`` then bigram columns ``b<i>_<j>`` kept after baseline and exclusions."""
    baseline = states[0] if baseline is None else baseline
    dropped = {baseline, *exclude}
    codes = [i for i, s in enumerate(states) if s not in dropped]
    return [f"s{i}" for i in codes] + [f"b{i}_{j}" for i in codes for j in codes]


def session_features(
    df: DataFrame,
    states: Sequence[str] = STATES,
    baseline: str | None = None,
    exclude: Sequence[str] = (),
    label_event: str = "purchase",
) -> DataFrame:
    """One row per session: state and bigram counts, ``logged_in`` and ``conversion``.

    Every bigram column exists even when always 0.  ``logged_in`` is the
    flag of the earliest row (timestamp, then code, false before true)
    with a known flag.
    """
    coded = with_state_codes(df.where(F.col("session_id").isNotNull()), states)
    names = feature_names(states, baseline, exclude)
    aggs = []
    for name in names:
        if name.startswith("s"):
            aggs.append(F.count_if(F.col("code") == int(name[1:])).cast("long").alias(name))
        else:
            i, j = (int(x) for x in name[1:].split("_"))
            aggs.append(F.count_if((F.col("code") == i) & (F.col("next_code") == j)).cast("long").alias(name))
    # Earliest known flag by (timestamp, code, false before true), packed
    # into one long so the aggregation keeps fixed-width hash buffers:
    # timestamp * 16 + code * 2 + flag (codes stay below 8).
    packed = F.col("event_timestamp") * 16 + F.col("code").cast("long") * 2 + F.col("logged_in").cast("long")
    first_login = (F.min(F.when(F.col("logged_in").isNotNull(), packed)) % 2) == 1
    label_code = list(states).index(label_event)
    return coded.groupBy("session_id").agg(
        *aggs,
        first_login.alias("logged_in"),
        F.count_if(F.col("code") == label_code).cast("long").alias("conversion"),
    )


def is_test_session(test_size: float = 0.2, seed: int = 42, key: str = "session_id") -> Column:
    """A flag from a hash of seed and key: stable across runs, partitionings and new data.

    The first 32 bits of ``md5('<seed>:<key>')`` as a fraction of 2^32 fall
    below ``test_size`` for about that share of keys.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), F.col(key)))
    u = F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") / F.lit(float(2**32))
    return u < F.lit(float(test_size))


def split_sessions(features: DataFrame, test_size: float = 0.2, seed: int = 42, key: str = "session_id") -> DataFrame:
    """Each session with its ``test`` flag, as ``is_test_session`` sets it."""
    return features.select(key, is_test_session(test_size, seed, key).alias("test"))


def model_inputs(features: DataFrame, names: Sequence[str]) -> DataFrame:
    """Assemble the feature vector: counts plus the login flag (true 1, false and NULL 0)."""
    from pyspark.ml.feature import VectorAssembler

    prepared = features.withColumn("logged_in_num", F.coalesce(F.col("logged_in").cast("double"), F.lit(0.0)))
    cols = [*names, "logged_in_num"]
    return VectorAssembler(inputCols=cols, outputCol="features").transform(prepared)


def fit_conversion_model(train: DataFrame, names: Sequence[str], trees: int = 100, seed: int = 42, max_depth: int = 30):
    """Random forest regressor on the purchase count, every split trying all features."""
    from pyspark.ml.regression import RandomForestRegressor

    data = model_inputs(stable_order(train, "session_id"), names).select("session_id", "features", "conversion")
    forest = RandomForestRegressor(
        featuresCol="features",
        labelCol="conversion",
        numTrees=trees,
        featureSubsetStrategy="all",
        maxDepth=max_depth,
        seed=seed,
    )
    return forest.fit(data)


def predict_conversion(model, test: DataFrame, names: Sequence[str]) -> DataFrame:
    """Score sessions; ``predicted`` rounds half to even."""
    scored = model.transform(model_inputs(test, names))
    return scored.select(
        "session_id",
        F.col("conversion").cast("long").alias("label"),
        F.col("prediction").cast("double").alias("prediction"),
        F.bround("prediction", 0).cast("long").alias("predicted"),
    )


def confusion_matrix(scored: DataFrame) -> DataFrame:
    """Counts per (actual, predicted), dense over every class seen on either side.

    The class list is the distinct labels and predictions, a few values;
    it is broadcast to form the grid.
    """
    classes = (
        scored.select(F.col("label").alias("c")).union(scored.select(F.col("predicted").alias("c"))).distinct()
    )
    cls = F.broadcast(classes.select(F.collect_list("c").alias("cs")))
    grid = cls.select(F.explode("cs").alias("actual"), "cs").select("actual", F.explode("cs").alias("predicted"))
    counts = scored.groupBy(F.col("label").alias("actual"), "predicted").agg(F.count(F.lit(1)).alias("n"))
    return grid.join(counts, ["actual", "predicted"], "left").select(
        "actual", "predicted", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n")
    )


def accuracy(scored: DataFrame) -> DataFrame:
    """Test sessions and the share whose rounded prediction equals the label."""
    return scored.agg(
        F.count(F.lit(1)).cast("long").alias("test_sessions"),
        F.avg((F.col("label") == F.col("predicted")).cast("double")).alias("accuracy"),
    )


def feature_importances(spark, model, names: Sequence[str]) -> DataFrame:
    """Importance per feature name, largest first (ties by name)."""
    values = model.featureImportances.toArray().tolist()
    cols = [*names, "logged_in"]
    rows = [(c, float(v)) for c, v in zip(cols, values)]
    df = spark.createDataFrame(rows, "feature string, importance double")
    w = Window.orderBy(F.col("importance").desc(), F.col("feature").asc())
    return df.select(F.row_number().over(w).cast("int").alias("rank"), "feature", "importance")


def tree_shapes(spark, model) -> DataFrame:
    """One row per tree of a fitted forest: its node count and depth."""
    rows = [(i, int(t.numNodes), int(t.depth)) for i, t in enumerate(model.trees)]
    return spark.createDataFrame(rows, "tree int, nodes bigint, depth int")
