"""Clustering and the conversion model recover planted structure."""

import pytest
from pyspark.sql import functions as F

from clickweave.operators import features as ft
from clickweave.operators import intent
from clickweave.operators import sessions as ss


def test_planted_clusters_are_recovered(spark):
    # Made-up sessions in three well separated groups.
    rows = []
    for g, (c, i, r, d) in enumerate([(2, 0, 0.0, 1.0), (20, 8, 3.0, 4.0), (60, 30, 5.0, 8.0)]):
        for k in range(30):
            rows.append((f"g{g}-{k}", float(c + k % 3), float(i), r + 0.01 * k, d, float(g) * 100 + k))
    df = spark.createDataFrame(rows, "session_id string, clicks double, items double, revenue_4root double, "
                               "duration_4root double, revenue double")
    model = ss.fit_session_clusters(df, k=3, seed=42)
    out = ss.assign_clusters(model, df).collect()
    groups = {}
    for r in out:
        groups.setdefault(r.session_id.split("-")[0], set()).add(r.cluster)
    assert all(len(v) == 1 for v in groups.values())
    # Numbered by descending mean revenue: the richest group is cluster 0.
    assert groups["g2"] == {0} and groups["g0"] == {2}


def test_split_is_stable_and_near_share(spark):
    df = spark.range(20000).select(F.concat(F.lit("sess-"), F.col("id").cast("string")).alias("session_id"))
    a = ft.split_sessions(df).where("test").count()
    b = ft.split_sessions(df.repartition(7)).where("test").count()
    assert a == b
    assert abs(a / 20000 - 0.2) < 0.01


def test_forest_learns_a_known_rule(spark):
    names = ft.feature_names()
    rows = []
    for k in range(400):
        s5 = k % 3
        vals = {n: 0 for n in names}
        vals["s1"] = k % 5
        vals["s5"] = s5
        rows.append((f"s{k}", *[vals[n] for n in names], k % 2 == 0, s5))
    cols = ", ".join(f"{n} bigint" for n in names)
    df = spark.createDataFrame(rows, f"session_id string, {cols}, logged_in boolean, conversion bigint")
    model = ft.fit_conversion_model(df, names, trees=10, max_depth=5)
    scored = ft.predict_conversion(model, df, names)
    acc = ft.accuracy(scored).collect()[0]
    assert acc.accuracy > 0.99
    shapes = ft.tree_shapes(spark, model).collect()
    assert len(shapes) == 10 and all(s.depth <= 5 for s in shapes)
    imp = ft.feature_importances(spark, model, names).collect()
    assert imp[0].feature == "s5" and abs(sum(r.importance for r in imp) - 1.0) < 1e-9


def test_confusion_matrix_is_dense(spark):
    scored = spark.createDataFrame([("a", 0, 0.2, 0), ("b", 2, 0.9, 1), ("c", 1, 1.2, 1)],
                                   "session_id string, label bigint, prediction double, predicted bigint")
    cm = {(r.actual, r.predicted): r.n for r in ft.confusion_matrix(scored).collect()}
    assert len(cm) == 9 and sum(cm.values()) == 3 and cm[(2, 1)] == 1 and cm[(2, 2)] == 0


@pytest.mark.parametrize("exclude,count", [((), 30), (("purchase",), 20)])
def test_feature_names(exclude, count):
    assert len(ft.feature_names(exclude=exclude)) == count


def test_intent_model_reads_like_sessions_side_by_side(spark, monkeypatch):
    names = intent.evidence_names()
    # Made-up sessions: those with a cart add mostly buy.
    counts = [F.pmod(F.xxhash64("id", F.lit(n)), F.lit(3)).alias(n) for n in names]
    train = spark.range(600).select(F.concat(F.lit("s"), "id").alias("session_id"), *counts, (F.col("id") % 2 == 0).alias("logged_in"))
    train = train.withColumn("bought", (F.col("n2") > 0) & (F.pmod(F.xxhash64("session_id"), F.lit(10)) > 0))
    real, seen = intent.RandomForestClassifier.fit, []
    monkeypatch.setattr(intent.RandomForestClassifier, "fit", lambda self, data: seen.append(data) or real(self, data))
    scores = [intent.score_intent(intent.fit_intent_model(rows, names, trees=10), train, names).orderBy("session_id").collect() for rows in (train, train.repartition(5))]
    parts = seen[0].select("features").rdd.map(lambda r: r[0].toArray().tolist()).glom().collect()
    assert max(map(len, parts)) > 1 and all(p == sorted(p) for p in parts)
    assert scores[0] == scores[1]
    mean = lambda bought: sum(r.score for r in scores[0] if r.bought == bought) / sum(r.bought == bought for r in scores[0])
    assert mean(True) > mean(False) + 0.5
