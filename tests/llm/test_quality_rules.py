"""The learner of quality rules on planted rules, and its verdicts against the same rules in plain Python."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickweave.llm.quality import FEATURES, Condition, fit_rules, keeps, learn_rules, score_quality


def table(n, seed):
    rows = np.random.default_rng(seed).random((n, len(FEATURES)))
    symbols, letters, repeats = (rows[:, FEATURES.index(f)] for f in ("symbol_share", "letter_share", "repeat_share"))
    return rows, (symbols > 0.8) | ((letters < 0.3) & (repeats > 0.5))


def failed(rules, rows):
    return np.any([np.all([c.holds(rows) for c in rule], axis=0) for rule in rules], axis=0)


def test_planted_rules_are_learnt():
    rules = learn_rules(*table(3000, 1), precision=0.9)
    rows, bad = table(3000, 2)
    found = failed(rules, rows)
    assert (found & bad).sum() >= 0.9 * bad.sum()
    assert (found & ~bad).sum() <= 0.05 * (~bad).sum()


def test_the_expression_equals_the_rules(spark):
    rules = [(Condition("symbol_share", True, 0.8),), (Condition("letter_share", False, 0.3), Condition("repeat_share", True, 0.5))]
    rows, bad = table(200, 3)
    df = spark.createDataFrame([(i, *map(float, r)) for i, r in enumerate(rows)], ["i", *FEATURES])
    assert [r[0] for r in df.orderBy("i").select(keeps(rules)).collect()] == (~bad).tolist()
    assert df.where(keeps([])).count() == 200


@pytest.mark.parametrize("bad", [0.0, 1.0])
def test_no_rule_from_labels_of_one_class_or_noise(bad):
    rows, _ = table(300, 4)
    assert learn_rules(rows, np.full(300, bool(bad))) == []
    assert learn_rules(rows, np.random.default_rng(5).random(300) < 0.5) == []
    assert learn_rules(rows[:0], np.zeros(0, bool)) == []


def test_documents_like_bad_ones_fail(spark):
    # Made-up texts: the bad ones are full of signs.
    text = F.when(F.col("doc_id") % 3 == 0, F.repeat(F.concat(F.lit("#$ % word"), F.col("doc_id"), F.lit(" ")), 1)).otherwise("plain ")
    words = F.array_join(F.transform(F.sequence(F.lit(1), F.lit(70)), lambda i: F.concat(text, i.cast("string"))), " ")
    docs = spark.range(600).select(F.col("id").alias("doc_id")).withColumn("text", words)
    labels = docs.where("doc_id < 400").select("doc_id", F.when(F.col("doc_id") % 3 == 0, 0).otherwise(1).alias("quality"))
    rules = fit_rules(docs, labels)
    verdicts = score_quality(docs.where("doc_id >= 400"), rules).select("doc_id", "kept").collect()
    assert len(verdicts) == 200 and all(r["kept"] == (r["doc_id"] % 3 != 0) for r in verdicts)
    assert fit_rules(docs, labels.limit(0)) == []
