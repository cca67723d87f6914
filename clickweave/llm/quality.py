"""Quality rules: fixed limits on text statistics, and a decision list learnt from labelled documents.

The list is learnt by sequential covering: each rule is grown condition by condition on one part of the labelled rows,
pruned on the other, and kept only if it is precise there; the rows it covers are then set aside.  The result is an
ordered CASE expression over the statistics, so applying it costs next to nothing and anyone can read it.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_distinct", "n_letters"]


def _repeated(words: list[bytes]) -> int:
    """Words that lie in a window of three words found at least twice."""
    windows = list(zip(words, words[1:], words[2:], strict=False))
    seen = Counter(windows)
    total = end = 0
    if len(seen) < len(windows):
        for i, window in enumerate(windows):
            if seen[window] > 1:
                total += i + 3 - max(i, end)
                end = i + 3
    return total


def text_counts(text: str | None) -> tuple[int, ...]:
    """The values of COUNTS for a text; all 0 for a missing one."""
    text = text or ""
    data = text.encode()
    words = data.split()  # bytes split at ASCII white space only
    lines = [line for line in data.split(b"\n") if line.strip()]
    return (
        len(words),
        len(text) - sum(map(text.count, " \t\n\v\f\r")),
        sum(map(text.count, "#*$%&|<>")),
        len(lines) - len(set(lines)),
        _repeated(words),
        len(lines),
        len(set(words)),
        len(text) - len(data.translate(None, _LETTERS).decode(errors="ignore")),
    )


_LETTERS = bytes(range(65, 91)) + bytes(range(97, 123))


@F.arrow_udf(StructType([StructField(c, LongType()) for c in COUNTS]))
def count_text(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """A struct of COUNTS for each whole text."""
    for batch in texts:
        rows = [text_counts(t.as_py()) for t in batch]
        columns = zip(*rows, strict=True) if rows else ([] for _ in COUNTS)
        yield pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], COUNTS)


def with_shares(df: DataFrame) -> DataFrame:
    """Add the ratios that rules may test; 0 where there is nothing to divide by."""
    share = lambda a, b: F.coalesce(F.try_divide(F.col(a).cast("double"), F.col(b)), F.lit(0.0))
    pairs = {
        "word_length": ("word_chars", "n_words"),
        "symbol_share": ("n_symbols", "n_words"),
        "dup_line_share": ("n_dup_lines", "n_lines"),
        "repeat_share": ("n_repeat_words", "n_words"),
        "distinct_share": ("n_distinct", "n_words"),
        "letter_share": ("n_letters", "word_chars"),
    }
    return df.withColumns({name: share(*pair) for name, pair in pairs.items()})


FEATURES = ["n_words", "word_length", "symbol_share", "dup_line_share", "repeat_share", "distinct_share", "letter_share"]


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    limit: float

    def column(self) -> Column:
        return F.col(self.feature) > self.limit if self.above else F.col(self.feature) <= self.limit

    def holds(self, rows: np.ndarray) -> np.ndarray:
        values = rows[:, FEATURES.index(self.feature)]
        return values > self.limit if self.above else values <= self.limit


Rule = tuple[Condition, ...]


def _covered(rule: Rule, rows: np.ndarray) -> np.ndarray:
    return reduce(np.logical_and, (c.holds(rows) for c in rule), np.ones(len(rows), bool))


def _grow(rows: np.ndarray, bad: np.ndarray, most: int) -> Rule:
    """Add the condition with the largest information gain until only bad rows are covered."""
    rule, inside = (), np.ones(len(rows), bool)
    while len(rule) < most and not bad[inside].all():
        before, best, gain = np.log2(bad[inside].mean()), None, 1e-9
        for i, feature in enumerate(FEATURES):
            for limit in np.unique(np.quantile(rows[inside, i], np.linspace(0, 1, 41))):
                for above in (True, False):
                    condition = Condition(feature, above, float(limit))
                    covered = inside & condition.holds(rows)
                    hits = int(bad[covered].sum())
                    if hits and (g := hits * (np.log2(hits / covered.sum()) - before)) > gain:
                        best, gain = condition, g
        if best is None:
            break
        rule, inside = (*rule, best), inside & best.holds(rows)
    return rule


def learn_rules(rows: np.ndarray, bad: np.ndarray, precision: float = 0.98, most_rules: int = 8, most_conditions: int = 3) -> list[Rule]:
    """Rules that pick out bad rows, in order; none if no rule is precise enough on the rows kept for pruning."""
    held = np.arange(len(rows)) % 3 == 0
    rules: list[Rule] = []
    left = np.ones(len(rows), bool)
    while len(rules) < most_rules and bad[left & ~held].any() and not bad[left & ~held].all():
        rule = _grow(rows[left & ~held], bad[left & ~held], most_conditions)
        test, truth = rows[left & held], bad[left & held]

        def worth(r: Rule, test=test, truth=truth) -> float:
            hit = truth[_covered(r, test)]
            return (2 * hit.sum() - len(hit)) / max(1, len(hit))

        while len(rule) > 1 and worth(rule[:-1]) >= worth(rule):
            rule = rule[:-1]
        hit = truth[_covered(rule, test)] if rule else np.empty(0, bool)
        if len(hit) < 5 or hit.mean() < precision:
            break
        rules.append(rule)
        left &= ~_covered(rule, rows)
    return rules


def keeps(rules: list[Rule]) -> Column:
    """An ordered CASE expression: false at the first rule that holds, else true."""
    out = None
    for rule in rules:
        condition = reduce(lambda a, b: a & b, (c.column() for c in rule))
        out = F.when(condition, False) if out is None else out.when(condition, False)
    return F.lit(True) if out is None else out.otherwise(True)


def fit_rules(docs: DataFrame, labels: DataFrame, most_rows: int = 5_000) -> list[Rule]:
    """Learn rules from at most ``most_rows`` labelled documents, picked by a hash of their id.

    ``labels`` has doc_id and quality (1 good, 0 bad); rows with a NULL in either are left out.
    """
    known = labels.where("doc_id is not null and quality is not null").select("doc_id", (F.col("quality") == 0).alias("bad"))
    sample = known.orderBy(F.xxhash64("doc_id"), "doc_id", "bad").limit(most_rows)
    texts = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")  # most_rows bounds the size
    stats = with_shares(texts.select("doc_id", "bad", count_text("text").alias("c")).select("doc_id", "bad", "c.*"))
    rows = sorted(stats.select("doc_id", "bad", *FEATURES).collect())
    return learn_rules(np.array([r[2:] for r in rows], float).reshape(-1, len(FEATURES)), np.array([r[1] for r in rows], bool))


def score_quality(docs: DataFrame, rules: list[Rule]) -> DataFrame:
    """Statistics and verdict for each document; one without text fails.

    ``base_failed``: under 50 words, or more than half of the words in repeated windows.  ``kept``: not so, and no
    learnt rule holds.  Only doc_id and text of ``docs`` are read.
    """
    stats = with_shares(docs.select("doc_id", count_text("text").alias("c")).select("doc_id", "c.*"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return stats.withColumn("base_failed", failed).withColumn("kept", ~failed & keeps(rules))
