"""Personal data in texts: certain matches by format, and further spans by boosted trees.

Generous patterns propose spans, which may overlap: numbers, spelled-out addresses, passwords and keys, bank accounts, names
and streets.  Gradient-boosted trees judge each by its format and the words before it, and those whose calibrated chance to
be personal is high are reported next to the certain matches.  Everything runs inside Spark's own functions.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickweave.sources.store import Workspace

_LOCAL = "[A-Za-z0-9._%+-]"
#: Possessive forms of the formats, which find the same matches in time linear in the text.
FORMATS = {
    "email": rf"(?:(?<!{_LOCAL})|\G){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9]++(?:[\x20-][0-9]++)*+(?<=[0-9][\x20-]?[0-9])",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
_KEY = "(?:password|passwd|pwd|secret|token|key|login)"
#: What may be personal.  The patterns overlap on purpose, and none starts again within a run of characters that it refused.
PROPOSALS = {
    "number": r"[+(]?[0-9]++(?:[\x20().-]{1,2}[0-9]++)++|[0-9]{7,}+",
    "address": r"(?<![A-Za-z0-9_-])[A-Za-z0-9_-]++(?:\x20?[(\[]at[)\]]\x20?|\x20at\x20)[A-Za-z0-9-]++(?:\x20?[(\[]dot[)\]]\x20?|\x20dot\x20)[A-Za-z]++",
    "secret": rf"(?i)(?<=[=:]\x20?[\x22\x27]?)(?<={_KEY}[\x22\x27]?\x20?[=:]\x20?[\x22\x27]?)[^\s\x22\x27<>,;]{{6,}}+",
    "random": r"(?<![A-Za-z0-9_+/=-])(?=[A-Za-z0-9_+/=-]{20})(?=[A-Za-z_+/=-]*+[0-9])(?=[0-9_+/=-]*+[A-Za-z])[A-Za-z0-9_+/=-]++",
    "account": r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){3,7}+(?:\x20?[A-Z0-9]{1,3})?+(?![A-Za-z0-9])",
    "person": r"(?=\p{Lu})(?<=\b(?:Mr|Mrs|Ms|Dr|[Nn]ame)[.:]?\x20(?:is\x20)?)\p{Lu}\p{Ll}++(?:\x20\p{Lu}\p{Ll}++){0,2}+",
    "street": r"(?<![0-9])[0-9]{1,5}+\x20(?:\p{Lu}\p{Ll}++\x20){1,3}(?:Street|St|Road|Rd|Avenue|Ave|Lane|Drive)\b",
}
#: What a text must hold to have a span of a kind at all; looking for it is much quicker than for the pattern.
NEEDED = {"email": "@", "phone": "+", "address": "dot"}
#: What the words before a span may say about it.
CUES = {
    "call": r"(?i)(phone|tel|call|mobile|fax|reach me (on|at))\W*$",
    "identity": r"(?i)(ssn|passport|security|account|iban|licen[cs]e)( number| no)?\W*$",
    "birth": r"(?i)(born|birth|dob)( on)?\W*$",
    "mail": r"(?i)(mail|write|contact)( to| me)?\W*$",
    "key": rf"(?i){_KEY}\W{{0,5}}$",
    "digest": r"(?i)(commit|revision|sha\d*|md5|hash|checksum|digest|build)\W*$",
    "thing": r"(?i)(file|host|product|brand|domain|class|function|place)\W?name\W*(is\W*)?$",
    "plain": r"(?i)\b(version|order|page|total|price|date|no|in|of|the|from)\W*$",
}
COUNTS = {"digits": "0-9", "upper": r"\p{Lu}", "lower": r"\p{Ll}", "dots": ".", "dashes": r"\-", "slashes": "/_", "brackets": "()", "plus": "+", "spaces": r"\x20"}
FEATURES = [*COUNTS, "length", "groups", "turns", "entropy", "at", *CUES]

#: Made-up spans to learn from, by what stands before them: # is a digit, ~ a hexadecimal one, * a letter or digit, @ a
#: small letter and ^ a capital one.
PERSONAL = [
    (["call ", "phone: ", "tel ", "reach me on ", "mobile "], ["(###) ###-####", "###-###-####", "###.###.####", "0## ### ####"]),
    (["or ", "and ", ""], ["(###) ###-####", "###-###-####"]),
    (["ssn ", "passport ", "account ", "social security number "], ["###-##-####", "#########"]),
    (["born on ", "date of birth: "], ["19##-0#-1#", "1#.0#.19##"]),
    (["mail ", "write to ", "contact ", "it is "], ["@@@@## at @@@@@ dot com", "@@@@@@ [at] @@@@ [dot] org"]),
    (["password: ", "token = \"", "api_key='", "secret=", "login: "], ["~" * 40, "~" * 32, "*" * 24, "*" * 10, "@@@@@@##", "^@@@@#@@!"]),
    (["use ", "with ", "", "is "], ["*" * 40, "*" * 28]),
    (["iban ", "pay to ", "account: "], ["DE## #### #### #### #### ##", "GB##^^^^##############"]),
    (["Mr. ", "Dr. ", "my name is ", "Name: "], ["^@@@@ ^@@@@@@", "^@@@@@"]),
    (["lives at ", "address: ", ""], ["## ^@@@@@ Street", "### ^@@@ ^@@@@@ Road"]),
]
ORDINARY = [
    (["in ", "version ", "order ", "page ", "total ", "of ", "the ", ""], ["20##-1#-2#", "1#.0#.20##", "#.#.##", "########", "## ### ###", "##-###", "#" * 17, "###.###.###", "#### ####"]),
    (["commit ", "sha256 ", "checksum: ", "revision "], ["~" * 40, "~" * 64]),
    (["see ", "file ", "com/", ""], ["20##/0#/@@@@@-@@@@-@@@@@@@", "@@@@@@_@@@@_@@@@@_####", "@@@@@@@-@@@@@@-@@@@@@@-#"]),
    (["password: ", "token: ", "key: ", "secret = "], ["@@@@@@@", "@@@@@@@@@@", "^@@@@@@"]),
    (["file name: ", "product name is ", "brand name: "], ["^@@@@ ^@@@@@@", "^@@@@@"]),
]


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often and deep ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def _running_totals(values: Column, block: int = 128) -> Column:
    """Sums of an array of integers up to each place.

    A list grows by copying, so totals are taken within blocks first and then moved by what lies before each block.
    """
    none = F.array().cast("array<int>")

    def totals(numbers: Column) -> Column:
        add = lambda s, x: F.struct((s["sum"] + x).alias("sum"), F.concat(s["all"], F.array(s["sum"] + x)).alias("all"))
        return F.aggregate(numbers, F.struct(F.lit(0).alias("sum"), none.alias("all")), add, lambda s: s["all"])

    def joined(blocks: Column) -> Column:
        before = F.concat(F.array(F.lit(0)), totals(F.transform(blocks, lambda b: F.coalesce(F.array_max(b), F.lit(0)))))
        return F.flatten(F.zip_with(blocks, F.slice(before, F.lit(1), F.size(blocks)), lambda b, start: F.transform(b, lambda x: x + start)))

    starts = lambda v: F.sequence(F.lit(1), F.size(v) + 1, F.lit(block))
    return _with(values, lambda v: _with(F.transform(starts(v), lambda i: totals(F.slice(v, i, F.lit(block)))), joined))


def spans(text: Column, pattern: str, kind: str) -> Column:
    """Every leftmost match, with its start and end in characters and up to 20 characters before it."""
    found, between = F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.split(text, pattern, -1)
    none = F.array().cast("array<struct<kind:string,start:int,end:int,found:string,before:string>>")

    def span(pair: Column, end: Column) -> Column:
        return F.struct(F.lit(kind).alias("kind"), (end - F.length(pair["found"])).alias("start"), end.alias("end"), pair["found"].alias("found"), F.right(pair["gap"], F.lit(20)).alias("before"))

    pairs = _with(found, lambda all_: F.zip_with(F.slice(between, F.lit(1), F.size(all_)), all_, lambda g, f: F.struct(g.alias("gap"), f.alias("found"))))
    placed = _with(pairs, lambda p: F.zip_with(p, _running_totals(F.transform(p, lambda x: F.length(x["gap"]) + F.length(x["found"]))), span))
    return F.when(F.contains(text, F.lit(NEEDED.get(kind, ""))) & text.rlike(pattern), placed).otherwise(none)


def _luhn(digits: Column) -> Column:
    """Whether a string of digits has a valid check digit."""
    def term(i: Column) -> Column:
        d = F.substring(F.reverse(digits), i, F.lit(1)).cast("int") * F.when(i % 2 == 0, 2).otherwise(1)
        return F.when(d > 9, d - 9).otherwise(d)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), lambda total, i: total + term(i)) % 10 == 0


def _holds(kind: str, found: Column) -> Column:
    digits = F.regexp_replace(found, "[^0-9]", "")
    if kind == "ip":
        part = lambda p: F.regexp_replace(p, "^0+", "")
        return F.forall(F.split(found, r"\."), lambda p: (F.length(part(p)) <= 3) & (F.concat(F.lit("0"), F.substring(part(p), 1, 3)).cast("int") <= 255))
    if kind == "card":
        return F.when(F.length(digits).between(13, 19), _luhn(digits)).otherwise(False)
    return F.length(digits).between(9, 15) if kind == "phone" else F.lit(True)


def certain_spans(text: Column) -> dict[str, Column]:
    """The spans of each kind whose format leaves no doubt."""
    sure = lambda kind: F.filter(spans(text, FORMATS[kind], kind), lambda s: _holds(kind, s["found"]))
    return {kind: sure(kind) for kind in FORMATS}


def with_features(rows: DataFrame) -> DataFrame:
    """Add FEATURES of the columns ``found`` and ``before``."""
    found, length = F.col("found"), F.length("found")
    count = lambda pattern: F.length(F.regexp_replace(found, f"[^{pattern}]", ""))
    share = lambda c: (length - F.length(F.replace(found, c, F.lit("")))) / length
    entropy = F.aggregate(F.array_distinct(F.split(found, "")), F.lit(0.0), lambda total, c: total - F.when(c == "", 0.0).otherwise(share(c) * F.log2(share(c))))
    turns = F.regexp_count(found, F.lit("(?<=[0-9])(?=[A-Za-z])|(?<=[A-Za-z])(?=[0-9])"))
    numbers = {name: count(pattern) for name, pattern in COUNTS.items()} | {"length": length, "groups": F.size(F.split(found, "[^0-9]+")), "turns": turns, "entropy": entropy, "at": found.rlike("(?i)\\bat\\b")}
    cues = {name: F.col("before").rlike(cue) for name, cue in CUES.items()}
    return rows.withColumns({name: value.cast("double") for name, value in (numbers | cues).items()})


def labelled_spans(spark: SparkSession, personal: list[tuple[list[str], list[str]]] = PERSONAL, ordinary: list[tuple[list[str], list[str]]] = ORDINARY, each: int = 40) -> DataFrame:
    """Made-up spans with what stands before them and a label, 1 for personal: ``each`` for every way to write one."""
    forms = [(before, form, label) for label, ways in ((1.0, personal), (0.0, ordinary)) for befores, written in ways for before in befores for form in written]
    rows = spark.createDataFrame(forms, "before string, form string, label double").coalesce(1).withColumn("copy", F.explode(F.sequence(F.lit(1), F.lit(each))))
    small, digits = "abcdefghijklmnopqrstuvwxyz", "0123456789"
    letters = {"#": digits, "~": digits + "abcdef", "*": small + small.upper() + digits, "@": small, "^": small.upper()}

    def fill(c: Column, i: Column) -> Column:
        drawn = F.xxhash64("before", "form", "copy", i)
        filled = c
        for sign, among in letters.items():
            filled = F.when(c == sign, F.substring(F.lit(among), F.pmod(drawn, F.lit(len(among))).cast("int") + 1, F.lit(1))).otherwise(filled)
        return filled

    found = F.array_join(F.transform(F.split("form", ""), fill), "")
    return rows.select(F.xxhash64("before", "form", "copy").alias("id"), "before", found.alias("found"), "label")


@dataclass(frozen=True)
class SpanModel:
    """Boosted trees, and a monotone curve from their scores to the share of such spans that are personal."""

    trees: PipelineModel
    curve: IsotonicRegressionModel
    least: float

    def score(self, rows: DataFrame) -> DataFrame:
        """Add ``chance``, from 0 to 1, to rows with ``found`` and ``before``; spans of ``least`` and more are reported."""
        return self.curve.transform(_scored(self.trees, rows)).drop("score")


def _scored(trees: PipelineModel, rows: DataFrame) -> DataFrame:
    scored = trees.transform(with_features(rows)).withColumn("score", vector_to_array("probability")[1])
    return scored.drop("features", "rawPrediction", "probability", "prediction", *FEATURES)


def fit_spans(labelled: DataFrame, least: float = 0.9) -> SpanModel:
    """Fit boosted trees on three quarters of the rows and calibrate their scores on the others.

    ``labelled`` has id, found, before and label; training holds it in memory, so give a bounded sample.
    """
    held = F.pmod(F.xxhash64("id", F.lit("held")), F.lit(4)) == 0
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    trees = GBTClassifier(maxIter=10, maxDepth=4, seed=7).fit(assembler.transform(with_features(labelled.where(~held))))
    trees = PipelineModel([assembler, trees])
    curve = IsotonicRegression(featuresCol="score", labelCol="label", predictionCol="chance").fit(_scored(trees, labelled.where(held)))
    return SpanModel(trees, curve, least)


def find_personal_data(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Spans of personal data in each document.

    Returns doc_id, an array column of certain spans for each kind of FORMATS, and ``more``, the spans that the model
    adds and that no certain one overlaps; these may overlap each other.  A span has kind, start, end (exclusive, in
    characters), found and before.  A NULL or empty text has none.  Rows that share an id are judged one by one.  Only
    doc_id and text of ``docs`` are read, once.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    maybe = F.concat(*(spans(F.col("text"), p, k) for k, p in PROPOSALS.items())).alias("maybe")
    found = docs.select("doc_id", text.alias("text")).select("doc_id", F.monotonically_increasing_id().alias("row"), *(c.alias(k) for k, c in certain_spans(F.col("text")).items()), maybe)
    found = Workspace(docs.sparkSession, "personal-data").save(found, "spans")  # also keeps ``row`` as it is
    # In the order of where certain spans start and others end, one that overlaps comes after a certain span that ends behind its start.
    event = lambda at, sure: lambda s: F.struct(s[at].alias("at"), F.lit(sure).alias("sure"), s.alias("span"))
    events = found.select("row", F.inline(F.concat(F.transform(F.concat(*FORMATS), event("start", True)), F.transform("maybe", event("end", False)))))
    so_far = Window.partitionBy("row").orderBy("at", "sure").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    free = events.withColumn("taken", F.max(F.when(F.col("sure"), F.col("span.end"))).over(so_far)).where("not sure and coalesce(taken, 0) <= span.start")
    asked = free.select("row", "span", "span.found", "span.before")
    chosen = model.score(asked).where(F.col("chance") >= model.least).groupBy("row").agg(F.array_sort(F.collect_list("span")).alias("more"))
    return found.join(chosen, "row", "left").select("doc_id", *FORMATS, F.coalesce("more", F.slice("maybe", 1, 0)).alias("more"))
