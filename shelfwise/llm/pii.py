"""Personal data in text: strict patterns, and boosted trees over a wider set of candidates.

Four strict patterns with checks find e-mail addresses, IP addresses, card numbers and phone
numbers. Beside them, looser generators propose overlapping candidates: addresses written with "at"
and "dot", numbers without a country code. Gradient-boosted trees learn, from the strict finds among
all candidates, which format and surroundings personal data has; words that stand beside
strict finds or beside other candidates count for or against it. The trees see all candidates
in one plain form without the signs that strict patterns need, so a candidate can score as high as a
strict find. It is added where its score reaches that of nearly all strict finds of its kind, measured
on texts that the trees did not see.
All of it runs as column expressions; the trees, once trained, are one of them.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce
from math import log

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.session import materialize

KINDS = ("email", "ip", "card", "phone")

# Java patterns; possessive repetition keeps long runs linear, and \G or a look-behind starts a match
# only where a run of its first characters starts.
STRICT = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){15,18}+(?![ -]?[0-9])",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
LOOSE = {
    "email": r"(?i)(?<![a-z0-9._%+-])[a-z0-9._%+-]++(?:@|\s?[\[(]at[\])]\s?|\sat\s)[a-z0-9-]++"
             r"(?:(?:\.|\s?[\[(]dot[\])]\s?|\sdot\s)[a-z0-9-]++)++",
    "ip": r"(?<![0-9.])[0-9]{1,3}+(?:\s?\.\s?[0-9]{1,3}+){3}(?![0-9.])",
    "card": r"(?<![0-9])[0-9](?:[ ._-]?[0-9]){12,18}+(?![0-9])",
    "phone": r"(?<![0-9])[+(]?[0-9](?:[ ().-]{0,2}[0-9]){6,14}+(?![0-9])",
}
HINTS = {"email": "mail|contact|write", "ip": r"\bip\b|server|host", "card": "card|visa|credit",
         "phone": "tel|phone|call|fax|mobile"}

TREES = 8
DEPTH = 3
STRICT_SHARE = 0.95
CONTEXT = 24
WORDS = 200
LEAST_WORDS = 10

_SPANS = "array<struct<start:int,end:int,found:string>>"


@dataclass(frozen=True)
class CandidateModel:
    """Boosted trees as (weight, tree) pairs, a tree being a number or (feature, threshold, left,
    right), and the least score per kind; kinds without one add nothing. `words` has the weight of each
    telling word beside a candidate."""

    trees: tuple
    thresholds: dict[str, float]
    words: dict[str, float] = field(default_factory=dict)


def _spans(text: Column, pattern: str) -> Column:
    """start, end (characters) and text of every match, in order."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.slice(F.split(text, pattern, -1), F.lit(1), F.size(found))
    sizes = F.zip_with(gaps, found, lambda gap, match: F.struct(
        F.length(gap).alias("gap"), match.alias("found")))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(_SPANS).alias("spans"))

    def place(done: Column, match: Column) -> Column:
        begin = done["at"] + match["gap"]
        end = begin + F.length(match["found"])
        return F.struct(end.alias("at"), F.concat(done["spans"], F.array(F.struct(
            begin.alias("start"), end.alias("end"), match["found"].alias("found")))).alias("spans"))

    return F.aggregate(sizes, start, place, lambda done: done["spans"])


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _valid(kind: str, found: Column) -> Column:
    if kind == "ip":
        part = "^0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"
        return F.forall(F.split(found, r"\."), lambda p: p.rlike(part))
    if kind == "card":
        return F.call_function("luhn_check", _digits(found))
    if kind == "phone":
        return F.length(_digits(found)).between(8, 15)
    return F.lit(True)


def _of_kinds(text: Column, patterns: dict[str, str], keep) -> Column:
    """All matches of all kinds, by kind in the order of `KINDS`, then by start."""
    mark = {"email": r"@|(?i:\bat\b)"}

    def of_kind(kind: str) -> Column:
        spans = F.when(text.rlike(mark.get(kind, "[0-9]")), _spans(text, patterns[kind]))
        kept = F.filter(spans, lambda s: keep(kind, s["found"]))
        return F.transform(F.coalesce(kept, F.array().cast(_SPANS)), lambda s: F.struct(
            F.lit(kind).alias("kind"), s["start"].alias("start"), s["end"].alias("end"),
            s["found"].alias("found")))

    return F.concat(*map(of_kind, KINDS))


def _overlap(a: Column, b: Column) -> Column:
    return (a["start"] < b["end"]) & (b["start"] < a["end"])


def _plain(candidate: Column) -> Column:
    """A candidate's text in the form that it shares with those the strict patterns can't find:
    addresses with "at" and "dot" as signs, phone numbers without a country code."""
    found, kind = candidate["found"], candidate["kind"]
    address = F.regexp_replace(F.regexp_replace(
        found, r"(?i)\s?[\[(]at[\])]\s?|\sat\s", "@"), r"(?i)\s?[\[(]dot[\])]\s?|\sdot\s", ".")
    number = F.regexp_replace(found, r"^\+(?:[0-9]{1,3}(?=[ ().-])[ .-]*|[0-9])", "")
    return F.when(kind == "email", address).when(kind == "phone", number).otherwise(found)


def _features(text: Column, candidate: Column) -> dict[str, Column]:
    """Format and surroundings of a candidate in plain form."""
    found, kind = candidate["found"], candidate["kind"]
    length = F.length(found)
    before = F.lower(F.substring(text, F.greatest(candidate["start"] - CONTEXT + 1, F.lit(1)),
                                 F.least(candidate["start"], F.lit(CONTEXT))))
    after = F.substring(text, candidate["end"] + 1, F.lit(1))
    hint = reduce(lambda others, k: others.when(kind == k, before.rlike(HINTS[k])),
                  KINDS[1:], F.when(kind == KINDS[0], before.rlike(HINTS[KINDS[0]])))
    values = {
        "kind": F.array_position(F.lit(list(KINDS)), kind), "length": length,
        "digits": F.length(_digits(found)), "signs": F.length(F.regexp_replace(found, "[A-Za-z0-9]", "")),
        "dots": F.length(F.regexp_replace(found, "[^.]", "")),
        "spaces": F.length(F.regexp_replace(found, r"\S", "")),
        "bracket": F.contains(found, F.lit("(")), "hint": hint,
        "joined_before": before.rlike(r"[\p{L}0-9_=\"'/.-]$"), "joined_after": after.rlike(r"[\p{L}0-9_\"'/-]"),
    }
    return {name: value.cast("double") for name, value in values.items()}


FEATURES = ("kind", "length", "digits", "signs", "dots", "spaces", "bracket", "hint",
            "joined_before", "joined_after", "words")


def _around(text: Column, candidate: Column) -> Column:
    """The two words before and behind a candidate, marked with its kind and their side."""
    start, end = candidate["start"], candidate["end"]
    words = lambda part: F.regexp_extract_all(F.lower(part), F.lit(r"\p{L}{2,}"), F.lit(0))
    before = F.substring(text, F.greatest(start - CONTEXT + 1, F.lit(1)), F.least(start, F.lit(CONTEXT)))
    sides = {"<": F.reverse(words(before)), ">": words(F.substring(text, end + 1, F.lit(CONTEXT)))}
    return F.array_distinct(F.concat(*[
        F.transform(F.slice(nearest, 1, 2),
                    lambda word, side=side: F.concat(candidate["kind"], F.lit(side), word))
        for side, nearest in sides.items()]))


def _word_weight(around: Column, weights: dict[str, float]) -> Column:
    if not weights:
        return F.lit(0.0)
    known = F.create_map(*[F.lit(x) for pair in weights.items() for x in pair])
    return F.aggregate(around, F.lit(0.0), lambda total, word: total + F.coalesce(
        F.try_element_at(known, word), F.lit(0.0)))


def _learn_words(rows: DataFrame) -> dict[str, float]:
    """How much more often each of the `WORDS` most frequent words stands beside strict finds than beside
    other candidates of the kind, as a logarithm. `rows` has label, of (the kind) and around."""
    totals = {r["of"]: (r["strict"], r["all"]) for r in rows.groupBy("of").agg(
        F.sum("label").alias("strict"), F.count(F.lit(1)).alias("all")).collect()}
    counts = rows.select("label", "of", F.explode("around").alias("word")).groupBy("of", "word").agg(
        F.sum("label").alias("strict"), F.count(F.lit(1)).alias("all")).where(
        F.col("all") >= LEAST_WORDS).orderBy(F.desc("all"), "word").limit(WORDS).collect()
    weights = {}
    for r in counts:
        strict, every = totals[r["of"]]
        weights[r["word"]] = round(log((r["strict"] + 1) / (strict + 2)) - log(
            (r["all"] - r["strict"] + 1) / (every - strict + 2)), 6)
    return weights


def _tree(node) -> float | tuple:
    if node.getClass().getSimpleName() == "LeafNode":
        return node.prediction()
    split = node.split()
    return FEATURES[split.featureIndex()], split.threshold(), _tree(node.leftChild()), _tree(
        node.rightChild())


def _tree_value(tree: float | tuple, features: dict[str, Column]) -> Column:
    if isinstance(tree, float):
        return F.lit(tree)
    name, threshold, left, right = tree
    return F.when(features[name] <= threshold, _tree_value(left, features)).otherwise(
        _tree_value(right, features))


def _score(trees: tuple, features: dict[str, Column]) -> Column:
    return F.round(sum(weight * _tree_value(tree, features) for weight, tree in trees), 6)


def _read(docs: DataFrame, text: str) -> DataFrame:
    """Add _text, _strict and _loose: the text, its strict finds and its candidates in plain form."""
    value = F.coalesce(F.col(text), F.lit(""))
    # Format and surroundings can't tell a card number from one whose check digit is wrong.
    possible = lambda kind, found: _valid(kind, found) if kind == "card" else F.lit(True)
    return docs.withColumn("_text", value).withColumn(
        "_strict", _of_kinds(F.col("_text"), STRICT, _valid)).withColumn(
        "_loose", F.transform(_of_kinds(F.col("_text"), LOOSE, possible),
                              lambda c: c.withField("found", _plain(c))))


def learn(docs: DataFrame, text: str = "text") -> CandidateModel:
    """Train on the candidates of two thirds of all texts and calibrate on those of the others.

    Candidates over a strict find of another kind are never added and teach nothing. Without both
    strict finds and other candidates, the model adds nothing.
    """
    found = _read(docs.select(F.col(text).alias("text")), "text").where(F.size("_loose") > 0).select(
        "_text", "_strict", F.explode("_loose").alias("c"))
    strict = F.exists("_strict", lambda s: (s["kind"] == F.col("c.kind")) & _overlap(s, F.col("c")))
    free = ~F.exists("_strict", lambda s: _overlap(s, F.col("c")))
    rows = materialize(found.where(strict | free).select(
        strict.cast("double").alias("label"), F.col("c.kind").alias("of"),
        (F.pmod(F.xxhash64("_text", F.lit("calibration")), F.lit(3)) == 0).alias("held_out"),
        _around(F.col("_text"), F.col("c")).alias("around"),
        *[F.coalesce(v, F.lit(0.0)).alias(n) for n, v in _features(F.col("_text"), F.col("c")).items()]
    ), "candidates")
    if rows.where("NOT held_out").select("label").distinct().count() < 2:
        return CandidateModel((), {})
    words = _learn_words(rows.where("NOT held_out"))
    rows = rows.withColumn("words", _word_weight(F.col("around"), words))
    # Candidates that look the same are one row with their number as its weight.
    alike = materialize(rows.where("NOT held_out").groupBy("label", *FEATURES).agg(
        F.count(F.lit(1)).cast("double").alias("weight")), "candidate_forms")
    vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(alike)
    fitted = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, seed=7, labelCol="label",
                           weightCol="weight").fit(vectors.select("label", "features", "weight"))
    trees = tuple((float(w), _tree(t._java_obj.rootNode()))
                  for w, t in zip(fitted.treeWeights, fitted.trees))
    scored = rows.where("held_out").withColumn("score", _score(trees, {n: F.col(n) for n in FEATURES}))
    counts = scored.where("label = 1").groupBy("of", "score").count().collect()
    thresholds = {}
    for kind in KINDS:
        finds = sorted(((r["score"], r["count"]) for r in counts if r["of"] == kind), reverse=True)
        reached = 0
        for score, n in finds:
            if reached < STRICT_SHARE * sum(n for _, n in finds):
                thresholds[kind] = score
            reached += n
    return CandidateModel(trees, thresholds, words)


def find_personal_data(docs: DataFrame, model: CandidateModel, text: str = "text") -> DataFrame:
    """Add strict_spans and added_spans to every row: arrays of kind, start, end (characters).

    Both are ordered by kind, then start. Added spans overlap no strict one and no better candidate.
    Null and empty texts have none; all rows and other columns are kept.
    """
    read = _read(docs, text)
    free = F.filter("_loose", lambda c: ~F.exists("_strict", lambda s: _overlap(s, c)))
    passing = F.array().cast("array<struct<kind:string,start:int,end:int,score:double>>")
    if model.thresholds:
        least = F.create_map(*[F.lit(x) for pair in model.thresholds.items() for x in pair])
        described = F.transform(free, lambda c: F.struct(
            c.alias("c"), _word_weight(_around(F.col("_text"), c), model.words).alias("words"),
            *[v.alias(n) for n, v in _features(F.col("_text"), c).items()]))
        scored = F.transform(described, lambda d: F.struct(
            *[d["c"][n].alias(n) for n in ("kind", "start", "end")],
            _score(model.trees, {n: d[n] for n in FEATURES}).alias("score")))
        passing = F.filter(scored, lambda c: c["score"] >= least[c["kind"]])
    better = lambda a, b: (a["score"] > b["score"]) | (
        (a["score"] == b["score"]) & (F.struct(a["start"], a["kind"]) < F.struct(b["start"], b["kind"])))
    place = lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"))
    return read.withColumn("_passing", passing).withColumn(
        "strict_spans", F.transform("_strict", place)).withColumn(
        "added_spans", F.transform(F.filter("_passing", lambda c: ~F.exists(
            "_passing", lambda o: _overlap(o, c) & better(o, c))), place)
    ).drop("_text", "_strict", "_loose", "_passing")


def redact(text: Column, spans: Column) -> Column:
    """`text` with every span replaced by its kind in brackets; of overlapping spans the first."""
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(
        s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def replace(done: Column, span: Column) -> Column:
        between = F.substring(text, done["at"] + 1, span["start"] - done["at"])
        added = F.concat(done["out"], between, F.lit("["), F.upper(span["kind"]), F.lit("]"))
        return F.when(span["start"] < done["at"], F.struct(
            F.greatest(done["at"], span["end"]).alias("at"), done["out"].alias("out"))
        ).otherwise(F.struct(span["end"].alias("at"), added.alias("out")))

    rest = lambda done: F.concat(done["out"], F.substring(text, done["at"] + 1, F.length(text)))
    return F.when(F.size(spans) > 0, F.aggregate(ordered, start, replace, rest)).otherwise(text)
