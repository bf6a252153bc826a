"""Toxicity by multiple-instance learning: document labels teach a model of sentences.

A document is a bag of sentences. Each sentence gets a probability from the words in it, and the
document's is their noisy-or: one toxic sentence is enough. Only documents are labelled, and the
gradient of the noisy-or hands each label to the sentences that explain it. The trained model then
says which sentences offend.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.chunks import ChunkCache, each_text
from shelfwise.session import materialize

GROUP_DOCUMENTS = 8_000
COUNTED_AT_ONCE = 200_000
FEATURES = 2_000
LEAST_DOCUMENTS = 5
MARGIN = 14.0
STEPS = 300
STEMS = (4, 5, 6, 7)
WORDS_KEPT = 50_000
KEY_BITS = 1 << 24

_SENTENCE = re.compile(r"[^.!?\n]+[.!?\n]*")
_WORD = re.compile(r"[^\W\d_]+")
_SCORED = "struct<score:double,sentences:array<struct<start:int,end:int,score:double>>>"


def features(word: str) -> tuple[str, ...]:
    """The word itself and its beginnings, marked as such, which inflected forms share."""
    return word, *(word[:n] + "-" for n in STEMS if len(word) >= n)


class SentenceModel:
    """Log-odds of a sentence: `bias` plus the weights of the features of its distinct words.

    Sentences without a weighted feature say nothing about the document and score 0.
    """

    def __init__(self, bias: float, weights: dict[str, float]):
        self.bias, self.weights = bias, weights
        self._words = ChunkCache(self._weigh, WORDS_KEPT)

    def __reduce__(self):
        return SentenceModel, (self.bias, self.weights)

    def _weigh(self, word: str) -> float:
        return math.fsum(self.weights.get(f, 0.0) for f in features(word))

    def score(self, text: str) -> tuple[float, list[dict]]:
        """The document's probability, and start, end (characters) and score of each sentence that
        has a weighted feature. A text without any scores 0."""
        weigh, found, clean = self._words.__getitem__, [], 0.0
        for sentence in _SENTENCE.finditer(text):
            weight = sum(map(weigh, set(_WORD.findall(sentence.group().lower()))))
            if weight:
                odds = self.bias + weight
                score = 1 / (1 + math.exp(-max(-30.0, min(30.0, odds))))
                clean += math.log1p(-min(score, 1 - 1e-12))
                found.append({"start": sentence.start(), "end": sentence.end(), "score": score})
        return -math.expm1(clean), found


def _all_features(text: str) -> set[str]:
    return {f for word in set(_WORD.findall(text.lower())) for f in features(word)}


def _evidence(positive: int, total: int, share: float) -> float:
    """Likelihood ratio of a feature's own share of label 1 to the `share` of all documents; 0 for
    features that are not more frequent in documents of label 1."""
    if positive <= total * share:
        return 0.0
    negative = total - positive
    return 2 * (positive * math.log(positive / (total * share)) + (
        negative * math.log(negative / (total - total * share)) if negative else 0))


def _least_evidence(features: int) -> float:
    """More than chance allows among so many features."""
    return 2 * math.log(features + 1) + MARGIN


def _count_features(texts: Iterable[tuple[str, int]]) -> Iterator[tuple[Counter, Counter]]:
    """In how many documents of label 1, and of any, each feature is; in parts of bounded size."""
    toxic, total = Counter(), Counter()
    for text, label in texts:
        found = _all_features(text)
        total.update(found)
        if label:
            toxic.update(found)
        if len(total) > COUNTED_AT_ONCE:
            yield toxic, total
            toxic, total = Counter(), Counter()
    yield toxic, total


def _telling_sentences(text: str, number: dict[str, int]) -> list[list[int]]:
    """The numbers of the telling features in each sentence that has any."""
    found = (number.keys() & _all_features(part) for part in _SENTENCE.findall(text))
    return [sorted(number[f] for f in present) for present in found if present]


def _descend(documents: list[list[list[int]]], labels: list[int], features: int
             ) -> tuple[np.ndarray, np.ndarray]:
    """The weight of every feature, then the bias, and how many sentences speak for each."""
    feature, sentence, document = [], [], []
    for d, sentences in enumerate(documents):
        for present in sentences:
            feature.extend(present)
            sentence.extend([len(document)] * len(present))
            document.append(d)
    feature, sentence, document = (np.array(x, np.int64) for x in (feature, sentence, document))
    weights = np.zeros(features + 1)
    mean, spread = np.zeros_like(weights), np.zeros_like(weights)
    positive = np.array(labels)[document] == 1
    for step in range(1, STEPS + 1):
        odds = weights[-1] + np.bincount(sentence, weights[feature], len(document))
        score = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
        clean = np.exp(np.bincount(document, np.log1p(-np.minimum(score, 1 - 1e-9)), len(labels)))
        explained = clean / np.maximum(1 - clean, 1e-6)
        slope = np.where(positive, -score * explained[document], score)
        gradient = np.r_[np.bincount(feature, slope[sentence], features), slope.sum()]
        gradient[:-1] += 0.5 * weights[:-1]
        mean, spread = 0.9 * mean + 0.1 * gradient, 0.99 * spread + 0.01 * gradient**2
        weights -= 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-8)
    return weights, np.r_[np.bincount(feature, minlength=features), len(document)]


def fit(texts: list[str], labels: list[int]) -> SentenceModel:
    """Learn the sentence model from whole documents and their labels (0 or 1), held in memory.

    With labels of one kind only, or no telling feature, the model scores every text 0.
    """
    if not 0 < sum(labels) < len(labels):
        return SentenceModel(0.0, {})
    toxic, total = Counter(), Counter()
    for part in _count_features(zip(texts, labels)):
        toxic.update(part[0])
        total.update(part[1])
    known = [f for f, n in toxic.items() if n >= LEAST_DOCUMENTS]
    evidence = {f: _evidence(toxic[f], total[f], sum(labels) / len(labels)) for f in known}
    telling = sorted((f for f in known if evidence[f] > _least_evidence(len(known))),
                     key=lambda f: (-evidence[f], f))[:FEATURES]
    if not telling:
        return SentenceModel(0.0, {})
    number = {f: i for i, f in enumerate(telling)}
    weights, _ = _descend([_telling_sentences(t, number) for t in texts], labels, len(telling))
    return SentenceModel(float(weights[-1]), dict(zip(telling, weights.tolist())))


def _likely_in(rows: DataFrame, others: DataFrame, key: str) -> DataFrame:
    """The rows whose `key` is in `others`, and few more: those whose hash is.

    The hashes are a bitmap of at most `KEY_BITS` bits, small enough for every executor. A join
    after it shuffles few rows in vain, however long they are. Keys of two types, which may be equal
    but hash differently, leave all rows.
    """
    if rows.schema[key].dataType != others.schema[key].dataType:
        return rows
    place = F.pmod(F.xxhash64(key), F.lit(KEY_BITS))
    word, bit = F.floor(place / 64), (place % 64).cast("int")
    bitmap = others.where(F.col(key).isNotNull()).select(word.alias("_word"), bit.alias("_bit")).groupBy(
        "_word").agg(F.expr("bit_or(shiftleft(1L, _bit))").alias("_bits"))
    return rows.withColumns({"_word": word, "_bit": bit}).join(F.broadcast(bitmap), "_word").where(
        F.getbit("_bits", "_bit") == 1).select(*rows.columns)


def learn(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
          label: str = "toxic") -> SentenceModel:
    """Fit the model on all labelled rows of `docs`; rows with a null label are left out.

    Only texts and labels are used; empty texts teach nothing. Only the telling features and their
    weights come to the Spark driver.
    """
    marked = labels.where(F.col(label).isNotNull()).select(key, F.col(label).cast("int").alias("y"))
    texts = docs.select(key, F.col(text).alias("x")).where("x != ''")
    labelled = materialize(_likely_in(texts, marked, key).join(
        marked.distinct().hint("merge"), key).select("x", "y"), "labelled_texts")
    size, toxic = labelled.agg(F.count("y"), F.sum("y")).first()
    if not 0 < (toxic or 0) < size:
        return SentenceModel(0.0, {})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for b in batches for row in zip(each_text(b["x"]), b["y"].to_pylist()))
        for positive, total in _count_features(rows):
            yield pa.RecordBatch.from_pydict({
                "feature": pa.array(total, pa.string()), "total": pa.array(total.values(), pa.int64()),
                "positive": pa.array([positive[f] for f in total], pa.int64())})

    known = materialize(labelled.mapInArrow(count, "feature string, total long, positive long").groupBy(
        "feature").agg(F.sum("total").alias("total"), F.sum("positive").alias("positive")).where(
        F.col("positive") >= LEAST_DOCUMENTS), "features")
    evidence = F.udf(lambda *counts: _evidence(*counts), "double")("positive", "total", F.lit(toxic / size))
    telling = [r["feature"] for r in known.withColumn("evidence", evidence).where(
        F.col("evidence") > _least_evidence(known.count())).orderBy(
        F.desc("evidence"), "feature").limit(FEATURES).collect()]
    if not telling:
        return SentenceModel(0.0, {})
    number = {f: i for i, f in enumerate(telling)}

    def describe(texts: pa.Array) -> pa.Array:
        return pa.array([_telling_sentences(t, number) for t in each_text(texts)],
                        pa.list_(pa.list_(pa.int32())))

    # Documents without a telling sentence have no part in the gradient.
    bags = materialize(labelled.select(
        F.xxhash64("x").alias("place"), "y",
        F.arrow_udf(describe, "array<array<int>>").asNondeterministic()("x").alias("sentences")
    ).where(F.size("sentences") > 0), "telling_sentences")

    def descend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group = pa.Table.from_batches(batches, pa.schema([
            ("y", pa.int32()), ("sentences", pa.list_(pa.list_(pa.int32())))]))
        weights, support = _descend(group["sentences"].to_pylist(), group["y"].to_pylist(), len(number))
        yield pa.RecordBatch.from_pydict({
            "feature": pa.array(range(len(weights)), pa.int32()), "weight": pa.array(weights),
            "support": pa.array(support, pa.int64())})

    groups = max(1, -(-bags.count() // GROUP_DOCUMENTS))
    fitted = bags.repartition(groups).sortWithinPartitions("place", "y").select("y", "sentences").mapInArrow(
        descend, "feature int, weight double, support long")
    means = fitted.where("support > 0").groupBy("feature").agg(
        (F.sum(F.col("weight") * F.col("support")) / F.sum("support")).alias("weight")).collect()
    weights = {r["feature"]: r["weight"] for r in means}
    return SentenceModel(weights.pop(len(telling)), {telling[i]: w for i, w in sorted(weights.items())})


def score_toxicity(docs: DataFrame, model: SentenceModel, text: str = "text",
                   toxicity: str = "toxicity") -> DataFrame:
    """Add the struct `toxicity`: score of the whole text, and start, end and score of its telling
    sentences. Null and empty texts score 0. Every row is kept, with its other columns."""

    def score(texts: pa.Array) -> pa.Array:
        kind = pa.struct([("score", pa.float64()), ("sentences", pa.list_(pa.struct([
            ("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())])))])
        scored = map(model.score, each_text(texts))
        return pa.array([{"score": s, "sentences": found} for s, found in scored], kind)

    return docs.withColumn(toxicity, F.arrow_udf(score, _SCORED)(F.col(text)))
