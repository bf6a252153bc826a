"""Near-duplicate detection with ProbMinHash signatures, banding and exact verification.

Texts are compared by their shingles, runs of five words in lower case. Every shingle is the source
of a random process whose events arrive at a rate that grows with how often the text repeats it,
each event at a random slot of the signature. A slot keeps the shingle whose event came first, and a
shingle is dropped once its next event comes after every slot's. Two texts agree in a slot with their
probability Jaccard similarity, which is the Jaccard similarity where no shingle repeats.

Slots are joined into bands, and texts that share a band meet in a bucket. Pairs are first formed
only with a few leaders per bucket and verified by the Jaccard similarity of their whole shingle
sets, so that a bucket of any size gives a few pairs per member and round. The shortest and the
longest text always lead, since a template may link texts that are not similar to each other. Once
leaders find few links, an exact join settles the buckets that still hold several classes: it pairs
all texts of different classes whose sizes and rarest common shingle allow the similarity.
"""

from __future__ import annotations

import math
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.llm.chunks import ChunkCache, each_text, kept
from shelfwise.llm.components import connected_components
from shelfwise.session import materialize

WORDS = 5
SIMILARITY = 0.8
BANDS = 20
SLOTS_PER_BAND = 4
LEADERS = 4
LEAST_YIELD = 0.2
SIZE_STEP = 1.03
OPENING = 16
WORDS_PER_STEP = 100_000
WORDS_KEPT = 50_000

_HASH_BITS = 44
_SIGNED = "struct<buckets:array<bigint>,shingles:array<int>>"


def _mix(values: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit integers (the splitmix64 finaliser)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _word_hashes() -> ChunkCache:
    return kept(ChunkCache, xxhash.xxh64_intdigest, WORDS_KEPT)


def shingle_sets(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, hash and count of every distinct shingle, ordered by text and hash.

    A text of fewer than five words is one shingle; a text without words has none.
    """
    hashes = _word_hashes()
    words = [np.fromiter(map(hashes.__getitem__, split), np.uint64, len(split))
             for split in (text.lower().split() for text in texts)]
    padded = [np.r_[w, np.zeros(WORDS - len(w), np.uint64)] if 0 < len(w) < WORDS else w
              for w in words]
    sizes = np.array([len(w) for w in padded], np.int64)
    number = np.repeat(np.arange(len(texts), dtype=np.uint64), sizes)
    flat = np.concatenate([*padded, np.zeros(0, np.uint64)])
    starts = np.flatnonzero(number[:1 - WORDS] == number[WORDS - 1:])
    value = np.zeros(len(starts), np.uint64)
    for i in range(WORDS):
        value = _mix(value + flat[starts + i] + np.uint64(0x9E3779B97F4A7C15))
    keys, counts = np.unique(number[starts] << np.uint64(_HASH_BITS)
                             | value >> np.uint64(64 - _HASH_BITS), return_counts=True)
    return ((keys >> np.uint64(_HASH_BITS)).astype(np.int64),
            keys & np.uint64((1 << _HASH_BITS) - 1), counts)


def signatures(text: np.ndarray, shingle: np.ndarray, count: np.ndarray, texts: int) -> np.ndarray:
    """One row of slots per text, each the shingle whose event came first there (0: none)."""
    slots = BANDS * SLOTS_PER_BAND
    first = np.full(texts * slots, np.inf)
    winner = np.zeros(texts * slots, np.uint64)
    rate = 1 + np.log(count)
    time, arrival = np.zeros(len(text)), np.uint64(0)
    while len(text):
        arrival += np.uint64(1)
        drawn = _mix(shingle * np.uint64(0x9E3779B97F4A7C15) + arrival)
        time = time - np.log(((drawn >> np.uint64(12)) + 0.5) / 2**52) / rate
        place = text * slots + (_mix(drawn) % np.uint64(slots)).astype(np.int64)
        np.minimum.at(first, place, time)
        won = first[place] == time
        winner[place[won]] = shingle[won]
        alive = time < first.reshape(texts, slots).max(1)[text]
        text, shingle, rate, time = text[alive], shingle[alive], rate[alive], time[alive]
    return winner.reshape(texts, slots)


def _sign(texts: list[str]) -> list[dict | None]:
    text, shingle, count = shingle_sets(texts)
    slots = signatures(text, shingle, count, len(texts)).reshape(len(texts), BANDS, SLOTS_PER_BAND)
    bucket = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), (len(texts), BANDS))
    for i in range(SLOTS_PER_BAND):
        bucket = _mix(bucket + slots[:, :, i] + np.uint64(0x9E3779B97F4A7C15))
    sets = np.split((shingle >> np.uint64(_HASH_BITS - 32)).astype(np.uint32).view(np.int32),
                    np.searchsorted(text, np.arange(1, len(texts))))
    return [{"buckets": b, "shingles": s} if len(s) else None
            for b, s in zip(bucket.view(np.int64), sets)]


def _signed(texts: pa.Array) -> pa.Array:
    kind = pa.struct([("buckets", pa.list_(pa.int64())), ("shingles", pa.list_(pa.int32()))])
    parts, step, size = [], [], 0
    for text in each_text(texts):
        step.append(text)
        size += len(step[-1]) // 5
        if size >= WORDS_PER_STEP:
            parts.append(pa.array(_sign(step), kind))
            step, size = [], 0
    parts.append(pa.array(_sign(step) if step else [], kind))
    return pa.concat_arrays(parts)


def _digest(text: Column) -> Column:
    return F.unhex(F.md5(F.lower(F.coalesce(text, F.lit("")))))


def _candidates(members: DataFrame, draw: Column, similarity: float) -> DataFrame:
    """Every member of a bucket of several classes with the leaders of other classes in it.

    The members fall into `LEADERS` parts, each led by the one of least `draw`. The shortest and the
    longest member lead as well. Pairs whose sizes alone rule out the similarity are left out.
    """
    part = F.pmod(F.xxhash64("node", F.lit("part")), F.lit(LEADERS))
    sized = F.struct("size", "node", "root")
    parts = members.groupBy("bucket", part.alias("part")).agg(
        F.min(F.struct(draw.alias("draw"), "node", "root", "size")).alias("leader"),
        F.min(sized).alias("shortest"), F.max(sized).alias("longest"),
        F.min("root").alias("low"), F.max("root").alias("high"))
    place = lambda leader: F.struct(*[leader[c].alias(c) for c in ("node", "root", "size")])
    leaders = parts.groupBy("bucket").agg(
        F.collect_list(place(F.col("leader"))).alias("leaders"), F.min("shortest").alias("shortest"),
        F.max("longest").alias("longest"), F.min("low").alias("low"), F.max("high").alias("high")
    ).where("low != high").select("bucket", F.array_union("leaders", F.array(
        place(F.col("shortest")), place(F.col("longest")))).alias("leaders"))
    return members.join(leaders, "bucket").select(
        "node", "root", "size", F.explode("leaders").alias("leader")
    ).where((F.col("root") != F.col("leader.root"))
            & (F.least("size", "leader.size") >= F.greatest("size", "leader.size") * similarity - 1e-6)
            ).select(
        F.greatest("node", "leader.node").alias("node"),
        F.least("node", "leader.node").alias("other")).distinct()


def _unsettled(members: DataFrame) -> DataFrame:
    """node and root of the members of buckets of several classes."""
    mixed = members.groupBy("bucket").agg(
        F.min("root").alias("low"), F.max("root").alias("high")).where("low != high")
    return members.join(mixed.select("bucket"), "bucket").select("node", "root").distinct()


def _possible(texts: DataFrame, similarity: float) -> DataFrame:
    """All pairs of `texts` (node, root, shingles) of different classes that can be similar enough.

    Shingles have one order: first those of a single class, then the others from rare to frequent.
    Two texts share no more than what follows their first common shingle in either. What follows a
    shingle thus bounds the size of the other text, and texts are joined by shingle and both sizes.
    A template that fills too little of its texts comes too late in their order to join them. Two texts
    meet only at the first shingle that both have among their first `OPENING`, if there is any.
    """
    each = texts.select("node", "root", F.array_distinct("shingles").alias("shingles")).select(
        "node", "root", F.size("shingles").alias("size"), F.explode("shingles").alias("shingle"))
    common = each.groupBy("shingle").agg(
        F.count(F.lit(1)).alias("texts"), F.min("root").alias("low"), F.max("root").alias("high")
    ).where("low != high").select("shingle", "texts")
    own = Window.partitionBy("node")
    left = F.row_number().over(own.orderBy(F.desc("texts"), F.desc("shingle")))
    early = F.when(F.col("left") > F.count(F.lit(1)).over(own) - OPENING, F.struct("texts", "shingle"))
    opening = F.array_sort(F.collect_list("early").over(own))["shingle"]
    level = lambda size: F.floor(F.log(size) / math.log(SIZE_STEP)).cast("int")
    least = F.col("size") * similarity - 1e-6
    most = F.least(F.col("size") / similarity,
                   F.col("left") * (1 + 1 / similarity) - F.col("size")) + 1e-6
    placed = each.join(common, "shingle").withColumn("left", left).withColumn("early", early)
    placed = materialize(placed.withColumn("opening", opening).where(most >= least).select(
        "node", "root", "shingle", "opening", level(F.col("size")).alias("level"),
        F.explode(F.sequence(level(least), level(most))).alias("other_level")), "rare_shingles")
    one, two = placed.alias("one"), placed.alias("two")
    both = F.array_intersect("one.opening", "two.opening")
    return one.join(two, (F.col("one.shingle") == F.col("two.shingle"))
                    & (F.col("one.level") == F.col("two.other_level"))
                    & (F.col("one.other_level") == F.col("two.level"))
                    & (F.col("one.root") > F.col("two.root"))
                    & (F.coalesce(F.get(both, F.lit(0)), "one.shingle") == F.col("one.shingle"))
                    ).select("one.node", F.col("two.node").alias("other")).distinct()


def _similar(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs with their exact Jaccard similarity."""
    one = sets.select("node", F.col("shingles").alias("one"))
    two = sets.select(F.col("node").alias("other"), F.col("shingles").alias("two"))
    shared = F.size(F.array_intersect("one", "two"))
    distinct = F.size(F.array_distinct("one")) + F.size(F.array_distinct("two")) - shared
    return pairs.join(one, "node").join(two, "other").select(
        "node", "other", (shared / distinct).alias("similarity"))


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text",
                    similarity: float = SIMILARITY) -> DataFrame:
    """`key`, class_id, class_size and text_md5 (of the text in lower case) of every row of `docs`.

    Rows whose texts are linked, directly or through others, by a similarity of at least
    `similarity` share a class, named by its least `key`. Texts that differ only in case count as
    equal. Null texts and texts without words are alone in their class. Other columns are not read.
    """
    rows = docs.select(F.col(key), _digest(F.col(text)).alias("node"),
                       F.arrow_udf(_signed, _SIGNED)(F.col(text)).alias("signed"))
    rows = materialize(rows.select(key, "node", "signed.buckets", "signed.shingles"), "signatures")
    texts = rows.where("buckets IS NOT NULL").select(
        "node", F.size("shingles").alias("size"), F.posexplode("buckets").alias("band", "bucket"))
    buckets = texts.drop("band").distinct()
    shared = buckets.groupBy("bucket").count().where("count > 1").select("bucket")
    buckets = materialize(buckets.join(shared, "bucket"), "buckets")
    met = buckets.select("node").distinct()
    sets = materialize(rows.where("shingles IS NOT NULL").select("node", "shingles").join(
        met.hint("merge"), "node", "left_semi").dropDuplicates(["node"]), "sets")

    roots = None

    def members() -> DataFrame:
        if roots is None:
            return buckets.withColumn("root", F.col("node"))
        return buckets.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))

    def merged(linked: DataFrame) -> DataFrame:
        known = [] if roots is None else [roots.withColumnRenamed("root", "other")]
        return connected_components(reduce(DataFrame.unionByName, known, linked))

    def links(pairs: DataFrame, compared: DataFrame) -> DataFrame:
        return materialize(_similar(pairs, compared).where(
            F.col("similarity") >= similarity).select("node", "other"), "linked")

    for number in count():
        # The first leaders are the same in all buckets: copies of one text give few pairs.
        draw = F.xxhash64("node", "bucket", F.lit(number)) if number else F.xxhash64("node")
        pairs, compared = materialize(_candidates(members(), draw, similarity), "pairs"), sets
        if number:  # few texts are still in question
            needed = pairs.select("node").union(pairs.select("other")).distinct()
            compared = materialize(sets.join(needed, "node"), "compared")
        linked = links(pairs, compared)
        found = linked.count()
        if found:
            roots = merged(linked)
        if found <= LEAST_YIELD * pairs.count():
            break
    unsettled = materialize(sets.join(_unsettled(members()), "node"), "unsettled")
    linked = links(materialize(_possible(unsettled, similarity), "pairs"), unsettled)
    if not linked.isEmpty():
        roots = merged(linked)

    alone = F.col("shingles").isNull()
    named = rows.select(key, "node", alone.alias("alone"), F.col("node").alias("text_md5"))
    if roots is not None:
        named = named.join(roots, "node", "left").withColumn("node", F.coalesce("root", "node"))
    named = materialize(named.select(key, "node", "alone", "text_md5"), "named")
    classes = named.where("NOT alone").groupBy("node").agg(
        F.min(key).alias("class_id"), F.count(F.lit(1)).alias("class_size"))
    return named.join(classes, "node", "left").select(
        key, F.when(F.col("alone"), F.col(key)).otherwise(F.col("class_id")).alias("class_id"),
        F.when(F.col("alone"), 1).otherwise(F.col("class_size")).cast("long").alias("class_size"),
        "text_md5")


def drop_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row of every class of near-duplicates, that of the least key, with all columns.

    Rows with the least key of their class all stay if they repeat it.
    """
    classes = near_duplicates(docs, key, text)
    dropped = materialize(classes.where(~F.col(key).eqNullSafe(F.col("class_id"))).select(
        F.col(key).alias("key"), F.col("text_md5").alias("md5")).distinct(), "dropped").alias("dropped")
    rows = docs.select(F.struct("*").alias("row"), F.col(key).alias("key"),
                       _digest(F.col(text)).alias("md5")).alias("all")
    return rows.join(dropped, (F.col("all.md5") == F.col("dropped.md5"))
                     & F.col("all.key").eqNullSafe(F.col("dropped.key")), "left_anti").select("row.*")
