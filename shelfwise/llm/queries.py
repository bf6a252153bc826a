"""The corpus queries by name: each takes (spark, root folder of the tables) and a few settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm import (
    bpe,
    exact_dedup,
    near_dedup,
    packing,
    periodic_runs,
    pii,
    sentence_pieces,
    token_counts,
    topk_search,
    toxicity,
    url_filter,
)
from shelfwise.session import fresh_dir

URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def tokenizer(name: str) -> str:
    """The path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def bpe_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded text of every document."""
    path = tokenizer("byte_bpe_50k.json")
    decoded = bpe.encode_texts(table(spark, root, "documents").select("doc_id", "text"), path,
                               decoded="decoded_text")
    return decoded.select(
        "doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded_text", 256).alias("decoded_sha256"))


def piece_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Piece count and digests of the ids, as decimal text, and of the decoded text of every document."""
    path = tokenizer("piece_bpe_32k.model")
    decoded = sentence_pieces.encode_texts(
        table(spark, root, "documents").select("doc_id", "text"), path, decoded="decoded_text")
    return decoded.select(
        "doc_id", F.size("piece_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("piece_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded_text", 256).alias("decoded_sha256"))


def repeated_passages(docs: DataFrame) -> DataFrame:
    """Per document, its number of periodic runs, the longest one, and digests of all runs (one line of
    start, length and period each) and of the text without repetition."""
    found = periodic_runs.add_runs(docs, "text", "found").select("doc_id", "found.*")
    longest = F.array_min(F.transform("runs", lambda r: F.struct(
        (-r["length"]).alias("shorter"), r["start"].alias("start"), r["period"].alias("period"))))
    line = F.transform("runs", lambda r: F.concat(
        F.concat_ws(",", *[r[c].cast("string") for c in ("start", "length", "period")]), F.lit("\n")))
    return found.withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "longest.start",
        (-F.col("longest.shorter")).alias("length"), "longest.period",
        F.expr("-1000 * longest.shorter div longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(line, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))


def document_token_counts(spark: SparkSession, root: str, cache_path: str | None = None,
                          limit: int = 512) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds `limit` tokens.

    Without `cache_path`, counts start from an empty cache.
    """
    counts = token_counts.count_tokens(
        table(spark, root, "documents"), tokenizer("byte_bpe_50k.json"),
        cache_path or fresh_dir(spark, "token_counts"))
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)


def judged_urls(spark: SparkSession, root: str) -> DataFrame:
    """Verdict on every page's url by `URL_RULES` and by its host's links."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_filter.judge_urls(table(spark, root, "pages"), rules)


def nearest_vectors(spark: SparkSession, root: str, k: int = 10, every: int = 100) -> DataFrame:
    """The k vectors of highest inner product for each embedding whose id `every` divides."""
    vectors = topk_search.integer_vectors(table(spark, root, "embeddings"), scale=1024)
    return topk_search.search(vectors, vectors.where(F.col("vec_id") % every == 0), k)


def exact_duplicates(spark: SparkSession, root: str, index_path: str | None = None) -> DataFrame:
    """For every document, which copy of its text stays. Without `index_path`, the index is new."""
    return exact_dedup.find_duplicates(table(spark, root, "documents"),
                                       index_path or fresh_dir(spark, "digest_index"))


def packed_pieces(docs: DataFrame, capacity: int = 2048, end_id: int = 1) -> DataFrame:
    """The tokens of `docs`, packed into sequences of `capacity`, with a checksum per piece."""
    pieces = packing.cut_documents(docs, tokenizer("word_bpe_49k.json"), end_id, capacity)
    checked = pieces.withColumn("ids_crc32", F.crc32("ids")).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens")
    return packing.pack_pieces(checked, capacity)


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Where every piece of every document lies in the packed sequences."""
    return packed_pieces(table(spark, root, "documents"))


def scored_toxicity(spark: SparkSession, root: str, threshold: float = 0.3) -> DataFrame:
    """Toxicity of every document, learned from three quarters of the ids and held out for the rest."""
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(4)) == 2
    docs = table(spark, root, "documents").select("doc_id", "text")
    model = toxicity.learn(docs.where(~held_out), table(spark, root, "labels"))
    score = F.col("toxicity.score")
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), score.alias("score"),
        (score >= threshold).cast("int").alias("predicted"))


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document: counts and digest of the strict finds, and all spans."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    found = pii.find_personal_data(docs, pii.learn(docs))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    order = F.lit(list(pii.KINDS))
    everything = F.array_sort(F.transform(
        F.concat("strict_spans", "added_spans"), lambda s: F.struct(
            F.array_position(order, s["kind"]).alias("order"), s["start"].alias("start"),
            s["end"].alias("end"), s["kind"].alias("kind"))))
    kinds = F.transform("strict_spans", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}")
              for kind in pii.KINDS]
    return found.select("doc_id", *counts, F.sha2(listed("strict_spans"), 256).alias("base_sha256"),
                        listed(everything).alias("spans"))


def near_duplicate_classes(spark: SparkSession, root: str) -> DataFrame:
    """The class of near-duplicates that every document belongs to, and its size."""
    return near_dedup.near_duplicates(table(spark, root, "documents")).drop("text_md5")
