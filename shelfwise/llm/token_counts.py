"""Token counts of whole texts, remembered by content so that no text is encoded twice.

Counts are stored in a cache table under (digest of the content, digest of the tokenizer file). A
call joins its texts to the stored counts by digest, encodes one copy of each text that is missing,
appends those counts, and joins every row to its count. A changed tokenizer file has another digest
and so never meets old counts.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.tokenizer_files import tokenizer_file

CACHE_SCHEMA = "content binary, tokenizer string, n_tokens long"


def count_tokens(docs: DataFrame, tokenizer_path: str, cache_path: str, key: str = "doc_id",
                 text: str = "text") -> DataFrame:
    """`key`, n_bytes (UTF-8) and n_tokens of every row of `docs`, repeated rows included.

    A null text counts as empty; other columns are not read. `cache_path` is a folder on shared
    storage that one call at a time may extend; it is created when missing.
    """
    spark = docs.sparkSession
    with open(tokenizer_path, "rb") as file:
        version = hashlib.sha256(file.read()).hexdigest()
    spark.createDataFrame([], CACHE_SCHEMA).write.mode("append").parquet(cache_path)

    def stored() -> DataFrame:
        cache = spark.read.schema(CACHE_SCHEMA).parquet(cache_path)
        return cache.where(F.col("tokenizer") == version).select("content", "n_tokens")

    @F.arrow_udf("long")
    def n_tokens(texts: pa.Array) -> pa.Array:
        encode = tokenizer_file(tokenizer_path).encode
        return pa.array([len(encode(t)) // 4 for t in texts.to_pylist()], pa.int64())

    content = F.coalesce(F.col(text), F.lit(""))
    texts = docs.select(F.unhex(F.sha2(content, 256)).alias("content"), content.alias("text"))
    missing = texts.join(stored(), "content", "left_anti").groupBy("content").agg(
        F.first("text").alias("text"))
    missing.select("content", F.lit(version).alias("tokenizer"),
                   n_tokens("text").alias("n_tokens")).write.mode("append").parquet(cache_path)

    rows = docs.select(F.col(key), F.unhex(F.sha2(content, 256)).alias("content"),
                       F.octet_length(content).cast("long").alias("n_bytes"))
    return rows.join(stored(), "content").select(key, "n_bytes", "n_tokens")
