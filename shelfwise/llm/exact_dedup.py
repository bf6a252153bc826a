"""Exact deduplication against a persistent index of text digests.

The index is a table of (digest, id of the row that holds the text), bucketed and sorted by digest.
A call reduces its rows to one per digest, finds the digests that the index lacks by a sort-merge
anti-join, which reads the index without shuffling it, and appends them. Every step works on
digests; the texts themselves are only hashed where they lie.
"""

from __future__ import annotations

import hashlib
import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.session import materialize


def comparable(text: Column) -> Column:
    """The text with A-Z in lower case and nothing else changed; null becomes empty."""
    text = F.coalesce(text, F.lit(""))
    ascii_only = F.length(text) == F.octet_length(text)
    return F.when(ascii_only, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def open_index(docs: DataFrame, path: str, key: str, buckets: int) -> str:
    """The catalog name of the index stored at `path`; an index that does not exist starts empty."""
    name = "digest_index_" + hashlib.sha256(path.encode()).hexdigest()[:16]
    kind = docs.schema[key].dataType.simpleString()
    docs.sparkSession.sql(
        f"CREATE TABLE IF NOT EXISTS {name} (text_sha256 STRING, keep_id {kind}) USING parquet "
        f"CLUSTERED BY (text_sha256) SORTED BY (text_sha256) INTO {buckets} BUCKETS "
        f"LOCATION '{path}'")
    return name


def find_duplicates(docs: DataFrame, index_path: str, key: str = "doc_id", text: str = "text",
                    buckets: int | None = None) -> DataFrame:
    """Decide for every row whether it stays, and add the new texts to the index.

    Returns one row per row of `docs`: `key`, keep_id (the row that holds the text: the one already
    in the index, else the largest key of this call), group_size (rows of this call with the text),
    kept, and text_sha256. Only `key` and `text` are read. Running a call again gives the same
    answer, since a row that holds its text in the index stays. Rows that repeat a key with its text
    are copies of one row and are all marked alike. Null keys stay only if no other row has the
    text. `buckets` counts for a new index and defaults to the number of shuffle partitions.
    """
    spark = docs.sparkSession
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    table = open_index(docs, index_path, key, buckets)
    index = spark.table(table)
    rows = docs.select(F.col(key), F.sha2(comparable(F.col(text)), 256).alias("text_sha256"))
    found = materialize(rows.groupBy("text_sha256").agg(
        F.max(key).alias("newest"), F.count(F.lit(1)).alias("group_size")), "digests")
    new = found.join(index.hint("merge"), "text_sha256", "left_anti")
    new.select("text_sha256", F.col("newest").alias("keep_id")).repartition(
        buckets, "text_sha256").write.insertInto(table)
    holders = materialize(found.join(spark.table(table), "text_sha256").drop("newest"), "holders")
    return rows.join(holders, "text_sha256").select(
        key, "keep_id", "group_size", F.col(key).eqNullSafe(F.col("keep_id")).alias("kept"),
        "text_sha256")


def drop_duplicates(docs: DataFrame, index_path: str, key: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """The rows of `docs` that `find_duplicates` keeps, with all columns; of rows that repeat both
    key and text, one."""
    found = materialize(find_duplicates(docs, index_path, key, text), "decisions")
    rows = docs.select(F.struct("*").alias("row"), F.col(key).alias("key"),
                       F.sha2(comparable(F.col(text)), 256).alias("digest")).alias("all")
    dropped = found.where("NOT kept").select(
        F.col(key).alias("key"), F.col("text_sha256").alias("digest")).distinct().alias("dropped")
    kept = rows.join(dropped, (F.col("all.digest") == F.col("dropped.digest"))
                     & F.col("all.key").eqNullSafe(F.col("dropped.key")), "left_anti")
    repeated = found.where("kept").groupBy("text_sha256").count().where("count > 1")
    if not repeated.isEmpty():
        kept = kept.dropDuplicates(["digest"])
    return kept.select("row.*")
