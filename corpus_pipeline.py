"""From raw documents to packed training sequences, stage by stage.

Each stage takes (spark, docs, root), works on all rows that the stage before it kept, and returns a
DataFrame. `run` writes each result to the shared folder and reads it back for the next stage, so a
lost executor costs no more than the stage that is running. Stages set the session to small batches,
since their rows hold whole texts.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm import exact_dedup, near_dedup, pii, toxicity
from shelfwise.llm.queries import packed_pieces, table
from shelfwise.session import fresh_dir, materialize, use_small_batches

TOXIC_FROM = 0.3

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def in_small_batches(stage: Stage) -> Stage:
    @wraps(stage)
    def prepared(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
        use_small_batches(spark)
        return stage(spark, docs, root)

    return prepared


@in_small_batches
def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that a model of the labelled ones finds toxic."""
    model = toxicity.learn(docs, table(spark, root, "labels"))
    scored = toxicity.score_toxicity(docs, model, toxicity="_toxicity")
    return scored.where(F.col("_toxicity.score") < TOXIC_FROM).drop("_toxicity")


@in_small_batches
def drop_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one of each set of documents with equal text."""
    return exact_dedup.drop_duplicates(docs, fresh_dir(spark, "digest_index"))


@in_small_batches
def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one of each class of near-duplicates."""
    return near_dedup.drop_near_duplicates(docs)


@in_small_batches
def redact_personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace personal data in every text by its kind."""
    found = pii.find_personal_data(docs, pii.learn(docs))
    spans = F.concat("strict_spans", "added_spans")
    return found.withColumn("text", pii.redact(F.col("text"), spans)).select(*docs.columns)


@in_small_batches
def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Pack the tokens of all documents into training sequences."""
    return packed_pieces(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_copies),
    ("near dedup", drop_near_copies),
    ("personal data", redact_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents under `root`; returns the packed pieces."""
    docs = table(spark, root, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, root), name.replace(" ", "_"))
    return docs
