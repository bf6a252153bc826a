"""The stages of the corpus pipeline."""

import pyarrow as pa
from pyspark.sql import functions as F

import corpus_pipeline
from shelfwise.session import ROWS_AT_ONCE


def test_stages_hand_few_texts_to_python_at_once(spark):
    before = {setting: spark.conf.get(setting) for setting in ROWS_AT_ONCE}
    size = F.arrow_udf(lambda texts: pa.array([len(texts)] * len(texts), pa.int32()), "int")

    @corpus_pipeline.in_small_batches
    def batch_sizes(spark, docs, root):
        return docs.select(size("text").alias("rows"))

    docs = spark.range(0, 5_000, 1, 1).select(F.col("id").cast("string").alias("text"))
    try:
        rows = batch_sizes(spark, docs, "").agg(F.count("rows"), F.max("rows")).first()
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "10")
        smaller = batch_sizes(spark, docs, "").agg(F.max("rows")).first()
    finally:
        for setting, value in before.items():
            spark.conf.set(setting, value)
    assert tuple(rows) == (5_000, 1_000) and smaller[0] == 10
