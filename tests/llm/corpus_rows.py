"""Made-up rows that every corpus operator must cope with."""

from pyspark.sql import functions as F

WORDS = [f"w{i}" for i in range(400)]

ODD_TEXTS = [
    (1, None), (2, ""), (3, " \n "), (4, "one two"), (5, "one two"), (5, "one two"),
    (6, "<|endoftext|> a  b \n\n c's İ! é́ 漢字 🎉"), (7, "x" * 3_000), (None, "no id"),
    (8, " ".join(WORDS) * 20),
]


def frame(spark, rows=ODD_TEXTS):
    """doc_id and text, with extra columns named like those that operators add."""
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    return docs.withColumns({"ids": F.lit(1), "node": F.lit("x"), "start": F.lit(2),
                             "n_tokens": F.lit(3), "kept": F.lit(None).cast("boolean")})
