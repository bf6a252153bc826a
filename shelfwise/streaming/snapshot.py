"""A keyed result table that streaming jobs upsert into, one version per micro-batch.

Without a transactional table format, an upsert appends the batch's rows as a version of its own,
so it costs what the batch changed. Readers take the newest row of every key from the last whole
table and the changes after it. Once these changes are as large as the whole table, they are merged
into a new one; over time that rewrites no more than was appended.

A version is published by the file committer's `_SUCCESS` marker. A micro-batch that a restarted
query replays (same batch id) finds its version complete and writes nothing, so a restart never
applies a batch twice. Each attempt writes its own new folder, so a crashed attempt is ignored
rather than overwritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.sources.sinks import complete_attempt, folder_size, new_attempt, numbered_folders


class SnapshotTable:
    def __init__(self, path: str, keys: list[str]):
        self.path = path.rstrip("/")
        self.keys = list(keys)

    def _folder(self, kind: str, version: int) -> str:
        return f"{self.path}/{kind}/version={version:012d}"

    def _parts(self, spark: SparkSession, before: int | None) -> tuple[int, str | None, list[str]]:
        """Number and folder of the last whole table before a version, and the changes after it."""
        def earlier(kind: str) -> list[int]:
            numbers = numbered_folders(spark, f"{self.path}/{kind}", "version=")
            return [n for n in numbers if before is None or n < before]

        at, whole = -1, None
        for number in reversed(earlier("whole")):
            whole = complete_attempt(spark, self._folder("whole", number))
            if whole:
                at = number
                break
        changes = [complete_attempt(spark, self._folder("changes", n))
                   for n in earlier("changes") if n > at]
        return at, whole, [c for c in changes if c]

    def previous(self, spark: SparkSession, batch_id: int | None) -> DataFrame | None:
        """The table as it was before `batch_id` (null: as it is now), if it has any version."""
        at, whole, changes = self._parts(spark, batch_id)
        base = spark.read.parquet(whole) if whole else None
        if not changes:
            return base
        rows = spark.read.option("basePath", f"{self.path}/changes").parquet(*changes).drop("attempt")
        if base is not None:
            rows = rows.unionByName(base.withColumn("version", F.lit(at)))
        values = [c for c in rows.columns if c not in (*self.keys, "version")]
        return rows.groupBy(*self.keys).agg(*[F.max_by(c, "version").alias(c) for c in values])

    def latest(self, spark: SparkSession) -> DataFrame | None:
        return self.previous(spark, None)

    def done(self, spark: SparkSession, batch_id: int) -> bool:
        return any(complete_attempt(spark, self._folder(kind, batch_id))
                   for kind in ("changes", "whole"))

    def publish(self, rows: DataFrame, batch_id: int) -> bool:
        """Write `rows` as the whole table of version `batch_id`; False if that version is done."""
        if self.done(rows.sparkSession, batch_id):
            return False
        rows.write.parquet(f"{self._folder('whole', batch_id)}/{new_attempt()}")
        return True

    def upsert(self, batch: DataFrame, batch_id: int) -> bool:
        """Add or replace the rows of `batch`, one per key, as version `batch_id`; False if done."""
        spark = batch.sparkSession
        if self.done(spark, batch_id):
            return False
        _, whole, changes = self._parts(spark, batch_id)
        if not whole:
            return self.publish(batch, batch_id)
        added = f"{self._folder('changes', batch_id)}/{new_attempt()}"
        batch.write.parquet(added)
        if sum(folder_size(spark, c) for c in [*changes, added]) >= folder_size(spark, whole):
            self.previous(spark, batch_id + 1).write.parquet(
                f"{self._folder('whole', batch_id)}/{new_attempt()}")
        return True


def read_or_empty(table: SnapshotTable, spark: SparkSession, schema: str) -> DataFrame:
    df = table.latest(spark)
    if df is None:
        return spark.createDataFrame([], schema)
    return df.select(*[F.col(c.split()[0]) for c in schema.split(", ")])
