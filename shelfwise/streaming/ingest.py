"""Ingesting raw stock-movement files: validate, deduplicate, write by day, quarantine the rest.

Files are read as a stream, so the checkpoint's file log skips files already ingested after a
restart. Each micro-batch keeps one copy per movement id, drops ids already ingested, checks
every movement (first failing rule wins) and writes two tables: accepted movements partitioned
by event date, and rejected ones with their reason. Both writes of one micro-batch share an
attempt id and the accepted write goes last; a micro-batch counts as ingested only when its
accepted write finished, and only the quarantine rows of that same attempt are read. A replayed
micro-batch therefore writes nothing twice.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators.ledger import dedupe_ledger
from shelfwise.schema import SCHEMAS, TRANSACTION_TYPES
from shelfwise.sources.sinks import _fs, is_attempt, new_attempt, path_exists, read_attempts
from shelfwise.streaming.ledger_streams import ledger_stream, run_to_end, state_dir

REQUIRED = ("inventory_id", "product_id", "warehouse_id", "transaction_type", "quantity_change",
            "created_at")
_EPOCH = re.compile(r"^epoch=(\d+)$")
_LEDGER_DDL = ", ".join(f"{f.name} {f.dataType.simpleString()}"
                        for f in SCHEMAS["inventory_transactions"].fields)


def movement_reason(movements: DataFrame, inventory: DataFrame) -> DataFrame:
    """Movements with `reason`, the first rule they fail, or null when accepted.

    Rules in order: a required column is null; the type is not exactly a listed one; no stock
    row has the movement's inventory_id; product or warehouse differ from the stock row's.
    Signs are not checked.
    """
    stock = inventory.select(
        F.col("id").alias("inventory_id"), F.col("product_id").alias("_stock_product"),
        F.col("warehouse_id").alias("_stock_warehouse"), F.lit(True).alias("_stock_found"),
    ).dropDuplicates(["inventory_id"])
    joined = movements.join(stock, "inventory_id", "left")
    any_null = F.lit(False)
    for c in REQUIRED:
        any_null = any_null | F.col(c).isNull()
    reason = (
        F.when(any_null, "not_null")
        .when(~F.col("transaction_type").isin(*TRANSACTION_TYPES), "domain:transaction_type")
        .when(F.col("_stock_found").isNull(), "fk:inventory_id")
        .when((F.col("product_id") != F.col("_stock_product"))
              | (F.col("warehouse_id") != F.col("_stock_warehouse")), "stock_mismatch")
    )
    return joined.withColumn("reason", reason).drop("_stock_product", "_stock_warehouse",
                                                    "_stock_found")


class IngestStore:
    """Accepted movements by day and the quarantine table, committed per micro-batch."""

    def __init__(self, path: str):
        self.accepted = path.rstrip("/") + "/accepted"
        self.quarantine = path.rstrip("/") + "/quarantine"

    def _committed(self, spark: SparkSession) -> dict[int, str]:
        """Micro-batch id -> attempt name of its finished accepted write."""
        if not path_exists(spark, self.accepted):
            return {}
        fs, hpath, jvm = _fs(spark, self.accepted)
        out: dict[int, str] = {}
        for st in fs.listStatus(hpath):
            m = _EPOCH.match(st.getPath().getName())
            if not (st.isDirectory() and m):
                continue
            done = sorted(
                a.getPath().getName() for a in fs.listStatus(st.getPath())
                if a.isDirectory() and is_attempt(a.getPath().getName())
                and fs.exists(jvm.org.apache.hadoop.fs.Path(a.getPath(), "_SUCCESS"))
            )
            if done:
                out[int(m.group(1))] = done[0]
        return out

    def _paths(self, spark: SparkSession, base: str) -> list[str]:
        return [f"{base}/epoch={e:012d}/{a}" for e, a in sorted(self._committed(spark).items())]

    def read_accepted(self, spark: SparkSession) -> DataFrame | None:
        paths = self._paths(spark, self.accepted)
        if not paths:
            return None
        return read_attempts(spark, self.accepted, paths, f"{_LEDGER_DDL}, day date",
                             "epoch bigint, attempt string")

    def read_quarantine(self, spark: SparkSession) -> DataFrame | None:
        paths = [p for p in self._paths(spark, self.quarantine) if path_exists(spark, p)]
        if not paths:
            return None
        return read_attempts(spark, self.quarantine, paths, f"{_LEDGER_DDL}, reason string, day date",
                             "epoch bigint, attempt string")

    def ingested_ids(self, spark: SparkSession, days: list) -> DataFrame | None:
        """Ids of the movements ingested for `days` (null: those without a date)."""
        wanted = F.col("day").isin([d for d in days if d is not None])
        if None in days:
            wanted = wanted | F.col("day").isNull()
        parts = [df.where(wanted).select("id")
                 for df in (self.read_accepted(spark), self.read_quarantine(spark))
                 if df is not None]
        if not parts:
            return None
        return parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])

    def write(self, checked: DataFrame, batch_id: int) -> bool:
        spark = checked.sparkSession
        if batch_id in self._committed(spark):
            return False
        attempt = new_attempt()
        cols = [f.name for f in SCHEMAS["inventory_transactions"].fields]
        # Few files per day, and several for a day that holds much.
        checked = checked.withColumn("day", F.to_date("created_at")).hint(
            "rebalance", F.col("day")).persist()
        checked.where(F.col("reason").isNotNull()).select(*cols, "reason", "day").write.partitionBy(
            "day").parquet(f"{self.quarantine}/epoch={batch_id:012d}/{attempt}")
        checked.where(F.col("reason").isNull()).select(*cols, "day").write.partitionBy(
            "day").parquet(f"{self.accepted}/epoch={batch_id:012d}/{attempt}")
        checked.unpersist()
        return True


def ingest_batch(batch: DataFrame, inventory: DataFrame, store: IngestStore, batch_id: int) -> None:
    """Check and write one micro-batch, skipping movement ids ingested before.

    Copies of a movement are identical, so earlier ones are looked for only in the batch's days.
    """
    spark = batch.sparkSession
    fresh = dedupe_ledger(batch)
    days = [row.day for row in batch.select(F.to_date("created_at").alias("day")).distinct().collect()]
    seen = store.ingested_ids(spark, days)
    if seen is not None:
        fresh = fresh.join(seen, "id", "left_anti")
    store.write(movement_reason(fresh, inventory), batch_id)


def ingest_outcomes(spark: SparkSession, store: IngestStore) -> DataFrame:
    """One row per ingested movement id: accepted, and the reason when rejected."""
    parts = []
    acc = store.read_accepted(spark)
    if acc is not None:
        parts.append(acc.select("id", F.lit(True).alias("accepted"),
                                F.lit(None).cast("string").alias("reason")))
    rej = store.read_quarantine(spark)
    if rej is not None:
        parts.append(rej.select("id", F.lit(False).alias("accepted"), "reason"))
    if not parts:
        return spark.createDataFrame([], "id bigint, accepted boolean, reason string")
    return parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])


def ingest_ledger(spark: SparkSession, root: str, max_files_per_trigger=None) -> DataFrame:
    """Ingest the ledger files under `root` and report each movement's outcome."""
    from shelfwise.sources.tables import read_table

    inventory = read_table(spark, root, "inventory")
    base = state_dir(spark, "ingest_ledger", root)
    store = IngestStore(base + "/tables")
    run_to_end(ledger_stream(spark, root, max_files_per_trigger), base + "/checkpoint",
               lambda df, epoch: ingest_batch(df, inventory, store, epoch), output_mode="append")
    return ingest_outcomes(spark, store)
