"""Streaming jobs over the stock-movement ledger.

The ledger is read as a file stream. Each job removes redelivered copies with streaming
`dropDuplicates(["id"])` (state kept in the RocksDB state store, so a copy arriving in any later
batch, or after a restart, is dropped), folds movements into running aggregates by key, and
emits the changed keys in update mode into a keyed `SnapshotTable`. No watermark is set: late
rows, even months late, still update their keys, as the results require. The checkpoint holds
the file log, the dedupe state and the aggregates, so a restarted query resumes exactly where
it stopped.
"""

from __future__ import annotations

import hashlib
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions.columns import lookback_cutoff, lookback_days, ntz
from shelfwise.operators.ledger import SALE, transfer_status
from shelfwise.plans import alerts as alert_plan
from shelfwise.schema import SCHEMAS
from shelfwise.session import job_dir
from shelfwise.sources.tables import table_path
from shelfwise.streaming.snapshot import SnapshotTable, read_or_empty


def stream_table(spark: SparkSession, root: str, name: str, schema,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A table read as a file stream with its declared schema.

    A table stored as a folder streams its part files; a single-file table streams from its
    parent folder, filtered to that file name.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    path = table_path(root, name)
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)


def state_dir(spark: SparkSession, job: str, root: str, *params) -> str:
    """Durable folder of one job over one source and parameter set."""
    digest = hashlib.sha1("|".join([root, *map(str, params)]).encode()).hexdigest()[:16]
    return job_dir(spark, "streams", job, digest)


def run_to_end(stream: DataFrame, checkpoint: str, handler, output_mode: str = "update") -> None:
    """Process everything available now (resuming from the checkpoint), then stop."""
    query = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def ledger_stream(spark: SparkSession, root: str, max_files_per_trigger=None) -> DataFrame:
    return stream_table(spark, root, "inventory_transactions", SCHEMAS["inventory_transactions"],
                        max_files_per_trigger)


BALANCE_SCHEMA = ("inventory_id bigint, balance bigint, movements bigint, "
                  "last_movement_at timestamp_ntz")


def maintain_ledger_balance(movements: DataFrame, snapshot: SnapshotTable,
                            checkpoint: str) -> None:
    """Keep (balance, movements, last movement) per stock row in `snapshot`."""
    agg = movements.dropDuplicates(["id"]).groupBy("inventory_id").agg(
        F.sum("quantity_change").cast("long").alias("balance"),
        F.count(F.lit(1)).alias("movements"),
        F.max("created_at").alias("last_movement_at"),
    )
    run_to_end(agg, checkpoint, lambda df, epoch: snapshot.upsert(df, epoch))


def ledger_balance_stream(spark: SparkSession, root: str, max_files_per_trigger=None) -> DataFrame:
    """Per stock row: ledger balance, distinct movements and latest movement time."""
    base = state_dir(spark, "ledger_balance", root)
    snapshot = SnapshotTable(base + "/snapshot", ["inventory_id"])
    maintain_ledger_balance(ledger_stream(spark, root, max_files_per_trigger), snapshot,
                            base + "/checkpoint")
    return read_or_empty(snapshot, spark, BALANCE_SCHEMA)


DAILY_SALES_SCHEMA = ("product_id bigint, warehouse_id bigint, day date, units bigint, "
                      "sale_rows bigint")


def maintain_daily_sales(movements: DataFrame, snapshot: SnapshotTable, checkpoint: str) -> None:
    agg = (
        movements.where(F.col("transaction_type") == SALE)
        .dropDuplicates(["id"])
        .groupBy("product_id", "warehouse_id", F.to_date("created_at").alias("day"))
        .agg((-F.sum("quantity_change")).cast("long").alias("units"),
             F.count(F.lit(1)).alias("sale_rows"))
    )
    run_to_end(agg, checkpoint, lambda df, epoch: snapshot.upsert(df, epoch))


def daily_sales_stream(spark: SparkSession, root: str, max_files_per_trigger=None) -> DataFrame:
    """Units sold per product, warehouse and day, updated when late rows arrive."""
    base = state_dir(spark, "daily_sales", root)
    snapshot = SnapshotTable(base + "/snapshot", ["product_id", "warehouse_id", "day"])
    maintain_daily_sales(ledger_stream(spark, root, max_files_per_trigger), snapshot,
                         base + "/checkpoint")
    return read_or_empty(snapshot, spark, DAILY_SALES_SCHEMA)


TRANSFER_STATE_SCHEMA = (
    "reference_id string, product_id bigint, out_sum bigint, in_sum bigint, "
    "from_warehouse_id bigint, to_warehouse_id bigint, out_legs bigint, in_legs bigint"
)


def maintain_transfer_pairs(movements: DataFrame, snapshot: SnapshotTable,
                            checkpoint: str) -> None:
    """Fold transfer legs per (reference, product); an unmatched leg waits in the state."""
    out = F.col("transaction_type") == "transfer_out"
    inb = F.col("transaction_type") == "transfer_in"
    agg = (
        movements.where(F.col("transaction_type").isin("transfer_out", "transfer_in")
                        & F.col("reference_id").isNotNull())
        .dropDuplicates(["id"])
        .groupBy("reference_id", "product_id")
        .agg(
            F.sum(F.when(out, F.col("quantity_change"))).cast("long").alias("out_sum"),
            F.sum(F.when(inb, F.col("quantity_change"))).cast("long").alias("in_sum"),
            F.min(F.when(out, F.col("warehouse_id"))).alias("from_warehouse_id"),
            F.min(F.when(inb, F.col("warehouse_id"))).alias("to_warehouse_id"),
            F.count(F.when(out, F.lit(1))).alias("out_legs"),
            F.count(F.when(inb, F.lit(1))).alias("in_legs"),
        )
    )
    run_to_end(agg, checkpoint, lambda df, epoch: snapshot.upsert(df, epoch))


def transfer_matching_stream(spark: SparkSession, root: str,
                             max_files_per_trigger=None) -> DataFrame:
    """Transfer pairs as legs stream in, with the same status rules as the batch job."""
    base = state_dir(spark, "transfer_matching", root)
    snapshot = SnapshotTable(base + "/snapshot", ["reference_id", "product_id"])
    maintain_transfer_pairs(ledger_stream(spark, root, max_files_per_trigger), snapshot,
                            base + "/checkpoint")
    return transfer_status(read_or_empty(snapshot, spark, TRANSFER_STATE_SCHEMA))


UNITS_SCHEMA = "product_id bigint, warehouse_id bigint, total_sold bigint"


def maintain_alerts(movements: DataFrame, tables: Mapping[str, DataFrame], as_of, days: int,
                    units: SnapshotTable, alerts: SnapshotTable, checkpoint: str) -> None:
    """Keep units sold per pair current, and republish the alert table after each batch.

    Only the ledger is incremental (it is the large, growing input); alerts are re-derived from
    the units snapshot and the static tables for the tenants whose pairs changed, and replace
    those tenants' rows.
    """
    days = lookback_days(days)
    cutoff = lookback_cutoff(as_of, days)
    agg = (
        movements.where((F.col("transaction_type") == SALE)
                        & (F.col("created_at") >= ntz(cutoff)))
        .dropDuplicates(["id"])
        .groupBy("product_id", "warehouse_id")
        .agg(F.abs(F.sum("quantity_change")).cast("long").alias("total_sold"))
    )

    def handle(batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        if alerts.done(spark, epoch):
            return
        units.upsert(batch, epoch)
        sold = read_or_empty(units, spark, UNITS_SCHEMA)
        changed = batch.select("warehouse_id").distinct().join(
            tables["warehouses"].select(F.col("id").alias("warehouse_id"), "company_id"),
            "warehouse_id").select("company_id").distinct().checkpoint(eager=True)
        fresh = alert_plan.public_alerts_all(
            alert_plan.low_stock_alerts_all(tables, as_of, days, sold=sold, tenants=changed))
        # Tenants that changed are replaced whole, so one whose alerts all vanished is emptied.
        previous = alerts.previous(spark, epoch)
        if previous is None:
            rows = fresh
        else:
            rows = previous.join(changed, "company_id", "left_anti").unionByName(
                fresh.select(*previous.columns))
        alerts.publish(rows, epoch)

    run_to_end(agg, checkpoint, handle)


def low_stock_alerts_stream(spark: SparkSession, root: str, as_of=None, days: int = 30,
                            max_files_per_trigger=None) -> DataFrame:
    """All tenants' low-stock alerts kept current from the streamed ledger."""
    from shelfwise.plans.settings import report_time
    from shelfwise.sources.tables import Tables

    tables = Tables(spark, root)
    as_of = report_time(spark, tables, as_of)
    base = state_dir(spark, "low_stock_alerts", root, as_of.isoformat(), lookback_days(days))
    units = SnapshotTable(base + "/units", ["product_id", "warehouse_id"])
    alerts = SnapshotTable(base + "/alerts", ["company_id", "urgency_rank"])
    maintain_alerts(ledger_stream(spark, root, max_files_per_trigger), tables, as_of, days,
                    units, alerts, base + "/checkpoint")
    latest = alerts.latest(spark)
    if latest is None:
        return alert_plan.public_alerts_all(
            alert_plan.low_stock_alerts_all(tables, as_of, days,
                                            sold=spark.createDataFrame([], UNITS_SCHEMA))
        )
    return latest.select(*alert_plan.ALL_TENANT_COLUMNS)
