"""Writing results: alert documents as JSON, and the onboarding batch store.

The onboarding store replaces a two-table transaction. Each batch is written once, as one
Parquet folder of combined outcome, product and stock rows (`batch_id=<n>/`); the new product
and stock tables are projections of it. Spark's file committer publishes a folder's files and
its `_SUCCESS` marker only when the whole write succeeds, readers take only folders that have
the marker, and a batch with a complete attempt is never written again. Every write attempt
goes to its own new folder, so a crashed attempt is left in place (and ignored), never
overwritten. So a batch's products and stock rows appear together or not at all, and re-running
a batch changes nothing. The store assumes one writer at a time.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ONBOARDING_SCHEMA = (
    "request_seq bigint, status int, reason string, product_id bigint, stock_id bigint, "
    "company_id bigint, sku string, warehouse_id bigint, price decimal(12,2), quantity int, "
    "name string, as_of timestamp_ntz"
)


def write_alerts_json(envelopes: DataFrame, path: str) -> None:
    """Alert documents as JSON lines, keeping null fields (a missing supplier is `null`)."""
    envelopes.coalesce(1).write.option("ignoreNullFields", False).json(path)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath, jvm


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath, _ = _fs(spark, path)
    return bool(fs.exists(hpath))


def new_attempt() -> str:
    """Name of a new attempt folder; `key=value` form, so several can be read as partitions."""
    return f"attempt={uuid.uuid4().hex}"


def is_attempt(name: str) -> bool:
    return name.startswith("attempt=")


def read_attempts(spark: SparkSession, base: str, paths: list[str], schema: str,
                  partitions: str) -> DataFrame:
    """Read finished attempt folders under `base` in one scan, keeping the data columns.

    The `key=value` folders between `base` and the files (`partitions`, as DDL) are read as
    partition columns, so many folders plan as one relation.
    """
    columns = [c.split()[0] for c in schema.split(", ")]
    return (spark.read.schema(f"{schema}, {partitions}").option("basePath", base)
            .parquet(*paths).select(*columns))


def batch_path(store: str, batch_id: int) -> str:
    return f"{store.rstrip('/')}/batch_id={int(batch_id)}"


def complete_attempt(spark: SparkSession, folder: str) -> str | None:
    """The first finished attempt folder under one batch folder, if any."""
    if not path_exists(spark, folder):
        return None
    fs, hpath, jvm = _fs(spark, folder)
    done = sorted(
        st.getPath().toString() for st in fs.listStatus(hpath)
        if st.isDirectory() and is_attempt(st.getPath().getName())
        and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS"))
    )
    return done[0] if done else None


def numbered_folders(spark: SparkSession, path: str, prefix: str) -> list[int]:
    """The numbers of the folders `<prefix><number>` in `path`, in order."""
    if not path_exists(spark, path):
        return []
    fs, hpath, _ = _fs(spark, path)
    names = [st.getPath().getName() for st in fs.listStatus(hpath) if st.isDirectory()]
    return sorted(int(n.removeprefix(prefix)) for n in names if n.startswith(prefix))


def folder_size(spark: SparkSession, path: str) -> int:
    """Bytes of all files under `path`."""
    fs, hpath, _ = _fs(spark, path)
    return fs.getContentSummary(hpath).getLength()


def batch_complete(spark: SparkSession, store: str, batch_id: int) -> bool:
    return complete_attempt(spark, batch_path(store, batch_id)) is not None


def complete_batches(spark: SparkSession, store: str) -> list[str]:
    """The finished attempt of every batch in the store."""
    attempts = [complete_attempt(spark, batch_path(store, n))
                for n in numbered_folders(spark, store, "batch_id=")]
    return [a for a in attempts if a]


def next_batch_id(spark: SparkSession, store: str) -> int:
    """The number after the last batch begun in the store."""
    return max(numbered_folders(spark, store, "batch_id="), default=-1) + 1


def read_store(spark: SparkSession, store: str) -> DataFrame | None:
    """All complete batches of the store, or None when there are none."""
    folders = complete_batches(spark, store)
    if not folders:
        return None
    return read_attempts(spark, store, folders, ONBOARDING_SCHEMA,
                         "batch_id bigint, attempt string")


def write_batch(rows: DataFrame, store: str, batch_id: int) -> bool:
    """Write one batch unless it is already complete; True when this call wrote it."""
    spark = rows.sparkSession
    if batch_complete(spark, store, batch_id):
        return False
    attempt = f"{batch_path(store, batch_id)}/{new_attempt()}"
    rows.select(*[F.col(c.split()[0]) for c in ONBOARDING_SCHEMA.split(", ")]).write.parquet(
        attempt)
    return True


def read_batch(spark: SparkSession, store: str, batch_id: int) -> DataFrame:
    attempt = complete_attempt(spark, batch_path(store, batch_id))
    if attempt is None:
        raise LookupError(f"batch {batch_id} has not been written")
    return spark.read.schema(ONBOARDING_SCHEMA).parquet(attempt)
