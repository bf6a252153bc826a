"""Session helpers: a configured SparkSession and the shared folder for job state."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

ROWS_AT_ONCE = {
    "spark.sql.execution.arrow.maxRecordsPerBatch": 1_000,
    "spark.sql.parquet.columnarReaderBatchSize": 1_000,
}


def build_session(master: str = "local[*]", app_name: str = "shelfwise",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """A session with AQE, UTC time and no UI, suited to batch jobs of this package."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.sql.streaming.stateStore.providerClass",
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    )
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def use_small_batches(spark: SparkSession) -> None:
    """Let this session read whole texts, and hand them to Python, at most 1,000 rows at a time.

    With Spark's defaults a batch of long texts fills buffers of tens of megabytes, for which an
    executor's heap grows to its limit. Smaller values that are already set stay.
    """
    for setting, rows in ROWS_AT_ONCE.items():
        if not 0 < int(spark.conf.get(setting)) <= rows:
            spark.conf.set(setting, str(rows))


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, where jobs keep state and cut lineage.

    It is read from the session (`spark.checkpoint.dir`). Only a local-mode session without one
    gets a fresh private folder; a cluster session without one is an error, because a
    machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current is None:
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if configured:
            sc.setCheckpointDir(configured)
        elif sc.master.startswith("local"):
            sc.setCheckpointDir(tempfile.mkdtemp(prefix="shelfwise-"))
        else:
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        current = sc.getCheckpointDir()
    return current


def job_dir(spark: SparkSession, *parts: str) -> str:
    """A folder for one job's durable state under the shared folder."""
    base = shared_dir(spark)
    return "/".join([base.rstrip("/"), "shelfwise", *parts])


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the shared folder, for one run's intermediate tables."""
    return job_dir(spark, "runs", f"{name}-{uuid.uuid4().hex}")


def materialize(df, name: str):
    """Write `df` once as a Parquet table in a new folder under the shared folder and return it
    read back: the rows are computed once, lineage is cut, and the table survives the loss of
    any executor (unlike a cache)."""
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
