"""Exact 1-based ranking within groups that stays balanced when one group holds most rows.

`row_number()` over `Window.partitionBy(group)` sends every row of a group to one task. Here the
rows are range-partitioned on (group, order keys) instead, so a hot group spans many tasks; each
task numbers its sorted rows, a small table of per-task counts per group gives every task its
offset within the group, and the offsets are joined back. The result equals
`row_number().over(Window.partitionBy(group).orderBy(keys))` for a total order on the keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.session import shared_dir


def rank_within_groups(df: DataFrame, group: str, order: list[Column], rank_col: str = "rank",
                       count_col: str | None = None, partitions: int | None = None) -> DataFrame:
    """Add `rank_col` (1-based position within `group` by `order`) and optionally the group size.

    `order` must make the order total (end it with a unique key), or ranks of tied rows are
    arbitrary. The numbered rows are checkpointed to the shared folder so that both passes over
    them, and any recomputation after a lost executor, see the same numbering.
    """
    spark = df.sparkSession
    shared_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(group).asc_nulls_last(), *order]
    numbered = (
        df.repartitionByRange(n, *keys)
        .sortWithinPartitions(*keys)
        .withColumn("_task", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    per_task = numbered.groupBy("_task", group).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first")
    )
    in_group = Window.partitionBy(group).orderBy("_task")
    offsets = per_task.select(
        "_task",
        group,
        "_first",
        F.coalesce(
            F.sum("_n").over(in_group.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_before"),
        F.sum("_n").over(Window.partitionBy(group)).alias("_size"),
    )
    offsets = offsets.withColumnRenamed(group, "_group")
    ranked = (
        numbered.join(
            offsets,
            (numbered["_task"] == offsets["_task"]) & numbered[group].eqNullSafe(offsets["_group"]),
        )
        .drop(offsets["_task"])
        .drop("_group")
        .withColumn(rank_col,
                    (F.col("_before") + F.col("_pos") - F.col("_first") + 1).cast("long"))
    )
    if count_col:
        ranked = ranked.withColumn(count_col, F.col("_size").cast("long"))
    return ranked.drop("_task", "_pos", "_first", "_before", "_size")
