"""Cleaning the exported tables so that they load under the model's constraints.

Tables are cleaned in dependency order, parents first, and each is written before its children are
judged. A row that refers to a rejected row is thus rejected itself, all the way down, and only rows that
pass everything else compete for a unique key. Rejected rows are few, so each table is read through once
and compared with them, instead of being joined whole to its parents.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.operators.integrity import local_rules, missing_references
from shelfwise.schema import FOREIGN_KEYS, SET_NULL, TABLES, UNIQUE_KEYS
from shelfwise.sources.tables import read_table, table_path


def _first_broken_rule(table: str) -> Column:
    """'not_null', 'range' or 'length', in this order, for the first kind of rule a row breaks."""
    return F.coalesce(*[F.when(broken, F.lit(rule.split(":")[0]))
                        for rule, broken in local_rules(table)])


def _rejected(df: DataFrame, table: str, parents: Mapping[str, DataFrame]) -> DataFrame:
    """The rows of `df` that can't be kept, whole, with the reason."""
    judged = df.withColumn("reason", _first_broken_rule(table))
    for child, column, parent, action in FOREIGN_KEYS:
        if child == table and action != SET_NULL:
            missing = missing_references(df, column, parents[parent]).select(
                F.col("id").alias(column), F.lit(True).alias("_gone"))
            judged = judged.join(missing, column, "left")
            judged = judged.withColumn("reason", F.coalesce(
                "reason", F.when(F.col("_gone"), F.lit("fk")))).drop("_gone")
    judged = judged.select(*df.columns, "reason")
    for key in [columns for name, columns in UNIQUE_KEYS if name == table and columns != ("id",)]:
        repeated = judged.where("reason IS NULL").dropna(subset=list(key)).groupBy(*key).agg(
            F.min("id").alias("_kept"), F.max("id").alias("_last")).where("_kept < _last")
        judged = judged.join(repeated.drop("_last"), list(key), "left").withColumn("reason", F.coalesce(
            "reason", F.when(F.col("id") != F.col("_kept"), F.lit("unique"))))
    return judged.where("reason IS NOT NULL").select(*df.columns, "reason").distinct()


def _cleared(df: DataFrame, table: str, parents: Mapping[str, DataFrame]) -> DataFrame:
    """`df` with optional references to rows that are gone set to null."""
    for child, column, parent, action in FOREIGN_KEYS:
        if child == table and action == SET_NULL:
            missing = missing_references(df, column, parents[parent]).select(
                F.col("id").alias(column), F.lit(True).alias("_gone"))
            df = df.join(missing, column, "left").withColumn(
                column, F.when(F.col("_gone").isNull(), F.col(column))).select(*df.columns)
    return df


def clean_tables(tables: Mapping[str, DataFrame], out: str) -> DataFrame:
    """Write all tables without the rows that break a constraint, and those rows apart.

    The new folder `out` gets the eleven cleaned tables, each row once, and under `rejected` every
    table's rejected rows with their `reason`: 'not_null', 'range', 'length', 'fk' or 'unique', the first
    that applies. Returns (table_name, row_id, reason). Cleaning the written tables rejects nothing.
    """
    spark = tables["companies"].sparkSession
    kept: dict[str, DataFrame] = {}
    found = []
    for name in TABLES:
        path = table_path(f"{out}/rejected", name)
        _rejected(tables[name], name, kept).write.parquet(path)
        rejected = spark.read.parquet(path)
        clean = tables[name].where("id IS NOT NULL").join(
            rejected.where("id IS NOT NULL").select("id"), "id", "left_anti").select(
            *tables[name].columns).distinct()
        _cleared(clean, name, kept).write.parquet(table_path(out, name))
        kept[name] = read_table(spark, out, name)
        found.append(rejected.select(F.lit(name).alias("table_name"), F.col("id").alias("row_id"),
                                     "reason"))
    rows = found[0]
    for part in found[1:]:
        rows = rows.unionByName(part)
    return rows
