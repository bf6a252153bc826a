"""Delete propagation through the foreign keys: cascade, set null, and blocking references.

The tables form a directed acyclic graph of references, so the fixed point of "every row whose
cascade reference points at a deleted row is deleted too" is reached in one pass over the
tables in dependency order, each step a semi-join of a child table to its parents' deleted ids.
The whole cascade is computed first; the delete is then refused if any surviving row points at
a deleted one through a blocking reference.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.schema import BLOCK, CASCADE, FOREIGN_KEYS, SET_NULL, TABLES


def _ids(spark, ids: Iterable[int] | DataFrame) -> DataFrame:
    if isinstance(ids, DataFrame):
        return ids.select(F.col(ids.columns[0]).cast("long").alias("id")).distinct()
    return spark.createDataFrame([(int(i),) for i in ids], "id bigint")


def deleted_sets(tables: Mapping[str, DataFrame], table: str,
                 ids: Iterable[int] | DataFrame) -> dict[str, DataFrame]:
    """Ids deleted per table: the given rows of `table` plus their cascade descendants."""
    if table not in TABLES:
        raise KeyError(table)
    spark = tables[table].sparkSession
    start = _ids(spark, ids)
    deleted: dict[str, DataFrame] = {}
    for name in TABLES:
        df = tables[name]
        parts = []
        if name == table:
            parts.append(df.select("id").join(start, "id", "left_semi"))
        for child, column, parent, action in FOREIGN_KEYS:
            if child == name and action == CASCADE and parent in deleted:
                parts.append(df.select("id", column).join(
                    deleted[parent].withColumnRenamed("id", column), column, "left_semi"
                ).select("id"))
        if parts:
            out = parts[0]
            for part in parts[1:]:
                out = out.unionByName(part)
            deleted[name] = out.where(F.col("id").isNotNull()).distinct()
    return deleted


def delete_blockers(tables: Mapping[str, DataFrame], table: str,
                    ids: Iterable[int] | DataFrame,
                    deleted: dict[str, DataFrame] | None = None) -> DataFrame:
    """Surviving rows whose blocking reference points at a deleted row: `blocks:<column>`."""
    deleted = deleted if deleted is not None else deleted_sets(tables, table, ids)
    spark = tables[table].sparkSession
    parts = []
    for child, column, parent, action in FOREIGN_KEYS:
        if action != BLOCK or parent not in deleted:
            continue
        rows = tables[child].select("id", column).join(
            deleted[parent].withColumnRenamed("id", column), column, "left_semi"
        )
        if child in deleted:
            rows = rows.join(deleted[child], "id", "left_anti")
        parts.append(rows.select(F.lit(child).alias("table_name"),
                                 F.lit(f"blocks:{column}").alias("rule"),
                                 F.col("id").alias("row_id")))
    if not parts:
        return spark.createDataFrame([], "table_name string, rule string, row_id bigint")
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.distinct()


def delete_set_null(products: DataFrame, category_ids: Iterable[int] | DataFrame) -> DataFrame:
    """Products with `category_id` cleared where it names a deleted category; no row removed."""
    gone = _ids(products.sparkSession, category_ids).select(
        F.col("id").alias("category_id"), F.lit(True).alias("_gone"))
    return products.join(gone, "category_id", "left").withColumn(
        "category_id", F.when(F.col("_gone").isNull(), F.col("category_id"))
    ).select(*products.columns)


def deleted_rows(deleted: dict[str, DataFrame]) -> DataFrame:
    """The deleted set as (table_name, row_id)."""
    parts = [d.select(F.lit(name).alias("table_name"), F.col("id").alias("row_id"))
             for name, d in deleted.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def changed_tables(deleted: dict[str, DataFrame]) -> set[str]:
    """Tables the delete changes: those losing rows, and children whose set-null parent loses
    rows. Every other table stays as stored and need not be rewritten."""
    losing = {name for name, ids in deleted.items() if not ids.isEmpty()}
    cleared = {child for child, _, parent, action in FOREIGN_KEYS
               if action == SET_NULL and parent in losing}
    return losing | cleared


def tables_after_delete(tables: Mapping[str, DataFrame],
                        deleted: dict[str, DataFrame],
                        only: set[str] | None = None) -> dict[str, DataFrame]:
    """Tables without their deleted rows; products of deleted categories lose the category.

    With `only`, just those tables are returned (the others are unchanged by the delete).
    """
    out: dict[str, DataFrame] = {}
    for name in TABLES:
        if only is not None and name not in only:
            continue
        df = tables[name]
        if name in deleted:
            df = df.join(deleted[name], "id", "left_anti").select(*tables[name].columns)
        for child, column, parent, action in FOREIGN_KEYS:
            if child == name and action == SET_NULL and parent in deleted:
                gone = deleted[parent].select(F.col("id").alias(column),
                                              F.lit(True).alias("_gone"))
                df = df.join(gone, column, "left").withColumn(
                    column, F.when(F.col("_gone").isNull(), F.col(column))
                ).select(*tables[name].columns)
        out[name] = df
    return out


def delete_cascade(
    tables: Mapping[str, DataFrame], table: str, ids: Iterable[int] | DataFrame,
) -> tuple[DataFrame, dict[str, DataFrame] | None]:
    """The deleted rows and the changed tables after the delete, or no rows and None when
    blocked. Tables the delete leaves unchanged are not in the returned mapping."""
    deleted = {k: v.persist() for k, v in deleted_sets(tables, table, ids).items()}
    blockers = delete_blockers(tables, table, ids, deleted)
    if not blockers.isEmpty():
        spark = tables[table].sparkSession
        return spark.createDataFrame([], "table_name string, row_id bigint"), None
    return deleted_rows(deleted), tables_after_delete(tables, deleted, changed_tables(deleted))
