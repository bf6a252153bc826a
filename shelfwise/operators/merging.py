"""Merging products that a tenant holds several times under one SKU."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.operators.catalog import normalised_sku
from shelfwise.session import materialize
from shelfwise.sources.tables import table_path


def duplicate_products(products: DataFrame) -> DataFrame:
    """(product_id, kept_id) of every product whose tenant has an older one with the same SKU, apart
    from case and outer white space. Blank SKUs are never the same."""
    keyed = products.select("id", "company_id", normalised_sku(F.col("sku")).alias("sku")).where(
        F.col("sku") != "")
    shared = keyed.groupBy("company_id", "sku").agg(
        F.min("id").alias("kept_id"), F.max("id").alias("last")).where("kept_id < last")
    return keyed.join(shared, ["company_id", "sku"]).where("id != kept_id").select(
        F.col("id").alias("product_id"), "kept_id")


def references(tables: Mapping[str, DataFrame], merged: DataFrame) -> DataFrame:
    """Per merged product, the rows of each table that name it, copies of a movement counted once."""
    lines = tables["product_bundles"]
    named = {
        "stock_rows": tables["inventory"].select("product_id", "id"),
        "movements": tables["inventory_transactions"].select("product_id", "id"),
        "order_lines": tables["purchase_order_items"].select("product_id", "id"),
        "sourcing_options": tables["product_suppliers"].select("product_id", "id"),
        "bundle_lines": lines.select(F.col("bundle_id").alias("product_id"), "id").unionByName(
            lines.select(F.col("component_id").alias("product_id"), "id")),
    }
    rows = merged.select("product_id", F.lit(None).cast("string").alias("kind"),
                         F.lit(None).cast("long").alias("id"))
    for kind, ids in named.items():
        rows = rows.unionByName(ids.join(merged.select("product_id"), "product_id", "left_semi")
                                .select("product_id", F.lit(kind).alias("kind"), "id").distinct())
    return rows.groupBy("product_id").agg(*[F.count(F.when(F.col("kind") == kind, 1)).alias(kind)
                                            for kind in named])


def _renamed(df: DataFrame, column: str, names: DataFrame) -> DataFrame:
    """`df` with the ids in `column` replaced as `names` (old, new) says."""
    replaced = df.join(names.toDF(column, "_new"), column, "left")
    return replaced.withColumn(column, F.coalesce("_new", column)).select(*df.columns)


def merged_tables(tables: Mapping[str, DataFrame], merged: DataFrame) -> dict[str, DataFrame]:
    """The six tables that name products, after the merge.

    Stock rows that share product and warehouse then become the oldest of them, which takes over their
    units and movements.
    """
    stock = _renamed(tables["inventory"], "product_id", merged)
    place = ["product_id", "warehouse_id"]
    shared = stock.groupBy(*place).agg(
        F.min("id").alias("_kept"), F.max("id").alias("_last"), F.sum("quantity").alias("_quantity"),
        F.sum("reserved_qty").alias("_reserved")).where("_kept < _last")
    joined = stock.join(shared, place, "left")
    folded = materialize(joined.where("id != _kept").select("id", "_kept"), "folded-stock")
    units = {c: F.coalesce(total, c).cast("int") for c, total in
             (("quantity", "_quantity"), ("reserved_qty", "_reserved"))}
    movements = _renamed(tables["inventory_transactions"], "product_id", merged)
    bundles = _renamed(tables["product_bundles"], "bundle_id", merged)
    return {
        "products": tables["products"].join(
            merged.select(F.col("product_id").alias("id")), "id", "left_anti").select(
            *tables["products"].columns),
        "inventory": joined.where("_kept IS NULL OR id = _kept").withColumns(units).select(
            *stock.columns),
        "inventory_transactions": _renamed(movements, "inventory_id", folded),
        "product_bundles": _renamed(bundles, "component_id", merged),
        "product_suppliers": _renamed(tables["product_suppliers"], "product_id", merged),
        "purchase_order_items": _renamed(tables["purchase_order_items"], "product_id", merged),
    }


def merge_duplicate_products(tables: Mapping[str, DataFrame], out: str) -> DataFrame:
    """Write the six tables after the merge to the new folder `out`; return each product merged away with
    the product kept and how many rows named it. Merging the written tables again changes nothing."""
    merged = materialize(duplicate_products(tables["products"]), "merged-products")
    for name, df in merged_tables(tables, merged).items():
        df.write.parquet(table_path(out, name))
    return merged.join(references(tables, merged), "product_id")
