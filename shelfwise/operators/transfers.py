"""Covering low stock at one warehouse from spare stock at the tenant's other warehouses."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.operators.ledger import selling_pairs


def stock_positions(warehouses: DataFrame, products: DataFrame, inventory: DataFrame,
                    selling: DataFrame) -> DataFrame:
    """Units needed or spare for each product and warehouse, where there are any.

    A site needs units when its active product is below the threshold and sells there. Elsewhere,
    what is neither reserved nor kept up to the threshold is spare.
    """
    held = inventory.groupBy("product_id", "warehouse_id").agg(
        F.sum("quantity").alias("quantity"), F.sum("reserved_qty").alias("reserved"))
    terms = products.select(F.col("id").alias("product_id"), "is_active",
                            F.col("low_stock_threshold").alias("threshold"))
    sites = warehouses.select(F.col("id").alias("warehouse_id"), "company_id")
    sells = selling.select("product_id", "warehouse_id", F.lit(True).alias("sells"))
    needy = F.col("is_active") & F.col("sells") & (F.col("quantity") < F.col("threshold"))
    position = held.join(terms, "product_id").join(sites, "warehouse_id").join(
        sells, ["product_id", "warehouse_id"], "left").withColumn(
        "needs", F.coalesce(needy, F.lit(False)))
    return position.select(
        "company_id", "product_id", "warehouse_id", "quantity", "needs",
        F.when(F.col("needs"), F.col("threshold") - F.col("quantity"))
        .otherwise(F.col("quantity") - F.col("reserved") - F.col("threshold")).alias("units"),
    ).where(F.col("units") > 0)


def match_positions(positions: DataFrame) -> DataFrame:
    """Serve needs by lowest stock from the largest spares, emptying one before the next.

    Laid end to end, the needs of a product cover a line of units, and so do its spares. Where any need
    or spare ends, the line is cut. Each piece then belongs to one need and one spare, those that end
    next, so two sorts per product replace a comparison of all its sites with each other.
    """
    group = ["company_id", "product_id"]
    first = F.when(F.col("needs"), F.col("quantity")).otherwise(-F.col("units"))
    served = Window.partitionBy(*group, "needs").orderBy("first", "warehouse_id")
    laid = positions.withColumn("first", first).withColumn("end", F.sum("units").over(served))
    along = Window.partitionBy(*group).orderBy("end", "needs")
    ahead = along.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    pieces = laid.select(
        *group,
        F.first(F.when(~F.col("needs"), F.col("warehouse_id")), True).over(ahead)
        .alias("from_warehouse_id"),
        F.first(F.when(F.col("needs"), F.col("warehouse_id")), True).over(ahead)
        .alias("to_warehouse_id"),
        (F.col("end") - F.lag("end", 1, 0).over(along)).cast("long").alias("units"))
    return pieces.where("units > 0").dropna(subset=["from_warehouse_id", "to_warehouse_id"])


def transfer_suggestions(warehouses: DataFrame, products: DataFrame, inventory: DataFrame,
                         ledger: DataFrame, as_of, days: int = 30) -> DataFrame:
    """Units to move per product and pair of the tenant's warehouses: for every product, either all
    need is met or all spare stock is used."""
    return match_positions(stock_positions(warehouses, products, inventory,
                                           selling_pairs(ledger, as_of, days)))
