"""Catalogue and stock snapshots: ghost products, SKU collisions, margins, availability,
stock-take age, tenant sizes and stock valuation."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.columns import ntz, strip_space, to_datetime, whole_units_between


def ghost_products(products: DataFrame, inventory: DataFrame) -> DataFrame:
    """Products with no stock row in any warehouse, inactive ones included."""
    return products.select(
        F.col("id").alias("product_id"), "company_id", "sku", "is_active"
    ).join(inventory.select("product_id"), "product_id", "left_anti")


def normalised_sku(sku):
    """SKU as onboarding normalises it: Unicode white space stripped at both ends, upper case."""
    return F.upper(strip_space(sku))


def sku_case_collisions(products: DataFrame) -> DataFrame:
    """Products of one tenant whose distinct stored SKUs normalise to the same value.

    A group has two distinct stored values exactly when its smallest and largest differ, which
    a partial aggregation finds without collecting any group's values.
    """
    keyed = products.select(
        F.col("id").alias("product_id"), "company_id", "sku",
        normalised_sku(F.col("sku")).alias("normalised_sku"),
    )
    groups = keyed.groupBy("company_id", "normalised_sku").agg(
        F.min("sku").alias("_lo"), F.max("sku").alias("_hi")
    ).where(F.col("_lo") != F.col("_hi")).select("company_id", "normalised_sku")
    return keyed.join(groups, ["company_id", "normalised_sku"]).select(
        "company_id", "normalised_sku", "product_id", "sku"
    )


def negative_margin_products(products: DataFrame) -> DataFrame:
    """Products whose cost is above their price, inactive ones included."""
    return products.where(F.col("cost_price") > F.col("price")).select(
        F.col("id").alias("product_id"), "company_id", "price", "cost_price",
        (F.col("price") - F.col("cost_price")).cast("decimal(13,2)").alias("margin"),
    )


def available_stock(inventory: DataFrame) -> DataFrame:
    """Available to promise (on hand minus reserved) per stock row, and whether it is oversold."""
    available = F.col("quantity").cast("long") - F.col("reserved_qty").cast("long")
    return inventory.select(
        "id", "product_id", "warehouse_id", "quantity", "reserved_qty",
        available.alias("available"), (available < 0).alias("oversold"),
    )


def stock_count_due(inventory: DataFrame, as_of, days: int = 90) -> DataFrame:
    """Stock rows never counted, or last counted before `as_of` minus `days`."""
    cutoff = to_datetime(as_of) - timedelta(days=days)
    counted = F.col("last_counted_at")
    return inventory.where(counted.isNull() | (counted < ntz(cutoff))).select(
        "id", "product_id", "warehouse_id", "last_counted_at",
        whole_units_between(counted, ntz(as_of), 86_400).alias("days_since_count"),
    )


def tenant_overview(companies: DataFrame, warehouses: DataFrame, products: DataFrame,
                    suppliers: DataFrame, inventory: DataFrame) -> DataFrame:
    """Sites, catalogue, suppliers and units in stock per tenant; zero, never null."""
    def counts(df: DataFrame, total: str, active: str | None) -> DataFrame:
        aggs = [F.count(F.lit(1)).alias(total)]
        if active:
            aggs.append(F.count(F.when(F.col("is_active"), F.lit(1))).alias(active))
        return df.groupBy(F.col("company_id")).agg(*aggs)

    stock_units = (
        inventory.select("warehouse_id", "quantity")
        .join(warehouses.select(F.col("id").alias("warehouse_id"), "company_id"), "warehouse_id")
        .groupBy("company_id")
        .agg(F.sum("quantity").cast("long").alias("stock_units"))
    )
    out = companies.select(F.col("id").alias("company_id"))
    for part in (
        counts(warehouses, "warehouses", "active_warehouses"),
        counts(products, "products", "active_products"),
        counts(suppliers, "suppliers", None),
        stock_units,
    ):
        out = out.join(part, "company_id", "left")
    cols = ["warehouses", "active_warehouses", "products", "active_products", "suppliers",
            "stock_units"]
    return out.select(
        "company_id", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in cols]
    )


def tenant_inventory_valuation(inventory: DataFrame, products: DataFrame,
                               warehouses: DataFrame) -> DataFrame:
    """Stock value per tenant and warehouse at cost and at price, with uncosted rows counted."""
    qty = F.col("quantity").cast("decimal(10,0)")
    joined = (
        inventory.select("product_id", "warehouse_id", "quantity")
        .join(products.select(F.col("id").alias("product_id"), "price", "cost_price"),
              "product_id")
        .join(warehouses.select(F.col("id").alias("warehouse_id"), "company_id"),
              "warehouse_id")
    )
    zero = F.lit(0).cast("decimal(38,2)")
    return joined.groupBy("company_id", "warehouse_id").agg(
        F.sum("quantity").cast("long").alias("units"),
        F.coalesce(F.sum(qty * F.col("cost_price")), zero).cast("decimal(38,2)")
        .alias("cost_value"),
        F.coalesce(F.sum(qty * F.col("price")), zero).cast("decimal(38,2)").alias("price_value"),
        F.count(F.when(F.col("cost_price").isNull(), F.lit(1))).alias("uncosted_rows"),
    )
