"""Purchase orders: totals, supplier delivery, inbound units, receipts and spend."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.columns import fractional_days_between, month_start
from shelfwise.operators.ledger import dedupe_ledger

RECEIVED = "received"
SUBMITTED = "submitted"


def line_amounts(items: DataFrame) -> DataFrame:
    """Exact value and count of the lines of each order."""
    amount = (F.col("quantity").cast("decimal(10,0)") * F.col("unit_price"))
    return items.groupBy("po_id").agg(
        F.sum(amount).cast("decimal(38,2)").alias("line_total"),
        F.count(F.lit(1)).alias("lines"),
    )


def purchase_order_totals(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Each order's line total against its stored total; items naming no order are ignored."""
    lines = line_amounts(items)
    line_total = F.coalesce("line_total", F.lit(0).cast("decimal(38,2)"))
    return orders.select(F.col("id").alias("po_id"), "status", "total_amount").join(
        lines, "po_id", "left"
    ).select(
        "po_id",
        "status",
        "total_amount",
        line_total.cast("decimal(38,2)").alias("line_total"),
        F.coalesce("lines", F.lit(0)).cast("long").alias("lines"),
        (F.col("total_amount") - line_total).cast("decimal(38,2)").alias("gap"),
    )


def supplier_delivery_performance(orders: DataFrame) -> DataFrame:
    """Received orders per supplier, on-time share, mean delay and mean actual lead time."""
    received = orders.where(
        (F.col("status") == RECEIVED) & F.col("received_date").isNotNull()
    )
    has_expected = F.col("expected_date").isNotNull()
    return received.groupBy("supplier_id").agg(
        F.count(F.lit(1)).alias("received_orders"),
        F.avg(F.when(has_expected,
                     (F.col("received_date") <= F.col("expected_date")).cast("double")))
        .alias("on_time_rate"),
        F.avg(F.when(has_expected,
                     fractional_days_between(F.col("expected_date"), F.col("received_date"))))
        .alias("avg_delay_days"),
        F.avg(fractional_days_between(F.col("order_date"), F.col("received_date")))
        .alias("avg_lead_days"),
    )


def open_purchase_orders_inbound(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Units on submitted orders per product and destination warehouse, and the next arrival."""
    open_orders = orders.where(F.col("status") == SUBMITTED).select(
        F.col("id").alias("po_id"), "warehouse_id", "expected_date"
    )
    return (
        items.select("po_id", "product_id", "quantity")
        .join(open_orders, "po_id")
        .groupBy("product_id", "warehouse_id")
        .agg(
            F.sum("quantity").cast("long").alias("units_on_order"),
            F.count_distinct("po_id").alias("orders"),
            F.min("expected_date").alias("next_expected"),
        )
    )


def po_receipt_reconciliation(orders: DataFrame, items: DataFrame,
                              ledger: DataFrame) -> DataFrame:
    """Units ordered on received orders against purchase movements booked with 'PO-<id>'.

    Bookings count whatever the order's status, so goods booked on an order that was never marked
    received show up as over. Both sides are summed per (po_id, product_id) and folded in one aggregation over their
    union, which gives one row per pair on either side without an outer join.
    """
    received = orders.where(F.col("status") == RECEIVED).select(F.col("id").alias("po_id"))
    ordered = items.select("po_id", "product_id", F.col("quantity").cast("long").alias("q")).join(
        received, "po_id", "left_semi"
    ).select("po_id", "product_id", F.col("q").alias("ordered"),
             F.lit(None).cast("long").alias("booked"))
    ref = F.col("reference_id")
    bookings = dedupe_ledger(
        ledger.where((F.col("transaction_type") == "purchase") & ref.rlike(r"^PO-(0|[1-9][0-9]*)\z"))
        .select("id", "product_id", "quantity_change", "reference_id")
    ).select(
        F.expr("try_cast(substring(reference_id, 4) AS BIGINT)").alias("po_id"),
        "product_id",
        F.lit(None).cast("long").alias("ordered"),
        F.col("quantity_change").cast("long").alias("booked"),
    ).where(F.col("po_id").isNotNull())
    folded = ordered.unionByName(bookings).groupBy("po_id", "product_id").agg(
        F.coalesce(F.sum("ordered"), F.lit(0)).cast("long").alias("ordered"),
        F.coalesce(F.sum("booked"), F.lit(0)).cast("long").alias("booked"),
    )
    return folded.withColumn(
        "status",
        F.when(F.col("booked") == F.col("ordered"), "matched")
        .when(F.col("booked") < F.col("ordered"), "short")
        .otherwise("over"),
    )


def supplier_spend_monthly(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Spend per tenant, supplier and month of order on received orders, itemless ones counted."""
    lines = line_amounts(items)
    received = orders.where(F.col("status") == RECEIVED).select(
        F.col("id").alias("po_id"), "company_id", "supplier_id",
        month_start(F.col("order_date")).alias("month"),
    )
    return received.join(lines, "po_id", "left").groupBy("company_id", "supplier_id", "month").agg(
        F.count(F.lit(1)).alias("orders"),
        F.coalesce(F.sum("line_total"), F.lit(0)).cast("decimal(38,2)").alias("spend"),
    )
