"""Jobs over the stock-movement ledger (`inventory_transactions`).

The ledger is append-only and may hold redelivered copies of a movement: identical rows with
the same `id`. Every job here removes copies first with one shuffle keyed on the whole
(id-led) row, which spreads evenly even when one stock row or warehouse is hot, and only then
groups by its own keys with map-side partial aggregation. Filters on `transaction_type` and
`created_at` come before the shuffle, so Catalyst pushes them into the Parquet scan.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.columns import (
    day_before,
    lookback_cutoff,
    lookback_days,
    month_start,
    ntz,
    to_datetime,
    whole_units_between,
)
from shelfwise.session import materialize

SALE = "sale"


def dedupe_ledger(ledger: DataFrame) -> DataFrame:
    """Each movement once. A redelivered copy is identical to the original, id included, so
    removing repeated rows keeps one copy per id; as a plain DISTINCT over the projected
    columns it is a hash aggregation with partial dedupe before the shuffle, with no sort even
    when the rows carry text."""
    if "id" not in ledger.columns:
        raise ValueError("the movement id must be among the deduplicated columns")
    return ledger.distinct()


def sales_since(ledger: DataFrame, cutoff: datetime) -> DataFrame:
    """Rows typed exactly 'sale' at or after `cutoff`; later and future-dated rows count too."""
    return ledger.where((F.col("transaction_type") == SALE) & (F.col("created_at") >= ntz(cutoff)))


def units_sold(ledger: DataFrame, as_of, days: int = 30) -> DataFrame:
    """Net units sold per product and warehouse in the look-back window.

    `net_change` is the sum of the sales' signed changes, `total_sold` its absolute value (so
    mixed signs cancel), `daily_rate` that over the look-back days, `sale_rows` the movements.
    """
    days = lookback_days(days)
    sales = dedupe_ledger(
        sales_since(ledger, lookback_cutoff(as_of, days)).select(
            "id", "product_id", "warehouse_id", "quantity_change"
        )
    )
    return (
        sales.groupBy("product_id", "warehouse_id")
        .agg(
            F.sum("quantity_change").cast("long").alias("net_change"),
            F.count(F.lit(1)).alias("sale_rows"),
        )
        .select(
            "product_id",
            "warehouse_id",
            "net_change",
            F.abs("net_change").alias("total_sold"),
            (F.abs("net_change").cast("double") / F.lit(float(days))).alias("daily_rate"),
            "sale_rows",
        )
    )


def selling_pairs(ledger: DataFrame, as_of, days: int = 30) -> DataFrame:
    """Distinct (product_id, warehouse_id) with a sale since the cutoff, even netting to zero."""
    cutoff = lookback_cutoff(as_of, days)
    return sales_since(ledger, cutoff).select("product_id", "warehouse_id").distinct()


def ledger_balance(ledger: DataFrame) -> DataFrame:
    """Running balance of each stock row after every movement, ordered by time, then id.

    A running sum over one window per stock row would put a hot stock row into one task. The sum
    is split instead: movements are grouped by stock row and calendar day, each day's total is
    prefix-summed over the (much smaller) table of day totals, and each movement adds its
    running sum within its day to the balance before that day. The movements without copies are
    written once to the shared folder, and both sums read them from there.
    """
    moves = materialize(dedupe_ledger(
        ledger.select("id", "inventory_id", "created_at", "quantity_change")
    ).withColumn("day", F.to_date("created_at")), "movements")
    day_totals = moves.groupBy("inventory_id", "day").agg(
        F.sum("quantity_change").cast("long").alias("day_net")
    )
    before = day_totals.select(
        "inventory_id",
        "day",
        F.coalesce(
            F.sum("day_net").over(
                Window.partitionBy("inventory_id")
                .orderBy("day")
                .rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ).alias("opening"),
    )
    within = moves.withColumn(
        "running",
        F.sum("quantity_change").over(
            Window.partitionBy("inventory_id", "day")
            .orderBy("created_at", "id")
            .rowsBetween(Window.unboundedPreceding, 0)
        ),
    )
    return within.join(before, ["inventory_id", "day"]).select(
        "id",
        "inventory_id",
        "created_at",
        "quantity_change",
        (F.col("opening") + F.col("running")).cast("long").alias("balance"),
    )


def ledger_totals(ledger: DataFrame) -> DataFrame:
    """Net change and number of distinct movements per stock row, over all types and dates."""
    return (
        dedupe_ledger(ledger.select("id", "inventory_id", "quantity_change"))
        .groupBy("inventory_id")
        .agg(
            F.sum("quantity_change").cast("long").alias("ledger_total"),
            F.count(F.lit(1)).alias("movements"),
        )
    )


def ledger_reconciliation(inventory: DataFrame, ledger: DataFrame) -> DataFrame:
    """Gap between each stock row's quantity and its ledger net; opening stock shows as a gap."""
    totals = ledger_totals(ledger)
    return (
        inventory.select(F.col("id").alias("inventory_id"), "quantity")
        .join(totals, "inventory_id", "left")
        .select(
            "inventory_id",
            "quantity",
            F.coalesce("ledger_total", F.lit(0)).cast("long").alias("ledger_total"),
            F.coalesce("movements", F.lit(0)).cast("long").alias("movements"),
            (F.col("quantity") - F.coalesce("ledger_total", F.lit(0))).cast("long").alias("gap"),
        )
    )


def transfer_legs(ledger: DataFrame) -> DataFrame:
    """Transfer movements (exact types) that carry a reference, each once."""
    return dedupe_ledger(
        ledger.where(
            F.col("transaction_type").isin("transfer_out", "transfer_in")
            & F.col("reference_id").isNotNull()
        ).select("id", "reference_id", "product_id", "warehouse_id", "transaction_type",
                 "quantity_change")
    )


def pair_transfer_legs(legs: DataFrame) -> DataFrame:
    """Fold deduplicated legs into one row per (reference_id, product_id).

    Both sides are folded in one aggregation (no outer join): each leg adds to the side its type
    names, so an unmatched leg simply leaves the other side empty.
    """
    out = F.col("transaction_type") == "transfer_out"
    inb = F.col("transaction_type") == "transfer_in"
    return legs.groupBy("reference_id", "product_id").agg(
        F.sum(F.when(out, F.col("quantity_change"))).cast("long").alias("out_sum"),
        F.sum(F.when(inb, F.col("quantity_change"))).cast("long").alias("in_sum"),
        F.min(F.when(out, F.col("warehouse_id"))).alias("from_warehouse_id"),
        F.min(F.when(inb, F.col("warehouse_id"))).alias("to_warehouse_id"),
        F.count(F.when(out, F.lit(1))).alias("out_legs"),
        F.count(F.when(inb, F.lit(1))).alias("in_legs"),
    )


def transfer_status(pairs: DataFrame) -> DataFrame:
    """Units per side and the pair's status from the folded sums and leg counts."""
    out_units = F.when(F.col("out_legs") > 0, -F.col("out_sum")).cast("long")
    in_units = F.when(F.col("in_legs") > 0, F.col("in_sum")).cast("long")
    return pairs.select(
        "reference_id",
        "product_id",
        "from_warehouse_id",
        "to_warehouse_id",
        out_units.alias("out_units"),
        in_units.alias("in_units"),
        F.when(F.col("in_legs") == 0, "missing_in")
        .when(F.col("out_legs") == 0, "missing_out")
        .when(out_units == in_units, "matched")
        .otherwise("unbalanced")
        .alias("status"),
    )


def transfer_pairs(ledger: DataFrame) -> DataFrame:
    """Outbound and inbound transfer legs matched on reference and product, with their status."""
    return transfer_status(pair_transfer_legs(transfer_legs(ledger)))


def daily_stock_movements(ledger: DataFrame) -> DataFrame:
    """Daily roll-up per product, warehouse and movement type as stored."""
    q = F.col("quantity_change")
    moves = dedupe_ledger(
        ledger.select("id", "product_id", "warehouse_id", "transaction_type", "quantity_change",
                      "created_at")
    )
    return moves.groupBy(
        "product_id", "warehouse_id", F.to_date("created_at").alias("day"), "transaction_type"
    ).agg(
        F.count(F.lit(1)).alias("movements"),
        F.sum(q).cast("long").alias("net_change"),
        F.coalesce(F.sum(F.when(q > 0, q)), F.lit(0)).cast("long").alias("units_in"),
        F.coalesce(F.sum(F.when(q < 0, -q)), F.lit(0)).cast("long").alias("units_out"),
    )


def smoothed_velocity(ledger: DataFrame, as_of, days: int = 30, alpha: float = 0.3) -> DataFrame:
    """Moving-average and exponentially smoothed daily sales per product and warehouse.

    Day k (1..days) is [as_of - k days, as_of - (k - 1) days). Days without sales count as zero,
    so both averages divide by constants: `days`, and the sum of the weights (1 - alpha)^(k-1).
    The weighted sum is one aggregation, with no per-day rows materialised.
    """
    days = lookback_days(days)
    as_of_dt = to_datetime(as_of)
    start = lookback_cutoff(as_of_dt, days)
    sales = dedupe_ledger(
        ledger.where(
            (F.col("transaction_type") == SALE)
            & (F.col("created_at") >= ntz(start))
            & (F.col("created_at") < ntz(as_of_dt))
        ).select("id", "product_id", "warehouse_id", "quantity_change", "created_at")
    )
    k = day_before(F.col("created_at"), ntz(as_of_dt))
    decay = 1.0 - float(alpha)
    weight_sum = float(days) if decay == 1.0 else (1.0 - decay ** days) / (1.0 - decay)
    sold = -F.col("quantity_change").cast("double")
    return sales.groupBy("product_id", "warehouse_id").agg(
        (F.sum(sold) / F.lit(float(days))).alias("moving_avg"),
        (F.sum(sold * F.pow(F.lit(decay), k - 1)) / F.lit(weight_sum)).alias("smoothed"),
    )


def daily_sales_spread(ledger: DataFrame, as_of, days: int = 30) -> DataFrame:
    """Mean and standard deviation of daily units sold, days without sales counted as zero.

    Both come from sums of whole numbers, so equal days have a deviation of exactly zero.
    """
    days, end = lookback_days(days), ntz(as_of)
    sales = dedupe_ledger(
        ledger.where((F.col("transaction_type") == SALE) & (F.col("created_at") < end)
                     & (F.col("created_at") >= ntz(lookback_cutoff(as_of, days))))
        .select("id", "product_id", "warehouse_id", "quantity_change", "created_at"))
    per_day = sales.groupBy("product_id", "warehouse_id", day_before(F.col("created_at"), end)).agg(
        (-F.sum("quantity_change")).cast("decimal(18,0)").alias("sold"))
    sums = per_day.groupBy("product_id", "warehouse_id").agg(
        F.sum("sold").alias("total"), F.sum(F.col("sold") * F.col("sold")).alias("squares"))
    total, squares = (F.col(c).cast("decimal(18,0)") for c in ("total", "squares"))
    spread = (squares * days - total * total).cast("double")
    return sums.select("product_id", "warehouse_id",
                       (total.cast("double") / days).alias("daily_mean"),
                       (F.sqrt(spread) / days).alias("daily_deviation"))


def dead_stock(inventory: DataFrame, ledger: DataFrame, as_of, days: int = 30) -> DataFrame:
    """Stock on hand whose product and warehouse have no sale since the cutoff.

    One aggregation gives each pair's latest sale; a pair is dormant when that is missing or
    before the cutoff, and then it is also the `last_sale_at` reported.
    """
    cutoff = lookback_cutoff(as_of, days)
    last_sale = (
        ledger.where(F.col("transaction_type") == SALE)
        .groupBy("product_id", "warehouse_id")
        .agg(F.max("created_at").alias("last_sale_at"))
    )
    return (
        inventory.where(F.col("quantity") > 0)
        .select("id", "product_id", "warehouse_id", "quantity")
        .join(last_sale, ["product_id", "warehouse_id"], "left")
        .where(F.col("last_sale_at").isNull() | (F.col("last_sale_at") < ntz(cutoff)))
        .select("id", "product_id", "warehouse_id", "quantity", "last_sale_at")
    )


def future_dated_movements(ledger: DataFrame, as_of) -> DataFrame:
    """Movements dated after `as_of`, with whole hours ahead of it."""
    as_of_lit = ntz(as_of)
    return dedupe_ledger(
        ledger.where(F.col("created_at") > as_of_lit).select(
            "id", "product_id", "warehouse_id", "transaction_type", "quantity_change", "created_at"
        )
    ).withColumn("hours_ahead", whole_units_between(as_of_lit, F.col("created_at"), 3_600))


def movement_audit_by_user(ledger: DataFrame) -> DataFrame:
    """Movements and net units per user or integration, month and movement type."""
    moves = dedupe_ledger(
        ledger.select("id", "performed_by", "transaction_type", "quantity_change", "created_at")
    )
    return moves.groupBy(
        "performed_by", month_start(F.col("created_at")).alias("month"), "transaction_type"
    ).agg(
        F.count(F.lit(1)).alias("movements"),
        F.sum("quantity_change").cast("long").alias("net_change"),
    )


def adjustment_shrinkage(ledger: DataFrame) -> DataFrame:
    """Units lost and found through manual adjustments per warehouse and month."""
    q = F.col("quantity_change")
    moves = dedupe_ledger(
        ledger.where(F.col("transaction_type") == "adjustment").select(
            "id", "warehouse_id", "quantity_change", "created_at"
        )
    )
    agg = moves.groupBy("warehouse_id", month_start(F.col("created_at")).alias("month")).agg(
        F.count(F.lit(1)).alias("adjustments"),
        F.coalesce(F.sum(F.when(q < 0, -q)), F.lit(0)).cast("long").alias("units_lost"),
        F.coalesce(F.sum(F.when(q > 0, q)), F.lit(0)).cast("long").alias("units_found"),
    )
    return agg.withColumn("net_change", (F.col("units_found") - F.col("units_lost")).cast("long"))


def product_units_sold(ledger: DataFrame, as_of, days: int = 30) -> DataFrame:
    """Units sold per product over all warehouses: minus the net of its sales since the cutoff."""
    sales = dedupe_ledger(
        sales_since(ledger, lookback_cutoff(as_of, days)).select("id", "product_id",
                                                                 "quantity_change")
    )
    return sales.groupBy("product_id").agg(
        (-F.sum("quantity_change")).cast("long").alias("units_sold")
    )


def top_selling_products(ledger: DataFrame, products: DataFrame, as_of, days: int = 30,
                         k: int = 10) -> DataFrame:
    """Each tenant's k best-selling products, by units sold, then product id.

    `row_number() <= k` over the tenant window plans as a group limit, so each task keeps only
    k rows per tenant before the shuffle, and a large tenant costs no more than a small one.
    """
    units = product_units_sold(ledger, as_of, days)
    ranked = units.join(
        products.select(F.col("id").alias("product_id"), "company_id"), "product_id"
    ).withColumn(
        "rank",
        F.row_number().over(
            Window.partitionBy("company_id").orderBy(F.desc("units_sold"), F.asc("product_id"))
        ),
    )
    return ranked.where(F.col("rank") <= k).select(
        "company_id", F.col("rank").cast("int").alias("rank"), "product_id", "units_sold"
    )


def approx_sale_size_quantiles(ledger: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of sale size per warehouse, exact counts.

    One sketch per warehouse (mergeable, so partial aggregation applies) answers all three
    quantiles, which keeps them ordered; its rank error is 1/accuracy of the warehouse's rows.
    """
    sizes = dedupe_ledger(
        ledger.where(F.col("transaction_type") == SALE).select(
            "id", "warehouse_id", "quantity_change"
        )
    ).select("warehouse_id", F.abs("quantity_change").alias("size"))
    q = F.percentile_approx("size", [0.5, 0.9, 0.99], accuracy)
    return sizes.groupBy("warehouse_id").agg(
        F.count(F.lit(1)).alias("sale_rows"), q.alias("q")
    ).select(
        "warehouse_id",
        "sale_rows",
        F.col("q")[0].cast("int").alias("p50"),
        F.col("q")[1].cast("int").alias("p90"),
        F.col("q")[2].cast("int").alias("p99"),
    )


def approx_distinct_products_sold(ledger: DataFrame, warehouses: DataFrame,
                                  rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct products sold per tenant and month.

    Copies need no removal: a sketch counts a repeated product once anyway.
    """
    sales = ledger.where(F.col("transaction_type") == SALE).select(
        "product_id", "warehouse_id", "created_at"
    )
    sites = warehouses.select(F.col("id").alias("warehouse_id"), "company_id")
    return (
        sales.join(sites, "warehouse_id")
        .groupBy("company_id", month_start(F.col("created_at")).alias("month"))
        .agg(F.approx_count_distinct("product_id", rsd).alias("distinct_products"))
    )


def approx_top_sellers(ledger: DataFrame, as_of, days: int = 30, share: float = 0.01) -> DataFrame:
    """Products holding at least `share` of all units sold in the window.

    Per-product totals come from one distributed aggregation (bounded memory per task, with
    spilling); the grand total is a single number taken from those totals, and the filter keeps
    the heavy hitters. The totals are exact, so the estimate carries no error.
    """
    units = product_units_sold(ledger, as_of, days).persist()
    total = units.where(F.col("units_sold") > 0).agg(F.sum("units_sold")).first()[0] or 0
    return units.where(
        (F.col("units_sold") > 0) & (F.col("units_sold") >= F.lit(float(share) * float(total)))
    ).select("product_id", F.col("units_sold").alias("units_estimate"))
