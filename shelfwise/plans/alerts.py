"""The low-stock alert report and the jobs built on its alert rows.

A stock row alerts when its warehouse belongs to the tenant (the warehouse's own activity flag
is ignored), its product is active, its quantity is below the product's threshold (a null
threshold never alerts) and its product sold at that warehouse in the look-back window. Units
sold come from the ledger, aggregated to (product, warehouse) before any join; the supplier is
looked up only for products that alert.

    ledger -> recent sales -> units_sold ----------------------------.  inner
    inventory x active products x tenant's warehouses -> below threshold -> candidates
    product_suppliers x active suppliers -> preferred_supplier -------'  left
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.columns import (
    days_until_stockout,
    lookback_cutoff,
    lookback_days,
    page_number,
    page_size,
    stock_ratio,
    supplier_struct,
)
from shelfwise.operators.bundles import containing_bundles
from shelfwise.operators.ledger import dedupe_ledger, sales_since
from shelfwise.operators.ranking import rank_within_groups
from shelfwise.operators.suppliers import preferred_supplier
from shelfwise.session import materialize

ALERT_COLUMNS = (
    "product_id", "product_name", "sku", "warehouse_id", "warehouse_name", "current_stock",
    "threshold", "days_until_stockout", "supplier",
)


def lookup_company(companies: DataFrame, company_id: int) -> None:
    """Raise `LookupError` for an unknown tenant; a known one with no alerts is not an error."""
    if companies.where(F.col("id") == F.lit(company_id)).select("id").isEmpty():
        raise LookupError(f"company {company_id} not found")


def low_stock(tables: Mapping[str, DataFrame], company_id: int | None = None,
              warehouse_id: int | None = None) -> DataFrame:
    """Stock rows below their active product's threshold at the tenant's warehouses."""
    sites = tables["warehouses"].select(
        F.col("id").alias("warehouse_id"), F.col("name").alias("warehouse_name"), "company_id"
    )
    if company_id is not None:
        sites = sites.where(F.col("company_id") == F.lit(company_id))
    if warehouse_id is not None:
        sites = sites.where(F.col("warehouse_id") == F.lit(warehouse_id))
    products = tables["products"].where(F.col("is_active")).select(
        F.col("id").alias("product_id"), F.col("name").alias("product_name"), "sku",
        F.col("low_stock_threshold").alias("threshold"),
    )
    stock = tables["inventory"].select(
        F.col("id").alias("stock_id"), "product_id", "warehouse_id",
        F.col("quantity").alias("current_stock"),
    )
    return (
        stock.join(sites, "warehouse_id")
        .join(products, "product_id")
        .where(F.col("current_stock") < F.col("threshold"))
    )


def tenant_sites(warehouses: DataFrame, company_id: int | None,
                 warehouse_id: int | None) -> DataFrame:
    """Ids of the tenant's warehouses (optionally one of them): a small table that prunes the
    ledger before its aggregation."""
    sites = warehouses.select(F.col("id").alias("warehouse_id"), "company_id")
    if company_id is not None:
        sites = sites.where(F.col("company_id") == F.lit(company_id))
    if warehouse_id is not None:
        sites = sites.where(F.col("warehouse_id") == F.lit(warehouse_id))
    return sites.select("warehouse_id").distinct()


def recent_units(ledger: DataFrame, cutoff, sites: DataFrame | None = None) -> DataFrame:
    """`total_sold` per (product, warehouse): |net of sales since cutoff|, each movement once.

    With `sites` given, sales are first semi-joined to those warehouses, so a single-tenant
    report shuffles only that tenant's sales.
    """
    sales = sales_since(ledger, cutoff).select("id", "product_id", "warehouse_id",
                                               "quantity_change")
    if sites is not None:
        sales = sales.join(sites.select("warehouse_id"), "warehouse_id", "left_semi")
    return (
        dedupe_ledger(sales)
        .groupBy("product_id", "warehouse_id")
        .agg(F.abs(F.sum("quantity_change")).cast("long").alias("total_sold"))
    )


def alert_candidates(tables: Mapping[str, DataFrame], as_of, days: int = 30,
                     company_id: int | None = None, warehouse_id: int | None = None,
                     sold: DataFrame | None = None,
                     tenants: DataFrame | None = None) -> DataFrame:
    """Alerting stock rows with their units sold, before any supplier lookup.

    `sold` (product_id, warehouse_id, total_sold) can be handed in when it is maintained
    elsewhere, e.g. by a stream; otherwise it is aggregated from the ledger. `tenants`
    (company_id) limits the alerts to those tenants.
    """
    stock = low_stock(tables, company_id, warehouse_id)
    if tenants is not None:
        stock = stock.join(tenants.select("company_id"), "company_id", "left_semi")
    if sold is None:
        sites = None
        if company_id is not None or warehouse_id is not None:
            sites = tenant_sites(tables["warehouses"], company_id, warehouse_id)
        sold = recent_units(tables["inventory_transactions"], lookback_cutoff(as_of, days), sites)
    return stock.join(sold.select("product_id", "warehouse_id", "total_sold"),
                      ["product_id", "warehouse_id"])


def with_supplier(candidates: DataFrame, tables: Mapping[str, DataFrame], days: int) -> DataFrame:
    """Add stockout days and the preferred supplier (ranked only for alerting products).

    The candidates are first written as a table in the shared folder: they are read both to
    pick the products whose suppliers are ranked and as the rows that get a supplier, so the
    ledger aggregation behind them runs once, and a lost executor does not repeat it.
    """
    candidates = materialize(candidates, "alert-candidates")
    alerting = candidates.select("product_id").distinct()
    options = tables["product_suppliers"].join(alerting, "product_id", "left_semi")
    chosen = preferred_supplier(options, tables["suppliers"])
    return candidates.join(chosen, "product_id", "left").select(
        "*",
        days_until_stockout(F.col("current_stock"), F.col("total_sold"), lookback_days(days))
        .alias("days_until_stockout"),
        supplier_struct(F.col("supplier_id"), F.col("supplier_name"), F.col("contact_email"))
        .alias("supplier"),
    )


def urgency_order() -> list:
    """Most urgent first: stock over threshold (zero threshold last), name by code point, ids."""
    return [
        stock_ratio(F.col("current_stock"), F.col("threshold")).asc_nulls_last(),
        F.col("product_name").asc_nulls_last(),
        F.col("product_id").asc(),
        F.col("warehouse_id").asc(),
        F.col("stock_id").asc(),
    ]


def low_stock_alerts(tables: Mapping[str, DataFrame], company_id: int, as_of,
                     warehouse_id: int | None = None, days: int = 30, page: int = 1,
                     per_page: int = 50) -> DataFrame:
    """One page of one tenant's alerts, most urgent first, with `urgency_rank`.

    An unknown tenant raises `LookupError`; a page past the end is empty. `days` or `page` below
    1 and `per_page` outside 1..100 take their defaults; `warehouse_id=0` is a value, only None
    disables the filter. The page is a top-k with offset, so no task sorts the whole list.
    """
    lookup_company(tables["companies"], company_id)
    days = lookback_days(days)
    page, per_page = page_number(page), page_size(per_page)
    skip = (page - 1) * per_page
    alerts = with_supplier(alert_candidates(tables, as_of, days, company_id, warehouse_id),
                           tables, days)
    order = urgency_order()
    top = alerts.orderBy(*order).offset(skip).limit(per_page)
    # The page holds at most 100 rows, so numbering it in one partition is cheap.
    return top.withColumn(
        "urgency_rank", (F.row_number().over(Window.orderBy(*order)) + F.lit(skip)).cast("long")
    ).select(*ALERT_COLUMNS, "urgency_rank")


def count_low_stock_alerts(tables: Mapping[str, DataFrame], as_of, days: int = 30,
                           company_id: int | None = None,
                           warehouse_id: int | None = None) -> DataFrame:
    """Alerts per (company_id, warehouse_id), without paging or supplier lookup."""
    return (
        alert_candidates(tables, as_of, days, company_id, warehouse_id)
        .groupBy("company_id", "warehouse_id")
        .agg(F.count(F.lit(1)).alias("alerts"))
    )


def total_alerts(tables: Mapping[str, DataFrame], company_id: int, as_of, days: int = 30,
                 warehouse_id: int | None = None) -> int:
    """The number of alerts behind the pages of one tenant's report."""
    return alert_candidates(tables, as_of, days, company_id, warehouse_id).count()


def low_stock_alerts_all(tables: Mapping[str, DataFrame], as_of, days: int = 30,
                         sold: DataFrame | None = None,
                         tenants: DataFrame | None = None) -> DataFrame:
    """Every tenant's full alert list in one pass, with rank and alert count per tenant
    (only `tenants`' lists when given)."""
    days = lookback_days(days)
    alerts = with_supplier(alert_candidates(tables, as_of, days, sold=sold, tenants=tenants),
                           tables, days)
    ranked = rank_within_groups(alerts, "company_id", urgency_order(), rank_col="urgency_rank",
                                count_col="total_alerts")
    return ranked.select(*ALERT_COLUMNS, "company_id", "urgency_rank", "total_alerts",
                         "stock_id", "option_lead_time", "supplier_lead_time", "supplier_id",
                         "total_sold")


ALL_TENANT_COLUMNS = (*ALERT_COLUMNS, "company_id", "urgency_rank", "total_alerts")


def public_alerts_all(all_alerts: DataFrame) -> DataFrame:
    return all_alerts.select(*ALL_TENANT_COLUMNS)


def alert_envelope(page_rows: DataFrame, total: int, page: int, per_page: int) -> DataFrame:
    """One row: the page's alerts in rank order with `total_alerts`, `page`, `per_page` and
    `total_pages` (0 when there are no alerts)."""
    page, per_page = page_number(page), page_size(per_page)
    pages = -(-total // per_page) if total > 0 else 0
    items = F.transform(
        F.array_sort(F.collect_list(F.struct("urgency_rank", F.struct(*ALERT_COLUMNS).alias("a")))),
        lambda x: x["a"],
    )
    return page_rows.agg(items.alias("alerts")).select(
        "alerts",
        F.lit(total).cast("long").alias("total_alerts"),
        F.lit(page).alias("page"),
        F.lit(per_page).alias("per_page"),
        F.lit(pages).cast("long").alias("total_pages"),
    )


def chosen_option_terms(all_alerts: DataFrame, product_suppliers: DataFrame) -> DataFrame:
    """Per alert, the lowest non-null override lead time and supply price among the option rows
    of its chosen (product, supplier) pair; repeated option rows collapse here."""
    terms = product_suppliers.groupBy("product_id", "supplier_id").agg(
        F.min("lead_time_days").alias("pair_lead_time"),
        F.min("supply_price").alias("pair_supply_price"),
    )
    return all_alerts.join(terms, ["product_id", "supplier_id"], "left")


def stockout_before_replenishment(tables: Mapping[str, DataFrame], as_of,
                                  days: int = 30) -> DataFrame:
    """Alerts whose stock runs out before an order from the chosen supplier could arrive."""
    alerts = chosen_option_terms(low_stock_alerts_all(tables, as_of, days),
                                  tables["product_suppliers"])
    lead = F.coalesce("pair_lead_time", "supplier_lead_time").cast("int")
    return alerts.withColumn("lead_time_days", lead).where(
        F.col("supplier_id").isNotNull()
        & F.col("lead_time_days").isNotNull()
        & F.col("days_until_stockout").isNotNull()
        & (F.col("days_until_stockout") < F.col("lead_time_days"))
    ).select(
        "company_id", "product_id", "warehouse_id", "current_stock", "days_until_stockout",
        "supplier_id", "lead_time_days",
        (F.col("lead_time_days") - F.col("days_until_stockout")).cast("long")
        .alias("shortfall_days"),
        "urgency_rank",
    )


def reorder_cost_estimate(tables: Mapping[str, DataFrame], as_of, days: int = 30) -> DataFrame:
    """Cost of restoring each alert's stock to its threshold at the chosen supplier's price,
    falling back to the product's cost price."""
    alerts = chosen_option_terms(low_stock_alerts_all(tables, as_of, days),
                                  tables["product_suppliers"])
    cost = tables["products"].select(F.col("id").alias("product_id"), "cost_price")
    priced = alerts.join(cost, "product_id", "left")
    unit_price = F.coalesce("pair_supply_price", "cost_price").cast("decimal(12,2)")
    units = (F.col("threshold").cast("long") - F.col("current_stock").cast("long"))
    return priced.select(
        "company_id", "urgency_rank", "product_id", "warehouse_id", "supplier_id",
        units.alias("units_needed"), unit_price.alias("unit_price"),
        (units.cast("decimal(20,0)") * unit_price).cast("decimal(22,2)").alias("reorder_cost"),
    )


def bundle_alerts(tables: Mapping[str, DataFrame], as_of, days: int = 30) -> DataFrame:
    """Active bundles at risk at a warehouse because a component, however deep, has an alert there."""
    short = materialize(alert_candidates(tables, as_of, days).select(
        "company_id", "warehouse_id", F.col("product_id").alias("component_id")).distinct(),
        "short-components")
    bundles = containing_bundles(tables["product_bundles"], short.select("component_id"))
    active = tables["products"].where("is_active").select(F.col("id").alias("bundle_id"))
    return short.join(bundles.join(active, "bundle_id", "left_semi"), "component_id").select(
        "company_id", "warehouse_id", "bundle_id", "component_id", "levels")


def alerts_with_inbound(tables: Mapping[str, DataFrame], as_of, days: int = 30) -> DataFrame:
    """Alerts with the units already on submitted purchase orders and whether they cover the
    shortfall to the threshold."""
    from shelfwise.operators.purchasing import open_purchase_orders_inbound

    inbound = open_purchase_orders_inbound(
        tables["purchase_orders"], tables["purchase_order_items"]
    ).select("product_id", "warehouse_id", "units_on_order")
    alerts = low_stock_alerts_all(tables, as_of, days).join(
        inbound, ["product_id", "warehouse_id"], "left"
    )
    on_order = F.coalesce("units_on_order", F.lit(0)).cast("long")
    return alerts.select(
        "company_id", "urgency_rank", "product_id", "warehouse_id", "current_stock",
        "threshold", on_order.alias("units_on_order"),
        ((F.col("current_stock") + on_order) >= F.col("threshold")).alias("covered"),
    )
