"""Runnable jobs: each reads the tables under a root folder and returns its result DataFrame.

Every function takes `(spark, root)` plus keyword parameters with defaults, so a scheduler (or
the command line, see `shelfwise.cli`) can run any of them by name. Reporting time and tenant
default as described in `shelfwise.plans.settings`.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators import (
    bundles,
    catalog,
    cleaning,
    deletion,
    forecast,
    integrity,
    ledger,
    merging,
    onboarding,
    purchasing,
    stock_history,
    suppliers,
    transfers,
)
from shelfwise.plans import alerts, reorders
from shelfwise.plans import onboarding as onboarding_plan
from shelfwise.plans.settings import report_company, report_time
from shelfwise.session import fresh_dir
from shelfwise.sources import sinks
from shelfwise.sources.tables import Tables, load_report, read_requests, table_path
from shelfwise.streaming import ingest, ledger_streams, onboarding_stream
from shelfwise.streaming.ledger_streams import state_dir


def _tables(spark: SparkSession, root: str) -> Tables:
    return Tables(spark, root)


# Low-stock alerts -------------------------------------------------------------------------

def low_stock_alerts(spark: SparkSession, root: str, company_id: int | None = None,
                     as_of=None, warehouse_id: int | None = None, days: int = 30, page: int = 1,
                     per_page: int = 50) -> DataFrame:
    """One page of one tenant's low-stock alerts, most urgent first."""
    t = _tables(spark, root)
    return alerts.low_stock_alerts(t, report_company(spark, t, company_id),
                                   report_time(spark, t, as_of), warehouse_id, days, page,
                                   per_page)


def low_stock_alerts_all(spark: SparkSession, root: str, as_of=None,
                         days: int = 30) -> DataFrame:
    """Every tenant's full alert list with rank and alert count per tenant."""
    t = _tables(spark, root)
    return alerts.public_alerts_all(
        alerts.low_stock_alerts_all(t, report_time(spark, t, as_of), days))


def count_alerts(spark: SparkSession, root: str, as_of=None, days: int = 30) -> DataFrame:
    """Alerts per tenant and warehouse."""
    t = _tables(spark, root)
    return alerts.count_low_stock_alerts(t, report_time(spark, t, as_of), days)


def stockout_before_replenishment(spark: SparkSession, root: str, as_of=None,
                                  days: int = 30) -> DataFrame:
    """Alerts that run out before the chosen supplier could deliver."""
    t = _tables(spark, root)
    return alerts.stockout_before_replenishment(t, report_time(spark, t, as_of), days)


def reorder_cost_estimate(spark: SparkSession, root: str, as_of=None,
                          days: int = 30) -> DataFrame:
    """Cost of restoring each alert's stock to its threshold."""
    t = _tables(spark, root)
    return alerts.reorder_cost_estimate(t, report_time(spark, t, as_of), days)


def alerts_with_inbound(spark: SparkSession, root: str, as_of=None, days: int = 30) -> DataFrame:
    """Alerts with units already on open purchase orders."""
    t = _tables(spark, root)
    return alerts.alerts_with_inbound(t, report_time(spark, t, as_of), days)


# Replenishment -----------------------------------------------------------------------------

def transfer_suggestions(spark: SparkSession, root: str, as_of=None, days: int = 30) -> DataFrame:
    """Units to move between a tenant's warehouses so that low stock is covered from spare stock."""
    t = _tables(spark, root)
    return transfers.transfer_suggestions(t["warehouses"], t["products"], t["inventory"],
                                          t["inventory_transactions"],
                                          report_time(spark, t, as_of), days)


def reorder_suggestions(spark: SparkSession, root: str, as_of=None, days: int = 30) -> DataFrame:
    """How much to order for every low-stock alert."""
    t = _tables(spark, root)
    return reorders.reorder_suggestions(t, report_time(spark, t, as_of), days)


def draft_purchase_orders(spark: SparkSession, root: str, as_of=None, days: int = 30,
                          out: str | None = None) -> DataFrame:
    """Draft purchase orders from all low-stock alerts, written to a new folder (`out`, or one under
    the shared folder) and returned as one row per line."""
    t = _tables(spark, root)
    drafts = reorders.draft_purchase_orders(t, report_time(spark, t, as_of),
                                            out or fresh_dir(spark, "draft-orders"), days)
    return drafts.select(*reorders.LINE_COLUMNS)


def safety_stock(spark: SparkSession, root: str, as_of=None, days: int = 30,
                 service_rate: float = 0.95) -> DataFrame:
    """The stock each product should always keep at each warehouse."""
    t = _tables(spark, root)
    return reorders.safety_stock(t, report_time(spark, t, as_of), days, service_rate)


# Ledger ------------------------------------------------------------------------------------

def units_sold(spark: SparkSession, root: str, as_of=None, days: int = 30) -> DataFrame:
    """Net units sold per product and warehouse in the look-back window."""
    t = _tables(spark, root)
    return ledger.units_sold(t["inventory_transactions"], report_time(spark, t, as_of), days)


def selling_pairs(spark: SparkSession, root: str, as_of=None, days: int = 30) -> DataFrame:
    """Product and warehouse pairs with a sale since the cutoff."""
    t = _tables(spark, root)
    return ledger.selling_pairs(t["inventory_transactions"], report_time(spark, t, as_of), days)


def dedupe_ledger(spark: SparkSession, root: str) -> DataFrame:
    """The ledger with redelivered copies removed."""
    return ledger.dedupe_ledger(_tables(spark, root)["inventory_transactions"])


def ledger_balance(spark: SparkSession, root: str) -> DataFrame:
    """Running balance of each stock row after every movement."""
    return ledger.ledger_balance(_tables(spark, root)["inventory_transactions"])


def ledger_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Gap between each stock row's quantity and the net of its ledger."""
    t = _tables(spark, root)
    return ledger.ledger_reconciliation(t["inventory"], t["inventory_transactions"])


def transfer_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Outbound and inbound transfer legs matched, with their status."""
    return ledger.transfer_pairs(_tables(spark, root)["inventory_transactions"])


def daily_stock_movements(spark: SparkSession, root: str) -> DataFrame:
    """Daily movement roll-up per product, warehouse and type."""
    return ledger.daily_stock_movements(_tables(spark, root)["inventory_transactions"])


def smoothed_velocity(spark: SparkSession, root: str, as_of=None, days: int = 30,
                      alpha: float = 0.3) -> DataFrame:
    """Moving-average and exponentially smoothed daily sales."""
    t = _tables(spark, root)
    return ledger.smoothed_velocity(t["inventory_transactions"], report_time(spark, t, as_of),
                                    days, alpha)


def dead_stock(spark: SparkSession, root: str, as_of=None, days: int = 30) -> DataFrame:
    """Stock on hand with no recent sale."""
    t = _tables(spark, root)
    return ledger.dead_stock(t["inventory"], t["inventory_transactions"],
                             report_time(spark, t, as_of), days)


def low_stock_history(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """When and for how long each stock row was below its threshold."""
    t = _tables(spark, root)
    return stock_history.low_stock_history(t["inventory"], t["inventory_transactions"], t["products"],
                                           report_time(spark, t, as_of))


def stock_age_layers(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Units left of every receipt, and their age, when the oldest units leave first."""
    t = _tables(spark, root)
    return stock_history.stock_age_layers(t["inventory"], t["inventory_transactions"],
                                          report_time(spark, t, as_of))


def future_dated_movements(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Movements dated after the reporting time."""
    t = _tables(spark, root)
    return ledger.future_dated_movements(t["inventory_transactions"],
                                         report_time(spark, t, as_of))


def movement_audit_by_user(spark: SparkSession, root: str) -> DataFrame:
    """Movements and net units per user, month and type."""
    return ledger.movement_audit_by_user(_tables(spark, root)["inventory_transactions"])


def adjustment_shrinkage(spark: SparkSession, root: str) -> DataFrame:
    """Stock lost or found through adjustments per warehouse and month."""
    return ledger.adjustment_shrinkage(_tables(spark, root)["inventory_transactions"])


def top_selling_products(spark: SparkSession, root: str, as_of=None, days: int = 30,
                         k: int = 10) -> DataFrame:
    """Each tenant's k best-selling products."""
    t = _tables(spark, root)
    return ledger.top_selling_products(t["inventory_transactions"], t["products"],
                                       report_time(spark, t, as_of), days, k)


def approx_sale_size_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate sale-size percentiles per warehouse."""
    return ledger.approx_sale_size_quantiles(_tables(spark, root)["inventory_transactions"])


def approx_distinct_products_sold(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct products sold per tenant and month."""
    t = _tables(spark, root)
    return ledger.approx_distinct_products_sold(t["inventory_transactions"], t["warehouses"])


def approx_top_sellers(spark: SparkSession, root: str, as_of=None, days: int = 30,
                       share: float = 0.01) -> DataFrame:
    """Products holding at least a given share of units sold."""
    t = _tables(spark, root)
    return ledger.approx_top_sellers(t["inventory_transactions"], report_time(spark, t, as_of),
                                     days, share)


# Catalogue and stock ------------------------------------------------------------------------

def load_inventory_tables(spark: SparkSession, root: str) -> DataFrame:
    """Row counts of the eleven tables, read with their declared schemas."""
    return load_report(_tables(spark, root))


def ghost_products(spark: SparkSession, root: str) -> DataFrame:
    """Products with no stock row."""
    t = _tables(spark, root)
    return catalog.ghost_products(t["products"], t["inventory"])


def sku_case_collisions(spark: SparkSession, root: str) -> DataFrame:
    """Products whose SKUs collide once normalised."""
    return catalog.sku_case_collisions(_tables(spark, root)["products"])


def negative_margin_products(spark: SparkSession, root: str) -> DataFrame:
    """Products that cost more than they sell for."""
    return catalog.negative_margin_products(_tables(spark, root)["products"])


def available_stock(spark: SparkSession, root: str) -> DataFrame:
    """Stock available to promise per stock row."""
    return catalog.available_stock(_tables(spark, root)["inventory"])


def stock_count_due(spark: SparkSession, root: str, as_of=None, days: int = 90) -> DataFrame:
    """Stock rows due for a stock-take."""
    t = _tables(spark, root)
    return catalog.stock_count_due(t["inventory"], report_time(spark, t, as_of), days)


def tenant_overview(spark: SparkSession, root: str) -> DataFrame:
    """Size of each tenant's account."""
    t = _tables(spark, root)
    return catalog.tenant_overview(t["companies"], t["warehouses"], t["products"],
                                   t["suppliers"], t["inventory"])


def tenant_inventory_valuation(spark: SparkSession, root: str) -> DataFrame:
    """Stock value per tenant and warehouse."""
    t = _tables(spark, root)
    return catalog.tenant_inventory_valuation(t["inventory"], t["products"], t["warehouses"])


# Suppliers ----------------------------------------------------------------------------------

def preferred_supplier(spark: SparkSession, root: str) -> DataFrame:
    """The supplier each product is reordered from."""
    t = _tables(spark, root)
    return suppliers.preferred_supplier(t["product_suppliers"], t["suppliers"]).select(
        "product_id", "supplier_id", "supplier_name", "contact_email")


def effective_lead_time(spark: SparkSession, root: str) -> DataFrame:
    """Lead time of each sourcing option."""
    t = _tables(spark, root)
    return suppliers.effective_lead_time(t["product_suppliers"], t["suppliers"])


def cheapest_supplier(spark: SparkSession, root: str) -> DataFrame:
    """The active supplier with the lowest price per product."""
    t = _tables(spark, root)
    return suppliers.cheapest_supplier(t["product_suppliers"], t["suppliers"])


# Purchasing ---------------------------------------------------------------------------------

def purchase_order_totals(spark: SparkSession, root: str) -> DataFrame:
    """Line totals of each purchase order against the stored total."""
    t = _tables(spark, root)
    return purchasing.purchase_order_totals(t["purchase_orders"], t["purchase_order_items"])


def supplier_delivery_performance(spark: SparkSession, root: str) -> DataFrame:
    """Delivery reliability per supplier."""
    return purchasing.supplier_delivery_performance(_tables(spark, root)["purchase_orders"])


def open_purchase_orders_inbound(spark: SparkSession, root: str) -> DataFrame:
    """Units on open orders per product and warehouse."""
    t = _tables(spark, root)
    return purchasing.open_purchase_orders_inbound(t["purchase_orders"],
                                                   t["purchase_order_items"])


def po_receipt_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Units ordered on received orders against units booked in the ledger."""
    t = _tables(spark, root)
    return purchasing.po_receipt_reconciliation(t["purchase_orders"], t["purchase_order_items"],
                                                t["inventory_transactions"])


def supplier_spend_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Monthly spend per tenant and supplier on received orders."""
    t = _tables(spark, root)
    return purchasing.supplier_spend_monthly(t["purchase_orders"], t["purchase_order_items"])


# Bundles ------------------------------------------------------------------------------------

def bundle_explosion(spark: SparkSession, root: str, max_depth: int = 10) -> DataFrame:
    """Leaf components of nested bundles with multiplied quantities."""
    return bundles.bundle_explosion(_tables(spark, root)["product_bundles"], max_depth)


def bundle_cycles(spark: SparkSession, root: str, max_depth: int = 10) -> DataFrame:
    """Products on multi-level bundle cycles."""
    return bundles.bundle_cycles(_tables(spark, root)["product_bundles"], max_depth)


def buildable_bundles(spark: SparkSession, root: str, max_depth: int = 10) -> DataFrame:
    """How many of each bundle every warehouse can put together."""
    t = _tables(spark, root)
    return bundles.buildable_bundles(bundles.bundle_explosion(t["product_bundles"], max_depth),
                                     t["inventory"])


def bundle_alerts(spark: SparkSession, root: str, as_of=None, days: int = 30) -> DataFrame:
    """Bundles at risk because a component has a low-stock alert."""
    t = _tables(spark, root)
    return alerts.bundle_alerts(t, report_time(spark, t, as_of), days)


def bundle_component_demand(spark: SparkSession, root: str, as_of=None, days: int = 30,
                            max_depth: int = 10) -> DataFrame:
    """Leaf units consumed by recent bundle sales per warehouse."""
    t = _tables(spark, root)
    sold = ledger.units_sold(t["inventory_transactions"], report_time(spark, t, as_of), days)
    return bundles.bundle_component_demand(
        sold, bundles.bundle_explosion(t["product_bundles"], max_depth))


# Integrity ----------------------------------------------------------------------------------

def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    """Required columns left empty."""
    return integrity.check_not_null(_tables(spark, root))


def check_ranges(spark: SparkSession, root: str) -> DataFrame:
    """Rows breaking the eight value checks."""
    return integrity.check_ranges(_tables(spark, root))


def check_type_bounds(spark: SparkSession, root: str) -> DataFrame:
    """Text longer than its declared length."""
    return integrity.check_type_bounds(_tables(spark, root))


def check_unique(spark: SparkSession, root: str) -> DataFrame:
    """Rows sharing a primary or unique key."""
    return integrity.check_unique(_tables(spark, root))


def check_foreign_keys(spark: SparkSession, root: str) -> DataFrame:
    """References to missing parents."""
    return integrity.check_foreign_keys(_tables(spark, root))


def check_domains(spark: SparkSession, root: str) -> DataFrame:
    """Enumerated values outside their lists."""
    return integrity.check_domains(_tables(spark, root))


def check_tenant_isolation(spark: SparkSession, root: str) -> DataFrame:
    """Rows linking two tenants."""
    return integrity.check_tenant_isolation(_tables(spark, root))


def integrity_audit(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """All rule families over one snapshot, written to a new violations table (under the
    shared folder unless `out` names a new folder) and returned as read back."""
    target = out or fresh_dir(spark, "integrity-audit")
    return integrity.write_violations(integrity.integrity_violations(_tables(spark, root)),
                                      target)


def clean_inventory_tables(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The rows that can't load under the model's constraints, with the reason. The cleaned tables and the
    rejected rows are written to a new folder (`out`, or one under the shared folder)."""
    return cleaning.clean_tables(_tables(spark, root), out or fresh_dir(spark, "clean-tables"))


def merge_duplicate_products(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Products merged into an older one with the same SKU, and the rows that moved with them. The six
    tables after the merge are written to a new folder (`out`, or one under the shared folder)."""
    return merging.merge_duplicate_products(_tables(spark, root),
                                            out or fresh_dir(spark, "merged-products"))


# Deletes ------------------------------------------------------------------------------------

def _discontinued_products(t: Tables) -> DataFrame:
    return t["products"].where(~F.col("is_active")).select("id")


def delete_cascade(spark: SparkSession, root: str, table: str = "purchase_orders", ids=None,
                   out: str | None = None) -> DataFrame:
    """Delete rows of `table` with their cascade descendants, refused when blocked.

    Without `ids`, cancelled purchase orders are purged. When not refused, each table the delete
    changes is written anew under a new folder (`out`, or one under the shared folder). Unchanged
    tables are not copied; `manifest.parquet` there names the current place of all eleven. The
    deleted rows are returned.
    """
    t = _tables(spark, root)
    if ids is None:
        if table != "purchase_orders":
            raise ValueError(f"ids of {table} to delete are needed")
        ids = t["purchase_orders"].where(F.col("status") == "cancelled").select("id")
    deleted, after = deletion.delete_cascade(t, table, ids)
    if after is not None:
        target = out or fresh_dir(spark, "delete")
        for name, df in after.items():
            df.write.parquet(table_path(target, name))
        places = [(name, table_path(target if name in after else root, name)) for name in t]
        spark.createDataFrame(places, "table_name string, path string").coalesce(1).write.parquet(
            table_path(target, "manifest"))
    return deleted


def delete_blockers(spark: SparkSession, root: str, table: str = "products",
                    ids=None) -> DataFrame:
    """Surviving rows that would block a delete (by default, purging discontinued products)."""
    t = _tables(spark, root)
    ids = ids if ids is not None else _discontinued_products(t)
    return deletion.delete_blockers(t, table, ids)


def delete_set_null(spark: SparkSession, root: str, category_ids=None) -> DataFrame:
    """Products after deleting categories; by default the categories no active product uses."""
    t = _tables(spark, root)
    if category_ids is None:
        used = t["products"].where(F.col("is_active")).select(F.col("category_id").alias("id"))
        category_ids = t["product_categories"].select("id").join(used, "id", "left_anti")
    return deletion.delete_set_null(t["products"], category_ids).select("id", "category_id")


# Onboarding ---------------------------------------------------------------------------------

def _requests(spark: SparkSession, root: str) -> DataFrame:
    return read_requests(spark, root)


def load_product_requests(spark: SparkSession, root: str, rejects: str | None = None) -> DataFrame:
    """Parsed request bodies with their keys; unusable ones flagged. The latter are also kept whole, in a
    new folder (`rejects`, or one under the shared folder)."""
    requests = _requests(spark, root)
    onboarding.rejected_requests(requests).write.parquet(
        rejects or fresh_dir(spark, "rejected-requests"))
    return onboarding.load_product_requests(requests)


def request_missing_fields(spark: SparkSession, root: str) -> DataFrame:
    """Required keys missing from each object body."""
    return onboarding.request_missing_fields(_requests(spark, root))


def normalize_request_fields(spark: SparkSession, root: str) -> DataFrame:
    """Typed, normalised request fields with per-field errors."""
    return onboarding.normalize_request_fields(_requests(spark, root))


def check_warehouse_exists(spark: SparkSession, root: str) -> DataFrame:
    """Whether each request's warehouse exists, and its tenant."""
    t = _tables(spark, root)
    fields = onboarding.request_fields(onboarding.parse_requests(_requests(spark, root)))
    return onboarding.check_warehouse_exists(fields, t["warehouses"])


def check_sku_conflict(spark: SparkSession, root: str, scope: str = "global") -> DataFrame:
    """Whether each request's SKU is already in the catalogue."""
    t = _tables(spark, root)
    fields = onboarding.request_fields(onboarding.parse_requests(_requests(spark, root)))
    return onboarding.check_sku_conflict(fields, t["warehouses"], t["products"], scope)


def dedupe_request_skus(spark: SparkSession, root: str, scope: str = "global") -> DataFrame:
    """Which request claims each SKU within the batch."""
    t = _tables(spark, root)
    return onboarding.dedupe_request_skus(_requests(spark, root), t["warehouses"],
                                          t["products"], scope)


def classify_requests(spark: SparkSession, root: str, scope: str = "global") -> DataFrame:
    """Dry run: the outcome each request would get."""
    t = _tables(spark, root)
    return onboarding.classify_requests(_requests(spark, root), t["warehouses"], t["products"],
                                        scope)


def onboarding_outcome_counts(spark: SparkSession, root: str, scope: str = "global") -> DataFrame:
    """Requests per outcome."""
    return onboarding.onboarding_outcome_counts(classify_requests(spark, root, scope))


def assign_ids(spark: SparkSession, root: str, scope: str = "global") -> DataFrame:
    """New product and stock ids for the requests that would be created."""
    t = _tables(spark, root)
    classified = onboarding.classify(onboarding.parse_requests(_requests(spark, root)),
                                     t["warehouses"], t["products"], scope)
    return onboarding.assign_ids(classified, onboarding.max_id(t["products"]),
                                 onboarding.max_id(t["inventory"])).select(
        "request_seq", "product_id", "stock_id")


def create_products(spark: SparkSession, root: str, batch_id: int | None = None, as_of=None,
                    scope: str = "global", store: str | None = None) -> DataFrame:
    """Onboard the request log as one batch; re-running the same batch changes nothing.

    Without `batch_id`, requests added since the last call become the next batch, and the outcomes
    of the whole log are returned.
    """
    t = _tables(spark, root)
    as_of = report_time(spark, t, as_of)
    store = store or state_dir(spark, "create_products_batch", root, as_of.isoformat(),
                               scope) + "/store"
    requests = _requests(spark, root)
    if batch_id is None:
        return onboarding_plan.create_new_products(t, requests, as_of, store, scope)
    return onboarding_plan.create_products(t, requests, as_of, store, batch_id, scope)


# Forecast -----------------------------------------------------------------------------------

def demand_forecast(spark: SparkSession, root: str, as_of=None, history_days: int = 91,
                    horizon: int = 14) -> DataFrame:
    """Daily demand forecast per active product and warehouse for the coming days."""
    t = _tables(spark, root)
    active = t["products"].where(F.col("is_active")).select(F.col("id").alias("product_id"))
    sales = t["inventory_transactions"].join(active, "product_id", "left_semi")
    return forecast.demand_forecast(sales, report_time(spark, t, as_of), history_days, horizon)


def forecast_accuracy(spark: SparkSession, root: str, as_of=None, days: int = 30,
                      horizon: int = 30) -> DataFrame:
    """How far the forecast and the flat sales rate missed what was sold in the last `horizon` days."""
    t = _tables(spark, root)
    as_of = report_time(spark, t, as_of)
    made = demand_forecast(spark, root, as_of - timedelta(days=horizon), horizon=horizon)
    return forecast.accuracy(t["inventory_transactions"], made, as_of, days, horizon)


def forecast_stockout_days(spark: SparkSession, root: str, as_of=None,
                           days: int = 30) -> DataFrame:
    """Days until stockout of every alert at the forecast demand, beside the flat estimate."""
    t = _tables(spark, root)
    as_of = report_time(spark, t, as_of)
    return forecast.stockout_days(low_stock_alerts_all(spark, root, as_of, days),
                                  demand_forecast(spark, root, as_of))


# Streams ------------------------------------------------------------------------------------

def low_stock_alerts_stream(spark: SparkSession, root: str, as_of=None,
                            days: int = 30) -> DataFrame:
    """All tenants' alerts maintained from the streamed ledger."""
    return ledger_streams.low_stock_alerts_stream(spark, root, as_of, days)


def ledger_balance_stream(spark: SparkSession, root: str) -> DataFrame:
    """Ledger balance per stock row maintained from the streamed ledger."""
    return ledger_streams.ledger_balance_stream(spark, root)


def daily_sales_stream(spark: SparkSession, root: str) -> DataFrame:
    """Daily units sold maintained from the streamed ledger."""
    return ledger_streams.daily_sales_stream(spark, root)


def transfer_matching_stream(spark: SparkSession, root: str) -> DataFrame:
    """Transfer pairs maintained from the streamed ledger."""
    return ledger_streams.transfer_matching_stream(spark, root)


def create_products_stream(spark: SparkSession, root: str, as_of=None,
                           scope: str = "global") -> DataFrame:
    """Products onboarded continuously from the streamed request log."""
    return onboarding_stream.create_products_stream(spark, root, as_of, scope)


def ingest_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Validated, deduplicated ingestion of the ledger files."""
    return ingest.ingest_ledger(spark, root)


def low_stock_alert_document(spark: SparkSession, root: str, company_id: int | None = None,
                             as_of=None, warehouse_id: int | None = None, days: int = 30,
                             page: int = 1, per_page: int = 50,
                             out: str | None = None) -> DataFrame:
    """The report as the JSON document a client receives: one page of alerts with
    `total_alerts`, `page`, `per_page` and `total_pages`, written with explicit nulls to a new
    folder (`out`, or one under the shared folder) and returned as read back, one `document`."""
    t = _tables(spark, root)
    company = report_company(spark, t, company_id)
    when = report_time(spark, t, as_of)
    rows = alerts.low_stock_alerts(t, company, when, warehouse_id, days, page, per_page)
    total = alerts.total_alerts(t, company, when, days, warehouse_id)
    target = out or fresh_dir(spark, "alert-document")
    sinks.write_alerts_json(alerts.alert_envelope(rows, total, page, per_page), target)
    return spark.read.text(target).withColumnRenamed("value", "document")
