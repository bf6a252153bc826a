"""Each job equals its plain-SQL statement on the sf0.01 tables and on the odd tables (nulls,
repeated rows and repeated keys)."""

import pytest

from support import assert_same_rows, data_root

from shelfwise.operators import (
    bundles_sql,
    catalog_sql,
    deletion_sql,
    integrity_sql,
    ledger_sql,
    merging_sql,
    onboarding_sql,
    purchasing_sql,
    suppliers_sql,
    transfers_sql,
)
from shelfwise.plans import jobs, reorders_sql
from shelfwise.streaming import streams_sql

CASES = {
    "units_sold": (jobs.units_sold, ledger_sql.UNITS_SOLD_SQL),
    "selling_pairs": (jobs.selling_pairs, ledger_sql.SELLING_PAIRS_SQL),
    "dedupe_ledger": (jobs.dedupe_ledger, ledger_sql.DEDUPE_LEDGER_SQL),
    "ledger_balance": (jobs.ledger_balance, ledger_sql.LEDGER_BALANCE_SQL),
    "ledger_reconciliation": (jobs.ledger_reconciliation, ledger_sql.LEDGER_RECONCILIATION_SQL),
    "transfer_pairs": (jobs.transfer_pairs, ledger_sql.TRANSFER_PAIRS_SQL),
    "daily_stock_movements": (jobs.daily_stock_movements, ledger_sql.DAILY_STOCK_MOVEMENTS_SQL),
    "smoothed_velocity": (jobs.smoothed_velocity, ledger_sql.SMOOTHED_VELOCITY_SQL),
    "dead_stock": (jobs.dead_stock, ledger_sql.DEAD_STOCK_SQL),
    "future_dated_movements": (jobs.future_dated_movements, ledger_sql.FUTURE_DATED_MOVEMENTS_SQL),
    "movement_audit_by_user": (jobs.movement_audit_by_user, ledger_sql.MOVEMENT_AUDIT_BY_USER_SQL),
    "adjustment_shrinkage": (jobs.adjustment_shrinkage, ledger_sql.ADJUSTMENT_SHRINKAGE_SQL),
    "top_selling_products": (jobs.top_selling_products, ledger_sql.TOP_SELLING_PRODUCTS_SQL),
    "effective_lead_time": (jobs.effective_lead_time, suppliers_sql.EFFECTIVE_LEAD_TIME_SQL),
    "cheapest_supplier": (jobs.cheapest_supplier, suppliers_sql.CHEAPEST_SUPPLIER_SQL),
    "ghost_products": (jobs.ghost_products, catalog_sql.GHOST_PRODUCTS_SQL),
    "sku_case_collisions": (jobs.sku_case_collisions, catalog_sql.SKU_CASE_COLLISIONS_SQL),
    "negative_margin_products": (jobs.negative_margin_products,
                                 catalog_sql.NEGATIVE_MARGIN_PRODUCTS_SQL),
    "available_stock": (jobs.available_stock, catalog_sql.AVAILABLE_STOCK_SQL),
    "stock_count_due": (jobs.stock_count_due, catalog_sql.STOCK_COUNT_DUE_SQL),
    "tenant_overview": (jobs.tenant_overview, catalog_sql.TENANT_OVERVIEW_SQL),
    "tenant_inventory_valuation": (jobs.tenant_inventory_valuation,
                                   catalog_sql.TENANT_INVENTORY_VALUATION_SQL),
    "purchase_order_totals": (jobs.purchase_order_totals, purchasing_sql.PURCHASE_ORDER_TOTALS_SQL),
    "supplier_delivery_performance": (jobs.supplier_delivery_performance,
                                      purchasing_sql.SUPPLIER_DELIVERY_PERFORMANCE_SQL),
    "open_purchase_orders_inbound": (jobs.open_purchase_orders_inbound,
                                     purchasing_sql.OPEN_PURCHASE_ORDERS_INBOUND_SQL),
    "po_receipt_reconciliation": (jobs.po_receipt_reconciliation,
                                  purchasing_sql.PO_RECEIPT_RECONCILIATION_SQL),
    "supplier_spend_monthly": (jobs.supplier_spend_monthly,
                               purchasing_sql.SUPPLIER_SPEND_MONTHLY_SQL),
    "check_not_null": (jobs.check_not_null, integrity_sql.CHECK_NOT_NULL_SQL),
    "check_ranges": (jobs.check_ranges, integrity_sql.CHECK_RANGES_SQL),
    "check_type_bounds": (jobs.check_type_bounds, integrity_sql.CHECK_TYPE_BOUNDS_SQL),
    "check_unique": (jobs.check_unique, integrity_sql.CHECK_UNIQUE_SQL),
    "check_foreign_keys": (jobs.check_foreign_keys, integrity_sql.CHECK_FOREIGN_KEYS_SQL),
    "check_domains": (jobs.check_domains, integrity_sql.CHECK_DOMAINS_SQL),
    "check_tenant_isolation": (jobs.check_tenant_isolation,
                               integrity_sql.CHECK_TENANT_ISOLATION_SQL),
    "integrity_audit": (jobs.integrity_audit, integrity_sql.INTEGRITY_AUDIT_SQL),
    "bundle_explosion": (jobs.bundle_explosion, bundles_sql.BUNDLE_EXPLOSION_SQL),
    "bundle_cycles": (jobs.bundle_cycles, bundles_sql.BUNDLE_CYCLES_SQL),
    "bundle_component_demand": (jobs.bundle_component_demand,
                                bundles_sql.BUNDLE_COMPONENT_DEMAND_SQL),
    "buildable_bundles": (jobs.buildable_bundles, bundles_sql.BUILDABLE_BUNDLES_SQL),
    "bundle_alerts": (jobs.bundle_alerts, bundles_sql.BUNDLE_ALERTS_SQL),
    "merge_duplicate_products": (jobs.merge_duplicate_products,
                                 merging_sql.MERGE_DUPLICATE_PRODUCTS_SQL),
    "safety_stock": (jobs.safety_stock, reorders_sql.SAFETY_STOCK_SQL),
    "transfer_suggestions": (jobs.transfer_suggestions, transfers_sql.TRANSFER_SUGGESTIONS_SQL),
    "delete_cascade": (jobs.delete_cascade, deletion_sql.DELETE_CASCADE_SQL),
    "delete_blockers": (jobs.delete_blockers, deletion_sql.DELETE_BLOCKERS_SQL),
    "delete_set_null": (jobs.delete_set_null, deletion_sql.DELETE_SET_NULL_SQL),
    "ledger_balance_stream": (jobs.ledger_balance_stream, streams_sql.LEDGER_BALANCE_STREAM_SQL),
    "daily_sales_stream": (jobs.daily_sales_stream, streams_sql.DAILY_SALES_STREAM_SQL),
    "transfer_matching_stream": (jobs.transfer_matching_stream,
                                 streams_sql.TRANSFER_MATCHING_STREAM_SQL),
    "ingest_ledger": (jobs.ingest_ledger, streams_sql.INGEST_LEDGER_SQL),
    "load_product_requests": (jobs.load_product_requests,
                              onboarding_sql.LOAD_PRODUCT_REQUESTS_SQL),
    "request_missing_fields": (jobs.request_missing_fields,
                               onboarding_sql.REQUEST_MISSING_FIELDS_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_equals_sql(spark, name, scale):
    job, sql = CASES[name]
    root = data_root(scale)
    assert_same_rows(job(spark, root), root, sql)
