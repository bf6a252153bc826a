"""Reorder quantities, draft orders, forecast tests and merged tables on small hand-made cases."""

from decimal import Decimal

from support import data_root
from tables import empty_tables, frame, ts

from shelfwise.operators import forecast
from shelfwise.plans import jobs
from shelfwise.sources.tables import scan_tables

AS_OF = ts("2024-03-31")


def shop(spark):
    """Three low products at one site: one with 5 units on order, one without a price, one without any
    supplier."""
    sale = {"warehouse_id": 1, "transaction_type": "sale", "created_at": ts("2024-03-20")}
    return empty_tables(spark) | {
        "warehouses": frame(spark, "warehouses", [{"id": 1, "company_id": 1, "name": "W"}]),
        "products": frame(spark, "products", [
            {"id": p, "company_id": 1, "name": f"P{p}", "is_active": True, "low_stock_threshold": 20}
            for p in (1, 2, 3)]),
        "inventory": frame(spark, "inventory", [
            {"id": p, "product_id": p, "warehouse_id": 1, "quantity": 10} for p in (1, 2, 3)]),
        "inventory_transactions": frame(spark, "inventory_transactions", [
            {"id": p, "product_id": p, "quantity_change": -50, **sale} for p in (1, 2, 3)]),
        "suppliers": frame(spark, "suppliers", [
            {"id": 9, "name": "S", "is_active": True, "lead_time_days": 30}]),
        "product_suppliers": frame(spark, "product_suppliers", [
            {"id": 1, "product_id": 1, "supplier_id": 9, "lead_time_days": 7,
             "supply_price": Decimal("2.50")},
            {"id": 2, "product_id": 2, "supplier_id": 9}]),
        "purchase_orders": frame(spark, "purchase_orders", [
            {"id": 70, "supplier_id": 9, "warehouse_id": 1, "status": "submitted"}]),
        "purchase_order_items": frame(spark, "purchase_order_items", [
            {"id": 500, "po_id": 70, "product_id": 1, "quantity": 5}]),
    }


def test_a_forecast_does_not_see_later_sales(spark):
    def sale(i, change, day):
        return {"id": i, "product_id": 1, "warehouse_id": 1, "transaction_type": "sale",
                "quantity_change": change, "created_at": ts(day)}

    early = frame(spark, "inventory_transactions", [
        sale(1, -6, "2024-02-20"), sale(1, -6, "2024-02-20"), sale(2, -9, "2024-02-01")])
    later = early.unionByName(frame(spark, "inventory_transactions", [
        sale(3, -40, "2024-03-01"), sale(4, -2, "2024-03-30"), sale(5, -99, "2024-03-31")]))
    found = [forecast.accuracy(ledger, forecast.demand_forecast(ledger, "2024-03-01", horizon=30),
                               AS_OF).first() for ledger in (early, later)]
    assert found[0].forecast_units == found[1].forecast_units > 0
    assert [(r.actual_units, r.flat_units) for r in found] == [(0, 15.0), (42, 15.0)]
    assert found[1].flat_error == 27.0


def test_merging_keeps_units_and_movements(spark, tmp_path):
    root, out = data_root("odd"), str(tmp_path / "merged")
    merged = jobs.merge_duplicate_products(spark, root, out)
    gone = {r.product_id: r.kept_id for r in merged.collect()}
    before = scan_tables(spark, root)
    after = {name: spark.read.parquet(f"{out}/{name}.parquet") for name in (
        "products", "inventory", "inventory_transactions", "product_bundles")}
    assert gone and after["products"].count() == before["products"].count() - len(gone)
    for name in ("inventory", "inventory_transactions"):
        assert after[name].where(after[name].product_id.isin(list(gone))).count() == 0
    units = "sum(quantity), sum(reserved_qty)".split(", ")
    assert after["inventory"].selectExpr(*units).first() == before["inventory"].selectExpr(*units).first()
    places = after["inventory"].select("product_id", "warehouse_id")
    assert places.distinct().count() == places.count()
    count = "count(DISTINCT id)"
    assert after["inventory_transactions"].selectExpr(count).first() == before[
        "inventory_transactions"].selectExpr(count).first()
    known = after["inventory"].selectExpr("id AS inventory_id")
    lost = after["inventory_transactions"].join(known, "inventory_id", "left_anti")
    had = before["inventory"].selectExpr("id AS inventory_id")
    assert lost.count() == before["inventory_transactions"].join(had, "inventory_id", "left_anti").count()
