"""Rules at their edges: request bodies, sales on a day boundary, receipts on orders never marked
received, part files without a column, and what a delete leaves behind. All rows are made up."""

import json
from datetime import timedelta

import pytest
from tables import empty_tables, frame, ts

from shelfwise.operators import forecast, ledger, purchasing
from shelfwise.plans import jobs
from shelfwise.plans.onboarding import create_products
from shelfwise.schema import FOREIGN_KEYS, TABLES
from shelfwise.sources.tables import SchemaMismatch, read_requests, read_table, table_path

AS_OF = ts("2025-07-01")
GOOD = '{"name": " Lamp ", "sku": " l-1 ", "price": 2.5, "warehouse_id": 1}'


def requests(spark, *bodies):
    return spark.createDataFrame(list(enumerate(bodies)), "request_seq long, body string")


def test_unusable_bodies_are_kept_whole(spark, tmp_path):
    requests(spark, GOOD, "[1]", "{").write.parquet(str(tmp_path / "product_requests.parquet"))
    rejects = str(tmp_path / "rejects")
    found = jobs.load_product_requests(spark, str(tmp_path), rejects).collect()
    assert sorted((r.request_seq, r.valid) for r in found) == [(0, True), (1, False), (2, False)]
    assert sorted(map(tuple, spark.read.parquet(rejects).collect())) == [(1, "[1]"), (2, "{")]


def test_a_later_batch_returns_the_first_outcome_of_handled_requests(spark, tmp_path):
    t = empty_tables(spark) | {"warehouses": frame(spark, "warehouses", [{"id": 1, "company_id": 4}])}
    raw, store = requests(spark, GOOD, "[]"), str(tmp_path / "store")
    first = create_products(t, raw, AS_OF, store, 1).collect()
    again = create_products(t, requests(spark, GOOD, "[]", GOOD), AS_OF, store, 2).collect()
    assert sorted(r.reason for r in first) == ["CREATED", "INVALID_BODY"]
    assert {r.request_seq: r.reason for r in again} == {
        0: "CREATED", 1: "INVALID_BODY", 2: "DUPLICATE_SKU"}


def test_a_later_part_of_another_type_is_an_error(spark, tmp_path):
    path = str(tmp_path / "product_requests.parquet")
    requests(spark, GOOD).coalesce(1).write.parquet(path)
    assert read_requests(spark, str(tmp_path)).count() == 1
    spark.createDataFrame([(1, GOOD)], "request_seq int, body string").coalesce(1).write.mode(
        "append").parquet(path)
    with pytest.raises(SchemaMismatch, match="product_requests.*request_seq"):
        read_requests(spark, str(tmp_path))


def sale(number, quantity, age):
    return {"id": number, "inventory_id": 1, "product_id": 1, "warehouse_id": 1,
            "transaction_type": "sale", "quantity_change": -quantity, "created_at": AS_OF - age}


def test_a_sale_exactly_k_days_old_counts_in_day_k(spark):
    day = timedelta(days=1)
    rows = frame(spark, "inventory_transactions", [
        sale(1, 10, day), sale(2, 10, day + timedelta(microseconds=1)), sale(3, 99, 3 * day)])
    # Two days with weights 1 and 0.5: (10 + 5) / 1.5.
    velocity = ledger.smoothed_velocity(rows, AS_OF, days=2, alpha=0.5).first()
    assert (velocity.moving_avg, velocity.smoothed) == (10.0, 10.0)
    assert {r.k: r.units for r in forecast.daily_sales(rows, AS_OF, 3).collect()} == {
        1: 10.0, 2: 10.0, 3: 99.0}


def test_receipts_count_on_orders_of_any_status(spark):
    orders = frame(spark, "purchase_orders", [{"id": 1, "status": "received"}, {"id": 2}])
    items = frame(spark, "purchase_order_items", [
        {"id": 1, "po_id": 1, "product_id": 5, "quantity": 3},
        {"id": 2, "po_id": 2, "product_id": 5, "quantity": 4}])
    booked = lambda i, ref: {"id": i, "transaction_type": "purchase", "product_id": 5,
                             "quantity_change": 2, "reference_id": ref}
    moves = frame(spark, "inventory_transactions", [
        booked(1, "PO-1"), booked(1, "PO-1"), booked(2, "PO-2"), booked(3, "PO-2\n"),
        booked(4, "PO-02")])
    rows = purchasing.po_receipt_reconciliation(orders, items, moves).collect()
    assert {(r.po_id, r.product_id, r.ordered, r.booked, r.status) for r in rows} == {
        (1, 5, 3, 2, "short"), (2, 5, 0, 2, "over")}


def test_a_part_file_without_a_declared_column_is_an_error(spark, tmp_path):
    path = table_path(str(tmp_path), "product_bundles")
    rows = frame(spark, "product_bundles", [{"id": 1, "bundle_id": 1, "component_id": 2,
                                             "quantity": 1}]).coalesce(1)
    rows.write.parquet(path)
    rows.write.mode("append").parquet(path)
    assert read_table(spark, str(tmp_path), "product_bundles").count() == 2
    rows.drop("quantity").write.mode("append").parquet(path)
    with pytest.raises(SchemaMismatch, match="product_bundles"):
        read_table(spark, str(tmp_path), "product_bundles")


def test_a_delete_leaves_a_complete_set_of_tables_without_new_orphans(spark, tmp_path):
    root, out = str(tmp_path / "in"), str(tmp_path / "out")
    tables = empty_tables(spark) | {
        "purchase_orders": frame(spark, "purchase_orders", [
            {"id": 1, "status": "cancelled"}, {"id": 2, "status": "received"}]),
        "purchase_order_items": frame(spark, "purchase_order_items", [
            {"id": 1, "po_id": 1}, {"id": 2, "po_id": 2}])}
    for name in TABLES:
        tables[name].write.parquet(table_path(root, name))
    deleted = jobs.delete_cascade(spark, root, out=out).collect()
    assert {tuple(r) for r in deleted} == {("purchase_orders", 1), ("purchase_order_items", 1)}
    places = {r.table_name: r.path for r in spark.read.parquet(table_path(out, "manifest")).collect()}
    assert set(places) == set(TABLES)
    left = {name: spark.read.parquet(path) for name, path in places.items()}
    assert [r.id for r in left["purchase_order_items"].collect()] == [2]
    for child, column, parent, _ in FOREIGN_KEYS:
        if parent == "purchase_orders":
            ids = left[parent].withColumnRenamed("id", column).select(column)
            assert left[child].join(ids, column, "left_anti").isEmpty()


def test_stockout_days_use_the_forecast_and_keep_alerts_without_one(spark):
    alerts = spark.createDataFrame(
        [(1, 1, 10, 1, 7, 9), (1, 2, 11, 1, 3, None), (1, 3, 12, 1, 3, 2)],
        "company_id long, urgency_rank long, product_id long, warehouse_id long,"
        "current_stock int, days_until_stockout long")
    demand = spark.createDataFrame([(10, 1, 2.0), (10, 1, 2.0), (12, 1, 0.0)],
                                   "product_id long, warehouse_id long, daily_rate double")
    rows = {r.product_id: (r.flat_days, r.daily_rate, r.forecast_days, r.difference)
            for r in forecast.stockout_days(alerts, demand).collect()}
    assert rows == {10: (9, 2.0, 4, -5), 11: (None, None, None, None), 12: (2, 0.0, None, None)}
