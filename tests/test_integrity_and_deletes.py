"""Integrity rules find each injected fault, clean rows pass, defaults fill only omitted
columns, and deletes cascade, clear categories and refuse when blocked."""

from decimal import Decimal

import pytest
from support import data_root
from tables import frame, ts

from shelfwise.operators import deletion, integrity
from shelfwise.schema import SCHEMAS, TABLES
from shelfwise.sources.tables import SchemaMismatch, Tables, read_declared, scan_tables


def clean(spark):
    """A small model with every reference valid and every rule kept."""
    return {
        "companies": frame(spark, "companies", [{"id": 1, "name": "A"}, {"id": 2, "name": "B"}]),
        "warehouses": frame(spark, "warehouses", [
            {"id": 10, "company_id": 1, "name": "W10"}, {"id": 20, "company_id": 2, "name": "W20"}]),
        "product_categories": frame(spark, "product_categories", [
            {"id": 1, "company_id": 1, "name": "Tools"}]),
        "products": frame(spark, "products", [
            {"id": p, "company_id": 1, "category_id": 1 if p < 3 else None, "name": f"P{p}",
             "sku": "S" * 100 if p == 2 else f"S{p}", "price": Decimal("1.00"),
             "cost_price": None, "product_type": "standard", "low_stock_threshold": None}
            for p in (1, 2, 3, 4)]),
        "product_bundles": frame(spark, "product_bundles", [
            {"id": 1, "bundle_id": 1, "component_id": 3, "quantity": 2}]),
        "suppliers": frame(spark, "suppliers", [{"id": 1, "company_id": 1, "name": "Sup"}]),
        "product_suppliers": frame(spark, "product_suppliers", [
            {"id": 1, "product_id": 1, "supplier_id": 1}, {"id": 2, "product_id": 4, "supplier_id": 1}]),
        "inventory": frame(spark, "inventory", [
            {"id": i, "product_id": i, "warehouse_id": 10, "quantity": 5, "reserved_qty": 9}
            for i in (1, 2, 3, 4)]),
        "inventory_transactions": frame(spark, "inventory_transactions", [
            {"id": 1, "inventory_id": 4, "product_id": 4, "warehouse_id": 10,
             "transaction_type": "sale", "quantity_change": -1, "created_at": ts("2024-01-01")},
            {"id": 2, "inventory_id": 1, "product_id": 1, "warehouse_id": 10,
             "transaction_type": "purchase", "quantity_change": 3, "created_at": ts("2024-01-01")}]),
        "purchase_orders": frame(spark, "purchase_orders", [
            {"id": 1, "company_id": 1, "supplier_id": 1, "warehouse_id": 10, "status": "draft",
             "order_date": ts("2024-01-01")}]),
        "purchase_order_items": frame(spark, "purchase_order_items", [
            {"id": 1, "po_id": 1, "product_id": 1, "quantity": 1, "unit_price": Decimal("2.00")}]),
    }


def _set(t, table, rows):
    t = dict(t)
    t[table] = t[table].unionByName(frame(t[table].sparkSession, table, rows))
    return t


def _found(df):
    return sorted((r.table_name, r.rule, r.row_id) for r in df.collect())


def test_clean_tables_pass(spark):
    assert _found(integrity.integrity_violations(clean(spark))) == []


def test_each_family_finds_its_fault(spark):
    t = clean(spark)
    t = _set(t, "products", [
        {"id": 31, "company_id": 1, "name": None, "sku": "N", "price": Decimal("1")},
        {"id": 32, "company_id": 1, "name": "neg", "sku": "x" * 101, "price": Decimal("-1"),
         "product_type": "Standard", "category_id": 77},
    ])
    t = _set(t, "product_bundles", [{"id": 2, "bundle_id": 3, "component_id": 3, "quantity": 0}])
    t = _set(t, "inventory", [{"id": 37, "product_id": 3, "warehouse_id": 20, "quantity": -1,
                               "reserved_qty": 0},
                              {"id": 38, "product_id": 3, "warehouse_id": 10, "quantity": 1,
                               "reserved_qty": 0}])
    t = _set(t, "inventory_transactions", [
        {"id": 59, "inventory_id": 4, "product_id": 4, "warehouse_id": 10,
         "transaction_type": "SALE", "quantity_change": -1, "created_at": ts("2024-01-01")}])
    got = _found(integrity.integrity_violations(t))
    assert ("products", "not_null:name", 31) in got
    assert ("products", "range:price", 32) in got
    assert ("products", "length:sku", 32) in got
    assert ("products", "domain:product_type", 32) in got
    assert ("products", "fk:category_id", 32) in got
    assert ("product_bundles", "range:quantity", 2) in got
    assert ("product_bundles", "range:no_self_bundle", 2) in got
    assert ("inventory", "range:quantity", 37) in got
    assert ("inventory", "tenant:stock", 37) in got
    assert ("inventory", "unique:product_id,warehouse_id", 3) in got
    assert ("inventory", "unique:product_id,warehouse_id", 38) in got
    assert ("inventory", "unique:product_id,warehouse_id", 37) not in got
    assert ("inventory_transactions", "domain:transaction_type", 59) in got
    # A null threshold or cost passes, 100 characters pass, reserved above stock is no range rule.
    assert not [v for v in got if v[2] in (1, 2, 3, 4) and v[0] == "products"]


def test_repeated_rows_are_reported_once_each(spark):
    t = clean(spark)
    copy = {"id": 2, "inventory_id": 1, "product_id": 1, "warehouse_id": 10,
            "transaction_type": "purchase", "quantity_change": 3, "created_at": ts("2024-01-01")}
    t = _set(t, "inventory_transactions", [copy, copy])
    got = _found(integrity.check_unique(t))
    assert got == [("inventory_transactions", "unique:id", 2)]


def test_null_key_parts_never_collide(spark):
    t = _set(clean(spark), "products", [
        {"id": 50, "company_id": None, "name": "a", "sku": "Z", "price": Decimal("1")},
        {"id": 51, "company_id": None, "name": "b", "sku": "Z", "price": Decimal("1")}])
    assert [v for v in _found(integrity.check_unique(t)) if v[1] != "unique:id"] == []


def test_defaults_fill_omitted_columns_only(spark):
    rows = spark.createDataFrame([(1, "a", None), (2, "b", 5)],
                                 "id bigint, name string, low_stock_threshold int")
    out = integrity.apply_defaults(rows, "products", ts("2025-07-01")).orderBy("id").collect()
    assert [r.low_stock_threshold for r in out] == [None, 5]
    assert {(r.product_type, r.unit, r.is_active, r.created_at) for r in out} == {
        ("standard", "pieces", True, ts("2025-07-01"))}
    assert out[0].price is None


def test_cascade_from_a_product(spark):
    t = clean(spark)
    deleted, after = deletion.delete_cascade(t, "products", [3])
    assert sorted((r.table_name, r.row_id) for r in deleted.collect()) == [
        ("inventory", 3), ("product_bundles", 1), ("products", 3)]
    assert after["products"].count() == 3
    assert after["product_bundles"].count() == 0


def test_cascade_reaches_ledger_rows_through_stock(spark):
    deleted, after = deletion.delete_cascade(clean(spark), "products", [4])
    assert sorted((r.table_name, r.row_id) for r in deleted.collect()) == [
        ("inventory", 4), ("inventory_transactions", 1), ("product_suppliers", 2), ("products", 4)]


def test_blocked_delete_is_refused_whole(spark):
    t = clean(spark)
    blockers = _found(deletion.delete_blockers(t, "suppliers", [1]))
    assert blockers == [("purchase_orders", "blocks:supplier_id", 1)]
    deleted, after = deletion.delete_cascade(t, "suppliers", [1])
    assert deleted.count() == 0 and after is None
    assert _found(deletion.delete_blockers(t, "products", [1])) == [
        ("purchase_order_items", "blocks:product_id", 1)]


def test_company_delete_leaves_no_orphans(spark):
    t = clean(spark)
    t["purchase_orders"] = t["purchase_orders"].limit(0)
    t["purchase_order_items"] = t["purchase_order_items"].limit(0)
    deleted, after = deletion.delete_cascade(t, "companies", [1])
    assert after is not None
    assert "purchase_orders" not in after
    assert _found(integrity.check_foreign_keys({**t, **after})) == []
    assert after["companies"].count() == 1 and after["inventory"].count() == 0


def test_set_null_keeps_products(spark):
    t = clean(spark)
    out = deletion.delete_set_null(t["products"], [1]).orderBy("id").collect()
    assert [r.category_id for r in out] == [None, None, None, None]
    deleted, after = deletion.delete_cascade(t, "product_categories", [1])
    assert after["products"].count() == 4
    assert after["products"].where("category_id IS NOT NULL").count() == 0


def test_declared_schema_is_enforced(spark, tmp_path):
    spark.createDataFrame([(1, "x")], "id bigint, name string").write.parquet(
        str(tmp_path / "companies.parquet"))
    with pytest.raises(SchemaMismatch, match="companies: missing column email"):
        read_declared(spark, str(tmp_path / "companies.parquet"), "companies",
                      SCHEMAS["companies"])
    spark.createDataFrame([(1, 2)], "id int, company_id bigint").write.parquet(
        str(tmp_path / "w.parquet"))
    with pytest.raises(SchemaMismatch, match="column id is int, declared bigint"):
        read_declared(spark, str(tmp_path / "w.parquet"), "warehouses", SCHEMAS["warehouses"])


def test_scan_reads_every_table_typed(spark):
    tables = scan_tables(spark, data_root("sf0.001"))
    assert list(tables) == list(TABLES)
    for name, df in tables.items():
        assert df.schema == SCHEMAS[name]
    lazy = Tables(spark, data_root("sf0.001"))
    assert lazy["products"].schema == SCHEMAS["products"]
