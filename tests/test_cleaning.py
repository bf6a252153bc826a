"""Cleaning the exported tables against a row-by-row replay of the constraints."""

from support import data_root

from shelfwise.plans import jobs
from shelfwise.schema import FOREIGN_KEYS, NOT_NULL, TABLES, TEXT_LIMITS, UNIQUE_KEYS
from shelfwise.sources.tables import scan_tables

NOT_NEGATIVE = {"products": ("price", "cost_price", "low_stock_threshold"),
                "inventory": ("quantity", "reserved_qty")}


def broken_alone(table, row):
    if any(row[c] is None for c in NOT_NULL[table]):
        return "not_null"
    low = any(row[c] is not None and row[c] < 0 for c in NOT_NEGATIVE.get(table, ()))
    if low or (table in ("product_bundles", "purchase_order_items") and row["quantity"] <= 0) or (
            table == "product_bundles" and row["bundle_id"] == row["component_id"]):
        return "range"
    if any(row[c] is not None and len(row[c]) > n for c, n in TEXT_LIMITS.get(table, ())):
        return "length"
    return None


def replay(tables):
    """Rejected (table, id, reason), and the rows kept per table, by looking at one row after another."""
    kept, rejected = {}, set()
    for table in TABLES:
        rows = {r.id: r for r in tables[table].collect()}
        links = [(c, parent) for child, c, parent, _ in FOREIGN_KEYS
                 if child == table and c != "category_id"]
        (key,) = [k for name, k in UNIQUE_KEYS if name == table and k != ("id",)] or [None]
        kept[table], taken = {}, set()
        for id_ in sorted(rows):
            row = rows[id_]
            reason = broken_alone(table, row)
            if not reason and any(row[c] is not None and row[c] not in kept[p] for c, p in links):
                reason = "fk"
            value = key and tuple(row[c] for c in key)
            if not reason and key and value in taken:
                reason = "unique"
            if reason:
                rejected.add((table, id_, reason))
            else:
                taken.add(value)
                kept[table][id_] = row
    return rejected, kept


def test_cleaned_tables_equal_a_replay(spark, tmp_path):
    root, out = data_root("odd"), str(tmp_path / "clean")
    expected, kept = replay(scan_tables(spark, root))
    found = jobs.clean_inventory_tables(spark, root, out).collect()
    assert sorted(map(tuple, found)) == sorted(expected)
    written = scan_tables(spark, out)
    for name in TABLES:
        rows = written[name].collect()
        assert sorted(r.id for r in rows) == sorted(kept[name])
        for row in rows:
            before = kept[name][row.id].asDict()
            if name == "products" and before["category_id"] not in kept["product_categories"]:
                before["category_id"] = None
            assert row.asDict() == before
    whole = spark.read.parquet(f"{out}/rejected/inventory.parquet")
    assert whole.columns == [*written["inventory"].columns, "reason"]
    assert jobs.clean_inventory_tables(spark, out).count() == 0
