"""Hand-made cases for the alert report: which stock rows alert, stockout days, supplier choice,
ordering, paging and arguments."""

import pytest
from tables import frame, ts

from shelfwise.plans import alerts

AS_OF = ts("2024-01-31 00:00:00")
IN_WINDOW = "2024-01-15 12:00:00"

# (case, stock, movements [(type, change, time)], threshold, product active, warehouse)
CASES = [
    ("worked example", 10, [("sale", -50, IN_WINDOW)], 20, True, 10),
    ("out of stock", 0, [("sale", -5, IN_WINDOW)], 20, True, 10),
    ("exactly at the cutoff", 4, [("sale", -30, "2024-01-01 00:00:00")], 20, True, 10),
    ("dated after as_of", 3, [("sale", -9, "2024-02-05 00:00:00")], 20, True, 10),
    ("mixed signs", 6, [("sale", -10, IN_WINDOW), ("sale", 4, IN_WINDOW)], 20, True, 10),
    ("floating division", 11, [("sale", -11, IN_WINDOW)], 20, True, 10),
    ("inactive warehouse", 5, [("sale", -30, IN_WINDOW)], 20, True, 11),
    ("net zero", 5, [("sale", -5, IN_WINDOW), ("sale", 5, IN_WINDOW)], 20, True, 10),
    ("at the threshold", 20, [("sale", -5, IN_WINDOW)], 20, True, 10),
    ("one second before the cutoff", 1, [("sale", -5, "2023-12-31 23:59:59")], 20, True, 10),
    ("only a transfer_out", 1, [("transfer_out", -5, IN_WINDOW)], 20, True, 10),
    ("other case type", 1, [("SALE", -5, IN_WINDOW)], 20, True, 10),
    ("threshold null", 0, [("sale", -5, IN_WINDOW)], None, True, 10),
    ("threshold zero", 0, [("sale", -5, IN_WINDOW)], 0, True, 10),
    ("product inactive", 1, [("sale", -5, IN_WINDOW)], 20, False, 10),
    ("product flag null", 1, [("sale", -5, IN_WINDOW)], 20, None, 10),
    ("other tenant's warehouse", 1, [("sale", -5, IN_WINDOW)], 20, True, 20),
]

EXPECTED_DAYS = {
    "worked example": 6, "out of stock": 0, "exactly at the cutoff": 4, "dated after as_of": 10,
    "mixed signs": 30, "floating division": 31, "inactive warehouse": 5, "net zero": None,
}


def build(spark, extra_ledger=()):
    products, inventory, ledger = [], [], []
    for n, (name, stock, moves, threshold, active, wh) in enumerate(CASES, start=1):
        products.append({"id": n, "company_id": 1, "name": name, "sku": f"SKU-{n}",
                         "price": None, "low_stock_threshold": threshold, "is_active": active})
        inventory.append({"id": 100 + n, "product_id": n, "warehouse_id": wh, "quantity": stock,
                          "reserved_qty": 15 if name == "at the threshold" else 0})
        for k, (kind, change, when) in enumerate(moves):
            ledger.append({"id": 1000 + 10 * n + k, "inventory_id": 100 + n, "product_id": n,
                           "warehouse_id": wh, "transaction_type": kind,
                           "quantity_change": change, "created_at": ts(when)})
    # A sale of product 1 at another warehouse of the tenant, where it has no stock row.
    ledger.append({"id": 5000, "inventory_id": 999, "product_id": 1, "warehouse_id": 12,
                   "transaction_type": "sale", "quantity_change": -40,
                   "created_at": ts(IN_WINDOW)})
    # A redelivered copy of the worked example's sale counts once.
    ledger.append(dict(ledger[0]))
    ledger.extend(extra_ledger)
    return {
        "companies": frame(spark, "companies", [{"id": 1, "name": "A"}, {"id": 2, "name": "B"}]),
        "warehouses": frame(spark, "warehouses", [
            {"id": 10, "company_id": 1, "name": "Main", "is_active": True},
            {"id": 11, "company_id": 1, "name": "Closed", "is_active": False},
            {"id": 12, "company_id": 1, "name": "Annex", "is_active": True},
            {"id": 20, "company_id": 2, "name": "Other", "is_active": True},
        ]),
        "products": frame(spark, "products", products),
        "inventory": frame(spark, "inventory", inventory),
        "inventory_transactions": frame(spark, "inventory_transactions", ledger),
        "product_suppliers": frame(spark, "product_suppliers", []),
        "suppliers": frame(spark, "suppliers", []),
    }


def test_which_rows_alert_and_their_stockout_days(spark):
    rows = alerts.low_stock_alerts(build(spark), 1, AS_OF).collect()
    got = {r.product_name: r.days_until_stockout for r in rows}
    assert got == EXPECTED_DAYS
    assert all(r.supplier is None for r in rows)


def test_order_is_by_stock_ratio_then_name(spark):
    rows = alerts.low_stock_alerts(build(spark), 1, AS_OF).collect()
    assert rows[0].product_name == "out of stock"
    assert [r.urgency_rank for r in rows] == list(range(1, len(rows) + 1))
    ratios = [r.current_stock / r.threshold for r in rows]
    assert ratios == sorted(ratios)


def test_other_tenant_sees_its_own_alert_only(spark):
    rows = alerts.low_stock_alerts(build(spark), 2, AS_OF).collect()
    assert [r.product_name for r in rows] == ["other tenant's warehouse"]


def test_unknown_tenant_is_an_error(spark):
    with pytest.raises(LookupError):
        alerts.low_stock_alerts(build(spark), 99, AS_OF)


def test_warehouse_filter_zero_is_a_value(spark):
    assert alerts.low_stock_alerts(build(spark), 1, AS_OF, warehouse_id=0).count() == 0
    only = alerts.low_stock_alerts(build(spark), 1, AS_OF, warehouse_id=11).collect()
    assert [r.product_name for r in only] == ["inactive warehouse"]


def test_low_in_two_warehouses_gives_two_alerts(spark):
    t = build(spark)
    t["inventory"] = t["inventory"].unionByName(frame(spark, "inventory", [
        {"id": 900, "product_id": 1, "warehouse_id": 12, "quantity": 2, "reserved_qty": 0}]))
    rows = [r for r in alerts.low_stock_alerts(t, 1, AS_OF).collect() if r.product_id == 1]
    assert sorted(r.warehouse_id for r in rows) == [10, 12]


def test_days_below_one_means_thirty(spark):
    a = alerts.low_stock_alerts(build(spark), 1, AS_OF, days=0).collect()
    b = alerts.low_stock_alerts(build(spark), 1, AS_OF, days=30).collect()
    assert a == b


def _many(spark, n):
    products = [{"id": i, "company_id": 1, "name": f"P{i:04d}", "sku": f"S{i}",
                 "low_stock_threshold": 10, "is_active": True} for i in range(1, n + 1)]
    inventory = [{"id": i, "product_id": i, "warehouse_id": 10, "quantity": i % 10,
                  "reserved_qty": 0} for i in range(1, n + 1)]
    ledger = [{"id": i, "inventory_id": i, "product_id": i, "warehouse_id": 10,
               "transaction_type": "sale", "quantity_change": -1, "created_at": ts(IN_WINDOW)}
              for i in range(1, n + 1)]
    return {
        "companies": frame(spark, "companies", [{"id": 1, "name": "A"}]),
        "warehouses": frame(spark, "warehouses", [{"id": 10, "company_id": 1, "name": "W"}]),
        "products": frame(spark, "products", products),
        "inventory": frame(spark, "inventory", inventory),
        "inventory_transactions": frame(spark, "inventory_transactions", ledger),
        "product_suppliers": frame(spark, "product_suppliers", []),
        "suppliers": frame(spark, "suppliers", []),
    }


def test_pages_partition_the_full_list(spark):
    t = _many(spark, 101)
    full = alerts.low_stock_alerts_all(t, AS_OF).orderBy("urgency_rank").collect()
    pages = [alerts.low_stock_alerts(t, 1, AS_OF, page=p).collect() for p in (1, 2, 3, 4)]
    assert [len(p) for p in pages] == [50, 50, 1, 0]
    flat = [r.product_id for p in pages for r in p]
    assert flat == [r.product_id for r in full]
    assert [r.urgency_rank for p in pages for r in p] == list(range(1, 102))
    assert {r.total_alerts for r in full} == {101}


def test_page_size_arguments(spark):
    t = _many(spark, 101)
    assert alerts.low_stock_alerts(t, 1, AS_OF, per_page=0).count() == 50
    assert alerts.low_stock_alerts(t, 1, AS_OF, per_page=101).count() == 50
    assert alerts.low_stock_alerts(t, 1, AS_OF, per_page=100).count() == 100
    assert alerts.low_stock_alerts(t, 1, AS_OF, page=0).collect() == \
        alerts.low_stock_alerts(t, 1, AS_OF, page=1).collect()


def test_envelope_counts_pages(spark):
    t = _many(spark, 101)
    page = alerts.low_stock_alerts(t, 1, AS_OF, page=3)
    total = alerts.total_alerts(t, 1, AS_OF)
    env = alerts.alert_envelope(page, total, 3, 50).collect()[0]
    assert (env.total_alerts, env.page, env.per_page, env.total_pages) == (101, 3, 50, 3)
    assert len(env.alerts) == 1
    empty = alerts.alert_envelope(page.limit(0), 0, 1, 50).collect()[0]
    assert (empty.total_pages, len(empty.alerts)) == (0, 0)


# Options written as name (preferred flag, supplier lead time[, active]) -> expected winner.
SUPPLIER_CASES = [
    ([("A", False, 1), ("B", True, 9)], "B"),
    ([("A", True, 9), ("B", True, 2)], "B"),
    ([("A", False, 9), ("B", False, 2)], "B"),
    ([("A", False, 5), ("B", False, 5)], "A"),
    ([("A", True, None), ("B", True, 30)], "B"),
    ([("A", True, 1), ("B", None, 9)], "B"),
    ([("A", True, 1, False), ("B", False, 9)], "B"),
    ([("A", True, 1, False)], None),
]
