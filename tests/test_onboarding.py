"""Bulk onboarding against a one-at-a-time replay, hand-made request cases, ids, and the
all-or-nothing, idempotent batch store."""

import tempfile
from decimal import Decimal

import duckdb
import pytest
from onboarding_replay import replay
from tables import frame, ts
from shelfwise.plans import onboarding as plan
from shelfwise.sources import sinks

AS_OF = ts("2025-07-01 00:00:00")


def _replay_scale(root, scope="global"):
    con = duckdb.connect()
    reqs = con.execute(f"SELECT request_seq, body FROM '{root}/product_requests.parquet'").fetchall()
    whs = dict(con.execute(f"SELECT id, company_id FROM '{root}/warehouses.parquet'").fetchall())
    prods = con.execute(f"SELECT company_id, sku FROM '{root}/products.parquet' "
                        "WHERE sku IS NOT NULL").fetchall()
    return replay(reqs, whs, prods, scope)


def _tables(spark):
    return {
        "warehouses": frame(spark, "warehouses", [
            {"id": 5, "company_id": 1, "name": "W5", "is_active": True},
            {"id": 6, "company_id": 2, "name": "W6", "is_active": False},
        ]),
        "products": frame(spark, "products", [
            {"id": 40, "company_id": 2, "name": "Held", "sku": "HELD-1", "price": Decimal("1")},
        ]),
        "inventory": frame(spark, "inventory", [
            {"id": 70, "product_id": 40, "warehouse_id": 6, "quantity": 1, "reserved_qty": 0},
        ]),
    }


def _bolt(**change):
    fields = {"name": '"Bolt"', "sku": '"blt-1"', "price": '"29.99"', "warehouse_id": "5",
              "initial_quantity": "100"}
    for k, v in change.items():
        if v is None:
            fields.pop(k)
        else:
            fields[k] = v
    return "{" + ", ".join(f'"{k}": {v}' for k, v in fields.items()) + "}"


# Bodies made up for the test; each changes one thing in a valid request.
REQUEST_CASES = [
    (_bolt(), "CREATED"),
    ("{}", "INVALID_BODY"),
    ("{broken", "INVALID_BODY"),
    ("[1, 2]", "INVALID_BODY"),
    ('{"name": "a", "name": "b"}', "INVALID_BODY"),
    (_bolt() + " trailing", "INVALID_BODY"),
    (_bolt(sku=None, price=None), "MISSING_FIELDS"),
    (_bolt(name='"\\t\\n"'), "EMPTY_NAME"),
    (_bolt(name='"\\u3000 \\u001c"'), "EMPTY_NAME"),
    (_bolt(name="null"), "EMPTY_NAME"),
    (_bolt(sku='" "'), "EMPTY_SKU"),
    (_bolt(price='"abc"'), "INVALID_PRICE"),
    (_bolt(price='"NaN"'), "INVALID_PRICE"),
    (_bolt(price="null"), "INVALID_PRICE"),
    (_bolt(price="true"), "INVALID_PRICE"),
    (_bolt(price='"1_000"'), "INVALID_PRICE"),
    (_bolt(price="0"), "NON_POSITIVE_PRICE"),
    (_bolt(price="-1"), "NON_POSITIVE_PRICE"),
    (_bolt(price='"0.004"', sku='"p1"'), "CREATED"),
    (_bolt(price='"29.995"', sku='"p2"'), "CREATED"),
    (_bolt(price='"1e2"', sku='"p3"'), "CREATED"),
    (_bolt(price='"10000000000"', sku='"p4"'), "OUT_OF_RANGE"),
    (_bolt(price='"Infinity"', sku='"p5"'), "OUT_OF_RANGE"),
    (_bolt(name='"' + "n" * 256 + '"', sku='"p6"'), "OUT_OF_RANGE"),
    (_bolt(warehouse_id="5.9", sku='"w1"'), "CREATED"),
    (_bolt(warehouse_id='"5"', sku='"w2"'), "CREATED"),
    (_bolt(warehouse_id='"5.9"'), "INVALID_WAREHOUSE_ID"),
    (_bolt(warehouse_id="0"), "INVALID_WAREHOUSE_ID"),
    (_bolt(warehouse_id="null"), "INVALID_WAREHOUSE_ID"),
    (_bolt(warehouse_id="99999"), "WAREHOUSE_NOT_FOUND"),
    (_bolt(warehouse_id="1.5e300"), "WAREHOUSE_NOT_FOUND"),
    (_bolt(warehouse_id="6", sku='"w3"'), "CREATED"),
    (_bolt(initial_quantity=None, sku='"q1"'), "CREATED"),
    (_bolt(initial_quantity="null"), "INVALID_QUANTITY"),
    (_bolt(initial_quantity="-1"), "NEGATIVE_QUANTITY"),
    (_bolt(initial_quantity="3000000000", sku='"q2"'), "OUT_OF_RANGE"),
    (_bolt(name='" "', price='"abc"'), "EMPTY_NAME"),
    (_bolt(sku='"held-1"'), "DUPLICATE_SKU"),
]


def test_batch_store_is_all_or_nothing_and_idempotent(spark):
    store = tempfile.mkdtemp(prefix="onboarding-store-")
    t = _tables(spark)
    raw = spark.createDataFrame([(1, _bolt()), (2, _bolt(sku='"x-2"')), (3, "{}")],
                                "request_seq bigint, body string")
    first = plan.create_products(t, raw, AS_OF, store, batch_id=1).orderBy("request_seq").collect()
    assert [r.reason for r in first] == ["CREATED", "CREATED", "INVALID_BODY"]
    assert [r.product_id for r in first] == [41, 42, None]
    again = plan.create_products(t, raw, AS_OF, store, batch_id=1).orderBy("request_seq").collect()
    assert again == first
    later = spark.createDataFrame([(2, _bolt(sku='"x-2"')), (4, _bolt(sku='"x-2"')),
                                   (5, _bolt(sku='"x-5"'))], "request_seq bigint, body string")
    second = plan.create_products(t, later, AS_OF, store, batch_id=2).orderBy("request_seq")
    second = second.collect()
    assert [(r.request_seq, r.reason, r.product_id, r.stock_id) for r in second] == [
        (2, "CREATED", 42, 72), (4, "DUPLICATE_SKU", None, None), (5, "CREATED", 43, 73)]
    products, stock = plan.created_tables(spark, store)
    assert sorted(r.id for r in products.collect()) == [41, 42, 43]
    assert sorted((r.id, r.product_id) for r in stock.collect()) == [(71, 41), (72, 42), (73, 43)]
    row = products.where("id = 41").collect()[0]
    assert (row.product_type, row.low_stock_threshold, row.unit, row.is_active, row.created_at) \
        == ("standard", 10, "pieces", True, AS_OF)


def test_incomplete_batch_is_invisible(spark):
    store = tempfile.mkdtemp(prefix="onboarding-store-")
    partial = f"{sinks.batch_path(store, 7)}/attempt=crashed"
    spark.createDataFrame([(1,)], "x int").write.parquet(partial)
    import os
    os.remove(os.path.join(partial, "_SUCCESS"))
    assert not sinks.batch_complete(spark, store, 7)
    assert sinks.read_store(spark, store) is None
