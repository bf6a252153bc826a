"""Data model of the inventory database: table schemas and the integrity rules they declare.

Every job in the package reads tables through these schemas, and the integrity jobs are driven
by the rule lists below, so a rule is stated once and checked everywhere the same way.
"""

from __future__ import annotations

from pyspark.sql import types as T

LONG = T.LongType()
INT = T.IntegerType()
STR = T.StringType()
BOOL = T.BooleanType()
TS = T.TimestampNTZType()
MONEY = T.DecimalType(12, 2)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


_STAMPS = (("created_at", TS), ("updated_at", TS))

SCHEMAS: dict[str, T.StructType] = {
    "companies": _schema(
        ("id", LONG), ("name", STR), ("email", STR), ("phone", STR), ("address", STR), *_STAMPS
    ),
    "warehouses": _schema(
        ("id", LONG), ("company_id", LONG), ("name", STR), ("location", STR), ("is_active", BOOL),
        *_STAMPS,
    ),
    "product_categories": _schema(
        ("id", LONG), ("company_id", LONG), ("name", STR), ("description", STR)
    ),
    "products": _schema(
        ("id", LONG), ("company_id", LONG), ("category_id", LONG), ("name", STR), ("sku", STR),
        ("description", STR), ("price", MONEY), ("cost_price", MONEY), ("product_type", STR),
        ("low_stock_threshold", INT), ("unit", STR), ("is_active", BOOL), *_STAMPS,
    ),
    "product_bundles": _schema(
        ("id", LONG), ("bundle_id", LONG), ("component_id", LONG), ("quantity", INT)
    ),
    "suppliers": _schema(
        ("id", LONG), ("company_id", LONG), ("name", STR), ("contact_email", STR),
        ("contact_phone", STR), ("address", STR), ("lead_time_days", INT), ("is_active", BOOL),
        *_STAMPS,
    ),
    "product_suppliers": _schema(
        ("id", LONG), ("product_id", LONG), ("supplier_id", LONG), ("supply_price", MONEY),
        ("lead_time_days", INT), ("is_preferred", BOOL),
    ),
    "inventory": _schema(
        ("id", LONG), ("product_id", LONG), ("warehouse_id", LONG), ("quantity", INT),
        ("reserved_qty", INT), ("last_counted_at", TS), ("updated_at", TS),
    ),
    "inventory_transactions": _schema(
        ("id", LONG), ("inventory_id", LONG), ("product_id", LONG), ("warehouse_id", LONG),
        ("transaction_type", STR), ("quantity_change", INT), ("reference_id", STR), ("notes", STR),
        ("performed_by", STR), ("created_at", TS),
    ),
    "purchase_orders": _schema(
        ("id", LONG), ("company_id", LONG), ("supplier_id", LONG), ("warehouse_id", LONG),
        ("status", STR), ("total_amount", MONEY), ("order_date", TS), ("expected_date", TS),
        ("received_date", TS), *_STAMPS,
    ),
    "purchase_order_items": _schema(
        ("id", LONG), ("po_id", LONG), ("product_id", LONG), ("quantity", INT),
        ("unit_price", MONEY),
    ),
}

# The eleven tables of the model, parents before children.
TABLES: tuple[str, ...] = tuple(SCHEMAS)

# Raw request log of the product-creation endpoint: arrival order and the JSON body as sent.
REQUEST_SCHEMA = _schema(("request_seq", LONG), ("body", STR))

# Columns that must hold a value (besides `id`, which every table requires).
NOT_NULL: dict[str, tuple[str, ...]] = {
    "companies": ("name",),
    "warehouses": ("company_id", "name"),
    "product_categories": ("company_id", "name"),
    "products": ("company_id", "name", "sku", "price"),
    "product_bundles": ("bundle_id", "component_id", "quantity"),
    "suppliers": ("company_id", "name"),
    "product_suppliers": ("product_id", "supplier_id"),
    "inventory": ("product_id", "warehouse_id", "quantity", "reserved_qty"),
    "inventory_transactions": (
        "inventory_id", "product_id", "warehouse_id", "transaction_type", "quantity_change",
    ),
    "purchase_orders": ("company_id", "supplier_id", "warehouse_id"),
    "purchase_order_items": ("po_id", "product_id", "quantity", "unit_price"),
}

# The eight value checks: (table, rule suffix, SQL predicate that a valid row satisfies).
# A null operand makes the predicate null, and null passes, as in a SQL CHECK constraint.
RANGE_CHECKS: tuple[tuple[str, str, str], ...] = (
    ("products", "price", "price >= 0"),
    ("products", "cost_price", "cost_price >= 0"),
    ("products", "low_stock_threshold", "low_stock_threshold >= 0"),
    ("inventory", "quantity", "quantity >= 0"),
    ("inventory", "reserved_qty", "reserved_qty >= 0"),
    ("product_bundles", "quantity", "quantity > 0"),
    ("product_bundles", "no_self_bundle", "bundle_id <> component_id"),
    ("purchase_order_items", "quantity", "quantity > 0"),
)

# Declared maximum lengths of text columns, in characters.
TEXT_LIMITS: dict[str, tuple[tuple[str, int], ...]] = {
    "companies": (("name", 255), ("email", 255), ("phone", 50)),
    "warehouses": (("name", 255),),
    "product_categories": (("name", 255),),
    "products": (("name", 255), ("sku", 100), ("product_type", 50), ("unit", 50)),
    "suppliers": (("name", 255), ("contact_email", 255), ("contact_phone", 50)),
    "inventory_transactions": (
        ("transaction_type", 50), ("reference_id", 100), ("performed_by", 255),
    ),
    "purchase_orders": (("status", 50),),
}

# Primary and unique keys: (table, key columns).
UNIQUE_KEYS: tuple[tuple[str, tuple[str, ...]], ...] = tuple(
    (t, ("id",)) for t in TABLES
) + (
    ("products", ("company_id", "sku")),
    ("product_bundles", ("bundle_id", "component_id")),
    ("product_suppliers", ("product_id", "supplier_id")),
    ("inventory", ("product_id", "warehouse_id")),
)

# Value lists of the enumerated text columns.
PRODUCT_TYPES = ("standard", "bundle", "perishable")
TRANSACTION_TYPES = ("purchase", "sale", "adjustment", "transfer_in", "transfer_out", "return")
ORDER_STATUSES = ("draft", "submitted", "received", "cancelled")
DOMAINS: tuple[tuple[str, str, tuple[str, ...]], ...] = (
    ("products", "product_type", PRODUCT_TYPES),
    ("inventory_transactions", "transaction_type", TRANSACTION_TYPES),
    ("purchase_orders", "status", ORDER_STATUSES),
)

CASCADE = "cascade"
SET_NULL = "set_null"
BLOCK = "block"

# The nineteen foreign keys: (child table, column, parent table, action on parent delete).
FOREIGN_KEYS: tuple[tuple[str, str, str, str], ...] = (
    ("warehouses", "company_id", "companies", CASCADE),
    ("product_categories", "company_id", "companies", CASCADE),
    ("products", "company_id", "companies", CASCADE),
    ("products", "category_id", "product_categories", SET_NULL),
    ("product_bundles", "bundle_id", "products", CASCADE),
    ("product_bundles", "component_id", "products", CASCADE),
    ("suppliers", "company_id", "companies", CASCADE),
    ("product_suppliers", "product_id", "products", CASCADE),
    ("product_suppliers", "supplier_id", "suppliers", CASCADE),
    ("inventory", "product_id", "products", CASCADE),
    ("inventory", "warehouse_id", "warehouses", CASCADE),
    ("inventory_transactions", "inventory_id", "inventory", CASCADE),
    ("inventory_transactions", "product_id", "products", BLOCK),
    ("inventory_transactions", "warehouse_id", "warehouses", BLOCK),
    ("purchase_orders", "company_id", "companies", BLOCK),
    ("purchase_orders", "supplier_id", "suppliers", BLOCK),
    ("purchase_orders", "warehouse_id", "warehouses", BLOCK),
    ("purchase_order_items", "po_id", "purchase_orders", CASCADE),
    ("purchase_order_items", "product_id", "products", BLOCK),
)

# Pairs of references on one row whose targets must belong to the same tenant:
# (table, rule suffix, (column, parent table) of the left side, (column, parent table) of the right
# side). A side whose column is `None` is the row's own `company_id`.
TENANT_LINKS: tuple[tuple[str, str, tuple[str | None, str | None], tuple[str, str]], ...] = (
    ("products", "category", (None, None), ("category_id", "product_categories")),
    ("product_bundles", "bundle", ("bundle_id", "products"), ("component_id", "products")),
    ("product_suppliers", "sourcing", ("product_id", "products"), ("supplier_id", "suppliers")),
    ("inventory", "stock", ("product_id", "products"), ("warehouse_id", "warehouses")),
    ("purchase_orders", "po_supplier", (None, None), ("supplier_id", "suppliers")),
    ("purchase_orders", "po_warehouse", (None, None), ("warehouse_id", "warehouses")),
    ("purchase_order_items", "po_item", ("product_id", "products"), ("po_id", "purchase_orders")),
)

# Declared column defaults. `NOW` stands for the time of the write.
NOW = object()
DEFAULTS: dict[str, dict[str, object]] = {
    "companies": {"created_at": NOW, "updated_at": NOW},
    "warehouses": {"is_active": True, "created_at": NOW, "updated_at": NOW},
    "products": {
        "product_type": "standard", "low_stock_threshold": 10, "unit": "pieces",
        "is_active": True, "created_at": NOW, "updated_at": NOW,
    },
    "suppliers": {"lead_time_days": 7, "is_active": True, "created_at": NOW, "updated_at": NOW},
    "product_suppliers": {"is_preferred": False},
    "inventory": {"quantity": 0, "reserved_qty": 0, "updated_at": NOW},
    "inventory_transactions": {"created_at": NOW},
    "purchase_orders": {
        "status": "draft", "order_date": NOW, "created_at": NOW, "updated_at": NOW,
    },
}
