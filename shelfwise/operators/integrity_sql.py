"""Plain-SQL statements of what the integrity checks return (DuckDB), for checking them.

The rules are written out again here, independently of `shelfwise.schema`, as one SELECT per
rule, so a slip in either statement shows up as a difference.
"""


def _union(selects: list[str]) -> str:
    return "SELECT DISTINCT * FROM (\n" + "\nUNION ALL\n".join(selects) + "\n)"


def _rule(table: str, rule: str, where: str) -> str:
    return (f"SELECT '{table}' AS table_name, '{rule}' AS rule, id AS row_id "
            f"FROM {table} WHERE {where}")


_REQUIRED = """
companies: id name
warehouses: id company_id name
product_categories: id company_id name
products: id company_id name sku price
product_bundles: id bundle_id component_id quantity
suppliers: id company_id name
product_suppliers: id product_id supplier_id
inventory: id product_id warehouse_id quantity reserved_qty
inventory_transactions: id inventory_id product_id warehouse_id transaction_type quantity_change
purchase_orders: id company_id supplier_id warehouse_id
purchase_order_items: id po_id product_id quantity unit_price
"""

CHECK_NOT_NULL_SQL = _union([
    _rule(t.strip(), f"not_null:{c}", f"{c} IS NULL")
    for line in _REQUIRED.strip().splitlines()
    for t, cols in [line.split(":")]
    for c in cols.split()
])

CHECK_RANGES_SQL = _union([
    _rule("products", "range:price", "price < 0"),
    _rule("products", "range:cost_price", "cost_price < 0"),
    _rule("products", "range:low_stock_threshold", "low_stock_threshold < 0"),
    _rule("inventory", "range:quantity", "quantity < 0"),
    _rule("inventory", "range:reserved_qty", "reserved_qty < 0"),
    _rule("product_bundles", "range:quantity", "quantity <= 0"),
    _rule("product_bundles", "range:no_self_bundle", "bundle_id = component_id"),
    _rule("purchase_order_items", "range:quantity", "quantity <= 0"),
])

_LIMITS = [
    ("companies", "name", 255), ("companies", "email", 255), ("companies", "phone", 50),
    ("warehouses", "name", 255), ("product_categories", "name", 255),
    ("products", "name", 255), ("products", "sku", 100), ("products", "product_type", 50),
    ("products", "unit", 50), ("suppliers", "name", 255), ("suppliers", "contact_email", 255),
    ("suppliers", "contact_phone", 50), ("inventory_transactions", "transaction_type", 50),
    ("inventory_transactions", "reference_id", 100),
    ("inventory_transactions", "performed_by", 255),
    ("purchase_orders", "status", 50),
]

CHECK_TYPE_BOUNDS_SQL = _union([_rule(t, f"length:{c}", f"length({c}) > {n}")
                                for t, c, n in _LIMITS])

_KEYS = [
    ("companies", "id"), ("warehouses", "id"), ("product_categories", "id"), ("products", "id"),
    ("product_bundles", "id"), ("suppliers", "id"), ("product_suppliers", "id"),
    ("inventory", "id"), ("inventory_transactions", "id"), ("purchase_orders", "id"),
    ("purchase_order_items", "id"), ("products", "company_id,sku"),
    ("product_bundles", "bundle_id,component_id"), ("product_suppliers", "product_id,supplier_id"),
    ("inventory", "product_id,warehouse_id"),
]


def _unique(table: str, key: str) -> str:
    cols = key.split(",")
    present = " AND ".join(f"{c} IS NOT NULL" for c in cols)
    return (f"SELECT '{table}' AS table_name, 'unique:{key}' AS rule, id AS row_id FROM "
            f"(SELECT id, count(*) OVER (PARTITION BY {key}) AS n FROM {table} WHERE {present}) "
            f"WHERE n > 1")


CHECK_UNIQUE_SQL = _union([_unique(t, k) for t, k in _KEYS])

_FKS = [
    ("warehouses", "company_id", "companies"), ("product_categories", "company_id", "companies"),
    ("products", "company_id", "companies"), ("products", "category_id", "product_categories"),
    ("product_bundles", "bundle_id", "products"), ("product_bundles", "component_id", "products"),
    ("suppliers", "company_id", "companies"), ("product_suppliers", "product_id", "products"),
    ("product_suppliers", "supplier_id", "suppliers"), ("inventory", "product_id", "products"),
    ("inventory", "warehouse_id", "warehouses"),
    ("inventory_transactions", "inventory_id", "inventory"),
    ("inventory_transactions", "product_id", "products"),
    ("inventory_transactions", "warehouse_id", "warehouses"),
    ("purchase_orders", "company_id", "companies"), ("purchase_orders", "supplier_id", "suppliers"),
    ("purchase_orders", "warehouse_id", "warehouses"),
    ("purchase_order_items", "po_id", "purchase_orders"),
    ("purchase_order_items", "product_id", "products"),
]

CHECK_FOREIGN_KEYS_SQL = _union([
    _rule(t, f"fk:{c}", f"{c} IS NOT NULL AND {c} NOT IN (SELECT id FROM {p} WHERE id IS NOT NULL)")
    for t, c, p in _FKS
])

CHECK_DOMAINS_SQL = _union([
    _rule("products", "domain:product_type",
          "product_type NOT IN ('standard', 'bundle', 'perishable')"),
    _rule("inventory_transactions", "domain:transaction_type",
          "transaction_type NOT IN ('purchase', 'sale', 'adjustment', 'transfer_in', "
          "'transfer_out', 'return')"),
    _rule("purchase_orders", "domain:status",
          "status NOT IN ('draft', 'submitted', 'received', 'cancelled')"),
])


def _tenant(table: str, rule: str, alias: str, joins: str, left: str, right: str) -> str:
    return (f"SELECT '{table}' AS table_name, 'tenant:{rule}' AS rule, {alias}.id AS row_id "
            f"FROM {table} {alias} {joins} WHERE {left} <> {right}")


CHECK_TENANT_ISOLATION_SQL = _union([
    _tenant("products", "category", "p", "JOIN product_categories c ON c.id = p.category_id",
            "p.company_id", "c.company_id"),
    _tenant("product_bundles", "bundle", "b",
            "JOIN products x ON x.id = b.bundle_id JOIN products y ON y.id = b.component_id",
            "x.company_id", "y.company_id"),
    _tenant("product_suppliers", "sourcing", "ps",
            "JOIN products p ON p.id = ps.product_id JOIN suppliers s ON s.id = ps.supplier_id",
            "p.company_id", "s.company_id"),
    _tenant("inventory", "stock", "i",
            "JOIN products p ON p.id = i.product_id JOIN warehouses w ON w.id = i.warehouse_id",
            "p.company_id", "w.company_id"),
    _tenant("purchase_orders", "po_supplier", "o", "JOIN suppliers s ON s.id = o.supplier_id",
            "o.company_id", "s.company_id"),
    _tenant("purchase_orders", "po_warehouse", "o", "JOIN warehouses w ON w.id = o.warehouse_id",
            "o.company_id", "w.company_id"),
    _tenant("purchase_order_items", "po_item", "it",
            "JOIN products p ON p.id = it.product_id JOIN purchase_orders o ON o.id = it.po_id",
            "p.company_id", "o.company_id"),
])

INTEGRITY_AUDIT_SQL = _union([
    CHECK_NOT_NULL_SQL, CHECK_RANGES_SQL, CHECK_TYPE_BOUNDS_SQL, CHECK_UNIQUE_SQL,
    CHECK_FOREIGN_KEYS_SQL, CHECK_DOMAINS_SQL, CHECK_TENANT_ISOLATION_SQL,
])
