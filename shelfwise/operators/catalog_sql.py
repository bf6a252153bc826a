"""Plain-SQL statements of what the catalogue and stock jobs return (DuckDB, default
parameters), for checking them on small data."""

from shelfwise.operators.ledger_sql import AS_OF

# Characters stripped from both ends of a SKU: Unicode white space and U+001C..U+001F.
EDGE_SPACE_CLASS = (r"[\t\n\x{0B}\x{0C}\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
                    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]")

GHOST_PRODUCTS_SQL = """
SELECT id AS product_id, company_id, sku, is_active FROM products
WHERE id NOT IN (SELECT product_id FROM inventory WHERE product_id IS NOT NULL)
"""

SKU_CASE_COLLISIONS_SQL = f"""
WITH k AS (
  SELECT id AS product_id, company_id, sku,
         upper(regexp_replace(regexp_replace(sku, '^{EDGE_SPACE_CLASS}+', ''),
                              '{EDGE_SPACE_CLASS}+$', '')) AS normalised_sku
  FROM products),
g AS (SELECT company_id, normalised_sku FROM k GROUP BY ALL HAVING count(DISTINCT sku) > 1)
SELECT k.company_id, k.normalised_sku, k.product_id, k.sku
FROM k JOIN g ON g.company_id = k.company_id AND g.normalised_sku = k.normalised_sku
"""

NEGATIVE_MARGIN_PRODUCTS_SQL = """
SELECT id AS product_id, company_id, price, cost_price,
       CAST(price - cost_price AS DECIMAL(13,2)) AS margin
FROM products WHERE cost_price > price
"""

AVAILABLE_STOCK_SQL = """
SELECT id, product_id, warehouse_id, quantity, reserved_qty,
       CAST(quantity AS BIGINT) - reserved_qty AS available,
       CAST(quantity AS BIGINT) - reserved_qty < 0 AS oversold
FROM inventory
"""

STOCK_COUNT_DUE_SQL = f"""
SELECT id, product_id, warehouse_id, last_counted_at,
       CAST(floor((epoch_us({AS_OF}) - epoch_us(last_counted_at)) / 86400000000) AS BIGINT)
         AS days_since_count
FROM inventory
WHERE last_counted_at IS NULL OR last_counted_at < {AS_OF} - INTERVAL 90 DAY
"""

TENANT_OVERVIEW_SQL = """
SELECT c.id AS company_id,
  (SELECT count(*) FROM warehouses w WHERE w.company_id = c.id) AS warehouses,
  (SELECT count(*) FROM warehouses w WHERE w.company_id = c.id AND w.is_active)
    AS active_warehouses,
  (SELECT count(*) FROM products p WHERE p.company_id = c.id) AS products,
  (SELECT count(*) FROM products p WHERE p.company_id = c.id AND p.is_active) AS active_products,
  (SELECT count(*) FROM suppliers s WHERE s.company_id = c.id) AS suppliers,
  CAST(coalesce((SELECT sum(i.quantity) FROM inventory i JOIN warehouses w ON w.id = i.warehouse_id
                 WHERE w.company_id = c.id), 0) AS BIGINT) AS stock_units
FROM companies c
"""

TENANT_INVENTORY_VALUATION_SQL = """
SELECT w.company_id, w.id AS warehouse_id, CAST(sum(i.quantity) AS BIGINT) AS units,
       CAST(coalesce(sum(i.quantity * p.cost_price), 0) AS DECIMAL(38,2)) AS cost_value,
       CAST(coalesce(sum(i.quantity * p.price), 0) AS DECIMAL(38,2)) AS price_value,
       count(*) FILTER (WHERE p.cost_price IS NULL) AS uncosted_rows
FROM inventory i JOIN products p ON p.id = i.product_id JOIN warehouses w ON w.id = i.warehouse_id
GROUP BY ALL
"""
