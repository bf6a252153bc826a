"""Plain-SQL statements of what the delete jobs return for their default requests (DuckDB):
purging discontinued products (what blocks it), purging cancelled purchase orders, and retiring
categories that no active product uses."""

_DELETED = """
dp AS (SELECT id FROM products WHERE NOT is_active),
db AS (SELECT id FROM product_bundles
       WHERE bundle_id IN (SELECT id FROM dp) OR component_id IN (SELECT id FROM dp)),
dps AS (SELECT id FROM product_suppliers WHERE product_id IN (SELECT id FROM dp)),
di AS (SELECT id FROM inventory WHERE product_id IN (SELECT id FROM dp)),
dt AS (SELECT id FROM inventory_transactions WHERE inventory_id IN (SELECT id FROM di)),
blockers AS (
  SELECT 'inventory_transactions' AS table_name, 'blocks:product_id' AS rule, id AS row_id
  FROM inventory_transactions
  WHERE product_id IN (SELECT id FROM dp) AND id NOT IN (SELECT id FROM dt)
  UNION
  SELECT 'purchase_order_items', 'blocks:product_id', id FROM purchase_order_items
  WHERE product_id IN (SELECT id FROM dp))
"""

DELETE_BLOCKERS_SQL = f"WITH {_DELETED} SELECT DISTINCT * FROM blockers"

DELETE_CASCADE_SQL = """
WITH orders AS (SELECT id FROM purchase_orders WHERE status = 'cancelled')
SELECT DISTINCT 'purchase_orders' AS table_name, id AS row_id FROM orders
UNION SELECT 'purchase_order_items', id FROM purchase_order_items
WHERE po_id IN (SELECT id FROM orders)
"""

DELETE_SET_NULL_SQL = """
WITH gone AS (
  SELECT id FROM product_categories
  WHERE id NOT IN (SELECT category_id FROM products WHERE is_active AND category_id IS NOT NULL))
SELECT id, CASE WHEN category_id IN (SELECT id FROM gone) THEN NULL ELSE category_id END
         AS category_id
FROM products
"""
