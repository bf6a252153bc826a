"""Plain-SQL statement of the merged products (DuckDB), for checking them on small data."""

MERGE_DUPLICATE_PRODUCTS_SQL = r"""
WITH k AS (
  SELECT id, company_id, upper(regexp_replace(sku, '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g')) AS s
  FROM products),
m AS (
  SELECT k.id AS product_id, min(o.id) AS kept_id FROM k JOIN k o USING (company_id, s)
  WHERE s <> '' GROUP BY k.id HAVING min(o.id) < k.id)
SELECT product_id, kept_id,
  (SELECT count(*) FROM inventory x WHERE x.product_id = m.product_id) AS stock_rows,
  (SELECT count(DISTINCT id) FROM inventory_transactions x WHERE x.product_id = m.product_id)
    AS movements,
  (SELECT count(*) FROM purchase_order_items x WHERE x.product_id = m.product_id) AS order_lines,
  (SELECT count(*) FROM product_suppliers x WHERE x.product_id = m.product_id) AS sourcing_options,
  (SELECT count(*) FROM product_bundles x WHERE m.product_id IN (x.bundle_id, x.component_id))
    AS bundle_lines
FROM m
"""
