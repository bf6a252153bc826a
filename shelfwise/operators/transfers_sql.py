"""Plain-SQL statement of the suggested transfers (DuckDB), for checking them on small data."""

from shelfwise.operators.ledger_sql import CUTOFF

TRANSFER_SUGGESTIONS_SQL = f"""
WITH sells AS (
  SELECT DISTINCT product_id, warehouse_id FROM inventory_transactions
  WHERE transaction_type = 'sale' AND created_at >= {CUTOFF}),
site AS (
  SELECT w.company_id, i.product_id, i.warehouse_id, sum(i.quantity) AS q,
         sum(i.reserved_qty) AS r, any_value(p.low_stock_threshold) AS t,
         any_value(p.is_active) AS active
  FROM inventory i JOIN products p ON p.id = i.product_id JOIN warehouses w ON w.id = i.warehouse_id
  GROUP BY ALL),
judged AS (
  SELECT *, coalesce(active AND q < t AND (product_id, warehouse_id) IN (FROM sells), FALSE) AS needy
  FROM site),
need AS (
  SELECT *, t - q AS n, sum(t - q) OVER (PARTITION BY company_id, product_id
                                         ORDER BY q, warehouse_id) AS upto
  FROM judged WHERE needy),
spare AS (
  SELECT *, q - r - t AS n, sum(q - r - t) OVER (PARTITION BY company_id, product_id
                                                 ORDER BY q - r - t DESC, warehouse_id) AS upto
  FROM judged WHERE NOT needy AND q - r - t > 0)
SELECT need.company_id, need.product_id, spare.warehouse_id AS from_warehouse_id,
       need.warehouse_id AS to_warehouse_id,
       CAST(least(need.upto, spare.upto) - greatest(need.upto - need.n, spare.upto - spare.n)
            AS BIGINT) AS units
FROM need JOIN spare USING (company_id, product_id)
WHERE least(need.upto, spare.upto) > greatest(need.upto - need.n, spare.upto - spare.n)
"""
