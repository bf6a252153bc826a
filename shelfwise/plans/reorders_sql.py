"""Plain-SQL statement of the safety stock (DuckDB), for checking it on small data."""

from shelfwise.operators.ledger_sql import AS_OF, CUTOFF

SAFETY_STOCK_SQL = f"""
WITH day AS (
  SELECT product_id, warehouse_id, -sum(quantity_change) AS sold FROM (
    SELECT DISTINCT id, product_id, warehouse_id, quantity_change,
           CAST(ceil((epoch_us({AS_OF}) - epoch_us(created_at)) / 86400000000.0) AS INTEGER) AS k
    FROM inventory_transactions
    WHERE transaction_type = 'sale' AND created_at >= {CUTOFF} AND created_at < {AS_OF})
  GROUP BY product_id, warehouse_id, k),
d AS (
  SELECT product_id, warehouse_id, sum(sold) / 30.0 AS m,
         sqrt(greatest(sum(sold * sold) / 30.0 - (sum(sold) / 30.0) ** 2, 0)) AS s
  FROM day GROUP BY ALL),
chosen AS (
  SELECT o.product_id, o.supplier_id FROM product_suppliers o JOIN suppliers s ON s.id = o.supplier_id
  WHERE s.is_active
  QUALIFY row_number() OVER (PARTITION BY o.product_id ORDER BY o.is_preferred DESC NULLS FIRST,
    s.lead_time_days NULLS LAST, s.name NULLS LAST, o.supplier_id) = 1),
took AS (
  SELECT supplier_id, avg(x) AS m, stddev_pop(x) AS s FROM (
    SELECT supplier_id, (epoch_us(received_date) - epoch_us(order_date)) / 86400000000.0 AS x
    FROM purchase_orders WHERE status = 'received' AND received_date >= order_date)
  GROUP BY ALL),
l AS (
  SELECT s.id, coalesce(took.m, greatest(s.lead_time_days, CASE WHEN s.lead_time_days IS NOT NULL
                                                               THEN 0 END)) AS m,
         coalesce(took.s, CASE WHEN s.lead_time_days IS NOT NULL THEN 0 END) AS s
  FROM suppliers s LEFT JOIN took ON took.supplier_id = s.id)
SELECT d.product_id, d.warehouse_id, c.supplier_id, CAST(d.m AS DOUBLE) AS daily_mean,
       d.s AS daily_deviation, CAST(l.m AS DOUBLE) AS lead_mean, CAST(l.s AS DOUBLE) AS lead_deviation,
       1.6448536269514722 * sqrt(l.m * d.s ** 2 + d.m ** 2 * l.s ** 2) AS safety_stock
FROM d LEFT JOIN chosen c USING (product_id) LEFT JOIN l ON l.id = c.supplier_id
"""
