"""Plain-SQL statement of the low-stock periods (DuckDB), for checking them on small data."""

from shelfwise.operators.ledger_sql import AS_OF

LOW_STOCK_HISTORY_SQL = f"""
WITH m AS (
  SELECT inventory_id, created_at, sum(quantity_change) AS c FROM (
    SELECT DISTINCT id, inventory_id, created_at, quantity_change FROM inventory_transactions)
  GROUP BY ALL),
r AS (SELECT i.id, i.product_id, i.warehouse_id, i.quantity, p.low_stock_threshold AS t
      FROM inventory i JOIN products p ON p.id = i.product_id WHERE p.low_stock_threshold IS NOT NULL),
s AS (
  SELECT r.id, m.created_at AS moment, r.quantity - coalesce((
    SELECT sum(c) FROM m l WHERE l.inventory_id = r.id AND l.created_at > m.created_at), 0) < t AS low
  FROM r JOIN m ON m.inventory_id = r.id
  UNION ALL
  SELECT r.id, NULL, r.quantity - coalesce((SELECT sum(c) FROM m l WHERE l.inventory_id = r.id), 0) < t
  FROM r),
turn AS (
  SELECT *, lag(low, 1, FALSE) OVER w AS was FROM s WINDOW w AS (PARTITION BY id ORDER BY moment NULLS FIRST)),
spell AS (
  SELECT id, low, moment, lead(moment) OVER (PARTITION BY id ORDER BY moment NULLS FIRST) AS until
  FROM turn WHERE low <> was)
SELECT s.id AS inventory_id,
       CAST(row_number() OVER (PARTITION BY s.id ORDER BY moment NULLS FIRST) AS INTEGER) AS spell,
       r.product_id, r.warehouse_id, moment AS started_at, until AS ended_at,
       greatest((epoch_us(coalesce(until, {AS_OF})) - epoch_us(moment)) / 86400000000.0, 0)
         + CASE WHEN moment IS NULL THEN NULL ELSE 0 END AS days
FROM spell s JOIN r ON r.id = s.id WHERE low
"""
