"""Plain-SQL statements of what the ledger jobs return, for checking them on small data.

Each is DuckDB SQL over the tables registered as views under their own names, with the jobs'
default parameters: the reporting time is the midnight after the latest stock update and the
look-back is 30 days. A redelivered movement is an identical row, so SELECT DISTINCT over a
movement's columns keeps each movement once.
"""

AS_OF = "(SELECT date_trunc('day', max(updated_at)) + INTERVAL 1 DAY FROM inventory)"
CUTOFF = f"({AS_OF} - INTERVAL 30 DAY)"

UNITS_SOLD_SQL = f"""
WITH s AS (
  SELECT DISTINCT id, product_id, warehouse_id, quantity_change FROM inventory_transactions
  WHERE transaction_type = 'sale' AND created_at >= {CUTOFF})
SELECT product_id, warehouse_id, CAST(sum(quantity_change) AS BIGINT) AS net_change,
       CAST(abs(sum(quantity_change)) AS BIGINT) AS total_sold,
       CAST(abs(sum(quantity_change)) AS DOUBLE) / 30 AS daily_rate, count(*) AS sale_rows
FROM s GROUP BY product_id, warehouse_id
"""

SELLING_PAIRS_SQL = f"""
SELECT DISTINCT product_id, warehouse_id FROM inventory_transactions
WHERE transaction_type = 'sale' AND created_at >= {CUTOFF}
"""

DEDUPE_LEDGER_SQL = "SELECT DISTINCT * FROM inventory_transactions"

LEDGER_BALANCE_SQL = """
SELECT id, inventory_id, created_at, quantity_change,
       CAST(sum(quantity_change) OVER (PARTITION BY inventory_id ORDER BY created_at, id
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS balance
FROM (SELECT DISTINCT id, inventory_id, created_at, quantity_change FROM inventory_transactions)
"""

LEDGER_RECONCILIATION_SQL = """
WITH t AS (
  SELECT inventory_id, sum(quantity_change) AS total, count(*) AS n
  FROM (SELECT DISTINCT id, inventory_id, quantity_change FROM inventory_transactions)
  GROUP BY inventory_id)
SELECT i.id AS inventory_id, i.quantity, CAST(coalesce(t.total, 0) AS BIGINT) AS ledger_total,
       CAST(coalesce(t.n, 0) AS BIGINT) AS movements,
       CAST(i.quantity - coalesce(t.total, 0) AS BIGINT) AS gap
FROM inventory i LEFT JOIN t ON t.inventory_id = i.id
"""

TRANSFER_PAIRS_SQL = """
WITH legs AS (
  SELECT DISTINCT id, reference_id, product_id, warehouse_id, transaction_type, quantity_change
  FROM inventory_transactions
  WHERE transaction_type IN ('transfer_out', 'transfer_in') AND reference_id IS NOT NULL),
o AS (SELECT reference_id, product_id, -sum(quantity_change) AS units, min(warehouse_id) AS wh
      FROM legs WHERE transaction_type = 'transfer_out' GROUP BY ALL),
i AS (SELECT reference_id, product_id, sum(quantity_change) AS units, min(warehouse_id) AS wh
      FROM legs WHERE transaction_type = 'transfer_in' GROUP BY ALL)
SELECT coalesce(o.reference_id, i.reference_id) AS reference_id,
       coalesce(o.product_id, i.product_id) AS product_id,
       o.wh AS from_warehouse_id, i.wh AS to_warehouse_id,
       CAST(o.units AS BIGINT) AS out_units, CAST(i.units AS BIGINT) AS in_units,
       CASE WHEN i.reference_id IS NULL THEN 'missing_in'
            WHEN o.reference_id IS NULL THEN 'missing_out'
            WHEN o.units = i.units THEN 'matched' ELSE 'unbalanced' END AS status
FROM o FULL OUTER JOIN i ON o.reference_id = i.reference_id AND o.product_id = i.product_id
"""

DAILY_STOCK_MOVEMENTS_SQL = """
SELECT product_id, warehouse_id, CAST(created_at AS DATE) AS day, transaction_type,
       count(*) AS movements, CAST(sum(quantity_change) AS BIGINT) AS net_change,
       CAST(coalesce(sum(quantity_change) FILTER (WHERE quantity_change > 0), 0) AS BIGINT)
         AS units_in,
       CAST(coalesce(-sum(quantity_change) FILTER (WHERE quantity_change < 0), 0) AS BIGINT)
         AS units_out
FROM (SELECT DISTINCT id, product_id, warehouse_id, transaction_type, quantity_change, created_at
      FROM inventory_transactions)
GROUP BY ALL
"""

SMOOTHED_VELOCITY_SQL = f"""
WITH s AS (
  SELECT DISTINCT id, product_id, warehouse_id, quantity_change, created_at
  FROM inventory_transactions
  WHERE transaction_type = 'sale' AND created_at >= {CUTOFF} AND created_at < {AS_OF}),
k AS (
  SELECT product_id, warehouse_id, -quantity_change AS sold,
         CAST(ceil((epoch_us({AS_OF}) - epoch_us(created_at)) / 86400000000) AS BIGINT) AS k
  FROM s)
SELECT product_id, warehouse_id, sum(sold) / 30.0 AS moving_avg,
       sum(sold * pow(0.7, k - 1)) / ((1 - pow(0.7, 30)) / 0.3) AS smoothed
FROM k GROUP BY ALL
"""

DEAD_STOCK_SQL = f"""
WITH last_sale AS (
  SELECT product_id, warehouse_id, max(created_at) AS last_sale_at FROM inventory_transactions
  WHERE transaction_type = 'sale' GROUP BY ALL)
SELECT i.id, i.product_id, i.warehouse_id, i.quantity, l.last_sale_at
FROM inventory i LEFT JOIN last_sale l
  ON l.product_id = i.product_id AND l.warehouse_id = i.warehouse_id
WHERE i.quantity > 0 AND (l.last_sale_at IS NULL OR l.last_sale_at < {CUTOFF})
"""

FUTURE_DATED_MOVEMENTS_SQL = f"""
SELECT DISTINCT id, product_id, warehouse_id, transaction_type, quantity_change, created_at,
       CAST(floor((epoch_us(created_at) - epoch_us({AS_OF})) / 3600000000) AS BIGINT)
         AS hours_ahead
FROM inventory_transactions WHERE created_at > {AS_OF}
"""

MOVEMENT_AUDIT_BY_USER_SQL = """
SELECT performed_by, CAST(date_trunc('month', created_at) AS DATE) AS month, transaction_type,
       count(*) AS movements, CAST(sum(quantity_change) AS BIGINT) AS net_change
FROM (SELECT DISTINCT id, performed_by, transaction_type, quantity_change, created_at
      FROM inventory_transactions)
GROUP BY ALL
"""

ADJUSTMENT_SHRINKAGE_SQL = """
WITH a AS (
  SELECT DISTINCT id, warehouse_id, quantity_change, created_at FROM inventory_transactions
  WHERE transaction_type = 'adjustment')
SELECT warehouse_id, CAST(date_trunc('month', created_at) AS DATE) AS month,
       count(*) AS adjustments,
       CAST(coalesce(-sum(quantity_change) FILTER (WHERE quantity_change < 0), 0) AS BIGINT)
         AS units_lost,
       CAST(coalesce(sum(quantity_change) FILTER (WHERE quantity_change > 0), 0) AS BIGINT)
         AS units_found,
       CAST(coalesce(sum(quantity_change) FILTER (WHERE quantity_change > 0), 0)
            - coalesce(-sum(quantity_change) FILTER (WHERE quantity_change < 0), 0) AS BIGINT)
         AS net_change
FROM a GROUP BY ALL
"""

TOP_SELLING_PRODUCTS_SQL = f"""
WITH u AS (
  SELECT product_id, CAST(-sum(quantity_change) AS BIGINT) AS units_sold
  FROM (SELECT DISTINCT id, product_id, quantity_change FROM inventory_transactions
        WHERE transaction_type = 'sale' AND created_at >= {CUTOFF})
  GROUP BY product_id),
r AS (
  SELECT p.company_id, u.product_id, u.units_sold,
         row_number() OVER (PARTITION BY p.company_id ORDER BY u.units_sold DESC, u.product_id)
           AS rank
  FROM u JOIN products p ON p.id = u.product_id)
SELECT company_id, CAST(rank AS INTEGER) AS rank, product_id, units_sold FROM r WHERE rank <= 10
"""
