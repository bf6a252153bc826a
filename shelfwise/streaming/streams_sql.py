"""Plain-SQL statements of what the streaming jobs hold once the whole ledger has arrived
(DuckDB): the same answers as the batch jobs over the full tables."""

from shelfwise.operators.ledger_sql import TRANSFER_PAIRS_SQL

LEDGER_BALANCE_STREAM_SQL = """
SELECT inventory_id, CAST(sum(quantity_change) AS BIGINT) AS balance, count(*) AS movements,
       max(created_at) AS last_movement_at
FROM (SELECT DISTINCT id, inventory_id, quantity_change, created_at FROM inventory_transactions)
GROUP BY inventory_id
"""

DAILY_SALES_STREAM_SQL = """
SELECT product_id, warehouse_id, CAST(created_at AS DATE) AS day,
       CAST(-sum(quantity_change) AS BIGINT) AS units, count(*) AS sale_rows
FROM (SELECT DISTINCT id, product_id, warehouse_id, quantity_change, created_at
      FROM inventory_transactions WHERE transaction_type = 'sale')
GROUP BY ALL
"""

TRANSFER_MATCHING_STREAM_SQL = TRANSFER_PAIRS_SQL

INGEST_LEDGER_SQL = """
WITH m AS (SELECT DISTINCT * FROM inventory_transactions),
r AS (
  SELECT m.id,
         CASE WHEN m.inventory_id IS NULL OR m.product_id IS NULL OR m.warehouse_id IS NULL
                   OR m.transaction_type IS NULL OR m.quantity_change IS NULL
                   OR m.created_at IS NULL THEN 'not_null'
              WHEN m.transaction_type NOT IN ('purchase', 'sale', 'adjustment', 'transfer_in',
                                              'transfer_out', 'return')
                THEN 'domain:transaction_type'
              WHEN s.id IS NULL THEN 'fk:inventory_id'
              WHEN m.product_id <> s.product_id OR m.warehouse_id <> s.warehouse_id
                THEN 'stock_mismatch' END AS reason
  FROM m LEFT JOIN inventory s ON s.id = m.inventory_id)
SELECT id, reason IS NULL AS accepted, reason FROM r
"""
