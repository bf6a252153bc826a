"""Plain-SQL statements of what the purchasing jobs return (DuckDB), for checking them."""

PURCHASE_ORDER_TOTALS_SQL = """
WITH l AS (SELECT po_id, sum(quantity * unit_price) AS line_total, count(*) AS lines
           FROM purchase_order_items GROUP BY po_id)
SELECT o.id AS po_id, o.status, o.total_amount,
       CAST(coalesce(l.line_total, 0) AS DECIMAL(38,2)) AS line_total,
       CAST(coalesce(l.lines, 0) AS BIGINT) AS lines,
       CAST(o.total_amount - coalesce(l.line_total, 0) AS DECIMAL(38,2)) AS gap
FROM purchase_orders o LEFT JOIN l ON l.po_id = o.id
"""

SUPPLIER_DELIVERY_PERFORMANCE_SQL = """
SELECT supplier_id, count(*) AS received_orders,
       avg(CASE WHEN expected_date IS NOT NULL
                THEN CAST(received_date <= expected_date AS DOUBLE) END) AS on_time_rate,
       avg(CASE WHEN expected_date IS NOT NULL
                THEN (epoch_us(received_date) - epoch_us(expected_date)) / 86400000000.0 END)
         AS avg_delay_days,
       avg((epoch_us(received_date) - epoch_us(order_date)) / 86400000000.0) AS avg_lead_days
FROM purchase_orders WHERE status = 'received' AND received_date IS NOT NULL
GROUP BY supplier_id
"""

OPEN_PURCHASE_ORDERS_INBOUND_SQL = """
SELECT it.product_id, o.warehouse_id, CAST(sum(it.quantity) AS BIGINT) AS units_on_order,
       count(DISTINCT o.id) AS orders, min(o.expected_date) AS next_expected
FROM purchase_order_items it JOIN purchase_orders o ON o.id = it.po_id
WHERE o.status = 'submitted' GROUP BY ALL
"""

PO_RECEIPT_RECONCILIATION_SQL = """
WITH rec AS (SELECT id FROM purchase_orders WHERE status = 'received'),
ordered AS (
  SELECT po_id, product_id, sum(quantity) AS q FROM purchase_order_items
  WHERE po_id IN (SELECT id FROM rec) GROUP BY ALL),
booked AS (
  SELECT TRY_CAST(substring(reference_id, 4) AS BIGINT) AS po_id, product_id,
         sum(quantity_change) AS q
  FROM (SELECT DISTINCT id, product_id, quantity_change, reference_id FROM inventory_transactions
        WHERE transaction_type = 'purchase'
          AND regexp_full_match(reference_id, 'PO-(0|[1-9][0-9]*)'))
  WHERE TRY_CAST(substring(reference_id, 4) AS BIGINT) IS NOT NULL
  GROUP BY ALL)
SELECT coalesce(o.po_id, b.po_id) AS po_id, coalesce(o.product_id, b.product_id) AS product_id,
       CAST(coalesce(o.q, 0) AS BIGINT) AS ordered, CAST(coalesce(b.q, 0) AS BIGINT) AS booked,
       CASE WHEN coalesce(b.q, 0) = coalesce(o.q, 0) THEN 'matched'
            WHEN coalesce(b.q, 0) < coalesce(o.q, 0) THEN 'short' ELSE 'over' END AS status
FROM ordered o FULL OUTER JOIN booked b ON o.po_id = b.po_id AND o.product_id = b.product_id
"""

SUPPLIER_SPEND_MONTHLY_SQL = """
WITH l AS (SELECT po_id, sum(quantity * unit_price) AS amount FROM purchase_order_items
           GROUP BY po_id)
SELECT o.company_id, o.supplier_id, CAST(date_trunc('month', o.order_date) AS DATE) AS month,
       count(*) AS orders, CAST(coalesce(sum(l.amount), 0) AS DECIMAL(38,2)) AS spend
FROM purchase_orders o LEFT JOIN l ON l.po_id = o.id
WHERE o.status = 'received' GROUP BY ALL
"""
