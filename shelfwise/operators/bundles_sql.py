"""Plain-SQL statements of what the bundle jobs return (DuckDB recursive queries that walk
every path, with the jobs' default depth of 10), for checking them on small data."""

from shelfwise.operators.ledger_sql import CUTOFF

_EXPLOSION = """
e AS (SELECT bundle_id, component_id, sum(quantity) AS q FROM product_bundles
      WHERE quantity > 0 AND bundle_id <> component_id GROUP BY ALL),
walk(root, node, mult, path, depth) AS (
  SELECT bundle_id, component_id, CAST(q AS HUGEINT), [bundle_id, component_id], 1 FROM e
  UNION ALL
  SELECT w.root, e.component_id, w.mult * e.q, list_append(w.path, e.component_id), w.depth + 1
  FROM walk w JOIN e ON e.bundle_id = w.node
  WHERE w.depth < 10 AND NOT list_contains(w.path, e.component_id)),
explosion AS (
  SELECT root AS bundle_id, node AS component_id, CAST(sum(mult) AS BIGINT) AS quantity
  FROM walk WHERE node NOT IN (SELECT bundle_id FROM e)
  GROUP BY ALL HAVING sum(mult) > 0)
"""

BUNDLE_EXPLOSION_SQL = f"WITH RECURSIVE {_EXPLOSION} SELECT * FROM explosion"

BUNDLE_CYCLES_SQL = """
WITH RECURSIVE e AS (
  SELECT DISTINCT bundle_id AS src, component_id AS dst FROM product_bundles
  WHERE bundle_id <> component_id),
walk(start, node, depth) AS (
  SELECT src, dst, 1 FROM e
  UNION
  SELECT w.start, e.dst, w.depth + 1 FROM walk w JOIN e ON e.src = w.node
  WHERE w.depth < 10 AND w.node <> w.start)
SELECT start AS bundle_id, CAST(min(depth) AS INTEGER) AS cycle_length
FROM walk WHERE node = start AND depth >= 2 GROUP BY start
"""

BUNDLE_COMPONENT_DEMAND_SQL = f"""
WITH RECURSIVE {_EXPLOSION},
sold AS (
  SELECT product_id, warehouse_id, abs(sum(quantity_change)) AS total_sold
  FROM (SELECT DISTINCT id, product_id, warehouse_id, quantity_change FROM inventory_transactions
        WHERE transaction_type = 'sale' AND created_at >= {CUTOFF})
  GROUP BY ALL)
SELECT x.component_id, s.warehouse_id, CAST(sum(s.total_sold * x.quantity) AS BIGINT) AS units
FROM sold s JOIN explosion x ON x.bundle_id = s.product_id GROUP BY ALL
"""

BUILDABLE_BUNDLES_SQL = f"""
WITH RECURSIVE {_EXPLOSION},
a AS (SELECT product_id, warehouse_id, greatest(sum(quantity - reserved_qty), 0) AS n
      FROM inventory GROUP BY ALL),
place AS (SELECT DISTINCT e.bundle_id, a.warehouse_id FROM explosion e
          JOIN a ON a.product_id = e.component_id),
can AS (
  SELECT p.bundle_id, p.warehouse_id, e.component_id,
         CAST(coalesce(a.n, 0) // e.quantity AS BIGINT) AS n
  FROM place p JOIN explosion e USING (bundle_id)
  LEFT JOIN a ON a.product_id = e.component_id AND a.warehouse_id = p.warehouse_id)
SELECT bundle_id, warehouse_id, n AS buildable, component_id AS limiting_component_id FROM can
QUALIFY row_number() OVER (PARTITION BY bundle_id, warehouse_id ORDER BY n, component_id) = 1
"""

BUNDLE_ALERTS_SQL = f"""
WITH RECURSIVE short AS (
  SELECT DISTINCT w.company_id, i.warehouse_id, i.product_id AS component_id
  FROM inventory i JOIN products p ON p.id = i.product_id JOIN warehouses w ON w.id = i.warehouse_id
  WHERE p.is_active AND i.quantity < p.low_stock_threshold AND (i.product_id, i.warehouse_id) IN (
    SELECT (product_id, warehouse_id) FROM inventory_transactions
    WHERE transaction_type = 'sale' AND created_at >= {CUTOFF})),
e AS (SELECT DISTINCT bundle_id, component_id FROM product_bundles
      WHERE quantity > 0 AND bundle_id <> component_id),
up(component_id, bundle_id, levels) AS (
  SELECT e.component_id, e.bundle_id, 1 FROM e WHERE e.component_id IN (SELECT component_id FROM short)
  UNION
  SELECT up.component_id, e.bundle_id, up.levels + 1 FROM up JOIN e ON e.component_id = up.bundle_id
  WHERE up.levels < 30)
SELECT s.company_id, s.warehouse_id, up.bundle_id, s.component_id, min(up.levels) AS levels
FROM short s JOIN up USING (component_id) JOIN products p ON p.id = up.bundle_id
WHERE p.is_active AND up.bundle_id <> s.component_id GROUP BY ALL
"""
