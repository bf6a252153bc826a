"""Plain-SQL statements of what the supplier jobs return (DuckDB), for checking them."""

EFFECTIVE_LEAD_TIME_SQL = """
SELECT ps.id, ps.product_id, ps.supplier_id,
       CAST(coalesce(ps.lead_time_days, s.lead_time_days) AS INTEGER) AS lead_time_days,
       CASE WHEN ps.lead_time_days IS NOT NULL THEN 'option'
            WHEN s.lead_time_days IS NOT NULL THEN 'supplier' END AS source
FROM product_suppliers ps LEFT JOIN suppliers s ON s.id = ps.supplier_id
"""

CHEAPEST_SUPPLIER_SQL = """
WITH o AS (
  SELECT ps.product_id, ps.supplier_id, ps.supply_price,
         CAST(coalesce(ps.lead_time_days, s.lead_time_days) AS INTEGER) AS lead_time_days
  FROM product_suppliers ps JOIN suppliers s ON s.id = ps.supplier_id AND s.is_active
  WHERE ps.supply_price IS NOT NULL),
r AS (
  SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY supply_price,
              lead_time_days ASC NULLS LAST, supplier_id) AS rn,
            count(DISTINCT supplier_id) OVER (PARTITION BY product_id) AS options
  FROM o)
SELECT product_id, supplier_id, supply_price, lead_time_days, options FROM r WHERE rn = 1
"""
