"""Plain-SQL statements of what the request-parsing jobs return (DuckDB), for checking them.

A body is valid when it is one well-formed JSON value, an object, with at least one key and no
key repeated; DuckDB's key list keeps order and repeats, so repeats show as a shorter distinct
list. DuckDB's reader also accepts a trailing comma before a closing bracket, which strict JSON
does not, so that is ruled out on the text with its string literals blanked.
"""

_KEYS = """
r AS (SELECT DISTINCT request_seq, body FROM product_requests),
k AS (
  SELECT request_seq,
         CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT'
                   AND NOT regexp_matches(
                     regexp_replace(body, '"(\\\\.|[^"\\\\])*"', '""', 'g'), ',\\s*[]}]')
              THEN json_keys(body) END AS all_keys
  FROM r),
v AS (
  SELECT request_seq, all_keys,
         coalesce(len(all_keys) > 0 AND len(all_keys) = len(list_distinct(all_keys)), FALSE)
           AS valid
  FROM k)
"""

LOAD_PRODUCT_REQUESTS_SQL = f"""
WITH {_KEYS}
SELECT request_seq, valid, CASE WHEN valid THEN all_keys END AS keys FROM v
"""

REQUEST_MISSING_FIELDS_SQL = f"""
WITH {_KEYS}
SELECT request_seq,
       list_filter(['name', 'sku', 'price', 'warehouse_id'],
                   lambda f: NOT list_contains(all_keys, f)) AS missing
FROM v WHERE valid
"""
