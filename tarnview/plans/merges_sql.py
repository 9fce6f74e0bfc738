"""DuckDB reference queries for the merge plans."""

from tarnview.plans.shared_sql import CUSTOMERS, ORDER_SUMS, VIEW

_LAST_WRITES = """
last_writes AS (
    SELECT id, name, country, postal_code FROM customer_writes WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY write_seq DESC) = 1
)"""

MERGE_RECONCILE = f"""
WITH {CUSTOMERS}, {VIEW},
countries AS (SELECT DISTINCT country FROM current_customers WHERE country IS NOT NULL)
SELECT country, if(country IN (FROM countries), 'kept', 'deleted') AS merge_action, total, orders_count
FROM final_view
UNION ALL
SELECT country, 'inserted', 0, 0 FROM countries ANTI JOIN final_view USING (country)
"""

COUNTRY_SALES_BACKFILL = f"""
WITH {CUSTOMERS}, {VIEW},
rebuilt AS (
    SELECT country, {ORDER_SUMS}
    FROM order_feed JOIN current_customers ON id = customer_id WHERE country IS NOT NULL GROUP BY country
)
SELECT country, sign || CASE WHEN count(*) OVER (PARTITION BY country) = 2 THEN 'U' ELSE alone END AS row_kind,
       total, orders_count
FROM (
    SELECT *, '-' AS sign, 'D' AS alone FROM (FROM final_view EXCEPT FROM rebuilt)
    UNION ALL
    SELECT *, '+', 'I' FROM (FROM rebuilt EXCEPT FROM final_view)
)
"""

MERGE_INSERT_MISSING = f"""
WITH {_LAST_WRITES}
SELECT *, FALSE AS was_inserted FROM customer_snapshot
UNION ALL
SELECT *, TRUE FROM last_writes w ANTI JOIN customer_snapshot USING (id) WHERE w.country IS NOT NULL
"""

MERGE_DELETE_ORPHANS = """
SELECT *, (country IS NULL OR postal_code IS NULL)
          AND NOT EXISTS (FROM customer_writes w WHERE w.id = s.id) AS was_deleted
FROM customer_snapshot s
"""

CUSTOMER_RESYNC_MERGE = f"""
WITH {CUSTOMERS}, {_LAST_WRITES}
SELECT w.id,
       CASE WHEN c.id IS NULL THEN 'inserted'
            WHEN [w.name, w.country, w.postal_code] IS DISTINCT FROM [c.name, c.country, c.postal_code] THEN 'updated'
            ELSE 'kept' END AS merge_action,
       w.name, w.country, w.postal_code
FROM last_writes w LEFT JOIN current_customers c ON c.id = w.id
UNION ALL
SELECT id, 'deleted', c.name, c.country, c.postal_code FROM current_customers c ANTI JOIN last_writes USING (id)
"""
