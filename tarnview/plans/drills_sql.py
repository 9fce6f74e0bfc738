"""DuckDB reference queries for the operational drills."""

from tarnview.plans.shared_sql import LOOKUPS, VIEW, VIEW_CHANGELOG

_RESUMED_VIEW = f"""{LOOKUPS}, {VIEW},
continued AS (
    SELECT country, sum(total)::BIGINT AS total, sum(orders_count)::BIGINT AS orders_count
    FROM (FROM final_view UNION ALL SELECT country, total, 1 FROM lookups WHERE country IS NOT NULL)
    GROUP BY country
)"""

COUNTRY_SALES_RESUME = f"WITH {_RESUMED_VIEW} SELECT * FROM continued"

CONCURRENT_VIEW_WRITERS = f"""
WITH {_RESUMED_VIEW}
SELECT country, coalesce(total, 0) AS total, coalesce(orders_count, 0) AS orders_count
FROM (SELECT DISTINCT country FROM current_customers WHERE country IS NOT NULL) LEFT JOIN continued USING (country)
"""

CONSUMER_RESUME = f"""
WITH {VIEW_CHANGELOG}
SELECT consumer_name, view_changelog.* FROM view_consumers JOIN view_changelog ON commit_id >= next_commit
"""
