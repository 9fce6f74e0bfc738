"""DuckDB reference queries for the batch analysis plans."""

from tarnview.plans.shared_sql import LOOKUPS

COUNTRY_SALES_DRIFT = f"""
WITH {LOOKUPS}
SELECT country,
       count(*) FILTER (rule = 'once') AS once_orders,
       coalesce(sum(total) FILTER (rule = 'once'), 0)::BIGINT AS once_total,
       count(*) FILTER (rule = 'retry') AS retry_orders,
       coalesce(sum(total) FILTER (rule = 'retry'), 0)::BIGINT AS retry_total,
       count(*) FILTER (rule = 'current') AS current_orders,
       coalesce(sum(total) FILTER (rule = 'current'), 0)::BIGINT AS current_total
FROM (
    SELECT 'once' AS rule, country, total FROM lookups WHERE retries = 0
    UNION ALL
    SELECT 'retry', country, total FROM lookups
    UNION ALL
    SELECT 'current', country, total FROM order_feed JOIN current_customers ON id = customer_id
)
WHERE country IS NOT NULL
GROUP BY country
"""

RETRY_BACKLOG = f"""
WITH {LOOKUPS},
per_commit AS (
    SELECT instant // 10000000 AS commit_no, count(*) FILTER (event = 'arrived') AS arrived,
           count(*) FILTER (event = 'matched') AS matched, count(*) FILTER (event = 'exhausted') AS exhausted
    FROM (
        SELECT 'arrived' AS event, epoch_us(arrived_at) AS instant FROM lookups
        UNION ALL
        SELECT if(retries IS NULL, 'exhausted', 'matched'), epoch_us(arrived_at) + coalesce(retries, 599) * 1000000
        FROM lookups
    )
    GROUP BY commit_no
)
SELECT *, (sum(arrived - matched - exhausted) OVER (ORDER BY commit_no))::BIGINT AS pending FROM per_commit
"""

RETRY_BUDGET_YIELD = f"""
WITH {LOOKUPS}
SELECT attempts,
       count(*) FILTER (suffices) AS matched_orders,
       coalesce(sum(total) FILTER (suffices), 0)::BIGINT AS matched_total,
       count(*) FILTER (NOT suffices) AS missed_orders,
       coalesce(sum(total) FILTER (NOT suffices), 0)::BIGINT AS missed_total
FROM (
    SELECT *, coalesce(retries < attempts, FALSE) AS suffices
    FROM (SELECT total, retries, unnest([1, 2, 5, 10, 30, 60, 120, 300, 600]) AS attempts FROM lookups)
)
GROUP BY attempts
"""

TOP_CUSTOMERS_PER_COUNTRY = f"""
WITH {LOOKUPS},
contributions AS (
    SELECT country, customer_id, coalesce(sum(total), 0)::BIGINT AS total, count(*) AS orders_count
    FROM lookups WHERE country IS NOT NULL GROUP BY ALL
)
SELECT country, (row_number() OVER (PARTITION BY country ORDER BY total DESC, customer_id))::INTEGER AS place,
       customer_id, total, orders_count
FROM contributions
QUALIFY place <= 10
"""

COUNTRY_ORDERS_FORECAST = f"""
WITH {LOOKUPS},
span AS (
    SELECT min(epoch_us(arrived_at)) // 60000000 AS origin,
           max(epoch_us(arrived_at)) // 60000000 - origin + 1 AS minutes
    FROM order_feed
),
counts AS (
    SELECT country, epoch_us(arrived_at) // 60000000 - (SELECT origin FROM span) AS x, count(*) AS n
    FROM lookups WHERE retries = 0 AND country IS NOT NULL GROUP BY ALL
),
filled AS (
    SELECT country, x, coalesce(n, 0) AS y
    FROM (SELECT country, unnest(range((SELECT minutes FROM span))) AS x FROM (SELECT DISTINCT country FROM counts))
    LEFT JOIN counts USING (country, x)
)
SELECT country, sum(y)::BIGINT AS orders_count,
       10 * if(count(*) = 1, avg(y), regr_intercept(y, x) + regr_slope(y, x) * (count(*) + 4.5)) AS forecast_orders
FROM filled
GROUP BY country
"""

STALE_LOOKUP_AUDIT = f"""
WITH {LOOKUPS},
source_periods AS (
    SELECT *, coalesce(min(changed) OVER higher, 4e18::BIGINT) AS superseded
    FROM customer_changes
    WINDOW higher AS (
        PARTITION BY id ORDER BY log_pos DESC NULLS LAST ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
    QUALIFY present AND changed < superseded
)
SELECT order_id, total, customer_id, make_timestamp(epoch_us(l.arrived_at)) AS arrived_at,
       retries IS NOT DISTINCT FROM 0 AS lake_found, if(retries = 0, l.country, NULL) AS lake_country,
       s.id IS NOT NULL AS source_found, s.country AS source_country
FROM lookups l LEFT JOIN source_periods s
  ON s.id = customer_id AND changed <= epoch_us(l.arrived_at) AND epoch_us(l.arrived_at) < superseded
WHERE lake_found <> source_found OR lake_country IS DISTINCT FROM source_country
"""
