"""DuckDB reference queries for the sales plans."""

from tarnview.plans.shared_sql import (
    CUSTOMERS,
    LOOKUPS,
    LOOKUPS_OF_PLACED_ORDERS,
    ORDER_MESSAGES,
    ORDER_SUMS,
    REPORT_COLUMNS,
)

_SALES = f"SELECT country, {ORDER_SUMS} FROM lookups WHERE country IS NOT NULL GROUP BY country"
_ORDER = (
    "order_id, total, customer_id, make_timestamp(epoch_us(arrived_at)) AS arrived_at"
)

COUNTRY_SALES = f"WITH {LOOKUPS} {_SALES}"

TOPIC_COUNTRY_SALES = f"""
WITH {CUSTOMERS}, {ORDER_MESSAGES},
placed_orders AS (SELECT * FROM judged_messages WHERE status = 'stored'),
{LOOKUPS_OF_PLACED_ORDERS}
{_SALES}
"""

SALES_END_TO_END = f"""
WITH {LOOKUPS},
sales AS ({_SALES}),
merged AS (
    SELECT * FROM sales SEMI JOIN current_customers USING (country)
    UNION
    SELECT country, 0, 0 FROM current_customers ANTI JOIN sales USING (country) WHERE country IS NOT NULL
)
SELECT country, total, orders_count, {REPORT_COLUMNS} FROM (SELECT *, '+I' AS row_kind FROM merged)
"""

ORDER_ACCOUNTING = f"""
WITH {LOOKUPS}
SELECT CASE WHEN retries IS NULL THEN 'exhausted' WHEN country IS NULL THEN 'null_country' ELSE 'counted' END AS place,
       coalesce(sum(total), 0)::BIGINT AS total, count(*) AS orders_count
FROM lookups
GROUP BY place
UNION
SELECT 'unaccounted', 0, 0 FROM order_feed
"""

LOOKUP_JOIN = f"WITH {LOOKUPS} SELECT {_ORDER}, name, country, 1 AS orders_count FROM lookups WHERE retries = 0"

LOOKUP_JOIN_RETRY = f"""
WITH {LOOKUPS}
SELECT {_ORDER}, if(retries IS NULL, 'exhausted', 'matched') AS status,
       coalesce(retries + 1, 600)::INTEGER AS attempts, country
FROM lookups
"""

NATION_SALES = f"""
SELECT n_name AS country, {ORDER_SUMS}
FROM (SELECT o_custkey, try_cast(floor(o_totalprice) AS INTEGER) AS total FROM orders)
JOIN customer ON o_custkey = c_custkey
JOIN nation ON c_nationkey = n_nationkey
GROUP BY n_name
"""

DEAD_LETTER_REPLAY = f"""
WITH {LOOKUPS}
SELECT if(retries IS NULL, 'exhausted', 'null_country') AS reason, c.country, {ORDER_SUMS}
FROM lookups l JOIN current_customers c ON c.id = l.customer_id
WHERE l.country IS NULL AND c.country IS NOT NULL
GROUP BY ALL
"""

SCHEDULED_RECONCILE = f"""
WITH {LOOKUPS},
after_merges AS (
    SELECT DISTINCT merged_at, country
    FROM generate_series(TIMESTAMP '2025-03-03 09:10:00', TIMESTAMP '2025-03-03 10:00:00', INTERVAL 10 MINUTE)
        t(merged_at)
    JOIN customer_periods ON arrived <= epoch_us(merged_at) AND epoch_us(merged_at) < superseded
    WHERE country IS NOT NULL
),
added AS (
    SELECT greatest(make_timestamp((epoch_us(arrived_at) + 599999999) // 600000000 * 600000000),
                    TIMESTAMP '2025-03-03 09:10:00') AS merged_at,
           country, {ORDER_SUMS}
    FROM lookups WHERE retries = 0 GROUP BY ALL
),
lives AS (
    SELECT *, epoch_us(merged_at) // 600000000 - row_number() OVER (PARTITION BY country ORDER BY merged_at) AS life
    FROM after_merges LEFT JOIN added USING (merged_at, country)
)
SELECT merged_at, country,
       coalesce(sum(total) OVER so_far, if(first(orders_count) OVER so_far IS NULL, 0, NULL))::BIGINT AS total,
       coalesce(sum(orders_count) OVER so_far, 0)::BIGINT AS orders_count
FROM lives
WINDOW so_far AS (PARTITION BY country, life ORDER BY merged_at)
"""

COUNTRY_SALES_WINDOWS = f"""
WITH {LOOKUPS}
SELECT make_timestamp((epoch_us(arrived_at) // 60000000 - minutes_back) * 60000000) AS window_start,
       country, {ORDER_SUMS}
FROM (SELECT *, unnest(range(5)) AS minutes_back FROM lookups WHERE retries = 0 AND country IS NOT NULL)
GROUP BY ALL
"""

COUNTRY_SALES_RETRACTING = f"""
WITH {CUSTOMERS},
minute_ends AS (
    SELECT DISTINCT (epoch_us(arrived_at) // 60000000 + 1) * 60000000 AS instant
    FROM (SELECT arrived_at FROM order_feed UNION ALL SELECT arrived_at FROM customer_binlog)
),
residents AS MATERIALIZED (
    SELECT instant, id, country
    FROM minute_ends JOIN customer_periods ON arrived < instant AND instant <= superseded
    WHERE country IS NOT NULL
)
SELECT make_timestamp(instant) AS as_of, country, {ORDER_SUMS}
FROM residents JOIN order_feed ON customer_id = id AND epoch_us(arrived_at) < instant
GROUP BY ALL
"""
