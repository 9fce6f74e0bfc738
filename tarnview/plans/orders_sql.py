"""DuckDB reference queries for the order plans."""

from tarnview.plans.shared_sql import ORDER_MESSAGES

ORDER_APPEND_INGEST = """
SELECT order_id, total, customer_id, make_timestamp(epoch_us(arrived_at)) AS arrived_at FROM order_feed
"""

ORDER_TOPIC_INGEST = (
    f"WITH {ORDER_MESSAGES} SELECT * EXCLUDE (arrived_at) FROM judged_messages"
)

APPEND_STREAM_SCAN = """
SELECT if(arrived_at < TIMESTAMPTZ '2025-03-03 09:30:00+00', 0, epoch_us(arrived_at) // 10000000) AS commit_no,
       count(*) AS row_count, sum(total)::BIGINT AS total, count(DISTINCT customer_id) AS buyers
FROM order_feed
GROUP BY commit_no
"""

INSERT_SELECT = """
SELECT o_orderkey AS order_id, floor(o_totalprice)::INTEGER AS total, o_custkey AS customer_id
FROM orders
WHERE o_totalprice IS NULL OR floor(o_totalprice) BETWEEN -2147483648 AND 2147483647
"""

CUSTOMER_SPEND_VIEW = """
SELECT customer_id, count(*) AS orders_count, sum(o.total)::BIGINT AS total, max(o.total) AS max_total,
       first(o.total ORDER BY arrived_at DESC, o.total DESC) FILTER (o.total IS NOT NULL) AS last_total,
       make_timestamp(epoch_us(min(arrived_at))) AS first_at, make_timestamp(epoch_us(max(arrived_at))) AS last_at
FROM order_feed o
WHERE customer_id IS NOT NULL
GROUP BY customer_id
"""
