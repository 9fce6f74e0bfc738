"""Common table expressions shared by the plans' DuckDB reference queries.

Times are represented as epoch microseconds internally and as UTC timestamps in query results.
"""

#: Defines ``customer_changes``: the snapshot rows and the deduplicated binlog events.
CUSTOMER_CHANGES = """
customer_changes AS (
    SELECT id, NULL::BIGINT AS log_pos, TRUE AS present, name, country, postal_code,
           -4e18::BIGINT AS changed, -4e18::BIGINT AS arrived, 0::BIGINT AS commit_no
    FROM customer_snapshot
    UNION
    SELECT id, log_pos, op <> 'd', after_row.name, after_row.country, after_row.postal_code,
           epoch_us(changed_at), epoch_us(arrived_at), epoch_us(arrived_at) // 10000000
    FROM customer_binlog
)"""

#: Extends `CUSTOMER_CHANGES` with ``current_customers`` and ``customer_periods``. A row's validity
#: period runs from its arrival until a change with a higher log position arrives for that customer.
CUSTOMERS = f"""{CUSTOMER_CHANGES},
current_customers AS (
    SELECT * FROM customer_changes
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY log_pos DESC NULLS LAST) = 1 AND present
),
customer_periods AS (
    SELECT *, coalesce(min(arrived) OVER higher, 4e18::BIGINT) AS superseded
    FROM customer_changes
    WINDOW higher AS (
        PARTITION BY id ORDER BY log_pos DESC NULLS LAST ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
    QUALIFY present AND arrived < superseded
)"""

#: Defines ``lookups``: each order with the number of ``retries`` before its first match (null if it
#: never matched) and the customer row at that time. Must follow `CUSTOMERS` and ``placed_orders``.
LOOKUPS_OF_PLACED_ORDERS = """
first_hits AS (
    SELECT customer_id, arrived_at, name, country,
           (greatest(arrived - epoch_us(arrived_at), 0) + 999999) // 1000000 AS retries
    FROM (SELECT DISTINCT customer_id, arrived_at FROM placed_orders)
    JOIN customer_periods ON id = customer_id AND epoch_us(arrived_at) < superseded
    WHERE retries < 600 AND epoch_us(arrived_at) + retries * 1000000 < superseded
    QUALIFY row_number() OVER (PARTITION BY customer_id, arrived_at ORDER BY retries) = 1
),
lookups AS (SELECT * FROM placed_orders LEFT JOIN first_hits USING (customer_id, arrived_at))"""

#: Extends `CUSTOMERS` with ``lookups`` for the order feed.
LOOKUPS = f"{CUSTOMERS}, placed_orders AS (SELECT * FROM order_feed), {LOOKUPS_OF_PLACED_ORDERS}"

#: Aggregate expressions that compute the sales view's measures from orders.
ORDER_SUMS = "sum(total)::BIGINT AS total, count(*) AS orders_count"

#: Defines ``view_steps``: a country's running totals after each non-delete write, valid from version
#: ``commit_id`` (inclusive) to ``replaced_in`` (exclusive). Also defines ``final_view``.
VIEW = """
view_lives AS (
    SELECT *, count(*) FILTER (row_kind = '-D') OVER in_order AS life,
           lead(commit_id, 1, 4e18::BIGINT) OVER in_order AS replaced_in
    FROM view_writes
    WINDOW in_order AS (PARTITION BY country ORDER BY commit_id, write_seq)
),
view_steps AS (
    SELECT country, commit_id, write_seq, replaced_in,
           (sum(total) OVER this_life)::BIGINT AS total,
           (sum(orders_count) OVER this_life)::BIGINT AS orders_count
    FROM view_lives
    WHERE row_kind <> '-D'
    WINDOW this_life AS (PARTITION BY country, life ORDER BY commit_id, write_seq)
),
final_view AS (SELECT country, total, orders_count FROM view_steps WHERE replaced_in = 4e18::BIGINT)"""

#: Extends `VIEW` with ``view_changelog``: the diff between each even version n and version n - 2.
VIEW_CHANGELOG = f"""{VIEW},
publications AS (
    SELECT DISTINCT commit_id + (commit_id & 1) AS n FROM view_writes
    WHERE n <= (SELECT max(commit_id) FROM view_writes)
),
old_rows AS (
    SELECT n, country, total, orders_count
    FROM publications JOIN view_steps ON commit_id <= n - 2 AND n - 2 < replaced_in
),
new_rows AS (
    SELECT n, country, total, orders_count
    FROM publications JOIN view_steps ON commit_id <= n AND n < replaced_in
),
view_changelog AS (
    SELECT n AS commit_id, country,
           sign || CASE WHEN count(*) OVER (PARTITION BY n, country) = 2 THEN 'U' ELSE alone END AS row_kind,
           total, orders_count
    FROM (
        SELECT *, '-' AS sign, 'D' AS alone FROM (FROM old_rows EXCEPT FROM new_rows)
        UNION ALL
        SELECT *, '+', 'I' FROM (FROM new_rows EXCEPT FROM old_rows)
    )
)"""

#: Expressions for the report's line number and text, built from ``row_kind``, ``country`` and the view's measures.
REPORT_COLUMNS = """
row_number() OVER (ORDER BY country) AS line_no,
rpad(row_kind, 25, ' ') || rpad(country, 25, ' ')
    || rpad(coalesce(total::VARCHAR, 'null'), 25, ' ')
    || rpad(coalesce(orders_count::VARCHAR, 'null'), 25, ' ') AS report_line"""

#: Defines ``judged_messages``: deduplicated order messages with a validation ``status`` and, if stored, parsed values.
ORDER_MESSAGES = """
order_documents AS (
    SELECT DISTINCT message_id, arrived_at, CASE WHEN json_valid(payload) THEN payload END AS doc
    FROM order_messages
),
order_fields AS (
    SELECT *,
           CASE WHEN json_type(doc, '$.order_id') LIKE '%BIGINT'
                THEN try_cast(doc ->> 'order_id' AS BIGINT) END AS order_id,
           CASE WHEN json_type(doc, '$.total') LIKE '%BIGINT'
                THEN try_cast(doc ->> 'total' AS INTEGER) END AS total,
           CASE WHEN json_type(doc, '$.customer_id') LIKE '%BIGINT'
                THEN try_cast(doc ->> 'customer_id' AS BIGINT) END AS customer_id,
           CASE WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
                WHEN ((doc ->> 'order_id') IS NOT NULL AND order_id IS NULL)
                  OR ((doc ->> 'total') IS NOT NULL AND total IS NULL)
                  OR ((doc ->> 'customer_id') IS NOT NULL AND customer_id IS NULL) THEN 'bad_field'
                ELSE 'stored' END AS status
    FROM order_documents
),
judged_messages AS (
    SELECT message_id, status, order_id, total, customer_id, arrived_at FROM order_fields WHERE status = 'stored'
    UNION ALL BY NAME
    SELECT message_id, status FROM order_fields WHERE status <> 'stored'
)"""

#: Defines ``envelopes``: deduplicated customer messages with their ``op`` and before/after ids (null if invalid).
CUSTOMER_MESSAGES = """
envelopes AS (
    SELECT message_id, doc, doc ->> 'op' AS op,
           CASE WHEN json_type(doc, '$.before.id') LIKE '%BIGINT'
                THEN try_cast(doc ->> '$.before.id' AS BIGINT) END AS old_id,
           CASE WHEN json_type(doc, '$.after.id') LIKE '%BIGINT'
                THEN try_cast(doc ->> '$.after.id' AS BIGINT) END AS new_id
    FROM (SELECT DISTINCT message_id, CASE WHEN json_valid(payload) THEN payload END AS doc FROM customer_messages)
)"""
