"""DuckDB reference queries for the CDC feed health checks."""

from tarnview.plans.shared_sql import CUSTOMER_CHANGES, CUSTOMER_MESSAGES

CDC_CHAIN_AUDIT = f"""
WITH {CUSTOMER_CHANGES},
context AS (
    SELECT log_pos,
           lag(if(present, [name, country, postal_code], NULL)) OVER in_order AS prior_row,
           min(arrived) OVER (in_order ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) < arrived AS overtaken
    FROM customer_changes
    WINDOW in_order AS (PARTITION BY id ORDER BY log_pos NULLS FIRST)
)
SELECT log_pos, id,
       CASE WHEN op = 'c' THEN if(prior_row IS NULL, 'ok', 'create_present')
            WHEN prior_row IS NULL THEN 'change_absent'
            WHEN before_row IS NULL THEN 'no_before'
            WHEN [before_row.name, before_row.country, before_row.postal_code] IS DISTINCT FROM prior_row
                THEN 'before_differs'
            ELSE 'ok' END AS finding,
       copies, overtaken
FROM (SELECT log_pos, id, op, before_row, count(*) AS copies FROM customer_binlog GROUP BY ALL)
JOIN context USING (log_pos)
"""

CUSTOMER_KEY_LINEAGE = f"""
WITH RECURSIVE {CUSTOMER_MESSAGES},
key_changes AS (SELECT message_id, old_id, new_id FROM envelopes WHERE op = 'u' AND old_id <> new_id),
linked AS MATERIALIZED (
    SELECT *, (
        SELECT min(later.message_id) FROM key_changes later
        WHERE later.old_id = own.new_id AND later.message_id > own.message_id
    ) AS successor
    FROM key_changes own
),
walks AS (
    SELECT message_id, old_id, new_id, new_id AS final_id, 1::BIGINT AS hops FROM linked WHERE successor IS NULL
    UNION ALL
    SELECT l.message_id, l.old_id, l.new_id, w.final_id, w.hops + 1
    FROM linked l JOIN walks w ON l.successor = w.message_id
)
SELECT * FROM walks
"""

CDC_SCHEMA_EVOLUTION = f"""
WITH {CUSTOMER_MESSAGES},
typed AS (
    SELECT message_id, field.key AS column_name,
           CASE WHEN field.type = 'BOOLEAN' THEN 'boolean'
                WHEN field.type LIKE '%BIGINT' AND try_cast(field.value AS INTEGER) IS NOT NULL THEN 'int'
                WHEN field.type LIKE '%BIGINT' AND try_cast(field.value AS BIGINT) IS NOT NULL THEN 'bigint'
                WHEN field.type IN ('UBIGINT', 'DOUBLE') THEN 'double'
                ELSE 'string' END AS value_type
    FROM (SELECT * FROM envelopes WHERE op IN ('r', 'c', 'u') AND new_id IS NOT NULL), json_each(doc, '$.after') field
    WHERE field.type <> 'NULL'
),
seen AS (
    SELECT column_name, min(message_id) AS message_id,
           list(value_type) OVER (PARTITION BY column_name ORDER BY min(message_id)) AS types
    FROM typed
    GROUP BY column_name, value_type
),
widened AS (
    SELECT message_id, column_name,
           CASE WHEN len(types) = 1 THEN types[1]
                WHEN list_has_any(types, ['string', 'boolean']) THEN 'string'
                WHEN list_contains(types, 'double') THEN 'double'
                ELSE 'bigint' END AS new_type
    FROM seen
)
SELECT message_id, column_name, lag(new_type) OVER (PARTITION BY column_name ORDER BY message_id) AS old_type, new_type
FROM widened
QUALIFY old_type IS DISTINCT FROM new_type
"""
