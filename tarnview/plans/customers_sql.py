"""DuckDB reference queries for the customer plans."""

from tarnview.plans.feed_health_sql import CDC_SCHEMA_EVOLUTION
from tarnview.plans.shared_sql import CUSTOMER_CHANGES, CUSTOMER_MESSAGES, CUSTOMERS

CUSTOMER_DB_UPSERT = """
SELECT id, name, country, postal_code
FROM customer_writes
WHERE id IS NOT NULL
  AND coalesce(length(name), 0) <= 64 AND coalesce(length(country), 0) <= 64
  AND coalesce(length(postal_code), 0) <= 6
QUALIFY row_number() OVER (PARTITION BY id ORDER BY write_seq DESC) = 1
"""

CDC_SNAPSHOT = (
    "SELECT id, '+I' AS row_kind, name, country, postal_code FROM customer_snapshot"
)

CUSTOMER_CDC_SYNC = (
    f"WITH {CUSTOMERS} SELECT id, name, country, postal_code FROM current_customers"
)

_IMAGES_BY_COMMIT = f"""{CUSTOMERS},
touched AS (SELECT DISTINCT commit_no, id, commit_no * 10000000 AS began FROM customer_changes),
old_rows AS (
    SELECT t.commit_no, t.id, name, country, postal_code
    FROM touched t JOIN customer_periods p ON p.id = t.id AND arrived < began AND began <= superseded
    WHERE t.commit_no > 0
),
new_rows AS (
    SELECT t.commit_no, t.id, name, country, postal_code
    FROM touched t JOIN customer_periods p
      ON p.id = t.id AND arrived < began + 10000000 AND began + 10000000 <= superseded
)"""

CUSTOMER_CDC_SYNC_LOOKUP = f"""
WITH {_IMAGES_BY_COMMIT}
SELECT commit_no, id,
       sign || CASE WHEN count(*) OVER (PARTITION BY commit_no, id) = 2 THEN 'U' ELSE alone END AS row_kind,
       name, country, postal_code
FROM (
    SELECT *, '-' AS sign, 'D' AS alone FROM (FROM old_rows EXCEPT FROM new_rows)
    UNION ALL
    SELECT *, '+', 'I' FROM (FROM new_rows EXCEPT FROM old_rows)
)
"""

CHANGELOG_INPUT = """
SELECT DISTINCT log_pos, row_kind, epoch_us(arrived_at) // 10000000 AS commit_no, id,
       image.name, image.country, image.postal_code
FROM (
    SELECT *, if(op = 'd', '-D', '-U') AS row_kind, before_row AS image
    FROM customer_binlog WHERE op = 'd' OR (op = 'u' AND before_row IS NOT NULL)
    UNION ALL
    SELECT *, if(op = 'u', '+U', '+I'), after_row FROM customer_binlog WHERE op <> 'd'
)
"""

CHANGELOG_LATEST = """
SELECT id, row_kind, log_pos, image.name, image.country, image.postal_code
FROM (
    SELECT id, log_pos, CASE op WHEN 'd' THEN '-D' WHEN 'u' THEN '+U' ELSE '+I' END AS row_kind,
           if(op = 'd', before_row, after_row) AS image
    FROM customer_binlog
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY log_pos DESC) = 1
)
UNION ALL
SELECT id, '+I', NULL, name, country, postal_code FROM customer_snapshot ANTI JOIN customer_binlog USING (id)
"""

CDC_MESSAGE_SYNC = f"""
WITH {CUSTOMER_MESSAGES},
effects AS (
    SELECT new_id AS id, message_id, doc FROM envelopes WHERE op IN ('r', 'c', 'u')
    UNION ALL
    SELECT old_id, message_id, NULL FROM envelopes WHERE op = 'd' OR (op = 'u' AND old_id <> new_id)
)
SELECT id,
       CASE WHEN json_type(doc, '$.after.name') = 'VARCHAR' THEN doc ->> '$.after.name' END AS name,
       CASE WHEN json_type(doc, '$.after.country') = 'VARCHAR' THEN doc ->> '$.after.country' END AS country,
       CASE WHEN json_type(doc, '$.after.postal_code') = 'VARCHAR'
            THEN doc ->> '$.after.postal_code' END AS postal_code,
       message_id
FROM effects
WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY message_id DESC) = 1 AND doc IS NOT NULL
"""

CDC_EVOLVING_SYNC = f"""
WITH {CUSTOMER_MESSAGES},
live AS (SELECT id, message_id FROM ({CDC_MESSAGE_SYNC})),
types AS (SELECT column_name, arg_max(new_type, message_id) AS type FROM ({CDC_SCHEMA_EVOLUTION}) GROUP BY ALL),
fields AS (SELECT id, message_id, column_name, type, doc -> 'after' ->> column_name AS text
           FROM live JOIN envelopes USING (message_id), types)
SELECT id, message_id,
       max(text) FILTER (column_name = 'name' AND type = 'string') AS name,
       max(text) FILTER (column_name = 'country' AND type = 'string') AS country,
       max(text) FILTER (column_name = 'postal_code' AND type = 'string') AS postal_code,
       max(text) FILTER (column_name = 'segment' AND type = 'string') AS segment,
       (max(text) FILTER (column_name = 'credit_limit' AND type LIKE '%int'))::BIGINT AS credit_limit,
       (max(text) FILTER (column_name = 'verified' AND type = 'boolean'))::BOOLEAN AS verified
FROM fields
GROUP BY id, message_id
"""

COMPOSITE_KEY_SYNC = f"""
WITH {CUSTOMER_MESSAGES},
keyed AS (
    SELECT *, if(json_type(doc, '$.before.country') = 'VARCHAR', doc ->> '$.before.country', NULL) AS old_country,
           if(json_type(doc, '$.after.country') = 'VARCHAR', doc ->> '$.after.country', NULL) AS new_country
    FROM envelopes
),
effects AS (
    SELECT new_country AS country, new_id AS id, op, message_id, doc FROM keyed WHERE op IN ('r', 'c', 'u')
    UNION ALL
    SELECT old_country, old_id, op, message_id, NULL FROM keyed
    WHERE op = 'd' OR (op = 'u' AND new_id IS NOT NULL AND new_country IS NOT NULL
                       AND (old_id <> new_id OR old_country <> new_country))
)
SELECT country, id, if(json_type(doc, '$.after.name') = 'VARCHAR', doc ->> '$.after.name', NULL) AS name,
       if(json_type(doc, '$.after.postal_code') = 'VARCHAR', doc ->> '$.after.postal_code', NULL) AS postal_code,
       if(op = 'r', NULL, effects.message_id) AS message_id
FROM effects
WHERE id IS NOT NULL AND country IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY country, id ORDER BY op = 'r', effects.message_id DESC) = 1 AND doc IS NOT NULL
"""

KEYED_UPSERT = """
SELECT id, name, country, postal_code, write_seq
FROM (FROM customer_snapshot UNION ALL BY NAME FROM customer_writes)
WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY write_seq DESC NULLS LAST) = 1
"""

KEYED_SNAPSHOT = f"""
WITH {CUSTOMERS}
SELECT as_of, id, name, country, postal_code
FROM generate_series(TIMESTAMP '2025-03-03 09:15:00', TIMESTAMP '2025-03-03 09:45:00', INTERVAL 15 MINUTE) t(as_of)
JOIN customer_periods ON arrived < epoch_us(as_of) AND epoch_us(as_of) <= superseded
"""

CUSTOMER_VERSION_DIFF = f"""
WITH versions AS ({KEYED_SNAPSHOT}),
old_rows AS (SELECT * EXCLUDE (as_of) FROM versions WHERE minute(as_of) = 15),
new_rows AS (SELECT * EXCLUDE (as_of) FROM versions WHERE minute(as_of) = 45)
SELECT id, sign || CASE WHEN count(*) OVER (PARTITION BY id) = 2 THEN 'U' ELSE alone END AS row_kind,
       name, country, postal_code
FROM (
    SELECT *, '-' AS sign, 'D' AS alone FROM (FROM old_rows EXCEPT FROM new_rows)
    UNION ALL
    SELECT *, '+', 'I' FROM (FROM new_rows EXCEPT FROM old_rows)
)
"""

PROJECTED_READ = f"WITH {CUSTOMERS} SELECT id, name, postal_code FROM current_customers WHERE country IS NULL"

CUSTOMER_HISTORY = f"""
WITH {CUSTOMER_CHANGES},
turns AS (
    SELECT *, if(log_pos IS NULL, NULL, make_timestamp(changed)) AS valid_from,
           if(present, [name, country, postal_code], []) AS state
    FROM customer_changes
    QUALIFY state IS DISTINCT FROM lag(state, 1, []) OVER (PARTITION BY id ORDER BY log_pos NULLS FIRST)
)
SELECT id, count(*) FILTER (present) OVER in_order AS version_no, name, country, postal_code,
       valid_from, lead(valid_from) OVER in_order AS valid_to
FROM turns
WINDOW in_order AS (PARTITION BY id ORDER BY log_pos NULLS FIRST)
QUALIFY present
"""

DISTINCT_COUNTRIES = f"""
WITH {CUSTOMERS}
SELECT country, count(*) AS customers FROM current_customers WHERE country IS NOT NULL GROUP BY country
"""

DISTINCT_COUNTRIES_CHANGELOG = f"""
WITH {_IMAGES_BY_COMMIT},
counts AS (
    SELECT commit_no, country, sum(change) AS gained,
           sum(sum(change)) OVER (PARTITION BY country ORDER BY commit_no) AS customers
    FROM (SELECT *, -1 AS change FROM old_rows UNION ALL SELECT *, 1 FROM new_rows)
    WHERE country IS NOT NULL
    GROUP BY commit_no, country
)
SELECT commit_no, country, if(customers > 0, '+I', '-D') AS row_kind
FROM counts
WHERE (customers > 0) <> (customers - gained > 0)
"""
