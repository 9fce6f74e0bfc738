"""DuckDB reference queries for the compaction and expiry plans."""

from tarnview.plans.shared_sql import CUSTOMERS
from tarnview.plans.view_sql import VIEW_TIME_TRAVEL

# ``backlog`` counts the versions older than the earliest one that the batch maintenance job must retain.
_VERSIONS = f"""
history AS ({VIEW_TIME_TRAVEL}),
versions AS (
    SELECT commit_id,
           row_number() OVER (ORDER BY commit_id) - 1 AS older,
           row_number() OVER (ORDER BY commit_id DESC) AS newness,
           max(epoch_us(committed_at)) OVER () - epoch_us(committed_at) AS age,
           coalesce(commit_id >= (SELECT min(next_commit) FROM view_consumers), FALSE) AS unread,
           (SELECT count(*) FROM history h WHERE h.commit_id = c.commit_id) AS countries,
           (SELECT coalesce(sum(total), 0)::BIGINT FROM history h WHERE h.commit_id = c.commit_id) AS total
    FROM view_commits c
),
due AS (SELECT min(older) AS backlog FROM versions WHERE newness = 1 OR age <= 600000000 OR unread)"""

COMPACT_SALES_VIEW = f"""
WITH {_VERSIONS}
SELECT version_label, country, commit_id, total, orders_count
FROM (
    SELECT 'oldest' AS version_label, commit_id FROM versions WHERE older = (SELECT least(backlog, 100) FROM due)
    UNION ALL
    SELECT 'newest', commit_id FROM versions WHERE newness = 1
)
JOIN history USING (commit_id)
"""

EXPIRE_HISTORY = f"""
WITH {_VERSIONS}
SELECT commit_id,
       CASE WHEN newness = 1 OR (newness <= 5 AND age <= 60000000) THEN 'kept'
            WHEN unread THEN 'held' ELSE 'expired' END AS verdict,
       if(verdict = 'expired', NULL, countries) AS countries,
       if(verdict = 'expired', NULL, total) AS total
FROM versions
"""

EXPIRE_IN_ROUNDS = f"""
WITH {_VERSIONS}
SELECT ((older + 99) // 100)::INTEGER AS run_no, older - (run_no - 1) * 100 AS expired,
       commit_id AS oldest_commit, countries, total
FROM versions
WHERE older > 0 AND older = least(run_no * 100, (SELECT backlog FROM due))
"""

COMPACT_CUSTOMERS = f"WITH {CUSTOMERS} SELECT id, name, country, postal_code, log_pos FROM current_customers"

COMPACT_ORDERS = """
WITH stored AS (SELECT *, epoch_us(arrived_at) // 10000000 AS stored_in FROM order_feed),
newest AS (SELECT DISTINCT stored_in AS commit_no FROM stored ORDER BY commit_no DESC LIMIT 5)
SELECT commit_no, count(*) AS row_count, sum(total)::BIGINT AS total, count(DISTINCT customer_id) AS buyers
FROM newest JOIN stored ON stored_in <= commit_no
WHERE 10 * ((SELECT max(commit_no) FROM newest) - commit_no) <= 60
GROUP BY commit_no
"""
