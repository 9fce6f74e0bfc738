"""DuckDB SQL reference queries for the plans on the materialized sales view."""

from tarnview.plans.shared_sql import REPORT_COLUMNS, VIEW, VIEW_CHANGELOG

AGGREGATE_UPSERT = f"WITH {VIEW} SELECT * FROM final_view"

CHANGELOG_PERIODIC = f"WITH {VIEW_CHANGELOG} SELECT * FROM view_changelog"

CHANGELOG_SCAN = f"""
WITH {VIEW_CHANGELOG},
reader AS (
    SELECT coalesce(max(commit_id), 0) AS start FROM view_commits
    WHERE commit_id & 1 = 0 AND committed_at < TIMESTAMPTZ '2025-03-03 08:30:00+00'
)
SELECT start AS commit_id, country, '+I' AS row_kind, total, orders_count
FROM reader JOIN view_steps s ON s.commit_id <= start AND start < replaced_in
UNION ALL
SELECT * FROM view_changelog WHERE commit_id > (SELECT start FROM reader)
"""

_LAST_CHANGES = f"""{VIEW_CHANGELOG},
last_changes AS (
    SELECT * FROM view_changelog WHERE row_kind <> '-U'
    QUALIFY row_number() OVER (PARTITION BY country ORDER BY commit_id DESC) = 1
)"""

SALES_REPORT = f"""
WITH {_LAST_CHANGES}
SELECT country, row_kind, total, orders_count, {REPORT_COLUMNS} FROM last_changes
"""

COUNTRY_LEADERBOARD = f"""
WITH {VIEW_CHANGELOG},
boards AS (
    SELECT n, (row_number() OVER (PARTITION BY n ORDER BY total DESC, country))::INTEGER AS place,
           country, total, orders_count
    FROM (SELECT n FROM publications UNION SELECT n - 2 FROM publications)
    JOIN view_steps ON commit_id <= n AND n < replaced_in AND total IS NOT NULL
    QUALIFY place <= 10
)
SELECT own.n AS commit_id, own.* EXCLUDE (n), earlier.place AS previous_place
FROM boards own LEFT JOIN boards earlier ON earlier.n = own.n - 2 AND earlier.country = own.country
WHERE own.n IN (SELECT commit_id FROM view_changelog)
"""

VIEW_DB_MIRROR = f"WITH {_LAST_CHANGES} SELECT country, total, orders_count FROM last_changes WHERE row_kind <> '-D'"

VIEW_TIME_TRAVEL = f"""
WITH {VIEW}
SELECT c.commit_id, country, total, orders_count
FROM view_commits c JOIN view_steps s ON s.commit_id <= c.commit_id AND c.commit_id < replaced_in
"""

VIEW_OVERFLOW_AUDIT = f"""
WITH {VIEW}
SELECT country, commit_id, write_seq, total AS running_total, count(*) OVER (PARTITION BY country) AS writes_over
FROM view_steps
WHERE total NOT BETWEEN -2147483648 AND 2147483647
QUALIFY row_number() OVER (PARTITION BY country ORDER BY commit_id, write_seq) = 1
"""

CONSUMER_LAG = """
SELECT consumer_name, next_commit,
       (SELECT count(*) FROM view_commits WHERE commit_id >= next_commit) AS unread_commits,
       (SELECT count(*) FROM view_writes WHERE commit_id >= next_commit) AS unread_writes,
       (SELECT count(DISTINCT country) FROM view_writes WHERE commit_id >= next_commit) AS unread_countries,
       coalesce((
           (SELECT max(epoch_us(committed_at)) FROM view_commits)
           - (SELECT min(epoch_us(committed_at)) FROM view_commits WHERE commit_id >= next_commit)
       ) // 1000, 0) AS lag_ms,
       next_commit = min(next_commit) OVER () AS is_slowest
FROM view_consumers
"""
