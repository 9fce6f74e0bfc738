"""DuckDB SQL reference queries for the word count plans."""

WORD_COUNT = (
    "SELECT word, count(*) AS cnt FROM word_feed WHERE word IS NOT NULL GROUP BY word"
)

WORD_COUNT_UPDATES = """
SELECT commit_no, word, if(row_number() OVER in_order = 1, '+I', '+U') AS row_kind,
       (sum(count(*)) OVER in_order)::BIGINT AS cnt
FROM (SELECT word, epoch_us(arrived_at) // 10000000 AS commit_no FROM word_feed WHERE word IS NOT NULL)
GROUP BY commit_no, word
WINDOW in_order AS (PARTITION BY word ORDER BY commit_no)
"""

COMPACT_WORD_COUNT = f"""
SELECT word, arg_max(cnt, commit_no) AS cnt, max(commit_no) AS last_commit_no, count(*) AS rows_folded
FROM ({WORD_COUNT_UPDATES})
GROUP BY word
"""
