"""Check SQL (DuckDB) for the interval batches in ``plans.intervals`` and the totals merge."""

from __future__ import annotations

from wordtally.plans.duckdb_sql import tokens_sql, utf8_repair_sql
from wordtally.plans.ledger_sql import SUBSCRIBED
from wordtally.plans.messages_sql import PER_BATCH_COUNTS_SQL


def _bucket(col: str, seconds: int) -> str:
    return f"to_timestamp((epoch_us({col}) // {seconds * 1_000_000}) * {seconds})"


LINE_STREAM_WORD_COUNT_SQL = f"""
SELECT batch_time, word, count(*) AS cnt
FROM (SELECT {_bucket('received_at', 1)} AS batch_time, unnest({tokens_sql('value')}) AS word FROM socket_lines)
GROUP BY ALL
"""

MICRO_BATCHES_SQL = f"""
SELECT {_bucket('received_at', 1)} AS batch_time, count(*) AS n_records,
       min(line_id) AS first_line_id, max(line_id) AS last_line_id
FROM socket_lines GROUP BY ALL
"""

TOPIC_WORD_COUNT_SQL = f"""
WITH {SUBSCRIBED},
recs AS (
  SELECT append_time, {utf8_repair_sql('value')} AS value FROM topic_messages
  WHERE topic IN (SELECT topic FROM subscribed WHERE group_id = 'wc-multi')
)
SELECT batch_time, word, count(*) AS cnt
FROM (SELECT {_bucket('append_time', 60)} AS batch_time, unnest({tokens_sql('value')}) AS word FROM recs)
GROUP BY ALL
"""

LIVE_INTERVAL_BATCHES_SQL = f"""
WITH src AS (
  SELECT 'socket' AS source, received_at AS t, value FROM socket_lines
  UNION ALL
  SELECT 'messages', append_time, {utf8_repair_sql('value')} FROM topic_messages
),
words AS (SELECT source, t, unnest({tokens_sql('value')}) AS word FROM src),
sizes AS (SELECT unnest([1, 5, 60]) AS interval_s)
SELECT source, interval_s, to_timestamp((epoch_us(t) // (interval_s * 1000000)) * interval_s) AS batch_time,
       word, count(*) AS cnt
FROM words, sizes GROUP BY ALL
"""

RUNNING_TOTALS_MERGE_SQL = f"""
WITH pb AS ({PER_BATCH_COUNTS_SQL})
SELECT word, CAST(sum(cnt) AS BIGINT) AS cnt, max(batch_id) AS last_batch_id FROM pb GROUP BY word
"""

SOCKET_REPEATS_SQL = """
WITH ordered AS (
  SELECT endpoint, line_id, value,
         lag(line_id) OVER w AS previous_line_id, lag(value) OVER w AS pv
  FROM socket_lines WINDOW w AS (PARTITION BY endpoint ORDER BY line_id)
)
SELECT endpoint, line_id, previous_line_id FROM ordered
WHERE previous_line_id IS NOT NULL AND value IS NOT DISTINCT FROM pv
"""
