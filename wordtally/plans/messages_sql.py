"""Check SQL (DuckDB) for the message-log jobs in ``plans.messages``.

Each constant states, over the raw ``topic_messages`` table, what the job
of the same name returns.  Tests run both and compare the rows.
"""

from __future__ import annotations

from wordtally.plans.duckdb_sql import _UNIT, _VALID, tokens_sql, utf8_repair_sql

CAP = 15000

_MSGS = f"""
msgs AS (
  SELECT topic, "partition", "offset", {utf8_repair_sql('key')} AS key,
         {utf8_repair_sql('value')} AS value, "timestamp", append_time
  FROM topic_messages
)"""

_WORDS = f"""
words AS (SELECT unnest({tokens_sql('value')}) AS word FROM msgs)"""

_BATCHED = f"""
starts AS (SELECT topic, "partition", min("offset") AS s FROM topic_messages GROUP BY ALL),
batched AS (
  SELECT m.*, (m."offset" - st.s) // {CAP} AS batch_id
  FROM msgs m JOIN starts st USING (topic, "partition")
),
batch_words AS (SELECT batch_id, unnest({tokens_sql('value')}) AS word FROM batched),
per_batch AS (SELECT batch_id, word, count(*) AS cnt FROM batch_words GROUP BY ALL)"""

DECODE_MESSAGES_SQL = f"""
WITH {_MSGS}
SELECT topic, "partition", "offset", key, value FROM msgs
"""

MESSAGE_PAYLOAD_SQL = f"""
WITH {_MSGS}
SELECT value FROM msgs
"""

TOKENIZE_SQL = f"""
WITH {_MSGS},
toks AS (SELECT topic, "partition", "offset", {tokens_sql('value')} AS t FROM msgs)
SELECT topic, "partition", "offset", CAST(generate_subscripts(t, 1) - 1 AS INTEGER) AS token_no,
       unnest(t) AS word
FROM toks
"""

TOKEN_PAIRS_SQL = f"""
WITH {_MSGS}, {_WORDS}
SELECT word, 1 AS weight FROM words
"""

COUNT_BY_KEY_SQL = f"""
WITH {_MSGS}, {_WORDS}
SELECT word, count(*) AS cnt FROM words GROUP BY word
"""

WORD_COUNT_BY_TOPIC_SQL = f"""
WITH {_MSGS}
SELECT topic, word, count(*) AS cnt
FROM (SELECT topic, unnest({tokens_sql('value')}) AS word FROM msgs)
GROUP BY ALL
"""

TOP_WORDS_SQL = f"""
WITH {_MSGS}, {_WORDS},
c AS (SELECT word, count(*) AS cnt FROM words GROUP BY word)
SELECT CAST(row_number() OVER (ORDER BY cnt DESC, word) AS INTEGER) AS rank, word, cnt
FROM c QUALIFY rank <= 100
"""

PER_BATCH_COUNTS_SQL = f"""
WITH {_MSGS}, {_BATCHED}
SELECT batch_id, word, cnt FROM per_batch
"""

BATCH_RECORD_COUNT_SQL = f"""
WITH {_MSGS}, {_BATCHED}
SELECT batch_id, count(*) AS n_records FROM batched GROUP BY batch_id
"""

RUNNING_COUNTS_SQL = f"""
WITH {_MSGS}, {_BATCHED},
bounds AS (SELECT max(batch_id) AS last FROM batched),
all_batches AS (SELECT unnest(range(0, last + 1)) AS batch_id FROM bounds)
SELECT b.batch_id, p.word, CAST(sum(p.cnt) AS BIGINT) AS cnt
FROM all_batches b JOIN per_batch p ON p.batch_id <= b.batch_id
GROUP BY ALL
"""

RUNNING_COUNTS_UPDATE_SQL = f"""
WITH {_MSGS}, {_BATCHED}
SELECT batch_id, word,
       CAST(sum(cnt) OVER (PARTITION BY word ORDER BY batch_id) AS BIGINT) AS cnt
FROM per_batch
"""

STATEFUL_FOLD_SQL = RUNNING_COUNTS_UPDATE_SQL

NEW_WORDS_PER_BATCH_SQL = f"""
WITH {_MSGS}, {_BATCHED},
firsts AS (SELECT word, min(batch_id) AS batch_id FROM per_batch GROUP BY word),
added AS (SELECT batch_id, count(*) AS n_new FROM firsts GROUP BY batch_id),
bs AS (SELECT DISTINCT batch_id FROM batched)
SELECT bs.batch_id, CAST(coalesce(n_new, 0) AS BIGINT) AS n_new,
       CAST(sum(coalesce(n_new, 0)) OVER (ORDER BY bs.batch_id) AS BIGINT) AS n_known
FROM bs LEFT JOIN added USING (batch_id)
"""

BATCH_PREVIEW_SQL = f"""
WITH {_MSGS}, {_BATCHED}
SELECT batch_id,
       CAST(row_number() OVER (PARTITION BY batch_id ORDER BY cnt DESC, word) AS INTEGER) AS rank,
       word, cnt
FROM per_batch QUALIFY rank <= 10
"""

PARTITION_EXTENTS_SQL = """
SELECT topic, "partition", min("offset") AS low_offset, max("offset") AS high_offset,
       count(*) AS n_records, max("offset") - min("offset") + 1 - count(*) AS n_missing,
       min(append_time) AS first_append, max(append_time) AS last_append
FROM topic_messages GROUP BY ALL
"""

KEY_RECORD_COUNTS_SQL = f"""
WITH per_key AS (
  SELECT key, count(*) AS n_records, count(DISTINCT topic) AS n_topics,
         count(DISTINCT (topic, "partition")) AS n_partitions
  FROM topic_messages GROUP BY key
)
SELECT {utf8_repair_sql('key')} AS key, n_records, n_topics, n_partitions,
       n_records / (SELECT count(*) FROM topic_messages) AS share
FROM per_key
"""

RETRIED_RECORDS_SQL = """
WITH ordered AS (
  SELECT topic, "partition", "offset", key, value, "timestamp",
         lag("offset") OVER w AS previous_offset, lag(key) OVER w AS pk,
         lag(value) OVER w AS pv, lag("timestamp") OVER w AS pt
  FROM topic_messages WINDOW w AS (PARTITION BY topic, "partition" ORDER BY "offset")
)
SELECT topic, "partition", "offset", previous_offset FROM ordered
WHERE previous_offset IS NOT NULL AND key IS NOT DISTINCT FROM pk
  AND value IS NOT DISTINCT FROM pv AND "timestamp" IS NOT DISTINCT FROM pt
"""

INVALID_PAYLOADS_SQL = f"""
WITH units AS (
  SELECT topic, "partition", "offset", regexp_extract_all(hex(value), '{_UNIT}') AS u
  FROM topic_messages WHERE value IS NOT NULL
)
SELECT topic, "partition", "offset",
       CAST(len(list_filter(u, lambda x: NOT regexp_full_match(x, '(?:{_VALID})'))) AS BIGINT) AS n_bad
FROM units WHERE n_bad > 0
"""
