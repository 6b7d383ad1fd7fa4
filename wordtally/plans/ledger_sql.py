"""Check SQL (DuckDB) for the group reads and ledger audits.

``group_read_sql`` restates how a group resolves topics, positions, starts
and batches; the constants below build on it.
"""

from __future__ import annotations

CAP = 15000

PARSED = """
dedup AS (SELECT DISTINCT ON (commit_id) * FROM offset_commits ORDER BY commit_id),
matched AS (
  SELECT *, regexp_full_match(coalesce(entry, ''), '([^, ]+),([0-9]+),([0-9]+)') AS m FROM dedup
),
typed AS (
  SELECT commit_id, group_id, run_seq, batch_id, committed_at,
         CASE WHEN m THEN split_part(entry, ',', 1) END AS t,
         CASE WHEN m THEN TRY_CAST(split_part(entry, ',', 2) AS INTEGER) END AS pt,
         CASE WHEN m THEN TRY_CAST(split_part(entry, ',', 3) AS BIGINT) END AS o
  FROM matched
),
parsed AS (
  SELECT commit_id, group_id, run_seq, batch_id, committed_at,
         CASE WHEN ok THEN t END AS topic, CASE WHEN ok THEN pt END AS "partition",
         CASE WHEN ok THEN o END AS next_offset, ok AS valid
  FROM (SELECT *, coalesce(t IS NOT NULL AND pt IS NOT NULL AND o IS NOT NULL, false) AS ok FROM typed)
),
valid AS (SELECT * FROM parsed WHERE valid)"""


def latest_sql(where: str = "TRUE") -> str:
    """CTE ``latest``: each group's position per partition, latest commit first."""
    return f"""
latest AS (
  SELECT group_id, topic, "partition", next_offset, committed_at FROM valid WHERE {where}
  QUALIFY row_number() OVER (PARTITION BY group_id, topic, "partition"
                             ORDER BY run_seq DESC, batch_id DESC, committed_at DESC, commit_id DESC) = 1
)"""


PARSED_LATEST = PARSED + "," + latest_sql()

SUBSCRIBED = """
items AS (
  SELECT group_id, num_threads, unnest(string_split(topics, ',')) AS item,
         generate_subscripts(string_split(topics, ','), 1) AS pos
  FROM group_subscriptions
),
kept AS (
  SELECT group_id, trim(item) AS topic, min(pos) AS pos, any_value(num_threads) AS nt
  FROM items WHERE trim(item) <> '' GROUP BY group_id, trim(item)
),
subscribed AS (
  SELECT group_id, topic,
         CAST(row_number() OVER (PARTITION BY group_id ORDER BY pos) AS INTEGER) AS position,
         topic IN (SELECT DISTINCT topic FROM topic_messages) AS known,
         CAST(CASE WHEN nt >= 1 THEN nt ELSE 1 END AS INTEGER) AS threads
  FROM kept
)"""


def group_read_sql(group: str, cap: int = CAP) -> str:
    """CTEs ending in ``starts`` (topic, partition, s, h) and ``read`` (records with batch_id)."""
    return f"""{PARSED_LATEST}, {SUBSCRIBED},
sub_msgs AS (
  SELECT * FROM topic_messages WHERE topic IN (SELECT topic FROM subscribed WHERE group_id = '{group}')
),
ext AS (SELECT topic, "partition", min("offset") AS lo, max("offset") AS hi FROM sub_msgs GROUP BY ALL),
stored AS (SELECT topic, "partition", next_offset FROM latest WHERE group_id = '{group}'),
positions AS (
  SELECT coalesce(e.topic, s.topic) AS topic, coalesce(e."partition", s."partition") AS "partition",
         CAST(coalesce(s.next_offset, 0) AS BIGINT) AS next_offset
  FROM ext e FULL OUTER JOIN stored s USING (topic, "partition")
),
starts AS (
  SELECT e.topic, e."partition", greatest(coalesce(s.next_offset, 0), e.lo) AS s, e.hi + 1 AS h
  FROM ext e LEFT JOIN stored s USING (topic, "partition")
),
read AS (
  SELECT m.*, (m."offset" - st.s) // {cap} AS batch_id
  FROM sub_msgs m JOIN starts st USING (topic, "partition") WHERE m."offset" >= st.s
),
ranges AS (
  SELECT b.batch_id, st.topic, st."partition",
         least(st.s + b.batch_id * {cap}, greatest(st.h, st.s)) AS from_offset,
         least(st.s + (b.batch_id + 1) * {cap}, greatest(st.h, st.s)) AS until_offset
  FROM starts st, (SELECT unnest(range(0, max(batch_id) + 1)) AS batch_id FROM read) b
)"""


SUBSCRIPTION_TOPICS_SQL = f"""
WITH {SUBSCRIBED}
SELECT group_id, topic, position, known, threads FROM subscribed
"""

TOPIC_SUBSCRIBE_SQL = f"""
WITH {SUBSCRIBED}
SELECT topic, "partition", "offset", key, value FROM topic_messages
WHERE topic IN (SELECT topic FROM subscribed WHERE group_id = 'wc-multi')
"""

LOAD_OFFSETS_SQL = f"""
WITH {group_read_sql('wc-direct')}
SELECT topic, "partition", next_offset FROM positions
"""

RESUME_SCAN_SQL = f"""
WITH {group_read_sql('wc-direct')}
SELECT topic, "partition", "offset", key, value FROM read
"""

RATE_CAPPED_BATCHES_SQL = f"""
WITH {group_read_sql('wc-direct')}
SELECT topic, "partition", "offset", batch_id FROM read
"""

OFFSET_RANGES_SQL = f"""
WITH {group_read_sql('wc-direct')}
SELECT batch_id, topic, "partition", from_offset, until_offset FROM ranges
"""

COMMIT_OFFSETS_SQL = f"""
WITH {group_read_sql('wc-direct')}
SELECT 'wc-direct' AS group_id,
       CAST(coalesce((SELECT max(run_seq) FROM offset_commits WHERE group_id = 'wc-direct'), 0) + 1 AS BIGINT)
         AS run_seq,
       batch_id, topic, "partition", until_offset AS next_offset
FROM ranges
"""

PARSE_OFFSET_COMMITS_SQL = f"""
WITH {PARSED}
SELECT commit_id, group_id, run_seq, batch_id, committed_at, topic, "partition", next_offset, valid
FROM parsed
"""

_EXTENTS = """
extents AS (SELECT topic, "partition", min("offset") AS lo, max("offset") AS hi FROM topic_messages GROUP BY ALL)"""

CONSUMER_LAG_SQL = f"""
WITH {PARSED_LATEST}, {_EXTENTS}
SELECT group_id, topic, "partition", next_offset, hi + 1 AS end_offset,
       greatest(hi + 1 - greatest(next_offset, lo), 0) AS lag
FROM latest JOIN extents USING (topic, "partition")
"""

OFFSET_REWINDS_SQL = f"""
WITH {PARSED},
ordered AS (
  SELECT group_id, topic, "partition", commit_id, next_offset,
         lag(next_offset) OVER (PARTITION BY group_id, topic, "partition"
                                ORDER BY run_seq, batch_id, committed_at, commit_id) AS previous_offset
  FROM valid
)
SELECT group_id, topic, "partition", commit_id, previous_offset, next_offset
FROM ordered WHERE next_offset < previous_offset
"""

REPLAYED_BATCHES_SQL = f"""
WITH {PARSED}
SELECT group_id, run_seq, batch_id, count(DISTINCT committed_at) AS n_commits,
       min(committed_at) AS first_at, max(committed_at) AS last_at
FROM parsed GROUP BY ALL HAVING count(DISTINCT committed_at) > 1
"""

POSITIONS_AS_OF_SQL = f"""
WITH {PARSED}, {latest_sql("committed_at <= TIMESTAMPTZ '2026-03-05 12:00:00+00'")}
SELECT group_id, topic, "partition", next_offset, committed_at FROM latest
"""

POSITIONS_SNAPSHOT_MERGE_SQL = f"""
WITH {PARSED_LATEST}
SELECT group_id, topic, "partition", next_offset, committed_at FROM latest
"""

EXPIRED_POSITIONS_SQL = f"""
WITH {PARSED_LATEST}, {_EXTENTS},
j AS (
  SELECT l.group_id, l.topic, l."partition", l.next_offset, e.lo AS low_offset, e.hi + 1 AS end_offset,
         CASE WHEN e.lo IS NULL THEN 'missing' WHEN l.next_offset < e.lo THEN 'below'
              WHEN l.next_offset > e.hi + 1 THEN 'above' END AS status
  FROM latest l LEFT JOIN extents e USING (topic, "partition")
)
SELECT * FROM j WHERE status IS NOT NULL
"""

COMMITTED_BATCH_RANGES_SQL = f"""
WITH {PARSED},
r AS (
  SELECT group_id, commit_id, run_seq, batch_id, topic, "partition",
         lag(next_offset) OVER (PARTITION BY group_id, topic, "partition"
                                ORDER BY run_seq, batch_id, committed_at, commit_id) AS from_offset,
         next_offset AS until_offset
  FROM valid
)
SELECT r.*, (SELECT count(*) FROM topic_messages m
             WHERE m.topic = r.topic AND m."partition" = r."partition"
               AND r.from_offset IS NOT NULL AND m."offset" >= r.from_offset
               AND m."offset" < r.until_offset) AS n_records
FROM r
"""

GROUP_PROGRESS_SQL = f"""
WITH {PARSED},
groups AS (SELECT group_id FROM group_subscriptions UNION SELECT group_id FROM parsed),
stats AS (
  SELECT group_id, count(DISTINCT run_seq) AS n_runs, max(run_seq) AS last_run,
         max(committed_at) AS last_commit_at, count(*) AS n_entries,
         count(*) FILTER (WHERE NOT valid) AS n_invalid,
         count(DISTINCT CASE WHEN valid THEN (topic, "partition") END) AS n_partitions
  FROM parsed GROUP BY group_id
),
lb AS (
  SELECT p.group_id, max(p.batch_id) AS last_batch FROM parsed p JOIN stats s
    ON p.group_id = s.group_id AND p.run_seq = s.last_run GROUP BY p.group_id
)
SELECT g.group_id, coalesce(n_runs, 0) AS n_runs, last_run, last_batch, last_commit_at,
       coalesce(n_entries, 0) AS n_entries, coalesce(n_invalid, 0) AS n_invalid,
       coalesce(n_partitions, 0) AS n_partitions
FROM groups g LEFT JOIN stats USING (group_id) LEFT JOIN lb USING (group_id)
"""
