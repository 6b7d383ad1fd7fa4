"""Group reads and ledger audits against their check SQL."""

from __future__ import annotations

import pytest

from tests.conftest import assert_same_rows, duck_for, rows_of_duck, rows_of_spark, tables_dir
from wordtally.plans import groups as G
from wordtally.plans import ledger_audits as L
from wordtally.plans import ledger_sql as S

CASES = [
    (G.subscription_topics, S.SUBSCRIPTION_TOPICS_SQL),
    (G.topic_subscribe, S.TOPIC_SUBSCRIBE_SQL),
    (G.load_offsets, S.LOAD_OFFSETS_SQL),
    (G.resume_scan, S.RESUME_SCAN_SQL),
    (G.rate_capped_batches, S.RATE_CAPPED_BATCHES_SQL),
    (G.offset_ranges, S.OFFSET_RANGES_SQL),
    (G.commit_offsets, S.COMMIT_OFFSETS_SQL),
    (L.parse_offset_commits, S.PARSE_OFFSET_COMMITS_SQL),
    (L.consumer_lag, S.CONSUMER_LAG_SQL),
    (L.offset_rewinds, S.OFFSET_REWINDS_SQL),
    (L.replayed_batches, S.REPLAYED_BATCHES_SQL),
    (L.positions_as_of, S.POSITIONS_AS_OF_SQL),
    (L.positions_snapshot_merge, S.POSITIONS_SNAPSHOT_MERGE_SQL),
    (L.expired_positions, S.EXPIRED_POSITIONS_SQL),
    (L.committed_batch_ranges, S.COMMITTED_BATCH_RANGES_SQL),
    (L.group_progress, S.GROUP_PROGRESS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_check_sql(spark, folder, job, sql):
    d = tables_dir(folder)
    assert_same_rows(rows_of_spark(job(spark, d)), rows_of_duck(duck_for(d), sql))
