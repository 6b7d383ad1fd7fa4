"""Lag after every commit against a plain search of the log."""

from __future__ import annotations

import collections

import pyarrow.parquet as pq
import pytest

from tests.conftest import tables_dir
from wordtally.operators import ledger
from wordtally.plans import ledger_audits, tables


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_lag_after_every_commit(spark, name):
    folder = tables_dir(name)
    log = collections.defaultdict(list)
    for r in pq.read_table(f"{folder}/topic_messages.parquet", columns=["topic", "partition", "offset", "append_time"]).to_pylist():
        log[r["topic"], r["partition"]].append((r["append_time"].replace(tzinfo=None), r["offset"]))
    want = {}
    for c in ledger.valid_commits(ledger.parse_offset_commits(tables.commits(spark, folder))).collect():
        if own := log.get((c.topic, c.partition)):
            low = min(o for _, o in own)
            end = max((o + 1 for at, o in own if at <= c.committed_at), default=low)
            want[c.commit_id] = (c.next_offset, end, max(0, end - max(c.next_offset, low)))
    got = ledger_audits.topic_lag_over_time(spark, folder).collect()
    assert len(got) == len(want) and {r.commit_id: (r.next_offset, r.end_offset, r.lag) for r in got} == want
