"""How long records waited to be read, against plain searching."""

from __future__ import annotations

import collections
import math

import pytest

from tests.conftest import tables_dir
from wordtally.operators import ledger
from wordtally.plans import ledger_audits


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_delays_match_plain_searching(spark, name):
    folder, commits = tables_dir(name), collections.defaultdict(list)
    for c in ledger_audits.parse_offset_commits(spark, folder).where("valid").selectExpr("*", "unix_micros(committed_at) at").collect():
        commits[c.topic, c.partition, c.group_id].append((c.next_offset, c.at))
    waits, unread = collections.defaultdict(list), collections.Counter()
    log = collections.defaultdict(list)
    for r in spark.read.parquet(f"{folder}/topic_messages.parquet").selectExpr("topic", "partition", "offset", "unix_micros(append_time) at", "to_date(append_time) day").collect():
        log[r.topic, r.partition].append(r)
    for (topic, partition, group), known in commits.items():
        for r in log[topic, partition]:
            read = min((at for next_offset, at in known if next_offset > r.offset), default=None)
            key = group, topic, r.day
            unread[key] += read is None
            waits[key] += [] if read is None else [max(read - r.at, 0)]
    want = set()
    for key, n in unread.items():
        w = sorted(waits[key])
        ranked = [w[math.ceil(p * len(w) / 100) - 1] / 1e6 for p in (50, 95, 100)] if w else [None] * 3
        want.add((*key, len(w) + n, n, *ranked))
    got = [tuple(r) for r in ledger_audits.consumption_delay(spark, folder).collect()]
    assert len(got) == len(want) and set(got) == want


def test_read_times_do_not_depend_on_the_slices(spark):
    """Made-up commits with a rewind and a partition that no record is in."""
    commits = spark.sql("select 'g' group_id, 't' topic, p partition, o next_offset, timestamp_seconds(s) committed_at "
                        "from values (0, 10, 50L), (0, 4, 60L), (0, 25, 70L), (0, 12, 80L), (0, 0, 5L), (1, 9, 1L) as v(p, o, s)")
    log = spark.range(30).selectExpr("'t' topic", "0 partition", "id offset", "timestamp_seconds(id) append_time")
    want = {i: 50 if i < 10 else 70 if i < 25 else None for i in range(30)}
    for bucket in (1, 7, 1000):
        got = ledger.read_times(commits, log, bucket).selectExpr("unix_seconds(append_time) i", "unix_seconds(read_at) s").collect()
        assert len(got) == 30 and {r.i: r.s for r in got} == want
