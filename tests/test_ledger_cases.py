"""Hand-worked offset cases on small tables built by the test.

Topic t has offsets 0..4 in partition 0 and 0..1 in partition 1; the cap is
2 per partition.  All rows are made up for the test.
"""

from __future__ import annotations

import datetime as dt

import pytest

from wordtally.operators import batching, ledger
from wordtally.plans.groups import group_read_frames

T0 = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
LOG_SCHEMA = "topic string, partition int, offset bigint, key binary, value binary, timestamp timestamp, append_time timestamp"
BOOK_SCHEMA = "commit_id bigint, group_id string, run_seq bigint, batch_id bigint, committed_at timestamp, entry string"
SUB_SCHEMA = "group_id string, topics string, num_threads int, created_at timestamp"


def log(spark, extra=()):
    rows = [("t", 0, o, None, f"w{o}".encode(), T0, T0) for o in range(5)]
    rows += [("t", 1, o, None, f"v{o}".encode(), T0, T0) for o in range(2)]
    return spark.createDataFrame(rows + list(extra), LOG_SCHEMA)


def subs(spark):
    return spark.createDataFrame([("g", "t", 1, T0), ("h", " t ,", None, T0)], SUB_SCHEMA)


def book(spark, entries):
    rows = [
        (i + 1, g, run, b, T0 + dt.timedelta(minutes=i), e) for i, (g, run, b, e) in enumerate(entries)
    ]
    return spark.createDataFrame(rows, BOOK_SCHEMA)


def ranges_of(spark, entries, group="g", extra=()):
    read = group_read_frames(log(spark, extra), book(spark, entries), subs(spark), group, cap=2)
    got = sorted(tuple(r) for r in read.ranges().collect())
    recs = sorted((r.partition, r.offset, r.batch_id) for r in read.batched().collect())
    return got, recs


def test_first_run_tiles_partitions_with_idle_ranges(spark):
    got, recs = ranges_of(spark, [])
    assert got == [
        (0, "t", 0, 0, 2), (0, "t", 1, 0, 2),
        (1, "t", 0, 2, 4), (1, "t", 1, 2, 2),
        (2, "t", 0, 4, 5), (2, "t", 1, 2, 2),
    ]
    per_batch = {}
    for _, _, b in recs:
        per_batch[b] = per_batch.get(b, 0) + 1
    assert per_batch == {0: 4, 1: 2, 2: 1}


def test_resume_from_positions_after_batch_zero(spark):
    _, recs = ranges_of(spark, [("g", 1, 0, "t,0,2"), ("g", 1, 0, "t,1,2")])
    assert recs == [(0, 2, 0), (0, 3, 0), (0, 4, 1)]


def test_later_rewind_wins_over_higher_offset(spark):
    entries = [("g", 1, 0, "t,0,5"), ("g", 2, 0, "t,0,1")]
    parsed = ledger.parse_offset_commits(book(spark, entries))
    parts = spark.createDataFrame([("t", 0), ("t", 1)], "topic string, partition int")
    pos = {r.partition: r.next_offset for r in ledger.load_offsets(parsed, "g", parts).collect()}
    assert pos == {0: 1, 1: 0}
    rewinds = [tuple(r) for r in ledger.offset_rewinds(parsed).collect()]
    assert rewinds == [("g", "t", 0, 2, 5, 1)]


def test_other_group_and_new_partition_start_at_zero(spark):
    entries = [("g", 1, 0, "t,0,4")]
    extra = [("t", 2, 0, None, b"new", T0, T0)]
    read = group_read_frames(log(spark, extra), book(spark, entries), subs(spark), "h", cap=2)
    pos = {r.partition: r.next_offset for r in read.positions.collect()}
    assert pos == {0: 0, 1: 0, 2: 0}
    read_g = group_read_frames(log(spark, extra), book(spark, entries), subs(spark), "g", cap=2)
    assert {r.partition: r.next_offset for r in read_g.positions.collect()} == {0: 4, 1: 0, 2: 0}


def test_malformed_entries_are_ignored(spark):
    entries = [("g", 1, 0, "t,0,3"), ("g", 1, 1, "t;0;4"), ("g", 1, 2, " t,0,4"), ("g", 1, 3, "t,0,-1"), ("g", 1, 4, None)]
    parsed = ledger.parse_offset_commits(book(spark, entries))
    assert sorted((r.commit_id, r.valid) for r in parsed.collect()) == [(1, True), (2, False), (3, False), (4, False), (5, False)]
    parts = spark.createDataFrame([("t", 0)], "topic string, partition int")
    assert ledger.load_offsets(parsed, "g", parts).first().next_offset == 3


def test_position_above_end_reads_nothing_and_reports_idle(spark):
    got, recs = ranges_of(spark, [("g", 1, 0, "t,0,9")])
    assert [r for r in recs if r[0] == 0] == []
    assert all(f == u == 9 for b, _, p, f, u in got if p == 0)


def test_kafka_options_resume_each_partition_at_its_start(spark):
    import json

    from wordtally.plans.groups import kafka_start_options, subscription_kafka_options

    read = group_read_frames(log(spark), book(spark, [("g", 1, 0, "t,0,3")]), subs(spark), "g", cap=2)
    opts = kafka_start_options(read, "b:9092", cap=2, threads=3)
    assert json.loads(opts["startingOffsets"]) == {"t": {"0": 3, "1": 0}}
    assert opts["subscribe"] == "t" and opts["maxOffsetsPerTrigger"] == "4" and opts["minPartitions"] == "3"
    group = subscription_kafka_options(spark, subs(spark), "h", "b:9092")
    assert group["subscribe"] == "t" and group["startingOffsets"] == "latest" and "minPartitions" not in group
