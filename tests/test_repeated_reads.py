"""Records read more than once, and the running totals that find them, against plain counting."""

from __future__ import annotations

import collections

import pyarrow.parquet as pq
import pytest

from tests.conftest import tables_dir
from wordtally.operators import ledger
from wordtally.operators.running import running_totals
from wordtally.plans import ledger_audits


def java_tokens(value: bytes | None) -> int:
    if value is None:
        return 0
    return len(value.rstrip(b" ").split(b" ")) if value.strip(b" ") else int(value == b"")


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_repeated_reads_match_plain_counting(spark, name):
    folder = tables_dir(name)
    log = collections.defaultdict(list)
    for r in pq.read_table(f"{folder}/topic_messages.parquet", columns=["topic", "partition", "offset", "value"]).to_pylist():
        log[r["topic"], r["partition"]].append((r["offset"], java_tokens(r["value"])))
    times, tokens = collections.defaultdict(collections.Counter), {}
    n_records = 0
    for c in ledger_audits.committed_batch_ranges(spark, folder).collect():
        n_records += c.n_records
        for i, (offset, n) in enumerate(log[c.topic, c.partition]):
            if c.from_offset is not None and c.from_offset <= offset < c.until_offset:
                times[c.group_id, c.topic, c.partition][i] += 1
                tokens[c.topic, c.partition, i] = n
    want = {
        (*key, len(reads), sum(t > 1 for t in reads.values()), max(reads.values()), sum((t - 1) * tokens[*key[1:], i] for i, t in reads.items()))
        for key, reads in times.items()
    }
    got = [tuple(r) for r in ledger_audits.repeated_reads(spark, folder).collect()]
    assert len(got) == len(want) and set(got) == want
    assert sum(sum(reads.values()) for reads in times.values()) == n_records


def test_overlapping_ranges_by_hand(spark):
    """Offsets 2, 3, 5 and 9 hold one, no, three and two words; all rows are made up for the test."""
    log = spark.createDataFrame(
        [("t", 0, 2, b"a"), ("t", 0, 3, None), ("t", 0, 5, b"a b c"), ("t", 0, 9, b"d e"), ("u", 0, 2, b"x")],
        "topic string, partition int, offset bigint, value binary",
    )
    ranges = [("g", 0, 4), ("g", 4, 6), ("g", 6, 3), ("g", 3, 6), ("g", 6, 8), ("g", 6, 8), ("g", 6, 8), ("h", None, 9), ("h", 9, 20), ("i", 0, 2)]
    ranges = spark.createDataFrame([(g, "t", 0, a, b) for g, a, b in ranges], "group_id string, topic string, partition int, from_offset bigint, until_offset bigint")
    got = sorted(map(tuple, ledger.repeated_reads(ranges, log).collect()))
    assert got == [("g", "t", 0, 3, 2, 2, 3), ("h", "t", 0, 1, 0, 1, 0)]
    assert ledger.repeated_reads(ranges.limit(0), log).collect() == []


def test_running_totals_do_not_depend_on_the_slices(spark):
    rows = [(k, at, at % 5 - 1) for k in "ab" for at in (0, 1, 1, 4, 9, 10, 10, 31, 32)]
    table = spark.createDataFrame(rows, "k string, at bigint, v bigint")
    want = sorted((k, at, sum(v for k2, a, v in rows if k2 == k and a <= at)) for k, at, _ in rows)
    for bucket in (1, 4, 100):
        assert sorted(map(tuple, running_totals(table, ["k"], "at", ["v"], bucket=bucket).collect())) == want
    few = running_totals(table, ["k"], "at", ["v"], table.at == 10, bucket=4)
    assert sorted(map(tuple, few.collect())) == [w for w in want if w[1] == 10]
