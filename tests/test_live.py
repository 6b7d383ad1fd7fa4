"""Live batches against a reader simulated tick by tick, and running totals stopped at every step."""

from __future__ import annotations

import collections
import datetime as dt
import random

import pytest
from wordtally.operators.live_batches import live_ranges, with_batch_time

EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
RECORDS = "topic string, partition int, offset bigint, append_time timestamp, value binary"
STARTS = "topic string, partition int, start_offset bigint"


def log(seed: int, n: int) -> list[tuple]:
    """Made-up records of two partitions with gaps, bursts and append times that are not quite in order."""
    r, rows = random.Random(seed), []
    for partition in (0, 1):
        offset, at = 7, 1000.0
        for _ in range(n):
            offset += r.choice([1, 1, 1, 2, 9])
            at += r.choice([0, 0, 0, 0.5, 5, 40])
            text = " ".join(r.choice("a b c é  d".split(" ")) for _ in range(r.randint(0, 5)))
            rows.append(("t", partition, offset, EPOCH + dt.timedelta(seconds=at + r.choice([0, 0, -3])), text.encode() if r.random() > 0.1 else None))
    return rows


def simulated(rows: list[tuple], start: int, cap: int) -> dict:
    """(batch time, partition) -> (from, until), by asking at every tick what has arrived."""
    out = {}
    for partition in (0, 1):
        own = [((at - EPOCH).total_seconds(), offset) for _, p, offset, at, _ in rows if p == partition and offset >= start]
        done = start
        for tick in range(0, 60_000, 5):
            until = min(max([done, *(o + 1 for at, o in own if at < tick)]), done + cap) if tick > 900 else done
            if until > done:
                out[EPOCH + dt.timedelta(seconds=tick), partition] = (done, until)
            done = until
            if done > max(o for _, o in own):
                break
    return out


@pytest.mark.parametrize("cap", [3, 10, 15_000])
def test_ranges_equal_those_of_a_simulated_reader(spark, cap):
    rows = log(cap, 60)
    records = spark.createDataFrame(rows, RECORDS)
    starts = spark.createDataFrame([("t", 0, 12), ("t", 1, 12)], STARTS)
    ranges = live_ranges(records, starts, cap)
    utc = lambda t: t.astimezone(dt.timezone.utc)
    want = simulated(rows, 12, cap)
    assert {(utc(r.batch_time), r.partition): (r.from_offset, r.until_offset) for r in ranges.collect()} == want
    timed = {(r.partition, r.offset): utc(r.batch_time) for r in with_batch_time(records, ranges, cap).collect()}
    assert timed == {(p, o): t for _, p, o, _, _ in rows for (t, q), (a, b) in want.items() if p == q and a <= o < b}
    assert len(timed) == sum(o >= 12 for _, _, o, _, _ in rows)


class Stopped(RuntimeError):
    """Raised on purpose, as a crash would end the job."""
