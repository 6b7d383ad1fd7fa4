"""Hourly counts do not depend on the order in which records are read."""

from __future__ import annotations

import collections
import datetime as dt

import pytest

from wordtally.plans.hourly import HourlyWordCount
from wordtally.session import new_run_folder
from wordtally.streaming.micro_batch import run_to_end

RECORDS = "timestamp timestamp, append_time timestamp, value binary"


def at(hour: int, minute: int) -> dt.datetime:
    return dt.datetime(2026, 3, 2, hour, minute, tzinfo=dt.timezone.utc)


# Made-up records: on time, late by hours, ahead of their append time, at an hour's edge, and without a producer time.
LOG = [(at(1, 5), at(1, 6), b"a b"), (at(1, 50), at(2, 0), b"a"), (at(1, 59), at(5, 1), b"a a"), (None, at(2, 30), b"b  b"),
       (at(4, 0), at(3, 58), b"c"), (at(2, 0), at(2, 0), None), (at(2, 1), at(2, 2), b"")]


@pytest.mark.parametrize("order", [1, -1])
def test_late_records_correct_their_hour(spark, order):
    want = collections.defaultdict(lambda: [0, 0])
    for made, stored, value in LOG:
        hour = (made or stored).replace(minute=0)
        for word in [] if value is None else value.decode().split(" "):
            want[hour, word][0] += 1
            want[hour, word][1] += stored < hour + dt.timedelta(hours=1)
    root = new_run_folder(spark, "hourly")
    job, rows = HourlyWordCount(spark, root + "/counts"), LOG[::order]
    for some in (rows[:3], rows[3:]):
        spark.createDataFrame(some, RECORDS).coalesce(1).write.mode("append").parquet(root + "/log")
        run_to_end(job.start(spark.readStream.schema(RECORDS).parquet(root + "/log"), root + "/checkpoint"))
    got = {(r.hour.astimezone(dt.timezone.utc), r.word): [r.cnt, r.cnt_in_time] for r in job.counts().collect()}
    assert got == dict(want)
