"""Sender sessions do not depend on the order in which records are read."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from wordtally.plans.sessions import SenderSessions
from wordtally.session import new_run_folder
from wordtally.streaming.micro_batch import run_to_end

RECORDS = "key binary, timestamp timestamp, append_time timestamp, value binary"
START = dt.datetime(1969, 12, 31, 22, tzinfo=dt.timezone.utc)  # times on both sides of zero


def at(minutes: float) -> dt.datetime:
    return START + dt.timedelta(minutes=minutes)


def plain_sessions(log: list[tuple]) -> set[tuple]:
    """Sessions found by walking over each sender's records in order of time."""
    out = []
    for key in {r[0] for r in log if r[0] is not None}:
        own = sorted((made or stored, value) for k, made, stored, value in log if k == key)
        for when, value in own:
            n = 0 if value is None else len(value.split(b" "))
            if out and out[-1][0] == key and when - out[-1][2] <= dt.timedelta(minutes=30):
                out[-1][2:] = [when, out[-1][3] + 1, out[-1][4] + n]
            else:
                out.append([key, when, when, 1, n])
    return {tuple(s) for s in out}


@pytest.mark.parametrize("seed", [1, 2])
def test_late_records_extend_and_join_sessions(spark, seed):
    # Made-up records: exactly one gap apart, a hair more, a bridge that comes last, and a random rest.
    r = random.Random(seed)
    log = [(b"a", at(0), at(0), b"x y"), (b"a", at(30), at(30), b"x"), (b"a", at(60.001), at(61), b""), (b"\xff", at(0), at(0), b"x"),
           (b"\xff", at(50), at(50), b"z"), (None, at(1), at(1), b"x"), (b"", None, at(7), b"x")]
    log += [(r.choice([b"a", b"b"]), at(1000 + r.randrange(900)), at(0), r.choice([b"x y z", b"w"])) for _ in range(40)]
    r.shuffle(log)
    log.append((b"\xff", at(25), at(500), b"late"))
    root = new_run_folder(spark, "sessions")
    for some in (log[:20], log[20:-1], log[-1:]):
        spark.createDataFrame(some, RECORDS).coalesce(1).write.mode("append").parquet(root + "/log")
        job = SenderSessions(spark, root + "/sessions")
        run_to_end(job.start(spark.readStream.schema(RECORDS).parquet(root + "/log"), root + "/checkpoint"))
    utc = lambda t: t.astimezone(dt.timezone.utc)
    got = [(bytes(s.key), utc(s.session_start), utc(s.session_end), s.n_records, s.n_tokens) for s in job.sessions().collect()]
    assert len(got) == len(set(got)) and set(got) == plain_sessions(log)

    job.process(spark.createDataFrame(log[-1:], RECORDS), 2)  # the last batch once more, as after a crash
    assert {s.n_records for s in job.sessions().where("key = X'FF'").collect()} == {3}
