"""Top words of overlapping windows against a plain count over each window."""

from __future__ import annotations

import collections
import datetime as dt
import random

from tests.text_rules import py_tokens
from wordtally.plans.recent import RecentTopWords
from wordtally.session import new_run_folder
from wordtally.streaming.micro_batch import run_to_end


def test_windows_equal_plain_counts(spark):
    """Made-up lines, some at the very edge of a minute, in two runs on one checkpoint."""
    r, zero = random.Random(1), dt.datetime(2026, 3, 2, 12, tzinfo=dt.timezone.utc)
    seconds = sorted(r.choice([r.randrange(1500), 60 * r.randrange(25)]) for _ in range(60))
    lines = [(zero + dt.timedelta(seconds=s), " ".join(r.choice("a b c é  D".split(" ")) for _ in range(r.randint(0, 6)))) for s in seconds]
    root = new_run_folder(spark, "recent")
    job = RecentTopWords(spark, root + "/counts", k=3)
    for some in (lines[:35], lines[35:]):
        spark.createDataFrame(some, "received_at timestamp, value string").coalesce(1).write.mode("append").parquet(root + "/lines")
        stream = spark.readStream.schema("received_at timestamp, value string").parquet(root + "/lines")
        run_to_end(job.start(stream, root + "/checkpoint", interval=None))
    want = set()
    for minute in range(-1, 40):
        end = zero + dt.timedelta(minutes=minute)
        counts = collections.Counter(w for t, v in lines if end - dt.timedelta(minutes=10) <= t < end for w in py_tokens(v))
        want |= {(end, k + 1, w, n) for k, (w, n) in enumerate(sorted(counts.items(), key=lambda c: (-c[1], c[0]))[:3])}
    assert {(x.window_end.astimezone(dt.timezone.utc), x.rank, x.word, x.cnt) for x in job.top().collect()} == want
