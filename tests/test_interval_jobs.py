"""Interval batches and the totals merge against their check SQL."""

from __future__ import annotations

import contextlib
import datetime as dt
import io

import pytest

from tests.conftest import assert_same_rows, duck_for, rows_of_duck, rows_of_spark, tables_dir
from wordtally.plans import intervals as I
from wordtally.plans import intervals_sql as S
from wordtally.plans import merges

CASES = [
    (I.line_stream_word_count, S.LINE_STREAM_WORD_COUNT_SQL),
    (I.micro_batches, S.MICRO_BATCHES_SQL),
    (I.topic_word_count, S.TOPIC_WORD_COUNT_SQL),
    (I.live_interval_batches, S.LIVE_INTERVAL_BATCHES_SQL),
    (merges.running_totals_merge, S.RUNNING_TOTALS_MERGE_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_check_sql(spark, folder, job, sql):
    d = tables_dir(folder)
    assert_same_rows(rows_of_spark(job(spark, d)), rows_of_duck(duck_for(d), sql))


def test_interval_counts_deal_words_once_per_stream(spark, tmp_path):
    """The counts of 5 and 60 seconds are made where those of one second are, with no further shuffle."""
    t0 = dt.datetime(2026, 3, 2, 10, 0, 58, tzinfo=dt.timezone.utc)
    # Lines and records made up for the test; they lie on both sides of a minute's end.
    at = [t0 + dt.timedelta(seconds=s) for s in (0, 0.5, 1, 2, 8)]
    texts = ["a b", "a", "a", "a b", ""]
    spark.createDataFrame(list(zip(at, texts)), "received_at timestamp, value string").write.parquet(f"{tmp_path}/socket_lines.parquet")
    records = [(t, v.encode()) for t, v in zip(at, texts)] + [(t0, None)]
    spark.createDataFrame(records, "append_time timestamp, value binary").write.parquet(f"{tmp_path}/topic_messages.parquet")
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # so that the plan shows reused shuffles before it runs
    try:
        df = I.live_interval_batches(spark, str(tmp_path))
        with contextlib.redirect_stdout(io.StringIO()) as plan:
            df.explain()
        got = {(r.source, r.interval_s, r.s, r.word): r.cnt for r in df.selectExpr("*", f"unix_seconds(batch_time) - {int(t0.timestamp())} s").collect()}
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    shuffles = [x for x in plan.getvalue().splitlines() if "Exchange hashpartitioning" in x and "ReusedExchange" not in x]
    assert len(shuffles) == 2
    want = {
        (1, 0, "a"): 2, (1, 0, "b"): 1, (1, 1, "a"): 1, (1, 2, "a"): 1, (1, 2, "b"): 1, (1, 8, ""): 1,
        (5, -3, "a"): 3, (5, -3, "b"): 1, (5, 2, "a"): 1, (5, 2, "b"): 1, (5, 7, ""): 1,
        (60, -58, "a"): 3, (60, -58, "b"): 1, (60, 2, "a"): 1, (60, 2, "b"): 1, (60, 2, ""): 1,
    }
    assert got == {(source, *k): n for source in ("socket", "messages") for k, n in want.items()}
