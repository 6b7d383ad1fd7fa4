"""Totals over edited posts and replaced files against a fresh count after every batch."""

from __future__ import annotations

import collections
import datetime as dt
import gzip
import random

import pytest

from tests.text_rules import py_lines, py_tokens, readable
from wordtally.plans.current_texts import EditedPostsWordCount, FolderWordCount
from wordtally.session import new_run_folder
from wordtally.streaming.micro_batch import run_to_end

RECORDS = "topic string, partition int, offset bigint, key binary, value binary"


@pytest.mark.parametrize("again", [None, 1])
def test_changes_equal_fresh_counts_after_every_batch(spark, again):
    """Made-up posts that are written, edited, emptied and deleted; one batch may run twice, as after a crash."""
    r, current, before, want = random.Random(4), {}, {}, {}
    job = EditedPostsWordCount(spark, new_run_folder(spark, "posts"))
    batches, offset = [], 0
    for b in range(4):
        rows = []
        for _ in range(0 if b == 2 else 12):
            offset += 1
            text = r.choice([None, "", "  ", "a b", "a a c", "é b  c", "d"])
            rows.append(("t", offset % 2, offset, f"post-{r.randrange(5)}".encode(), None if text is None else text.encode()))
            current[rows[-1][1], rows[-1][3]] = text
        batches.append(spark.createDataFrame(rows, RECORDS))
        now = collections.Counter(w for t in current.values() if t is not None for w in py_tokens(t))
        want |= {(b, w): now[w] for w in now.keys() | before.keys() if now[w] != before.get(w, 0)}
        before = now
    for b, rows in enumerate(batches):
        job.process(rows, b)
        if b == again:
            EditedPostsWordCount(spark, job.folder).process(rows, b)
    assert {(r.batch_id, r.word): r.cnt for r in job.changes().collect()} == want


def test_posts_stream_goes_on_after_a_restart(spark):
    root = new_run_folder(spark, "posts")
    texts = [b"a b", b"a", None, b"c c"]
    for offset, text in enumerate(texts):
        spark.createDataFrame([("t", 0, offset, b"post-1", text)], RECORDS).write.mode("append").parquet(root + "/log")
        run_to_end(EditedPostsWordCount(spark, root + "/job").start(spark.readStream.schema(RECORDS).parquet(root + "/log"), root + "/checkpoint"))
    got = {(r.batch_id, r.word, r.cnt) for r in EditedPostsWordCount(spark, root + "/job").changes().collect()}
    assert got == {(0, "a", 1), (0, "b", 1), (1, "b", 0), (2, "a", 0), (3, "c", 2)}


def test_replaced_files_leave_no_words_behind(spark):
    at = lambda day: dt.datetime(2026, 3, day, tzinfo=dt.timezone.utc)
    first = [(1, "/in/a.txt", at(1), b"one two\r\ntwo"), (2, "/in/b.txt.gz", at(1), gzip.compress(b"two three")),
             (3, "/in/_skip", at(1), b"hidden"), (4, "/in/c.txt", at(2), b"gone")]
    second = [(5, "/in/a.txt", at(3), b"one"), (6, "/in/a.txt", at(3), b"four\n\nfour"), (7, "/in/c.txt", at(3), b""), (8, "/in/.d", at(3), b"x"),
              (9, "/in/e.txt", at(3), b"two three")]
    folder = FolderWordCount(spark, new_run_folder(spark, "files"))
    frame = lambda rows: spark.createDataFrame(rows, "file_id bigint, path string, modified_at timestamp, content binary")
    for landing, files in enumerate([first, second, first, second]):
        folder.land(landing, frame(files))
        if landing % 2:
            final = {path: content for _, path, _, content in first + second if readable(path)}
            want = collections.Counter(w for p, c in final.items() for line in py_lines(p, c) for w in py_tokens(line))
            assert {r.word: r.cnt for r in folder.texts.totals().collect()} == want
