"""A scripted folder stream: per-batch counts, running totals, keyed folds, restarts and replays."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from wordtally.functions.text import decode_utf8
from wordtally.operators.counts import explode_words
from wordtally.sinks.batches import read_batches, write_batch
from wordtally.streaming.micro_batch import run_to_end, start_foreach_batch
from wordtally.streaming.state import fold_stream

SCRIPT = [b"a b a", b"b c", b"", b"a"]
PER_BATCH = {0: {"a": 2, "b": 1}, 1: {"b": 1, "c": 1}, 2: {}, 3: {"a": 1}}
RUNNING = {0: {"a": 2, "b": 1}, 1: {"a": 2, "b": 2, "c": 1}, 2: {"a": 2, "b": 2, "c": 1}, 3: {"a": 3, "b": 2, "c": 1}}
CHANGED = {0: {"a": 2, "b": 1}, 1: {"b": 2, "c": 1}, 3: {"a": 3}}


def land(folder: str, i: int) -> None:
    path = os.path.join(folder, f"f{i}.txt")
    with open(path, "wb") as fh:
        fh.write(SCRIPT[i])
    os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))


def by_batch(rows):
    out: dict[int, dict[str, int]] = {}
    for r in rows:
        out.setdefault(int(r.batch_id), {})[r.word] = int(r.cnt)
    return out


def text_stream(spark, folder):
    return spark.readStream.option("maxFilesPerTrigger", 1).option("maxFileAge", "36500d").text(folder)


@pytest.fixture()
def dirs():
    root = tempfile.mkdtemp(prefix="wordtally-stream-")
    inp = os.path.join(root, "in")
    os.makedirs(inp)
    return root, inp


def test_failed_batch_is_replayed_with_same_totals(spark, dirs):
    root, inp = dirs
    for i in range(4):
        land(inp, i)
    words = explode_words(text_stream(spark, inp).select(decode_utf8("value").alias("value")))
    totals = words.groupBy("word").count().withColumnRenamed("count", "cnt")
    out, ck = root + "/snap", root + "/ck"
    seen = {"failed": False}

    def sink(df, batch_id):
        write_batch(df, out, batch_id)
        if batch_id == 1 and not seen["failed"]:
            seen["failed"] = True
            raise RuntimeError("sink failure, made up for the test")

    with pytest.raises(Exception, match="made up for the test"):
        run_to_end(start_foreach_batch(totals, sink, ck, output_mode="complete"))
    run_to_end(start_foreach_batch(totals, sink, ck, output_mode="complete"))
    snaps = read_batches(spark, out).select("batch_id", "word", F.col("cnt").cast("bigint"))
    assert by_batch(snaps.collect()) == RUNNING


def test_keyed_fold_stream_visits_only_changed_words(spark, dirs):
    root, inp = dirs
    for i in range(4):
        land(inp, i)
    words = explode_words(text_stream(spark, inp).select(decode_utf8("value").alias("value")))
    folded = fold_stream(words.withColumn("one", F.lit(1)), "word", "one")
    out = root + "/fold"

    def sink(df, batch_id):
        write_batch(df.withColumnRenamed("state", "cnt"), out, batch_id)

    run_to_end(start_foreach_batch(folded, sink, root + "/ck", output_mode="update"))
    got = by_batch(read_batches(spark, out).collect())
    assert got == CHANGED
