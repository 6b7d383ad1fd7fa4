"""Interval batches of recorded streams.

A live job cuts batches by arrival time: 1 s for sockets, 60 s for the
consumer-group reader.  Over a recording of such a stream (lines with
``received_at``, records with ``append_time``) the same batches are the
arrival times truncated to whole intervals since 1970-01-01 UTC.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtally.operators.counts import count_words, explode_words, spread
from wordtally.operators.subscriptions import group_topics
from wordtally.plans import tables
from wordtally.plans.groups import MULTI_GROUP
from wordtally.sources.messages import subscribe

INTERVALS = (1, 5, 60)


def interval_start(ts: str | Column, seconds: int) -> Column:
    """Start of the ``seconds``-long interval holding ``ts``, aligned to the epoch."""
    c = F.col(ts) if isinstance(ts, str) else ts
    width = int(seconds) * 1_000_000
    return F.timestamp_micros(F.floor(F.unix_micros(c) / width).cast("bigint") * width)


def interval_word_counts(df: DataFrame, time_col: str, seconds: int, text_col: str = "value") -> DataFrame:
    """``batch_time, word, cnt`` per interval, from zero in every interval."""
    framed = df.select(interval_start(time_col, seconds).alias("batch_time"), F.col(text_col).alias("value"))
    return count_words(spread(framed), by=["batch_time"])


def line_stream_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Socket lines cut into one-second batches, words counted per batch."""
    return interval_word_counts(tables.socket_lines(spark, tables_dir), "received_at", 1)


def micro_batches(spark: SparkSession, tables_dir: str, seconds: int = 1) -> DataFrame:
    """Lines per processing-time interval, with the first and last line id."""
    lines = tables.socket_lines(spark, tables_dir)
    return (
        lines.groupBy(interval_start("received_at", seconds).alias("batch_time"))
        .agg(
            F.count("*").alias("n_records"),
            F.min("line_id").alias("first_line_id"),
            F.max("line_id").alias("last_line_id"),
        )
    )


def topic_word_count(spark: SparkSession, tables_dir: str, group_id: str = MULTI_GROUP) -> DataFrame:
    """The group's subscribed topics cut into one-minute batches of broker time."""
    topics = group_topics(tables.subscriptions(spark, tables_dir), group_id)
    raw = subscribe(tables.messages(spark, tables_dir), topics)
    recs = raw.select("append_time", F.make_valid_utf8(F.col("value").cast("string")).alias("value"))
    return interval_word_counts(recs, "append_time", 60)


def rolled_word_counts(df: DataFrame, time_col: str, text_col: str = "value") -> DataFrame:
    """``interval_s, batch_time, word, cnt`` for each of ``INTERVALS``, with one shuffle for all of them.

    Words are dealt by minute and word.  Every shorter interval lies within one minute, so all counts of a
    minute's word are made where its occurrences already are: first per second, then summed up.  A task
    counts occurrences as they stream in, so a frequent word costs it time but no memory.
    """
    longest = max(INTERVALS)
    framed = df.select(
        interval_start(time_col, longest).alias("longest"),
        interval_start(time_col, 1).alias("second"),
        F.col(text_col).alias("value"),
    )
    words = explode_words(spread(framed), keep=["longest", "second"]).repartition("longest", "word")
    per_second = words.groupBy("longest", "second", "word").agg(F.count("*").alias("cnt"))
    out = None
    for s in INTERVALS:
        rolled = per_second.withColumnRenamed("second", "batch_time") if s == 1 else (
            per_second.groupBy("longest", interval_start("second", s).alias("batch_time"), "word")
            .agg(F.sum("cnt").cast("bigint").alias("cnt"))
        )
        part = rolled.select(F.lit(s).alias("interval_s"), "batch_time", "word", "cnt")
        out = part if out is None else out.unionByName(part)
    return out


def live_interval_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts per interval for both recorded streams at 1, 5 and 60 seconds.

    Columns: source ('socket' or 'messages'), interval_s, batch_time, word,
    cnt.  Each source is tokenized once into one-second counts.  The longer
    intervals are epoch-aligned multiples of a second, so they are roll-ups
    of those counts.
    """
    lines = tables.socket_lines(spark, tables_dir).select(F.col("received_at").alias("t"), "value")
    recs = tables.messages(spark, tables_dir).select(
        F.col("append_time").alias("t"), F.make_valid_utf8(F.col("value").cast("string")).alias("value")
    )
    socket, messages = (
        rolled_word_counts(frame, "t").select(F.lit(name).alias("source"), "interval_s", "batch_time", "word", "cnt")
        for name, frame in (("socket", lines), ("messages", recs))
    )
    return socket.unionByName(messages)


def socket_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Socket lines that repeat the line just before them from the same endpoint."""
    from wordtally.operators.audit import repeated_lines

    return repeated_lines(tables.socket_lines(spark, tables_dir))
