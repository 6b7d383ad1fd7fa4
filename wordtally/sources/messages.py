"""The partitioned message log as DataFrames.

A log record is ``topic, partition, offset, key, value`` with binary key and
payload, plus producer and broker times.  The same shape comes from a
Parquet copy of the log, from the Kafka source, or from a file stream that
replays it, so every operator here works on batch and streaming frames.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtally.functions.text import decode_utf8

RECORD_COLUMNS = ["topic", "partition", "offset", "key", "value"]


def read_message_log(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet copy of the message log."""
    return spark.read.parquet(path)


def decode_messages(raw: DataFrame) -> DataFrame:
    """Keys and payloads as UTF-8 text, with topic, partition and offset kept.

    Ill-formed bytes become U+FFFD; null stays null and an empty payload
    gives ''.  A record is one row even when its payload holds newlines.
    """
    return raw.select(
        "topic",
        "partition",
        "offset",
        decode_utf8("key").alias("key"),
        decode_utf8("value").alias("value"),
    )


def message_payload(raw: DataFrame) -> DataFrame:
    """Only the decoded payload of each record, so counts pool over topics."""
    return raw.select(decode_utf8("value").alias("value"))


def subscribe(raw: DataFrame, topics: Iterable[str]) -> DataFrame:
    """Records of the given topics, all partitions and retained offsets.

    Names match exactly.  The list becomes an ``IN`` filter that Parquet
    scans push down, so unsubscribed row groups are skipped.
    """
    names = sorted(set(topics))
    return raw.where(F.col("topic").isin(names)) if names else raw.limit(0)
