"""Consumer-group subscriptions: typed topic lists parsed into clean names."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wordtally.operators.joins import settled


def subscription_topics(subscriptions: DataFrame, log_topics: DataFrame | None = None) -> DataFrame:
    """One row per group and kept topic name.

    ``topics`` is split on ',', each item trimmed of spaces, empty items and
    repeats within a group dropped; case is kept.  ``position`` is the
    1-based order among kept items and ``threads`` the reader thread count
    (1 when unset or below 1).  ``known`` says whether ``log_topics`` (one
    column ``topic``) holds exactly that name.
    """
    items = subscriptions.select(
        "group_id",
        "num_threads",
        F.posexplode(F.split(F.coalesce("topics", F.lit("")), ",", -1)).alias("pos", "item"),
    ).select("group_id", "num_threads", "pos", F.trim(F.col("item")).alias("topic"))
    firsts = (
        items.where(F.col("topic") != "")
        .groupBy("group_id", "topic")
        .agg(F.min("pos").alias("pos"), F.first("num_threads").alias("num_threads"))
    )
    w = Window.partitionBy("group_id").orderBy("pos")
    out = firsts.select(
        "group_id",
        "topic",
        F.row_number().over(w).cast("int").alias("position"),
        F.when(F.col("num_threads") >= 1, F.col("num_threads")).otherwise(F.lit(1)).cast("int").alias(
            "threads"
        ),
    )
    if log_topics is None:
        return out.withColumn("known", F.lit(None).cast("boolean"))
    known = settled(log_topics.select("topic").distinct().withColumn("known", F.lit(True)))
    return out.join(known, "topic", "left").select(
        "group_id", "topic", "position", F.coalesce("known", F.lit(False)).alias("known"), "threads"
    )


def group_topics(subscriptions: DataFrame, group_id: str) -> list[str]:
    """The kept topic names of one group, in list order (a short config list)."""
    rows = (
        subscription_topics(subscriptions.where(F.col("group_id") == group_id))
        .orderBy("position")
        .select("topic")
        .collect()
    )
    return [r.topic for r in rows]


def log_topic_names(raw: DataFrame) -> DataFrame:
    """Distinct topic names that hold at least one record."""
    return raw.select("topic").distinct()
