"""Partition extents, rate-capped batches and their offset ranges.

A reader capped at C offsets per partition per batch cuts each partition
side by side: batch b covers offsets [s + b*C, s + (b+1)*C) of every
partition, where s is the partition's start.  Offsets are counted, not
records, so gaps count toward the cap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wordtally.operators.joins import settled

DEFAULT_CAP = 15_000  # 3,000 records per second per partition over a 5 s batch
PARTITION_KEY = ["topic", "partition"]


def partition_extents(raw: DataFrame) -> DataFrame:
    """One row per topic and partition with records.

    Columns: low_offset, high_offset, n_records, n_missing (offsets in the
    range without a record), first_append, last_append.  Only the offset
    and time columns are read; partial aggregation keeps hot partitions
    from reaching one task as rows.
    """
    agg = raw.groupBy(*PARTITION_KEY).agg(
        F.min("offset").alias("low_offset"),
        F.max("offset").alias("high_offset"),
        F.count("*").alias("n_records"),
        F.min("append_time").alias("first_append"),
        F.max("append_time").alias("last_append"),
    )
    return agg.select(
        *PARTITION_KEY,
        "low_offset",
        "high_offset",
        "n_records",
        (F.col("high_offset") - F.col("low_offset") + 1 - F.col("n_records")).alias(
            "n_missing"
        ),
        "first_append",
        "last_append",
    )


def lowest_offsets(raw: DataFrame) -> DataFrame:
    """``topic, partition, start_offset``: each partition read from its lowest offset."""
    return raw.groupBy(*PARTITION_KEY).agg(F.min("offset").alias("start_offset"))


def start_positions(extents: DataFrame, positions: DataFrame | None) -> DataFrame:
    """Where a reader starts each partition: its stored position, raised to
    the partition's lowest offset.

    ``extents`` lists the partitions to read (``topic, partition,
    low_offset, high_offset``); ``positions`` holds ``topic, partition,
    next_offset`` and may miss partitions, which start at 0.  Returns
    ``topic, partition, start_offset, end_offset`` with end = highest + 1.
    """
    base = extents.select(
        *PARTITION_KEY, "low_offset", (F.col("high_offset") + 1).alias("end_offset")
    )
    if positions is not None:
        base = base.join(
            positions.select(*PARTITION_KEY, "next_offset"), PARTITION_KEY, "left"
        )
        stored = F.coalesce(F.col("next_offset"), F.lit(0))
    else:
        stored = F.lit(0)
    return base.select(
        *PARTITION_KEY,
        F.greatest(stored, F.col("low_offset")).cast("bigint").alias("start_offset"),
        F.col("end_offset").cast("bigint"),
    )


def records_from(raw: DataFrame, starts: DataFrame) -> DataFrame:
    """Records at or after each partition's ``start_offset``, with that column.

    Partitions absent from ``starts`` are not read.  ``starts`` has one row
    per partition and is written first, so that Spark knows its size.
    """
    small = settled(starts.select(*PARTITION_KEY, "start_offset"))
    return raw.join(small, PARTITION_KEY, "inner").where(
        F.col("offset") >= F.col("start_offset")
    )


def with_batch_ids(records: DataFrame, cap: int = DEFAULT_CAP) -> DataFrame:
    """Add ``batch_id = (offset - start_offset) div cap`` (exact integer division)."""
    if cap <= 0:
        raise ValueError("cap must be positive")
    return records.withColumn(
        "batch_id",
        F.expr(f"(offset - start_offset) div {int(cap)}").cast("bigint"),
    )


def rate_capped_batches(raw: DataFrame, starts: DataFrame, cap: int = DEFAULT_CAP) -> DataFrame:
    """Every record read from ``starts``, tagged with its rate-capped batch."""
    return with_batch_ids(records_from(raw, starts), cap)


def offset_ranges(starts: DataFrame, last_batch_id: int | None, cap: int = DEFAULT_CAP) -> DataFrame:
    """The half-open range each partition contributes to batches 0..last_batch_id.

    ``starts`` has ``topic, partition, start_offset, end_offset``.  Batch b
    of a partition covers [min(s + b*C, h), min(s + (b+1)*C, h)) when s < h,
    and the empty range [s, s) otherwise; the ranges tile [s, h).  Rows are
    generated per partition from the batch count alone, with no join.
    """
    if last_batch_id is None or last_batch_id < 0:
        return starts.sparkSession.createDataFrame(
            [], "batch_id bigint, topic string, partition int, from_offset bigint, until_offset bigint"
        )
    s = F.col("start_offset")
    h = F.greatest(F.col("end_offset"), s)
    b = F.col("batch_id")
    return (
        starts.select(
            *PARTITION_KEY,
            "start_offset",
            "end_offset",
            F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(int(last_batch_id)).cast("bigint"))).alias(
                "batch_id"
            ),
        )
        .select(
            "batch_id",
            *PARTITION_KEY,
            F.least(s + b * cap, h).alias("from_offset"),
            F.least(s + (b + 1) * cap, h).alias("until_offset"),
        )
    )


def last_batch_id(batched: DataFrame) -> int | None:
    """Highest batch id of a batched frame, or None when it is empty (one scalar)."""
    return batched.agg(F.max("batch_id")).first()[0]


RANK_BUCKET = 1 << 16  # offsets per bucket when counting records below an offset


def records_below(raw: DataFrame, points: DataFrame, bucket: int = RANK_BUCKET) -> DataFrame:
    """For each ``topic, partition, x``: how many records have offset < x.

    Whole buckets of offsets below x come from a running sum over
    per-bucket counts.  A bucket holds at most ``bucket`` records, so a hot
    partition is spread over many rows.  The records of x's own bucket are
    counted by joining the points, written first so that their size is known,
    with the log.  The log is scanned for three narrow columns and never shuffled.
    """
    log = raw.select("topic", "partition", "offset", F.expr(f"offset div {bucket}").alias("bucket"))
    per_bucket = log.groupBy("topic", "partition", "bucket").agg(F.count("*").alias("n"))
    pts = (
        points.select("topic", "partition", "x")
        .where(F.col("x").isNotNull())
        .distinct()
        .withColumn("bucket", F.expr(f"x div {bucket}"))
    )
    marks = per_bucket.select(
        "topic", "partition", "bucket", "n", F.lit(None).cast("bigint").alias("x"), F.lit(1).alias("kind")
    ).unionByName(
        pts.select("topic", "partition", "bucket", F.lit(0).cast("bigint").alias("n"), "x", F.lit(0).alias("kind"))
    )
    w = Window.partitionBy("topic", "partition").orderBy("bucket", "kind", "x").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full = (
        marks.withColumn("below", F.sum("n").over(w))
        .where(F.col("kind") == 0)
        .select("topic", "partition", "x", "bucket", "below")
    )
    small = settled(pts)
    partial = (
        log.join(small, ["topic", "partition", "bucket"], "inner")
        .where(F.col("offset") < F.col("x"))
        .groupBy("topic", "partition", "x")
        .agg(F.count("*").alias("in_bucket"))
    )
    return full.join(partial, ["topic", "partition", "x"], "left").select(
        "topic",
        "partition",
        "x",
        (F.col("below") + F.coalesce("in_bucket", F.lit(0))).cast("bigint").alias("n_below"),
    )


def records_in_ranges(raw: DataFrame, ranges: DataFrame) -> DataFrame:
    """Add ``n_records``, the records with from_offset <= offset < until_offset.

    0 when from_offset is null or the range is empty.
    """
    points = ranges.select("topic", "partition", F.col("from_offset").alias("x")).unionByName(
        ranges.select("topic", "partition", F.col("until_offset").alias("x"))
    )
    below = records_below(raw, points)
    lo = below.select("topic", "partition", F.col("x").alias("from_offset"), F.col("n_below").alias("lo"))
    hi = below.select("topic", "partition", F.col("x").alias("until_offset"), F.col("n_below").alias("hi"))
    out = ranges.join(lo, ["topic", "partition", "from_offset"], "left").join(
        hi, ["topic", "partition", "until_offset"], "left"
    )
    n = F.when(
        F.col("from_offset").isNotNull() & (F.col("until_offset") > F.col("from_offset")),
        F.coalesce("hi", F.lit(0)) - F.coalesce("lo", F.lit(0)),
    ).otherwise(F.lit(0))
    return out.withColumn("n_records", n.cast("bigint")).drop("lo", "hi")
