"""Batches of a live log: at every tick a reader takes what has arrived, up to a cap for each partition.

With ticks numbered k and A(k) the end of what had arrived by then, a reader gets to
U(k) = min(A(k), U(k - 1) + cap).  So U(k) - k * cap is a running minimum of A(k) - k * cap, and no tick has to
wait for the one before.  Ticks at which nothing arrives only matter while a backlog is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wordtally.operators.batching import DEFAULT_CAP, PARTITION_KEY

INTERVAL_S = 5


def live_ranges(records: DataFrame, starts: DataFrame, cap: int = DEFAULT_CAP, interval_s: int = INTERVAL_S) -> DataFrame:
    """The offsets that each batch takes: batch_time, topic, partition, from_offset, until_offset, where it takes any.

    Ticks are multiples of the interval since 1970.  A batch sees the records appended before its tick.  ``starts`` has
    the ``start_offset`` of every partition to read; records below it are left out.
    """
    tick = F.expr(f"unix_micros(append_time) div {interval_s * 1_000_000} + 1")
    read = records.select(*PARTITION_KEY, "offset", tick.alias("tick")).join(starts.select(*PARTITION_KEY, "start_offset"), PARTITION_KEY)
    arrivals = read.where("offset >= start_offset").groupBy(*PARTITION_KEY, "start_offset", "tick").agg((F.max("offset") + 1).alias("arrived"))
    order = Window.partitionBy(*PARTITION_KEY).orderBy("tick")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    arrivals = arrivals.withColumn("arrived", F.max("arrived").over(so_far)).withColumn("next_tick", F.lead("tick").over(order))
    # How far behind the cap's pace a reader is right before this tick, and at it.
    waiting = F.coalesce(F.lag("arrived").over(order), "start_offset") - (F.col("tick") - 1) * cap
    arrivals = arrivals.withColumn("waiting", waiting)
    pace = F.min(F.least(F.col("waiting"), F.col("arrived") - F.col("tick") * cap)).over(earlier)
    arrivals = arrivals.withColumn("begin", (F.col("tick") - 1) * cap + F.least("waiting", pace))
    batches = F.least(F.ceil((F.col("arrived") - F.col("begin")) / cap), F.col("next_tick") - F.col("tick"))
    steps = arrivals.withColumn("batches", batches).where("batches > 0").withColumn("step", F.explode(F.sequence(F.lit(0), F.col("batches") - 1)))
    begin = F.col("begin") + F.col("step") * cap
    return steps.select(
        F.timestamp_seconds((F.col("tick") + F.col("step")) * interval_s).alias("batch_time"), *PARTITION_KEY,
        begin.cast("bigint").alias("from_offset"), F.least(begin + cap, F.col("arrived")).cast("bigint").alias("until_offset"),
    )


def with_batch_time(records: DataFrame, ranges: DataFrame, cap: int = DEFAULT_CAP) -> DataFrame:
    """The records that lie in a range, with its batch_time.

    Both are cut into buckets of ``cap`` offsets, so that a hot partition is spread over many tasks; no record is
    compared with more than the range before it.
    """
    bucket = lambda offset: F.floor(F.col(offset) / cap).cast("bigint")
    marks = ranges.withColumn("until_offset", F.col("until_offset") - 1)
    marks = marks.withColumn("bucket", F.explode(F.sequence(bucket("from_offset"), bucket("until_offset"))))
    marks = marks.select(
        *PARTITION_KEY, "bucket", F.greatest(F.col("from_offset"), F.col("bucket") * cap).alias("offset"),
        F.struct("batch_time", F.col("until_offset").alias("last")).alias("range"), F.lit(False).alias("is_record"),
    )
    rows = records.withColumn("bucket", bucket("offset")).withColumn("is_record", F.lit(True))
    order = Window.partitionBy(*PARTITION_KEY, "bucket").orderBy("offset", "is_record")
    both = rows.unionByName(marks, allowMissingColumns=True).withColumn("range", F.last("range", ignorenulls=True).over(order))
    return both.where(F.col("is_record") & (F.col("offset") <= F.col("range.last"))).select(*records.columns, "range.batch_time")
