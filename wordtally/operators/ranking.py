"""Dense 0-based positions in a global order, without one task holding every row.

``row_number()`` over a window with no partition moves all rows into one
task.  Here the rows are range-partitioned and sorted on the order
columns, so partition k holds the k-th slice of the order.  A row's
position is the row count of earlier partitions plus its place inside its
own partition.  The per-partition counts form a small table (one row per
partition).  The sorted rows are written once, so the ids and the counts
come from the same partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wordtally.operators.joins import settled


def with_position(df: DataFrame, order: list[str], name: str = "position", partitions: int | None = None) -> DataFrame:
    """Add ``name``: the row's 0-based place in ``order`` (ties must be broken by ``order``)."""
    n = partitions or max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), 1)
    ranked = settled(
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_rid", F.monotonically_increasing_id())
    )
    parts = ranked.groupBy("_pid").agg(F.min("_rid").alias("_first"), F.count("*").alias("_n"))
    w = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    before = parts.select("_pid", "_first", F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_before"))
    out = ranked.join(settled(before), "_pid").withColumn(
        name, (F.col("_before") + F.col("_rid") - F.col("_first")).cast("bigint")
    )
    return out.drop("_pid", "_rid", "_first", "_before")
