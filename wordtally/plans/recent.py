"""The most frequent words of the last minutes, for every minute of a line stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wordtally.operators.counts import explode_words
from wordtally.sinks.batches import read_batches, write_batch
from wordtally.streaming.micro_batch import start_foreach_batch

COUNTS = "minute timestamp, word string, cnt bigint, batch_id bigint"


class RecentTopWords:
    """Counts the words of every minute while lines arrive, and ranks them over overlapping windows.

    Only minutes are counted in the stream, so a line counts once and not once for each window that it lies in.
    Minutes that ended longer ago than ``patience`` leave the state; lines for them would be dropped.
    """

    def __init__(self, spark: SparkSession, output_dir: str, minutes: int = 10, k: int = 10, patience: str = "1 hour"):
        self.spark, self.output_dir, self.minutes, self.k, self.patience = spark, output_dir, minutes, k, patience

    def start(self, lines: DataFrame, checkpoint: str, interval: str | None = "1 minute") -> StreamingQuery:
        """``lines`` needs ``received_at`` and ``value``.  The query runs until stopped, or with no interval to the end of its input."""
        words = explode_words(lines.withWatermark("received_at", self.patience), keep=["received_at"])
        counts = words.groupBy(F.window("received_at", "1 minute"), "word").agg(F.count("*").alias("cnt"))
        counts = counts.select(F.col("window.start").alias("minute"), "word", "cnt")
        write = lambda df, batch_id: write_batch(df, self.output_dir, batch_id)
        return start_foreach_batch(counts, write, checkpoint, interval, output_mode="update")

    def top(self) -> DataFrame:
        """For each whole minute, the k most frequent words of the minutes before it: window_end, rank, word, cnt."""
        counts = read_batches(self.spark, self.output_dir, COUNTS).groupBy("minute", "word").agg(F.max("cnt").alias("cnt"))
        later = F.explode(F.sequence(F.lit(1), F.lit(self.minutes)))
        ends = counts.withColumn("later", later).withColumn("window_end", F.timestamp_seconds(F.unix_seconds("minute") + 60 * F.col("later")))
        sums = ends.groupBy("window_end", "word").agg(F.sum("cnt").alias("cnt"))
        rank = F.row_number().over(Window.partitionBy("window_end").orderBy(F.desc("cnt"), "word")).alias("rank")
        return sums.select("window_end", rank, "word", "cnt").where(F.col("rank") <= self.k)
