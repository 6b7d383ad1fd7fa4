"""Word counts for each hour in which messages were produced, corrected as late messages arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wordtally.functions.text import decode_utf8
from wordtally.operators.counts import explode_words
from wordtally.sinks.batches import read_batches, write_batch
from wordtally.streaming.micro_batch import start_foreach_batch

COUNTS = "hour timestamp, word string, cnt bigint, cnt_in_time bigint, batch_id bigint"


class HourlyWordCount:
    """Streaming counts per hour and word, written to a folder.

    A record belongs to the hour of its producer time, or of its append time if the producer sent none.  However
    late it comes, its words are added to that hour; ``cnt_in_time`` has those that were appended before the hour's
    end.  Each batch writes the new counts of the hours and words that it touches.  No hour is ever closed, so the state
    keeps one row for each hour and word.
    """

    def __init__(self, spark: SparkSession, output_dir: str):
        self.spark, self.output_dir = spark, output_dir

    def start(self, records: DataFrame, checkpoint: str, interval: str | None = None) -> StreamingQuery:
        hour = F.date_trunc("hour", F.coalesce("timestamp", "append_time"))
        timed = records.select(hour.alias("hour"), "append_time", decode_utf8("value").alias("value"))
        in_time = F.col("append_time") < F.col("hour") + F.expr("interval 1 hour")
        words = explode_words(timed.withColumn("in_time", in_time), keep=["hour", "in_time"])
        counts = words.groupBy("hour", "word").agg(F.count("*").alias("cnt"), F.count_if("in_time").alias("cnt_in_time"))
        write = lambda df, batch_id: write_batch(df, self.output_dir, batch_id)
        return start_foreach_batch(counts, write, checkpoint, interval, output_mode="update")

    def counts(self) -> DataFrame:
        """The counts as they stand: they only grow, so the highest is the latest."""
        written = read_batches(self.spark, self.output_dir, COUNTS)
        return written.groupBy("hour", "word").agg(F.max("cnt").alias("cnt"), F.max("cnt_in_time").alias("cnt_in_time"))
