"""Sessions of each sender in a message log, corrected by records that arrive late."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wordtally.functions.text import decode_utf8, token_count
from wordtally.sinks.saved_state import SavedState
from wordtally.streaming.micro_batch import start_foreach_batch

SESSIONS = "key binary, session_start timestamp, session_end timestamp, n_records bigint, n_tokens bigint"
GAP_S = 30 * 60


def joined(parts: DataFrame, gap_s: int = GAP_S) -> DataFrame:
    """Join parts of sessions that overlap or follow each other by at most the gap."""
    order = Window.partitionBy("key").orderBy("session_start", "session_end")
    before = F.max("session_end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.unix_micros("session_start") - F.unix_micros(before) > gap_s * 1_000_000
    numbered = parts.withColumn("apart", apart.cast("int")).withColumn("session", F.coalesce(F.sum("apart").over(order), F.lit(0)))
    return numbered.groupBy("key", "session").agg(
        F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"),
        F.sum("n_records").alias("n_records"), F.sum("n_tokens").alias("n_tokens"),
    ).drop("session")


class SenderSessions:
    """Streaming sessions: a sender's record joins the one before it if it follows by at most the gap.

    A sender is a record's key, compared as bytes; records without one are left out.  A record's time is its producer
    time, or its append time if the producer sent none.  Each batch saves the parts of sessions that it holds, and parts
    join whenever the table is read.  So a late record extends its session or joins two, and the order of reading does not
    matter.  Records of a sender in the same stretch of one gap's length always belong together.  They are added up before
    anything moves, and the busiest sender has one row for each such stretch.
    """

    def __init__(self, spark: SparkSession, folder: str, gap_s: int = GAP_S):
        self.gap_s = gap_s
        self.state = SavedState(spark, folder, SESSIONS, lambda parts: joined(parts, gap_s))

    def process(self, df: DataFrame, batch_id: int) -> None:
        at = F.coalesce("timestamp", "append_time")
        records = df.where("key is not null").select("key", at.alias("at"), token_count(decode_utf8("value")).alias("n"))
        micros = F.unix_micros("at")
        stretch = (micros - F.pmod(micros, F.lit(self.gap_s * 1_000_000))).alias("stretch")
        parts = records.groupBy("key", stretch).agg(
            F.min("at").alias("session_start"), F.max("at").alias("session_end"),
            F.count("*").alias("n_records"), F.sum("n").alias("n_tokens"),
        )
        self.state.save(0, batch_id, parts.drop("stretch"))

    def start(self, records: DataFrame, checkpoint: str, interval: str | None = None) -> StreamingQuery:
        """Restarted on its checkpoint and folder, the job goes on where it stopped."""
        return start_foreach_batch(records, self.process, checkpoint, interval)

    def sessions(self) -> DataFrame:
        """All sessions as they stand: key, session_start, session_end, n_records, n_tokens."""
        return self.state.read().select("key", "session_start", "session_end", "n_records", "n_tokens")
