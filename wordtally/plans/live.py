"""Word counts over a live message log, batch by batch as records arrive.

``LiveRunningWordCount`` is the streaming job: one query that saves running totals and read positions in one write.
``live_batch_ranges`` works out the same batches from a stored log and its ledger.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wordtally.functions.text import decode_utf8, token_count
from wordtally.operators import counts, ledger
from wordtally.operators.batching import DEFAULT_CAP, PARTITION_KEY
from wordtally.operators.joins import settled
from wordtally.operators.live_batches import INTERVAL_S, live_ranges, with_batch_time
from wordtally.plans import groups
from wordtally.sinks.batches import read_batches, write_batch
from wordtally.sinks.ledger_store import LedgerStore
from wordtally.sinks.saved_state import SavedState
from wordtally.streaming.micro_batch import PersistedBatch, start_foreach_batch

RANGES = (
    "batch_time timestamp, topic string, partition int, from_offset bigint, until_offset bigint, "
    "n_records bigint, n_tokens bigint, run_seq bigint, batch_id bigint"
)
TOTALS = "batch_time timestamp, word string, cnt bigint, run_seq bigint, batch_id bigint"


def live_batch_ranges(
    spark: SparkSession, tables_dir: str, group_id: str = groups.DIRECT_GROUP, cap: int = DEFAULT_CAP, interval_s: int = INTERVAL_S
) -> DataFrame:
    """What each batch of a group resumed from its ledger reads: offset range, records and tokens per partition."""
    read = groups.group_read(spark, tables_dir, group_id, cap)
    records = read.subscribed.select(*PARTITION_KEY, "offset", "append_time", decode_utf8("value").alias("value"))
    ranges = settled(live_ranges(records, settled(read.starts), cap, interval_s))
    return with_sizes(ranges, with_batch_time(records, ranges, cap))


def with_sizes(ranges: DataFrame, timed: DataFrame) -> DataFrame:
    """Add how many records and tokens each range holds, 0 where it lies in a gap."""
    sizes = timed.groupBy("batch_time", *PARTITION_KEY).agg(
        F.count("*").alias("n_records"), F.sum(token_count("value")).cast("bigint").alias("n_tokens")
    )
    return ranges.join(sizes, ["batch_time", *PARTITION_KEY], "left").fillna(0, ["n_records", "n_tokens"])


def running_state(spark: SparkSession, path: str) -> SavedState:
    """Word totals and read positions of a running word count; both only grow, so the highest value counts."""
    highest = lambda rows: rows.groupBy("word", *PARTITION_KEY).agg(F.max("cnt").alias("cnt"), F.max("next_offset").alias("next_offset"))
    return SavedState(spark, path, "word string, topic string, partition int, cnt bigint, next_offset bigint", highest)


class LiveRunningWordCount:
    """Running word totals of a group, in step with its read positions after a stop at any moment.

    Each trigger takes the records that the source hands over, from the saved positions on.  It writes the totals
    after every batch time among them, then saves totals and positions in one write, then appends the positions to the
    ledger.  A trigger that runs again starts from what was saved before it and writes the same once more.  A new run, on a
    new checkpoint, goes on from the saved positions, whatever earlier records the source hands over again.

    ``after`` is called with the name of each finished step (outputs, state, ledger) and the batch id.
    """

    def __init__(
        self, store: LedgerStore, state: SavedState, output_dir: str, group_id: str, run_seq: int, starts: DataFrame,
        cap: int = DEFAULT_CAP, interval_s: int = INTERVAL_S, preview: int = 10, after: Callable[[str, int], None] = lambda step, batch_id: None,
    ):
        self.store, self.state, self.output_dir = store, state, output_dir.rstrip("/")
        self.group_id, self.run_seq, self.starts = group_id, int(run_seq), starts.select(*PARTITION_KEY, "start_offset")
        self.cap, self.interval_s, self.preview, self.after = cap, interval_s, preview, after

    def process(self, df: DataFrame, batch_id: int) -> None:
        run, known = self.run_seq, self.state.read((self.run_seq, batch_id))
        totals = known.where("word is not null").select("word", F.col("cnt").alias("before"))
        saved = known.where("word is null").select(*PARTITION_KEY, F.col("next_offset").alias("saved"))
        at = F.coalesce("saved", "start_offset").alias("start_offset")
        positions = settled(self.starts.join(saved, PARTITION_KEY, "full").select(*PARTITION_KEY, at))
        with PersistedBatch(df.select(*PARTITION_KEY, "offset", "append_time", decode_utf8("value").alias("value"))) as records:
            ranges = settled(live_ranges(records, positions, self.cap, self.interval_s))
            timed = with_batch_time(records, ranges, self.cap)
            write_batch(with_sizes(ranges, timed), f"{self.output_dir}/ranges", batch_id, run)
            so_far = Window.partitionBy("word").orderBy("batch_time")
            fresh = counts.count_words(timed, by=["batch_time"]).withColumn("cnt", F.sum("cnt").over(so_far))
            before = F.coalesce(F.col("before"), F.lit(0))
            fresh = fresh.join(totals, "word", "left").select("batch_time", "word", (F.col("cnt") + before).alias("cnt"))
            write_batch(fresh, f"{self.output_dir}/totals", batch_id, run)
        self.after("outputs", batch_id)
        changed = self.totals(f"run_seq = {run} and batch_id = {batch_id}").groupBy("word").agg(F.max("cnt").alias("cnt"))
        ends = ranges.groupBy(*PARTITION_KEY).agg(F.max("until_offset").alias("until_offset"))
        ends = settled(positions.join(ends, PARTITION_KEY, "left").select(*PARTITION_KEY, F.coalesce("until_offset", "start_offset").alias("until_offset")))
        self.state.save(run, batch_id, changed.unionByName(ends.withColumnRenamed("until_offset", "next_offset"), allowMissingColumns=True))
        self.after("state", batch_id)
        rows = ledger.ledger_rows(ends.withColumn("batch_id", F.lit(batch_id).cast("bigint")), self.group_id, run)
        self.store.commit(rows, dt.datetime.now(dt.timezone.utc))
        self._show(batch_id)
        self.after("ledger", batch_id)

    def _show(self, batch_id: int) -> None:
        """Print how far each partition was read, and the highest totals of all known words."""
        ranges = self.ranges(f"run_seq = {self.run_seq} and batch_id = {batch_id}")
        for r in ranges.groupBy(*PARTITION_KEY).agg(F.min("from_offset").alias("a"), F.max("until_offset").alias("b"), F.sum("n_records").alias("n")).collect():
            print(f"{self.group_id} batch {batch_id}: {r.topic} {r.partition} [{r.a}, {r.b}), {r.n} records")
        for r in self.state.read().where("word is not null").orderBy(F.desc("cnt"), "word").limit(self.preview).collect():
            print(f"({r.word},{r.cnt})")

    def start(self, records: DataFrame, checkpoint: str, interval: str | None = None) -> StreamingQuery:
        return start_foreach_batch(records, self.process, checkpoint, interval)

    def totals(self, where: str = "true") -> DataFrame:
        """Totals after each batch time, for the words that occurred in it: batch_time, word, cnt."""
        return read_batches(self.store.spark, f"{self.output_dir}/totals", TOTALS).where(where).select("batch_time", "word", "cnt")

    def ranges(self, where: str = "true") -> DataFrame:
        """What each batch time read of each partition: offsets, records and tokens."""
        return read_batches(self.store.spark, f"{self.output_dir}/ranges", RANGES).where(where).select(
            "batch_time", *PARTITION_KEY, "from_offset", "until_offset", "n_records", "n_tokens"
        )
