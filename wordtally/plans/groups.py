"""Consumer-group reads of the message log: subscription, resume and rate-capped batches.

A group reads every partition of its subscribed topics.  It starts each
partition at the position stored in the commit ledger, raised to the
partition's lowest retained offset, and cuts batches of at most C offsets
per partition.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtally.operators import batching, ledger
from wordtally.operators.subscriptions import group_topics, log_topic_names
from wordtally.operators.subscriptions import subscription_topics as _subscription_topics
from wordtally.plans import tables
from wordtally.session import new_run_folder
from wordtally.sinks.ledger_store import LedgerStore
from wordtally.sources.messages import subscribe

DEFAULT_CAP = batching.DEFAULT_CAP
DIRECT_GROUP = "wc-direct"
MULTI_GROUP = "wc-multi"
RUNNING_GROUP = "wc-running"


@dataclass
class GroupRead:
    """What one run of a group reads: its records, start positions and batches."""

    group_id: str
    topics: list[str]
    subscribed: DataFrame  # raw records of the subscribed topics
    positions: DataFrame  # topic, partition, next_offset (ledger, 0 when unset)
    starts: DataFrame  # topic, partition, start_offset, end_offset
    parsed_ledger: DataFrame
    cap: int

    def records(self) -> DataFrame:
        """Records at or after the start of each partition, with ``start_offset``."""
        return batching.records_from(self.subscribed, self.starts)

    def batched(self) -> DataFrame:
        """Records tagged with their rate-capped ``batch_id``."""
        return batching.with_batch_ids(self.records(), self.cap)

    def ranges(self) -> DataFrame:
        """Offset ranges of every partition for batches 0..last."""
        last = batching.last_batch_id(self.batched())
        return batching.offset_ranges(self.starts, last, self.cap)


def group_read_frames(
    raw: DataFrame, book: DataFrame, subscriptions: DataFrame, group_id: str, cap: int = DEFAULT_CAP
) -> GroupRead:
    """Resolve a group's topics, positions and start offsets from the given frames."""
    parsed = ledger.parse_offset_commits(book)
    topics = group_topics(subscriptions, group_id)
    sub = subscribe(raw, topics)
    extents = batching.partition_extents(sub)
    positions = ledger.load_offsets(parsed, group_id, extents)
    starts = batching.start_positions(extents, positions)
    return GroupRead(group_id, topics, sub, positions, starts, parsed, cap)


def group_read(
    spark: SparkSession,
    tables_dir: str,
    group_id: str,
    cap: int = DEFAULT_CAP,
    ledger_frame: DataFrame | None = None,
) -> GroupRead:
    """Resolve a group's read from the tables folder.

    ``ledger_frame`` replaces the stored ledger, for example by the stored
    ledger plus the commits of an earlier run.
    """
    book = ledger_frame if ledger_frame is not None else tables.commits(spark, tables_dir)
    return group_read_frames(
        tables.messages(spark, tables_dir), book, tables.subscriptions(spark, tables_dir), group_id, cap
    )


def subscription_topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each group's typed topic list as clean names, flagged when unknown to the log."""
    raw = tables.messages(spark, tables_dir)
    return _subscription_topics(tables.subscriptions(spark, tables_dir), log_topic_names(raw))


def topic_subscribe(spark: SparkSession, tables_dir: str, group_id: str = MULTI_GROUP) -> DataFrame:
    """Every record of the group's subscribed topics, unchanged."""
    topics = group_topics(tables.subscriptions(spark, tables_dir), group_id)
    return subscribe(tables.messages(spark, tables_dir), topics).select(
        "topic", "partition", "offset", "key", "value"
    )


def load_offsets(spark: SparkSession, tables_dir: str, group_id: str = DIRECT_GROUP) -> DataFrame:
    """The group's stored position for every partition; 0 where it has none."""
    return group_read(spark, tables_dir, group_id).positions


def resume_scan(spark: SparkSession, tables_dir: str, group_id: str = DIRECT_GROUP) -> DataFrame:
    """Records of each partition from the group's stored position on."""
    return group_read(spark, tables_dir, group_id).records().select(
        "topic", "partition", "offset", "key", "value"
    )


def rate_capped_batches(
    spark: SparkSession, tables_dir: str, group_id: str = DIRECT_GROUP, cap: int = DEFAULT_CAP
) -> DataFrame:
    """Each record the group reads, with its rate-capped batch id."""
    return group_read(spark, tables_dir, group_id, cap).batched().select(
        "topic", "partition", "offset", "batch_id"
    )


def offset_ranges(
    spark: SparkSession, tables_dir: str, group_id: str = DIRECT_GROUP, cap: int = DEFAULT_CAP
) -> DataFrame:
    """The half-open range every partition contributes to every batch."""
    return group_read(spark, tables_dir, group_id, cap).ranges()


def commit_offsets(
    spark: SparkSession, tables_dir: str, group_id: str = DIRECT_GROUP, cap: int = DEFAULT_CAP, store: LedgerStore | None = None
) -> DataFrame:
    """Append what a new run of the group commits, one row per batch and partition, and return these rows.

    They go to ``store``, by default a new one on top of the shared ledger.  Committing a batch again replaces
    its own rows only.
    """
    commits = tables.commits(spark, tables_dir)
    store = store or LedgerStore(spark, new_run_folder(spark, "ledger"), base=commits)
    read = group_read(spark, tables_dir, group_id, cap, ledger_frame=store.read())
    run_seq = ledger.next_run_seq(read.parsed_ledger, group_id)
    store.commit(ledger.ledger_rows(read.ranges(), group_id, run_seq))
    written = ledger.valid_commits(ledger.parse_offset_commits(store.own_commits()))
    return written.where(F.col("run_seq") == run_seq).select(
        "group_id", "run_seq", "batch_id", "topic", "partition", "next_offset"
    )


def kafka_start_options(
    read: GroupRead, bootstrap_servers: str, cap: int | None = DEFAULT_CAP, threads: int | None = None
) -> dict[str, str]:
    """Kafka source options for a group's run: its topics, stored start offsets and intake cap.

    Start offsets list every partition of the group's topics, from the
    group's start positions (one row per partition, a short list).  The
    Kafka source takes one total cap per trigger, so the per-partition
    cap is multiplied by the partition count.
    """
    from wordtally.sources.live import kafka_options, starting_offsets_json

    rows = read.starts.select("topic", "partition", "start_offset").collect()
    offsets = starting_offsets_json([(r.topic, r.partition, r.start_offset) for r in rows])
    total = cap * max(len(rows), 1) if cap else None
    return kafka_options(
        bootstrap_servers,
        read.topics,
        starting_offsets=offsets,
        max_offsets_per_trigger=total,
        group_id_prefix=read.group_id,
        min_partitions=threads,
    )


def subscription_kafka_options(
    spark: SparkSession, subscriptions: DataFrame, group_id: str, bootstrap_servers: str
) -> dict[str, str]:
    """Kafka options for a consumer-group subscription: its topics, newest offsets, thread count."""
    from wordtally.operators.subscriptions import subscription_topics as parse_topics
    from wordtally.sources.live import kafka_options

    rows = parse_topics(subscriptions.where(subscriptions.group_id == group_id)).orderBy("position").collect()
    threads = rows[0].threads if rows else 1
    return kafka_options(
        bootstrap_servers, [r.topic for r in rows], group_id_prefix=group_id, min_partitions=threads
    )
