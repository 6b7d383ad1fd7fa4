"""Audits and views of the commit ledger."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtally.operators import batching, ledger
from wordtally.operators.joins import settled
from wordtally.plans import tables
from wordtally.session import checkpoint_root, new_run_folder
from wordtally.sinks.positions import PositionsTable

DEFAULT_AS_OF = dt.datetime(2026, 3, 5, 12, 0, 0, tzinfo=dt.timezone.utc)


def _parsed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ledger.parse_offset_commits(tables.commits(spark, tables_dir))


def malformed_entries(book: DataFrame) -> DataFrame:
    """Ledger rows whose entry is not a valid ``topic,partition,offset``, once per commit_id."""
    parsed = ledger.parse_offset_commits(book).where(~F.col("valid")).select("commit_id")
    return book.dropDuplicates(["commit_id"]).join(parsed, "commit_id", "left_semi").select(
        "commit_id", "group_id", "run_seq", "batch_id", "committed_at", "entry"
    )


def quarantine_malformed(book: DataFrame, path: str) -> None:
    """Write the malformed entries, with their commit ids, to a new quarantine folder."""
    malformed_entries(book).write.mode("errorifexists").parquet(path)


def parse_offset_commits(spark: SparkSession, tables_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """The ledger with typed entries, one row per commit_id; malformed ones quarantined."""
    book = tables.commits(spark, tables_dir)
    quarantine_malformed(book, quarantine_path or new_run_folder(spark, "ledger-quarantine"))
    return ledger.parse_offset_commits(book)


def consumer_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each group trails the end of each partition it committed."""
    extents = batching.partition_extents(tables.messages(spark, tables_dir))
    return ledger.consumer_lag(_parsed(spark, tables_dir), extents)


def topic_lag_over_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each group trailed the end of each partition after every commit."""
    return ledger.lag_over_time(_parsed(spark, tables_dir), tables.messages(spark, tables_dir))


def offset_rewinds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Commits that moved a position backwards."""
    return ledger.offset_rewinds(_parsed(spark, tables_dir))


def replayed_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batches committed more than once."""
    return ledger.replayed_batches(_parsed(spark, tables_dir))


def positions_as_of(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Where each group stood at a past time."""
    return ledger.positions_as_of(_parsed(spark, tables_dir), as_of)


def expired_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored positions a resume could not use, because they lie outside retained records."""
    extents = batching.partition_extents(tables.messages(spark, tables_dir))
    return ledger.expired_positions(_parsed(spark, tables_dir), extents)


def committed_batch_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The range each commit consumed and how many records lay in it.

    The ranges (one row per commit) feed three parts of the count, so they
    are checkpointed once to the shared checkpoint folder instead of being
    recomputed.
    """
    checkpoint_root(spark)
    ranges = ledger.committed_ranges(_parsed(spark, tables_dir)).checkpoint(eager=True)
    counted = batching.records_in_ranges(tables.messages(spark, tables_dir), ranges)
    return counted.select(
        "group_id", "commit_id", "run_seq", "batch_id", "topic", "partition",
        "from_offset", "until_offset", "n_records",
    )


def repeated_reads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many records each group consumed more than once after rewinds, and the tokens that added to its counts."""
    ranges = settled(ledger.committed_ranges(_parsed(spark, tables_dir)))
    return ledger.repeated_reads(ranges, tables.messages(spark, tables_dir))


def consumption_delay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long messages waited until each group had committed them as read, per topic and day."""
    return ledger.consumption_delay(_parsed(spark, tables_dir), tables.messages(spark, tables_dir))


def group_progress(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per group: runs, last batch, last commit and ledger hygiene."""
    return ledger.group_progress(_parsed(spark, tables_dir), tables.subscriptions(spark, tables_dir))


def positions_snapshot_merge(spark: SparkSession, tables_dir: str, table_path: str | None = None) -> DataFrame:
    """A positions table upserted from the ledger, commit by commit.

    The merge keeps, per key, the row latest in commit order.  That is
    associative and idempotent, so applying the whole ledger at once equals
    applying it batch by batch.  Applying the last batch again is a no-op.
    """
    table = PositionsTable(spark, table_path or new_run_folder(spark, "positions"))
    valid = ledger.valid_commits(_parsed(spark, tables_dir))
    table.apply(valid)
    last = valid.agg(F.max(F.struct("group_id", "run_seq", "batch_id")).alias("m")).first().m
    if last is not None:
        table.apply(
            valid.where(
                (F.col("group_id") == last.group_id)
                & (F.col("run_seq") == last.run_seq)
                & (F.col("batch_id") == last.batch_id)
            )
        )
    return table.read().select("group_id", "topic", "partition", "next_offset", "committed_at")
