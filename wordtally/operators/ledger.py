"""The commit ledger: stored read positions of consumer groups.

A ledger row records, for one batch of one run of a group, the next offset
to read in one partition, written as the text ``topic,partition,offset``.
Positions resolve by commit order (run_seq, then batch_id, then
committed_at, then commit_id), not by offset size, so a rewind wins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wordtally.functions.text import decode_utf8, token_count
from wordtally.operators.adjacent import DEFAULT_BUCKET, with_previous
from wordtally.operators.joins import settled
from wordtally.operators.ranking import with_position
from wordtally.operators.running import running_totals

LEDGER_COLUMNS = ["commit_id", "group_id", "run_seq", "batch_id", "committed_at", "entry"]
# A valid entry: non-empty topic without ',' or ' ', then ASCII-digit partition and offset.
ENTRY_PATTERN = r"^([^, ]+),([0-9]+),([0-9]+)\z"
COMMIT_ORDER = ["run_seq", "batch_id", "committed_at", "commit_id"]
POSITION_KEY = ["group_id", "topic", "partition"]


def parse_offset_commits(ledger: DataFrame) -> DataFrame:
    """One row per distinct commit_id with the entry parsed into typed columns.

    Shipping copies (same commit_id) count once.  Malformed entries get
    ``valid = false`` and null topic, partition and next_offset.
    """
    rows = ledger.dropDuplicates(["commit_id"])
    entry = F.coalesce(F.col("entry"), F.lit(""))
    matched = entry.rlike(ENTRY_PATTERN)
    topic = F.regexp_extract(entry, ENTRY_PATTERN, 1)
    part = F.regexp_extract(entry, ENTRY_PATTERN, 2).try_cast("int")
    off = F.regexp_extract(entry, ENTRY_PATTERN, 3).try_cast("bigint")
    valid = matched & part.isNotNull() & off.isNotNull()
    return rows.select(
        "commit_id",
        "group_id",
        "run_seq",
        "batch_id",
        "committed_at",
        F.when(valid, topic).alias("topic"),
        F.when(valid, part).alias("partition"),
        F.when(valid, off).alias("next_offset"),
        valid.alias("valid"),
    )


def valid_commits(parsed: DataFrame) -> DataFrame:
    """Only the well-formed ledger rows."""
    return parsed.where(F.col("valid"))


def latest_positions(valid: DataFrame) -> DataFrame:
    """Stored position per group, topic and partition: the latest commit wins.

    Columns: group_id, topic, partition, next_offset, committed_at.  Rows of
    a partition aggregate map-side, so its commit history never gathers in
    one place.
    """
    order = F.struct(*[F.col(c) for c in COMMIT_ORDER])
    return valid.groupBy(*POSITION_KEY).agg(
        F.max_by(F.struct("next_offset", "committed_at"), order).alias("last")
    ).select(*POSITION_KEY, "last.next_offset", "last.committed_at")


def load_offsets(parsed: DataFrame, group_id: str, partitions: DataFrame) -> DataFrame:
    """A group's read position for every partition.

    ``partitions`` lists ``topic, partition`` of the group's subscribed
    topics in the log; those without a commit start at 0.  Partitions the
    ledger names but the log lacks keep their stored position.
    """
    stored = latest_positions(valid_commits(parsed).where(F.col("group_id") == group_id)).select(
        "topic", "partition", "next_offset"
    )
    return (
        partitions.select("topic", "partition")
        .join(stored, ["topic", "partition"], "full")
        .select("topic", "partition", F.coalesce("next_offset", F.lit(0)).cast("bigint").alias("next_offset"))
    )


def consumer_lag(parsed: DataFrame, extents: DataFrame) -> DataFrame:
    """How far each group's stored position trails the end of each partition."""
    pos = latest_positions(valid_commits(parsed))
    ext = settled(extents.select("topic", "partition", "low_offset", "high_offset"))
    end = F.col("high_offset") + 1
    lag = end - F.greatest(F.col("next_offset"), F.col("low_offset"))
    return pos.join(ext, ["topic", "partition"], "inner").select(
        *POSITION_KEY,
        "next_offset",
        end.alias("end_offset"),
        F.greatest(lag, F.lit(0)).cast("bigint").alias("lag"),
    )


def lag_over_time(parsed: DataFrame, log: DataFrame) -> DataFrame:
    """How far the group trailed its partition's end right after each commit, by what had been stored until then.

    The log is cut into hours: the highest offset of all hours before comes from one row per hour, and only
    the commit's own hour is searched record by record.
    """
    place = ["topic", "partition", "hour"]
    commits = valid_commits(parsed).dropDuplicates(["commit_id"]).withColumn("hour", F.date_trunc("hour", "committed_at"))
    records = log.select("topic", "partition", "offset", "append_time", F.date_trunc("hour", "append_time").alias("hour"))
    hours = records.groupBy(*place).agg(F.max("offset").alias("high"), F.min("offset").alias("low"))
    asked = commits.select(*place, F.lit(None).cast("bigint").alias("high"), F.lit(None).cast("bigint").alias("low"))
    by_hour = Window.partitionBy("topic", "partition").orderBy("hour")
    hours = hours.unionByName(asked).groupBy(*place).agg(F.max("high").alias("high"), F.min("low").alias("low")).select(
        *place, F.max("high").over(by_hour.rowsBetween(Window.unboundedPreceding, -1)).alias("before"),
        F.min("low").over(Window.partitionBy("topic", "partition")).alias("low_offset"),
    )
    within = Window.partitionBy(*place).orderBy("at", F.col("commit_id").isNotNull()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = records.select(*place, "offset", F.col("append_time").alias("at"))
    both = rows.unionByName(commits.withColumn("at", F.col("committed_at")), allowMissingColumns=True)
    both = both.withColumn("high", F.max("offset").over(within)).where("commit_id is not null")
    end = F.coalesce(F.greatest("before", "high") + 1, F.col("low_offset"))
    return both.join(settled(hours), place).where("low_offset is not null").select(
        "commit_id", "group_id", "topic", "partition", "run_seq", "batch_id", "committed_at", "next_offset", end.alias("end_offset"),
        F.greatest(end - F.greatest("next_offset", "low_offset"), F.lit(0)).cast("bigint").alias("lag"),
    )


def _with_previous_commit(valid: DataFrame, keep_first: bool = False) -> DataFrame:
    """Valid commits with ``prev_next_offset`` from the commit before them in their partition.

    Commit order becomes a global position from a range-partitioned sort.
    The predecessor link is then cut into slices, so one partition's long
    commit history is not held by one task.
    """
    ranked = with_position(valid, [*POSITION_KEY, *COMMIT_ORDER], "_pos")
    return with_previous(
        ranked,
        POSITION_KEY,
        "_pos",
        ["commit_id", "run_seq", "batch_id", "next_offset"],
        keep_first=keep_first,
    )


def offset_rewinds(parsed: DataFrame) -> DataFrame:
    """Valid commits whose offset is lower than the previous valid commit's."""
    return (
        _with_previous_commit(valid_commits(parsed))
        .where(F.col("next_offset") < F.col("prev_next_offset"))
        .select(*POSITION_KEY, "commit_id", F.col("prev_next_offset").alias("previous_offset"), "next_offset")
    )


def replayed_batches(parsed: DataFrame) -> DataFrame:
    """Batches (group, run, batch) committed at more than one time."""
    return (
        parsed.groupBy("group_id", "run_seq", "batch_id")
        .agg(
            F.countDistinct("committed_at").alias("n_commits"),
            F.min("committed_at").alias("first_at"),
            F.max("committed_at").alias("last_at"),
        )
        .where(F.col("n_commits") > 1)
    )


def positions_as_of(parsed: DataFrame, as_of) -> DataFrame:
    """Each group's position per partition from commits made at or before ``as_of``."""
    return latest_positions(valid_commits(parsed).where(F.col("committed_at") <= F.lit(as_of)))


def expired_positions(parsed: DataFrame, extents: DataFrame) -> DataFrame:
    """Stored positions outside a partition's retained records.

    status is 'missing' (no records), 'below' (p < low) or 'above' (p > end).
    """
    pos = latest_positions(valid_commits(parsed))
    ext = settled(extents.select("topic", "partition", "low_offset", "high_offset"))
    j = pos.join(ext, ["topic", "partition"], "left")
    end = F.col("high_offset") + 1
    status = (
        F.when(F.col("low_offset").isNull(), "missing")
        .when(F.col("next_offset") < F.col("low_offset"), "below")
        .when(F.col("next_offset") > end, "above")
    )
    return j.select(
        *POSITION_KEY,
        "next_offset",
        "low_offset",
        end.alias("end_offset"),
        status.alias("status"),
    ).where(F.col("status").isNotNull())


def committed_ranges(parsed: DataFrame) -> DataFrame:
    """Each valid commit with the range it consumed: [previous commit's offset, its offset)."""
    return _with_previous_commit(valid_commits(parsed), keep_first=True).select(
        "group_id",
        "commit_id",
        "run_seq",
        "batch_id",
        "topic",
        "partition",
        F.col("prev_next_offset").alias("from_offset"),
        F.col("next_offset").alias("until_offset"),
    )


def repeated_reads(ranges: DataFrame, log: DataFrame) -> DataFrame:
    """Per group and partition: records read at all and more than once, the most reads of one, and the extra tokens.

    ``ranges`` has a row per commit with ``from_offset`` and ``until_offset``; null and empty ranges read nothing.
    Their ends cut a partition into stretches whose records were all read equally often.  What a stretch holds
    is the difference of two running totals, so no record is joined with the ranges that cover it.
    """
    place = ["topic", "partition"]
    read = ranges.where("from_offset < until_offset")
    ends = read.select(*POSITION_KEY, F.col("from_offset").alias("at"), F.lit(1).alias("times")).unionByName(
        read.select(*POSITION_KEY, F.col("until_offset").alias("at"), F.lit(-1).alias("times"))
    )
    ends = ends.groupBy(*POSITION_KEY, "at").agg(F.sum("times").alias("times"))
    # A record lies below every end that is higher than its offset.
    records = log.select(
        *place, (F.col("offset") + 1).alias("at"), F.lit(1).alias("n"), token_count(decode_utf8("value")).alias("n_tokens")
    )
    asked = ends.select(*place, "at").distinct().select("*", F.lit(0).alias("n"), F.lit(0).alias("n_tokens"), F.lit(True).alias("end"))
    below = records.unionByName(asked, allowMissingColumns=True)
    below = running_totals(below, place, "at", ["n", "n_tokens"], F.col("end").isNotNull())
    cuts = settled(running_totals(ends, POSITION_KEY, "at", ["times"]).join(below, [*place, "at"]))
    stretches = with_previous(cuts, POSITION_KEY, "at", ["times", "n", "n_tokens"])
    times, n = F.col("prev_times"), F.col("n") - F.col("prev_n")
    return stretches.where((times > 0) & (n > 0)).groupBy(*POSITION_KEY).agg(
        F.sum(n).alias("n_read"),
        F.sum(F.when(times > 1, n).otherwise(0)).alias("n_repeated"),
        F.max(times).alias("max_times"),
        F.sum((times - 1) * (F.col("n_tokens") - F.col("prev_n_tokens"))).alias("n_extra_tokens"),
    )


def read_times(commits: DataFrame, log: DataFrame, bucket: int = DEFAULT_BUCKET) -> DataFrame:
    """When each group had read each record: the earliest commit of a position above its offset, null if there is none.

    Columns: group_id, topic, partition, append_time, read_at; a row for every record in the partitions that a group
    has committed.  Offsets are cut into slices of ``bucket``.  Within one, the earliest commit so far is taken from the top
    down; commits in higher slices add one time for each slice, so no task holds a whole partition.
    """
    place = ["topic", "partition"]
    marks = commits.select(*POSITION_KEY, (F.col("next_offset") - 1).alias("offset"), F.col("committed_at").alias("at"))
    groups = settled(commits.select(*POSITION_KEY).distinct())
    records = log.select(*place, "offset", "append_time").join(groups, place)
    rows = records.unionByName(marks, allowMissingColumns=True).withColumn("_slice", F.expr(f"offset div {int(bucket)}"))
    higher = Window.partitionBy(*POSITION_KEY).orderBy(F.desc("_slice")).rowsBetween(Window.unboundedPreceding, -1)
    slices = rows.groupBy(*POSITION_KEY, "_slice").agg(F.min("at").alias("at"))
    above = slices.select(*POSITION_KEY, "_slice", F.min("at").over(higher).alias("above"))
    down = Window.partitionBy(*POSITION_KEY, "_slice").orderBy(F.desc("offset"))  # rows with equal offset count together
    timed = rows.withColumn("within", F.min("at").over(down)).where("at is null")
    return timed.join(above, [*POSITION_KEY, "_slice"]).select(*POSITION_KEY, "append_time", F.least("within", "above").alias("read_at"))


def consumption_delay(parsed: DataFrame, log: DataFrame) -> DataFrame:
    """Per group, topic and day of storage: records, unread ones, and how many seconds the others waited to be read.

    The median and the 95th percentile are exact: waits are counted by length, and running totals find the shortest one
    that enough records do not exceed.
    """
    keys = ["group_id", "topic", "day"]
    wait = F.unix_micros("read_at") - F.unix_micros("append_time")
    wait = F.when(wait < 0, 0).otherwise(wait)  # null where the record is unread
    waits = read_times(valid_commits(parsed), log).select("group_id", "topic", F.to_date("append_time").alias("day"), wait.alias("wait"))
    by_length = settled(waits.groupBy(*keys, "wait").agg(F.count("*").alias("n")))
    totals = by_length.groupBy(*keys).agg(
        F.sum("n").alias("n_records"), F.sum(F.when(F.col("wait").isNull(), F.col("n")).otherwise(0)).alias("n_unread"), F.max("wait").alias("longest"),
    )
    so_far = running_totals(by_length.where("wait is not null"), keys, "wait", ["n"], bucket=60_000_000)
    read = F.col("n_records") - F.col("n_unread")
    reached = lambda percent: F.min(F.when(100 * F.col("n") >= percent * read, F.col("wait")))
    found = so_far.join(totals, keys).groupBy(*keys).agg(reached(50).alias("median"), reached(95).alias("p95"))
    seconds = lambda name, into: (F.col(name) / 1_000_000).alias(into)
    return totals.join(found, keys, "left").select(
        *keys, "n_records", "n_unread", seconds("median", "median_s"), seconds("p95", "p95_s"), seconds("longest", "max_s")
    )


def group_progress(parsed: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Per group: runs, last run and batch, last commit time and ledger hygiene."""
    stats = parsed.groupBy("group_id").agg(
        F.countDistinct("run_seq").alias("n_runs"),
        F.max("run_seq").alias("last_run"),
        F.max(F.struct("run_seq", "batch_id")).getField("batch_id").alias("last_batch"),
        F.max("committed_at").alias("last_commit_at"),
        F.count("*").alias("n_entries"),
        F.sum(F.when(~F.col("valid"), 1).otherwise(0)).alias("n_invalid"),
        F.countDistinct(
            F.when(F.col("valid"), F.struct("topic", "partition"))
        ).alias("n_partitions"),
    )
    groups = subscriptions.select("group_id").union(parsed.select("group_id")).distinct()
    return groups.join(stats, "group_id", "left").select(
        "group_id",
        F.coalesce("n_runs", F.lit(0)).cast("bigint").alias("n_runs"),
        F.col("last_run").cast("bigint"),
        F.col("last_batch").cast("bigint"),
        "last_commit_at",
        F.coalesce("n_entries", F.lit(0)).cast("bigint").alias("n_entries"),
        F.coalesce("n_invalid", F.lit(0)).cast("bigint").alias("n_invalid"),
        F.coalesce("n_partitions", F.lit(0)).cast("bigint").alias("n_partitions"),
    )


def ledger_rows(ranges: DataFrame, group_id: str, run_seq: int) -> DataFrame:
    """The typed rows a run commits: one per batch and partition, next_offset = until."""
    return ranges.select(
        F.lit(group_id).alias("group_id"),
        F.lit(int(run_seq)).cast("bigint").alias("run_seq"),
        F.col("batch_id").cast("bigint"),
        "topic",
        F.col("partition").cast("int"),
        F.col("until_offset").cast("bigint").alias("next_offset"),
    )


def next_run_seq(parsed: DataFrame, group_id: str) -> int:
    """The group's highest run_seq plus one, or 1 for a new group."""
    top = parsed.where(F.col("group_id") == group_id).agg(F.max("run_seq")).first()[0]
    return 1 if top is None else int(top) + 1


def entry_text(topic, partition, next_offset):
    """The ``topic,partition,offset`` text of a ledger entry."""
    return F.concat_ws(",", topic, partition.cast("string"), next_offset.cast("string"))


def commit_records(rows: DataFrame, committed_at) -> DataFrame:
    """Typed commit rows in the ledger's storage shape, with stable commit ids.

    The id hashes group, run, batch, topic and partition, so a replayed
    batch writes identical rows.
    """
    cid = F.xxhash64("group_id", "run_seq", "batch_id", "topic", "partition").bitwiseAND(
        F.lit(0x7FFFFFFFFFFFFFFF)
    )
    return rows.select(
        cid.alias("commit_id"),
        "group_id",
        "run_seq",
        "batch_id",
        F.lit(committed_at).cast("timestamp").alias("committed_at"),
        entry_text(F.col("topic"), F.col("partition"), F.col("next_offset")).alias("entry"),
    )
