"""Batch jobs over the message log: decoding, tokens, counts and batch views.

Batches here are the rate-capped batches of a reader that starts every
partition at its lowest retained offset: batch_id = (offset - s) div C.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wordtally.functions.text import decode_utf8
from wordtally.operators import audit, batching, counts, sketches
from wordtally.operators.fold import keyed_fold
from wordtally.plans import tables
from wordtally.session import new_run_folder
from wordtally.sources.messages import decode_messages as _decode
from wordtally.sources.messages import message_payload as _payload

DEFAULT_CAP = batching.DEFAULT_CAP


def _payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return counts.spread(_payload(tables.messages(spark, tables_dir)))


def log_batches(spark: SparkSession, tables_dir: str, cap: int = DEFAULT_CAP) -> DataFrame:
    """Every record with its batch id, partitions read from their lowest offset."""
    raw = tables.messages(spark, tables_dir)
    starts = batching.lowest_offsets(raw)
    return batching.with_batch_ids(batching.records_from(raw, starts), cap)


def _batched_payloads(spark: SparkSession, tables_dir: str, cap: int = DEFAULT_CAP) -> DataFrame:
    b = log_batches(spark, tables_dir, cap).select("batch_id", "value")
    return counts.spread(b).select("batch_id", F.make_valid_utf8(F.col("value").cast("string")).alias("value"))


def decode_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys and payloads decoded from UTF-8 bytes, one row per record."""
    return _decode(tables.messages(spark, tables_dir))


def message_payload(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Only the decoded payload of each record."""
    return _payload(tables.messages(spark, tables_dir))


def tokenize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per token with its record key and position."""
    d = counts.spread(_decode(tables.messages(spark, tables_dir)))
    return counts.token_rows(d, "value", keys=["topic", "partition", "offset"])


def token_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each token with the unit weight 1."""
    return counts.token_pairs(_payloads(spark, tables_dir))


def count_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact occurrences of every word over all payloads."""
    return counts.count_words(_payloads(spark, tables_dir))


def word_count_by_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact word totals per topic."""
    d = counts.spread(_decode(tables.messages(spark, tables_dir)).select("topic", "value"))
    return counts.count_words(d, by=["topic"])


def top_words(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """The k most frequent words, ties by word."""
    return counts.top_words(count_by_key(spark, tables_dir), k)


def per_batch_counts(spark: SparkSession, tables_dir: str, cap: int = DEFAULT_CAP) -> DataFrame:
    """Word counts within each rate-capped batch."""
    return counts.per_batch_counts(_batched_payloads(spark, tables_dir, cap))


def batch_record_count(spark: SparkSession, tables_dir: str, cap: int = DEFAULT_CAP) -> DataFrame:
    """Records per batch, counting null payloads and retried copies."""
    return counts.batch_record_counts(log_batches(spark, tables_dir, cap))


def running_counts(spark: SparkSession, tables_dir: str, cap: int = DEFAULT_CAP) -> DataFrame:
    """Running totals of every known word after every batch."""
    per_batch = per_batch_counts(spark, tables_dir, cap)
    last = batching.last_batch_id(log_batches(spark, tables_dir, cap))
    if last is None:
        return per_batch.limit(0)
    return counts.running_counts_all(per_batch, last)


def running_counts_update(spark: SparkSession, tables_dir: str, cap: int = DEFAULT_CAP) -> DataFrame:
    """Running totals emitted only for words that changed in each batch."""
    return counts.running_counts_changed(per_batch_counts(spark, tables_dir, cap))


def stateful_fold(spark: SparkSession, tables_dir: str, cap: int = DEFAULT_CAP, fold=None) -> DataFrame:
    """Per word, fold each batch's new occurrences into the stored state.

    ``fold`` is a caller-given vectorized fold (see ``keyed_fold``); the
    default is the sum.
    """
    per_batch = per_batch_counts(spark, tables_dir, cap)
    return keyed_fold(per_batch, key="word", order="batch_id", value="cnt", fold=fold).select(
        "batch_id", "word", F.col("state").alias("cnt")
    )


def new_words_per_batch(spark: SparkSession, tables_dir: str, cap: int = DEFAULT_CAP) -> DataFrame:
    """Words each batch adds to the vocabulary, and its size so far."""
    batches = log_batches(spark, tables_dir, cap).select("batch_id").distinct()
    return counts.new_words_per_batch(per_batch_counts(spark, tables_dir, cap), batches)


def batch_preview(spark: SparkSession, tables_dir: str, n: int = 10, cap: int = DEFAULT_CAP) -> DataFrame:
    """The n highest-count words of each batch."""
    return counts.top_per_batch(per_batch_counts(spark, tables_dir, cap), n)


def partition_extents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Offset range, record count, gaps and append-time span of every partition."""
    return batching.partition_extents(tables.messages(spark, tables_dir))


def key_record_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records per producer key, to spot hot keys."""
    raw = tables.messages(spark, tables_dir)
    return audit.key_record_counts(raw, raw.count())


def retried_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records that repeat the record just before them in their partition."""
    return audit.retried_records(tables.messages(spark, tables_dir))


def invalid_payloads(spark: SparkSession, tables_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """Records whose payload is not well-formed UTF-8, also written whole to a quarantine folder."""
    path = quarantine_path or new_run_folder(spark, "payload-quarantine")
    audit.invalid_payload_rows(tables.messages(spark, tables_dir)).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path).select("topic", "partition", "offset", "n_bad")


def approx_distinct_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated number of distinct words, from an HLL sketch."""
    return sketches.approx_distinct(counts.explode_words(_payloads(spark, tables_dir)))


def approx_running_distinct(spark: SparkSession, tables_dir: str, cap: int = DEFAULT_CAP) -> DataFrame:
    """Estimated distinct words over batches 0..b, for every batch b."""
    words = counts.explode_words(_batched_payloads(spark, tables_dir, cap), keep=["batch_id"])
    batches = log_batches(spark, tables_dir, cap).select("batch_id").distinct()
    return sketches.running_distinct(words, batches)


def approx_top_words(spark: SparkSession, tables_dir: str, phi: float = 0.001) -> DataFrame:
    """Heavy-hitter words (share at least phi): count-min candidates, counted exactly."""
    return sketches.heavy_hitters(counts.explode_words(_payloads(spark, tables_dir)), phi)


def approx_word_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count-min estimates of every word's occurrences, never below the truth."""
    return sketches.word_frequency_estimates(counts.explode_words(_payloads(spark, tables_dir)))


def payload_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic, payload sizes in bytes and tokens, to size the per-batch cap."""
    return audit.payload_sizes(tables.messages(spark, tables_dir))


def share_rose(cnt: Column, total: Column, previous: Column, previous_total: Column) -> Column:
    """cnt / total > previous / previous_total, exactly, for any BIGINT counts."""
    wide = lambda c: c.cast("decimal(19,0)")
    return wide(cnt) * wide(previous_total) > wide(previous) * wide(total)


def trending_words(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The k words of each day whose share of all tokens rose most clearly since the day before.

    The score is the G statistic of the word's counts on the two days.  Days are UTC dates of the time a record
    was stored; a day after one without tokens gives no rows.
    """
    log = tables.messages(spark, tables_dir).select(F.to_date("append_time").alias("day"), decode_utf8("value").alias("value"))
    cnt = counts.count_words(counts.spread(log), by=["day"])
    total = cnt.groupBy("day").agg(F.sum("cnt").alias("n"))
    next_day = F.date_add("day", 1).alias("day")
    before = cnt.select(next_day, "word", F.col("cnt").alias("previous_cnt"))
    rows = (
        cnt.join(total, "day").join(total.select(next_day, F.col("n").alias("m")), "day")
        .join(before, ["day", "word"], "left").fillna(0, ["previous_cnt"])
    )
    a, b, n, m = map(F.col, ("cnt", "previous_cnt", "n", "m"))
    share = (a + b) / (n + m)
    score = 2 * (a * F.ln(a / (n * share)) + F.when(b > 0, b * F.ln(b / (m * share))).otherwise(0.0))
    w = Window.partitionBy("day").orderBy(F.desc(F.round("score", 6)), "word")
    return (
        rows.where(share_rose(a, n, b, m)).withColumn("score", score)
        .withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
        .select("day", "rank", "word", "cnt", "previous_cnt", "score")
    )
