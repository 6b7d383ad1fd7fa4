"""Word counts: whole input, per batch, running totals and their summaries.

Every count explodes tokens and aggregates with ``count(*)``.  Spark does
the partial aggregation before the shuffle, so a hot word costs one row
per task, not one per occurrence.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wordtally.functions.text import tokens


def spread(df: DataFrame) -> DataFrame:
    """Round-robin a frame whose scan has fewer partitions than the cluster has cores.

    A single Parquet row group is read by one task.  Tokenizing is the
    costly step, so a narrow input is spread over twice the core count,
    which evens out records of very different lengths.  A wide input (the
    normal case at scale) is left alone, because repartitioning it would add
    a full shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(2 * cores)
    return df


def explode_words(df: DataFrame, text_col: str = "value", keep: list[str] | None = None) -> DataFrame:
    """One row per token of ``text_col``, as ``word``, keeping ``keep`` columns."""
    keep = keep or []
    return df.select(*keep, F.explode(tokens(text_col)).alias("word"))


def token_rows(df: DataFrame, text_col: str = "value", keys: list[str] | None = None) -> DataFrame:
    """One row per token with its 0-based position ``token_no``."""
    keys = keys or []
    return df.select(
        *keys, F.posexplode(tokens(text_col)).alias("token_no", "word")
    ).withColumn("token_no", F.col("token_no").cast("int"))


def token_pairs(df: DataFrame, text_col: str = "value") -> DataFrame:
    """Each token paired with the unit weight 1."""
    return explode_words(df, text_col).select("word", F.lit(1).alias("weight"))


def count_words(df: DataFrame, text_col: str = "value", by: list[str] | None = None) -> DataFrame:
    """Exact occurrences of every word, optionally per ``by`` columns.

    Columns: ``*by, word, cnt``.
    """
    by = by or []
    return (
        explode_words(df, text_col, keep=by)
        .groupBy(*by, "word")
        .agg(F.count("*").alias("cnt"))
    )


def per_batch_counts(batched: DataFrame, text_col: str = "value") -> DataFrame:
    """Word counts within each batch; nothing carries over between batches."""
    return count_words(batched, text_col, by=["batch_id"])


def batch_record_counts(batched: DataFrame) -> DataFrame:
    """Records per batch, null and empty payloads included."""
    return batched.groupBy("batch_id").agg(F.count("*").alias("n_records"))


def running_counts_changed(per_batch: DataFrame) -> DataFrame:
    """Running totals emitted only for the words that occur in each batch.

    A word's rows are at most one per batch after aggregation, so the
    window by word never holds more than the batch count.
    """
    w = Window.partitionBy("word").orderBy("batch_id").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return per_batch.select("batch_id", "word", F.sum("cnt").over(w).cast("bigint").alias("cnt"))


def running_counts_all(per_batch: DataFrame, last_batch: int) -> DataFrame:
    """Running totals emitted for every known word after every batch up to ``last_batch``.

    Each changed row is repeated, by ``sequence`` and ``explode``, over the
    batches until the word changes again.  That fills the gaps with no join
    against the batch list.
    """
    changed = running_counts_changed(per_batch)
    w = Window.partitionBy("word").orderBy("batch_id")
    nxt = F.coalesce(F.lead("batch_id").over(w), F.lit(last_batch + 1).cast("bigint"))
    spans = changed.select("word", "cnt", F.col("batch_id").alias("first"), nxt.alias("stop"))
    return spans.select(
        F.explode(F.sequence("first", F.col("stop") - 1)).alias("batch_id"), "word", "cnt"
    )


def new_words_per_batch(per_batch: DataFrame, batches: DataFrame) -> DataFrame:
    """How many words each batch adds to the vocabulary, and its size so far.

    ``batches`` lists the batch ids holding at least one record.  The
    running sum runs over one row per batch.
    """
    first = per_batch.groupBy("word").agg(F.min("batch_id").alias("batch_id"))
    added = first.groupBy("batch_id").agg(F.count("*").alias("n_new"))
    w = Window.orderBy("batch_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        batches.select("batch_id")
        .distinct()
        .join(added, "batch_id", "left")
        .select("batch_id", F.coalesce("n_new", F.lit(0)).cast("bigint").alias("n_new"))
        .withColumn("n_known", F.sum("n_new").over(w).cast("bigint"))
    )


def top_words(counts: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` words with highest cnt, ties by word in code-point order.

    Spark plans ``orderBy().limit()`` as a per-task top-k followed by a
    merge, so only k rows per task move.
    """
    top = counts.orderBy(F.desc("cnt"), F.asc("word")).limit(k)
    w = Window.orderBy(F.desc("cnt"), F.asc("word"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "word", "cnt")


def top_per_batch(per_batch: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` highest-count words of every batch, ties by word.

    The ``rank <= n`` filter over ``row_number`` lets Spark insert a
    window group limit before the shuffle, so each task sends at most n
    rows per batch.
    """
    w = Window.partitionBy("batch_id").orderBy(F.desc("cnt"), F.asc("word"))
    return (
        per_batch.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= n)
        .select("batch_id", "rank", "word", "cnt")
    )


def text_stats(df: DataFrame, text_col: str = "value") -> DataFrame:
    """One row: records, tokens, distinct words, empty tokens and null texts.

    ``posexplode_outer`` keeps one row for a record without tokens, so
    records are counted as rows at position 0 or without a position.  All
    five figures come from a single aggregation.
    """
    rows = df.select(
        F.col(text_col).isNull().alias("is_null"),
        F.posexplode_outer(tokens(text_col)).alias("pos", "word"),
    )
    return rows.agg(
        F.count_if((F.col("pos") == 0) | F.col("pos").isNull()).cast("bigint").alias("n_records"),
        F.count("word").cast("bigint").alias("n_tokens"),
        F.countDistinct("word").cast("bigint").alias("n_words"),
        F.count_if(F.col("word") == "").cast("bigint").alias("n_empty"),
        F.count_if(F.col("pos").isNull() & F.col("is_null")).cast("bigint").alias("n_null"),
    )
