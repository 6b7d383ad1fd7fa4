"""Tables kept up to date batch by batch: word totals merged from per-batch counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtally.plans import messages
from wordtally.session import new_run_folder
from wordtally.sinks.totals import TotalsTable


def running_totals_merge(spark: SparkSession, tables_dir: str, table_path: str | None = None) -> DataFrame:
    """Merge each batch's counts into a word-totals table, in batch order.

    The per-batch counts are written once.  Batches already present in the
    log are merged together in one rewrite, which gives the same table as
    merging them one by one, because adding is associative.  The last batch
    is then offered again on its own, and a replay changes nothing.
    """
    root = table_path or new_run_folder(spark, "totals")
    staged = root + "/per-batch"
    messages.per_batch_counts(spark, tables_dir).write.partitionBy("batch_id").parquet(staged)
    per_batch = spark.read.parquet(staged)
    table = TotalsTable(spark, root + "/table")
    applied = table.apply_batches(per_batch)
    if applied:
        table.apply(applied[-1], per_batch.where(F.col("batch_id") == applied[-1]).drop("batch_id"))
    return table.read().select("word", "cnt", "last_batch_id")
