"""A word-totals table merged batch by batch, idempotent per batch.

The table is versioned Parquet (copy-on-write): each applied batch writes a
new version that holds the merged totals and the list of applied batch ids.
A batch id already in that list is skipped, so a replay changes nothing.
Each merge rewrites the vocabulary, which is the price of doing an upsert
without a table format that has MERGE.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtally.sinks.fs import child_dirs, has_success_marker

TOTALS_SCHEMA = "word string, cnt bigint, last_batch_id bigint"
APPLIED_SCHEMA = "batch_id bigint"


class TotalsTable:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _versions(self) -> list[int]:
        out = []
        for name in child_dirs(self.spark, self.path):
            if name.startswith("v") and name[1:].isdigit():
                base = f"{self.path}/{name}"
                if has_success_marker(self.spark, f"{base}/totals") and has_success_marker(self.spark, f"{base}/applied"):
                    out.append(int(name[1:]))
        return sorted(out)

    def _read(self, version: int | None):
        if version is None:
            return self.spark.createDataFrame([], TOTALS_SCHEMA), self.spark.createDataFrame([], APPLIED_SCHEMA)
        base = f"{self.path}/v{version:08d}"
        return self.spark.read.parquet(f"{base}/totals"), self.spark.read.parquet(f"{base}/applied")

    def read(self) -> DataFrame:
        v = self._versions()
        return self._read(v[-1] if v else None)[0]

    def applied(self) -> set[int]:
        v = self._versions()
        return {int(r.batch_id) for r in self._read(v[-1] if v else None)[1].collect()}

    def apply(self, batch_id: int, counts: DataFrame) -> bool:
        """Merge one batch's ``word, cnt`` rows; returns False when it was applied before."""
        return bool(self.apply_batches(counts.withColumn("batch_id", F.lit(int(batch_id)).cast("bigint"))))

    def apply_batches(self, per_batch: DataFrame) -> list[int]:
        """Merge several batches (``batch_id, word, cnt``) in one rewrite, skipping applied ones.

        Adding is associative, so merging batches b1 < b2 together gives the
        same table as merging them one after the other.  Returns the batch
        ids that were new.
        """
        v = self._versions()
        current, applied = self._read(v[-1] if v else None)
        done = {int(r.batch_id) for r in applied.collect()}
        offered = sorted(int(r.batch_id) for r in per_batch.select("batch_id").distinct().collect())
        new = [b for b in offered if b not in done]
        if not new:
            return []
        add = (
            per_batch.where(F.col("batch_id").isin(new))
            .groupBy("word")
            .agg(F.sum("cnt").alias("add"), F.max("batch_id").alias("add_batch"))
        )
        merged = current.join(add, "word", "full").select(
            "word",
            (F.coalesce("cnt", F.lit(0)) + F.coalesce("add", F.lit(0))).cast("bigint").alias("cnt"),
            F.greatest("last_batch_id", "add_batch").cast("bigint").alias("last_batch_id"),
        )
        nxt = (v[-1] + 1) if v else 1
        base = f"{self.path}/v{nxt:08d}"
        merged.write.mode("overwrite").parquet(f"{base}/totals")
        ids = self.spark.createDataFrame([(b,) for b in new], APPLIED_SCHEMA)
        applied.unionByName(ids).write.mode("overwrite").parquet(f"{base}/applied")
        return new
