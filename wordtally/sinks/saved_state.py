"""State of a streaming job as a table that each batch adds to in a single write.

A stop at any moment leaves a batch's whole state or nothing of it.  Most batches write only the rows that
changed, and every ``FULL_EVERY`` batches all rows are written, so that reading never goes far back.  A batch that
runs again starts from the state before it and replaces its own write.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from wordtally.sinks.fs import child_dirs, has_success_marker

FULL_EVERY = 20


class SavedState:
    """Rows of ``schema`` under ``path``; ``latest`` keeps, of rows for the same thing, what counts now."""

    def __init__(self, spark: SparkSession, path: str, schema: str, latest: Callable[[DataFrame], DataFrame]):
        self.spark, self.path, self.schema, self.latest = spark, path.rstrip("/"), schema, latest

    def _saves(self, before: tuple[int, int] | None) -> list[str]:
        """Complete writes that make up the state before a (run, batch), newest first."""
        found = []
        for name in reversed(child_dirs(self.spark, self.path)):
            run, batch, kind = name.split("-")
            if (before is None or (int(run), int(batch)) < before) and has_success_marker(self.spark, f"{self.path}/{name}"):
                found.append(f"{self.path}/{name}")
                if kind == "full":
                    break
        return found

    def read(self, before: tuple[int, int] | None = None) -> DataFrame:
        """The state as last saved, or as it was before a (run, batch)."""
        saves = self._saves(before)
        if not saves:
            return self.spark.createDataFrame([], self.schema)
        return self.latest(self.spark.read.schema(self.schema).parquet(*saves))

    def save(self, run_seq: int, batch_id: int, changed: DataFrame) -> None:
        """Add a batch's new and changed rows; columns that it lacks are null."""
        full = batch_id % FULL_EVERY == 0
        none = self.spark.createDataFrame([], self.schema)
        rows = none.unionByName(changed, allowMissingColumns=True).select(none.columns)
        if full:
            rows = self.latest(self.read((run_seq, batch_id)).unionByName(rows))
        rows.write.mode("overwrite").parquet(f"{self.path}/{run_seq:06d}-{batch_id:012d}-{'full' if full else 'part'}")
