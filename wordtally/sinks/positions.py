"""A positions table kept as versioned Parquet snapshots and upserted from commits.

Each ``apply`` writes a complete new version next to the old ones
(copy-on-write), so a failed apply leaves the last good version readable.
A key (group, topic, partition) keeps the row that is latest in commit
order, so applying the same commits again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtally.operators.ledger import COMMIT_ORDER, POSITION_KEY
from wordtally.sinks.fs import child_dirs, has_success_marker

SCHEMA = (
    "group_id string, topic string, partition int, next_offset bigint, committed_at timestamp, "
    "run_seq bigint, batch_id bigint, commit_id bigint"
)
COLUMNS = [f.split()[0] for f in SCHEMA.split(", ")]


def merge_positions(current: DataFrame, updates: DataFrame) -> DataFrame:
    """Union and keep, per key, the row with the greatest commit order."""
    both = current.select(*COLUMNS).unionByName(updates.select(*COLUMNS))
    order = F.struct(*[F.col(c) for c in COMMIT_ORDER])
    latest = both.groupBy(*POSITION_KEY).agg(F.max_by(F.struct(*COLUMNS), order).alias("r"))
    return latest.select("r.*")


class PositionsTable:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _versions(self) -> list[int]:
        found = []
        for name in child_dirs(self.spark, self.path):
            if name.startswith("version=") and has_success_marker(self.spark, f"{self.path}/{name}"):
                found.append(int(name.split("=", 1)[1]))
        return sorted(found)

    def read(self) -> DataFrame:
        versions = self._versions()
        if not versions:
            return self.spark.createDataFrame([], SCHEMA)
        return self.spark.read.parquet(f"{self.path}/version={versions[-1]}").select(*COLUMNS)

    def apply(self, updates: DataFrame) -> None:
        versions = self._versions()
        nxt = (versions[-1] + 1) if versions else 1
        merged = merge_positions(self.read(), updates)
        merged.write.mode("overwrite").parquet(f"{self.path}/version={nxt}")
