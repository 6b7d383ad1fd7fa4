"""Per-batch outputs that a replayed batch overwrites instead of duplicating.

A micro-batch writes to its own folder ``.../batch_id=<b>`` (or
``.../run_seq=<r>/batch_id=<b>``).  A rerun of the same batch replaces that
folder, including whatever a failed attempt left half written, and leaves
every other batch untouched.  Reading the parent folder recovers the ids
as partition columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtally.sinks.fs import exists


def batch_path(path: str, batch_id: int, run_seq: int | None = None) -> str:
    """The folder that holds one batch's output."""
    run = "" if run_seq is None else f"/run_seq={int(run_seq)}"
    return f"{path.rstrip('/')}{run}/batch_id={int(batch_id)}"


def write_batch(df: DataFrame, path: str, batch_id: int, run_seq: int | None = None, fmt: str = "parquet") -> None:
    """Write one batch's rows to its own folder, replacing an earlier attempt of the same batch."""
    df.write.mode("overwrite").format(fmt).save(batch_path(path, batch_id, run_seq))


def read_batches(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """Read a per-batch folder back; partition ids come back as BIGINT."""
    if not exists(spark, path):
        if schema is None:
            raise FileNotFoundError(path)
        return spark.createDataFrame([], schema)
    df = spark.read.parquet(path)
    for c in ("batch_id", "run_seq"):
        if c in df.columns:
            df = df.withColumn(c, F.col(c).cast("bigint"))
    return df
