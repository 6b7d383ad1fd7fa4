"""Small derived tables that a big frame is joined with."""

from __future__ import annotations

from pyspark.sql import DataFrame

from wordtally.session import new_run_folder


def settled(table: DataFrame) -> DataFrame:
    """Write a derived table to a new folder on shared storage and return it read back.

    Per-partition tables (one row per log partition, group or batch) are small next to the log, but they
    grow with it.  Once written, Spark knows their size in bytes: it broadcasts them below
    ``spark.sql.autoBroadcastJoinThreshold`` and shuffles both sides above.  The folder is new for each call,
    so a later query never meets old rows, and a lost executor takes nothing with it.
    """
    path = new_run_folder(table.sparkSession, "derived")
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)
