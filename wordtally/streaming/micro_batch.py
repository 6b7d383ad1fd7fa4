"""Running micro-batch queries: triggers, per-batch callbacks and bounded runs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

BatchFn = Callable[[DataFrame, int], None]


def trigger_kwargs(interval: str | None) -> dict:
    """``None`` processes what is available and stops; otherwise a processing-time interval."""
    return {"availableNow": True} if interval is None else {"processingTime": interval}


def start_foreach_batch(
    stream: DataFrame,
    fn: BatchFn,
    checkpoint: str,
    interval: str | None = None,
    output_mode: str = "append",
    name: str | None = None,
) -> StreamingQuery:
    """Start a query whose batches are handed to ``fn(batch_df, batch_id)``."""
    w = stream.writeStream.foreachBatch(fn).option("checkpointLocation", checkpoint).outputMode(output_mode)
    if name:
        w = w.queryName(name)
    return w.trigger(**trigger_kwargs(interval)).start()


def run_to_end(query: StreamingQuery) -> None:
    """Wait for a bounded (available-now) query and raise its failure, if any."""
    query.awaitTermination()
    exc = query.exception()
    if exc is not None:
        raise exc


class PersistedBatch:
    """Context manager that persists a batch so all outputs read it once."""

    def __init__(self, df: DataFrame):
        self.df = df

    def __enter__(self) -> DataFrame:
        return self.df.persist(StorageLevel.MEMORY_AND_DISK)

    def __exit__(self, *exc) -> None:
        self.df.unpersist()
