"""State kept by streaming queries: read-back and custom keyed folds."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout


def read_count_state(spark: SparkSession, checkpoint: str) -> DataFrame:
    """The running totals a streaming ``groupBy(word).count()`` keeps in its checkpoint.

    Read with the state data source, without running the stream again.
    Columns: word, cnt.
    """
    state = spark.read.format("statestore").load(checkpoint)
    return state.select(F.col("key.word").alias("word"), F.col("value.count").cast("bigint").alias("cnt"))


def fold_stream(
    stream: DataFrame,
    key: str,
    value: str,
    fold: Callable[[object, pd.Series, object], object] | None = None,
) -> DataFrame:
    """Streaming keyed fold: per key and batch, new state = fold(key, new values, old state).

    Only keys with new rows in a batch are visited.  A key's new values
    arrive in Arrow chunks, and the fold is applied chunk by chunk with the
    state carried between chunks.  A hot key never has to fit in memory at
    once, and for an associative fold such as the default sum the result
    is the same as one call.  The output holds ``key, state`` for the
    visited keys (``update`` output mode).
    """
    fold = fold or (lambda k, values, old: int(values.sum()) + (old or 0))

    def step(k: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        cur = state.get[0] if state.exists else None
        for pdf in batches:
            cur = fold(k[0], pdf[value], cur)
        state.update((int(cur),))
        yield pd.DataFrame({key: [k[0]], "state": [int(cur)]})

    return stream.groupBy(key).applyInPandasWithState(
        step,
        outputStructType=f"{key} string, state long",
        stateStructType="state long",
        outputMode="update",
        timeoutConf=GroupStateTimeout.NoTimeout,
    )
