"""Keyed state folds over ordered batches.

``keyed_fold`` gives, per key and batch, new state = fold(key, the batch's
new value, old state), where a key with no state starts empty.  Only keys
with new values in a batch are visited.  The default fold is the sum and
runs as a built-in running window.  A caller's fold runs in pandas over
hash buckets of keys: each bucket holds many keys but at most one row per
key and batch, and the fold is applied one step at a time to every key of
the bucket at once.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wordtally.operators.joins import settled

ROWS_PER_BUCKET = 1_000_000  # most rows one pandas fold call holds

# fold(keys, new_values, old_state) -> new_state on aligned pandas Series;
# old_state is NaN/None where a key has no state yet.
Fold = Callable[[pd.Series, pd.Series, pd.Series], pd.Series]


def sum_fold(keys: pd.Series, values: pd.Series, state: pd.Series) -> pd.Series:
    """The default fold: old total (0 when absent) plus the new values."""
    return values.astype("int64") + state.fillna(0).astype("int64")


def keyed_fold(
    df: DataFrame,
    key: str,
    order: str,
    value: str,
    fold: Fold | None = None,
    state_type: str = "bigint",
    buckets: int | None = None,
) -> DataFrame:
    """Fold ``value`` into per-``key`` state in ``order``; columns ``order, key, state``.

    ``df`` must hold at most one row per key and order value, such as
    per-batch counts.  When several occurrences of a key fall in one batch,
    they are combined before the fold sees them.  Unless ``buckets`` is
    given, the bucket count grows with the row count, so one pandas call
    holds at most about ``ROWS_PER_BUCKET`` rows.
    """
    if fold is None:
        w = Window.partitionBy(key).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
        return df.select(order, key, F.sum(value).over(w).cast(state_type).alias("state"))

    spark = df.sparkSession
    if buckets is None:
        # Each pandas group is one bucket; size the bucket count from the measured rows.
        df = settled(df.select(order, key, value))
        floor = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1) * 4
        n = max(floor, math.ceil(df.count() / ROWS_PER_BUCKET))
    else:
        n = buckets
    schema = f"{order} {df.schema[order].dataType.simpleString()}, {key} {df.schema[key].dataType.simpleString()}, state {state_type}"

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values([key, order], kind="stable").reset_index(drop=True)
        step = pdf.groupby(key, sort=False).cumcount()
        place, keys_in_order = pd.factorize(pdf[key])
        state = pd.Series([None] * len(keys_in_order), dtype=object)
        parts = []
        for s in range(int(step.max()) + 1 if len(pdf) else 0):
            rows = pdf[step == s]
            keys = rows[key]
            at = place[(step == s).to_numpy()]
            old = state.iloc[at].infer_objects()
            old.index = rows.index
            new = fold(keys, rows[value], old)
            new = pd.Series(new.values, index=rows.index)
            state.iloc[at] = new.to_numpy()
            parts.append(pd.DataFrame({order: rows[order].values, key: keys.values, "state": new.values}))
        if not parts:
            return pd.DataFrame({order: [], key: [], "state": []})
        return pd.concat(parts, ignore_index=True)

    bucketed = df.select(order, key, value).withColumn("_bucket", F.pmod(F.xxhash64(F.col(key)), F.lit(n)))
    return bucketed.groupBy("_bucket").applyInPandas(
        lambda pdf: run(pdf.drop(columns=["_bucket"])), schema
    )
