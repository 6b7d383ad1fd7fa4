"""Each row next to its predecessor in an order, without one hot group in one task.

A window ``lag`` partitioned by a group key puts a whole group in one task,
and one partition, endpoint or key may hold a third of all rows.  Here the
order column is cut into slices of ``bucket`` values, so a group is
spread over many window partitions.  The first row of each slice is
linked to the last row of the nearest earlier slice through a small
per-slice table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKET = 1 << 16


def with_previous(
    df: DataFrame,
    keys: list[str],
    order: str,
    values: list[str],
    bucket: int = DEFAULT_BUCKET,
    keep_first: bool = False,
) -> DataFrame:
    """Rows with ``prev_<order>`` and ``prev_<value>`` columns from their predecessor.

    The predecessor is the row with the next lower ``order`` value in the
    same ``keys`` group; ``order`` must be an integer column, unique per group.
    Only rows that have a predecessor are returned, unless ``keep_first``
    adds each group's first row with null ``prev_`` columns.
    """
    sliced = df.select(*keys, order, *values, F.expr(f"{order} div {int(bucket)}").alias("_slice"))
    w = Window.partitionBy(*keys, "_slice").orderBy(order)
    prev_cols = [order] + values
    inner = sliced.select(
        *keys, order, *values, "_slice", *[F.lag(c).over(w).alias(f"prev_{c}") for c in prev_cols]
    )
    last = sliced.groupBy(*keys, "_slice").agg(
        F.max_by(F.struct(*[F.col(c) for c in prev_cols]), order).alias("_last")
    )
    ws = Window.partitionBy(*keys).orderBy("_slice")
    carry = last.select(*keys, "_slice", F.lag("_last").over(ws).alias("_carry")).where(
        F.col("_carry").isNotNull()
    )
    firsts = inner.where(F.col(f"prev_{order}").isNull()).select(*keys, order, *values, "_slice")
    linked = firsts.join(carry, [*keys, "_slice"], "inner").select(
        *keys, order, *values, *[F.col(f"_carry.{c}").alias(f"prev_{c}") for c in prev_cols]
    )
    cols = [*keys, order, *values, *[f"prev_{c}" for c in prev_cols]]
    out = inner.where(F.col(f"prev_{order}").isNotNull()).select(*cols).unionByName(linked.select(*cols))
    if keep_first:
        types = dict(sliced.dtypes)
        first_rows = firsts.join(carry, [*keys, "_slice"], "left_anti").select(
            *keys, order, *values, *[F.lit(None).cast(types[c]).alias(f"prev_{c}") for c in prev_cols]
        )
        out = out.unionByName(first_rows)
    return out


def same_as_previous(values: list[str]):
    """Condition: every value equals the predecessor's, two nulls counting as equal."""
    cond = None
    for c in values:
        term = F.col(c).eqNullSafe(F.col(f"prev_{c}"))
        cond = term if cond is None else cond & term
    return cond
