"""Running totals along an integer order, without one hot group in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wordtally.operators.adjacent import DEFAULT_BUCKET
from wordtally.operators.joins import settled


def running_totals(
    df: DataFrame, keys: list[str], order: str, values: list[str], wanted: Column | None = None, bucket: int = DEFAULT_BUCKET
) -> DataFrame:
    """The wanted rows (default: all) with each value summed over the group's rows up to and including their own `order`.

    Columns: keys, order and values.  The order column is cut into slices of `bucket` values, each summed on its
    own.  Only the wanted rows and the last of every slice are kept and written; the last ones then give
    what comes before each slice.  Keys must not be null.
    """
    wanted = F.lit(True) if wanted is None else wanted
    within = Window.partitionBy(*keys, "_slice").orderBy(order)  # rows with equal order count together
    sliced = df.select(*keys, order, *values, wanted.alias("_wanted"), F.expr(f"{order} div {int(bucket)}").alias("_slice"))
    kept = settled(
        sliced.select(
            *keys, order, "_slice", "_wanted", *[F.sum(v).over(within).alias(v) for v in values],
            F.lead(order).over(within).isNull().alias("_last"),
        ).where("_wanted or _last")
    )
    earlier = Window.partitionBy(*keys).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    before = kept.where("_last").select(
        *keys, "_slice", *[F.coalesce(F.sum(v).over(earlier), F.lit(0)).alias(f"_before_{v}") for v in values]
    )
    return kept.where("_wanted").join(before, [*keys, "_slice"]).select(
        *keys, order, *[(F.col(v) + F.col(f"_before_{v}")).alias(v) for v in values]
    )
