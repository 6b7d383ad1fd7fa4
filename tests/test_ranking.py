"""Global positions from a range-partitioned sort match a plain sort."""

from __future__ import annotations

from pyspark.sql import functions as F

from wordtally.operators.ranking import with_position


def test_positions_match_sorted_order_with_ties(spark):
    df = spark.range(5000).select(
        (F.col("id") % 37).alias("t"), F.format_string("p%05d", (F.col("id") * 7919) % 5000).alias("path")
    )
    got = sorted((r.position, r.t, r.path) for r in with_position(df, ["t", "path"], partitions=9).collect())
    want = sorted((r.t, r.path) for r in df.collect())
    assert [(t, p) for _, t, p in got] == want
    assert [pos for pos, _, _ in got] == list(range(5000))


def test_positions_of_empty_frame(spark):
    df = spark.createDataFrame([], "t int, path string")
    assert with_position(df, ["t", "path"]).count() == 0
