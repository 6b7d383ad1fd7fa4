"""Trending words and the word index against plain Python on small tables."""

from __future__ import annotations

import collections
import datetime as dt
import math

from wordtally.plans import messages


def test_trending_words_compare_each_day_with_the_day_before(spark, tmp_path):
    # Messages of three days in a row and one day apart, made up for the test.
    days = {1: ["a b c a", "b b", None], 2: ["a a a b", "d d e", ""], 3: ["d c  c"], 5: ["a a"]}
    rows = [("t", 0, i, None if text is None else text.encode(), dt.datetime(2026, 3, day, 23, 59)) for day, texts in days.items() for i, text in enumerate(texts)]
    table = spark.createDataFrame(rows, "topic string, partition int, offset bigint, value binary, append_time timestamp_ntz")
    table.selectExpr("topic", "partition", "offset", "value", "cast(append_time as timestamp) append_time").write.parquet(f"{tmp_path}/topic_messages.parquet")
    expected = []
    counted = {day: collections.Counter(w for t in texts if t is not None for w in t.split(" ")) for day, texts in days.items()}
    for day, now in counted.items():
        before = counted.get(day - 1)
        if not before:
            continue
        n, m, rising = sum(now.values()), sum(before.values()), []
        for word, a in now.items():
            b = before[word]
            if a / n > b / m:
                share = (a + b) / (n + m)
                rising.append((-round(2 * (a * math.log(a / n / share) + (b * math.log(b / m / share) if b else 0)), 6), word, a, b))
        expected += [(dt.date(2026, 3, day), i, word, a, b, -score) for i, (score, word, a, b) in enumerate(sorted(rising)[:2], 1)]
    got = [(*r[:5], round(r.score, 6)) for r in messages.trending_words(spark, str(tmp_path), k=2).orderBy("day", "rank").collect()]
    assert got == expected


def test_shares_of_huge_counts_are_compared_exactly(spark):
    from pyspark.sql import functions as F

    from wordtally.plans.messages import share_rose

    big = 10**18
    rows = spark.createDataFrame([(10**9, 10**11, 1, big), (big, big + 1, big, big), (3, big, 3, big)], "a bigint, n bigint, b bigint, m bigint")
    assert [r[0] for r in rows.select(share_rose(*map(F.col, "anbm"))).collect()] == [True, False, False]
