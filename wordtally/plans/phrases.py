"""Two-word phrases: words that stand side by side far more often than chance explains."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wordtally.functions.text import decode_utf8, tokens
from wordtally.operators import audit
from wordtally.operators.counts import spread
from wordtally.operators.joins import settled
from wordtally.plans import tables
from wordtally.plans.messages import share_rose


def pair_counts(texts: DataFrame, text_col: str = "value") -> DataFrame:
    """How often each two neighbouring words of a text occur: first_word, second_word, cnt.  Empty tokens pair with nothing."""
    words = texts.select(tokens(text_col).alias("words")).where(F.size("words") > 1)
    n = F.size("words") - 1
    pairs = F.arrays_zip(F.slice("words", 1, n).alias("first_word"), F.slice("words", 2, n).alias("second_word"))
    pairs = words.select(F.explode(pairs).alias("p")).select("p.*").where("first_word <> '' and second_word <> ''")
    return pairs.groupBy("first_word", "second_word").agg(F.count("*").alias("cnt"))


def pair_score(a: Column, f: Column, g: Column, n: Column) -> Column:
    """The G statistic of a pair seen a times, whose words begin f and end g of all n pairs."""
    a, f, g, n = (c.cast("double") for c in (a, f, g, n))
    cells = [(a, f * g / n), (f - a, f * (n - g) / n), (g - a, (n - f) * g / n), (n - f - g + a, (n - f) * (n - g) / n)]
    terms = [F.when(seen > 0, seen * F.ln(seen / expected)).otherwise(0.0) for seen, expected in cells]
    return 2 * (terms[0] + terms[1] + terms[2] + terms[3])


def top_phrases(pairs: DataFrame, k: int = 100) -> DataFrame:
    """The k pairs of ``pair_counts`` with the highest score, of those seen more than once and more often than by chance.

    Scores are compared after rounding to 6 decimals, ties by the words.
    """
    pairs = settled(pairs)  # one row per distinct pair, used for four sums
    begins = pairs.groupBy("first_word").agg(F.sum("cnt").alias("f"))
    ends = pairs.groupBy("second_word").agg(F.sum("cnt").alias("g"))
    total = pairs.agg(F.sum("cnt").alias("n"))  # one row
    found = pairs.where("cnt > 1").join(begins, "first_word").join(ends, "second_word").join(F.broadcast(total))
    a, f, g, n = map(F.col, ("cnt", "f", "g", "n"))
    order = [F.desc(F.round("score", 6)), "first_word", "second_word"]
    top = found.where(share_rose(a, f, g, n)).withColumn("score", pair_score(a, f, g, n)).orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "first_word", "second_word", "cnt", "score")


def word_phrases(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """The phrases of the message log.  Copies left by producer retries do not count, as they would make any pair look frequent."""
    log = tables.messages(spark, tables_dir)
    place = ["topic", "partition", "offset"]
    once = log.select(*place, "value").join(settled(audit.retried_records(log).select(*place)), place, "left_anti")
    return top_phrases(pair_counts(spread(once.select(decode_utf8("value").alias("value")))), k)
