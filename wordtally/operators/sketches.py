"""Fixed-size summaries of word streams: distinct counts and frequencies.

* Distinct words: HLL sketches (``hll_sketch_agg``), mergeable per batch,
  so a running estimate needs only the previous sketch.
* Frequencies: a count-min sketch built with built-in hashing and a
  grouped count over ``(row, cell)``.  Its size is fixed by width x depth,
  whatever the vocabulary.
* Heavy hitters: words whose count-min cells are all hot are candidates.
  Count-min never undercounts, so every true heavy hitter is one.  The
  candidates are then counted exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HLL_LG_K = 14  # 2^14 registers: about 0.8% relative standard error
CMS_WIDTH = 1 << 19
CMS_DEPTH = 5
HOT_WIDTH = 1 << 16
HOT_DEPTH = 4
MAX_INLINE_CELLS = 100_000  # largest hot-cell set inlined as a hash-set IN filter


def _hll_input(word_col: str = "word"):
    # The sketch ignores empty strings, so every word gets a one-character prefix.
    return F.concat(F.lit("w"), F.col(word_col))


def word_sketch(words: DataFrame, by: list[str] | None = None) -> DataFrame:
    """HLL sketch of the distinct words, optionally per ``by`` columns."""
    by = by or []
    return words.groupBy(*by).agg(F.hll_sketch_agg(_hll_input(), HLL_LG_K).alias("sketch"))


def approx_distinct(words: DataFrame) -> DataFrame:
    """One row: ``n_words_est``, the estimated number of distinct words."""
    return word_sketch(words).select(
        F.coalesce(F.hll_sketch_estimate("sketch"), F.lit(0)).cast("double").alias("n_words_est")
    )


def running_distinct(words: DataFrame, batches: DataFrame) -> DataFrame:
    """Estimated distinct words over batches 0..b, for every batch b in ``batches``.

    Per-batch sketches are unioned over a running window.  There is one
    sketch per batch, so the window holds the batch count, not the words.
    """
    per_batch = word_sketch(words, by=["batch_id"])
    w = Window.orderBy("batch_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    joined = batches.select("batch_id").distinct().join(per_batch, "batch_id", "left")
    merged = joined.withColumn("acc", F.hll_union_agg("sketch", True).over(w))
    return merged.select(
        "batch_id",
        F.coalesce(F.hll_sketch_estimate("acc"), F.lit(0)).cast("double").alias("n_known_est"),
    )


def _cells(word: str, depth: int, width: int):
    """Array of the word's count-min cell in each of ``depth`` rows."""
    return F.array(*[F.pmod(F.xxhash64(F.lit(i), F.col(word)), F.lit(width)) for i in range(depth)])


def count_min_sketch(words: DataFrame, depth: int = CMS_DEPTH, width: int = CMS_WIDTH) -> DataFrame:
    """The sketch as ``row, cell, n``: at most depth x width rows.

    Each token adds one to one cell per row; the partial aggregation keeps
    at most depth x width groups per task.
    """
    return (
        words.select(F.posexplode(_cells("word", depth, width)).alias("row", "cell"))
        .groupBy("row", "cell")
        .agg(F.count("*").alias("n"))
    )


def word_frequency_estimates(words: DataFrame, depth: int = CMS_DEPTH, width: int = CMS_WIDTH) -> DataFrame:
    """Count-min estimate of every word that occurs: ``word, cnt_est``.

    The estimate never undercounts.  It overcounts by more than N/10,000
    with probability at most (10,000 / width) ** depth per word (Markov's
    bound on each row).
    """
    sketch = count_min_sketch(words, depth, width)
    vocab = words.select("word").distinct()
    probes = vocab.select("word", F.posexplode(_cells("word", depth, width)).alias("row", "cell"))
    return (
        probes.join(sketch, ["row", "cell"], "inner")
        .groupBy("word")
        .agg(F.min("n").cast("bigint").alias("cnt_est"))
    )


def heavy_hitters(words: DataFrame, phi: float = 0.001, depth: int = HOT_DEPTH, width: int = HOT_WIDTH) -> DataFrame:
    """Words with at least ``phi`` of all tokens, with their counts.

    Pass 1 builds a count-min sketch.  A cell is hot when it holds at least
    phi * N, and each row has at most 1/phi hot cells.  Pass 2 keeps tokens
    whose cells are hot in every row, using hash-set ``IN`` filters that
    stay in generated code.  It counts the survivors exactly and reports
    those at or above phi * N.  Memory is bounded by the sketch and the hot
    cell sets.
    """
    sketch = count_min_sketch(words, depth, width).persist()
    total = sketch.where(F.col("row") == 0).agg(F.sum("n")).first()[0] or 0
    threshold = phi * total
    hot = sketch.where(F.col("n") >= F.lit(threshold)).select("row", "cell").collect()
    sketch.unpersist()
    hot_by_row: dict[int, list[int]] = {i: [] for i in range(depth)}
    for r in hot:
        hot_by_row[r.row].append(int(r.cell))
    if total == 0 or any(not cells for cells in hot_by_row.values()):
        return words.sparkSession.createDataFrame([], "word string, cnt_est double")
    cond = None
    for i in range(depth):
        if len(hot_by_row[i]) > MAX_INLINE_CELLS:
            continue
        cell = F.pmod(F.xxhash64(F.lit(i), F.col("word")), F.lit(width))
        term = cell.isin(hot_by_row[i])
        cond = term if cond is None else cond & term
    # Rows with very many hot cells (a tiny phi) are left out of the filter; that
    # only admits more candidates, which the exact count below rejects.
    candidates = words if cond is None else words.where(cond)
    exact = candidates.groupBy("word").agg(F.count("*").alias("cnt"))
    return exact.where(F.col("cnt") >= F.lit(threshold)).select(
        "word", F.col("cnt").cast("double").alias("cnt_est")
    )


def merge_sketch_state(previous: DataFrame | None, batch_words: DataFrame) -> DataFrame:
    """Union a stored one-row sketch with the sketch of a batch's words."""
    batch = word_sketch(batch_words)
    if previous is None:
        return batch
    both = previous.select("sketch").unionByName(batch.select("sketch"))
    return both.agg(F.hll_union_agg("sketch", True).alias("sketch"))


def sketch_estimate(state: DataFrame) -> DataFrame:
    return state.select(F.coalesce(F.hll_sketch_estimate("sketch"), F.lit(0)).cast("double").alias("n_est"))

