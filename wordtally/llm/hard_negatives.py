"""Mine hard negatives: rows of another label that score almost as high as an anchor's positives.

Scores are exact inner products of whole numbers, although the work is done by fast float32
matrix products.  Each vector is reduced modulo a few small primes.  The products of residues stay below
2**24, where float32 is exact, and the Chinese remainder theorem gives back the signed score.

Anchors and rows are dealt into blocks, and each pair of blocks is one group of bounded size.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wordtally.operators.joins import settled

SCALE = 256
N_POSITIVES, N_NEGATIVES = 5, 5
#: A negative scores at least so many percent of the positive, and at most as much.
LEAST_PERCENT = 80
#: Vectors in one block take so many bytes at most, and a block of rows is not cut below so many.
BLOCK_BYTES, LEAST_ROWS = 32 << 20, 2048
SCORES_AT_ONCE = 1 << 21
#: float32 holds all whole numbers up to this one; scores are compared after multiplying them by 100.
EXACT, MOST_SCORE = 1 << 24, (1 << 63) // 100

_NONE = np.iinfo(np.int64).min


def primes_for(size: int, most: int) -> list[int]:
    """The largest primes that keep products of `size` residues exact, as many as scores of up to +-most need."""
    chosen, product = [], 1
    candidate = 2 * isqrt(EXACT // max(size, 1)) + 1
    while product <= 2 * most:
        if candidate < 3:
            raise ValueError(f"vectors of {size} components are too long for exact scores")
        if candidate % 2 and all(candidate % d for d in range(3, isqrt(candidate) + 1, 2)):
            chosen.append(candidate)
            product *= candidate
        candidate -= 1
    return chosen


def _centred(values: np.ndarray, prime: int) -> np.ndarray:
    half = prime // 2
    return (values + half) % prime - half


@dataclass
class Vectors:
    """Rows of one block, in order of id, with their residues modulo each prime."""

    ids: np.ndarray
    labels: np.ndarray
    residues: list[np.ndarray]

    @classmethod
    def of(cls, table: pa.Table, size: int, primes: list[int]) -> Vectors:
        table = table.sort_by("id").combine_chunks()
        column = table.column("vector").combine_chunks()
        lengths = np.diff(column.offsets.to_numpy())
        values = np.zeros((len(column), size), np.int64)
        values[np.arange(size) < lengths[:, None]] = column.flatten().to_numpy()
        labels = table.column("label").to_numpy()
        return cls(table.column("id").to_numpy(), labels, [_centred(values, p).astype(np.float32) for p in primes])

    def take(self, which) -> Vectors:
        return Vectors(self.ids[which], self.labels[which], [r[which] for r in self.residues])

    def scores(self, others: Vectors, primes: list[int]) -> np.ndarray:
        """Exact inner products with all others, one row for each vector of this block."""
        total, scale = np.zeros((len(self.ids), len(others.ids)), np.int64), 1
        for prime, own, other in zip(primes, self.residues, others.residues):
            rest = (own @ other.T).astype(np.int64) - total
            total += _centred(rest % prime * pow(scale, -1, prime), prime) * scale
            scale *= prime
        return total


def _positives(anchors: Vectors, rows: Vectors, primes: list[int], most: int) -> list[np.ndarray]:
    """Anchor id, row id and score of the `most` best other rows with an anchor's label, ties by smaller id."""
    found = []
    for label in np.unique(anchors.labels):
        same = rows.take(rows.labels == label)
        own = anchors.take(anchors.labels == label)
        step = max(1, SCORES_AT_ONCE // max(len(same.ids), 1))
        for at in range(0, len(own.ids) if len(same.ids) else 0, step):
            some = own.take(slice(at, at + step))
            scores = some.scores(same, primes)
            scores[some.ids[:, None] == same.ids] = _NONE
            for _ in range(min(most, len(same.ids))):
                best = scores.argmax(axis=1)  # the first of equals, which has the smallest id
                score = scores[np.arange(len(best)), best]
                found.append(np.stack([some.ids, same.ids[best], score])[:, score != _NONE])
                scores[np.arange(len(best)), best] = _NONE
    return list(np.concatenate(found, axis=1)) if found else [np.zeros(0, np.int64)] * 3


def _negatives(anchors: Vectors, bounds: list[list[dict]], rows: Vectors, primes: list[int], most: int, least: int) -> list[np.ndarray]:
    """Anchor id, positive id, positive score, row id and score of the `most` best rows below each positive."""
    found, step = [np.zeros((5, 0), np.int64)], max(1, SCORES_AT_ONCE // max(len(rows.ids), 1))
    for at in range(0, len(anchors.ids), step):
        some, positives = anchors.take(slice(at, at + step)), bounds[at : at + step]
        owner = np.repeat(np.arange(len(positives)), [len(p) for p in positives])
        positive, score = (np.array([p[k] for own in positives for p in own], np.int64) for k in ("id", "score"))
        highest, lowest = np.full(len(positives), _NONE), np.full(len(positives), np.iinfo(np.int64).max)
        np.maximum.at(highest, owner, score)
        np.minimum.at(lowest, owner, score)
        scores = some.scores(rows, primes)
        fits = (scores <= highest[:, None]) & (100 * scores >= least * np.minimum(lowest, MOST_SCORE)[:, None])
        anchor, row = np.nonzero(fits & (some.labels[:, None] != rows.labels))
        value = scores[anchor, row]
        order = np.lexsort((row, -value, anchor))
        anchor, row, value = anchor[order], row[order], value[order]
        # Each positive's window starts at its anchor's first row that scores no higher.
        first = np.searchsorted(anchor, np.arange(len(positives) + 1))
        above = np.array([np.count_nonzero(value[first[a] : first[a + 1]] > s) for a, s in zip(owner, score)], np.int64)
        for k in range(most):
            place = first[owner] + above + k
            inside = np.flatnonzero(place < first[owner + 1])
            inside = inside[100 * value[place[inside]] >= least * score[inside]]
            place = place[inside]
            found.append(np.stack([some.ids[owner[inside]], positive[inside], score[inside], rows.ids[row[place]], value[place]]))
    return list(np.concatenate(found, axis=1))


def _best(found: DataFrame, keys: list[str], item: str, score: str, most: int) -> DataFrame:
    """Of the finds of all blocks, the `most` best for each key, with their rank."""
    order = Window.partitionBy(*keys).orderBy(F.desc(score), item)
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def hard_negatives(
    vectors: DataFrame, is_anchor: Column, vector: str = "embedding", key: str = "vec_id", label: str = "label",
    n_positives: int = N_POSITIVES, n_negatives: int = N_NEGATIVES, least_percent: int = LEAST_PERCENT,
) -> DataFrame:
    """For each anchor and positive, the best-scoring rows of other labels within a window below the positive's score.

    Components become floor(SCALE * x), and a score is the inner product of these whole numbers.  Higher scores come
    first, ties by smaller key.  An anchor's positives are its first n_positives other rows of the same label.  For
    each, the first n_negatives rows of other labels follow that score at least least_percent and at most 100 percent of it.
    Columns: anchor_id, positive_id, rank, negative_id, positive_score, negative_score.

    Rows take no part if the key, label or vector is null or a component is null or not finite.  Keys and labels are
    whole numbers; of rows with the same key one counts.  Shorter vectors count as padded with zeros.  Vectors so long that a
    score could pass MOST_SCORE fail the job.
    """
    finite = lambda x: F.coalesce(x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False))
    whole = F.transform(vector, lambda x: F.floor(SCALE * x.cast("double")).cast("bigint"))
    usable = vectors.where(F.col(key).isNotNull() & F.col(label).isNotNull() & F.forall(vector, finite))
    rows = usable.select(
        F.col(key).cast("bigint").alias("id"), F.col(label).cast("bigint").alias("label"), is_anchor.alias("anchor"), whole.alias("vector")
    )
    rows = settled(rows.groupBy("id").agg(F.min(F.struct("label", "anchor", "vector")).alias("r")).select("id", "r.*"))
    norm = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    n, n_anchors, size, most = rows.agg(F.count("*"), F.count_if("anchor"), F.max(F.size("vector")), F.max(norm)).first()
    size, most = max(size or 0, 1), int(1.001 * (most or 0)) + 1
    if most > MOST_SCORE:
        raise ValueError("vectors are too long for exact scores in 64 bits")
    primes = primes_for(size, most)

    per_block = max(1, BLOCK_BYTES // (8 * size))
    tasks = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    row_blocks = max(-(-n // per_block), min(tasks, n // LEAST_ROWS), 1)
    anchor_blocks = max(-(-n_anchors // per_block), 1)
    every = lambda blocks: F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    own = lambda blocks: F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")

    def in_blocks(anchors: DataFrame, find: Callable[[pa.Table, Vectors, Vectors], list[np.ndarray]], names: list[str]) -> DataFrame:
        """Apply `find` to each block of anchors with each block of rows."""
        def run(some: pa.Table, others: pa.Table) -> pa.Table:
            some = some.sort_by("id")
            found = find(some, Vectors.of(some, size, primes), Vectors.of(others, size, primes))
            return pa.Table.from_arrays([pa.array(c, pa.int64()) for c in found], names)

        left = anchors.withColumn("a", own(anchor_blocks)).withColumn("b", every(row_blocks)).groupBy("a", "b")
        right = rows.drop("anchor").withColumn("b", own(row_blocks)).withColumn("a", every(anchor_blocks)).groupBy("a", "b")
        return left.cogroup(right).applyInArrow(run, ", ".join(f"{name} bigint" for name in names))

    anchors = rows.where("anchor").drop("anchor")
    positives = in_blocks(anchors, lambda _, a, b: _positives(a, b, primes, n_positives), ["anchor_id", "id", "score"])
    positives = _best(positives, ["anchor_id"], "id", "score", n_positives)
    positives = positives.groupBy("anchor_id").agg(F.collect_list(F.struct("id", "score")).alias("positives"))
    anchors = settled(anchors.join(positives.withColumnRenamed("anchor_id", "id"), "id"))
    names = ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"]
    found = in_blocks(
        anchors, lambda table, a, b: _negatives(a, table.column("positives").to_pylist(), b, primes, n_negatives, least_percent), names
    )
    found = _best(found, ["anchor_id", "positive_id"], "negative_id", "negative_score", n_negatives)
    return found.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
