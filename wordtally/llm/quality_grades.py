"""Grade documents with an ordinal regression on hashed text.

A cumulative-link model has one weight for each hashed feature and one threshold
between each pair of neighbouring grades: P(grade >= k) = logistic(score - t_k),
with t_1 < t_2 < ...  All grades thus share what the text says, and the model gives
both the expected grade and the probability of reaching a grade.

Features are the square roots of the shares of hashed runs of three bytes, so
long and short texts are comparable.  Very short texts, which say little, get
smaller values and stay near the average grade.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtally.llm.boosted_trees import logistic
from wordtally.llm.labelled_rows import labelled_sample
from wordtally.llm.text_batches import Texts, with_text_column

#: Labelled documents that the model is fitted on, at most.
MAX_LABELLED = 4_000
FEATURE_BITS = 12
#: Documents are kept if they probably reach this grade.
KEPT_GRADE = 1
#: Texts of this length count half as much as long ones.
DOUBT_BYTES = 50
ROWS_AT_ONCE = 512


def hashed_features(texts: Texts) -> np.ndarray:
    """A row of 2**FEATURE_BITS values for each text; all 0 for texts of fewer than three bytes."""
    width = 1 << FEATURE_BITS
    data = texts.data.astype(np.uint32)
    runs = (data[:-2] | data[1:-1] << 8 | data[2:] << 16) * np.uint32(2654435761) >> np.uint32(32 - FEATURE_BITS)
    out = np.zeros((len(texts), width), np.float32)
    for row, (a, b) in enumerate(zip(texts.offsets[:-1], texts.offsets[1:])):
        if b - a > 2:
            out[row] = np.bincount(runs[a : b - 2], minlength=width)
            out[row] /= b - a - 2 + DOUBT_BYTES
    return np.sqrt(out, out=out)


@dataclass
class OrdinalModel:
    """weights: one per feature; thresholds: rising, one for each grade above 0."""

    weights: np.ndarray
    thresholds: np.ndarray

    def tails(self, rows: np.ndarray) -> np.ndarray:
        """P(grade >= k) in column k - 1."""
        return logistic((rows @ self.weights)[:, None] - self.thresholds)


def fit_ordinal(rows: np.ndarray, grades: np.ndarray, n_grades: int, steps: int = 400, rate: float = 0.1, penalty: float = 1e-5) -> OrdinalModel:
    """Fit all weights and thresholds together by gradient steps (Adam) on the ordinal log-likelihood.

    The thresholds are the first one and positive gaps after it, which keeps them in order.  Without
    rows every grade is equally likely.
    """
    share = np.array([(grades >= k).sum() + (n_grades - k) / n_grades for k in range(1, n_grades)]) / (len(grades) + 1)
    cuts = -np.log(share / (1 - share))
    params = np.concatenate([np.zeros(rows.shape[1]), cuts[:1], np.log(np.maximum(np.diff(cuts), 1e-2))])
    first, second, width = np.zeros_like(params), np.zeros_like(params), rows.shape[1]
    above, below = np.maximum(grades - 1, 0), np.minimum(grades, n_grades - 2)
    for step in range(1, steps + 1 if len(grades) else 1):
        gaps = np.exp(params[width + 1 :])
        thresholds = params[width] + np.append(0, np.cumsum(gaps))
        tails = logistic((rows @ params[:width].astype(np.float32))[:, None] - thresholds)
        at = np.arange(len(grades))
        reach = np.where(grades > 0, tails[at, above], 1.0)
        exceed = np.where(grades < n_grades - 1, tails[at, below], 0.0)
        chance = np.maximum(reach - exceed, 1e-9)
        up, down = reach * (1 - reach) / chance, exceed * (1 - exceed) / chance
        per_cut = np.zeros((len(grades), n_grades - 1))
        np.add.at(per_cut, (at, above), np.where(grades > 0, -up, 0))
        np.add.at(per_cut, (at, below), np.where(grades < n_grades - 1, down, 0))
        cut_slope = per_cut.mean(axis=0)
        tail_slope = np.cumsum(cut_slope[::-1])[::-1]
        slope = np.concatenate([
            rows.T @ ((up - down) / len(grades)).astype(np.float32) - penalty * params[:width], tail_slope[:1], tail_slope[1:] * gaps,
        ])
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope**2
        params += rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
    return OrdinalModel(params[:width].astype(np.float32), params[width] + np.append(0, np.cumsum(np.exp(params[width + 1 :]))))


def fit_grades(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> OrdinalModel:
    """Fit on labelled documents: grade 0 is poor text, 1 readable but toxic, 2 readable and clean.

    A document without a quality label is left out; one without a toxicity label counts as clean.
    """

    def features(column: pa.Array) -> pa.Array:
        return pa.array([row.astype(np.float16).tobytes() for row in hashed_features(Texts.of(column))], pa.binary())

    grade = F.when(F.col("quality") == 0, 0).when(F.col("toxic") == 1, 1).when(F.col("quality") == 1, 2)
    sample = labelled_sample(docs.select("doc_id", "text"), labels, grade, max_labelled)
    rows = with_text_column(sample, "text", "features", "binary", features).select("doc_id", "features", "target").collect()
    rows = sorted(rows, key=lambda r: (r.doc_id, bytes(r.features)))
    matrix = np.frombuffer(b"".join(r.features for r in rows), np.float16).reshape(-1, 1 << FEATURE_BITS)
    return fit_ordinal(matrix.astype(np.float32), np.array([r.target for r in rows], int), 3)


def with_grades(docs: DataFrame, model: OrdinalModel, text: str = "text", into: str = "grades") -> DataFrame:
    """Add a column with expected_grade, tail_probability (of reaching KEPT_GRADE), and kept.

    A null or empty text says nothing in its favour: it has the grade that the thresholds alone give, and is
    not kept.  Every row is judged by itself, so repeated rows are judged alike.
    """

    def judge(column: pa.Array) -> pa.Array:
        parts = [Texts.of(column.slice(i, ROWS_AT_ONCE)) for i in range(0, len(column), ROWS_AT_ONCE)]
        tails = np.concatenate([model.tails(hashed_features(p)) for p in parts])
        some = np.concatenate([np.diff(p.offsets) > 0 for p in parts])
        reached = tails[:, KEPT_GRADE - 1]
        return pa.StructArray.from_arrays(
            [pa.array(tails.sum(axis=1)), pa.array(reached), pa.array(some & (reached >= 0.5))],
            ["expected_grade", "tail_probability", "kept"],
        )

    return with_text_column(docs, text, into, "struct<expected_grade:double,tail_probability:double,kept:boolean>", judge)


def document_grades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its expected grade, the probability that it is readable, and whether it is kept."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    model = fit_grades(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return with_grades(docs, model).select("doc_id", "grades.*")
