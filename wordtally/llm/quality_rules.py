"""Quality rules learned over document statistics.

Two fixed rules reject texts that are very short or mostly repeat themselves.
Boosted trees over per-document statistics judge the rest.  More symbols, more
repeated lines or more repeated phrases never raise a document's score.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtally.llm import boosted_trees
from wordtally.llm.labelled_rows import labelled_sample
from wordtally.llm.text_batches import Spans, Texts, mix, spaced_words, windows, with_text_column, words

#: Labelled documents that the trees are fitted on, at most.
MAX_LABELLED = 20_000
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
#: Statistics that the trees read, and whether the score may only fall (-1) as one grows.
FEATURES = {
    "log_words": 0, "chars_per_word": 0, "symbols_per_word": -1, "duplicate_lines": -1, "repeated_words": -1,
    "upper_case": 0, "exclamation_marks": 0, "digits": 0, "words_per_line": 0, "words_without_letters": 0,
}


def _among(characters: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(characters)] = True
    return table


SYMBOLS, UPPER, DIGITS, MARKS = map(_among, (b"#*$%&|<>", bytes(range(65, 91)), bytes(range(48, 58)), b"!"))
LETTERS = _among(bytes([*range(65, 91), *range(97, 123), *range(128, 256)]))
LINE = ~_among(b"\n")


def _repeats(group: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each code: whether its group holds it more than once, and whether it did before."""
    codes = mix(codes + mix(group.astype(np.uint64)))
    order = np.argsort(codes, kind="stable")
    same = codes[order][1:] == codes[order][:-1]
    twice, later = np.zeros(len(codes), bool), np.zeros(len(codes), bool)
    later[order[1:][same]] = True
    twice[order[:-1][same]] = True
    return twice | later, later


def document_statistics(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Exact counts (COUNTS) and the features made from them (FEATURES), a row for each text."""
    texts = Texts.of(column)
    found = words(texts, spaced_words())
    n_words = np.diff(found.first)
    in_word = spaced_words()[texts.data]
    word_chars = texts.count(in_word & ((texts.data & 0xC0) != 0x80))

    lines = words(texts, LINE)
    has_word = np.searchsorted(found.starts, lines.ends) > np.searchsorted(found.starts, lines.starts)
    lines = Spans(texts, lines.starts[has_word], lines.ends[has_word])
    dup_lines = np.bincount(lines.text_of[_repeats(lines.text_of, lines.codes)[1]], minlength=len(texts))

    at, codes = windows(found, 3)
    at = at[_repeats(found.text_of[at], codes)[0]]
    repeated = np.zeros(len(found.starts), bool)
    for k in range(3):
        repeated[at + k] = True
    n_repeat = np.bincount(found.text_of[repeated], minlength=len(texts))

    symbols = texts.count(SYMBOLS[texts.data])
    letters = np.append(0, np.cumsum(LETTERS[texts.data]))
    wordless = np.bincount(found.text_of[letters[found.ends] == letters[found.starts]], minlength=len(texts))
    some, chars, n_lines = np.maximum(n_words, 1), np.maximum(word_chars, 1), np.maximum(np.diff(lines.first), 1)
    counts = np.stack([n_words, word_chars, symbols, dup_lines, n_repeat], axis=1)
    features = np.stack([
        np.log1p(n_words), word_chars / some, symbols / some, dup_lines / n_lines, n_repeat / some,
        texts.count(UPPER[texts.data]) / chars, texts.count(MARKS[texts.data]) / some,
        texts.count(DIGITS[texts.data]) / chars, n_words / n_lines, wordless / some,
    ], axis=1)
    return counts, features


def fit_rules(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> boosted_trees.BoostedTrees:
    """Fit the trees on at most max_labelled documents with a quality label (0 or 1)."""

    def features(column: pa.Array) -> pa.Array:
        return pa.array(list(document_statistics(column)[1]), pa.list_(pa.float64()))

    sample = labelled_sample(docs.select("doc_id", "text"), labels, F.col("quality"), max_labelled)
    rows = with_text_column(sample, "text", "features", "array<double>", features).select("doc_id", "features", "target")
    rows = sorted(rows.collect(), key=lambda r: (r.doc_id, r.features))
    return boosted_trees.fit(
        np.array([r.features for r in rows]).reshape(-1, len(FEATURES)), np.array([r.target for r in rows], float),
        np.array([*FEATURES.values()]),
    )


def with_quality(docs: DataFrame, model: boosted_trees.BoostedTrees, text: str = "text", into: str = "quality") -> DataFrame:
    """Add a column with the exact counts of each text, base_failed, score (0 to 1) and kept.

    A null text counts as one without words, and fails for being too short.
    """
    kind = f"struct<{','.join(f'{c}:bigint' for c in COUNTS)},base_failed:boolean,score:double,kept:boolean>"

    def judge(column: pa.Array) -> pa.Array:
        counts, features = document_statistics(column)
        failed = (counts[:, 0] < MIN_WORDS) | (100 * counts[:, 4] > MAX_REPEATED_PERCENT * counts[:, 0])
        score = model.probability(features)
        return pa.StructArray.from_arrays(
            [*map(pa.array, counts.T), pa.array(failed), pa.array(score), pa.array(~failed & (score >= 0.5))],
            [*COUNTS, "base_failed", "score", "kept"],
        )

    return with_text_column(docs, text, into, kind, judge)


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its counts, whether a fixed rule rejects it, and whether it is kept."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    model = fit_rules(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return with_quality(docs, model).select("doc_id", *[f"quality.{c}" for c in COUNTS], "quality.base_failed", "quality.kept", "quality.score")
