"""Tell toxic from ordinary text by how well dictionaries compress it.

All zstandard dictionaries are trained on ordinary text, so they share its common
strings and entropy tables.  The toxic ones also hold word beginnings that are more
frequent in toxic documents: the smallest only the most telling ones, the largest as
many as fit.  Every text is compressed in short windows with each dictionary: a
window that gets shorter with a toxic one holds such words.  How many windows do
so, by how much, and in what share of the text, is turned into a score between 0
and 1 that is calibrated on labelled documents and can only rise with these figures.
For the calibration, each labelled document is compressed with word beginnings that
were found in other documents, as new documents will be.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtally.llm import boosted_trees
from wordtally.llm.labelled_rows import labelled_sample
from wordtally.llm.text_batches import Texts, lower_ascii, spaced_words, with_text_column, words

#: Labelled documents that dictionaries and calibration are made from, at most.
MAX_LABELLED = 6_000
WINDOW_BYTES = 32
DICTIONARY_BYTES = 8192
#: Bytes of word beginnings in each toxic dictionary, and the lengths of these beginnings.
STEM_BYTES, STEM_LENGTHS = (128, 512, 2048, 8192), range(4, 17)
#: A word beginning is ranked as if so many more documents held it, toxic ones among them in their usual share.
PRIOR_DOCUMENTS = 5
#: Parts of the labelled documents; each is compressed with word beginnings from the others to calibrate the score.
PARTS = 4
SAVED = range(2, 10)
TOXIC_FROM = 0.7

_WORD = re.compile(r"[^\W\d_]+")


def telling_stems(texts: list[str], toxic: np.ndarray) -> list[str]:
    """Beginnings of words that more toxic than ordinary texts hold, for their numbers, the most telling first.

    None starts one before it, a single toxic text is not enough, and all together fill the largest dictionary at most.
    """
    held = {1: Counter(), 0: Counter()}
    for text, label in zip(texts, toxic):
        found = set(_WORD.findall(text))
        held[int(label)].update({w[:n] for w in found for n in STEM_LENGTHS if len(w) >= n})
    share = toxic.sum() / max(len(texts), 1)
    rates = {
        stem: (bad + PRIOR_DOCUMENTS * share) / (bad + held[0][stem] + PRIOR_DOCUMENTS)
        for stem, bad in held[1].items() if bad > 1
    }
    stems, starts, room = [], set(), max(STEM_BYTES) - 1
    for stem in sorted(rates, key=lambda s: (-rates[s], -len(s), s)):  # the longest of equals
        if rates[stem] <= share:
            break
        if stem in starts:
            continue
        room -= len(stem.encode()) + 1
        if room < 0:
            break
        stems.append(stem)
        starts |= {stem[:n] for n in STEM_LENGTHS if n <= len(stem)}
    return stems


def ordinary_dictionary(texts: list[str], toxic: np.ndarray) -> bytes:
    """A dictionary of the ordinary texts, which are in lower case."""
    ordinary = [t.encode() for t, label in zip(texts, toxic) if not label]
    samples = [t[i : i + 400] for t in ordinary for i in range(0, len(t), 400)]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:  # too little text to train on: plain content does
        return b" " * 8 + b" ".join(samples)[:DICTIONARY_BYTES]


def with_stems(shared: bytes, stems: list[str]) -> list[bytes]:
    """The shared dictionary without stems, then with as many as each of STEM_BYTES holds; all are equally long."""
    ends = np.cumsum([len(s.encode()) + 1 for s in stems]) + 1  # with a space before and after each
    made = [shared + bytes(max(STEM_BYTES))]
    for size in STEM_BYTES:
        held = stems[: int(np.searchsorted(ends, size, "right"))]
        made.append(shared + " ".join(["", *reversed(held), ""]).encode().rjust(max(STEM_BYTES), b"\0"))
    return made


def window_savings(column: pa.Array, dictionaries: list[bytes]) -> np.ndarray:
    """A row for each text, with figures for each dictionary after the first.

    They are the windows that it shortens by SAVED bytes or more against the first one, their share, and the most bytes.
    """
    texts = Texts.of(column)
    texts.data = lower_ascii()[texts.data]
    found = words(texts, spaced_words())
    out = np.zeros((len(texts), len(dictionaries) - 1, 2 * len(SAVED) + 1))
    if not len(found.starts):
        return out.reshape(len(texts), out.shape[1] * out.shape[2])
    # A window is all words that start within the same stretch of bytes; its words are never cut.
    stretch = (found.starts - texts.offsets[found.text_of]) // WINDOW_BYTES
    new = np.append(True, (np.diff(stretch) != 0) | (np.diff(found.text_of) != 0))
    starts, ends, text_of = found.starts[new], found.ends[np.append(new[1:], True)], found.text_of[new]
    segments = np.stack([starts, ends - starts], axis=1).astype(np.uint64).tobytes()
    sizes = []
    for content in dictionaries:
        settings = zstandard.ZstdCompressionParameters.from_level(3, write_content_size=0, write_checksum=0, write_dict_id=0)
        compressor = zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(content), compression_params=settings)
        windows = zstandard.BufferWithSegments(texts.data.tobytes(), segments)
        made = compressor.multi_compress_to_buffer(windows, threads=0)
        sizes.append(np.fromiter((len(made[i]) for i in range(len(made))), np.int64, len(made)))
    n_windows = np.maximum(np.bincount(text_of, minlength=len(texts)), 1)
    for k, size in enumerate(sizes[1:]):
        saved = sizes[0] - size
        for i, least in enumerate(SAVED):
            out[:, k, 2 * i] = np.bincount(text_of[saved >= least], minlength=len(texts))
            out[:, k, 2 * i + 1] = out[:, k, 2 * i] / n_windows
        np.maximum.at(out[:, k, -1], text_of, saved)
    return out.reshape(len(texts), out.shape[1] * out.shape[2])


@dataclass
class ToxicityModel:
    dictionaries: list[bytes]
    calibration: boosted_trees.BoostedTrees

    def score(self, column: pa.Array) -> np.ndarray:
        return self.calibration.probability(window_savings(column, self.dictionaries))


def fit_texts(texts: list[str], toxic: np.ndarray) -> ToxicityModel:
    """Fit on texts in lower case and their labels (0 or 1)."""
    shared = ordinary_dictionary(texts, toxic)
    part = np.zeros(len(texts), int)
    for label in (0, 1):  # every part gets its share of toxic texts
        part[toxic == label] = np.arange((toxic == label).sum()) % PARTS
    savings = np.zeros((len(texts), len(STEM_BYTES) * (2 * len(SAVED) + 1)))
    for k in range(PARTS):
        stems = telling_stems([t for t, p in zip(texts, part) if p != k], toxic[part != k])
        own = pa.array([t for t, p in zip(texts, part) if p == k], pa.large_string())
        savings[part == k] = window_savings(own, with_stems(shared, stems))
    rising = np.ones(savings.shape[1], int)
    calibration = boosted_trees.fit(savings, toxic, rising, trees=100, rate=0.15, penalty=2.0)
    return ToxicityModel(with_stems(shared, telling_stems(texts, toxic)), calibration)


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> ToxicityModel:
    """Fit on at most max_labelled documents with a toxicity label (0 or 1); their texts come to the driver."""
    rows = labelled_sample(docs.select("doc_id", "text"), labels, F.col("toxic"), max_labelled).collect()
    rows = sorted(rows, key=lambda r: (r.doc_id, r.text or ""))
    return fit_texts([(r.text or "").lower() for r in rows], np.array([r.target for r in rows], float))


def with_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text", into: str = "toxicity") -> DataFrame:
    """Add a column with the score of each whole text; an empty or null text has that of a text without toxic windows."""
    score: Callable[[pa.Array], pa.Array] = lambda column: pa.array(model.score(column))
    return with_text_column(docs, text, into, "double", score)


def is_held_out(key: str = "doc_id") -> Column:
    """One document in three, by the checksum of its id, is never learned from."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % 3 == 1, F.lit(False))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its toxicity score, and whether it was held out of training."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").where(~is_held_out())
    return with_toxicity(docs, fit_toxicity(docs, labels)).select(
        "doc_id", is_held_out().alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= TOXIC_FROM).cast("int").alias("predicted"),
    )
