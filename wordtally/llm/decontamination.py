"""Benchmark decontamination: find where documents quote the items of a benchmark.

Multi-pattern search in the manner of Wu and Manber, with words as symbols.
Every item gives its windows of consecutive words (13 unless told otherwise; a
shorter item is one window).  A shift table, indexed by the hash of a block of
two words, says how far a search position may move without passing a window.
Where it says 0, the block's bucket names the windows that may end there, and
comparing their words one by one confirms an occurrence.  Many positions move at
once, each through its own stretch of the texts.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtally.llm.text_batches import Texts, letter_words, lower_ascii, with_text_column, words

WINDOW_WORDS = 13
#: Benchmark text that one set of tables may hold; a larger benchmark is searched in several passes.
TABLE_BYTES = 64 << 20
SHIFT_BITS = 18
STRETCH = 256

FOUND = "array<struct<item:string,first_word:bigint,n_words:bigint>>"


def _blocks(codes: np.ndarray, size: int) -> np.ndarray:
    """Hash of the `size` words that end at each position (meaningless before position size - 1)."""
    if size == 1:
        return codes
    out = codes.copy()
    out[1:] += codes[:-1] * np.uint64(0x9E3779B97F4A7C15)
    return out


@dataclass
class SearchTables:
    """Shift table and buckets for windows of at least `shortest` words."""

    shortest: int
    shift: np.ndarray
    bucket_keys: np.ndarray
    bucket_starts: np.ndarray
    codes: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    items: np.ndarray

    @classmethod
    def build(cls, patterns: list[tuple[int, np.ndarray]]) -> SearchTables:
        """patterns: (item index, codes of its words)."""
        shortest = min(len(p) for _, p in patterns)
        block = min(2, shortest)
        heads = np.concatenate([_blocks(p[:shortest], block) for _, p in patterns]).reshape(-1, shortest)
        shift = np.full(1 << SHIFT_BITS, shortest - block + 1, np.int64)
        for k in range(block - 1, shortest):
            np.minimum.at(shift, heads[:, k] >> np.uint64(64 - SHIFT_BITS), shortest - 1 - k)
        order = np.argsort(heads[:, -1], kind="stable")
        keys, first = np.unique(heads[order, -1], return_index=True)
        patterns = [patterns[i] for i in order]
        lengths = np.array([len(p) for _, p in patterns])
        return cls(
            shortest, shift, keys, np.append(first, len(patterns)), np.concatenate([p for _, p in patterns]),
            np.cumsum(lengths) - lengths, lengths, np.array([i for i, _ in patterns]),
        )

    def search(self, codes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First words of all occurrences, and the pattern found at each; text i has codes[first[i]:first[i + 1]]."""
        blocks = _blocks(codes, min(2, self.shortest))
        at, end = first[:-1] + self.shortest - 1, first[1:]
        at, end = at[at < end], end[at < end]
        pieces = -((at - end) // STRETCH)
        nth = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        text_end = np.repeat(end, pieces)
        at = np.repeat(at, pieces) + nth * STRETCH
        end = np.minimum(at + STRETCH, text_end)
        stops = []
        while len(at):
            step = self.shift[blocks[at] >> np.uint64(64 - SHIFT_BITS)]
            stops.append(np.stack([at, text_end])[:, step == 0])
            at = at + np.maximum(step, 1)
            more = at < end
            at, end, text_end = at[more], end[more], text_end[more]
        at, text_end = np.concatenate(stops, axis=1) if stops else np.zeros((2, 0), np.int64)
        bucket = np.minimum(np.searchsorted(self.bucket_keys, blocks[at]), len(self.bucket_keys) - 1)
        hit = self.bucket_keys[bucket] == blocks[at]
        at, text_end, bucket = at[hit], text_end[hit], bucket[hit]
        sizes = self.bucket_starts[bucket + 1] - self.bucket_starts[bucket]
        pattern = np.repeat(self.bucket_starts[bucket] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        begin, text_end = np.repeat(at - self.shortest + 1, sizes), np.repeat(text_end, sizes)
        k = 0
        fits = begin + self.lengths[pattern] <= text_end
        begin, pattern = begin[fits], pattern[fits]
        while len(begin) and k < self.lengths[pattern].max():
            beyond = k >= self.lengths[pattern]
            inside = np.where(beyond, 0, k)
            same = beyond | (codes[begin + inside] == self.codes[self.starts[pattern] + inside])
            begin, pattern = begin[same], pattern[same]
            k += 1
        return begin, pattern


def _item_windows(texts: list[str | None], window: int) -> list[SearchTables]:
    """Tables for the full windows and, apart from them, for items shorter than a window."""
    found = words(Texts.of(pa.array(texts, pa.large_string())), letter_words(), lower_ascii())
    full, short = [], []
    for i in range(len(texts)):
        codes = found.codes[found.first[i] : found.first[i + 1]]
        if len(codes) >= window:
            full += [(i, codes[k : k + window]) for k in range(len(codes) - window + 1)]
        elif len(codes):
            short.append((i, codes))
    return [SearchTables.build(p) for p in (full, short) if p]


def with_passages(
    docs: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id", item_text: str = "text",
    window: int = WINDOW_WORDS, into: str = "passages",
) -> DataFrame:
    """Add a column that lists the benchmark passages each document quotes.

    `into` holds n_words (words of the document) and found: an array of (item, first_word, n_words), with
    item ids as strings and overlapping windows of one item joined.  Words are runs of ASCII letters, digits
    and non-ASCII characters; A-Z count as a-z.  A null or empty text has no words and quotes nothing, and
    neither does an item without words.  Repeated documents and items each give their own results.

    The tables of a benchmark of up to TABLE_BYTES of text are broadcast at once.  A larger one is cut into
    parts of that size, and the documents pass through one search for each.
    """
    items = benchmark.select(F.col(item).cast("string").alias("item"), F.col(item_text).alias("text")).where("text is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = 1 + size // TABLE_BYTES
    docs = docs.drop(into)
    for part in range(parts):
        rows = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(parts)) == part).collect()
        found = with_text_column(docs, text, "_part", f"struct<n_words:bigint,found:{FOUND}>", _searcher(rows, window, docs))
        so_far = F.col("_part") if part == 0 else F.struct(
            F.col("_part.n_words").alias("n_words"), F.concat(f"{into}.found", "_part.found").alias("found")
        )
        docs = found.withColumn(into, so_far).drop("_part")
    return docs


def _searcher(items: list, window: int, docs: DataFrame):
    names = np.array([i.item for i in items], object)
    shared = docs.sparkSession.sparkContext.broadcast(_item_windows([i.text for i in items], window))

    def search(column: pa.Array) -> pa.Array:
        found = words(Texts.of(column), letter_words(), lower_ascii())
        hits = [np.zeros((3, 0), np.int64)]
        for tables in shared.value:
            begin, pattern = tables.search(found.codes, found.first)
            hits.append(np.stack([begin, begin + tables.lengths[pattern], tables.items[pattern]]))
        begin, stop, item = np.concatenate(hits, axis=1)
        doc = found.text_of[begin]
        order = np.lexsort((begin, item, doc))
        begin, stop, item, doc = begin[order], stop[order], item[order], doc[order]
        new = np.ones(len(begin), bool)
        new[1:] = (doc[1:] != doc[:-1]) | (item[1:] != item[:-1]) | (begin[1:] > stop[:-1])
        last = np.append(new[1:], True)[: len(new)]
        begin, stop, item, doc = begin[new], stop[last], item[new], doc[new]
        spans = pa.StructArray.from_arrays(
            [pa.array(names[item], pa.string()), pa.array(begin - found.first[doc]), pa.array(stop - begin)],
            ["item", "first_word", "n_words"],
        )
        offsets = np.searchsorted(doc, np.arange(len(column) + 1)).astype(np.int32)
        return pa.StructArray.from_arrays(
            [pa.array(np.diff(found.first)), pa.ListArray.from_arrays(offsets, spans)], ["n_words", "found"]
        )

    return search


def quoted_words(passages: str = "passages") -> Column:
    """How many words of a document lie in at least one passage."""
    spans = F.array_sort(F.transform(f"{passages}.found", lambda s: F.struct(s.first_word, (s.first_word + s.n_words).alias("stop"))))
    zero = F.struct(F.lit(0).cast("bigint").alias("upto"), F.lit(0).cast("bigint").alias("total"))
    return F.aggregate(
        spans,
        zero,
        lambda a, s: F.struct(
            F.greatest(a.upto, s.stop).alias("upto"),
            (a.total + F.greatest(F.lit(0), s.stop - F.greatest(a.upto, s.first_word))).alias("total"),
        ),
        lambda a: a.total,
    )


def is_contaminated(passages: str = "passages", one_in: int = 20) -> Column:
    """True where passages make up at least one in `one_in` words of a document."""
    hit = quoted_words(passages)
    return (hit > 0) & (one_in * hit >= F.col(f"{passages}.n_words"))


def remove_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents, all columns as they were, without those that quote the benchmark too much."""
    columns = docs.columns
    return with_passages(docs, benchmark).where(~is_contaminated()).select(*[f"`{c}`" for c in columns])


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: words, words quoted from the benchmark, the items quoted, and whether that is too much."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    benchmark = spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    items = F.array_sort(F.array_distinct("passages.found.item"))
    return with_passages(docs, benchmark).select(
        "doc_id",
        "passages.n_words",
        quoted_words().alias("n_hit"),
        F.size(items).cast("bigint").alias("n_items"),
        F.sha2(F.concat_ws(",", items), 256).alias("items_sha256"),
        is_contaminated().alias("contaminated"),
    )
