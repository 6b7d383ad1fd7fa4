"""Group near-duplicate documents by the similarity of their word shingles.

MinHash samples of every document serve twice.  Bands of them send similar
documents to common buckets.  Folded into a small bitmap of parities (an odd
sketch), they also tell from the bits in which two documents differ how similar
these are, which discards most chance neighbours cheaply.  A second sketch holds the
parities of all shingles: sets differ in at least as many shingles as their sketches do
in bits, which is nearly exact for short documents.  What remains is checked on the full
shingle sets, so that every link is exact.

Documents with equal sets form a class, and only one of each class is compared.
Within a bucket each class is first compared with one leader, then with others in
a few more turns, which connects large groups.  At last those classes of a bucket are
compared with each other that are not connected by then.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtally.llm.text_batches import Texts, lower_ascii, mix, spaced_words, windows, with_text_column, words
from wordtally.session import new_run_folder

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 80
#: 40 bands of 6 samples: documents that are 80 % alike share no band once in 190,000 pairs, those 40 % alike
#: share one in six, and those 10 % alike one in 25,000.
BANDS, BAND_SAMPLES = 40, 6
SAMPLES = BANDS * BAND_SAMPLES
SKETCH_BITS = 1024
#: Two documents that are 80 % alike differ in 88 bits on average, with a deviation of 11; this is five more.
MOST_DIFFERENT_BITS = 143
#: Turns with one leader for each bucket, before all pairs that are left are compared.
LEADER_TURNS = 2

_MULTIPLY, _ADD = (mix(np.arange(SAMPLES, dtype=np.uint64) + np.uint64(seed)).astype(np.uint32) for seed in (1, 1000))
_MULTIPLY |= np.uint32(1)


def shingle_sets(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingle hashes of all texts, and where those of each text start.

    A text with fewer words than a shingle gives all its words as one; one without words gives none.
    """
    found = words(Texts.of(column), spaced_words(), lower_ascii())
    at, codes = windows(found, size)
    n_words = np.diff(found.first)
    few = np.flatnonzero((n_words > 0) & (n_words < size))
    text_of = found.text_of[at]
    if len(few):
        short = np.zeros(len(few), np.uint64)
        for k in range(size - 1):
            inside = n_words[few] > k
            code = found.codes[np.minimum(found.first[few] + k, len(found.codes) - 1)]
            short = np.where(inside, mix(short * np.uint64(31) + code), short)
        text_of, codes = np.append(text_of, few), np.append(codes, short)
    _, once = np.unique(mix(codes + mix(text_of.astype(np.uint64))), return_index=True)
    once = once[np.argsort(text_of[once], kind="stable")]
    return codes[once], np.searchsorted(text_of[once], np.arange(len(n_words) + 1))


def _signatures(column: pa.Array, size: int) -> pa.Array:
    """Size and hash of each text's shingle set, its band keys and its two sketches; no bands for an empty set."""
    codes, first = shingle_sets(column, size)
    n = np.diff(first)
    some = np.flatnonzero(n)
    whole, bands, sketch = np.zeros((len(n), 2), np.uint64), np.zeros((len(some), BANDS), np.uint64), []
    if len(some):
        starts = first[:-1][some]
        for i, salt in enumerate((17, 71)):
            whole[some, i] = np.add.reduceat(mix(codes + np.uint64(salt)), starts)
        values = (codes >> np.uint64(32)).astype(np.uint32)
        samples = np.stack([np.minimum.reduceat(values * m + a, starts) for m, a in zip(_MULTIPLY, _ADD)]).astype(np.uint64)
        for i, sample in enumerate(samples):
            bands[:, i // BAND_SAMPLES] = mix(bands[:, i // BAND_SAMPLES] + sample + np.uint64(i << 32))
        bit = mix(samples + (np.arange(SAMPLES, dtype=np.uint64) << np.uint64(32))[:, None]) % np.uint64(SKETCH_BITS)
        row = np.repeat(np.arange(len(some)), n[some])
        sketch = np.hstack([
            _parities(np.arange(len(some)), bit, len(some)), _parities(row, mix(codes + np.uint64(5)) % np.uint64(SKETCH_BITS), len(some)),
        ]).ravel()
    lists = lambda values, width: pa.ListArray.from_arrays(
        np.append(0, np.cumsum((n > 0) * width)).astype(np.int32), pa.array(values, pa.int64())
    )
    return pa.StructArray.from_arrays(
        [
            pa.array(n, pa.int64()), pa.array(whole[:, 0].view(np.int64)), pa.array(whole[:, 1].view(np.int64)),
            lists(bands.ravel().view(np.int64), BANDS), lists(sketch, 2 * SKETCH_BITS // 64),
        ],
        ["n_shingles", "set_a", "set_b", "bands", "sketch"],
    )


def _parities(rows: np.ndarray, bits: np.ndarray, n_rows: int) -> np.ndarray:
    """A bitmap for each row, as 64-bit numbers: which of its bits occur an odd number of times."""
    odd = np.bincount((rows * SKETCH_BITS + bits.astype(np.int64)).ravel(), minlength=n_rows * SKETCH_BITS) & 1
    return np.packbits(odd.astype(bool)).view(np.int64).reshape(n_rows, -1)


def different_bits(a: Column, b: Column, which: int = 0) -> Column:
    """Bits in which two documents' sketches differ: those of the samples (0), or those of all shingles (1)."""
    words = range(which * SKETCH_BITS // 64, (which + 1) * SKETCH_BITS // 64)
    return reduce(Column.__add__, [F.bit_count(F.get(a, i).bitwiseXOR(F.get(b, i))) for i in words])


class _Steps:
    """Writes each intermediate table to a folder that all executors share, so that no lost one costs more than its own step."""

    def __init__(self, spark: SparkSession):
        self.spark, self.folder, self.n = spark, new_run_folder(spark, "near-duplicates"), 0

    def keep(self, table: DataFrame) -> DataFrame:
        self.n += 1
        table.write.parquet(path := f"{self.folder}/{self.n}")
        return self.spark.read.schema(table.schema).parquet(path)


def connected_components(edges: DataFrame, keep) -> DataFrame:
    """For links (a, b) between numbers: each number that is not the smallest of its component (node), and that one (root).

    Every round links the larger neighbours of each node to its smallest neighbour, then the smaller ones
    likewise, until nothing changes.  `keep` stores a round's table and returns it.
    """
    links = edges.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).where("node > root").distinct()
    state = None
    while True:
        links = keep(links)
        before, state = state, links.agg(F.count("*"), F.sum(F.xxhash64("node", "root") % (1 << 31))).first()
        if state == before:
            return links
        both = links.union(links.select("root", "node").toDF("node", "root"))
        least = both.groupBy("node").agg(F.least(F.min("root"), F.col("node")).alias("least"))
        larger = both.where("root > node").join(least, "node").select(F.col("root").alias("node"), F.col("least").alias("root"))
        least = larger.groupBy("node").agg(F.min("root").alias("least"))
        smaller = larger.join(least, "node").where("root > least").select(F.col("root").alias("node"), F.col("least").alias("root"))
        links = smaller.union(least.toDF("node", "root")).distinct()


def near_duplicate_groups(
    docs: DataFrame, text: str = "text", key: str = "doc_id", shingle_words: int = SHINGLE_WORDS, similar_percent: int = SIMILAR_PERCENT
) -> DataFrame:
    """A row for each document: `key`, n_shingles, and component_id, the smallest key of its group.

    Words are separated by ASCII white space, and A-Z count as a-z.  Documents are linked if their sets of
    distinct shingles share at least similar_percent of their union; groups are what links connect.  A document
    with fewer words than a shingle has one shingle, all its words.  One without words, null included, is linked
    with nothing.  Keys are whole numbers and name one text each; a repeated row repeats its result.  A row
    without a key is compared with nothing and has no component_id.  The bands fit similar_percent of 80 or more.
    """
    steps = _Steps(docs.sparkSession)
    rows = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
    kind = "struct<n_shingles:bigint,set_a:bigint,set_b:bigint,bands:array<bigint>,sketch:array<bigint>>"
    signed = with_text_column(rows, "text", "s", kind, lambda column: _signatures(column, shingle_words))
    signed = steps.keep(signed.select("id", "s.*"))
    classes = signed.where("n_shingles > 0 and id is not null").groupBy("set_a", "set_b").agg(
        F.min("id").alias("rep"), F.first("bands").alias("bands"), F.first("sketch").alias("sketch"),
        F.first("n_shingles").alias("n"),
    )
    classes = steps.keep(classes)

    bands = classes.select("rep", F.explode("bands").alias("band"))
    several = bands.groupBy("band").agg(F.count("*").alias("n")).where("n > 1").select("band")
    shared = steps.keep(bands.join(several, "band"))
    sketches = classes.select("rep", "n", "sketch")
    others = sketches.toDF("other", "other_n", "other_sketch")
    bits = different_bits(F.col("sketch"), F.col("other_sketch"))
    both, differing = F.col("n") + F.col("other_n"), different_bits(F.col("sketch"), F.col("other_sketch"), 1)
    maybe_similar = (
        (100 * F.least("n", "other_n") >= similar_percent * F.greatest("n", "other_n"))
        & (100 * (both - differing) >= similar_percent * (both + differing))
        & (bits <= MOST_DIFFERENT_BITS)
    )

    def similar(pairs: DataFrame) -> DataFrame:
        """Of the pairs (a, b), those whose full sets are alike."""
        ids = pairs.select("a").union(pairs.select("b")).distinct().toDF("id")
        sets = with_text_column(
            rows.join(ids, "id", "left_semi"), "text", "set", "array<bigint>",
            lambda column: pa.ListArray.from_arrays(*_as_lists(*shingle_sets(column, shingle_words))),
        )
        sets = steps.keep(sets.select("id", "set"))
        both = pairs.join(sets.toDF("a", "set_a"), "a").join(sets.toDF("b", "set_b"), "b")
        common = F.size(F.array_intersect("set_a", "set_b"))
        union = F.size("set_a") + F.size("set_b") - common
        return steps.keep(both.where(100 * common >= similar_percent * union).select("a", "b"))

    def not_connected(roots: DataFrame, turn: int) -> tuple[DataFrame, DataFrame]:
        """Members of the buckets that hold several groups, and such buckets with a leader that depends on the turn."""
        members = shared.join(roots.toDF("rep", "root"), "rep", "left").select("band", "rep", F.coalesce("root", "rep").alias("root"))
        split = members.groupBy("band").agg(
            F.min("root").alias("low"), F.max("root").alias("high"),
            F.min(F.struct(F.xxhash64("rep", F.lit(turn)), F.col("rep").alias("rep"), F.col("root").alias("root"))).alias("leader"),
        )
        return members, split.where("low < high")

    links = shared.select(F.col("rep").alias("a"), F.col("rep").alias("b")).limit(0)
    roots = links.toDF("node", "root")
    for turn in range(LEADER_TURNS):
        members, split = not_connected(roots, turn)
        led = members.join(split, "band").where("root <> leader.root").select("rep", F.col("leader.rep").alias("other")).distinct()
        led = led.join(sketches, "rep").join(others, "other").where(maybe_similar)
        nearest = led.groupBy("rep").agg(F.min(F.struct(bits.alias("bits"), "other")).alias("best"))
        links = links.union(similar(steps.keep(nearest.select(F.col("rep").alias("a"), F.col("best.other").alias("b")))))
        roots = connected_components(links, steps.keep)

    members, split = not_connected(roots, 0)
    # Most of a large bucket is in one group by now; its members need not be compared with each other again.
    members = steps.keep(members.join(split.select("band", "low"), "band").join(sketches, "rep"))
    others = members.select("rep", "band", "root", "n", "sketch").toDF("other", "band", "other_root", "other_n", "other_sketch")
    apart = (F.col("other_root") == F.col("low")) | (F.col("root") < F.col("other_root"))
    pairs = members.where("root <> low").join(others, "band").where(apart & maybe_similar)
    links = links.union(similar(steps.keep(pairs.select(F.col("rep").alias("a"), F.col("other").alias("b")).distinct())))
    roots = connected_components(links, steps.keep)

    classes = classes.select("set_a", "set_b", "rep").join(roots.toDF("rep", "root"), "rep", "left")
    classes = classes.select("set_a", "set_b", F.coalesce("root", "rep").alias("component_id"))
    found = signed.select("id", "n_shingles", "set_a", "set_b").join(classes, ["set_a", "set_b"], "left")
    component = F.when(F.col("id").isNotNull(), F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("id")))
    return found.select(F.col("id").alias(key), "n_shingles", component.alias("component_id"))


def _as_lists(codes: np.ndarray, first: np.ndarray) -> tuple[pa.Array, pa.Array]:
    return pa.array(first.astype(np.int32)), pa.array(codes.view(np.int64))


def keep_one_of_each(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """The documents, all columns as they were, without those that are near-duplicates of one with a smaller key.

    Of rows with the same key one stays.  Rows without a key all stay.
    """
    groups = near_duplicate_groups(docs, text, key)
    kept = groups.where(F.col(key) == F.col("component_id")).select(key)
    one = docs.join(kept, key, "left_semi").dropDuplicates([key])
    return docs.where(F.col(key).isNull()).unionByName(one)


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its group by pairs of words, and whether it is the one of the group to keep."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return near_duplicate_groups(docs, shingle_words=2).withColumn("kept", F.col("doc_id") == F.col("component_id"))
