"""Group documents whose SimHash fingerprints differ in at most a few bits.

Candidates come from the generalised pigeonhole principle.  The 64 bits are divided into
m parts, and each part gets a threshold of its own, -1 or more, so that the thresholds add up to
MOST_BITS - m + 1.  Fingerprints that differ in at most MOST_BITS bits then differ in at
least one part by no more than its threshold: looking up all values that close to a
fingerprint's own finds every partner.  Bits that tend to agree with each other share a part,
so that few parts hold common values.  Dynamic programming over estimated candidate
counts chooses the thresholds, and likewise how many parts there are.

Large groups are never compared pair by pair.  Fingerprints next to one and the same value differ in
two bits at most, so one link to the smallest of them is enough.  Lookups then only compare
what these links have not connected yet.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wordtally.llm.near_duplicates import connected_components
from wordtally.llm.text_batches import with_text_column
from wordtally.operators.joins import settled

BITS = 64
SHINGLE_WORDS, HASH_SEED = 3, 42
#: Fingerprints that differ in at most so many bits are linked.
MOST_BITS = 3
#: Numbers of parts to choose from, and what a lookup costs against checking one candidate.
PARTS, LOOKUP_COST = (2, 3, 4), 5
#: Beyond so many fingerprints, those with a common value of one part are also divided by their other bits.
CROWD = 1_000
#: Bytes of a text that are split into words at once.
BLOCK_BYTES = 1 << 20

_SPACE = re.compile(rb"[\x20\x09-\x0D]")


def bits_of(values: np.ndarray) -> np.ndarray:
    """One row of 64 zeros and ones for each 64-bit number, lowest bit first."""
    return np.unpackbits(values.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")


def fingerprint(text: bytes) -> int:
    """Bits that are set in more than half of the hashes of a text's word shingles, as an unsigned number."""
    ones, n, words, at = np.zeros(BITS, np.int64), 0, [], 0
    while at < len(text):
        cut = _SPACE.search(text, at + BLOCK_BYTES)
        end = cut.start() if cut else len(text)
        words += text[at:end].lower().split()
        at = end
        shingles = map(b" ".join, zip(*(words[i:] for i in range(SHINGLE_WORDS))))
        hashes = np.fromiter((xxhash.xxh64_intdigest(s, HASH_SEED) for s in shingles), np.uint64)
        ones += bits_of(hashes).sum(axis=0, dtype=np.int64)
        n += len(hashes)
        words = words[1 - SHINGLE_WORDS :]
    if words and not n:
        ones, n = bits_of(np.array([xxhash.xxh64_intdigest(b" ".join(words), HASH_SEED)], np.uint64))[0], 1
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def with_fingerprint(docs: DataFrame, text: str = "text", into: str = "fingerprint") -> DataFrame:
    """Add each whole text's fingerprint as a BIGINT, with the same bits; an older column of that name is replaced.

    A-Z count as a-z, and ASCII white space separates words.  A text with fewer words than a shingle has one shingle, all
    its words.  One without words, null included, gives 0.
    """
    def compute(column: pa.Array) -> pa.Array:
        found = [fingerprint(t.as_buffer().to_pybytes()) if t.is_valid else 0 for t in column]
        return pa.array(np.array(found, np.uint64).view(np.int64))

    return with_text_column(docs, text, into, "bigint", compute)


@dataclass
class Part:
    """Some of the 64 bits, and in how many of them a lookup may differ."""

    bits: list[int]
    threshold: int = 0

    @property
    def mask(self) -> int:
        return _mask(self.bits)

    def changes(self) -> list[int]:
        """What to XOR a fingerprint with to get every value within the threshold."""
        return [_mask(some) for k in range(self.threshold + 1) for some in combinations(self.bits, k)]


def _mask(bits: Iterable[int]) -> int:
    """A signed 64-bit number with only these bits set."""
    value = sum(1 << b for b in bits)
    return value - (1 << BITS) if value >> (BITS - 1) else value


def correlated_parts(together: np.ndarray, n: int, m: int) -> list[Part]:
    """Divide the bits into m parts of nearly equal size, so that correlated bits share one.

    together[i, j] says in how many of n fingerprints bits i and j are both set.
    """
    share = together / max(n, 1)
    spread = np.sqrt(np.maximum(np.diag(share) * (1 - np.diag(share)), 1e-12))
    alike = np.abs(share - np.outer(np.diag(share), np.diag(share))) / np.outer(spread, spread)
    left, parts = list(range(BITS)), []
    for k in range(m):
        bits = [max(left, key=lambda b: alike[b, left].sum())]
        left.remove(bits[0])
        while len(bits) < (BITS + k) // m:
            bits.append(max(left, key=lambda b: alike[b, bits].sum()))
            left.remove(bits[-1])
        parts.append(Part(sorted(bits)))
    return parts


def allocate(costs: list[list[float]], total: int) -> tuple[float, list[int]]:
    """Thresholds of -1 or more that add up to total at the least cost; costs[i][t + 1] is that of threshold t in part i."""
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for part in costs:
        best = {
            spent: min((cost + part[t + 1], [*chosen, t]) for before, (cost, chosen) in best.items()
                       for t in range(-1, len(part) - 1) if before + t == spent)
            for spent in {before + t for before in best for t in range(-1, len(part) - 1)}
        }
    return best[total]


def plan_lookups(nodes: DataFrame, most_bits: int = MOST_BITS) -> list[Part]:
    """Choose parts and thresholds for the distinct fingerprints in column fp, from counts over all of them."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((BITS, BITS), np.int64)
        for batch in batches:
            bits = bits_of(batch.column(0).to_numpy()).astype(np.float32)
            total += np.rint(bits.T @ bits).astype(np.int64)
        at = [pa.array(x.ravel(), pa.int32()) for x in np.indices(total.shape)]
        yield pa.RecordBatch.from_arrays([*at, pa.array(total.ravel())], ["i", "j", "n"])

    together, n = np.zeros((BITS, BITS)), nodes.count()
    for r in nodes.select("fp").mapInArrow(count, "i int, j int, n bigint").groupBy("i", "j").agg(F.sum("n").alias("n")).collect():
        together[r.i, r.j] = r.n
    choices = [correlated_parts(together, n, m) for m in PARTS if m <= most_bits + 1]
    masks = [part.mask for parts in choices for part in parts]
    values = nodes.select(F.posexplode(F.transform(F.lit(masks), lambda mask: mask.bitwiseAND(F.col("fp")))).alias("part", "value"))
    same = values.groupBy("part", "value").agg(F.count("*").alias("n")).groupBy("part").agg(F.sum(F.col("n").cast("double") * F.col("n")))
    pairs = dict(same.collect())
    differ = 2 * np.diag(together) / max(n, 1) * (1 - np.diag(together) / max(n, 1))
    plans, at = [], 0
    for parts in choices:
        costs = []
        for part in parts:
            chance = np.array([1.0])  # of 0, 1, ... different bits within the part, if bits were independent
            for d in differ[part.bits]:
                chance = np.convolve(chance, [1 - d, d])
            cost, lookups = [0.0], 0
            for t in range(most_bits + 1):
                lookups += comb(len(part.bits), t)
                cost.append(LOOKUP_COST * n * lookups + pairs.get(at, 0.0) * chance[: t + 1].sum() / max(chance[0], 1e-12))
            costs.append(cost)
            at += 1
        cost, thresholds = allocate(costs, most_bits - len(parts) + 1)
        plans.append((cost, [Part(p.bits, t) for p, t in zip(parts, thresholds) if t >= 0]))
    return min(plans, key=lambda p: p[0])[1]


def neighbour_links(nodes: DataFrame) -> DataFrame:
    """Links (a, b) that connect all fingerprints which differ in two bits at most; nodes have fp and rep."""
    near = F.lit([0, *(_mask([b]) for b in range(BITS))])
    around = nodes.select("rep", F.explode(F.transform(near, lambda change: change.bitwiseXOR(F.col("fp")))).alias("value"))
    # At most 65 fingerprints lie around a value.
    smallest = F.min("rep").over(Window.partitionBy("value"))
    return around.select(F.col("rep").alias("a"), smallest.alias("b")).where("a > b").distinct()


def lookup_links(nodes: DataFrame, parts: list[Part], most_bits: int = MOST_BITS) -> DataFrame:
    """Links (a, b) between the groups (root) of fingerprints that differ in at most most_bits bits.

    Nodes have fp, rep and root.  Of the fingerprints with a common value, those of the largest group are not
    compared with each other.  Where many have it, only those that also agree in a class of the other bits are
    compared, since of most_bits + 1 classes one has no difference.
    """
    masks, classes = F.lit([part.mask for part in parts]), []
    for part in parts:
        others = [b for b in range(BITS) if b not in part.bits]
        classes.append([_mask(others[i :: most_bits + 1]) for i in range(most_bits + 1)])
    classes = F.get(F.lit(classes), F.col("part"))
    finer = F.transform(classes, lambda c, i: F.xxhash64(i, c.bitwiseAND(F.col("fp"))))
    finer = F.explode(F.when(F.col("n") > CROWD, finer).otherwise(F.array(F.lit(0).cast("bigint")))).alias("finer")

    index = nodes.select("fp", "rep", "root", F.posexplode(F.transform(masks, lambda m: m.bitwiseAND(F.col("fp")))).alias("part", "value"))
    groups = index.groupBy("part", "value", "root").agg(F.count("*").alias("n"))
    values = settled(groups.groupBy("part", "value").agg(
        F.sum("n").alias("n"), F.count("*").alias("groups"), F.max(F.struct("n", "root")).alias("largest")
    ).withColumn("largest", F.col("largest.root")))
    looked = [
        nodes.select("fp", "rep", "root", F.lit(i).alias("part"), F.explode(F.transform(
            F.lit(part.changes()), lambda change: change.bitwiseXOR(F.col("fp").bitwiseAND(F.lit(part.mask))))).alias("value"))
        for i, part in enumerate(parts)
    ]
    looked = reduce(DataFrame.union, looked).join(values, ["part", "value"]).where("groups > 1 or root <> largest")
    looked = settled(looked.select("part", "value", "largest", "fp", "rep", "root", finer))
    others = index.join(values, ["part", "value"]).select(
        "part", "value", "largest", F.col("fp").alias("other"), F.col("rep").alias("other_rep"), F.col("root").alias("other_root"), finer
    )
    close = (F.bit_count(F.col("fp").bitwiseXOR(F.col("other"))) <= most_bits) & (F.col("rep") > F.col("other_rep"))

    def compared(some: DataFrame, others: DataFrame) -> DataFrame:
        both = some.drop("largest").join(others.drop("largest"), ["part", "value", "finer"])
        return both.where(close & (F.col("root") != F.col("other_root"))).select(F.col("root").alias("a"), F.col("other_root").alias("b"))

    within = compared(looked.where("root = largest"), others.where("other_root <> largest"))
    return compared(looked.where("root <> largest"), others).union(within).distinct()


def fingerprint_groups(docs: DataFrame, text: str = "text", key: str = "doc_id", most_bits: int = MOST_BITS) -> DataFrame:
    """A row for each document: `key`, fingerprint (BIGINT), and component_id, the smallest key of its group.

    Documents are linked if their fingerprints differ in at most most_bits bits (2 or more); groups are what links
    connect.  Texts without words, null included, all have fingerprint 0 and are linked like any other.  Keys are
    whole numbers; a repeated row repeats its result.  A row without a key has a fingerprint, but no component_id.
    """
    signed = with_fingerprint(docs.select(F.col(key).alias("id"), F.col(text).alias("text")), into="fp").select("id", "fp")
    signed = settled(signed)
    nodes = settled(signed.where("id is not null").groupBy("fp").agg(F.min("id").alias("rep")))
    near = connected_components(neighbour_links(nodes), settled).toDF("rep", "root")
    nodes = settled(nodes.join(near, "rep", "left").select("fp", "rep", F.coalesce("root", "rep").alias("root")))
    links = lookup_links(nodes, plan_lookups(nodes, most_bits), most_bits)
    far = connected_components(links, settled).toDF("root", "component_id")
    groups = nodes.join(far, "root", "left").select("fp", F.coalesce("component_id", "root").alias("component_id"))
    component = F.when(F.col("id").isNotNull(), F.col("component_id")).alias("component_id")
    return signed.join(groups, "fp", "left").select(F.col("id").alias(key), F.col("fp").alias("fingerprint"), component)


def fingerprint_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its fingerprint in hexadecimal digits, and its group."""
    groups = fingerprint_groups(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), BITS // 4, "0")))
