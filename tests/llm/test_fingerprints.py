"""Fingerprint groups against exhaustive comparison, and the choice of lookups."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
import xxhash

from tests.llm.rows import ODD, by_id, docs, prose
from wordtally.llm import fingerprints


def plain_fingerprint(text: str | None) -> int:
    words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in re.findall(r"[^\x20\x09-\x0D]+", text or "")]
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, min(len(words), 1)))]
    hashes = [xxhash.xxh64_intdigest(" ".join(s).encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups_by_comparison(values: list[int], most: int) -> list[int]:
    """The first position of each value's group, found by comparing every pair."""
    root = list(range(len(values)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(values):
        for j in range(i):
            if (a ^ values[j]).bit_count() <= most:
                low, high = sorted((find(i), find(j)))
                root[high] = low
    return [find(i) for i in range(len(values))]


def test_groups_equal_those_of_all_comparisons(spark):
    r, base = random.Random(8), prose(50, 200).split(" ")
    texts = [*ODD, "One two", "one  TWO", "one two three four", None]
    for i in range(70):
        words = list(base)
        for _ in range(i % 12):
            words[r.randrange(len(words))] = f"w{r.random()}"
        texts.append(" ".join(words))
    table = docs(spark, texts)
    got = by_id(fingerprints.fingerprint_groups(table.union(table.where("doc_id = 20"))))
    values = [plain_fingerprint(t) for t in texts]
    assert [got[i].fingerprint % (1 << 64) for i in range(len(texts))] == values
    assert [got[i].component_id for i in range(len(texts))] == groups_by_comparison(values, 3)


@pytest.mark.parametrize("crowd", [1000, 2])
def test_links_of_crowded_fingerprints_lose_nothing(spark, monkeypatch, crowd):
    monkeypatch.setattr(fingerprints, "CROWD", crowd)
    r = random.Random(crowd)
    centres = [r.getrandbits(64) for _ in range(6)]
    values = {r.choice(centres) ^ sum(1 << b for b in r.sample(range(64), r.randint(0, 5))) for _ in range(500)}
    values = sorted(values | {r.getrandbits(64) for _ in range(100)})
    rows = [(v - (1 << 64) if v >> 63 else v, i, i) for i, v in enumerate(values)]
    nodes = spark.createDataFrame(rows, "fp bigint, rep bigint, root bigint")
    want = groups_by_comparison(values, 3)
    for parts in (fingerprints.plan_lookups(nodes), [fingerprints.Part(list(range(32)), 1), fingerprints.Part(list(range(32, 64)), 1)]):
        links = fingerprints.lookup_links(nodes, parts)
        found = fingerprints.connected_components(links, fingerprints.settled)
        root = {r.node: r.root for r in found.collect()}
        assert [root.get(i, i) for i in range(len(values))] == want


def test_thresholds_spare_the_part_with_common_values():
    cost, chosen = fingerprints.allocate([[0, 900, 990, 999, 1000], [0, 10, 50, 95, 200], [0, 10, 50, 95, 200]], 1)
    assert (cost, sorted(chosen)) == (100, [-1, 1, 1])


def test_correlated_bits_share_a_part():
    bits = np.random.default_rng(1).integers(0, 2, (500, 64))
    bits[:, 40] = bits[:, 3]
    parts = fingerprints.correlated_parts((bits.T @ bits).astype(float), 500, 4)
    assert sorted(b for p in parts for b in p.bits) == list(range(64))
    assert any({3, 40} <= set(p.bits) for p in parts)


def test_odd_tables(spark):
    table = docs(spark, ["a b c"]).selectExpr("cast(null as bigint) doc_id", "text")
    assert fingerprints.fingerprint_groups(table).collect()[0].component_id is None
    assert fingerprints.fingerprint_groups(table.limit(0)).count() == 0


def test_long_texts_are_hashed_in_parts(monkeypatch):
    monkeypatch.setattr(fingerprints, "BLOCK_BYTES", 9)
    assert fingerprints.fingerprint(prose(7, 300).encode()) == plain_fingerprint(prose(7, 300))
