"""Near-duplicates and repeated passages against exhaustive comparison."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from tests.llm.rows import ODD, by_id, docs, folder, prose
from wordtally.llm import near_duplicates, repeats


def edited(text: str, seed: int, n: int) -> str:
    r, words = random.Random(seed), text.split(" ")
    for _ in range(n):
        words[r.randrange(len(words))] = f"w{r.random()}"
    return " ".join(words)


def groups_by_comparison(texts, size):
    sets = []
    for text in texts:
        words = [w.lower() for w in re.findall(r"[^\x20\x09-\x0D]+", text or "")]
        sets.append({tuple(words[i : i + size]) for i in range(max(len(words) - size + 1, min(len(words), 1)))})
    root = list(range(len(texts)))
    for _ in texts:
        for a, one in enumerate(sets):
            for b, other in enumerate(sets[:a]):
                if one and 100 * len(one & other) >= 80 * len(one | other):
                    root[a] = root[b] = min(root[a], root[b])
    return [(len(s), r) for s, r in zip(sets, root)]


@pytest.mark.parametrize("size", [2, 5])
def test_groups_equal_those_of_all_comparisons(spark, size):
    base = [prose(100 + i, 150) for i in range(4)]
    texts = [*ODD, "One", "one two", "one  TWO", *base, *base]
    texts += [edited(base[i % 4], i, 1 + i % 9) for i in range(30)]
    got = by_id(near_duplicates.near_duplicate_groups(docs(spark, texts), shingle_words=size))
    assert [(got[i].n_shingles, got[i].component_id) for i in range(len(texts))] == groups_by_comparison(texts, size)


def test_one_document_of_each_group_stays(spark):
    table = docs(spark, [prose(1, 90), prose(2, 90), prose(1, 90), None, None])
    without_id = table.limit(1).selectExpr("cast(null as bigint) doc_id", "text", "found", "n_words", "id")
    kept = near_duplicates.keep_one_of_each(table.union(table.where("doc_id = 1")).union(without_id))
    assert sorted((r.doc_id is None, r.doc_id) for r in kept.collect()) == [(False, 0), (False, 1), (False, 3), (False, 4), (True, None)]
    assert kept.columns == table.columns
    assert near_duplicates.keep_one_of_each(table.limit(0)).count() == 0


def test_a_long_chain_of_links_is_one_component(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (101, 100)], "a bigint, b bigint")
    found = near_duplicates.connected_components(edges, near_duplicates._Steps(spark).keep)
    assert {r.node: r.root for r in found.collect()} == {**{i: 0 for i in range(1, 41)}, 101: 100}


def test_repeated_bytes_equal_those_of_a_plain_scan(spark, tmp_path):
    r = random.Random(5)
    parts = ["".join(r.choice("ab ") for _ in range(r.choice([10, 120, 260, 500]))) for _ in range(12)]
    texts = [*ODD, "a" * 450, "ab" * 200, "y" * 99, "y" * 99, "z" * 100, "z" * 100, "é" * 80, "x" * 5000]
    texts += ["".join(r.choice(parts)[r.randint(0, 40) : r.randint(60, 500)] for _ in range(r.randint(1, 5))) for _ in range(60)]
    got = by_id(repeats.repeated_passages(spark, folder(spark, tmp_path, docs(spark, texts).repartition(3))))
    seen = set()
    for i, text in enumerate(texts):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for at in range(len(data) - 99):
            if data[at : at + 100] in seen:
                gone[at : at + 100] = b"\1" * 100
            seen.add(data[at : at + 100])
        kept = bytes(b for b, g in zip(data, gone) if not g)
        runs = len(re.findall(b"\1+", bytes(gone)))
        assert tuple(got[i])[1:] == (len(data), sum(gone), runs, hashlib.sha256(kept).hexdigest())
