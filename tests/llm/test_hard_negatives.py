"""Hard negatives against scores of all pairs in plain whole numbers."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from wordtally.llm import hard_negatives


def plainly(rows, most=5):
    usable = {i: (label, [math.floor(256 * x) for x in v]) for i, v, label in rows
              if label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)}
    out = []
    for a, (label, own) in usable.items():
        if a % 10:
            continue
        ranked = sorted((-sum(x * y for x, y in zip(own, v)), i) for i, (_, v) in usable.items() if i != a)
        positives = [(p, -s) for s, p in ranked if usable[p][0] == label][:most]
        for p, score in positives:
            fits = [(n, -s) for s, n in ranked if usable[n][0] != label and 80 * score <= -100 * s <= 100 * score]
            out += [(a, p, k + 1, n, score, s) for k, (n, s) in enumerate(fits[:most])]
    return sorted(out)


@pytest.mark.parametrize("block_bytes", [32 << 20, 800])
def test_negatives_equal_those_of_all_pairs(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(hard_negatives, "BLOCK_BYTES", block_bytes)
    r = random.Random(2)
    centres = [[r.gauss(0, 0.3) for _ in range(9)] for _ in range(4)]
    rows = [(i, [x + r.gauss(0, 0.1) for x in r.choice(centres)], r.choice([1, 1, 1, 2, 3])) for i in range(150)]
    rows += [(i, [0.5] * 9, i % 2) for i in range(150, 175)]  # ties
    rows += [(i, [0.0] * 9, i % 3) for i in range(175, 185)]
    rows += [(200, None, 1), (210, [1.0] * 9, None), (220, [None] * 9, 1), (230, [float("nan")] * 9, 1), (240, [float("-inf")] * 9, 2),
             (250, [1.0, 0.5], 1), (260, [], 1), (270, [-3000.5] * 9, 7)]
    table = spark.createDataFrame([(*row, 0) for row in rows], "vec_id bigint, embedding array<double>, label int, id int")
    table = table.union(table.where("vec_id % 4 = 0"))  # repeated rows count once
    got = hard_negatives.hard_negatives(table, F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, got.collect())) == plainly(rows)
    assert hard_negatives.hard_negatives(table.limit(0), F.lit(True)).count() == 0


def test_scores_are_exact_where_float32_is_not():
    r = np.random.default_rng(4)
    values = r.integers(-(10**6), 10**6, (40, 300))
    most = int((values.astype(float) ** 2).sum(axis=1).max()) + 1
    primes = hard_negatives.primes_for(300, most)
    residues = [hard_negatives._centred(values, p).astype(np.float32) for p in primes]
    block = hard_negatives.Vectors(np.arange(40), np.zeros(40), residues)
    assert (block.scores(block, primes) == values @ values.T).all()


def test_scores_beyond_64_bits_fail(spark):
    table = spark.createDataFrame([(1, [1e30], 1)], "vec_id bigint, embedding array<double>, label int")
    with pytest.raises(ValueError, match="too long"):
        hard_negatives.hard_negatives(table, F.lit(True))
