"""Predecessor links across slices, and the new file and socket audits."""

from __future__ import annotations

import collections
import os

import pyarrow.parquet as pq
import pytest
from wordtally.operators.adjacent import same_as_previous, with_previous


def test_predecessors_cross_slices_and_gaps(spark):
    # Offsets with gaps wider than a slice, made up for the test.
    offs = {"p": [0, 1, 2, 3, 9, 10, 30, 31, 32], "q": [5, 6, 100]}
    vals = {("p", 2): "x", ("p", 3): "x", ("p", 9): "x", ("p", 30): "y", ("p", 31): "y", ("q", 6): None, ("q", 100): None}
    rows = [(k, o, vals.get((k, o), f"v{o}")) for k, os_ in offs.items() for o in os_]
    df = spark.createDataFrame(rows, "k string, o bigint, v string")
    got = sorted((r.k, r.o, r.prev_o, r.v == r.prev_v or (r.v is None and r.prev_v is None))
                 for r in with_previous(df, ["k"], "o", ["v"], bucket=3).collect())
    want = []
    for k, os_ in offs.items():
        for a, b in zip(os_, os_[1:]):
            va, vb = vals.get((k, a), f"v{a}"), vals.get((k, b), f"v{b}")
            want.append((k, b, a, va == vb))
    assert got == sorted(want)
    same = with_previous(df, ["k"], "o", ["v"], bucket=3).where(same_as_previous(["v"]))
    assert sorted((r.k, r.o) for r in same.collect()) == [("p", 3), ("p", 9), ("p", 31), ("q", 100)]
