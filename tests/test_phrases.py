"""Phrases of the message log and keywords of files against plain counting."""

from __future__ import annotations

import collections
import math

import pyarrow.parquet as pq
import pytest

from tests.conftest import tables_dir
from tests.text_rules import py_tokens
from wordtally.plans import messages, phrases


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_phrases_match_plain_counting(spark, name):
    folder, pairs = tables_dir(name), collections.Counter()
    retried = {(r.topic, r.partition, r.offset) for r in messages.retried_records(spark, folder).collect()}
    for r in pq.read_table(f"{folder}/topic_messages.parquet").select(["topic", "partition", "offset", "value"]).to_pylist():
        if r["value"] is not None and (r["topic"], r["partition"], r["offset"]) not in retried:
            words = py_tokens(r["value"].decode("utf-8", "replace"))
            pairs.update((x, y) for x, y in zip(words, words[1:]) if x and y)
    begins, ends, n, found = collections.Counter(), collections.Counter(), pairs.total(), []
    for (x, y), a in pairs.items():
        begins[x] += a
        ends[y] += a
    for (x, y), a in pairs.items():
        f, g = begins[x], ends[y]
        if a > 1 and a * n > f * g:
            cells = [(a, f * g / n), (f - a, f * (n - g) / n), (g - a, (n - f) * g / n), (n - f - g + a, (n - f) * (n - g) / n)]
            found.append((-round(2 * sum(o * math.log(o / e) for o, e in cells if o), 6), x, y, a))
    found.sort()
    got = [(r.rank, r.first_word, r.second_word, r.cnt) for r in phrases.word_phrases(spark, folder).orderBy("rank").collect()]
    assert got == [(i, *row[1:]) for i, row in enumerate(found[:100], 1)] and got


def test_no_text_has_no_phrases(spark):
    texts = spark.createDataFrame([(None,), ("",), ("  ",), ("a",), ("a  b",)], "value string")
    assert phrases.top_phrases(phrases.pair_counts(texts)).collect() == []
