"""Sketch-based estimates held to their error bounds against exact counts."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.conftest import tables_dir
from wordtally.plans import messages as M


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def exact(spark, request):
    d = tables_dir(request.param)
    counts = {r.word: r.cnt for r in M.count_by_key(spark, d).collect()}
    return d, counts


def test_distinct_estimate_within_five_percent(spark, exact):
    d, counts = exact
    est = M.approx_distinct_words(spark, d).first().n_words_est
    assert abs(est - len(counts)) <= 0.05 * len(counts)


def test_running_distinct_within_five_percent_every_batch(spark, exact):
    d, _ = exact
    truth = {r.batch_id: r.n_known for r in M.new_words_per_batch(spark, d, cap=10).collect()}
    est = {r.batch_id: r.n_known_est for r in M.approx_running_distinct(spark, d, cap=10).collect()}
    assert set(est) == set(truth) and len(truth) > 3
    assert all(abs(est[b] - truth[b]) <= 0.05 * truth[b] for b in truth)


@pytest.mark.parametrize("phi", [0.001, 0.01])
def test_heavy_hitters_meet_both_limits(spark, exact, phi):
    d, counts = exact
    n = sum(counts.values())
    got = {r.word: r.cnt_est for r in M.approx_top_words(spark, d, phi=phi).collect()}
    must = {w for w, c in counts.items() if c >= phi * n}
    assert must <= set(got)
    assert all(counts[w] >= phi * n / 2 for w in got)
    assert all(abs(got[w] - counts[w]) <= 0.05 * counts[w] for w in got)


def test_frequency_estimates_never_undercount(spark, exact):
    d, counts = exact
    n = sum(counts.values())
    got = {r.word: r.cnt_est for r in M.approx_word_frequency(spark, d).collect()}
    assert set(got) == set(counts)
    assert all(counts[w] <= got[w] <= counts[w] + n / 10_000 for w in counts)


def test_count_min_sketch_has_fixed_size(spark):
    from wordtally.operators.sketches import count_min_sketch

    words = spark.range(20_000).select(F.concat(F.lit("w"), (F.col("id") % 5000).cast("string")).alias("word"))
    sketch = count_min_sketch(words, depth=3, width=64)
    assert sketch.count() <= 3 * 64
    assert sketch.where("row = 0").agg(F.sum("n")).first()[0] == 20_000
