"""Classifiers on held-out rows, and what they make of odd ones."""

from __future__ import annotations

import numpy as np
import pytest

from tests.llm.rows import ODD, by_id, docs, folder, prose
from wordtally.llm import boosted_trees, quality_grades, toxicity


def test_trees_learn_and_keep_to_their_direction():
    rng = np.random.default_rng(0)
    rows = rng.random((3000, 3))
    target = (rows[:, 0] + rng.normal(0, 0.2, 3000) > 0.5).astype(float)
    model = boosted_trees.fit(rows[:2000], target[:2000], np.array([1, -1, 0]))
    assert ((model.probability(rows[2000:]) > 0.5) == target[2000:]).mean() > 0.8
    probe = np.repeat(rows[:50, None], 20, axis=1)
    for feature, sign in ((0, 1), (1, -1)):
        line = probe.copy()
        line[:, :, feature] = np.linspace(0, 1, 20)
        scores = model.probability(line.reshape(-1, 3)).reshape(50, 20)
        assert (sign * np.diff(scores, axis=1) >= -1e-12).all()


def test_ordinal_thresholds_rise_and_grades_follow_the_text():
    rng = np.random.default_rng(1)
    rows = rng.random((2000, 5)).astype(np.float32)
    grades = np.digitize(rows[:, 0] + rng.normal(0, 0.05, 2000), [0.3, 0.7])
    model = quality_grades.fit_ordinal(rows[:1500], grades[:1500], 3)
    tails = model.tails(rows[1500:])
    assert model.thresholds[0] < model.thresholds[1] and (tails[:, 0] >= tails[:, 1]).all()
    assert np.corrcoef(tails.sum(axis=1), grades[1500:])[0, 1] > 0.85


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Clean text, text full of signs, and text with a few words made up to stand for abuse."""
    texts = [*ODD]
    for i in range(600):
        text = prose(i, 40 + i % 60)
        texts.append(text.replace(" ", "$$$ ") if i % 5 == 1 else text.replace("river", "blorgface").replace("engine", "snarkwit") if i % 5 == 2 else text)
    labels = [(i, int((i - len(ODD)) % 5 != 1), int((i - len(ODD)) % 5 == 2)) for i in range(len(ODD), len(texts))]
    labels += [(len(texts) + 5, 1, 0), (None, 1, 0), (3, None, None)]
    table = spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int")
    return folder(spark, tmp_path_factory.mktemp("tables"), docs(spark, texts), labels=table)


def test_grades_reject_unreadable_text_only(spark, tables):
    got = by_id(quality_grades.document_grades(spark, tables))
    kept = [got[i].kept == ((i - len(ODD)) % 5 != 1) for i in range(len(ODD), len(got))]
    assert np.mean(kept) > 0.97 and not got[0].kept and not got[1].kept


def test_toxicity_is_found_in_held_out_documents(spark, tables):
    rows = [r for r in toxicity.toxicity_scores(spark, tables).collect() if r.held_out and r.doc_id >= len(ODD)]
    right = [r.predicted == int((r.doc_id - len(ODD)) % 5 == 2) for r in rows]
    assert len(rows) > 100 and np.mean(right) > 0.9


def test_words_of_few_toxic_texts_are_learned():
    # Made-up texts: three toxic ones in a rare language share a word, and 60 words mark 240 others.
    rare = [f"{prose(i, 20)} schnurpf" for i in range(3)]
    common = [f"{prose(i, 20)} {chr(97 + i % 60 // 26)}{chr(97 + i % 60 % 26)}zzword" for i in range(240)]
    texts = [*rare, *common, *[prose(i, 20) for i in range(1000, 2000)]]
    stems = toxicity.telling_stems(texts, np.array([1.0] * 243 + [0.0] * 1000))
    assert "schnurpf" in stems and len({s for s in stems if "zzword" in s}) == 60


def test_without_labels_nothing_fails(spark, tables):
    table, labels = spark.read.parquet(f"{tables}/documents.parquet"), spark.read.parquet(f"{tables}/labels.parquet").limit(0)
    assert quality_grades.with_grades(table, quality_grades.fit_grades(table, labels)).count() == table.count()
    assert toxicity.with_toxicity(table, toxicity.fit_toxicity(table, labels)).count() == table.count()
