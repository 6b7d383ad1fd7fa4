"""Divergence of sources against a plain count over every term."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from tests.llm.rows import ODD, prose
from wordtally.llm import source_audit


def plainly(rows, least, top):
    """All rows of the audit, from dense counts of every kept term in every group."""
    groups, by_lang, held = defaultdict(Counter), defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        groups[lang or "", source or ""].update(words)
        by_lang[lang or ""].update(words)
        held[lang or ""].update(set(words))
    out = []
    for lang in by_lang:
        kept = [w for w, n in held[lang].items() if n >= least]

        def shares(counts):
            total = sum(counts[w] for w in kept)
            return {w: 1 + 10**9 * (counts[w] + 5) // (total + 5 * len(kept)) for w in kept}

        own, whole = {s: shares(c) for (of, s), c in groups.items() if of == lang}, shares(by_lang[lang])
        for source, p in own.items():
            pairs = [(s, sum(abs(p[w] - q[w]) for w in kept)) for s, q in own.items() if s != source]
            terms = [(w, p[w] - whole[w]) for w in kept if groups[lang, source][w] and p[w] > whole[w]]
            for part, items, most in (("pair", pairs, None), ("term", terms, top)):
                items.sort(key=lambda i: (-i[1], i[0].encode()))
                out += [(lang, source, part, item, value, i + 1) for i, (item, value) in enumerate(items[:most])]
    return sorted(out)


def test_audit_equals_a_plain_count(spark, monkeypatch):
    r = random.Random(3)
    rows = [(t, "en", f"s{i % 3}") for i, t in enumerate(ODD)] + [(None, None, None), ("", "xx", "a"), (None, "xx", "b")]
    rows += [(f"{prose(i, 60)} Élan élan {'rare' * (i % 4 == 0)}", r.choice(["en", "de", None]), r.choice(["s0", "s0", "s1", "s2", "é", None])) for i in range(90)]
    rows += rows[-20:]
    table = spark.createDataFrame([(*row, "made up") for row in rows], "text string, lang string, source string, term string")
    for block in (128, 2):  # all sources at once, and in several blocks
        monkeypatch.setattr(source_audit, "SOURCE_BLOCK", block)
        monkeypatch.setattr(source_audit, "TERM_BLOCK", block)
        got = source_audit.source_divergence(table.repartition(3), least_documents=5, top_terms=4)
        assert sorted(map(tuple, got.collect())) == plainly(rows, 5, 4)


def test_no_documents_give_no_rows(spark):
    assert source_audit.source_divergence(spark.createDataFrame([], "text string, lang string, source string")).count() == 0


def test_long_texts_are_counted_in_parts(monkeypatch):
    monkeypatch.setattr(source_audit, "SPLIT_BYTES", 7)
    assert source_audit.count_terms("One two-two, ÉLAN  élan three one".encode()) == {
        b"one": 2, b"two": 2, "Élan".encode(): 1, "élan".encode(): 1, b"three": 1}
