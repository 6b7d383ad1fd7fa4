"""Recognise licence statements by templates with optional and replaceable wording.

A template is a line of lower-case words.  `[...]` encloses wording that may be
left out, and `{m,n}` stands for m to n words of any kind.  Each template becomes
an automaton over words.  A text matches where all mandatory wording stands as
written, with nothing else in between.
"""

from __future__ import annotations

import itertools
import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtally.llm.text_batches import Texts, letter_words, lower_ascii, windows, with_text_column, words

#: Short phrases that name a licence.
PHRASES = {
    "mit": "under the mit license",
    "apache-2": "apache license version 2",
    "cc-by-nc": "cc by nc",
}
#: What may stand between the name of a Creative Commons licence and the word "license": version and place.
PLACES = (
    "international,unported,generic,igo,argentina,australia,austria,azerbaijan,belgium,brazil,bulgaria,canada,chile,china mainland,"
    "colombia,costa rica,croatia,czech republic,denmark,ecuador,egypt,estonia,finland,france,germany,greece,guatemala,hong kong,"
    "hungary,india,ireland,israel,italy,japan,korea,south korea,luxembourg,macedonia,malaysia,malta,mexico,netherlands,new zealand,"
    "norway,peru,philippines,poland,portugal,puerto rico,romania,serbia,singapore,slovenia,south africa,spain,sweden,switzerland,"
    "taiwan,thailand,uganda,uk,england wales,england and wales,scotland,ukraine,united states,us,venezuela,vietnam"
).split(",")
VERSIONS = ["4 0", "3 0", "2 5", "2 1", "2 0", "1 0"]
EDITION = " ".join(f"[{x}]" for x in ["version", "v", *VERSIONS, *PLACES])
#: Conditions of Creative Commons licences, in all their spellings.
NC, SA, ND = ["non commercial", "noncommercial"], ["share alike", "sharealike"], ["no derivatives", "noderivatives", "no derivs", "noderivs"]
CONDITIONS = {"nc": [NC], "sa": [SA], "nd": [ND], "nc-sa": [NC, SA], "nc-nd": [NC, ND]}
#: Usual statements of a licence, as (label, template).
STATEMENTS = [
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of {1,8} and associated documentation files"),
    ("apache-2", "licensed under the apache license version 2 [0] [the license] [you may not use {1,6} except in compliance with the license]"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted"),
    ("gpl-2", "gnu general public license [as published by the free software foundation] [either] version 2"),
    ("gpl-3", "gnu general public license [as published by the free software foundation] [either] version 3"),
    ("lgpl", "gnu lesser general public license"),
    ("mpl-2", "mozilla public license [v] [version] 2"),
    ("cc-by", f"creative commons attribution {EDITION} license"),
    *[("cc-by", f"licensed under cc by {version}") for version in VERSIONS],
    *[(f"cc-by-{c}", f"cc by {c.replace('-', ' ')}") for c in CONDITIONS],
    *[
        (f"cc-by-{c}", " ".join(["creative commons attribution", *spelled]))
        for c, spellings in CONDITIONS.items() for spelled in itertools.product(*spellings)
    ],
    ("cc0", "dedicated to the public domain"),
]
#: Words that every template starts with; their hash finds the places to try.
ANCHOR = 3

WORD, ANY, MAY_SKIP, DONE = range(4)


def _codes(text: str) -> np.ndarray:
    return words(Texts.of(pa.array([text])), letter_words(), lower_ascii()).codes


def compile_template(template: str) -> list[tuple[int, int]]:
    """Steps (kind, value): a word's code, any word, a jump that skips optional steps, or acceptance."""
    steps, opened = [], []
    for token in re.findall(r"\[|\]|\{\d+,\d+\}|[^\s\[\]{}]+", template):
        if token == "[":
            opened.append(len(steps))
            steps.append((MAY_SKIP, 0))
        elif token == "]":
            steps[opened.pop()] = (MAY_SKIP, len(steps))
        elif token[0] == "{":
            least, most = map(int, token[1:-1].split(","))
            end = len(steps) + least + 2 * (most - least)
            steps += [(ANY, 0)] * least + [(MAY_SKIP, end), (ANY, 0)] * (most - least)
        else:
            steps.append((WORD, int(_codes(token)[0])))
    if opened or any(kind != WORD for kind, _ in steps[:ANCHOR]) or len(steps) < ANCHOR:
        raise ValueError(f"a template needs closed brackets and {ANCHOR} fixed words at its start: {template}")
    return [*steps, (DONE, 0)]


def match_length(steps: list[tuple[int, int]], codes: list[int]) -> int:
    """Words of the longest match at the start of codes, or 0."""
    longest, states = 0, [0]
    for n in range(len(codes) + 1):
        reached, after = set(), []
        while states:
            at = states.pop()
            if at in reached:
                continue
            reached.add(at)
            kind, value = steps[at]
            if kind == DONE:
                longest = n
            elif kind == MAY_SKIP:
                states += [at + 1, value]
            elif n < len(codes) and (kind == ANY or codes[n] == value):
                after.append(at + 1)
        if not after:
            break
        states = after
    return longest


@dataclass
class Templates:
    """Compiled templates, found by the hash of their first words."""

    labels: list[str]
    steps: list[list[tuple[int, int]]]
    fixed: list[int]
    anchors: dict[int, list[int]]

    @classmethod
    def compile(cls, templates: list[tuple[str, str]]) -> Templates:
        steps, anchors = [compile_template(t) for _, t in templates], {}
        for i, (_, template) in enumerate(templates):
            start = " ".join(template.split()[:ANCHOR])
            found = words(Texts.of(pa.array([start])), letter_words(), lower_ascii())
            anchors.setdefault(int(windows(found, ANCHOR)[1][0]), []).append(i)
        fixed = [len(re.sub(r"\[.*\]|\{[^}]*\}", " ", t).split()) for _, t in templates]
        return cls([label for label, _ in templates], steps, fixed, anchors)


def with_licenses(
    docs: DataFrame, text: str = "text", into: str = "licenses", statements: list[tuple[str, str]] | None = None
) -> DataFrame:
    """Add a column with n_words of each text and matches: (label, phrase, first_word, n_words, fixed_words).

    phrase tells a match of PHRASES from one of the statements, and fixed_words counts the words of the
    template that have to be there.  Words are runs of ASCII letters, digits and non-ASCII characters; A-Z
    count as a-z.  Every place where a template matches is listed, in order.  A null or empty text has no words.
    """
    templates = Templates.compile([*PHRASES.items(), *(STATEMENTS if statements is None else statements)])
    anchors = np.array(sorted(templates.anchors), np.uint64)
    longest = max(map(len, templates.steps))
    match = pa.struct([
        ("label", pa.string()), ("phrase", pa.bool_()), ("first_word", pa.int64()), ("n_words", pa.int64()), ("fixed_words", pa.int64()),
    ])

    def search(column: pa.Array) -> pa.Array:
        found = words(Texts.of(column), letter_words(), lower_ascii())
        at, codes = windows(found, ANCHOR)
        matches: list[list[dict]] = [[] for _ in range(len(column))]
        for i in np.flatnonzero(np.isin(codes, anchors)):
            doc = int(found.text_of[at[i]])
            ahead = found.codes[at[i] : min(at[i] + longest, found.first[doc + 1])].tolist()
            for t in templates.anchors[int(codes[i])]:
                if n := match_length(templates.steps[t], ahead):
                    first = int(at[i] - found.first[doc])
                    matches[doc].append({
                        "label": templates.labels[t], "phrase": t < len(PHRASES), "first_word": first, "n_words": n,
                        "fixed_words": templates.fixed[t],
                    })
        return pa.StructArray.from_arrays(
            [pa.array(np.diff(found.first)), pa.array(matches, pa.list_(match))], ["n_words", "matches"]
        )

    kind = "struct<label:string,phrase:boolean,first_word:bigint,n_words:bigint,fixed_words:bigint>"
    return with_text_column(docs, text, into, f"struct<n_words:bigint,matches:array<{kind}>>", search)


def license_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: places where a licence is named, its labels, and how much fixed wording supports them.

    score is f / (f + 2) for f fixed words of the longest template found, and 0 without a match.
    """
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")

    def joined(matches: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(matches, lambda m: m.label))), ",")

    phrases = F.filter("licenses.matches", lambda m: m.phrase)
    longer = lambda m: F.exists("licenses.matches", lambda o: (o.first_word == m.first_word) & (o.n_words > m.n_words))
    named = F.filter("licenses.matches", lambda m: m.phrase | ~longer(m))  # of statements from one word on, the longest
    places = F.transform(phrases, lambda m: m.first_word)
    fixed = F.coalesce(F.array_max(F.transform("licenses.matches", lambda m: m.fixed_words)), F.lit(0))
    return with_licenses(docs).select(
        "doc_id", "licenses.n_words", F.size(phrases).cast("bigint").alias("n_base"),
        F.array_min(places).alias("first_word"), F.array_max(places).alias("last_word"),
        joined(phrases).alias("base_labels"), joined(named).alias("labels"), (fixed / (fixed + 2)).alias("score"),
    )
