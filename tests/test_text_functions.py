"""Golden cases for the tokenizer, line splitting and UTF-8 repair."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.text_rules import bad_chars, py_tokens
from wordtally.functions.text import decode_utf8, decoding_error_count, split_lines, strip_bom, tokens

TOKEN_CASES = [
    ("a b", ["a", "b"]),
    ("a  b", ["a", "", "b"]),
    (" a", ["", "a"]),
    ("a  ", ["a"]),
    (" a  b ", ["", "a", "", "b"]),
    ("", [""]),
    ("   ", []),
    ("a\tb", ["a\tb"]),
    ("a\u00a0", ["a\u00a0"]),
    ("A a, a", ["A", "a,", "a"]),
    ("x\ny", ["x\ny"]),
    ("\r\n", ["\r\n"]),
    ("é é", ["é", "é"]),
]


def test_tokenizer_golden_cases(spark):
    df = spark.createDataFrame([(t,) for t, _ in TOKEN_CASES] + [(None,)], "value string")
    got = [r.t for r in df.select(tokens("value").alias("t")).collect()]
    assert got[:-1] == [e for _, e in TOKEN_CASES]
    assert got[-1] is None
    assert df.select(F.explode(tokens("value"))).count() == sum(len(e) for _, e in TOKEN_CASES)


def test_tokenizer_matches_jdk_rules_on_all_short_strings(spark):
    alphabet = ["a", " ", "\t", "\u00a0"]
    strings = [""]
    frontier = [""]
    for _ in range(4):
        frontier = [s + c for s in frontier for c in alphabet]
        strings += frontier
    df = spark.createDataFrame([(s,) for s in strings], "value string")
    got = {r.value: r.t for r in df.select("value", tokens("value").alias("t")).collect()}
    assert all(got[s] == py_tokens(s) for s in strings)


@pytest.mark.parametrize(
    "text,lines",
    [
        ("a b\r\nc\rd\n\ne", ["a b", "c", "d", "", "e"]),
        ("a\n", ["a"]),
        ("a\r\n", ["a"]),
        ("a\r", ["a"]),
        ("\n", [""]),
        ("", []),
        ("a\n\n", ["a", ""]),
    ],
)
def test_split_lines(spark, text, lines):
    got = spark.createDataFrame([(text,)], "v string").select(split_lines("v").alias("l")).first().l
    assert got == lines


def test_utf8_repair_and_error_count(spark):
    # Ill-formed byte sequences, made up for the test.
    samples = [b"ok", b"\xff \xfe", b"\xe2\x82A", b"\xf0\x9f\x98", b"\xc0\xaf", b"\xef\xbf\xbd\xff", b"\xe2\xef\xbf\xbd\x82\xac", b""]
    df = spark.createDataFrame([(s,) for s in samples], "b binary")
    rows = df.select(decode_utf8("b").alias("s"), decoding_error_count("b").alias("n")).collect()
    assert [r.s for r in rows] == [s.decode("utf-8", "replace") for s in samples]
    assert [r.n for r in rows] == [bad_chars(s) for s in samples]


def test_bom_only_at_start(spark):
    df = spark.createDataFrame([("\ufeffa\ufeff",)], "v string")
    assert df.select(strip_bom("v").alias("s")).first().s == "a\ufeff"
