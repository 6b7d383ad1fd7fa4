"""Keyed folds: the built-in sum and caller-supplied folds against brute force."""

from __future__ import annotations

import collections

import pandas as pd

from wordtally.operators.fold import keyed_fold


def brute(rows, fold):
    state, out = {}, []
    for b, k, v in sorted(rows):
        state[k] = fold(k, v, state.get(k))
        out.append((b, k, state[k]))
    return sorted(out)


ROWS = [(0, "a", 2), (0, "b", 1), (1, "b", 1), (1, "c", 1), (3, "a", 1), (3, "", 4), (5, "b", 7)]


def test_default_fold_is_running_sum(spark):
    df = spark.createDataFrame(ROWS, "batch_id bigint, word string, cnt bigint")
    got = sorted(tuple(r) for r in keyed_fold(df, "word", "batch_id", "cnt").collect())
    assert got == brute(ROWS, lambda k, v, s: v + (s or 0))


def test_caller_fold_runs_per_key_in_order(spark):
    def keep_max_times_len(keys: pd.Series, values: pd.Series, state: pd.Series) -> pd.Series:
        old = state.fillna(0).astype("int64")
        return pd.concat([old, values.astype("int64") * (keys.str.len() + 1)], axis=1).max(axis=1)

    df = spark.createDataFrame(ROWS, "batch_id bigint, word string, cnt bigint")
    got = sorted(tuple(r) for r in keyed_fold(df, "word", "batch_id", "cnt", fold=keep_max_times_len, buckets=3).collect())
    assert got == brute(ROWS, lambda k, v, s: max(s or 0, v * (len(k) + 1)))


def test_caller_fold_over_many_keys_and_buckets(spark):
    rows = [(b, f"k{i % 37}", (i * 7) % 5 + 1) for b in range(6) for i in range(b * 11, b * 11 + 40)]
    rows = [(b, k, v) for (b, k), v in collections.Counter({(b, k): v for b, k, v in rows}).items()]
    df = spark.createDataFrame(rows, "batch_id bigint, word string, cnt bigint")

    def minus(keys, values, state):
        return state.fillna(100).astype("int64") - values.astype("int64")

    got = sorted(tuple(r) for r in keyed_fold(df, "word", "batch_id", "cnt", fold=minus, buckets=5).collect())
    assert got == brute(rows, lambda k, v, s: (100 if s is None else s) - v)


def test_pandas_sum_fold_equals_builtin_window(spark):
    from wordtally.operators.fold import sum_fold

    df = spark.createDataFrame(ROWS, "batch_id bigint, word string, cnt bigint")
    builtin = sorted(tuple(r) for r in keyed_fold(df, "word", "batch_id", "cnt").collect())
    pandas_path = sorted(tuple(r) for r in keyed_fold(df, "word", "batch_id", "cnt", fold=sum_fold, buckets=4).collect())
    assert pandas_path == builtin
