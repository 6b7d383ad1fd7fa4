"""Message-log jobs against their check SQL, on the regular and the odd tables."""

from __future__ import annotations

import pytest

from tests.conftest import assert_same_rows, duck_for, rows_of_duck, rows_of_spark, tables_dir
from wordtally.plans import messages as M
from wordtally.plans import messages_sql as S

CASES = [
    ("decode_messages", S.DECODE_MESSAGES_SQL),
    ("message_payload", S.MESSAGE_PAYLOAD_SQL),
    ("tokenize", S.TOKENIZE_SQL),
    ("token_pairs", S.TOKEN_PAIRS_SQL),
    ("count_by_key", S.COUNT_BY_KEY_SQL),
    ("word_count_by_topic", S.WORD_COUNT_BY_TOPIC_SQL),
    ("top_words", S.TOP_WORDS_SQL),
    ("per_batch_counts", S.PER_BATCH_COUNTS_SQL),
    ("batch_record_count", S.BATCH_RECORD_COUNT_SQL),
    ("running_counts", S.RUNNING_COUNTS_SQL),
    ("running_counts_update", S.RUNNING_COUNTS_UPDATE_SQL),
    ("stateful_fold", S.STATEFUL_FOLD_SQL),
    ("new_words_per_batch", S.NEW_WORDS_PER_BATCH_SQL),
    ("batch_preview", S.BATCH_PREVIEW_SQL),
    ("partition_extents", S.PARTITION_EXTENTS_SQL),
    ("key_record_counts", S.KEY_RECORD_COUNTS_SQL),
    ("retried_records", S.RETRIED_RECORDS_SQL),
    ("invalid_payloads", S.INVALID_PAYLOADS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_check_sql(spark, folder, name, sql):
    d = tables_dir(folder)
    actual = rows_of_spark(getattr(M, name)(spark, d))
    expected = rows_of_duck(duck_for(d), sql)
    assert_same_rows(actual, expected)


def test_small_cap_gives_several_batches(spark):
    """A small cap exercises the multi-batch paths (running totals, idle partitions)."""
    d = tables_dir("sf0.001")
    per_batch = M.per_batch_counts(spark, d, cap=40)
    running = M.running_counts(spark, d, cap=40)
    last = running.agg({"batch_id": "max"}).first()[0]
    assert last >= 2
    total = {r.word: r.cnt for r in M.count_by_key(spark, d).collect()}
    final = {r.word: r.cnt for r in running.where(running.batch_id == last).collect()}
    assert final == total
    assert per_batch.groupBy().sum("cnt").first()[0] == sum(total.values())
    update = {(r.batch_id, r.word): r.cnt for r in M.running_counts_update(spark, d, cap=40).collect()}
    every = {(r.batch_id, r.word): r.cnt for r in running.collect()}
    assert all(every[k] == v for k, v in update.items())


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_payload_sizes_match_exact_statistics(spark, folder):
    import collections
    import os

    import numpy as np
    import pyarrow.parquet as pq

    from tests.text_rules import py_tokens

    d = tables_dir(folder)
    rows = pq.read_table(os.path.join(d, "topic_messages.parquet"), columns=["topic", "value"]).to_pylist()
    by_topic = collections.defaultdict(list)
    for r in rows:
        by_topic[r["topic"]].append(r["value"])
    got = {r.topic: r for r in M.payload_sizes(spark, d).collect()}
    assert set(got) == set(by_topic)
    for topic, values in by_topic.items():
        r = got[topic]
        sizes = sorted(len(v) for v in values if v is not None)
        toks = sorted(len(py_tokens(v.decode("utf-8", "replace"))) for v in values if v is not None)
        assert (r.n_records, r.n_null) == (len(values), sum(v is None for v in values))
        assert (r.bytes_min, r.bytes_max, r.tokens_min, r.tokens_max) == (sizes[0], sizes[-1], toks[0], toks[-1])
        for got_q, q in [(r.bytes_p25, 0.25), (r.bytes_median, 0.5), (r.bytes_p75, 0.75)]:
            lo, hi = np.quantile(sizes, [max(q - 0.02, 0), min(q + 0.02, 1)])
            assert lo <= got_q <= hi
