"""Physical-plan properties the jobs rely on at scale."""

from __future__ import annotations

from tests.conftest import tables_dir
from wordtally.plans import groups, messages


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_word_count_scans_only_the_payload(spark):
    plan = plan_of(messages.count_by_key(spark, tables_dir("sf0.001")))
    assert "ReadSchema: struct<value:binary>" in plan
    assert "partial_count" in plan


def test_subscription_filter_reaches_the_scan(spark):
    plan = plan_of(groups.topic_subscribe(spark, tables_dir("sf0.001")))
    assert "PushedFilters: [In(topic," in plan


def test_per_batch_top_words_limit_before_the_shuffle(spark):
    plan = plan_of(messages.batch_preview(spark, tables_dir("sf0.001")))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_start_positions_are_broadcast(spark):
    plan = plan_of(groups.resume_scan(spark, tables_dir("sf0.001")))
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin [topic" not in plan.split("BroadcastHashJoin")[0]
