"""Option building for the live sources; no broker or socket is contacted."""

from __future__ import annotations

import json

from wordtally.sources.live import EARLIEST, kafka_options, starting_offsets_json


def test_starting_offsets_cover_every_partition():
    text = starting_offsets_json([("feed.posts", 0, 12), ("feed.posts", 1, None), ("app.logs", 0, 0)])
    assert json.loads(text) == {"app.logs": {"0": 0}, "feed.posts": {"0": 12, "1": EARLIEST}}


def test_kafka_options_for_a_capped_group_reader():
    opts = kafka_options(
        "b1:9092,b2:9092",
        ["feed.posts", "feed.comments"],
        starting_offsets='{"feed.posts": {"0": 5}}',
        max_offsets_per_trigger=15_000 * 6,
        group_id_prefix="wc-multi",
        min_partitions=2,
    )
    assert opts == {
        "kafka.bootstrap.servers": "b1:9092,b2:9092",
        "subscribe": "feed.posts,feed.comments",
        "startingOffsets": '{"feed.posts": {"0": 5}}',
        "failOnDataLoss": "true",
        "maxOffsetsPerTrigger": "90000",
        "groupIdPrefix": "wc-multi",
        "minPartitions": "2",
    }


def test_kafka_options_default_to_latest_and_skip_unset():
    opts = kafka_options("b:9092", ["t"], min_partitions=1)
    assert opts["startingOffsets"] == "latest" and "minPartitions" not in opts and "maxOffsetsPerTrigger" not in opts
