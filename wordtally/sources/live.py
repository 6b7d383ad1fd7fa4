"""Live sources: text sockets and Kafka topics as streaming DataFrames.

They give the same columns as the replayable sources, so the jobs do not
care where records come from.  A socket source cannot replay after a
failure; Kafka replays from the offsets kept in the checkpoint.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

EARLIEST = -2  # Kafka's code for "earliest retained offset" in startingOffsets


def socket_lines(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Lines from a text socket: ``value`` plus ``received_at``, the processing time."""
    return (
        spark.readStream.format("socket")
        .option("host", host)
        .option("port", int(port))
        .load()
        .select("value", F.current_timestamp().alias("received_at"))
    )


def starting_offsets_json(positions: list[tuple[str, int, int | None]]) -> str:
    """The ``startingOffsets`` option: {topic: {partition: offset}}; None becomes earliest."""
    out: dict[str, dict[str, int]] = {}
    for topic, partition, offset in positions:
        out.setdefault(topic, {})[str(int(partition))] = EARLIEST if offset is None else int(offset)
    return json.dumps(out, sort_keys=True)


def kafka_options(
    bootstrap_servers: str,
    topics: list[str],
    starting_offsets: str | None = None,
    max_offsets_per_trigger: int | None = None,
    group_id_prefix: str | None = None,
    min_partitions: int | None = None,
    fail_on_data_loss: bool = True,
) -> dict[str, str]:
    """Options for ``readStream.format("kafka")``.

    ``max_offsets_per_trigger`` is one total for all partitions, shared in
    proportion to their backlog.  Per partition it is a cap only on average.
    A stream whose next records have expired fails, unless ``fail_on_data_loss`` is turned off.
    """
    opts = {"kafka.bootstrap.servers": bootstrap_servers, "subscribe": ",".join(topics)}
    opts["startingOffsets"] = starting_offsets or "latest"
    opts["failOnDataLoss"] = str(fail_on_data_loss).lower()
    if max_offsets_per_trigger:
        opts["maxOffsetsPerTrigger"] = str(int(max_offsets_per_trigger))
    if group_id_prefix:
        opts["groupIdPrefix"] = group_id_prefix
    if min_partitions and min_partitions > 1:
        opts["minPartitions"] = str(int(min_partitions))
    return opts


def kafka_records(spark: SparkSession, options: dict[str, str]) -> DataFrame:
    """Kafka records as ``topic, partition, offset, key, value, timestamp``."""
    reader = spark.readStream.format("kafka")
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load().select("topic", "partition", "offset", "key", "value", "timestamp")
