"""Loading the job inputs from a folder of Parquet tables.

Each table is one ``<name>.parquet`` file or folder under the given
folder: ``topic_messages``, ``offset_commits``, ``group_subscriptions``,
``text_files`` and ``socket_lines``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wordtally.session import ensure_session_settings


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one input table."""
    ensure_session_settings(spark)
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "topic_messages")


def commits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "offset_commits")


def subscriptions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "group_subscriptions")


def text_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "text_files")


def socket_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "socket_lines")
