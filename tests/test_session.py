"""The shared folder for job state comes from the session's checkpoint setting."""

from __future__ import annotations

from wordtally.session import checkpoint_root, new_run_folder


def test_checkpoint_root_reads_the_session_setting(spark):
    root = spark.conf.get("spark.checkpoint.dir")
    assert checkpoint_root(spark) == root.rstrip("/")


def test_run_folders_are_fresh_and_under_the_root(spark):
    a, b = new_run_folder(spark, "job"), new_run_folder(spark, "job")
    assert a != b
    assert a.startswith(checkpoint_root(spark) + "/job-") and b.startswith(checkpoint_root(spark) + "/job-")
