"""Folder listing through the Hadoop FileSystem of the session (local, HDFS or object stores)."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def child_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path``; empty when it does not exist."""
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def with_skipped_folders(spark: SparkSession, path: str) -> list[str]:
    """All that a path or pattern stands for, and the folders below that a recursive Spark reader skips by name."""
    fs, p = _fs_path(spark, path)
    found = list(fs.globStatus(p) or [])
    if not found:
        raise FileNotFoundError(path)
    out = [s.getPath().toString() for s in found]
    while found:
        folder = found.pop()
        for s in fs.listStatus(folder.getPath()) if folder.isDirectory() else []:
            if s.isDirectory():
                found.append(s)
                name = s.getPath().getName()
                if name.startswith(".") or name.startswith("_") and "=" not in name:
                    out.append(s.getPath().toString())
    return out


def has_success_marker(spark: SparkSession, path: str) -> bool:
    """True when a Spark write to ``path`` completed (it left ``_SUCCESS``)."""
    return exists(spark, path.rstrip("/") + "/_SUCCESS")
