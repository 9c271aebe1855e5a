"""Small file-system queries through the session's Hadoop configuration.

They work on any Hadoop-compatible path (local, HDFS, object stores).
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    """Whether the path exists."""
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def is_dir(spark: SparkSession, path: str) -> bool:
    """Whether the path is a folder."""
    fs, p = _fs(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isDirectory())


def make_dir(spark: SparkSession, path: str) -> None:
    """Create a folder and those above it, if missing."""
    fs, p = _fs(spark, path)
    fs.mkdirs(p)


def remove_dir(spark: SparkSession, path: str) -> None:
    """Remove a folder with its files; only for folders that the calling run made itself."""
    fs, p = _fs(spark, path)
    fs.delete(p, True)


def child_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly inside ``path`` (empty if it does not exist)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]


def total_bytes(spark: SparkSession, path: str) -> int:
    """Bytes held under ``path``."""
    fs, p = _fs(spark, path)
    return int(fs.getContentSummary(p).getLength()) if fs.exists(p) else 0
