"""Numbered versions of a table, each in a ``version=<n>`` folder.

A new version is written beside the old ones, so nothing is deleted and readers
of an earlier version are not disturbed.  Only committed folders (with
``_SUCCESS``) count as complete.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def versions(spark: SparkSession, root: str, complete: bool = False) -> list[int]:
    """Numbers of the ``version=<n>`` folders under ``root``; only committed ones if ``complete``."""
    base, fs = _fs(spark, root)
    if not fs.exists(base):
        return []
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    folders = [x.getPath() for x in fs.listStatus(base) if x.getPath().getName().startswith("version=")]
    return [int(x.getName().split("=", 1)[1]) for x in folders if not complete or fs.exists(path(x, "_SUCCESS"))]
