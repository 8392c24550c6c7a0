"""A manifest names the files that make up a table, and changes them all at once.

Writers put new files beside the old ones and then publish a new manifest.  Until
then nobody sees the new files, so a stop at any moment leaves the table as it
was.  Manifests are small JSON files, numbered from 1, under ``_manifests``.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import SparkSession


def _files(spark: SparkSession, root: str):
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    return path, path(root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def read_manifest(spark: SparkSession, root: str) -> tuple[int, dict]:
    """The number and content of the latest manifest; 0 and no content before the first."""
    path, files = _files(spark, root)
    found = files.globStatus(path(f"{root}/_manifests/*.json")) or []
    names = sorted(x.getPath().getName() for x in found)
    if not names:
        return 0, {}
    stream = files.open(path(f"{root}/_manifests/{names[-1]}"))
    try:
        text = spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()
    return int(names[-1].removesuffix(".json")), json.loads(text)


def publish(spark: SparkSession, root: str, number: int, content: dict) -> None:
    """Make ``content`` manifest ``number``; fails if another writer has published that number."""
    path, files = _files(spark, root)
    draft, target = path(f"{root}/_manifests/_draft-{uuid.uuid4().hex}"), path(f"{root}/_manifests/{number:010}.json")
    stream = files.create(draft, False)
    try:
        stream.write(bytearray(json.dumps(content).encode()))
    finally:
        stream.close()
    if files.exists(target) or not files.rename(draft, target):
        raise RuntimeError(f"another writer has changed {root} meanwhile; run this again")
