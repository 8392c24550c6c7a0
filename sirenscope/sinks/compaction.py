"""Merging the small files of a landing folder into few large ones.

Landing jobs keep adding files under ``root/<group>/``, for example one folder
per month.  Compaction never touches them.  It writes a group's rows into new
files beside the landed ones and then publishes a manifest, which names the new
files with their row counts, and the landed files that they replace.  Readers
take the landed files that no manifest replaces, and the files it names.

The manifest appears in one step, so at any moment, and after a stop at any
moment, readers find each row as often as it was landed.  Files landed later
are simply not replaced yet.  Files that a manifest replaces are left for the
storage's own retention, as earlier readers may still be using them.
"""

from __future__ import annotations

import uuid
from collections import defaultdict
from urllib.parse import unquote

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sirenscope.operators.broadcast import maybe_broadcast
from sirenscope.sinks.manifest import publish, read_manifest

class _Folder:
    """A landing folder and its manifests.  Files are known by their path below ``root``."""

    def __init__(self, spark: SparkSession, root: str, schema: StructType):
        self.spark, self.root, self.schema = spark, root.rstrip("/"), schema
        self._tail = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.root).toUri().getPath() + "/"

    def below(self, path: str) -> str:
        return unquote(path).split(self._tail, 1)[1]

    def landed(self) -> list[str]:
        """All landed files.  Names that begin with an underscore are no data to Spark's readers."""
        rows = self.spark.read.schema(self.schema).option("recursiveFileLookup", "true").parquet(self.root)
        return sorted(map(self.below, rows.inputFiles()))

    def manifest(self) -> tuple[int, dict]:
        number, content = read_manifest(self.spark, self.root)
        return number, content or {"files": {}, "replaced": []}

    def read(self, files: list[str]) -> DataFrame:
        if not files:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*[f"{self.root}/{x}" for x in files])

    def count(self, files: list[str]) -> dict[str, Row]:
        """``file`` (as Spark names it) and ``rows`` of each file with rows."""
        if not files:
            return {}
        counted = self.read(files).groupBy(F.col("_metadata.file_path").alias("file")).agg(F.count("*").alias("rows"))
        return {self.below(r.file): r for r in counted.collect()}


def _current(landed: list[str], manifest: dict) -> list[str]:
    return sorted({*landed}.difference(manifest["replaced"]) | manifest["files"].keys())


def _group(file: str) -> str:
    """The folder that a landed file is in, or that the rows of a compacted one were in."""
    parts = file.split("/")
    return unquote(parts[2].split("=", 1)[1]) if parts[0] == "_compacted" else parts[0]


def read_landed(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    """The rows of a landing folder, each as often as it was landed."""
    folder = _Folder(spark, root, schema)
    # The manifest comes first: files it replaces are never deleted, and newer ones are in the listing.
    _, manifest = folder.manifest()
    return folder.read(_current(folder.landed(), manifest))


def compact_landed(spark: SparkSession, root: str, schema: StructType, max_rows: int = 1_000_000) -> DataFrame:
    """Bring every group's rows into the fewest files of at most ``max_rows`` rows.

    Groups that are so already are not rewritten, nor even read again.  Returns
    one row for each group: its folder's name as ``group``, ``files_before``,
    ``files_after`` and ``row_count``.
    """
    folder = _Folder(spark, root, schema)
    number, manifest = folder.manifest()
    files = _current(folder.landed(), manifest)
    uncounted = [x for x in files if x not in manifest["files"]]
    counted = folder.count(uncounted)
    rows = dict.fromkeys(uncounted, 0) | {file: r.rows for file, r in counted.items()} | manifest["files"]
    groups = defaultdict(list)
    for file in files:
        groups[_group(file)].append(file)
    totals = {group: sum(map(rows.get, members)) for group, members in groups.items()}
    fewest = {group: -(-total // max_rows) for group, total in totals.items()}
    scattered = {g for g, members in groups.items() if len(members) > fewest[g] or max(map(rows.get, members)) > max_rows}
    after = {group: len(members) for group, members in groups.items()}
    if scattered:
        old = [x for x in files if _group(x) in scattered]
        counted |= folder.count([x for x in old if x in manifest["files"]])
        new = _rewrite(folder, {x: counted[x] for x in old if x in counted}, max_rows)
        for group in scattered:
            written = [n for file, n in new.items() if _group(file) == group]
            if sum(written) != totals[group]:
                raise RuntimeError(f"{group} has {totals[group]} rows, but {sum(written)} were written")
            after[group] = len(written)
        kept = {file: n for file, n in manifest["files"].items() if _group(file) not in scattered}
        replaced = sorted({*manifest["replaced"], *(x for x in old if x not in manifest["files"])})
        publish(spark, folder.root, number + 1, {"files": kept | new, "replaced": replaced})
    report = [(group, len(members), after[group], totals[group]) for group, members in sorted(groups.items())]
    return spark.createDataFrame(report, "group string, files_before long, files_after long, row_count long")


def _rewrite(folder: _Folder, files: dict[str, Row], max_rows: int) -> dict[str, int]:
    """Write the rows of counted ``files`` into new full files, and return these with their row counts.

    Every new file has a task of its own, so no task has to sort and write the rows of several.
    """
    if not files:
        return {}
    groups = defaultdict(list)
    for file in sorted(files):
        groups[_group(file)].append(files[file])
    starts, parts = [], 0
    for group, members in groups.items():
        filled = 0
        for row in members:
            starts.append((row.file, group, filled, parts))
            filled += row.rows
        parts += -(-filled // max_rows)
    placed = folder.spark.createDataFrame(starts, "_file string, _group string, _start long, _before long")
    rows = folder.read([*files]).select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_index"))
    placed = rows.join(maybe_broadcast(placed, F.octet_length("_file") + 64), "_file")
    placed = placed.withColumn("_part", F.floor((F.col("_start") + F.col("_index")) / max_rows))
    task = (F.col("_before") + F.col("_part")).cast("int")
    target = f"_compacted/{uuid.uuid4().hex}"
    placed = placed.repartitionById(parts, task).drop("_file", "_index", "_start", "_before")
    placed.write.partitionBy("_group", "_part").parquet(f"{folder.root}/{target}")
    written = folder.spark.read.schema(folder.schema).option("recursiveFileLookup", "true").parquet(f"{folder.root}/{target}")
    return {file: r.rows for file, r in folder.count(list(map(folder.below, written.inputFiles()))).items()}
