"""A current-state call table kept as a log: changes are appended, and resolved when read.

Applying landings appends the latest row of each call they hold, whatever the
size of the table, so the cost follows the landings.  Readers take, for each
call number, the row that the latest-landing rule prefers among the table's
base and the changes since; rows that are the only one of their call are passed
on as they are.  Once the changes have grown to a share of the base, both are
merged into a new base.  The rule picks the same row whatever the order of
arrival, so landings applied twice or late change nothing.

A manifest names the folders of the table (``sinks.manifest``), so each landing
is applied wholly or not at all.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from sirenscope.operators.broadcast import DEFAULT_BROADCAST_LIMIT_BYTES, measured_bytes
from sirenscope.operators.dedup import keep_first, latest_landing_first
from sirenscope.sinks.manifest import publish, read_manifest

#: Changes are merged into the base once they have more than this share of its rows.  As each
#: merge then at least doubles the base, all merges together write little more than the table.
MERGE_SHARE = 1.0
KEY = "_call"


def call_key(columns: list[str]) -> Column:
    """The call number; for rows without one, a digest of the row, so that only identical rows are one call."""
    content = F.to_json(F.struct(*[F.col(c) for c in columns]), {"ignoreNullFields": "false"})
    return F.coalesce(F.col("INCIDENT_NUMBER"), F.concat(F.lit("\0"), F.sha2(content, 256)))


def read_folders(spark: SparkSession, root: str, folders: list[str], schema: StructType) -> DataFrame:
    """The rows of some of a table's folders; none for no folders."""
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[f"{root}/{x}" for x in folders])


def write_folder(rows: DataFrame, root: str, name: str, *partition_by: str) -> str:
    """Write rows into a new folder of the table, for a manifest to name."""
    folder = f"{name}/{uuid.uuid4().hex}"
    rows.write.partitionBy(*partition_by).parquet(f"{root}/{folder}")
    return folder


def latest_rows(rows: DataFrame, *batch: str) -> DataFrame:
    """The preferred row of each call, or of each call and batch.

    Most calls have one row.  Digests of the keys tell which may have more, and only
    the rows of these are brought together, as long as there are few enough of them.
    """
    keys = [KEY, *batch]
    order = latest_landing_first([c for c in rows.columns if c not in keys])
    digest = F.xxhash64(*keys).alias("_digest")
    repeated = rows.groupBy(digest).agg(F.count("*").alias("n")).where("n > 1").select("_digest")
    if measured_bytes(repeated, 16) > DEFAULT_BROADCAST_LIMIT_BYTES:
        return keep_first(rows, keys, order)
    marked = rows.select("*", digest)
    contested = marked.join(F.broadcast(repeated), "_digest", "left_semi").drop("_digest")
    single = marked.join(F.broadcast(repeated), "_digest", "left_anti").drop("_digest")
    return keep_first(contested, keys, order).unionByName(single)


def resolve(spark: SparkSession, root: str, content: dict, schema: StructType) -> DataFrame:
    """The current row of each call, with its ``KEY``, from the folders that a manifest names."""
    keyed = StructType([*schema.fields, StructField(KEY, StringType())])
    return latest_rows(read_folders(spark, root, [*content.get("base", []), *content.get("changes", [])], keyed))


def append_changes(spark: SparkSession, root: str, content: dict, rows: DataFrame) -> dict:
    """Write keyed rows as changes, merge if due, and return the content of the manifest that names the result."""
    schema = rows.drop(KEY).schema
    written = write_folder(rows, root, "changes")
    if not content.get("base"):
        return content | {"base": [written], "changes": []}
    content = content | {"changes": [*content.get("changes", []), written]}
    sizes = [read_folders(spark, root, content.get(x, []), schema).count() for x in ("changes", "base")]
    if sizes[0] > MERGE_SHARE * sizes[1]:
        content |= {"base": [write_folder(resolve(spark, root, content, schema), root, "base")], "changes": []}
    return content


def apply_landings(spark: SparkSession, root: str, rows: DataFrame, batch: Column) -> None:
    """Apply landed rows; ``batch`` tells which landing each belongs to.

    Each landing is first reduced to one row per call number.  A backlog of
    landings is applied in one job, with the result of one after the other.
    Rows without a call number cannot be keyed and are written aside.
    """
    number, content = read_manifest(spark, root)
    has_number = F.col("INCIDENT_NUMBER").isNotNull()
    keyed = rows.where(has_number).withColumns({KEY: F.col("INCIDENT_NUMBER"), "_batch": batch})
    content = append_changes(spark, root, content, latest_rows(keyed, "_batch").drop("_batch"))
    rejected = write_folder(rows.where(~has_number), root, "rejected")
    publish(spark, root, number + 1, content | {"rejected": [*content.get("rejected", []), rejected]})


def read_current(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    """The current row of each call number."""
    return resolve(spark, root, read_manifest(spark, root)[1], schema).drop(KEY)


def read_rejected(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    """Landed rows without a call number."""
    return read_folders(spark, root, read_manifest(spark, root)[1].get("rejected", []), schema)
