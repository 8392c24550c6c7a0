"""Idempotent per-batch table writes for ``foreachBatch`` sinks.

Each attempt to write a micro-batch has its own folder under the batch's.
When Spark replays a batch after a failure, a committed attempt (marked by
``_SUCCESS``) makes the replay add nothing.  An interrupted attempt may have
left whole files without that mark; the replay writes a new folder, and readers
take one committed attempt per batch.  Nothing is ever deleted: readers resolve
the current state from all batches.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType


def _committed(spark: SparkSession, root: str, batches: str = "batch_id=*") -> dict[str, str]:
    """Batch folder -> its first committed attempt."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    pattern = path(f"{root.rstrip('/')}/{batches}/attempt=*/_SUCCESS")
    found = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern) or []
    attempts = sorted((x.getPath().getParent() for x in found), key=lambda x: x.toString(), reverse=True)
    return {x.getParent().getName(): x.toString() for x in attempts}


def write_batch(df: DataFrame, root: str, batch_id: int, *partition_by: str) -> None:
    """Append ``df`` as batch ``batch_id`` of the table at ``root``, once."""
    if not _committed(df.sparkSession, root, f"batch_id={batch_id}"):
        df.write.mode("errorifexists").partitionBy(*partition_by).parquet(f"{root.rstrip('/')}/batch_id={batch_id}/attempt={uuid.uuid4().hex}")


def read_batches(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    """All committed batches, with their ``batch_id``; empty when none."""
    full = StructType(list(schema.fields) + [StructField("batch_id", LongType())])
    paths = _committed(spark, root).values()
    if not paths:
        return spark.createDataFrame([], full)
    with_attempt = StructType(list(full.fields) + [StructField("attempt", StringType())])
    return spark.read.schema(with_attempt).option("basePath", root).parquet(*paths).select(*full.fieldNames())


def latest_per_key(df: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of the greatest ``batch_id`` for each key."""
    from pyspark.sql import Window

    w = Window.partitionBy(*keys)
    return df.withColumn("_last", F.max("batch_id").over(w)).filter(F.col("batch_id") == F.col("_last")).drop("_last")
