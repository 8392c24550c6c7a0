"""Incremental bronze loads: append each newly landed file exactly once.

A file stream over the landing folder, run with ``availableNow``, loads all
files not yet recorded in its checkpoint and stops.  The Parquet file sink
commits each batch in its metadata log, so the bronze table holds every
landed row exactly once per landed file, across any sequence of runs, stops
and restarts.  One checkpoint per dataset keeps datasets independent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def load_new_files(
    spark: SparkSession,
    landing_dir: str,
    schema: StructType,
    bronze_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
) -> None:
    """Append rows of landing files not loaded before to ``bronze_dir``."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    query = (
        reader.parquet(landing_dir)
        .writeStream.format("parquet")
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start(bronze_dir)
    )
    query.awaitTermination()


def read_bronze(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """The bronze table as committed by the file sink's metadata log."""
    return spark.read.parquet(bronze_dir)
