"""Named access to the landed tables of a data folder.

Each landed table is one Parquet dataset ``<data_dir>/<name>.parquet``.
Callers list the columns they need so that the scan reads only those
(``ReadSchema`` in the plan) and filters reach the Parquet reader.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

LANDED_TABLES = (
    "fire_calls",
    "call_pages",
    "weather_obs",
    "census_responses",
    "census_rows",
    "tract_shapes",
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(
    spark: SparkSession, data_dir: str, name: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Read one landed table, optionally projecting ``columns`` at the scan."""
    df = spark.read.parquet(table_path(data_dir, name))
    if columns is not None:
        df = df.select(*columns)
    return df
