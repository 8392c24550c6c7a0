"""Landing folders partitioned by UTC load date.

Batches are appended under ``load_year=YYYY/load_month=MM/load_day=DD``.
The partition names carry a ``load_`` prefix so they never collide with data
columns such as a census ``year``, and month and day are zero-padded text.
Appending never replaces earlier files; Spark names each file uniquely.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from sirenscope.functions import geometry as G

LOAD_DATE_COLUMNS = ["load_year", "load_month", "load_day"]


def load_date_columns(ts: Column) -> dict[str, Column]:
    """Zero-padded UTC date parts of a load time (session pinned to UTC)."""
    return {
        "load_year": F.date_format(ts, "yyyy"),
        "load_month": F.date_format(ts, "MM"),
        "load_day": F.date_format(ts, "dd"),
    }


def append_by_load_date(df: DataFrame, path: str, load_time: Column) -> None:
    """Append ``df`` under its load-date folders.

    Rows are brought together by load date first, so that a date gets one file, or
    a few large ones, and not one from every task.
    """
    (
        df.withColumns(load_date_columns(load_time))
        .hint("rebalance", *LOAD_DATE_COLUMNS)
        .write.mode("append")
        .partitionBy(*LOAD_DATE_COLUMNS)
        .parquet(path)
    )


def read_landing(spark: SparkSession, path: str, data_schema: StructType) -> DataFrame:
    """Read a landing folder back, load-date parts as text."""
    schema = StructType(
        list(data_schema.fields) + [StructField(c, StringType()) for c in LOAD_DATE_COLUMNS]
    )
    return spark.read.schema(schema).parquet(path)


def tracts_as_wkt(tracts: DataFrame, polygon_col: str, multi_col: str, attributes: list[str]) -> DataFrame:
    """Tract rows with attributes as text and the polygon written as WKT."""
    return tracts.select(
        *[F.col(c).cast("string").alias(c) for c in attributes],
        G.polygon_to_wkt(F.col(polygon_col), F.col(multi_col)).alias("geometry"),
    )


# Reference SQL (DuckDB) for one batch of calls landed and read back: the
# rows unchanged plus their zero-padded UTC load date.
DATED_CALL_LANDING_SQL = """
SELECT *, strftime(CAST(_INGESTED_AT_UTC AS TIMESTAMP), '%Y') AS load_year,
       strftime(CAST(_INGESTED_AT_UTC AS TIMESTAMP), '%m') AS load_month,
       strftime(CAST(_INGESTED_AT_UTC AS TIMESTAMP), '%d') AS load_day
FROM fire_calls
"""
