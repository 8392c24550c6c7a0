"""Saved feed pages to landed call rows.

Each page body is a JSON array of call records.  Bodies are parsed with a
declared record schema (no inference), one record per output row, and field
names are upper-cased as the landing layer stores them.  Only the latest
successful fetch of each page offset counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, DoubleType, StringType, StructField, StructType

from sirenscope.operators.dedup import keep_first

LOCATION = StructType(
    [StructField("type", StringType()), StructField("coordinates", ArrayType(DoubleType()))]
)
# The feed's record layout; keys are matched exactly and others are ignored.
FEED_RECORD = StructType(
    [
        StructField("incident_number", StringType()),
        StructField("datetime", StringType()),
        StructField("type", StringType()),
        StructField("address", StringType()),
        StructField("latitude", StringType()),
        StructField("longitude", StringType()),
        StructField("report_location", LOCATION),
    ]
)
LANDED_CALL_FIELDS = [
    "INCIDENT_NUMBER",
    "DATETIME",
    "TYPE",
    "ADDRESS",
    "LATITUDE",
    "LONGITUDE",
    "REPORT_LOCATION",
    "_INGESTED_AT_UTC",
]


def latest_successful_pages(pages: DataFrame) -> DataFrame:
    """Per page offset, its latest fetch with HTTP status 200."""
    return keep_first(
        pages.filter(F.col("status") == 200),
        ["page_offset"],
        [F.col("fetched_at").desc(), F.col("body").asc()],
    )


def parsed_body(schema: DataType | str) -> Column:
    """A page's ``body`` as an array of records; a body that is no whole JSON array fails the job."""
    failure = F.raise_error(F.concat(F.lit("no JSON array in the feed page fetched at "), F.col("fetched_at").cast("string")))
    return F.coalesce(F.from_json("body", schema), failure)


def page_records(pages: DataFrame) -> DataFrame:
    """One landed call row per record of each page body.

    Names are upper-cased (``REPORT_LOCATION`` keeps its nested names) and
    ``_INGESTED_AT_UTC`` is the page's fetch time.  Values are copied as text,
    untrimmed.
    """
    records = pages.select(
        F.col("fetched_at").alias("_INGESTED_AT_UTC"),
        F.explode(parsed_body(ArrayType(FEED_RECORD))).alias("r"),
    )
    return records.select(
        *[F.col(f"r.{f.name}").alias(f.name.upper()) for f in FEED_RECORD.fields],
        "_INGESTED_AT_UTC",
    )


def paged_call_rows(pages: DataFrame) -> DataFrame:
    """Landed call rows from saved pages, counting each page offset once."""
    return page_records(latest_successful_pages(pages))


# Reference SQL (DuckDB) for landed call rows from saved pages.
PAGED_CALL_INGEST_SQL = """
WITH latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY page_offset ORDER BY fetched_at DESC, body ASC) AS rn
    FROM call_pages WHERE status = 200)
  WHERE rn = 1),
records AS (
  SELECT fetched_at, unnest(json_transform(body,
    '[{"incident_number":"VARCHAR","datetime":"VARCHAR","type":"VARCHAR","address":"VARCHAR",
       "latitude":"VARCHAR","longitude":"VARCHAR","report_location":{"type":"VARCHAR","coordinates":["DOUBLE"]}}]')) AS r
  FROM latest)
SELECT r.incident_number AS INCIDENT_NUMBER, r.datetime AS DATETIME, r.type AS TYPE, r.address AS ADDRESS,
       r.latitude AS LATITUDE, r.longitude AS LONGITUDE, r.report_location AS REPORT_LOCATION,
       fetched_at AS _INGESTED_AT_UTC
FROM records
"""
