"""Streaming page ingest: keep the bronze call table current as pages arrive.

Each micro-batch of fetched pages keeps, per page offset, its latest
successful fetch and appends that fetch's records with ``page_offset`` and
``fetched_at``.  Readers keep, for each page offset, only the records of its
latest fetch, so a page fetched again replaces the rows of the earlier
fetch, whatever batch it arrives in.  A fetch without records leaves one row
without a record, so it replaces earlier rows too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sirenscope.sources import pages as page_source
from sirenscope.streaming.batches import read_batches, write_batch

PAGE_SCHEMA = "page_offset long, page_limit long, fetched_at timestamp, status long, body string"


def _records_of_batch(pages: DataFrame) -> DataFrame:
    latest = page_source.latest_successful_pages(pages)
    return latest.select(
        "page_offset",
        "fetched_at",
        F.explode_outer(page_source.parsed_body(page_source.ArrayType(page_source.FEED_RECORD))).alias("r"),
    ).select(
        "page_offset",
        "fetched_at",
        F.col("r").isNotNull().alias("has_record"),
        *[F.col(f"r.{f.name}").alias(f.name.upper()) for f in page_source.FEED_RECORD.fields],
    )


def ingest_pages(spark: SparkSession, landing_dir: str, table_dir: str, checkpoint_dir: str) -> None:
    """Process all page files not seen before, then stop."""
    stream = spark.readStream.schema(PAGE_SCHEMA).option("recursiveFileLookup", "true").parquet(landing_dir)

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(_records_of_batch(batch), table_dir, batch_id)

    query = (
        stream.writeStream.foreachBatch(sink)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def current_calls(spark: SparkSession, table_dir: str) -> DataFrame:
    """Bronze call rows: the records of each page offset's latest fetch."""
    schema = _records_of_batch(spark.createDataFrame([], PAGE_SCHEMA)).schema
    rows = read_batches(spark, table_dir, schema)
    w = Window.partitionBy("page_offset")
    latest = rows.withColumn("_latest", F.max("fetched_at").over(w)).filter(
        F.col("fetched_at") == F.col("_latest")
    )
    # A fetch replayed into two batches counts once: keep one batch per fetch.
    first_batch = F.min("batch_id").over(Window.partitionBy("page_offset", "fetched_at"))
    latest = latest.withColumn("_first", first_batch).filter(F.col("batch_id") == F.col("_first"))
    return latest.filter("has_record").select(
        *[f.name.upper() for f in page_source.FEED_RECORD.fields],
        F.col("fetched_at").alias("_INGESTED_AT_UTC"),
    )
