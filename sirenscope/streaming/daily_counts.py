"""Daily call counts by type, maintained from the landing stream.

Each call number counts once, with its earliest landing that cleaning keeps.
A call is accepted until ``allowed_lateness`` after its call time, measured by
the latest landing seen.  Landing times cannot lie in the future, so one wrong
call time does not shut out others.

Each micro-batch appends its counts per day; the current counts are their sums.
It also notes the numbers that it counted, by month of the call.  Later batches
compare theirs with the months whose calls can still come again, so what a batch
reads does not grow with the history.  Calls that come too late are written
aside, for review or a later correction.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sirenscope.functions.schemas import schema
from sirenscope.operators.dedup import keep_first
from sirenscope.plans.clean import clean_incidents
from sirenscope.streaming.batches import read_batches, write_batch

DELTA_SCHEMA = schema("incident_date timestamp_ntz, incident_type string, calls long")
CALL_SCHEMA = schema("incident_number string, incident_timestamp timestamp_ntz, incident_type string")
COUNTED_SCHEMA = schema("incident_number string, incident_timestamp timestamp_ntz, incident_type string, call_month date")
LATEST_SCHEMA = schema("latest_landing timestamp_ntz")


def _count_batch(calls: DataFrame, state_dir: str, batch_id: int, allowed_lateness: datetime.timedelta) -> None:
    """Count the calls of a micro-batch that no earlier one counted.  A replay gives the same rows."""
    spark = calls.sparkSession
    before = F.col("batch_id") < batch_id
    latest = read_batches(spark, f"{state_dir}/latest", LATEST_SCHEMA).where(before).agg(F.max("latest_landing")).first()[0]
    late, counted = F.lit(False), read_batches(spark, f"{state_dir}/counted", COUNTED_SCHEMA).where(before)
    if latest is not None:
        accepted_from = latest - allowed_lateness
        late = F.col("incident_timestamp") < F.lit(accepted_from).cast("timestamp_ntz")
        # A later landing may also correct the call time, so numbers are kept for twice the bound.
        counted = counted.where(F.col("call_month") >= F.lit((accepted_from - allowed_lateness).date().replace(day=1)))

    numbered = calls.where(~late & F.col("incident_number").isNotNull())
    first = keep_first(numbered, ["incident_number"], [F.col("landed"), F.col("incident_timestamp"), F.col("incident_type").asc_nulls_last()])
    new = first.join(counted.select("incident_number"), "incident_number", "left_anti")
    month = F.trunc("incident_timestamp", "month").alias("call_month")
    write_batch(new.select(*CALL_SCHEMA.names, month).hint("rebalance", "call_month"), f"{state_dir}/counted", batch_id, "call_month")

    # Calls without a number cannot be told apart, so each of them counts.
    new = read_batches(spark, f"{state_dir}/counted", COUNTED_SCHEMA).where(F.col("batch_id") == batch_id)
    accepted = new.select(CALL_SCHEMA.names).unionByName(calls.where(~late & F.col("incident_number").isNull()).select(CALL_SCHEMA.names))
    day = F.date_trunc("day", "incident_timestamp").cast("timestamp_ntz").alias("incident_date")
    write_batch(accepted.groupBy(day, "incident_type").agg(F.count("*").alias("calls")), f"{state_dir}/deltas", batch_id)
    write_batch(calls.where(late).select(CALL_SCHEMA.names), f"{state_dir}/late", batch_id)
    write_batch(calls.agg(F.max("landed").cast("timestamp_ntz").alias("latest_landing")), f"{state_dir}/latest", batch_id)


def count_calls(
    spark: SparkSession,
    landing_dir: str,
    source_schema: StructType,
    state_dir: str,
    checkpoint_dir: str,
    allowed_lateness: datetime.timedelta = datetime.timedelta(days=180),
) -> None:
    """Process all landing files not seen before, updating the day counts."""
    landed = spark.readStream.schema(source_schema).option("recursiveFileLookup", "true").parquet(landing_dir)
    calls = clean_incidents(landed, keep=("_INGESTED_AT_UTC",)).select(
        "incident_number", "incident_timestamp", "incident_type", F.col("_INGESTED_AT_UTC").alias("landed")
    )
    query = (
        calls.writeStream.foreachBatch(lambda batch, batch_id: _count_batch(batch, state_dir, batch_id, allowed_lateness))
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def current_counts(spark: SparkSession, state_dir: str) -> DataFrame:
    """Calls per day and type so far."""
    deltas = read_batches(spark, f"{state_dir}/deltas", DELTA_SCHEMA)
    return deltas.groupBy("incident_date", "incident_type").agg(F.sum("calls").cast("long").alias("calls"))


def late_calls(spark: SparkSession, state_dir: str) -> DataFrame:
    """Calls that came too late to be counted, once for every landing."""
    return read_batches(spark, f"{state_dir}/late", CALL_SCHEMA).drop("batch_id")
