"""Current state of each call from the landing stream.

A streaming aggregate keeps, per call number, the row the latest-landing rule
prefers among all rows seen so far: the smallest under an order that has the
preferred row first.  Each micro-batch appends the state of the calls it holds
to the current-state table, and readers take each number's row from its latest
batch.  Rows without a call number are not kept.

The state grows with the number of calls, so it is kept in RocksDB, on disk.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sirenscope.functions.schemas import schema
from sirenscope.streaming.batches import latest_per_key, read_batches, write_batch

STATE_COLUMNS = [
    "INCIDENT_NUMBER",
    "DATETIME",
    "TYPE",
    "ADDRESS",
    "LATITUDE",
    "LONGITUDE",
    "_INGESTED_AT_UTC",
    "landed_path",
]
# The state row, with the landing time as epoch microseconds.
OUTPUT_SCHEMA = schema(
    "INCIDENT_NUMBER string, DATETIME string, TYPE string, ADDRESS string, LATITUDE string, "
    "LONGITUDE string, ingested_us long, landed_path string"
)
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
HEX, REVERSED_HEX = "0123456789ABCDEF", "FEDCBA9876543210"


def _reversed(text: Column) -> Column:
    """Text that sorts the other way round; the end mark puts longer texts before their beginnings."""
    return F.concat(F.translate(F.hex(F.encode(text, "UTF-8")), HEX, REVERSED_HEX), F.lit("G"))


def _restored(text: Column) -> Column:
    return F.decode(F.unhex(F.translate(text, REVERSED_HEX + "G", HEX)), "UTF-8")


def _preferred_first() -> Column:
    """Order of a call's rows: latest landing, greatest path, then smallest rest, NULLs last."""
    fields = [(-F.unix_micros("_INGESTED_AT_UTC")).alias("landed")]
    for name, value in [("landed_path", _reversed(F.col("landed_path"))), *((x, F.col(x)) for x in STATE_COLUMNS[1:6])]:
        fields += [F.col(name).isNull().alias(f"no_{name}"), value.alias(name)]
    return F.struct(*fields)


def track_call_state(spark: SparkSession, landing_dir: str, source_schema: StructType, table_dir: str, checkpoint_dir: str) -> None:
    """Process all landing files not seen before, updating call state."""
    stream = spark.readStream.schema(source_schema).option("recursiveFileLookup", "true").parquet(landing_dir)
    numbered = stream.filter(F.col("INCIDENT_NUMBER").isNotNull())
    best = numbered.groupBy("INCIDENT_NUMBER").agg(F.min(_preferred_first()).alias("best"))
    updates = best.select(
        "INCIDENT_NUMBER",
        *[F.col(f"best.{x}") for x in STATE_COLUMNS[1:6]],
        (-F.col("best.landed")).alias("ingested_us"),
        _restored(F.col("best.landed_path")).alias("landed_path"),
    )

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, table_dir, batch_id)

    # A query takes the session's settings when it starts.
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, ROCKSDB)
    try:
        query = (
            updates.writeStream.foreachBatch(sink)
            .outputMode("update")
            .option("checkpointLocation", checkpoint_dir)
            .trigger(availableNow=True)
            .start()
        )
    finally:
        spark.conf.set(STATE_STORE, before)
    query.awaitTermination()


def current_state(spark: SparkSession, table_dir: str) -> DataFrame:
    """One row per call number: its preferred version so far."""
    rows = latest_per_key(read_batches(spark, table_dir, OUTPUT_SCHEMA), ["INCIDENT_NUMBER"])
    return rows.select(
        *STATE_COLUMNS[:6],
        F.timestamp_micros("ingested_us").alias("_INGESTED_AT_UTC"),
        "landed_path",
    )
