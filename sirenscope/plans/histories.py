"""Calls over time: versions of a record, episodes at an address, weather known at the moment."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sirenscope.functions.text import address_key
from sirenscope.functions.timestamps import truncate
from sirenscope.operators.dedup import keep_first

VERSIONED_FIELDS = ["DATETIME", "TYPE", "ADDRESS", "LATITUDE", "LONGITUDE", "REPORT_LOCATION"]
WEATHER_MEASURES = ["temperature_c", "relative_humidity_pct", "wind_speed_mps", "visibility_km", "precipitation_6hr_mm"]
#: Oldest report that still tells the weather of a call.
WEATHER_HOURS = 6


def call_version_history(landed: DataFrame) -> DataFrame:
    """Every version of each call number with the period in which it was current.

    Each landing time of a number counts once, with the row that the latest-call
    rule prefers.  A version lasts over consecutive landings with equal
    ``VERSIONED_FIELDS``; ``valid_to`` is NULL for the current one.
    """
    numbered = landed.filter(F.col("INCIDENT_NUMBER").isNotNull())
    rest = [c for c in landed.columns if c not in ("INCIDENT_NUMBER", "_INGESTED_AT_UTC", "landed_path")]
    order = [F.col("landed_path").desc(), *[F.col(c).asc_nulls_last() for c in rest]]
    picked = keep_first(numbered, ["INCIDENT_NUMBER", "_INGESTED_AT_UTC"], order)
    landings = Window.partitionBy("INCIDENT_NUMBER").orderBy("_INGESTED_AT_UTC")
    content = F.struct(*VERSIONED_FIELDS)
    changed = ~content.eqNullSafe(F.lag(content).over(landings))
    versions = picked.withColumn("_changed", changed).filter("_changed")
    return versions.select(
        "INCIDENT_NUMBER",
        F.row_number().over(landings).cast("long").alias("version"),
        *VERSIONED_FIELDS,
        F.col("_INGESTED_AT_UTC").alias("valid_from"),
        F.lead("_INGESTED_AT_UTC").over(landings).alias("valid_to"),
    )


def address_call_episodes(calls: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Runs of calls at one address, each at most ``gap_minutes`` after the one before.

    Episodes are first built within an address and a day, so that a busy
    address is shared among tasks; then runs that go on over midnight are joined.
    """
    keyed = calls.select(address_key(F.col("address")).alias("address_key"), F.col("incident_timestamp").alias("_at"), "incident_type")
    keyed = keyed.filter(F.col("address_key").isNotNull())
    gap = F.expr(f"INTERVAL {int(gap_minutes)} MINUTES")

    def joined(rows: DataFrame, keys: list[str], start: str, end: str) -> DataFrame:
        """Number the runs of rows that begin at most a gap after all rows before them end."""
        order = Window.partitionBy(*keys).orderBy(start, end)
        before = F.max(end).over(order.rowsBetween(Window.unboundedPreceding, -1))
        starts = rows.withColumn("_starts", F.when(F.col(start) <= before + gap, 0).otherwise(1))
        return starts.withColumn("_run", F.sum("_starts").over(order.rowsBetween(Window.unboundedPreceding, 0)))

    daily = joined(keyed.withColumn("_day", F.to_date("_at")), ["address_key", "_day"], "_at", "_at")
    daily = daily.groupBy("address_key", "_day", "_run").agg(
        F.min("_at").alias("_from"),
        F.max("_at").alias("_to"),
        F.count("*").alias("_calls"),
        F.collect_set("incident_type").alias("_types"),
    )
    runs = joined(daily.drop("_run"), ["address_key"], "_from", "_to")
    return runs.groupBy("address_key", "_run").agg(
        F.min("_from").alias("episode_start"),
        F.max("_to").alias("episode_end"),
        F.sum("_calls").alias("calls"),
        F.size(F.array_distinct(F.flatten(F.collect_list("_types")))).cast("long").alias("incident_types"),
    ).drop("_run")


def call_weather_as_of(calls: DataFrame, reports: DataFrame, station: str) -> DataFrame:
    """Each call with the latest value of each weather measure reported before it.

    A report serves the clock hours that calls up to ``WEATHER_HOURS`` later fall
    into.  So a call meets the few reports of its own hour's list in one
    equality join and picks the last that is not after it.
    """
    times = reports.filter((F.col("station_id") == station) & F.col("observed_at_utc").isNotNull())
    times = times.groupBy("observed_at_utc").agg(*[F.max(x).alias(x) for x in WEATHER_MEASURES])
    hours = times.select(
        F.explode(F.array(*[truncate("hour", F.col("observed_at_utc")) + F.expr(f"INTERVAL {i} HOURS") for i in range(WEATHER_HOURS + 1)])).alias("_hour"),
        F.struct("observed_at_utc", *WEATHER_MEASURES).alias("report"),
    )
    lists = hours.groupBy("_hour").agg(F.sort_array(F.collect_list("report")).alias("_reports"))
    at = F.col("incident_timestamp")

    def latest(measure: str):
        told = lambda r: (
            r[measure].isNotNull() & (r["observed_at_utc"] <= at) & (r["observed_at_utc"] + F.expr(f"INTERVAL {WEATHER_HOURS} HOURS") >= at)
        )
        return F.try_element_at(F.filter("_reports", told), F.lit(-1))[measure].alias(measure)

    return calls.withColumn("_hour", truncate("hour", at)).join(lists, "_hour", "left").select(
        "incident_number", "incident_timestamp", *map(latest, WEATHER_MEASURES)
    )
