"""The fact table and its summaries, kept current landing by landing.

A landing changes which version of a call is current.  Each change is a pair of
signed rows: the old version counts -1, the new one +1.  They are enriched like
any call and added up per day and per tract, so a landing's effect on all
summaries is a small table, whose size does not depend on the history.  Counts
and sums are the sums of these effects; the commonest value comes from signed
counts per value.  As sums are exact decimals, the summaries equal those of a
full rebuild.

The current version of each call and the fact table are both kept by call year, and
only the years that a landing touches are written again.  Most landed calls are new
and have one row.  Digests tell which do not, so that only the rows of revised calls
are brought together, and a landing applied again is known without moving its rows.
One manifest names all these files, so a landing counts wholly or not at all, and
applying it again changes nothing.
"""

from __future__ import annotations

import datetime
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sirenscope.functions.numeric import EXACT, ratio
from sirenscope.functions.timestamps import parse_iso_timestamp, truncate
from sirenscope.operators.broadcast import maybe_broadcast
from sirenscope.operators.dedup import keep_first, latest_landing_first
from sirenscope.operators.upsert import KEY, call_key, read_folders, write_folder
from sirenscope.plans import clean, enrich, summaries
from sirenscope.session import cut_lineage
from sirenscope.sinks.manifest import publish, read_manifest

YEAR = "year_key"
MEASURES = ["temperature_f", "relative_humidity_pct", "wind_speed_mps", "visibility_km", "precipitation_6hr_mm"]
DAY_KEYS = ["incident_date", "incident_type", "present_weather"]
TRACT_KEYS = [*summaries.TRACT_YEAR_KEYS, "incident_type"]


@dataclass(frozen=True)
class Dimensions:
    """Cleaned tracts, census figures and hourly weather, and optionally the tracts' cells (``enrich.tract_cells``)."""

    tracts: DataFrame
    census: DataFrame
    hourly_weather: DataFrame
    station: str | None = enrich.DEFAULT_STATION
    cells: DataFrame | None = None

    def enrich(self, calls: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
        cleaned = clean.clean_incidents(calls, keep=keep)
        return enrich.incident_enriched(cleaned, self.tracts, self.census, self.hourly_weather, self.station, cells=self.cells, keep=keep)


def known_calls(landed: DataFrame, stored: DataFrame, columns: list[str]) -> DataFrame:
    """Digests of the landed calls that have more than one row, landed or stored.

    ``_copies`` tells that all rows of a call are copies of the stored one, so that
    landing them changes nothing.
    """
    digests = [F.xxhash64(KEY).alias("_digest"), F.xxhash64(*columns).alias("_row")]
    every = landed.select(*digests, F.lit(0).alias("_stored")).union(stored.select(*digests, F.lit(1)))
    counted = every.groupBy("_digest").agg(
        F.count("*").alias("n"), F.sum("_stored").alias("n_stored"), F.min("_row").alias("low"), F.max("_row").alias("high")
    )
    return counted.where("n > 1 and n > n_stored").select("_digest", F.expr("n_stored > 0 and low = high").alias("_copies"))


def current_versions(rows: DataFrame) -> DataFrame:
    """The versions of each call that are or were current.

    ``rows`` have ``_batch`` (the landing's date); it is NULL for the stored version.
    ``_next`` is the date of the landing that replaced a version, if one did.
    """
    columns = [c for c in rows.columns if c not in (KEY, "_batch")]
    versions = keep_first(rows.repartition(KEY), [KEY, "_batch"], latest_landing_first(columns))
    by_date = Window.partitionBy(KEY).orderBy(F.col("_batch").asc_nulls_first())
    preferred = Window.partitionBy(KEY).orderBy(*latest_landing_first(columns), F.col("_batch").asc_nulls_first())
    ranked = versions.withColumn("_rank", F.row_number().over(preferred))
    best = F.min("_rank").over(by_date.rowsBetween(Window.unboundedPreceding, -1))
    current = ranked.withColumn("_best", best).where("_best is null or _rank < _best").drop("_rank", "_best")
    return current.withColumn("_next", F.lead("_batch").over(by_date))


def version_changes(versions: DataFrame) -> DataFrame:
    """Signed rows for every time the current version of a call changes.

    Each of the ``current_versions`` counts +1 on the date it arrives, if it was not
    stored, and -1 on the date of the next.
    """
    events = F.array(
        F.struct(F.lit(1).alias("_sign"), F.col("_batch").alias("landing_date")),
        F.struct(F.lit(-1).alias("_sign"), F.col("_next").alias("landing_date")),
    )
    return versions.select("*", F.inline(F.filter(events, lambda x: x["landing_date"].isNotNull()))).drop(KEY, "_batch", "_next")


def _effects(signed: DataFrame, keys: list[str], measures: list[str]) -> DataFrame:
    """Signed counts and sums of measures per landing date and key."""
    sign = F.col("_sign")
    sums = [F.sum(sign).alias("calls")]
    for name in measures:
        value = F.col(name).cast(EXACT)
        sums.append(F.sum(F.when(sign > 0, value).otherwise(-value)).alias(name))
        sums.append(F.sum(F.when(value.isNotNull(), sign).otherwise(0)).alias(f"{name}_n"))
    return signed.groupBy("landing_date", *keys).agg(*sums)


def _write_years(rows: DataFrame, root: str, name: str, old: dict, years: set[str]) -> tuple[str, dict]:
    """Write the rows of some years; returns their folder, and the folder of each year of the table."""
    folder = write_folder(rows, root, name, YEAR)
    filled = {r[0] for r in rows.sparkSession.read.schema(f"{YEAR} string").parquet(f"{root}/{folder}").distinct().collect()}
    kept = {year: path for year, path in old.items() if year not in years}
    return folder, kept | {year: f"{folder}/{YEAR}={year}" for year in filled}


def apply_landings(spark: SparkSession, root: str, calls: DataFrame, landing_date: Column, dimensions: Dimensions) -> None:
    """Apply landed calls, dated by ``landing_date``; a backlog is applied as if date by date."""
    number, content = read_manifest(spark, root)
    columns, folders = calls.columns, content.get("calls", {})
    key, no_date = call_key(columns), F.lit(None).cast("date")
    year = F.coalesce(F.year(parse_iso_timestamp(F.col("DATETIME"))).cast("string"), F.lit("unknown"))

    def read_stored(years: set[str]) -> DataFrame:
        rows = read_folders(spark, root, sorted(folders[x] for x in years), calls.schema)
        return rows.withColumns({KEY: key, "_batch": no_date})

    landed, stored = calls.withColumns({KEY: key, "_batch": landing_date}), read_stored({*folders})
    known = cut_lineage(known_calls(landed, stored, columns))
    revised = maybe_broadcast(known.where("not _copies").select("_digest"), 16)
    known = maybe_broadcast(known.select("_digest"), 16)

    def having(rows: DataFrame, digests: DataFrame, how: str) -> DataFrame:
        return rows.withColumn("_digest", F.xxhash64(KEY)).join(digests, "_digest", how).drop("_digest")

    new = having(landed, known, "left_anti")
    versions = cut_lineage(current_versions(having(landed.unionByName(stored), revised, "left_semi")))
    changes = version_changes(versions)
    years = {r[0] for r in new.select(year).union(changes.select(year)).distinct().collect()}
    if not years:
        return

    # New calls keep their landing date until their year is written again: they alone count as added below.
    unchanged = having(read_stored(years & folders.keys()), revised, "left_anti")
    settled = versions.where("_next is null").where(year.isin(*years)).withColumn("_batch", no_date).drop("_next")
    current = new.unionByName(unchanged).unionByName(settled).withColumnRenamed("_batch", "landing_date")
    folder, content["calls"] = _write_years(current.drop(KEY).withColumn(YEAR, year), root, "calls", folders, years)

    written = spark.read.schema(current.drop(KEY).schema).parquet(f"{root}/{folder}")
    facts = dimensions.enrich(written, ("landing_date",)).withColumn(YEAR, F.col("incident_year"))
    folder, content["facts"] = _write_years(facts, root, "facts", content.get("facts", {}), years)

    added = spark.read.schema(facts.schema).parquet(f"{root}/{folder}").where("landing_date is not null").withColumn("_sign", F.lit(1))
    used = ["_sign", "landing_date", "incident_timestamp", "present_weather", *MEASURES, *TRACT_KEYS]
    signed = added.select(used).unionByName(cut_lineage(dimensions.enrich(changes, ("_sign", "landing_date")).select(used)))
    signed = signed.withColumn("incident_date", truncate("day", F.col("incident_timestamp")))
    days = write_folder(_effects(signed, DAY_KEYS, MEASURES), root, "days")
    placed = signed.where("tract_geoid is not null")
    tracts = write_folder(_effects(placed, TRACT_KEYS, ["temperature_f", "precipitation_6hr_mm"]), root, "tracts")
    content |= {"days": [*content.get("days", []), days], "tracts": [*content.get("tracts", []), tracts]}
    publish(spark, root, number + 1, content)


def read_facts(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    """The fact table as of the last landing applied."""
    return read_folders(spark, root, sorted(read_manifest(spark, root)[1].get("facts", {}).values()), schema)


def _effects_schema(keys: list[str], measures: list[str]) -> StructType:
    types = {"incident_date": "timestamp_ntz", **dict.fromkeys(("census_year", "total_population", "median_household_income"), "long")}
    fields = [f"{x} {types.get(x, 'string')}" for x in keys] + ["calls long"]
    return StructType.fromDDL(", ".join(["landing_date date", *fields, *(f"{x} decimal(38,18), {x}_n long" for x in measures)]))


def _read_effects(spark: SparkSession, root: str, name: str, keys: list[str], measures: list[str], as_of: datetime.date | None) -> DataFrame:
    """Counts and sums per key over all landings, or over those up to a date."""
    effects = read_folders(spark, root, read_manifest(spark, root)[1].get(name, []), _effects_schema(keys, measures))
    if as_of is not None:
        effects = effects.where(F.col("landing_date") <= F.lit(as_of))
    sums = ["calls", *measures, *(f"{x}_n" for x in measures)]
    return effects.groupBy(*keys).agg(*[F.sum(x).alias(x) for x in sums]).where("calls > 0")


def _total(name: str) -> Column:
    """Aggregate: the exact sum of a measure; NULL where no call has it."""
    return F.when(F.sum(f"{name}_n") > 0, F.sum(name))


def _mean(name: str, scale: int) -> Column:
    return F.round(_total(name) / F.sum(f"{name}_n"), scale).cast("double")


def _commonest(value: str) -> Column:
    """Aggregate over one row per value: the value with most calls, ties to the smallest."""
    return F.min(F.when(F.col(value).isNotNull(), F.struct(-F.col("calls"), value)))[value]


def weather_impact(spark: SparkSession, root: str, as_of: datetime.date | None = None) -> DataFrame:
    """``summaries.weather_impact``, from the effects of all landings or of those up to a date."""
    days = cut_lineage(_read_effects(spark, root, "days", DAY_KEYS, MEASURES, as_of))
    conditions = days.groupBy("incident_date", "present_weather").agg(F.sum("calls").alias("calls"))
    types = days.groupBy("incident_date", "incident_type").agg(F.sum("calls").alias("calls"))
    measured = days.groupBy("incident_date").agg(
        F.sum("calls").alias("total_incidents"),
        _mean("temperature_f", 1).alias("avg_temperature_f"),
        _mean("relative_humidity_pct", 1).alias("avg_relative_humidity_pct"),
        _mean("wind_speed_mps", 2).alias("avg_wind_speed_mps"),
        _mean("visibility_km", 2).alias("avg_visibility_km"),
        F.round(_total("precipitation_6hr_mm"), 2).cast("double").alias("total_precipitation_mm"),
    )
    dominant = conditions.groupBy("incident_date").agg(_commonest("present_weather").alias("dominant_weather_condition"))
    commonest = types.groupBy("incident_date").agg(_commonest("incident_type").alias("most_common_incident_type"))
    return measured.join(dominant, "incident_date").join(commonest, "incident_date")


def call_volume_trends(spark: SparkSession, root: str, as_of: datetime.date | None = None) -> DataFrame:
    """``summaries.call_volume_trends``, from the effects of all landings or of those up to a date."""
    days = _read_effects(spark, root, "days", DAY_KEYS, MEASURES, as_of)
    daily = days.groupBy("incident_type", "incident_date").agg(F.sum("calls").alias("calls"))
    monthly = daily.groupBy(truncate("month", F.col("incident_date")).alias("incident_month"), "incident_type").agg(
        F.sum("calls").alias("total_incidents"), F.count("*").alias("active_incident_days")
    )
    recent = Window.partitionBy("incident_type").orderBy("incident_month").rowsBetween(-2, 0)
    return monthly.select(
        "*",
        ratio(F.col("total_incidents"), F.col("active_incident_days"), 2).alias("avg_daily_incidents"),
        ratio(F.sum("total_incidents").over(recent), F.count("*").over(recent), 2).alias("rolling_3_month_avg_incidents"),
    )


def _tracts(spark: SparkSession, root: str, as_of: datetime.date | None) -> DataFrame:
    return _read_effects(spark, root, "tracts", TRACT_KEYS, ["temperature_f", "precipitation_6hr_mm"], as_of)


def spatial_hotspots(spark: SparkSession, root: str, as_of: datetime.date | None = None) -> DataFrame:
    """``summaries.spatial_hotspots``, from the effects of all landings or of those up to a date."""
    tracts = _tracts(spark, root, as_of).where("census_year is not null").groupBy(*summaries.TRACT_YEAR_KEYS)
    found = tracts.agg(
        F.sum("calls").alias("total_incidents"),
        _mean("temperature_f", 1).alias("avg_temperature_f"),
        _mean("precipitation_6hr_mm", 2).alias("avg_precipitation_mm"),
        _commonest("incident_type").alias("most_common_incident_type"),
    )
    rate = summaries.per_thousand_rounded_twice(F.col("total_incidents"), F.col("total_population"))
    return found.withColumn("incidents_per_1000_residents", rate)


def calls_per_capita(spark: SparkSession, root: str, as_of: datetime.date | None = None) -> DataFrame:
    """``summaries.calls_per_capita``, from the effects of all landings or of those up to a date."""
    tracts = _tracts(spark, root, as_of).where("total_population is not null").groupBy(*summaries.TRACT_YEAR_KEYS)
    return summaries.call_burden(tracts.agg(F.sum("calls").alias("total_incidents")))
