"""The daily full refresh: deduplicate, rebuild, write, check.

Landed inputs are first reduced to their latest landings, so loading a
snapshot again changes nothing.  The ten derived tables are written by layer,
each replacing its previous version.  The fact table is written once and read
back for the four summaries, so it is computed once, not four times.  The
declared checks then run over the written tables and their report is
written too; the run fails afterwards if any check failed, as the tables are
already published by then.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sirenscope.operators import dedup
from sirenscope.plans import clean, enrich, quality, summaries, weather
from sirenscope.sinks import versioned

LAYERS = {
    "clean_incidents": "silver",
    "clean_weather": "silver",
    "clean_census": "silver",
    "clean_tracts": "silver",
    "weather_hourly": "intermediate",
    "incident_enriched": "gold",
    "spatial_hotspots": "gold",
    "weather_impact": "gold",
    "call_volume_trends": "gold",
    "calls_per_capita": "gold",
}


class QualityCheckFailed(RuntimeError):
    """At least one declared check failed; the tables are already written."""

    def __init__(self, failed: list[str], report_path: str):
        super().__init__(f"{len(failed)} data checks failed: {', '.join(failed)} (report: {report_path})")
        self.failed = failed
        self.report_path = report_path


def table_path(root: str, name: str, version: int) -> str:
    """Folder of one version of a derived table.

    A run's version is one more than the greatest before it.  It adds folders
    instead of deleting the old ones; readers take the latest complete one
    (``current_table``).
    """
    return f"{root}/{LAYERS[name]}/{name}/version={version}"


def current_path(spark: SparkSession, root: str, name: str) -> str:
    """Folder of the latest complete version of a derived table."""
    folder = f"{root.rstrip('/')}/{LAYERS[name]}/{name}"
    complete = versioned.versions(spark, folder, complete=True)
    if not complete:
        raise FileNotFoundError(f"no version of {name} under {root}")
    return table_path(root.rstrip("/"), name, max(complete))


def current_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The latest complete version of a derived table."""
    return spark.read.parquet(current_path(spark, root, name))


def _write(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    # Each run writes into its own version folder, so nothing is overwritten.
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def full_refresh(
    spark: SparkSession,
    calls: DataFrame,
    weather_reports: DataFrame,
    census_rows: DataFrame,
    tract_shapes: DataFrame,
    output_root: str,
    run_ts=None,
    station: str | None = enrich.DEFAULT_STATION,
    on_failure: str = "raise",
) -> DataFrame:
    """Rebuild and write all ten tables under ``output_root``; return the report.

    ``run_ts`` stamps the audit columns; pass a fixed value for runs that
    must write identical tables.  ``on_failure`` is ``raise`` or ``report``.  Each table gets a new version folder that
    replaces the previous one for readers of ``current_table``.  The fact
    table is partitioned by call year.
    """
    if run_ts is None:
        run_ts = spark.sql("SELECT current_timestamp() AS t").first()["t"]
    root = output_root.rstrip("/")
    version = 1 + max(max(versioned.versions(spark, f"{root}/{layer}/{name}"), default=0) for name, layer in LAYERS.items())
    incidents = clean.clean_incidents(dedup.latest_call_snapshot(calls))
    silver = {
        "clean_incidents": incidents,
        "clean_weather": clean.clean_weather(weather_reports, run_ts),
        "clean_census": clean.clean_census(dedup.latest_census_snapshot(census_rows), run_ts),
        "clean_tracts": clean.clean_tracts(dedup.latest_tract_snapshot(tract_shapes), run_ts),
    }
    for name, df in silver.items():
        _write(df, table_path(root, name, version))
    written = {name: spark.read.parquet(table_path(root, name, version)) for name in silver}
    _write(weather.weather_hourly(written["clean_weather"]), table_path(root, "weather_hourly", version))
    written["weather_hourly"] = spark.read.parquet(table_path(root, "weather_hourly", version))
    enriched = enrich.incident_enriched(
        written["clean_incidents"],
        written["clean_tracts"],
        written["clean_census"],
        written["weather_hourly"],
        station,
    )
    _write(enriched, table_path(root, "incident_enriched", version), ["incident_year"])
    fact = (
        spark.read.parquet(table_path(root, "incident_enriched", version))
        .withColumn("incident_year", F.col("incident_year").cast("long"))
        .select(*enrich.ENRICHED_COLUMNS)
    )
    written["incident_enriched"] = fact
    gold = {
        "spatial_hotspots": summaries.spatial_hotspots(fact),
        "weather_impact": summaries.weather_impact(fact),
        "call_volume_trends": summaries.call_volume_trends(fact),
        "calls_per_capita": summaries.calls_per_capita(fact),
    }
    for name, df in gold.items():
        _write(df, table_path(root, name, version))
        written[name] = spark.read.parquet(table_path(root, name, version))
    report_path = f"{root}/checks/quality_report/version={version}"
    _write(quality.quality_report(written).coalesce(1), report_path)
    report = spark.read.parquet(report_path)
    failed = [
        f"{r['table_name']}.{r['column_name']} {r['check_name']}"
        for r in report.filter(~F.col("passed")).orderBy("table_name", "column_name", "check_name").collect()
    ]
    if failed and on_failure == "raise":
        raise QualityCheckFailed(failed, report_path)
    return report


#: Schema and name under which analysts find each derived table.
PUBLISHED = {
    "clean_incidents": ("silver", "slv_911_calls"),
    "clean_weather": ("silver", "slv_weather"),
    "clean_census": ("silver", "slv_census"),
    "clean_tracts": ("silver", "slv_census_tracts"),
    "weather_hourly": ("intermediate", "int_weather_hourly"),
    "incident_enriched": ("gold", "gld_incident_enriched"),
    "spatial_hotspots": ("gold", "gld_spatial_hotspots"),
    "weather_impact": ("gold", "gld_weather_impact"),
    "call_volume_trends": ("gold", "gld_call_volume_trends"),
    "calls_per_capita": ("gold", "gld_calls_per_capita"),
}


def publish_tables(spark: SparkSession, root: str) -> DataFrame:
    """Point each name in ``PUBLISHED`` at its table's latest complete version.

    A name is a view on one version, replaced in a single catalog change, so
    readers see the old table or the new one, and a failed build changes no
    name.  Returns ``schema_name``, ``table_name``, ``row_count`` and
    ``column_count``, read back by name.
    """
    found = []
    for name, (schema, table) in PUBLISHED.items():
        columns = enrich.ENRICHED_COLUMNS if name == "incident_enriched" else current_table(spark, root, name).columns
        # The call year comes from folder names, which read as a shorter number.
        listed = ", ".join(f"CAST({c} AS BIGINT) AS {c}" if c == "incident_year" else f"`{c}`" for c in columns)
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS {schema}")
        spark.sql(f"CREATE OR REPLACE VIEW {schema}.{table} AS SELECT {listed} FROM parquet.`{current_path(spark, root, name)}`")
        rows = spark.table(f"{schema}.{table}")
        found.append(
            rows.agg(F.count("*").alias("row_count")).select(
                F.lit(schema).alias("schema_name"), F.lit(table).alias("table_name"), "row_count", F.lit(len(rows.columns)).cast("long").alias("column_count")
            )
        )
    return reduce(DataFrame.unionByName, found)
