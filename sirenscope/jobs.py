"""Ready-to-run jobs: each takes a session and the folder of landed tables.

Every function here reads the landed Parquet tables it needs from
``data_dir``, pins the session to UTC and returns a DataFrame.  Jobs that join
small tables or write results run their first Spark jobs when called.  The DataFrame-level
logic lives in ``sirenscope.plans``, ``sirenscope.operators`` and
``sirenscope.sources`` for callers that already hold DataFrames.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sirenscope.operators import dedup
from sirenscope.plans import calls as calls_plans
from sirenscope.plans import clean, enrich, histories, locations, quality, refresh, reports, summaries, surges, weather
from sirenscope.plans import tracts as tracts_plans
from sirenscope.session import cut_lineage, ensure_utc, run_folder
from sirenscope.sinks import landing
from sirenscope.sources import archives, census_api, feed, pages, variant
from sirenscope.sources.tables import LANDED_TABLES, read_table

CALL_COLUMNS = [
    "INCIDENT_NUMBER",
    "DATETIME",
    "TYPE",
    "ADDRESS",
    "LATITUDE",
    "LONGITUDE",
    "REPORT_LOCATION",
    "_INGESTED_AT_UTC",
]


# ---------------------------------------------------------------- inputs


def _calls(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "fire_calls", CALL_COLUMNS)


def _weather_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "weather_obs", clean.WEATHER_RAW_COLUMNS)


def _deduplicated_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.clean_incidents(dedup.latest_call_snapshot(read_table(spark, data_dir, "fire_calls")))


def _latest_tracts(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.clean_tracts(dedup.latest_tract_snapshot(read_table(spark, data_dir, "tract_shapes")))


# ---------------------------------------------------------------- cleaning


def clean_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed calls from ``fire_calls``; rows without a valid time dropped."""
    ensure_utc(spark)
    return clean.clean_incidents(_calls(spark, data_dir))


def clean_weather(spark: SparkSession, data_dir: str, run_ts=None) -> DataFrame:
    """Typed weather reports from ``weather_obs``."""
    ensure_utc(spark)
    return clean.clean_weather(_weather_reports(spark, data_dir), run_ts)


def clean_census(spark: SparkSession, data_dir: str, run_ts=None) -> DataFrame:
    """Typed tract-year demographics from ``census_rows``."""
    ensure_utc(spark)
    return clean.clean_census(read_table(spark, data_dir, "census_rows"), run_ts)


def clean_tracts(spark: SparkSession, data_dir: str, run_ts=None) -> DataFrame:
    """Typed tract attributes and parsed boundaries from ``tract_shapes``."""
    ensure_utc(spark)
    return clean.clean_tracts(read_table(spark, data_dir, "tract_shapes"), run_ts)


def weather_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """One cleaned weather report per station and clock hour."""
    ensure_utc(spark)
    return weather.weather_hourly(clean.clean_weather(_weather_reports(spark, data_dir)))


# ---------------------------------------------------------------- snapshots


def latest_call_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest landing of each call number in ``fire_calls``."""
    ensure_utc(spark)
    return dedup.latest_call_snapshot(read_table(spark, data_dir, "fire_calls"))


def latest_census_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest landing of each tract-year row in ``census_rows``."""
    ensure_utc(spark)
    return dedup.latest_census_snapshot(read_table(spark, data_dir, "census_rows"))


def latest_tract_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest landing of each tract boundary in ``tract_shapes``."""
    ensure_utc(spark)
    return dedup.latest_tract_snapshot(read_table(spark, data_dir, "tract_shapes"))


# ---------------------------------------------------------------- enrichment


def call_tract_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned calls with each containing tract of the latest boundaries."""
    ensure_utc(spark)
    assigned = enrich.call_tract_assignment(
        clean.clean_incidents(_calls(spark, data_dir)), _latest_tracts(spark, data_dir)
    )
    return assigned.select("incident_number", "incident_timestamp", "latitude", "longitude", "tract_geoid")


def enriched_from_tables(
    spark: SparkSession,
    data_dir: str,
    deduplicate: bool = False,
    station: str | None = enrich.DEFAULT_STATION,
) -> DataFrame:
    """The call fact table over the landed tables.

    With ``deduplicate`` the calls, census rows and tracts are first reduced
    to their latest landings, as the daily refresh does.
    """
    calls = read_table(spark, data_dir, "fire_calls")
    census = read_table(spark, data_dir, "census_rows")
    tracts = read_table(spark, data_dir, "tract_shapes")
    if deduplicate:
        calls = dedup.latest_call_snapshot(calls)
        census = dedup.latest_census_snapshot(census)
        tracts = dedup.latest_tract_snapshot(tracts)
    else:
        calls = calls.select(*CALL_COLUMNS)
    hourly = weather.weather_hourly(clean.clean_weather(_weather_reports(spark, data_dir)))
    return enrich.incident_enriched(
        clean.clean_incidents(calls),
        clean.clean_tracts(tracts),
        clean.clean_census(census),
        hourly,
        station,
    )


def incident_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every cleaned call with tract, census figures and same-hour weather."""
    ensure_utc(spark)
    return enriched_from_tables(spark, data_dir)


# ---------------------------------------------------------------- summaries


def spatial_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per tract and census year: count, rate, mean weather, commonest type."""
    ensure_utc(spark)
    return summaries.spatial_hotspots(enriched_from_tables(spark, data_dir))


def weather_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day with calls: count, call-weighted weather, dominant values."""
    ensure_utc(spark)
    return summaries.weather_impact(enriched_from_tables(spark, data_dir))


def call_volume_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month and type: count, active days, daily and rolling means."""
    ensure_utc(spark)
    return summaries.call_volume_trends(enriched_from_tables(spark, data_dir))


def calls_per_capita(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per tract and census year: rate, dense rank and quintile."""
    ensure_utc(spark)
    calls = clean.clean_incidents(_calls(spark, data_dir))
    tracts = clean.clean_tracts(read_table(spark, data_dir, "tract_shapes"))
    census = clean.clean_census(read_table(spark, data_dir, "census_rows"))
    return summaries.calls_per_capita(enrich.with_demographics(calls, tracts, census))


# ---------------------------------------------------------------- call analytics
# "Deduplicated calls" are the cleaned latest landing of each call number.


def grid_cell_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicated calls per year in 1/64-degree grid cells."""
    ensure_utc(spark)
    return calls_plans.grid_cell_counts(_deduplicated_calls(spark, data_dir))


def hour_weekday_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicated calls by weekday and hour, with shares of all calls."""
    ensure_utc(spark)
    return calls_plans.hour_weekday_profile(_deduplicated_calls(spark, data_dir))


def _assigned_deduplicated_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich.call_tract_assignment(_deduplicated_calls(spark, data_dir), _latest_tracts(spark, data_dir))


def top_types_per_tract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each tract's three most frequent call types."""
    ensure_utc(spark)
    return calls_plans.top_types_per_tract(_assigned_deduplicated_calls(spark, data_dir))


def tract_monthly_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicated calls per tract and month."""
    ensure_utc(spark)
    return calls_plans.tract_monthly_calls(_assigned_deduplicated_calls(spark, data_dir))


def top_call_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty normalised addresses with the most calls."""
    ensure_utc(spark)
    return calls_plans.top_call_addresses(_deduplicated_calls(spark, data_dir))


def approx_distinct_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month, a sketch estimate of distinct calling addresses."""
    ensure_utc(spark)
    return calls_plans.approx_distinct_addresses(_deduplicated_calls(spark, data_dir))


def approx_daily_volume_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile of daily calls per call type."""
    ensure_utc(spark)
    return calls_plans.daily_volume_quantiles(_deduplicated_calls(spark, data_dir))


def heavy_hitter_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Addresses holding at least 1% of all calls."""
    ensure_utc(spark)
    return calls_plans.heavy_hitter_addresses(_deduplicated_calls(spark, data_dir))


def stratified_call_sample(spark: SparkSession, data_dir: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A reproducible 1% sample of deduplicated calls, even across call types."""
    ensure_utc(spark)
    return calls_plans.stratified_call_sample(_deduplicated_calls(spark, data_dir), fraction, seed)


def daily_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days whose call count is far above the preceding four weeks."""
    ensure_utc(spark)
    return calls_plans.daily_volume_anomalies(_deduplicated_calls(spark, data_dir))


def grid_hotspot_gi_star(spark: SparkSession, data_dir: str, year: int = 2024) -> DataFrame:
    """Getis-Ord Gi* hot spots among a year's grid cells."""
    ensure_utc(spark)
    # Calls at latitude and longitude 0 have no known place.
    placed = _deduplicated_calls(spark, data_dir).filter("latitude <> 0 or longitude <> 0")
    cells = calls_plans.grid_cell_counts(placed)
    return reports.grid_hotspot_gi_star(cells.filter(F.col("incident_year") == year))


def ingestion_lag_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per call month, landing lag statistics and late landings."""
    ensure_utc(spark)
    return calls_plans.ingestion_lag_profile(clean.clean_incidents(_calls(spark, data_dir)))


def call_revision_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calls whose type changed between landings."""
    ensure_utc(spark)
    landed = read_table(spark, data_dir, "fire_calls", ["INCIDENT_NUMBER", "TYPE", "_INGESTED_AT_UTC"])
    return calls_plans.call_revision_report(landed)


def coordinate_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per call year, how call locations were obtained."""
    ensure_utc(spark)
    located = clean.clean_incidents(_calls(spark, data_dir), keep_raw_location=True)
    assigned = enrich.call_tract_assignment(located, _latest_tracts(spark, data_dir))
    return reports.coordinate_quality_audit(assigned)


def call_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each call with the period in which it was current."""
    ensure_utc(spark)
    return histories.call_version_history(read_table(spark, data_dir, "fire_calls"))


def address_call_episodes(spark: SparkSession, data_dir: str, gap_minutes: int = 30) -> DataFrame:
    """Calls that follow each other closely at one address, as one episode each."""
    ensure_utc(spark)
    return histories.address_call_episodes(_deduplicated_calls(spark, data_dir), gap_minutes)


def call_weather_as_of(spark: SparkSession, data_dir: str, station: str = enrich.DEFAULT_STATION) -> DataFrame:
    """Deduplicated calls with the weather last reported before each."""
    ensure_utc(spark)
    reports_ = clean.clean_weather(_weather_reports(spark, data_dir))
    return histories.call_weather_as_of(_deduplicated_calls(spark, data_dir), reports_, station)


def call_location_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicated calls, those without a usable location placed where their address usually is."""
    ensure_utc(spark)
    return locations.call_location_repair(_deduplicated_calls(spark, data_dir))


def grid_call_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calls per 1,000 residents of each grid cell and census year."""
    ensure_utc(spark)
    census = clean.clean_census(dedup.latest_census_snapshot(read_table(spark, data_dir, "census_rows")))
    return locations.grid_call_rates(_deduplicated_calls(spark, data_dir), _latest_tracts(spark, data_dir), census)


def weekly_hotspot_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each week, the neighbouring tracts where calls have lately surged most."""
    ensure_utc(spark)
    return surges.weekly_hotspot_scan(_assigned_deduplicated_calls(spark, data_dir), _latest_tracts(spark, data_dir))


# ---------------------------------------------------------------- refresh-built reports


def _refreshed_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    return enriched_from_tables(spark, data_dir, deduplicate=True)


def _refreshed_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.weather_impact(_refreshed_enriched(spark, data_dir))


def _refreshed_per_capita(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.calls_per_capita(_refreshed_enriched(spark, data_dir))


def weather_call_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation of daily calls with each daily weather measure."""
    ensure_utc(spark)
    return reports.weather_call_correlation(_refreshed_daily(spark, data_dir))


def seasonal_call_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calls per active day and weather per calendar month."""
    ensure_utc(spark)
    return reports.seasonal_call_profile(_refreshed_daily(spark, data_dir))


def weather_volume_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linear model of daily calls on daily weather."""
    ensure_utc(spark)
    observed = clean.clean_weather(_weather_reports(spark, data_dir))
    daily = reports.with_reported_precipitation(_refreshed_daily(spark, data_dir), observed, enrich.DEFAULT_STATION)
    return reports.weather_volume_regression(daily)


def income_equity_quintiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Call burden by tract income quintile per census year."""
    ensure_utc(spark)
    return reports.income_equity_quintiles(_refreshed_per_capita(spark, data_dir))


def tract_rate_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year-over-year change of tract call rates."""
    ensure_utc(spark)
    return reports.tract_rate_change(_refreshed_per_capita(spark, data_dir))


def top_tracts_by_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten highest-rate tracts of each census year."""
    ensure_utc(spark)
    return reports.top_tracts_by_rate(_refreshed_per_capita(spark, data_dir))


def type_mix_by_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Call-type mix under each present-weather condition."""
    ensure_utc(spark)
    return reports.type_mix_by_weather(_refreshed_enriched(spark, data_dir))


def census_coverage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per call year, calls that found a tract and census figures."""
    ensure_utc(spark)
    census = dedup.latest_census_snapshot(read_table(spark, data_dir, "census_rows"))
    return reports.census_coverage_audit(_refreshed_enriched(spark, data_dir), census)


# ---------------------------------------------------------------- tracts and weather


def tract_polygon_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Structure and bounding box of each latest tract boundary."""
    ensure_utc(spark)
    return tracts_plans.tract_polygon_summary(
        dedup.latest_tract_snapshot(read_table(spark, data_dir, "tract_shapes"))
    )


def tract_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of tracts sharing boundary, with the shared length."""
    ensure_utc(spark)
    return tracts_plans.tract_neighbors(_latest_tracts(spark, data_dir))


def hot_tract_clusters(spark: SparkSession, data_dir: str, census_year: int = 2024) -> DataFrame:
    """Connected clusters of a year's highest-burden tracts."""
    ensure_utc(spark)
    neighbors = tracts_plans.tract_neighbors(_latest_tracts(spark, data_dir))
    return tracts_plans.hot_tract_clusters(_refreshed_per_capita(spark, data_dir), neighbors, census_year)


def weather_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station and year, missing report hours and the longest gap."""
    ensure_utc(spark)
    hourly = weather.weather_hourly(clean.clean_weather(_weather_reports(spark, data_dir)))
    return weather.weather_coverage_gaps(hourly)


# ---------------------------------------------------------------- quality


def derived_tables(
    spark: SparkSession, data_dir: str, deduplicate: bool = False, run_ts=None, materialize_fact: bool = False
) -> dict[str, DataFrame]:
    """The ten derived tables over the landed tables, by name (lazy).

    With ``materialize_fact`` the fact table is checkpointed once, so that
    several consumers (the four summaries and its own checks) read it rather
    than each recomputing the joins.
    """
    calls = read_table(spark, data_dir, "fire_calls")
    census = read_table(spark, data_dir, "census_rows")
    shapes = read_table(spark, data_dir, "tract_shapes")
    if deduplicate:
        calls = dedup.latest_call_snapshot(calls)
        census = dedup.latest_census_snapshot(census)
        shapes = dedup.latest_tract_snapshot(shapes)
    else:
        calls = calls.select(*CALL_COLUMNS)
    incidents = clean.clean_incidents(calls)
    cleaned_weather = clean.clean_weather(_weather_reports(spark, data_dir), run_ts)
    cleaned_census = clean.clean_census(census, run_ts)
    cleaned_tracts = clean.clean_tracts(shapes, run_ts)
    hourly = weather.weather_hourly(cleaned_weather)
    enriched = enrich.incident_enriched(incidents, cleaned_tracts, cleaned_census, hourly)
    if materialize_fact:
        enriched = cut_lineage(enriched)
    return {
        "clean_incidents": incidents,
        "clean_weather": cleaned_weather,
        "clean_census": cleaned_census,
        "clean_tracts": cleaned_tracts,
        "weather_hourly": hourly,
        "incident_enriched": enriched,
        "spatial_hotspots": summaries.spatial_hotspots(enriched),
        "weather_impact": summaries.weather_impact(enriched),
        "call_volume_trends": summaries.call_volume_trends(enriched),
        "calls_per_capita": summaries.calls_per_capita(enriched),
    }


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 25 declared not-null and unique checks over the derived tables."""
    ensure_utc(spark)
    return quality.quality_report(derived_tables(spark, data_dir, materialize_fact=True))


def column_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL counts of every column of the six landed tables."""
    ensure_utc(spark)
    return quality.column_null_profile({name: read_table(spark, data_dir, name) for name in LANDED_TABLES})


def key_uniqueness_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated key values of the landed calls, census rows and tracts."""
    ensure_utc(spark)
    checks = [
        ("fire_calls", ["INCIDENT_NUMBER"]),
        ("census_rows", ["geoid", "year"]),
        ("tract_shapes", ["GEOID"]),
    ]
    parts = [
        quality.repeated_keys(name, read_table(spark, data_dir, name, key), key) for name, key in checks
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


# ---------------------------------------------------------------- sources and sinks


def paged_call_ingest(spark: SparkSession, data_dir: str, landing_dir: str | None = None) -> DataFrame:
    """Land the records of saved feed pages as call rows under their load date.

    Rows are written to ``landing_dir`` (a new folder under the checkpoint
    root by default) and read back from there.
    """
    ensure_utc(spark)
    rows = pages.paged_call_rows(read_table(spark, data_dir, "call_pages"))
    target = landing_dir or run_folder(spark, "paged_call_ingest")
    landing.append_by_load_date(rows, target, F.col("_INGESTED_AT_UTC"))
    return landing.read_landing(spark, target, rows.schema).select(*pages.LANDED_CALL_FIELDS)


def call_feed_download(
    spark: SparkSession,
    fetch: feed.Fetch,
    run_ts: datetime.datetime,
    limit: int = 5000,
    landing_dir: str | None = None,
) -> DataFrame:
    """Download every record of the call feed and land it once, under the load date of ``run_ts``.

    ``fetch(offset, limit)`` serves the feed's pages (see ``sources.feed``).  A
    page that cannot be fetched fails the job before any row is landed.
    """
    ensure_utc(spark)
    records = feed.read_feed(spark, fetch, pages.FEED_RECORD, limit)
    load_time = F.lit(run_ts).cast("timestamp")
    rows = records.select(*[F.col(x).alias(x.upper()) for x in records.columns], load_time.alias("_INGESTED_AT_UTC"))
    target = landing_dir or run_folder(spark, "call_feed_download")
    landing.append_by_load_date(rows, target, F.col("_INGESTED_AT_UTC"))
    return landing.read_landing(spark, target, rows.schema).select(*pages.LANDED_CALL_FIELDS)


def feed_record_cleaning(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Store feed records whole, then clean calls from them and name keys the feed did not have before."""
    ensure_utc(spark)
    target = output_dir or run_folder(spark, "feed_record_cleaning")
    variant.feed_records(pages.latest_successful_pages(read_table(spark, data_dir, "call_pages"))).write.parquet(target)
    return clean.clean_incidents(variant.landed_fields(spark.read.parquet(target)), keep=("new_fields",))


def census_response_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text census rows from the latest valid answer of each year."""
    ensure_utc(spark)
    return census_api.census_response_scan(read_table(spark, data_dir, "census_responses"))


def tract_archive_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tract attributes as text and boundaries as WKT from every downloaded archive."""
    return archives.read_archives(spark.read.parquet(f"{data_dir}/tract_archives.parquet"), archives.TRACT_ATTRIBUTES)


def dated_call_landing(spark: SparkSession, data_dir: str, landing_dir: str | None = None) -> DataFrame:
    """Append ``fire_calls`` as one batch under UTC load-date folders; read back."""
    ensure_utc(spark)
    calls = read_table(spark, data_dir, "fire_calls")
    target = landing_dir or run_folder(spark, "dated_call_landing")
    landing.append_by_load_date(calls, target, F.col("_INGESTED_AT_UTC"))
    return landing.read_landing(spark, target, calls.schema)


def ordered_call_page(spark: SparkSession, data_dir: str, offset: int = 5000, limit: int = 5000) -> DataFrame:
    """One page of cleaned calls in time order, with 1-based positions."""
    ensure_utc(spark)
    return calls_plans.ordered_call_page(clean.clean_incidents(_calls(spark, data_dir)), offset, limit)


def call_quarantine(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write clean and quarantined call rows; return the quarantine."""
    ensure_utc(spark)
    calls = read_table(spark, data_dir, "fire_calls")
    clean_rows, quarantined = clean.split_landed_calls(calls)
    target = output_dir or run_folder(spark, "call_quarantine")
    clean_rows.write.mode("errorifexists").parquet(f"{target}/clean")
    quarantined.write.mode("errorifexists").parquet(f"{target}/quarantine")
    return spark.read.parquet(f"{target}/quarantine").select(*clean.QUARANTINE_COLUMNS, "reason")


def full_refresh(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    run_ts=None,
    station: str | None = enrich.DEFAULT_STATION,
    on_failure: str = "report",
) -> DataFrame:
    """Deduplicate the landed inputs, write the ten tables, report the checks.

    When a check fails, ``on_failure`` chooses between returning the report with
    its failed checks (``report``) and raising ``QualityCheckFailed`` after all
    writing (``raise``, for scheduled runs).
    """
    ensure_utc(spark)
    return refresh.full_refresh(
        spark,
        read_table(spark, data_dir, "fire_calls"),
        _weather_reports(spark, data_dir),
        read_table(spark, data_dir, "census_rows"),
        read_table(spark, data_dir, "tract_shapes"),
        output_root or run_folder(spark, "full_refresh"),
        run_ts,
        station,
        on_failure,
    )


def raw_source_refresh(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    run_ts=None,
    station: str | None = enrich.DEFAULT_STATION,
) -> DataFrame:
    """Land the sources as they were fetched, then rebuild the ten derived tables from them.

    Calls come from ``fire_calls`` and the saved feed pages, demographics from
    the census answers, tracts from the archives of the latest edition, weather
    from ``weather_obs``.  All sources are landed before any derived table is
    written, so one that fails leaves the old tables in place.  Returns the
    written ``spatial_hotspots``; the report of the checks lies beside the tables.
    """
    ensure_utc(spark)
    root = output_root or run_folder(spark, "raw_source_refresh")
    archived = spark.read.parquet(f"{data_dir}/tract_archives.parquet")
    latest = archived.where(F.col("year") == archived.agg(F.max("year")).first()[0])
    sources = {
        "call_pages": pages.paged_call_rows(read_table(spark, data_dir, "call_pages")).withColumn("landed_path", F.lit("call_pages")),
        "census_responses": census_response_scan(spark, data_dir).withColumn("landed_path", F.lit("census_responses")),
        "tract_archives": archives.read_archives(latest, archives.TRACT_ATTRIBUTES).withColumnRenamed("archive_path", "landed_path"),
    }
    landed = run_folder(spark, "landed_sources")
    for name, rows in sources.items():
        rows.write.parquet(f"{landed}/{name}")
    fetched = {name: spark.read.parquet(f"{landed}/{name}") for name in sources}
    refresh.full_refresh(
        spark,
        read_table(spark, data_dir, "fire_calls").unionByName(fetched["call_pages"]),
        _weather_reports(spark, data_dir),
        fetched["census_responses"],
        fetched["tract_archives"],
        root,
        run_ts,
        station,
        on_failure="report",
    )
    return refresh.current_table(spark, root, "spatial_hotspots")


def layer_table_publish(spark: SparkSession, data_dir: str, output_root: str | None = None) -> DataFrame:
    """Rebuild the ten derived tables and publish them by name in their layers' schemas."""
    root = output_root or run_folder(spark, "layer_table_publish")
    full_refresh(spark, data_dir, root)
    return refresh.publish_tables(spark, root)


def call_location_clusters(spark: SparkSession, data_dir: str, k: int = 8, seed: int = 42) -> DataFrame:
    """Deduplicated call points grouped into ``k`` k-means clusters."""
    ensure_utc(spark)
    return calls_plans.call_location_clusters(_deduplicated_calls(spark, data_dir), k, seed)


def daily_volume_forecast(spark: SparkSession, data_dir: str, horizon_days: int = 28) -> DataFrame:
    """Expected daily calls per type for the weeks after the last call day."""
    from sirenscope.plans import forecast

    ensure_utc(spark)
    return forecast.daily_volume_forecast(_deduplicated_calls(spark, data_dir), horizon_days)
