"""Jobs against reference SQL evaluated by DuckDB over the same tables."""

import datetime
import math
import os

import duckdb
import pytest

from sirenscope import jobs
from sirenscope.operators import dedup
from sirenscope.plans import calls, clean, locations, quality, reports, tracts, weather
from sirenscope.sinks import landing
from sirenscope.sources import census_api, pages

TABLES = ["fire_calls", "census_rows", "tract_shapes", "weather_obs", "call_pages", "census_responses"]

CASES = [
    ("latest_census_snapshot", jobs.latest_census_snapshot, dedup.LATEST_CENSUS_SNAPSHOT_SQL),
    ("latest_tract_snapshot", jobs.latest_tract_snapshot, dedup.LATEST_TRACT_SNAPSHOT_SQL),
    ("key_uniqueness_check", jobs.key_uniqueness_check, quality.KEY_UNIQUENESS_CHECK_SQL),
    ("hour_weekday_profile", jobs.hour_weekday_profile, calls.HOUR_WEEKDAY_PROFILE_SQL),
    ("grid_cell_counts", jobs.grid_cell_counts, calls.GRID_CELL_COUNTS_SQL),
    ("top_call_addresses", jobs.top_call_addresses, calls.TOP_CALL_ADDRESSES_SQL),
    ("call_revision_report", jobs.call_revision_report, calls.CALL_REVISION_REPORT_SQL),
    ("clean_incidents", jobs.clean_incidents, clean.CLEAN_INCIDENTS_SQL),
    ("latest_call_snapshot", jobs.latest_call_snapshot, dedup.LATEST_CALL_SNAPSHOT_SQL),
    ("call_quarantine", jobs.call_quarantine, clean.CALL_QUARANTINE_SQL),
    ("ingestion_lag_profile", jobs.ingestion_lag_profile, calls.INGESTION_LAG_PROFILE_SQL),
    ("daily_volume_anomalies", jobs.daily_volume_anomalies, calls.DAILY_VOLUME_ANOMALIES_SQL),
    ("weather_coverage_gaps", jobs.weather_coverage_gaps, weather.WEATHER_COVERAGE_GAPS_SQL),
    ("census_response_scan", jobs.census_response_scan, census_api.CENSUS_RESPONSE_SCAN_SQL),
    ("paged_call_ingest", jobs.paged_call_ingest, pages.PAGED_CALL_INGEST_SQL),
    ("tract_polygon_summary", jobs.tract_polygon_summary, tracts.TRACT_POLYGON_SUMMARY_SQL),
    ("top_types_per_tract", jobs.top_types_per_tract, calls.TOP_TYPES_PER_TRACT_SQL),
    ("tract_monthly_calls", jobs.tract_monthly_calls, calls.TRACT_MONTHLY_CALLS_SQL),
    ("coordinate_quality_audit", jobs.coordinate_quality_audit, calls.COORDINATE_QUALITY_AUDIT_SQL),
    ("heavy_hitter_addresses", jobs.heavy_hitter_addresses, calls.HEAVY_HITTER_ADDRESSES_SQL),
    ("approx_daily_volume_quantiles", jobs.approx_daily_volume_quantiles, calls.DAILY_VOLUME_QUANTILES_SQL),
    ("ordered_call_page", jobs.ordered_call_page, calls.ORDERED_CALL_PAGE_SQL),
    ("grid_hotspot_gi_star", jobs.grid_hotspot_gi_star, reports.GRID_HOTSPOT_GI_STAR_SQL),
    ("column_null_profile", jobs.column_null_profile, quality.COLUMN_NULL_PROFILE_SQL),
    ("dated_call_landing", jobs.dated_call_landing, landing.DATED_CALL_LANDING_SQL),
    ("call_location_repair", jobs.call_location_repair, locations.CALL_LOCATION_REPAIR_SQL),
    ("quality_report", jobs.quality_report, quality.QUALITY_REPORT_SQL),
]


def _norm(v):
    if hasattr(v, "asDict"):
        v = tuple(v)
    if isinstance(v, dict):
        v = tuple(v.values())
    if isinstance(v, float):
        return round(v, 9) if not math.isnan(v) else "nan"
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


@pytest.fixture(scope="module")
def duck(small_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(small_dir, t + '.parquet')}')")
    return con


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference_sql(spark, small_dir, duck, name, job, sql):
    got_df = job(spark, small_dir)
    got = sorted((tuple(_norm(v) for v in r) for r in got_df.collect()), key=_key)
    want = sorted((tuple(_norm(v) for v in r) for r in duck.execute(sql).fetchall()), key=_key)
    assert len(got) == len(want)
    assert got == want


def test_tract_assignment_matches_reference_sql(spark, small_dir, duck):
    from sirenscope.plans import enrich

    got_df = jobs.call_tract_assignment(spark, small_dir)
    got = sorted((tuple(_norm(v) for v in r) for r in got_df.collect()), key=_key)
    want = sorted((tuple(_norm(v) for v in r) for r in duck.execute(enrich.CALL_TRACT_ASSIGNMENT_SQL).fetchall()), key=_key)
    assert got == want


@pytest.mark.parametrize(
    "name", ["incident_enriched", "calls_per_capita", "call_volume_trends", "spatial_hotspots", "weather_impact"]
)
def test_fact_table_and_summaries_match_reference_sql(spark, small_dir, duck, name):
    from sirenscope.plans import enrich, summaries

    sql = {
        "incident_enriched": enrich.INCIDENT_ENRICHED_SQL,
        "calls_per_capita": summaries.CALLS_PER_CAPITA_SQL,
        "call_volume_trends": summaries.CALL_VOLUME_TRENDS_SQL,
        "spatial_hotspots": summaries.SPATIAL_HOTSPOTS_SQL,
        "weather_impact": summaries.WEATHER_IMPACT_SQL,
    }[name]
    got = sorted((tuple(_norm(v) for v in r) for r in getattr(jobs, name)(spark, small_dir).collect()), key=_key)
    want = sorted((tuple(_norm(v) for v in r) for r in duck.execute(sql).fetchall()), key=_key)
    assert len(got) == len(want)
    assert got == want


REFRESHED = [
    "type_mix_by_weather",
    "census_coverage_audit",
    "tract_rate_change",
    "top_tracts_by_rate",
    "income_equity_quintiles",
    "seasonal_call_profile",
    "weather_call_correlation",
]


@pytest.mark.parametrize("name", REFRESHED)
def test_refresh_built_reports_match_reference_sql(spark, small_dir, duck, name):
    from sirenscope.plans import reports

    sql = getattr(reports, name.upper() + "_SQL")
    got = sorted((tuple(_norm(v) for v in r) for r in getattr(jobs, name)(spark, small_dir).collect()), key=_key)
    want = sorted((tuple(_norm(v) for v in r) for r in duck.execute(sql).fetchall()), key=_key)
    assert len(got) == len(want)
    assert got == want
