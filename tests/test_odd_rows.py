"""Every job runs over the small tables with NULLs, repeated rows and keys."""

import os

import pytest

from sirenscope import jobs
from sirenscope.plans.refresh import QualityCheckFailed

JOBS = [
    "clean_incidents", "clean_weather", "clean_census", "clean_tracts", "weather_hourly",
    "latest_call_snapshot", "latest_census_snapshot", "latest_tract_snapshot", "call_tract_assignment",
    "incident_enriched", "spatial_hotspots", "weather_impact", "call_volume_trends", "calls_per_capita",
    "grid_cell_counts", "hour_weekday_profile", "top_types_per_tract", "tract_monthly_calls",
    "top_call_addresses", "approx_distinct_addresses", "approx_daily_volume_quantiles",
    "heavy_hitter_addresses", "stratified_call_sample", "daily_volume_anomalies", "grid_hotspot_gi_star",
    "ingestion_lag_profile", "call_revision_report", "coordinate_quality_audit", "weather_call_correlation",
    "seasonal_call_profile", "weather_volume_regression", "income_equity_quintiles", "tract_rate_change",
    "top_tracts_by_rate", "type_mix_by_weather", "census_coverage_audit", "tract_polygon_summary",
    "tract_neighbors", "weather_coverage_gaps", "quality_report", "column_null_profile",
    "key_uniqueness_check", "paged_call_ingest", "census_response_scan", "ordered_call_page",
    "call_quarantine", "call_location_clusters", "daily_volume_forecast",
    "call_location_repair", "grid_call_rates", "weekly_hotspot_scan", "raw_source_refresh",
]


@pytest.fixture(scope="module")
def odd_dir(data_root):
    return os.path.join(data_root, "odd")


@pytest.mark.parametrize("name", JOBS)
def test_job_runs_on_odd_rows(spark, odd_dir, name):
    df = getattr(jobs, name)(spark, odd_dir)
    assert df.count() >= 0


def test_full_refresh_reports_failed_checks_after_writing(spark, odd_dir):
    with pytest.raises(QualityCheckFailed) as failure:
        jobs.full_refresh(spark, odd_dir, run_ts="2026-01-02 00:00:00", on_failure="raise")
    report = spark.read.parquet(failure.value.report_path)
    assert report.count() == 25
    assert {r["check_name"] for r in report.collect()} == {"not_null", "unique"}
